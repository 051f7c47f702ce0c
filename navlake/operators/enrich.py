"""Ticker enrichment of holdings from stored identifier mappings.

Each position gets its fund's ticker (from the listing), a derivative flag
(keyword rule on name and title), a security ticker from the active CUSIP
mapping, else the active ISIN mapping, and quality notes.

Plan shape: all ticker sources are ranked per identifier first, which gives
one small lookup table.  Positions join it twice, on the normalised CUSIP and
ISIN, however many sources there are.  Fund tickers, and identifiers up to
``BROADCAST_IDENTIFIERS``, are sent to all tasks, so whole positions are not
shuffled for them and one large fund does not meet in a task.  More
identifiers are sort-merged with skew splitting, since a few securities
appear in very many funds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from navlake.functions.columns import ZERO_CUSIP, norm_id
from navlake.operators.holdings import POSITION_KEY, distinct_holdings
from navlake.operators.listings import fund_tickers

# So many known identifiers are sent to every task (some 200 MB at most).
BROADCAST_IDENTIFIERS = 2_000_000

# Substrings (of the lower-cased name or title) that mark a derivative.
DERIVATIVE_KEYWORDS = (
    "eln,", "equity linked note", "linked to nasdaq", "linked to s&p",
    "total return swap", "trs", "swap agreement", "derivative",
)


def is_derivative(keywords: Sequence[str] = DERIVATIVE_KEYWORDS) -> Column:
    name = F.lower(F.coalesce(F.col("name"), F.lit("")))
    title = F.lower(F.coalesce(F.col("title"), F.lit("")))
    hit = F.lit(False)
    for k in keywords:
        hit = hit | name.contains(k) | title.contains(k)
    return hit


def usable_cusip(c: Column) -> Column:
    return (F.length(c) == 9) & (c != ZERO_CUSIP)


def usable_isin(c: Column) -> Column:
    return F.length(c) == 12


def active_mapping_rows(mappings: DataFrame) -> DataFrame:
    """One active row per normalised identifier (type, value).

    Active means ``end_date`` is null; of two, the latest
    ``last_fetched_date`` then the greatest ``mapping_id`` wins.  ``is_hit``
    is a found ticker; anything else active is a recorded miss.
    """
    active = mappings.where(F.col("end_date").isNull()).select(
        norm_id("identifier_type").alias("id_type"),
        norm_id("identifier_value").alias("id_value"),
        "ticker", "has_no_results", "last_fetched_date", "mapping_id")
    best = F.max_by(F.struct("ticker", "has_no_results", "mapping_id"),
                    F.struct("last_fetched_date", "mapping_id"))
    one = active.groupBy("id_type", "id_value").agg(best.alias("m"))
    return one.select(
        "id_type", "id_value", F.col("m.ticker").alias("ticker"),
        F.col("m.mapping_id").alias("mapping_id"),
        (~F.col("m.has_no_results") & F.col("m.ticker").isNotNull()).alias("is_hit"),
    )


def _missing(c: str, zero: bool) -> Column:
    v = F.col(c)
    miss = v.isNull() | (v == "") | (v == "N/A")
    if zero:
        miss = miss | (v == ZERO_CUSIP)
    return miss


# Holdings columns the enrichment itself reads.
ENRICH_INPUT = ["source_file", "holding_pos", "cik", "series_id", "accession_number", "report_period_date",
                "name", "title", "cusip", "isin"]


# The sources of an identifier's ticker, best first; ``ticker_source`` names them with these endings.
STORED, DUMPED, FETCHED = 0, 1, 2
SOURCE_ENDINGS = ["", "_dump", "_fetched"]


def ticker_lookup(mappings: DataFrame, dump: DataFrame | None = None, fetched: DataFrame | None = None) -> DataFrame:
    """``id_type, id_value, source, ticker``: what the best source says of each identifier.

    A stored mapping beats an older flat dump, and that a landed lookup
    response.  A recorded miss is an answer too: its ticker is null, and the
    sources behind it don't count.
    """
    from navlake.operators.mappings import latest_results
    key = ["id_type", "id_value"]
    lookup = active_mapping_rows(mappings).select(*key, F.lit(STORED).alias("source"), F.when(F.col("is_hit"), F.col("ticker")).alias("ticker"))
    later = []
    if dump is not None:  # the length of an identifier tells its kind
        value = norm_id("identifier_value")
        kind = F.when(F.length(value) == 9, "CUSIP").when(F.length(value) == 12, "ISIN")
        later.append(dump.where(F.col("ticker") != "").select(kind.alias("id_type"), value.alias("id_value"), F.lit(DUMPED).alias("source"), "ticker"))
    if fetched is not None:
        later.append(latest_results(fetched).where(F.col("new_ticker").isNotNull()).select(
            *key, F.lit(FETCHED).alias("source"), F.col("new_ticker").alias("ticker")))
    for rows in later:
        lookup = lookup.unionByName(rows)
    if not later:
        return lookup
    return lookup.groupBy(*key).agg(F.min(F.struct("source", "ticker")).alias("best")).select(*key, "best.*")


def _lookup_key(kind: str) -> Column:
    """The position's identifier; without one a key of its own that matches nothing.

    Null keys would all meet in one task.  Identifiers have no lower-case letters.
    """
    return F.coalesce(F.col(f"{kind}_key"), F.concat(F.lit("none "), F.xxhash64(*POSITION_KEY).cast("string")))


# Whether a CUSIP's fetched ticker waits for what is known of the ISIN, or comes before it.
TIER_ORDERS = ("cache_first", "cusip_first")


def enrich_holdings(holdings: DataFrame, mappings: DataFrame, classes: DataFrame | None,
                    keywords: Sequence[str] = DERIVATIVE_KEYWORDS,
                    skip_derivatives: bool = True, columns: Sequence[str] | None = None,
                    fetched: DataFrame | None = None, order: str = "cache_first",
                    dump: DataFrame | None = None) -> DataFrame:
    """Every distinct position with fund ticker, ticker, source and notes.

    ``columns`` limits the holdings columns carried along (at least
    ``ENRICH_INPUT``); repeats are then removed on that narrower row, which
    shuffles far less than the full row.  All holdings columns are kept by
    default; added are ``fund_ticker``,
    ``is_derivative``, ``cusip_key``/``isin_key`` (normalised ids),
    ``ticker``, ``ticker_source``, ``cusip_mapped``/``isin_mapped`` (an
    active row exists, hit or miss), ``cusip_hit`` and ``enrichment_notes``.

    Without ``classes`` every fund ticker is 'unknown'.

    ``dump`` (identifiers and tickers of an older flat dump) and ``fetched``
    (landed lookup responses) add tiers behind the stored mappings, used only
    when the identifier has no active stored row (a recorded miss stops the
    search).  The CUSIP's ticker comes before the ISIN's; but under the
    ``order`` 'cache_first' one that was only fetched comes after an ISIN's
    stored or dumped one ('cusip_first' has no such exception).
    ``ticker_source`` names the winner ('cusip', 'isin', 'cusip_dump',
    'isin_dump', 'cusip_fetched', 'isin_fetched').
    """
    if order not in TIER_ORDERS:
        raise ValueError(f"unknown order {order!r}")
    if columns is not None:
        holdings = holdings.select(*dict.fromkeys([*ENRICH_INPUT, *columns]))
    rows = distinct_holdings(holdings)
    if classes is None:
        rows = rows.withColumn("fund_ticker", F.lit("unknown"))
    else:
        rows = (rows.join(F.broadcast(fund_tickers(classes)), "series_id", "left")
                .withColumn("fund_ticker", F.coalesce("fund_ticker", F.lit("unknown"))))
    ck, ik = norm_id("cusip"), norm_id("isin")
    rows = rows.withColumns({
        "is_derivative": is_derivative(keywords),
        "cusip_key": F.when(usable_cusip(ck), ck),
        "isin_key": F.when(usable_isin(ik), ik),
    })
    lookup = ticker_lookup(mappings, dump, fetched)
    few = sum(table.count() for table in (mappings, dump, fetched) if table is not None) <= BROADCAST_IDENTIFIERS
    for kind in ("cusip", "isin"):
        answers = lookup.where(F.col("id_type") == kind.upper()).select(
            F.col("id_value").alias(f"{kind}_found"), F.struct("source", "ticker").alias(f"{kind}_answer"))
        rows = rows.join(F.broadcast(answers) if few else answers, _lookup_key(kind) == F.col(f"{kind}_found"), "left")
    cusip, isin = F.col("cusip_answer"), F.col("isin_answer")
    allowed = ~F.col("is_derivative") if skip_derivatives else F.lit(True)
    by_isin = isin["ticker"].isNotNull() & (cusip["ticker"].isNull() | (
        (F.lit(order == "cache_first") & (cusip["source"] == FETCHED) & (isin["source"] < FETCHED))))
    found = F.when(F.coalesce(by_isin, F.lit(False)), F.struct(F.lit("isin").alias("kind"), isin["source"].alias("source"), isin["ticker"].alias("ticker"))).when(
        cusip["ticker"].isNotNull(), F.struct(F.lit("cusip").alias("kind"), cusip["source"].alias("source"), cusip["ticker"].alias("ticker")))
    rows = rows.withColumn("found", F.when(allowed, found)).withColumns({
        "ticker": F.col("found.ticker"),
        "ticker_source": F.concat("found.kind", F.get(F.array(*map(F.lit, SOURCE_ENDINGS)), F.col("found.source"))),
        "cusip_mapped": F.coalesce(cusip["source"] == STORED, F.lit(False)),
        "isin_mapped": F.coalesce(isin["source"] == STORED, F.lit(False)),
        "cusip_hit": F.coalesce((cusip["source"] == STORED) & cusip["ticker"].isNotNull(), F.lit(False)),
    })
    notes = F.concat_ws(
        "; ",
        F.when(F.col("is_derivative"), F.lit("derivative_instrument")),
        F.when(_missing("cusip", True), F.lit("missing_cusip")),
        F.when(_missing("isin", False), F.lit("missing_isin")),
        F.when(~F.col("is_derivative") & F.col("ticker").isNull(), F.lit("missing_ticker")),
    )
    return rows.withColumn("enrichment_notes", notes).drop("cusip_found", "isin_found", "cusip_answer", "isin_answer", "found")


ENRICHED_COLUMNS = ["source_file", "holding_pos", "series_id", "fund_ticker", "cusip", "isin",
                    "is_derivative", "ticker", "ticker_source", "enrichment_notes"]


def enrichment_coverage(enriched: DataFrame) -> DataFrame:
    """Per filing: positions with a ticker, overall and among non-derivatives, per tier."""
    agg = enriched.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("is_derivative").alias("derivatives"),
        F.count_if(F.col("ticker").isNotNull()).alias("with_ticker"),
        F.count_if(F.col("ticker_source") == "cusip").alias("by_cusip"),
        F.count_if(F.col("ticker_source") == "isin").alias("by_isin"),
    )
    non_derivative = F.col("rows") - F.col("derivatives")
    return agg.select(
        "source_file", "rows", "derivatives", "with_ticker",
        (100.0 * F.col("with_ticker") / F.col("rows")).alias("pct_all"),
        F.when(non_derivative > 0, 100.0 * F.col("with_ticker") / non_derivative)
        .otherwise(F.lit(0.0)).alias("pct_non_derivative"),
        "by_cusip", "by_isin",
    )


def unresolved_securities(enriched: DataFrame) -> DataFrame:
    """Distinct non-derivative securities still without a ticker, with counts."""
    rows = enriched.where(~F.col("is_derivative") & F.col("ticker").isNull())
    return rows.groupBy("cusip", "isin", "name", "title").agg(F.count(F.lit(1)).alias("positions"))


def lookup_worklist(enriched: DataFrame) -> DataFrame:
    """Identifiers an outside lookup service must be asked about.

    From unresolved non-derivative positions: the CUSIP when usable and
    never mapped; the ISIN when usable, never mapped, and the CUSIP is
    unusable or a recorded miss.  ``positions`` counts distinct positions.
    """
    rows = enriched.where(~F.col("is_derivative") & F.col("ticker").isNull())
    cusip_miss = F.col("cusip_mapped") & ~F.col("cusip_hit")
    want_cusip = F.col("cusip_key").isNotNull() & ~F.col("cusip_mapped")
    want_isin = (F.col("isin_key").isNotNull() & ~F.col("isin_mapped")
                 & (F.col("cusip_key").isNull() | cusip_miss))
    asks = F.array_compact(F.array(
        F.when(want_cusip, F.struct(F.lit("CUSIP").alias("t"), F.col("cusip_key").alias("v"))),
        F.when(want_isin, F.struct(F.lit("ISIN").alias("t"), F.col("isin_key").alias("v"))),
    ))
    exploded = rows.select(*POSITION_KEY, F.explode(asks).alias("a"))
    return exploded.groupBy(F.col("a.t").alias("identifier_type"), F.col("a.v").alias("identifier_value")).agg(
        F.count(F.lit(1)).alias("positions"))



# Reference SQL (DuckDB): common table expressions ending in ``t``, the
# enriched positions with their lookup results (c_hit / i_hit null = no
# active mapping row for that identifier).
ENRICHED_POSITIONS_CTES = r"""
WITH d AS (SELECT DISTINCT * FROM holdings_raw),
ranked AS (
  SELECT *, first_value(batch_id) OVER (PARTITION BY series_id ORDER BY fetched_at DESC, batch_id DESC) AS lb
  FROM fund_classes),
ft AS (
  SELECT series_id, ticker AS fund_ticker FROM ranked WHERE batch_id = lb AND trim(ticker) <> ''
  QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY listing_pos, class_id) = 1),
am AS (
  SELECT upper(trim(identifier_type)) AS t, upper(trim(identifier_value)) AS v,
         NOT has_no_results AND ticker IS NOT NULL AS hit, ticker
  FROM id_mappings WHERE end_date IS NULL
  QUALIFY row_number() OVER (PARTITION BY upper(trim(identifier_type)), upper(trim(identifier_value))
                             ORDER BY last_fetched_date DESC, mapping_id DESC) = 1),
h AS (
  SELECT d.*, coalesce(ft.fund_ticker, 'unknown') AS fund_ticker,
         (contains(lower(coalesce(name, '')), 'eln,') OR contains(lower(coalesce(title, '')), 'eln,')
          OR contains(lower(coalesce(name, '')), 'equity linked note') OR contains(lower(coalesce(title, '')), 'equity linked note')
          OR contains(lower(coalesce(name, '')), 'linked to nasdaq') OR contains(lower(coalesce(title, '')), 'linked to nasdaq')
          OR contains(lower(coalesce(name, '')), 'linked to s&p') OR contains(lower(coalesce(title, '')), 'linked to s&p')
          OR contains(lower(coalesce(name, '')), 'total return swap') OR contains(lower(coalesce(title, '')), 'total return swap')
          OR contains(lower(coalesce(name, '')), 'trs') OR contains(lower(coalesce(title, '')), 'trs')
          OR contains(lower(coalesce(name, '')), 'swap agreement') OR contains(lower(coalesce(title, '')), 'swap agreement')
          OR contains(lower(coalesce(name, '')), 'derivative') OR contains(lower(coalesce(title, '')), 'derivative'))
           AS is_derivative,
         upper(trim(cusip)) AS ck, upper(trim(isin)) AS ik
  FROM d LEFT JOIN ft USING (series_id)),
j AS (
  SELECT h.*, c.hit AS c_hit, c.ticker AS c_ticker, i.hit AS i_hit, i.ticker AS i_ticker
  FROM h
  LEFT JOIN am c ON c.t = 'CUSIP' AND c.v = h.ck AND length(h.ck) = 9 AND h.ck <> '000000000'
  LEFT JOIN am i ON i.t = 'ISIN' AND i.v = h.ik AND length(h.ik) = 12),
t AS (
  SELECT *,
         CASE WHEN NOT is_derivative AND coalesce(c_hit, false) THEN c_ticker
              WHEN NOT is_derivative AND coalesce(i_hit, false) THEN i_ticker END AS ticker,
         CASE WHEN NOT is_derivative AND coalesce(c_hit, false) THEN 'cusip'
              WHEN NOT is_derivative AND coalesce(i_hit, false) THEN 'isin' END AS ticker_source
  FROM j)
"""

# Reference SQL (DuckDB) for the enriched positions.
ENRICH_HOLDINGS_SQL = ENRICHED_POSITIONS_CTES + r"""
SELECT source_file, holding_pos, series_id, fund_ticker, cusip, isin, is_derivative, ticker, ticker_source,
       concat_ws('; ',
         CASE WHEN is_derivative THEN 'derivative_instrument' END,
         CASE WHEN cusip IS NULL OR cusip IN ('', 'N/A', '000000000') THEN 'missing_cusip' END,
         CASE WHEN isin IS NULL OR isin IN ('', 'N/A') THEN 'missing_isin' END,
         CASE WHEN NOT is_derivative AND ticker IS NULL THEN 'missing_ticker' END) AS enrichment_notes
FROM t
"""

# Reference SQL for per-filing coverage, built on the enriched positions.
ENRICHMENT_COVERAGE_SQL = r"""
WITH e AS (""" + ENRICH_HOLDINGS_SQL + r""")
SELECT source_file, count(*) AS rows, count(*) FILTER (WHERE is_derivative) AS derivatives,
       count(ticker) AS with_ticker, 100.0 * count(ticker) / count(*) AS pct_all,
       CASE WHEN count(*) FILTER (WHERE NOT is_derivative) > 0
            THEN 100.0 * count(ticker) / count(*) FILTER (WHERE NOT is_derivative) ELSE 0.0 END AS pct_non_derivative,
       count(*) FILTER (WHERE ticker_source = 'cusip') AS by_cusip,
       count(*) FILTER (WHERE ticker_source = 'isin') AS by_isin
FROM e GROUP BY source_file
"""

# Reference SQL for the unresolved securities, built on the enriched positions.
UNRESOLVED_SECURITIES_SQL = ENRICHED_POSITIONS_CTES + r"""
SELECT cusip, isin, name, title, count(*) AS positions
FROM t WHERE NOT is_derivative AND ticker IS NULL
GROUP BY cusip, isin, name, title
"""

# Reference SQL for the lookup worklist, built on the enriched positions.
LOOKUP_WORKLIST_SQL = ENRICHED_POSITIONS_CTES + r"""
, open_rows AS (
  SELECT *, length(ck) = 9 AND ck <> '000000000' AS cusip_ok, length(ik) = 12 AS isin_ok
  FROM t WHERE NOT is_derivative AND ticker IS NULL),
asks AS (
  SELECT source_file, holding_pos, 'CUSIP' AS identifier_type, ck AS identifier_value
  FROM open_rows WHERE cusip_ok AND c_hit IS NULL
  UNION ALL
  SELECT source_file, holding_pos, 'ISIN', ik
  FROM open_rows WHERE isin_ok AND i_hit IS NULL AND (NOT coalesce(cusip_ok, false) OR c_hit = false))
SELECT identifier_type, identifier_value, count(DISTINCT (source_file, holding_pos)) AS positions
FROM asks GROUP BY identifier_type, identifier_value
"""
