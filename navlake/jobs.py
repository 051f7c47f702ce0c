"""Runnable jobs: each takes a session and a data folder and returns a DataFrame.

A data folder holds the landed tables as ``{name}.parquet`` (see
``navlake.tables``).  Jobs with parameters use the defaults documented on
each; the operators they call take any value.  Jobs that publish or
round-trip files write into a fresh folder below the session's checkpoint
root and read their result back from what they wrote, so the returned
DataFrame no longer depends on the lineage that produced it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from navlake import tables
from navlake.functions.columns import text_map
from navlake.operators import catalog as C
from navlake.operators import enrich as E
from navlake.operators import holdings as H
from navlake.operators import listings as L
from navlake.operators import mappings as M
from navlake.operators import registry as R
from navlake.plans import summary as S
from navlake.session import scratch_dir, use_utc

# Fixed run time of the jobs: operators never read the clock.
AS_OF = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    use_utc(spark)
    return tables.read(spark, root, name)


# ---------------------------------------------------------------- holdings

def fund_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Position count, total value and AUM of every filing snapshot."""
    return H.fund_metrics(_t(spark, root, "holdings_raw"))


def check_weights(spark: SparkSession, root: str) -> DataFrame:
    """Per filing: weights total 100% within 1 point; missing required fields."""
    return H.check_weights(_t(spark, root, "holdings_raw"), tolerance=1.0)


def top_holdings_by_value(spark: SparkSession, root: str) -> DataFrame:
    """The 10 largest positions of each filing by market value."""
    return H.top_holdings_by_value(_t(spark, root, "holdings_raw"), n=10)


# Security names of banks and bank holding companies.
BANK_NAME_PATTERN = r"bancorp|bank"

# Reference SQL (DuckDB) for the positions found by the bank name search.
BANK_HOLDINGS_SQL = r"""
SELECT DISTINCT source_file, holding_pos, name, title, cusip, value_usd FROM holdings_raw
WHERE regexp_matches(name, 'bancorp|bank', 'i')
"""


def search_holdings(spark: SparkSession, root: str, pattern: str = BANK_NAME_PATTERN) -> DataFrame:
    """Positions whose security name matches ``pattern`` (default: banks), ignoring case."""
    return H.search_holdings(_t(spark, root, "holdings_raw"), pattern=pattern)


def filter_fund(spark: SparkSession, root: str, fund_ticker: str) -> DataFrame:
    """Positions of the fund with the given ticker (matched ignoring case)."""
    classes = _t(spark, root, "fund_classes")
    return H.filter_fund(_t(spark, root, "holdings_raw"), L.fund_tickers(classes), fund_ticker)


def portfolio_changes(spark: SparkSession, root: str) -> DataFrame:
    """Securities that each fund opened, closed, increased or reduced from one report to the next."""
    from navlake.operators import portfolios as O
    return O.portfolio_changes(_t(spark, root, "holdings_raw"))


def security_owners(spark: SparkSession, root: str) -> DataFrame:
    """Per security: the funds that hold it now, their total value and the fund with the most."""
    from navlake.operators import portfolios as O
    return O.security_owners(_t(spark, root, "holdings_raw"))


def active_share(spark: SparkSession, root: str, benchmark: str = "S000000417") -> DataFrame:
    """How far each fund's latest portfolio departs from that of the index fund ``benchmark``."""
    from navlake.operators import portfolios as O
    return O.active_share(_t(spark, root, "holdings_raw"), benchmark)


def similar_funds(spark: SparkSession, root: str) -> DataFrame:
    """The five other funds whose latest portfolios overlap most with each fund's."""
    from navlake.operators import portfolios as O
    return O.similar_funds(_t(spark, root, "holdings_raw"), n=5)


def fund_exposures(spark: SparkSession, root: str) -> DataFrame:
    """Each latest portfolio by asset and issuer category, country, currency and fair value level."""
    from navlake.operators import portfolios as O
    return O.fund_exposures(_t(spark, root, "holdings_raw"))


def security_master(spark: SparkSession, root: str) -> DataFrame:
    """Every security with all its identifiers and tickers, and whether the tickers conflict."""
    from navlake.operators import securities as I
    return I.security_master(_t(spark, root, "holdings_raw"), _t(spark, root, "id_mappings"))


def validate_holdings(spark: SparkSession, root: str) -> DataFrame:
    """Stored holdings checked filing by filing.

    Also writes the accepted filings as typed holdings, the refused ones with
    their reasons, and the fund summary, split into complete rows and others.
    """
    from navlake.operators import validation as V
    from navlake.sources import files
    raw = _t(spark, root, "holdings_raw")
    checked = _write_table(spark, V.validate_holdings(raw), "holdings-check")
    accepted = H.distinct_holdings(raw.join(checked.where("accepted"), "source_file", "left_semi"))
    files.write_raw_partitioned(H.type_holdings(accepted), scratch_dir(spark, "accepted-holdings"))
    _write_table(spark, checked.where("NOT accepted"), "refused-filings")
    summary = S.fund_summary(accepted, _t(spark, root, "fund_classes"), _t(spark, root, "registrants"))
    _write_table(spark, summary.withColumn("complete", V.complete_summary(summary)), "fund-summary-check")
    return checked


def audit_table_contracts(spark: SparkSession, root: str) -> DataFrame:
    """Raw holdings, enriched holdings and the fund summary, column by column, against their declared contracts."""
    from navlake.operators import validation as V
    from navlake.plans.publish import ENRICHMENT_DOC_COLUMNS, RAW_DOC_COLUMNS
    raw, classes = _t(spark, root, "holdings_raw"), _t(spark, root, "fund_classes")
    enriched = E.enrich_holdings(raw, _t(spark, root, "id_mappings"), classes).withColumn("enrichment_datetime", F.lit(AS_OF).cast("timestamp"))
    found = V.check_table(raw, "raw")
    for name, table in (("enriched", enriched.select(*RAW_DOC_COLUMNS, *ENRICHMENT_DOC_COLUMNS)),
                        ("summary", S.fund_summary(raw, classes, _t(spark, root, "registrants")))):
        found = found.unionByName(V.check_table(table, name))
    return found


# ---------------------------------------------------------------- listings

def series_tickers(spark: SparkSession, root: str) -> DataFrame:
    """Fund ticker of each series under both ticker rules."""
    return L.series_tickers(_t(spark, root, "fund_classes"))


def filter_series_by_ticker(spark: SparkSession, root: str, tickers: list[str],
                            ignore_case: bool = False) -> DataFrame:
    """Series whose latest listing carries any of the wanted tickers."""
    return L.filter_series_by_ticker(_t(spark, root, "fund_classes"), tickers, ignore_case)


def distinct_series_ids(spark: SparkSession, root: str) -> DataFrame:
    """Sorted distinct real series ids of the listings."""
    return L.distinct_series_ids(_t(spark, root, "fund_classes"))


# ---------------------------------------------------------------- registry

def provider_summary(spark: SparkSession, root: str) -> DataFrame:
    """Active issuers per active provider, with a grand total."""
    return R.provider_summary(_t(spark, root, "registrants"))


def active_issuers(spark: SparkSession, root: str) -> DataFrame:
    """All active issuers of active providers."""
    return R.active_issuers(_t(spark, root, "registrants"))


# Reference SQL (DuckDB) for the registry rows that a search without a pattern returns.
ALL_ISSUERS_SQL = """
SELECT seed_order, cik, company_name, provider_name FROM registrants
"""


def filter_issuers(spark: SparkSession, root: str, pattern: str | None = None) -> DataFrame:
    """Registry rows whose company name matches ``pattern``, ignoring case; without one every row."""
    return R.filter_issuers(_t(spark, root, "registrants"), pattern=pattern)


# ---------------------------------------------------------------- enrichment

def _enriched(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    return E.enrich_holdings(_t(spark, root, "holdings_raw"), _t(spark, root, "id_mappings"),
                             _t(spark, root, "fund_classes"), columns=columns)


def enrich_holdings(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct position with fund ticker, ticker, derivative flag and notes.

    Also writes the enriched holdings as fully quoted CSV, one folder per
    fund ticker, cik, series and report date ('unknown' when missing).
    """
    from navlake.sources import files
    snapshots = H.distinct_snapshots(_t(spark, root, "holdings_raw"))
    enriched = _write_table(spark, E.enrich_holdings(snapshots, _t(spark, root, "id_mappings"), _t(spark, root, "fund_classes")).drop(
        "cusip_key", "isin_key", "cusip_mapped", "isin_mapped", "cusip_hit")
        .withColumn("enrichment_datetime", F.lit(AS_OF)), "enriched-holdings")
    out = scratch_dir(spark, "enriched-csv")
    files.write_holdings_csv(enriched, out, ["fund_ticker", "cik", "series_id", "report_period_date"], laid_out=True, compression="gzip")
    return enriched.select(*E.ENRICHED_COLUMNS)


def enrichment_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per filing, how many positions got a ticker, and from which tier."""
    return E.enrichment_coverage(_enriched(spark, root, columns=[]))


def unresolved_securities(spark: SparkSession, root: str) -> DataFrame:
    """Distinct non-derivative securities still lacking a ticker."""
    return E.unresolved_securities(_enriched(spark, root, columns=[]))


def lookup_worklist(spark: SparkSession, root: str) -> DataFrame:
    """Identifiers that an outside lookup service must be asked about."""
    return E.lookup_worklist(_enriched(spark, root, columns=[]))


def resolve_tickers(spark: SparkSession, root: str) -> DataFrame:
    """Each position's ticker from stored mappings, older dumps, then lookup responses.

    Also writes the mapping table with what the responses told, and the dumps
    that are no JSON object.
    """
    from navlake.operators import tickers as T
    mappings, responses, dumps = (_t(spark, root, t) for t in ("id_mappings", "figi_responses", "ticker_dumps"))
    dump = _write_table(spark, T.dump_tickers(dumps), "dump-tickers")
    _write_table(spark, dumps.where(text_map("body").isNull()), "refused-dumps")
    resolved = _write_table(spark, T.resolve_tickers(_t(spark, root, "holdings_raw"), mappings, dump, responses), "resolved-tickers")
    _write_table(spark, T.remember_responses(resolved, mappings, dump, responses, AS_OF), "id-mappings")
    return resolved.select("source_file", "holding_pos", "ticker", "ticker_source", F.lit(AS_OF).alias("enrichment_datetime"))


def tickers_at_report_date(spark: SparkSession, root: str) -> DataFrame:
    """Each position's ticker at its report date beside today's."""
    from navlake.operators import tickers as T
    return T.tickers_at_report_date(_t(spark, root, "holdings_raw"), _t(spark, root, "id_mappings"))


# ---------------------------------------------------------------- summary

def fund_summary(spark: SparkSession, root: str) -> DataFrame:
    """Latest snapshot, name, issuer, AUM and position count of every published fund.

    Also publishes the summary as one ``summary_tickers.json`` document
    (nothing is written when no fund qualifies).
    """
    from navlake.sources.publish import write_documents
    summary = _write_table(spark, S.fund_summary(_t(spark, root, "holdings_raw"), _t(spark, root, "fund_classes"),
                                                 _t(spark, root, "registrants")), "fund-summary")
    out = scratch_dir(spark, "published")
    write_documents(S.summary_fragments(summary, AS_OF), out).write.parquet(f"{out}-status")
    return summary.orderBy("ticker")


# ---------------------------------------------------------------- filings

def _staged_filings(spark: SparkSession, root: str):
    """Parse the landed documents once into Parquet tables and read them back."""
    from navlake.sources import filings as X
    return X.parse_filings(_t(spark, root, "nport_docs")).stage(scratch_dir(spark, "parsed-filings"))


def ingest_filings(spark: SparkSession, root: str) -> DataFrame:
    """Typed, validated holdings of every accepted filing.

    Also writes, below a fresh folder: the holdings partitioned by cik,
    series and accession, the quarantine list and the fund records.
    """
    from navlake.sources import filings as X
    from navlake.sources import files
    parsed = _staged_filings(spark, root)
    holdings, rejects = X.ingest(parsed)
    out = scratch_dir(spark, "ingest")
    files.write_raw_partitioned(holdings, f"{out}/holdings")
    rejects.write.parquet(f"{out}/rejects")
    X.fund_info(parsed).write.parquet(f"{out}/fund_info")
    return spark.read.schema(X.HOLDINGS_DDL).parquet(f"{out}/holdings").select(*X.HOLDING_COLUMNS)


def filing_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Every landed filing that ingestion refuses, with the first reason."""
    from navlake.sources import filings as X
    return X.ingest(X.parse_filings(_t(spark, root, "nport_docs")))[1]


def extract_fund_info(spark: SparkSession, root: str) -> DataFrame:
    """One fund-level record per complete filing document."""
    from navlake.sources import filings as X
    return X.fund_info(X.parse_filings(_t(spark, root, "nport_docs")))


def reconcile_net_assets(spark: SparkSession, root: str) -> DataFrame:
    """Per accepted filing: position total against the filed net assets."""
    from navlake.sources import filings as X
    parsed = _staged_filings(spark, root)
    return X.reconcile_net_assets(X.ingest(parsed)[0], X.fund_info(parsed))


def check_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Whether each landed filing belongs to the fund it was landed for."""
    from navlake.sources import filings as X
    docs = _t(spark, root, "nport_docs")
    return L.check_attribution(docs, X.fund_info(X.parse_filings(docs)), _t(spark, root, "fund_classes"))


def process_registrants(spark: SparkSession, root: str) -> DataFrame:
    """The whole run for every active registrant, from landed pages and documents to enriched portfolios.

    Writes the series listing of each registrant, the filing list of each
    series, the extracted and the enriched holdings, and the refused filings
    with their reasons.
    """
    from navlake.plans import registrants as N
    from navlake.sources import files
    from navlake.sources import filings as X
    from navlake.sources import pages as P
    issuers, pages = R.active_issuers(_t(spark, root, "registrants")), _t(spark, root, "edgar_pages")
    listing = _write_table(spark, N.listed_series(issuers, pages), "series-listing")
    series = _write_table(spark, N.series_of_registrants(listing), "registrant-series")
    _save_envelopes(spark, files.series_envelopes(listing, AS_OF).withColumn("key", F.format_string("series/%s_series.json", "cik")), "series-envelopes")
    listed = _write_table(spark, P.listed_filing_metadata(pages.join(series, "series_id", "left_semi"), "NPORT-P"), "filing-metadata")
    _save_envelopes(spark, files.filing_envelopes(listed.withColumn("form_type", F.lit("NPORT-P")), AS_OF), "filing-envelopes")
    docs = _t(spark, root, "nport_docs").join(listed, N.FILING, "left_semi")
    parsed = X.parse_filings(docs).stage(scratch_dir(spark, "parsed-filings"))
    rejects = _write_table(spark, X.ingest(parsed)[1], "refused-filings")
    landed = _write_table(spark, X.accepted_positions(parsed, rejects), "landed-holdings")
    positions = N.filing_positions(docs, landed, rejects, _t(spark, root, "holdings_raw"), listed)
    tickers = series.groupBy("series_id").agg(F.min_by("fund_ticker", "cik").alias("fund_ticker"))
    enriched = E.enrich_holdings(positions, _t(spark, root, "id_mappings"), None).drop("fund_ticker").join(tickers, "series_id")
    return N.registrant_outcomes(issuers, series, listed, docs, _write_table(spark, enriched, "enriched-holdings"))


# ---------------------------------------------------------------- mappings

def parse_mapping_responses(spark: SparkSession, root: str) -> DataFrame:
    """Every landed lookup response read as a hit, a miss or an error."""
    return M.parse_mapping_responses(_t(spark, root, "figi_responses")).select(
        "response_id", "identifier_type", "identifier_value", "outcome", "ticker")


def active_mappings(spark: SparkSession, root: str) -> DataFrame:
    """All active identifier mappings, recorded misses included."""
    return M.active_rows(_t(spark, root, "id_mappings")).select(
        "mapping_id", "identifier_type", "identifier_value", "ticker", "has_no_results", "last_fetched_date")


def stale_mappings(spark: SparkSession, root: str) -> DataFrame:
    """Active mappings fetched more than 60 days before the run time."""
    return M.stale_mappings(_t(spark, root, "id_mappings"), AS_OF, 60)


def mapping_stats(spark: SparkSession, root: str) -> DataFrame:
    """Active mapping totals: rows, found, recorded misses and rows per type."""
    return M.mapping_stats(_t(spark, root, "id_mappings"))


def classify_identifiers(spark: SparkSession, root: str) -> DataFrame:
    """Strict CUSIP/ISIN classification of every stored identifier."""
    return M.classify_identifiers(_t(spark, root, "id_mappings"), strict=True)


def _write_table(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as a new table version below the checkpoint root; read it back."""
    path = scratch_dir(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)


# Reference SQL (DuckDB) for the in-place upsert at the run time.
UPSERT_RESULTS_SQL = M.LOOKUP_RESULTS_CTES + r"""
SELECT coalesce(a.t, r.t) AS identifier_type, coalesce(a.v, r.v) AS identifier_value,
       CASE WHEN r.t IS NOT NULL THEN r.new_ticker ELSE a.ticker END AS ticker,
       CASE WHEN r.t IS NOT NULL THEN r.new_ticker IS NULL ELSE a.has_no_results END AS has_no_results,
       CASE WHEN a.mapping_id IS NOT NULL THEN a.start_date ELSE TIMESTAMPTZ '2026-01-01 00:00:00+00' END
         AS start_date,
       CASE WHEN r.t IS NOT NULL THEN TIMESTAMPTZ '2026-01-01 00:00:00+00' ELSE a.last_fetched_date END
         AS last_fetched_date,
       CASE WHEN r.t IS NOT NULL AND a.mapping_id IS NOT NULL THEN 'updated'
            WHEN r.t IS NOT NULL THEN 'inserted' ELSE 'unchanged' END AS action
FROM act a FULL OUTER JOIN (SELECT * FROM res WHERE outcome <> 'error') r ON a.t = r.t AND a.v = r.v
"""

# Reference SQL (DuckDB) for the versioned load of found tickers.
VERSION_RESULTS_SQL = M.LOOKUP_RESULTS_CTES + r"""
SELECT r.t AS identifier_type, r.v AS identifier_value, a.ticker AS old_ticker, r.new_ticker,
       CASE WHEN a.mapping_id IS NULL THEN 'inserted'
            WHEN a.ticker IS NOT DISTINCT FROM r.new_ticker THEN 'unchanged' ELSE 'versioned' END AS action
FROM res r LEFT JOIN act a ON a.t = r.t AND a.v = r.v
WHERE r.new_ticker IS NOT NULL
"""

# Reference SQL (DuckDB) for the refresh of mappings older than 60 days at the run time.
REFRESH_STALE_MAPPINGS_SQL = M.LOOKUP_RESULTS_CTES + r"""
SELECT a.mapping_id, a.identifier_type, a.identifier_value,
       CASE WHEN refresh THEN a.new_ticker ELSE a.ticker END AS ticker,
       CASE WHEN refresh THEN a.new_ticker IS NULL ELSE a.has_no_results END AS has_no_results,
       CASE WHEN refresh THEN TIMESTAMPTZ '2026-01-01 00:00:00+00' ELSE a.last_fetched_date END
         AS last_fetched_date,
       refresh AS refreshed
FROM (SELECT a.*, r.t AS rt, r.new_ticker,
             coalesce(a.last_fetched_date < TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 60 DAY
                      AND r.t IS NOT NULL, false) AS refresh
      FROM act_all a LEFT JOIN res r ON a.t = r.t AND a.v = r.v) a
"""


def upsert_mappings(spark: SparkSession, root: str) -> DataFrame:
    """Latest lookup results recorded in place; writes the new mapping table."""
    mappings = _t(spark, root, "id_mappings")
    upserts = _write_table(spark, M.upsert_mappings(mappings, _t(spark, root, "figi_responses"), AS_OF),
                           "mapping-upserts")
    _write_table(spark, M.apply_upserts(mappings, upserts, AS_OF), "id-mappings")
    return upserts.drop("active_mapping_id")


def version_mappings(spark: SparkSession, root: str) -> DataFrame:
    """Found tickers loaded as versioned history; writes the new mapping history."""
    mappings = _t(spark, root, "id_mappings")
    versions = _write_table(spark, M.version_mappings(mappings, _t(spark, root, "figi_responses"), AS_OF),
                            "mapping-versions")
    _write_table(spark, M.apply_versions(mappings, versions, AS_OF), "id-mappings")
    return versions.drop("active_mapping_id")


# Reference SQL (DuckDB) for ending every active mapping at the run time.
EXPIRE_ALL_MAPPINGS_SQL = r"""
SELECT mapping_id,
       CASE WHEN end_date IS NULL THEN TIMESTAMPTZ '2026-01-01 00:00:00+00' ELSE end_date END AS end_date,
       CASE WHEN end_date IS NULL THEN TIMESTAMPTZ '2026-01-01 00:00:00+00' ELSE updated_at END AS updated_at,
       false AS is_active
FROM id_mappings
"""


def expire_mappings(spark: SparkSession, root: str) -> DataFrame:
    """Every active mapping ended at the run time (a full cache clear)."""
    out = M.expire_mappings(_t(spark, root, "id_mappings"), AS_OF)
    return out.select("mapping_id", "end_date", "updated_at", F.col("end_date").isNull().alias("is_active"))


def refresh_mappings(spark: SparkSession, root: str) -> DataFrame:
    """Stale active mappings refreshed from the latest responses; writes the new table."""
    mappings = _t(spark, root, "id_mappings")
    refreshed = _write_table(spark, M.refresh_mappings(mappings, _t(spark, root, "figi_responses"), AS_OF, 60),
                             "refreshed-mappings")
    _write_table(spark, M.apply_refresh(mappings, refreshed, AS_OF), "id-mappings")
    return refreshed


def mapping_dump_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Write active hits as a flat JSON dump, then read the dump back as rows."""
    from navlake.sources import files
    from navlake.sources.publish import write_documents
    out = scratch_dir(spark, "mapping-dump")
    written = write_documents(files.mapping_dump_fragments(M.dump_pairs(_t(spark, root, "id_mappings"))), out)
    written.write.parquet(f"{out}-status")
    pairs, _ = files.read_mapping_dump(spark, f"{out}/{files.DUMP_KEY}")
    return pairs.select("identifier_value", "ticker")


# ---------------------------------------------------------------- catalog history

def _catalog_rows(spark: SparkSession, root: str) -> DataFrame:
    return C.eligible_rows(_t(spark, root, "fund_classes"), _t(spark, root, "registrants"))


def _histories(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Series and class histories of all listing batches, written as table versions."""
    rows = _catalog_rows(spark, root)
    series = _write_table(spark, C.series_history(rows), "series-history")
    classes = _write_table(spark, C.class_history(rows), "class-history")
    return series, classes


def refresh_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Class history from all listing batches; also writes series history and batch counts."""
    series, classes = _histories(spark, root)
    _write_table(spark, C.batch_outcomes(_catalog_rows(spark, root)), "catalog-batch-outcomes")
    return classes


def merge_series(spark: SparkSession, root: str) -> DataFrame:
    """Series history from all listing batches."""
    return C.series_history(_catalog_rows(spark, root))


def history_stats(spark: SparkSession, root: str) -> DataFrame:
    """Current rows, all rows and change rate of the series and class histories."""
    rows = _catalog_rows(spark, root)
    return C.history_stats(C.series_history(rows), C.class_history(rows))


def current_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Current series of every registrant with their current classes."""
    rows = _catalog_rows(spark, root)
    return C.current_catalog(C.series_history(rows), C.class_history(rows))


def class_history(spark: SparkSession, root: str) -> DataFrame:
    """All class versions, numbered per class in effective order."""
    return C.class_versions(C.class_history(_catalog_rows(spark, root)))


# Reference SQL (DuckDB) for the dry-run counts of both merges.
MERGE_OUTCOMES_SQL = "WITH " + C.CATALOG_HISTORY_DEFS + ", " + M.LOOKUP_RESULTS_DEFS + r""",
fb AS (SELECT arg_min(batch_id, (fetched_at, batch_id)) AS b FROM fund_classes),
b AS (SELECT * FROM r WHERE batch_id = (SELECT b FROM fb)),
vr AS (
  SELECT r.t, r.v, r.new_ticker,
         CASE WHEN a.mapping_id IS NULL THEN 'inserted'
              WHEN a.ticker IS NOT DISTINCT FROM r.new_ticker THEN 'unchanged' ELSE 'versioned' END AS action
  FROM res r LEFT JOIN act a ON a.t = r.t AND a.v = r.v
  WHERE r.new_ticker IS NOT NULL),
vk AS (
  SELECT CASE WHEN NOT ((regexp_full_match(v, '[A-Z0-9]{9}') OR regexp_full_match(v, '[A-Z]{2}[A-Z0-9]{10}'))
                        AND length(new_ticker) BETWEEN 1 AND 20) THEN 'invalid'
              WHEN action = 'inserted' THEN 'loaded' WHEN action = 'versioned' THEN 'updated'
              ELSE 'skipped' END AS kind
  FROM vr)
SELECT 'series' AS entity, 'new' AS action, count(DISTINCT (padded, series_id)) FILTER (WHERE series_ok) AS rows FROM b
UNION ALL SELECT 'series', 'verified', 0
UNION ALL SELECT 'series', 'invalid', count(*) FILTER (WHERE NOT series_ok) FROM b
UNION ALL SELECT 'classes', 'new', count(DISTINCT class_id) FILTER (WHERE series_ok AND class_ok) FROM b
UNION ALL SELECT 'classes', 'updated', 0
UNION ALL SELECT 'classes', 'verified', 0
UNION ALL SELECT 'classes', 'invalid', count(*) FILTER (WHERE NOT (series_ok AND class_ok)) FROM b
UNION ALL SELECT 'mappings', k, count(kind) FROM (VALUES ('loaded'), ('updated'), ('skipped'), ('invalid')) l(k)
          LEFT JOIN vk ON vk.kind = l.k GROUP BY k
"""


def merge_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Dry-run counts: the first listing batch on an empty catalog, and a mapping load."""
    first = C.first_batch(_t(spark, root, "fund_classes"))
    catalog = C.first_batch_outcomes(C.eligible_rows(first, _t(spark, root, "registrants")))
    versions = M.version_mappings(_t(spark, root, "id_mappings"), _t(spark, root, "figi_responses"), AS_OF)
    return catalog.unionByName(M.version_outcomes(versions))


def merge_new_listings(spark: SparkSession, root: str) -> DataFrame:
    """Each series' newest listing merged into the history of all older ones.

    Writes the stored history, then the class and series histories after the
    merge; returns what the merge did to each listed class.
    """
    classes, registrants = _t(spark, root, "fund_classes"), _t(spark, root, "registrants")
    newest = classes.groupBy("series_id").agg(F.max(F.struct("fetched_at", "batch_id"))["batch_id"].alias("newest"))
    rows = C.eligible_rows(classes.join(newest, "series_id"), registrants)
    is_new = F.col("batch_id") == F.col("newest")
    history = _write_table(spark, C.class_history(rows.where(~is_new)), "class-history")
    series = _write_table(spark, C.series_history(rows.where(~is_new)), "series-history")
    merged = _write_table(spark, C.merge_listings(history, rows.where(is_new)), "merged-listings")
    _write_table(spark, C.apply_listings(history, merged), "class-history")
    _write_table(spark, C.merge_series_batch(series, rows.where(is_new)), "series-history")
    return merged.drop("series_id")


# ---------------------------------------------------------------- ledger

def report_stats(spark: SparkSession, root: str) -> DataFrame:
    """Ledger row counts: total, by form type, by download and processing status."""
    from navlake.operators import ledger as G
    return G.report_stats(_t(spark, root, "filing_ledger"))


def latest_report(spark: SparkSession, root: str) -> DataFrame:
    """The latest ledger filing of each series and form type."""
    from navlake.operators import ledger as G
    return G.latest_report(_t(spark, root, "filing_ledger"))


def reports_for_series(spark: SparkSession, root: str, series_id: str, form_type: str | None = None) -> DataFrame:
    """All ledger filings of one series (optionally one form type), newest first."""
    from navlake.operators import ledger as G
    return G.reports_for_series(_t(spark, root, "filing_ledger"), series_id, form_type)


def stage_worklist(spark: SparkSession, root: str) -> DataFrame:
    """Filings waiting for download, over the whole ledger."""
    from navlake.operators import ledger as G
    return G.stage_worklist(_t(spark, root, "filing_ledger"), "download")


def plan_downloads(spark: SparkSession, root: str) -> DataFrame:
    """Pending downloads with CIK, CIK source and the URLs an outside fetcher needs."""
    from navlake.operators import ledger as G
    return G.plan_downloads(_t(spark, root, "filing_ledger"), _t(spark, root, "fund_classes"))


def resolve_filing_ciks(spark: SparkSession, root: str) -> DataFrame:
    """The registrant of every filing in the ledger, in a run over the first registrant of the seed list."""
    from navlake.operators import ledger as G
    run = _t(spark, root, "registrants").orderBy("seed_order").limit(1)
    return G.resolve_filing_ciks(_t(spark, root, "filing_ledger"), _t(spark, root, "fund_classes"), run)


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per active issuer: series, filings, downloaded, processed and success; plus totals."""
    from navlake.operators import ledger as G
    issuers = R.active_issuers(_t(spark, root, "registrants"))
    return G.run_summary(issuers, _t(spark, root, "fund_classes"), _t(spark, root, "filing_ledger"))


# Reference SQL (DuckDB) for the first 3 series per registrant and first 3 filings per series.
FIRST_3_PER_PARENT_SQL = r"""
WITH cb AS (
  SELECT *, first_value(batch_id) OVER (PARTITION BY cik ORDER BY fetched_at DESC, batch_id DESC) AS lb
  FROM fund_classes),
s AS (SELECT cik, series_id, min(listing_pos) AS first_pos FROM cb WHERE batch_id = lb GROUP BY cik, series_id),
sp AS (
  SELECT cik AS parent, series_id AS child,
         CAST(row_number() OVER (PARTITION BY cik ORDER BY first_pos, series_id) AS INTEGER) AS pos
  FROM s),
k AS (SELECT series_id, accession_number, max(filing_date) AS filing_date FROM filing_ledger GROUP BY ALL),
fp AS (
  SELECT series_id AS parent, accession_number AS child,
         CAST(row_number() OVER (PARTITION BY series_id
                                 ORDER BY filing_date DESC NULLS LAST, accession_number DESC) AS INTEGER)
           AS pos
  FROM k)
SELECT * FROM sp WHERE pos <= 3
UNION ALL
SELECT * FROM fp WHERE pos <= 3
"""


def limit_per_parent(spark: SparkSession, root: str) -> DataFrame:
    """First 3 series per registrant and first 3 filings per series, in listing order."""
    from navlake.operators import ledger as G
    series = L.first_series_per_cik(_t(spark, root, "fund_classes"), 3)
    filings = G.first_filings_per_series(_t(spark, root, "filing_ledger"), 3)
    return series.unionByName(filings)


def discover_filings(spark: SparkSession, root: str) -> DataFrame:
    """Filings listed on landed pages upserted into the ledger; writes the new ledger."""
    from navlake.operators import ledger as G
    from navlake.sources import pages as P
    listed = P.parse_filing_pages(_t(spark, root, "edgar_pages"), "NPORT-P")
    w = F.row_number().over(Window.partitionBy("series_id", "accession_number", "form_type")
                            .orderBy(F.col("fetched_at").desc(), F.col("page_id").desc()))
    cand = listed.withColumn("_r", w).where("_r = 1").select(
        "series_id", "accession_number", "form_type",
        F.try_to_date("filing_date").alias("filing_date"), F.try_to_date("report_date").alias("report_date"),
        F.to_json(F.struct(F.lit("structured").alias("parse_method"), F.col("cells").alias("raw_data")))
        .alias("report_metadata"),
        F.to_json(F.struct("accession_number", "form_type", "filing_date", "report_date",
                           F.col("link_cik").alias("cik"), F.col("cells").alias("raw_data"))).alias("raw_data"))
    ledger = _write_table(spark, G.upsert_reports(_t(spark, root, "filing_ledger"), cand, AS_OF), "filing-ledger")
    return ledger.select("series_id", "accession_number", "form_type", "filing_date", "report_date",
                         "download_status", "processing_status", "is_new")


def record_filing_metadata(spark: SparkSession, root: str) -> DataFrame:
    """What listing pages say of each filing; writes the ledger with it as metadata and raw data."""
    from navlake.operators import ledger as G
    from navlake.sources import pages as P
    ledger = _t(spark, root, "filing_ledger")
    listed = _write_table(spark, P.listed_filing_metadata(_t(spark, root, "edgar_pages"), "NPORT-P"), "filing-metadata")
    listed = listed.withColumn("form_type", F.lit("NPORT-P"))
    told = ["parse_method", "cells", "link_text"]
    found = listed.select(
        *G.LEDGER_KEY, F.try_to_date("filing_date").alias("filing_date"), F.try_to_date("report_date").alias("report_date"),
        F.to_json(F.struct(*told)).alias("report_metadata"),
        F.to_json(F.struct("accession_number", "form_type", "filing_date", "report_date", F.col("link_cik").alias("cik"), *told))
        .alias("raw_data"))
    _write_table(spark, G.upsert_reports(ledger, found, AS_OF), "filing-ledger")
    known = ledger.select(*G.LEDGER_KEY).distinct().withColumn("known", F.lit(True))
    return listed.join(known, G.LEDGER_KEY, "left").select(
        "series_id", "accession_number", *told, F.col("known").isNotNull().alias("in_ledger"))


# ---------------------------------------------------------------- registry

def seed_registry(spark: SparkSession, root: str) -> DataFrame:
    """Providers and issuers seeded from the ordered registrant list; writes both tables."""
    providers, issuers = R.seed_registry(_t(spark, root, "registrants"), AS_OF)
    _write_table(spark, providers, "providers")
    written = _write_table(spark, issuers, "issuers")
    return written.select("cik", "provider_name", "company_name", "is_active", "skipped")


def remove_from_registry(spark: SparkSession, root: str, ciks: list[str], provider_names: list[str]) -> DataFrame:
    """Seeded registry after removing the given issuers (by CIK) and providers (by name)."""
    providers, issuers = R.seed_registry(_t(spark, root, "registrants"), AS_OF)
    kept_providers, kept_issuers = R.remove_from_registry(providers, issuers, ciks, provider_names)
    _write_table(spark, kept_providers, "providers")
    written = _write_table(spark, kept_issuers, "issuers")
    return written.select("cik", "provider_name", "company_name")


# ---------------------------------------------------------------- pages

def parse_series_pages(spark: SparkSession, root: str) -> DataFrame:
    """Listed series and share classes of every landed series page."""
    from navlake.sources import pages as P
    return P.parse_series_pages(_t(spark, root, "edgar_pages"))


def recover_series_ids(spark: SparkSession, root: str) -> DataFrame:
    """Series ids visible in series pages that have no parseable table."""
    from navlake.sources import pages as P
    return P.recover_series_ids(_t(spark, root, "edgar_pages"))


def parse_filing_pages(spark: SparkSession, root: str) -> DataFrame:
    """Listed NPORT-P filings (amendments included) of every landed filing page."""
    from navlake.sources import pages as P
    return P.parse_filing_pages(_t(spark, root, "edgar_pages"), "NPORT-P").drop("fetched_at", "cells", "link_cik")


def recover_filing_links(spark: SparkSession, root: str) -> DataFrame:
    """Archive links naming NPORT-P on filing pages with no parseable row."""
    from navlake.sources import pages as P
    return P.recover_filing_links(_t(spark, root, "edgar_pages"), "NPORT-P").drop("fetched_at", "link_text")


def pick_filing_document(spark: SparkSession, root: str) -> DataFrame:
    """The XML document and CIK folder to fetch for every landed filing index."""
    from navlake.sources import pages as P
    return P.pick_filing_document(_t(spark, root, "edgar_pages"))


def next_page_worklist(spark: SparkSession, root: str) -> DataFrame:
    """Registrants whose series listing needs another page, and its offset."""
    from navlake.sources import pages as P
    further = _write_table(spark, P.pages_linking_further(_t(spark, root, "edgar_pages")), "pages-linking-further")
    return P.next_page_worklist(further, 500)


def flatten_submissions(spark: SparkSession, root: str) -> DataFrame:
    """Portfolio filings listed in every landed submissions document."""
    from navlake.sources import pages as P
    return P.flatten_submissions(_t(spark, root, "submissions"))


# ---------------------------------------------------------------- publishing

def holdings_documents(spark: SparkSession, root: str) -> DataFrame:
    """One JSON document (metadata + ordered holdings) per filing snapshot."""
    from navlake.plans import publish as P
    # A document is made by one task, so its positions go there at once.
    holdings = _t(spark, root, "holdings_raw").repartition("source_file")
    return P.holdings_documents(E.enrich_holdings(holdings, _t(spark, root, "id_mappings"), _t(spark, root, "fund_classes")), AS_OF)


def _latest_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Enriched positions of each published fund's latest snapshot only.

    The latest snapshots are chosen from a narrow per-filing table first, so
    only their positions are enriched and rendered.
    """
    holdings = _t(spark, root, "holdings_raw")
    header = ["source_file", "series_id", "report_period_date", "accession_number"]
    snaps = holdings.select(*header).distinct().join(L.fund_tickers(_t(spark, root, "fund_classes")), "series_id")
    latest = S.latest_snapshots(snaps).select("source_file")
    chosen = holdings.join(F.broadcast(latest), "source_file", "left_semi")
    enriched = E.enrich_holdings(chosen, _t(spark, root, "id_mappings"), _t(spark, root, "fund_classes"))
    return _write_table(spark, enriched, "latest-enriched")


def publish_latest_holdings(spark: SparkSession, root: str) -> DataFrame:
    """Each published fund's latest enriched portfolio written to its fixed path."""
    from navlake.plans import publish as P
    out = scratch_dir(spark, "published")
    status = P.publish_latest(_latest_enriched(spark, root), out, AS_OF)
    return _write_table(spark, status, "publish-status")


def update_published_funds(spark: SparkSession, root: str) -> DataFrame:
    """Newly landed filings added to the stored holdings; only funds whose latest portfolio changes are published again.

    Stored positions are read once, for the table of filings that later
    landings only add to.  All else works on that table and the landed
    positions, which are stored beside the earlier ones (``publish.fold_in``
    reads both as one).  Also writes the refused filings and the renewed summary.
    """
    from navlake.plans import publish as P
    from navlake.sources import filings as X
    from navlake.sources.publish import write_documents
    classes = _t(spark, root, "fund_classes")
    before = _write_table(spark, H.fund_metrics(_t(spark, root, "holdings_raw")), "stored-filings")
    parsed = _staged_filings(spark, root)
    rejects = _write_table(spark, X.ingest(parsed)[1], "refused-filings")
    landed = _write_table(spark, X.accepted_positions(parsed, rejects), "landed-holdings")
    now = _write_table(spark, P.merge_filings(before, landed), "stored-filings")
    renewed = _write_table(spark, P.renewed_funds(before, now, landed, L.fund_tickers(classes)), "renewed-funds")
    out = scratch_dir(spark, "published")
    enriched = _write_table(spark, E.enrich_holdings(landed.join(renewed, "source_file", "left_semi"),
                                                     _t(spark, root, "id_mappings"), classes), "renewed-holdings")
    _write_table(spark, P.publish_latest(enriched, out, AS_OF), "publish-status")
    summary = _write_table(spark, S.summarize_filings(now, classes, _t(spark, root, "registrants")), "fund-summary")
    _write_table(spark, write_documents(S.summary_fragments(summary, AS_OF), out), "publish-status")
    return renewed


def list_artifacts(spark: SparkSession, root: str) -> DataFrame:
    """Files published into an empty root, with relative key and size."""
    from navlake.plans import publish as P
    from navlake.sources import files
    out = scratch_dir(spark, "published")
    _write_table(spark, P.publish_latest(_latest_enriched(spark, root), out, AS_OF), "publish-status")
    return files.list_artifacts(spark, out)


def parse_artifact_names(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot columns read back from the raw and enriched CSV file names."""
    from navlake.plans import publish as P
    return P.parse_artifact_names(P.artifact_names(_enriched(spark, root, columns=[]), AS_OF))


def top_holdings_by_weight(spark: SparkSession, root: str, source_file: str, n: int = 20,
                           tickers: list[str] | None = None) -> DataFrame:
    """Display list of one filing: its n heaviest positions, or every listed ticker."""
    from navlake.plans import publish as P
    holdings = _t(spark, root, "holdings_raw").where(F.col("source_file") == source_file)
    enriched = E.enrich_holdings(holdings, _t(spark, root, "id_mappings"), _t(spark, root, "fund_classes"),
                                 columns=["percent_value", "value_usd"])
    return P.top_holdings_by_weight(enriched, source_file, n=n, tickers=tickers)


def _save_envelopes(spark: SparkSession, envelopes: DataFrame, label: str) -> str:
    """Write each ``doc`` to the file ``key`` below a new folder, and return the folder."""
    from navlake.sources.publish import single_document, write_documents
    out = scratch_dir(spark, label)
    columns = single_document(F.col("doc"), "")
    columns["key"] = F.col("key")
    fragments = envelopes.select(*[v.alias(k) for k, v in columns.items()])
    _write_table(spark, write_documents(fragments, out), f"{label}-status")
    return out


# Reference SQL (DuckDB) for the rows read back from the saved series envelopes.
CATALOG_ENVELOPE_ROWS_SQL = r"""
WITH cb AS (
  SELECT *, first_value(batch_id) OVER (PARTITION BY cik ORDER BY fetched_at DESC, batch_id DESC) AS lb
  FROM fund_classes),
l AS (SELECT DISTINCT * FROM cb WHERE batch_id = lb),
s AS (SELECT cik, series_id, min(listing_pos) AS first_pos FROM l GROUP BY cik, series_id),
sp AS (
  SELECT *, row_number() OVER (PARTITION BY cik ORDER BY first_pos, series_id) - 1 AS series_pos,
         count(*) OVER (PARTITION BY cik) AS total_series
  FROM s)
SELECT l.cik, sp.total_series, l.series_id, CAST(sp.series_pos AS INTEGER) AS series_pos,
       CAST(row_number() OVER (PARTITION BY l.cik, l.series_id
                               ORDER BY listing_pos, class_id NULLS FIRST, class_name NULLS FIRST,
                                        ticker NULLS FIRST) - 1 AS INTEGER) AS class_pos,
       class_id, class_name, ticker
FROM l JOIN sp USING (cik, series_id)
"""


def catalog_envelopes(spark: SparkSession, root: str) -> DataFrame:
    """Series listings saved as one envelope per registrant, read back as rows."""
    from navlake.sources import files
    latest = L.latest_batch(_t(spark, root, "fund_classes"), by="cik").distinct()
    envelopes = files.series_envelopes(latest, AS_OF).withColumn("key", F.format_string("series/%s_series.json", "cik"))
    out = _save_envelopes(spark, envelopes, "series-envelopes")
    return files.read_envelopes(spark, f"{out}/series").select(
        "cik", "total_series", "series_id", "series_pos", "class_pos", "class_id", "class_name", "ticker")


# Reference SQL (DuckDB): what the CSV round trip must give back, the distinct input rows.
HOLDINGS_CSV_ROUNDTRIP_SQL = r"""
SELECT DISTINCT source_file, holding_pos, cusip, isin, value_usd, name,
       CASE WHEN report_period_date IS NULL OR report_period_date = '' THEN 'unknown'
            ELSE report_period_date END AS file_folder
FROM holdings_raw
"""


def filing_envelopes(spark: SparkSession, root: str) -> DataFrame:
    """Filings listed on the landed pages saved as one envelope per series, read back as rows."""
    from navlake.sources import files
    from navlake.sources import pages as P
    listed = P.parse_filing_pages(_t(spark, root, "edgar_pages"), "NPORT-P")
    out = _save_envelopes(spark, files.filing_envelopes(listed, AS_OF), "filing-envelopes")
    return files.read_filing_envelopes(spark, f"{out}/filings")


def holdings_csv_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Holdings written as quoted CSV snapshots by cik/series/report date and read back."""
    from navlake.sources import files
    raw = H.distinct_snapshots(_t(spark, root, "holdings_raw"))
    layout = ["cik", "series_id", "report_period_date"]
    out = scratch_dir(spark, "holdings-csv")
    files.write_holdings_csv(raw, out, layout, laid_out=True, compression="gzip")
    back = files.read_holdings_csv(spark, out, raw.columns, layout)
    return back.select("source_file", F.col("holding_pos").cast("long").alias("holding_pos"), "cusip", "isin",
                       "value_usd", "name", F.col("report_period_date_folder").alias("file_folder"))



# ---------------------------------------------------------------- streaming

def stream_ingest_filings(spark: SparkSession, root: str) -> DataFrame:
    """Landed filings ingested as a stream (run twice: the restart adds nothing)."""
    from navlake.streaming import ingest as I
    out = scratch_dir(spark, "stream-ingest")
    args = (spark, root, "nport_docs.parquet", _t(spark, root, "id_mappings"),
            _t(spark, root, "fund_classes"), f"{out}/data", f"{out}/checkpoint")
    I.run_ingest(*args)
    I.run_ingest(*args)
    return I.read_status(spark, f"{out}/data")


def stream_status_events(spark: SparkSession, root: str) -> DataFrame:
    """Status events applied to the ledger as a stream (a restart applies nothing twice)."""
    from navlake.streaming import status as T
    out = scratch_dir(spark, "stream-status")
    ledger = _t(spark, root, "filing_ledger")
    for _ in range(2):
        T.run_status_stream(spark, root, "status_events.parquet", ledger, f"{out}/data", f"{out}/checkpoint")
    return T.current_ledger(spark, ledger, f"{out}/data").select(
        "series_id", "accession_number", "form_type", "download_status", "processing_status", "file_paths",
        "error_message", "last_processed_at")


# ---------------------------------------------------------------- audit

def audit_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Violations of the catalog's integrity rules across the landed tables."""
    from navlake.operators import audit as A
    return A.audit_constraints(_t(spark, root, "registrants"), _t(spark, root, "id_mappings"),
                               _t(spark, root, "filing_ledger"), _t(spark, root, "fund_classes"))
