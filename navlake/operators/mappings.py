"""Identifier-to-ticker mappings: lookups, statistics and table versions.

The mapping table keeps a validity interval per row (``start_date``,
``end_date``; null end = active) and records misses (``has_no_results``).
Identifiers are compared stripped and upper-cased, and the type ignoring
case.  Merges are pure functions from the old table (and new responses) to
the new table: each is a join on the normalised identifier, so it scales
with the table and never iterates on the driver.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from navlake.functions.columns import norm_id

RESPONSE_SCHEMA = ("array<struct<data:array<struct<ticker:string,marketSector:string,"
                   "exchCode:string,securityType2:string>>,warning:string>>")
EQUITY_SECTORS = ["Equity", "Corp"]
ISIN_SECURITY_TYPES = ["Common Stock", "Equity"]

KEY = ["id_type", "id_value"]


def _keyed(df: DataFrame) -> DataFrame:
    return df.withColumns({"id_type": norm_id("identifier_type"), "id_value": norm_id("identifier_value")})


def _keys_frame(spark: SparkSession, keys: Iterable[tuple[str, str]]) -> DataFrame:
    rows = [(t.strip().upper(), v.strip().upper()) for t, v in keys]
    return spark.createDataFrame(rows, "id_type string, id_value string").distinct()


# ---------------------------------------------------------------- responses

def parse_mapping_responses(responses: DataFrame) -> DataFrame:
    """Each landed lookup response as 'hit' (with ticker), 'miss' or 'error'.

    The first candidate of the first result's ``data`` list with a ticker,
    an equity or corporate sector and a US listing wins; an ISIN lookup also
    needs a common-stock or equity security type.
    """
    parsed = F.from_json("body", RESPONSE_SCHEMA)
    is_isin = norm_id("identifier_type") == "ISIN"

    def good(c: Column) -> Column:
        ok = (F.coalesce(c["ticker"], F.lit("")) != "") & c["marketSector"].isin(EQUITY_SECTORS) & (c["exchCode"] == "US")
        return ok & (~is_isin | c["securityType2"].isin(ISIN_SECURITY_TYPES))

    rows = responses.withColumn("_p", F.when(F.col("body").rlike(r"(?s)^\s*\[.*\]\s*\z"), parsed))
    candidates = F.get(F.col("_p"), 0)["data"]
    ticker = F.get(F.filter(F.coalesce(candidates, F.array()), good), 0)["ticker"]
    ok = (F.col("status") == 200) & F.col("_p").isNotNull()
    return rows.select(
        "response_id", "identifier_type", "identifier_value",
        F.when(~ok, F.lit("error")).when(ticker.isNotNull(), F.lit("hit")).otherwise(F.lit("miss")).alias("outcome"),
        F.when(ok, ticker).alias("ticker"),
        "received_at", "status",
    )


def latest_results(responses: DataFrame) -> DataFrame:
    """Per normalised identifier, its latest status-200 response as a result.

    ``ticker`` is null for a miss.  Non-200 responses change nothing.
    """
    parsed = _keyed(parse_mapping_responses(responses)).where(F.col("status") == 200)
    best = F.max_by(F.struct("ticker", "outcome", "response_id"), F.struct("received_at", "response_id"))
    out = parsed.groupBy(*KEY).agg(best.alias("r"))
    return out.select(*KEY, F.col("r.ticker").alias("new_ticker"), F.col("r.outcome").alias("outcome"))


# ---------------------------------------------------------------- queries

def active_rows(mappings: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Rows with a null end date (misses included), optionally only for ``keys``."""
    active = _keyed(mappings).where(F.col("end_date").isNull())
    if keys is not None:
        active = active.join(keys, KEY, "left_semi")
    return active.drop(*KEY)


def active_per_identifier(mappings: DataFrame) -> DataFrame:
    """The one active row of each identifier: latest fetch, then greatest id."""
    active = _keyed(mappings).where(F.col("end_date").isNull())
    w = Window.partitionBy(*KEY).orderBy(F.col("last_fetched_date").desc(), F.col("mapping_id").desc())
    return active.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")


def stale_mappings(mappings: DataFrame, as_of, max_age_days: int = 60) -> DataFrame:
    """Active rows last fetched strictly before ``as_of`` minus the age."""
    now = F.lit(as_of).cast("timestamp")
    bound = now - F.make_dt_interval(days=F.lit(max_age_days))
    rows = mappings.where(F.col("end_date").isNull() & (F.col("last_fetched_date") < bound))
    age = F.floor((F.unix_micros(now) - F.unix_micros("last_fetched_date")) / F.lit(86_400_000_000)).cast("long")
    return rows.select("mapping_id", "identifier_type", "identifier_value", "last_fetched_date", age.alias("age_days"))


def mapping_stats(mappings: DataFrame) -> DataFrame:
    """Totals over active rows: rows, found tickers, recorded misses, rows per type."""
    active = mappings.where(F.col("end_date").isNull())
    per_type = active.groupBy("identifier_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(~F.col("has_no_results") & F.col("ticker").isNotNull()).alias("found"),
        F.count_if(F.col("has_no_results")).alias("misses"),
    )
    return per_type.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total"),
        F.coalesce(F.sum("found"), F.lit(0)).cast("long").alias("found"),
        F.coalesce(F.sum("misses"), F.lit(0)).cast("long").alias("misses"),
        F.coalesce(F.map_from_entries(F.collect_list(F.struct("identifier_type", "n"))),
                   F.create_map().cast("map<string,bigint>")).alias("by_type"),
    )


def classify_identifiers(mappings: DataFrame, strict: bool = True) -> DataFrame:
    """Classify each identifier as CUSIP or ISIN, or reject it with a reason."""
    value = norm_id("identifier_value")
    if strict:
        cusip, isin = value.rlike(r"^[A-Z0-9]{9}\z"), value.rlike(r"^[A-Z]{2}[A-Z0-9]{10}\z")
    else:
        cusip, isin = F.length(value) == 9, F.length(value) == 12
    kind = F.when(cusip, F.lit("CUSIP")).when(isin, F.lit("ISIN"))
    t = F.col("ticker")
    empty = t.isNull() | (t == "")
    ticker_ok = F.when(empty, F.coalesce(F.col("has_no_results"), F.lit(False))).otherwise(F.length(t) <= 20)
    reason = F.when(kind.isNull(), F.lit("bad_identifier")).when(~ticker_ok, F.lit("bad_ticker"))
    return mappings.select("mapping_id", value.alias("value"),
                           F.when(reason.isNull(), kind).alias("kind"), reason.alias("reason"))


# ---------------------------------------------------------------- merges

def _with_new_ids(new_rows: DataFrame, mappings: DataFrame, order: list[str]) -> DataFrame:
    """Give new rows unique mapping ids above the table's greatest one.

    Ids come from ``monotonically_increasing_id`` over the rows sorted by
    identifier: unique and increasing without moving the rows to one task
    (they need not be consecutive).
    """
    top = mappings.agg(F.coalesce(F.max("mapping_id"), F.lit(-1))).scalar()
    ordered = new_rows.orderBy(*order).withColumn("_seq", F.monotonically_increasing_id())
    return ordered.withColumn("mapping_id", (top + 1 + F.col("_seq")).cast("long")).drop("_seq")


def upsert_mappings(mappings: DataFrame, responses: DataFrame, as_of, skip_unchanged: bool = False) -> DataFrame:
    """In-place update of each identifier's active row from its latest result.

    An unreadable latest response is no result.
    One row per normalised identifier with an active row or a result, with
    ``action`` 'updated', 'inserted' or 'unchanged'.  With ``skip_unchanged``
    a result that repeats the active row (same ticker and miss flag) leaves
    the row untouched, fetch time included, as a bulk loader does.
    """
    now = F.lit(as_of).cast("timestamp")
    active = active_per_identifier(mappings).select(
        *KEY, "mapping_id", "ticker", "has_no_results", "start_date", "last_fetched_date")
    results = latest_results(responses).where("outcome <> 'error'")
    j = active.join(results, KEY, "full_outer")
    has_row = F.col("mapping_id").isNotNull()
    has_result = F.col("outcome").isNotNull()
    if skip_unchanged:
        same = (has_row & F.col("ticker").eqNullSafe(F.col("new_ticker"))
                & F.col("has_no_results").eqNullSafe(F.col("new_ticker").isNull()))
        has_result = has_result & ~same
    return j.select(
        F.col("id_type").alias("identifier_type"), F.col("id_value").alias("identifier_value"),
        F.when(has_result, F.col("new_ticker")).otherwise(F.col("ticker")).alias("ticker"),
        F.when(has_result, F.col("new_ticker").isNull()).otherwise(F.col("has_no_results")).alias("has_no_results"),
        F.when(has_row, F.col("start_date")).otherwise(now).alias("start_date"),
        F.when(has_result, now).otherwise(F.col("last_fetched_date")).alias("last_fetched_date"),
        F.when(has_result & has_row, F.lit("updated")).when(has_result, F.lit("inserted"))
        .otherwise(F.lit("unchanged")).alias("action"),
        F.col("mapping_id").alias("active_mapping_id"),
    )


def apply_upserts(mappings: DataFrame, upserts: DataFrame, as_of) -> DataFrame:
    """The new mapping table after ``upsert_mappings``: other rows unchanged."""
    now = F.lit(as_of).cast("timestamp")
    updated = upserts.where(F.col("action") == "updated").select(
        F.col("active_mapping_id").alias("mapping_id"), F.col("ticker").alias("u_ticker"),
        F.col("has_no_results").alias("u_miss"))
    base = mappings.join(updated, "mapping_id", "left")
    hit = F.col("u_miss").isNotNull()
    kept = base.select(
        "mapping_id", "identifier_type", "identifier_value",
        F.when(hit, F.col("u_ticker")).otherwise(F.col("ticker")).alias("ticker"),
        F.when(hit, F.col("u_miss")).otherwise(F.col("has_no_results")).alias("has_no_results"),
        "start_date", "end_date",
        F.when(hit, now).otherwise(F.col("last_fetched_date")).alias("last_fetched_date"),
        "created_at",
        F.when(hit, now).otherwise(F.col("updated_at")).alias("updated_at"),
    )
    inserted = _with_new_ids(upserts.where(F.col("action") == "inserted"), mappings,
                             ["identifier_type", "identifier_value"]).select(
        "mapping_id", "identifier_type", "identifier_value", "ticker", "has_no_results",
        now.alias("start_date"), F.lit(None).cast("timestamp").alias("end_date"), now.alias("last_fetched_date"),
        now.alias("created_at"), now.alias("updated_at"))
    return kept.unionByName(inserted)


def version_mappings(mappings: DataFrame, responses: DataFrame, as_of) -> DataFrame:
    """Versioned load of found tickers: a changed ticker ends the active row."""
    active = active_per_identifier(mappings).select(*KEY, "mapping_id", "ticker")
    pairs = latest_results(responses).where(F.col("new_ticker").isNotNull())
    j = pairs.join(active, KEY, "left")
    action = (F.when(F.col("mapping_id").isNull(), F.lit("inserted"))
              .when(F.col("ticker").eqNullSafe(F.col("new_ticker")), F.lit("unchanged"))
              .otherwise(F.lit("versioned")))
    return j.select(F.col("id_type").alias("identifier_type"), F.col("id_value").alias("identifier_value"),
                    F.col("ticker").alias("old_ticker"), "new_ticker", action.alias("action"),
                    F.col("mapping_id").alias("active_mapping_id"))


def apply_versions(mappings: DataFrame, versions: DataFrame, as_of) -> DataFrame:
    """The new mapping history: versioned rows ended, new active rows opened."""
    now = F.lit(as_of).cast("timestamp")
    ended = versions.where(F.col("action") == "versioned").select(
        F.col("active_mapping_id").alias("mapping_id"), F.lit(True).alias("_end"))
    base = mappings.join(ended, "mapping_id", "left")
    close = F.coalesce(F.col("_end"), F.lit(False))
    kept = base.withColumns({
        "end_date": F.when(close, now).otherwise(F.col("end_date")),
        "updated_at": F.when(close, now).otherwise(F.col("updated_at")),
    }).drop("_end")
    opened = _with_new_ids(versions.where(F.col("action") != "unchanged"), mappings,
                           ["identifier_type", "identifier_value"]).select(
        "mapping_id", "identifier_type", "identifier_value", F.col("new_ticker").alias("ticker"),
        F.lit(False).alias("has_no_results"), now.alias("start_date"),
        F.lit(None).cast("timestamp").alias("end_date"), now.alias("last_fetched_date"),
        now.alias("created_at"), now.alias("updated_at"))
    return kept.select(*opened.columns).unionByName(opened)


def expire_mappings(mappings: DataFrame, as_of, keys: DataFrame | None = None) -> DataFrame:
    """Soft delete: end the selected (or all) active rows at ``as_of``."""
    now = F.lit(as_of).cast("timestamp")
    rows = _keyed(mappings)
    if keys is None:
        chosen = F.lit(True)
    else:
        rows = rows.join(keys.withColumn("_sel", F.lit(True)), KEY, "left")
        chosen = F.coalesce(F.col("_sel"), F.lit(False))
    hit = chosen & F.col("end_date").isNull()
    out = rows.withColumns({
        "end_date": F.when(hit, now).otherwise(F.col("end_date")),
        "updated_at": F.when(hit, now).otherwise(F.col("updated_at")),
    })
    return out.select(*mappings.columns)


def refresh_mappings(mappings: DataFrame, responses: DataFrame, as_of, max_age_days: int = 60) -> DataFrame:
    """Apply the latest results to stale active rows only; one row per active row."""
    now = F.lit(as_of).cast("timestamp")
    bound = now - F.make_dt_interval(days=F.lit(max_age_days))
    active = _keyed(mappings).where(F.col("end_date").isNull())
    j = active.join(latest_results(responses), KEY, "left")
    refresh = (F.col("last_fetched_date") < bound) & F.col("outcome").isNotNull()
    return j.select(
        "mapping_id", "identifier_type", "identifier_value",
        F.when(refresh, F.col("new_ticker")).otherwise(F.col("ticker")).alias("ticker"),
        F.when(refresh, F.col("new_ticker").isNull()).otherwise(F.col("has_no_results")).alias("has_no_results"),
        F.when(refresh, now).otherwise(F.col("last_fetched_date")).alias("last_fetched_date"),
        F.coalesce(refresh, F.lit(False)).alias("refreshed"),
    )


def apply_refresh(mappings: DataFrame, refreshed: DataFrame, as_of) -> DataFrame:
    """The new mapping table after ``refresh_mappings``: all rows and columns, only refreshed ones changed."""
    now = F.lit(as_of).cast("timestamp")
    changed = refreshed.where("refreshed").select(
        "mapping_id", F.struct("ticker", "has_no_results").alias("_new")).dropDuplicates(["mapping_id"])
    hit = F.col("_new").isNotNull() & F.col("end_date").isNull()
    return mappings.join(changed, "mapping_id", "left").withColumns({
        "ticker": F.when(hit, F.col("_new.ticker")).otherwise(F.col("ticker")),
        "has_no_results": F.when(hit, F.col("_new.has_no_results")).otherwise(F.col("has_no_results")),
        "last_fetched_date": F.when(hit, now).otherwise(F.col("last_fetched_date")),
        "updated_at": F.when(hit, now).otherwise(F.col("updated_at")),
    }).select(*mappings.columns)


def dump_pairs(mappings: DataFrame) -> DataFrame:
    """Active hits as (identifier_value, ticker), one per normalised value."""
    hits = _keyed(mappings).where(F.col("end_date").isNull() & ~F.col("has_no_results") & F.col("ticker").isNotNull())
    best = F.max_by("ticker", F.struct("last_fetched_date", "mapping_id"))
    return hits.groupBy(F.col("id_value").alias("identifier_value")).agg(best.alias("ticker"))


def keys_of(spark: SparkSession, keys: Iterable[tuple[str, str]]) -> DataFrame:
    """A small frame of normalised (type, value) keys for the key filters."""
    return _keys_frame(spark, keys)



def version_outcomes(versions: DataFrame) -> DataFrame:
    """Dry-run counts of a versioned load: loaded, updated, skipped, invalid.

    Pairs whose identifier or ticker fails the strict classification count
    as invalid and not under the other actions.
    """
    value = norm_id("identifier_value")
    ok_id = value.rlike(r"^[A-Z0-9]{9}\z") | value.rlike(r"^[A-Z]{2}[A-Z0-9]{10}\z")
    ok_ticker = (F.length("new_ticker") >= 1) & (F.length("new_ticker") <= 20)
    labelled = versions.withColumn("kind", F.when(~(ok_id & ok_ticker), F.lit("invalid")).otherwise(
        F.when(F.col("action") == "inserted", F.lit("loaded"))
        .when(F.col("action") == "versioned", F.lit("updated")).otherwise(F.lit("skipped"))))
    counts = labelled.groupBy("kind").count()
    actions = versions.sparkSession.createDataFrame(
        [("loaded",), ("updated",), ("skipped",), ("invalid",)], "kind string")
    return actions.join(counts, "kind", "left").select(
        F.lit("mappings").alias("entity"), F.col("kind").alias("action"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("rows"))


# Reference SQL (DuckDB) for the stale active mappings at 2026-01-01 with a 60-day age.
STALE_MAPPINGS_SQL = r"""
SELECT mapping_id, identifier_type, identifier_value, last_fetched_date,
       CAST(floor(epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00' - last_fetched_date) / 86400000000) AS BIGINT)
         AS age_days
FROM id_mappings
WHERE end_date IS NULL AND last_fetched_date < TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 60 DAY
"""

# Reference SQL for the strict classification of stored identifiers.
CLASSIFY_IDENTIFIERS_SQL = r"""
WITH c AS (
  SELECT mapping_id, upper(trim(identifier_value)) AS value,
         CASE WHEN regexp_full_match(upper(trim(identifier_value)), '[A-Z0-9]{9}') THEN 'CUSIP'
              WHEN regexp_full_match(upper(trim(identifier_value)), '[A-Z]{2}[A-Z0-9]{10}') THEN 'ISIN' END AS k,
         CASE WHEN ticker IS NULL OR ticker = '' THEN coalesce(has_no_results, false)
              ELSE length(ticker) <= 20 END AS ticker_ok
  FROM id_mappings)
SELECT mapping_id, value,
       CASE WHEN k IS NOT NULL AND ticker_ok THEN k END AS kind,
       CASE WHEN k IS NULL THEN 'bad_identifier' WHEN NOT ticker_ok THEN 'bad_ticker' END AS reason
FROM c
"""

# Reference SQL for reading lookup responses.
PARSE_MAPPING_RESPONSES_SQL = r"""
WITH p AS (
  SELECT response_id, identifier_type, identifier_value, status,
         CASE WHEN status = 200 AND regexp_matches(body, '^\s*\[') THEN try_cast(body AS JSON) END AS j
  FROM figi_responses),
c AS (
  SELECT response_id, identifier_type, identifier_value, status, j,
         list_filter(coalesce(CAST(json_extract(j, '$[0].data') AS JSON[]), []),
           lambda x: coalesce(json_extract_string(x, '$.ticker'), '') <> ''
                AND json_extract_string(x, '$.marketSector') IN ('Equity', 'Corp')
                AND json_extract_string(x, '$.exchCode') = 'US'
                AND (upper(trim(identifier_type)) <> 'ISIN'
                     OR json_extract_string(x, '$.securityType2') IN ('Common Stock', 'Equity'))) AS good
  FROM p)
SELECT response_id, identifier_type, identifier_value,
       CASE WHEN j IS NULL THEN 'error' WHEN len(good) > 0 THEN 'hit' ELSE 'miss' END AS outcome,
       CASE WHEN j IS NOT NULL AND len(good) > 0 THEN json_extract_string(good[1], '$.ticker') END AS ticker
FROM c
"""

# Reference SQL (DuckDB) for the active mapping totals.
MAPPING_STATS_SQL = r"""
WITH a AS (SELECT * FROM id_mappings WHERE end_date IS NULL),
per_type AS (SELECT identifier_type, count(*) AS n FROM a GROUP BY identifier_type)
SELECT (SELECT count(*) FROM a) AS total,
       (SELECT count(*) FROM a WHERE NOT has_no_results AND ticker IS NOT NULL) AS found,
       (SELECT count(*) FROM a WHERE has_no_results) AS misses,
       (SELECT coalesce(map_from_entries(list((identifier_type, n))), MAP {}) FROM per_type) AS by_type
"""

# Reference SQL (DuckDB) for all active mappings.
ACTIVE_MAPPINGS_SQL = r"""
SELECT mapping_id, identifier_type, identifier_value, ticker, has_no_results, last_fetched_date
FROM id_mappings WHERE end_date IS NULL
"""

# Reference SQL (DuckDB) for the identifier-to-ticker pairs of the flat dump.
DUMP_PAIRS_SQL = r"""
SELECT upper(trim(identifier_value)) AS identifier_value, arg_max(ticker, (last_fetched_date, mapping_id)) AS ticker
FROM id_mappings WHERE end_date IS NULL AND NOT has_no_results AND ticker IS NOT NULL
GROUP BY upper(trim(identifier_value))
"""

# Reference SQL (DuckDB): common table expressions ``res`` (per normalised
# identifier t, v: its latest status-200 response's ticker, null for a miss),
# ``act`` (its one active row) and ``act_all`` (every active row).
LOOKUP_RESULTS_DEFS = r"""
pr AS (""" + PARSE_MAPPING_RESPONSES_SQL + r"""),
res AS (
  SELECT upper(trim(f.identifier_type)) AS t, upper(trim(f.identifier_value)) AS v, pr.ticker AS new_ticker, pr.outcome
  FROM pr JOIN figi_responses f USING (response_id) WHERE f.status = 200
  QUALIFY row_number() OVER (PARTITION BY upper(trim(f.identifier_type)), upper(trim(f.identifier_value))
                             ORDER BY f.received_at DESC, f.response_id DESC) = 1),
act_all AS (
  SELECT *, upper(trim(identifier_type)) AS t, upper(trim(identifier_value)) AS v
  FROM id_mappings WHERE end_date IS NULL),
act AS (
  SELECT * FROM act_all QUALIFY row_number() OVER (PARTITION BY t, v ORDER BY last_fetched_date DESC, mapping_id DESC) = 1)
"""
LOOKUP_RESULTS_CTES = "WITH " + LOOKUP_RESULTS_DEFS
