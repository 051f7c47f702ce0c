"""Tickers of positions from all sources in turn, and as they stood at the report date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navlake.functions.columns import norm_id, strip, text_map
from navlake.operators.enrich import ENRICHED_POSITIONS_CTES, active_mapping_rows, enrich_holdings, usable_cusip, usable_isin
from navlake.operators.holdings import POSITION_KEY, distinct_holdings
from navlake.operators.mappings import KEY, LOOKUP_RESULTS_DEFS, active_rows, apply_upserts, latest_results

SOURCES = {"cusip": "cusip_mapping", "isin": "isin_mapping", "cusip_dump": "cusip_dump", "isin_dump": "isin_dump",
           "cusip_fetched": "cusip_response", "isin_fetched": "isin_response"}


def dump_tickers(dumps: DataFrame) -> DataFrame:
    """``(identifier_value, ticker)`` of ``dumps (dump_id, exported_at, body)``, one per identifier.

    Bodies that are no JSON object are skipped, as are blank tickers.  The
    latest export wins, then the greatest id, then the smallest ticker.
    """
    pairs = dumps.select("exported_at", "dump_id", F.explode(text_map("body")).alias("identifier", "ticker"))
    one = pairs.where(strip("ticker") != "").groupBy(
        norm_id("identifier").alias("identifier_value"), "exported_at", "dump_id").agg(F.min("ticker").alias("ticker"))
    return one.groupBy("identifier_value").agg(F.max_by("ticker", F.struct("exported_at", "dump_id")).alias("ticker"))


def resolve_tickers(holdings: DataFrame, mappings: DataFrame, dump: DataFrame, responses: DataFrame) -> DataFrame:
    """Every distinct position with ``ticker`` and ``ticker_source``, its identifiers and derivative flag.

    Stored mappings come first, then ``dump`` (see ``dump_tickers``), then
    lookup responses; a recorded miss ends the search for its identifier.
    """
    rows = enrich_holdings(holdings, mappings, None, columns=[], fetched=responses, dump=dump)
    names = F.create_map(*[F.lit(x) for pair in SOURCES.items() for x in pair])
    return rows.select(*POSITION_KEY, "is_derivative", "cusip_key", "isin_key", "ticker",
                       names[F.col("ticker_source")].alias("ticker_source"))


def remember_responses(resolved: DataFrame, mappings: DataFrame, dump: DataFrame, responses: DataFrame, as_of) -> DataFrame:
    """The mapping table with what responses told about identifiers that had no stored answer, misses included."""
    ids = resolved.where(~F.col("is_derivative")).select(F.explode(F.array(
        F.struct(F.lit("CUSIP").alias("id_type"), F.col("cusip_key").alias("id_value")),
        F.struct(F.lit("ISIN").alias("id_type"), F.col("isin_key").alias("id_value")))).alias("i")).select("i.*").distinct()
    stored = active_rows(mappings).select(norm_id("identifier_type").alias("id_type"), norm_id("identifier_value").alias("id_value"))
    told = (latest_results(responses).where("outcome <> 'error'").join(ids, KEY, "left_semi").join(stored, KEY, "left_anti")
            .join(dump.select(F.col("identifier_value").alias("id_value")), "id_value", "left_anti"))
    new = told.select(
        F.col("id_type").alias("identifier_type"), F.col("id_value").alias("identifier_value"), F.col("new_ticker").alias("ticker"),
        F.col("new_ticker").isNull().alias("has_no_results"), F.lit("inserted").alias("action"),
        F.lit(None).cast("long").alias("active_mapping_id"))
    return apply_upserts(mappings, new, as_of)


def tickers_at_report_date(holdings: DataFrame, mappings: DataFrame) -> DataFrame:
    """Every distinct position with the ticker in force at its report date and today's.

    Each identifier and date is looked up once, however many funds hold it.
    Positions without an identifier get a key of their own, so they don't
    meet in one task.
    """
    cusip, isin = norm_id("cusip"), norm_id("isin")
    rows = distinct_holdings(holdings.select(*POSITION_KEY, "cusip", "isin", "report_period_date")).select(
        *POSITION_KEY, "report_period_date",
        F.when(usable_cusip(cusip), "CUSIP").when(usable_isin(isin), "ISIN").otherwise("none").alias("id_type"),
        F.when(usable_cusip(cusip), cusip).when(usable_isin(isin), isin)
        .otherwise(F.xxhash64(*POSITION_KEY).cast("string")).alias("id_value"))
    asked = rows.where("id_type <> 'none'").select(*KEY, "report_period_date").distinct()
    versions = mappings.select(norm_id("identifier_type").alias("id_type"), norm_id("identifier_value").alias("id_value"),
                               "start_date", "end_date", "mapping_id", F.when(~F.col("has_no_results"), F.col("ticker")).alias("ticker"))
    day = F.try_to_date("report_period_date").cast("timestamp")
    in_force = (F.col("start_date") <= day) & (F.col("end_date").isNull() | (F.col("end_date") > day))
    then = asked.join(versions, KEY).where(in_force).groupBy(*KEY, "report_period_date").agg(
        F.max(F.struct("start_date", "mapping_id", "ticker"))["ticker"].alias("ticker_then"))
    now = active_mapping_rows(mappings).where("is_hit").select(*KEY, F.col("ticker").alias("ticker_now"))
    answers = asked.join(then, [*KEY, "report_period_date"], "left").join(now, KEY, "left")
    return rows.join(answers, [*KEY, "report_period_date"], "left").select(
        *POSITION_KEY, "ticker_then", "ticker_now",
        F.coalesce(F.col("ticker_then") != F.col("ticker_now"), F.lit(False)).alias("changed"))


# Reference SQL (DuckDB) for the tickers at the report date and today.
TICKERS_AT_REPORT_DATE_SQL = r"""
WITH d AS (
  SELECT DISTINCT source_file, holding_pos, report_period_date,
         CASE WHEN length(trim(cusip)) = 9 AND trim(cusip) <> '000000000' THEN 'CUSIP' WHEN length(trim(isin)) = 12 THEN 'ISIN' END AS t,
         CASE WHEN length(trim(cusip)) = 9 AND trim(cusip) <> '000000000' THEN upper(trim(cusip))
              WHEN length(trim(isin)) = 12 THEN upper(trim(isin)) END AS v
  FROM holdings_raw),
m AS (
  SELECT *, upper(trim(identifier_type)) AS t, upper(trim(identifier_value)) AS v, CASE WHEN NOT has_no_results THEN ticker END AS found
  FROM id_mappings),
a AS (
  SELECT t, v, found FROM m WHERE end_date IS NULL
  QUALIFY row_number() OVER (PARTITION BY t, v ORDER BY last_fetched_date DESC, mapping_id DESC) = 1),
h AS (
  SELECT d.source_file, d.holding_pos, m.found
  FROM d JOIN m ON d.t = m.t AND d.v = m.v AND m.start_date <= CAST(try_cast(report_period_date AS DATE) AS TIMESTAMPTZ)
       AND (m.end_date IS NULL OR m.end_date > CAST(try_cast(report_period_date AS DATE) AS TIMESTAMPTZ))
  QUALIFY row_number() OVER (PARTITION BY d.source_file, d.holding_pos ORDER BY start_date DESC, mapping_id DESC) = 1)
SELECT d.source_file, d.holding_pos, h.found AS ticker_then, a.found AS ticker_now, coalesce(h.found <> a.found, false) AS changed
FROM d LEFT JOIN h USING (source_file, holding_pos) LEFT JOIN a ON a.t = d.t AND a.v = d.v
"""

# Reference SQL for the tickers found through all sources in turn.
RESOLVE_TICKERS_SQL = ENRICHED_POSITIONS_CTES + "," + LOOKUP_RESULTS_DEFS + r""",
e AS (
  SELECT dump_id, exported_at, unnest(map_entries(CAST(CAST(body AS JSON) AS MAP(VARCHAR, VARCHAR)))) AS e
  FROM ticker_dumps WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END),
du AS (
  SELECT upper(trim(e.key)) AS v, e.value AS ticker FROM e WHERE trim(e.value) <> ''
  QUALIFY row_number() OVER (PARTITION BY upper(trim(e.key)) ORDER BY exported_at DESC, dump_id DESC, e.value) = 1),
x AS (
  SELECT t.*, dc.ticker AS dump_c, di.ticker AS dump_i, rc.new_ticker AS told_c, ri.new_ticker AS told_i
  FROM t
  LEFT JOIN du dc ON dc.v = ck AND length(ck) = 9 AND ck <> '000000000' AND c_hit IS NULL
  LEFT JOIN du di ON di.v = ik AND length(ik) = 12 AND i_hit IS NULL
  LEFT JOIN res rc ON rc.t = 'CUSIP' AND rc.v = ck AND length(ck) = 9 AND ck <> '000000000' AND c_hit IS NULL
  LEFT JOIN res ri ON ri.t = 'ISIN' AND ri.v = ik AND length(ik) = 12 AND i_hit IS NULL),
y AS (
  SELECT source_file, holding_pos, CASE WHEN is_derivative THEN NULL WHEN c_hit THEN 'cusip_mapping' WHEN dump_c IS NOT NULL THEN 'cusip_dump'
         WHEN i_hit THEN 'isin_mapping' WHEN dump_i IS NOT NULL THEN 'isin_dump' WHEN told_c IS NOT NULL THEN 'cusip_response'
         WHEN told_i IS NOT NULL THEN 'isin_response' END AS ticker_source, c_ticker, dump_c, i_ticker, dump_i, told_c, told_i
  FROM x)
SELECT source_file, holding_pos, CASE ticker_source WHEN 'cusip_mapping' THEN c_ticker WHEN 'cusip_dump' THEN dump_c WHEN 'isin_mapping' THEN i_ticker
         WHEN 'isin_dump' THEN dump_i WHEN 'cusip_response' THEN told_c WHEN 'isin_response' THEN told_i END AS ticker,
       ticker_source, TIMESTAMPTZ '2026-01-01 00:00:00+00' AS enrichment_datetime
FROM y
"""
