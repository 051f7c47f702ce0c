"""Per-filing holdings queries: metrics, weight checks, top positions, search.

A snapshot is one filing (``source_file``).  Landed filings can be repeated
row for row, so every query first drops exact repeats of the columns it
needs.  That ``distinct`` is a hash aggregate keyed on the whole row, so it
spreads a huge index-fund filing over all tasks and needs no sort; later
per-filing aggregates combine map-side, so only one small partial row per
filing and task is shuffled.  The filing's header columns (CIK, series,
accession, report date) are grouping keys next to ``source_file``: they are
fixed per filing, and keeping text out of the aggregate buffers lets Spark
use hash aggregation instead of sorting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from navlake.functions.columns import (
    ZERO_CUSIP, decimal_or_null, is_number, number_or_null, strip,
)

POSITION_KEY = ["source_file", "holding_pos"]
FILING_COLS = ["cik", "series_id", "accession_number", "report_period_date"]


def distinct_holdings(holdings: DataFrame) -> DataFrame:
    """Exact repeats (a filing landed twice) count once."""
    return holdings.distinct()


def distinct_snapshots(holdings: DataFrame) -> DataFrame:
    """Exact repeats removed, with the rows of a snapshot side by side in one task or a few.

    Whole rows are shuffled once for both; ranges of positions spread a very
    large snapshot over several tasks.
    """
    return distinct_holdings(holdings.repartitionByRange("cik", "series_id", "report_period_date", *POSITION_KEY))


def type_holdings(raw: DataFrame) -> DataFrame:
    """Amounts as doubles (bad text null) and the weight as a fraction."""
    return raw.withColumns({
        "balance": number_or_null("balance"),
        "value_usd": number_or_null("value_usd"),
        "loan_value": number_or_null("loan_value"),
        "percent_value": number_or_null("percent_value") / 100,
    })


def fund_metrics(holdings: DataFrame) -> DataFrame:
    """Position count and assets under management of every snapshot.

    ``total_value`` sums the values that are plain decimal numbers, exactly
    (as decimals); ``aum`` is that total, or null when it is negative.
    """
    rows = distinct_holdings(holdings.select(*POSITION_KEY, *FILING_COLS, "value_usd"))
    value = decimal_or_null("value_usd")
    agg = rows.groupBy("source_file", *FILING_COLS).agg(
        F.count(F.lit(1)).alias("holdings_count"),
        F.coalesce(F.sum(value), F.lit(0)).cast("double").alias("total_value"),
    )
    return agg.select(
        "source_file", *FILING_COLS, "holdings_count", "total_value",
        F.when(F.col("total_value") >= 0, F.col("total_value")).alias("aum"),
    )


def check_weights(holdings: DataFrame, tolerance: float = 1.0) -> DataFrame:
    """Per filing: do weights total 100% within ``tolerance``, and what is missing."""
    rows = distinct_holdings(holdings.select(*POSITION_KEY, "name", "cusip", "value_usd", "percent_value"))

    def missing_text(c: str) -> F.Column:
        return F.coalesce(F.col(c) == "", F.lit(True))

    cusip = F.col("cusip")
    missing_cusip = F.coalesce((cusip == "") | (cusip == "N/A") | (cusip == ZERO_CUSIP), F.lit(True))
    agg = rows.groupBy("source_file").agg(
        F.coalesce(F.sum(F.when(is_number("percent_value"), strip("percent_value").try_cast("decimal(38,12)"))), F.lit(0)).cast("double").alias("weight_total"),
        F.count_if(missing_text("name")).alias("missing_name"),
        F.count_if(missing_cusip).alias("missing_cusip"),
        F.count_if(~is_number("value_usd")).alias("missing_value"),
        F.count_if(~is_number("percent_value")).alias("missing_weight"),
    )
    return agg.select(
        "source_file", "weight_total",
        (F.abs(F.col("weight_total") - 100) <= tolerance).alias("weights_ok"),
        "missing_name", "missing_cusip", "missing_value", "missing_weight",
    )


def top_holdings_by_value(holdings: DataFrame, n: int, salt_buckets: int = 16) -> DataFrame:
    """The ``n`` largest positions of each filing by value, ties by position.

    Ranking runs in two rounds: first inside (filing, bucket) slices, keeping
    at most ``n`` rows each, then over the survivors of the filing.  A filing
    with millions of positions is thus ranked by many tasks, and the final
    window sees at most ``n * salt_buckets`` rows per filing.
    """
    rows = distinct_holdings(holdings.select(*POSITION_KEY, "name", "value_usd"))
    rows = rows.select(*POSITION_KEY, "name", number_or_null("value_usd").alias("value_usd"))
    rows = rows.where(F.col("value_usd").isNotNull())
    order = [F.col("value_usd").desc(), F.col("holding_pos").asc()]
    bucket = F.pmod(F.xxhash64("holding_pos"), F.lit(salt_buckets))
    w1 = Window.partitionBy("source_file", "bucket").orderBy(*order)
    partial = (rows.withColumn("bucket", bucket)
               .withColumn("r", F.row_number().over(w1))
               .where(F.col("r") <= n).drop("r", "bucket"))
    w2 = Window.partitionBy("source_file").orderBy(*order)
    ranked = partial.withColumn("rank", F.row_number().over(w2)).where(F.col("rank") <= n)
    return ranked.select("source_file", "rank", "holding_pos", "name", "value_usd")


def search_holdings(holdings: DataFrame, pattern: str) -> DataFrame:
    """Positions whose name contains a match of ``pattern``, ignoring case."""
    rows = distinct_holdings(holdings.select(*POSITION_KEY, "name", "title", "cusip", "value_usd"))
    return rows.where(F.coalesce(F.col("name").rlike("(?iu)" + pattern), F.lit(False)))


def transpose_hits(hits: DataFrame) -> DataFrame:
    """Field-per-row view of search hits: (source_file, holding_pos, field, value)."""
    fields = [c for c in hits.columns if c not in POSITION_KEY]
    return hits.unpivot(POSITION_KEY, fields, "field", "value")


def filter_fund(holdings: DataFrame, tickers: DataFrame, fund_ticker: str) -> DataFrame:
    """Positions of the series whose fund ticker equals ``fund_ticker`` (any case).

    ``tickers`` maps series_id to fund_ticker (see ``listings.fund_tickers``).
    """
    chosen = tickers.where(F.upper("fund_ticker") == fund_ticker.upper()).select("series_id")
    # A ticker names few series; sent to all tasks, they need no shuffle of a large fund into one.
    rows = holdings.join(F.broadcast(chosen), "series_id", "left_semi")
    return distinct_holdings(rows.select(*POSITION_KEY, "series_id", "name", "value_usd"))


# Reference SQL (DuckDB, tables as views by name) for the per-filing metrics.
FUND_METRICS_SQL = r"""
WITH d AS (SELECT DISTINCT * FROM holdings_raw)
SELECT source_file, max(cik) AS cik, max(series_id) AS series_id, max(accession_number) AS accession_number,
       max(report_period_date) AS report_period_date, count(*) AS holdings_count,
       CAST(coalesce(sum(CASE WHEN regexp_full_match(value_usd, '[+-]?[0-9]+(\.[0-9]+)?')
                              THEN CAST(value_usd AS DECIMAL(38, 6)) END), 0) AS DOUBLE) AS total_value,
       CASE WHEN total_value >= 0 THEN total_value END AS aum
FROM d GROUP BY source_file
"""

# Reference SQL for the weight check with a tolerance of 1 percentage point.
CHECK_WEIGHTS_SQL = r"""
WITH d AS (SELECT DISTINCT * FROM holdings_raw)
SELECT source_file,
       CAST(coalesce(sum(CASE WHEN regexp_full_match(percent_value, '[+-]?[0-9]+(\.[0-9]+)?')
                              THEN CAST(percent_value AS DECIMAL(38, 12)) END), 0) AS DOUBLE) AS weight_total,
       abs(weight_total - 100) <= 1.0 AS weights_ok,
       count(*) FILTER (WHERE name IS NULL OR name = '') AS missing_name,
       count(*) FILTER (WHERE cusip IS NULL OR cusip IN ('', 'N/A', '000000000')) AS missing_cusip,
       count(*) FILTER (WHERE value_usd IS NULL OR NOT regexp_full_match(trim(value_usd),
                        '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS missing_value,
       count(*) FILTER (WHERE percent_value IS NULL OR NOT regexp_full_match(trim(percent_value),
                        '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS missing_weight
FROM d GROUP BY source_file
"""

# Reference SQL for the ten largest positions of each filing.
TOP_10_HOLDINGS_BY_VALUE_SQL = r"""
WITH d AS (SELECT DISTINCT source_file, holding_pos, name, value_usd FROM holdings_raw),
v AS (SELECT source_file, holding_pos, name, CAST(trim(value_usd) AS DOUBLE) AS value_usd FROM d
      WHERE regexp_full_match(trim(value_usd), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))
SELECT source_file, CAST(rank AS INTEGER) AS rank, holding_pos, name, value_usd FROM (
  SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY value_usd DESC, holding_pos) AS rank FROM v)
WHERE rank <= 10
"""
