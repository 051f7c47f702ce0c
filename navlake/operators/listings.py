"""Fund listings: latest batches, fund tickers and listing filters.

A listing row is one share class of one series as scraped in one fetch
(``batch_id``).  "Latest" is the batch of the row with the greatest
``fetched_at`` (then ``batch_id``) for the series or registrant.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from navlake.functions.columns import strip, unpad_cik

SERIES_ID_RULE = r"^S[0-9]{9,14}\z"
CLASS_ID_RULE = r"^C[0-9]{9,14}\z"


def latest_batch(classes: DataFrame, by: str = "series_id") -> DataFrame:
    """Rows of the latest batch of each ``by`` value (series or cik).

    The latest (fetched_at, batch_id) per key is an aggregate that combines
    map-side, joined back on the key, so a key with very many rows is never
    gathered into one task.
    """
    newest = classes.groupBy(by).agg(F.max(F.struct("fetched_at", "batch_id"))["batch_id"].alias("_latest"))
    return (classes.join(newest, by).where(F.col("batch_id") == F.col("_latest"))
            .select(*classes.columns))


def has_ticker(c: str | Column = "ticker") -> Column:
    return F.coalesce(strip(c) != "", F.lit(False))


def _order_key() -> Column:
    return F.struct("listing_pos", "class_id")


def series_tickers(classes: DataFrame) -> DataFrame:
    """Fund ticker of each series under both rules, from its latest batch.

    ``first_ticker``: the first class (listing order) with a ticker.
    ``first_class_*``: the first class itself, only when it has a ticker and
    is a real class row (id starting with ``C``).
    """
    rows = latest_batch(classes)
    first = F.min_by(F.struct("ticker", "class_name", "class_id"), _order_key())
    first_with_ticker = F.min_by("ticker", F.when(has_ticker(), _order_key()))
    agg = rows.groupBy("series_id").agg(first_with_ticker.alias("first_ticker"), first.alias("f"))
    ok = has_ticker(F.col("f.ticker")) & F.coalesce(F.col("f.class_id").startswith("C"), F.lit(False))
    return agg.select(
        "series_id", "first_ticker",
        F.when(ok, F.col("f.ticker")).alias("first_class_ticker"),
        F.when(ok, F.col("f.class_name")).alias("first_class_name"),
    )


def fund_tickers(classes: DataFrame) -> DataFrame:
    """series_id -> fund_ticker by the first-class-with-a-ticker rule."""
    rows = latest_batch(classes).where(has_ticker())
    return rows.groupBy("series_id").agg(F.min_by("ticker", _order_key()).alias("fund_ticker"))


def fund_names(classes: DataFrame) -> DataFrame:
    """series_id -> name of the first listed class, '' when it has no ticker."""
    rows = latest_batch(classes)
    first = rows.groupBy("series_id").agg(F.min_by(F.struct("ticker", "class_name"), _order_key()).alias("f"))
    return first.select(
        "series_id",
        F.when(has_ticker(F.col("f.ticker")), F.coalesce(F.col("f.class_name"), F.lit(""))).otherwise("").alias("name"),
    )


def filter_series_by_ticker(classes: DataFrame, tickers: Iterable[str], ignore_case: bool = False) -> DataFrame:
    """Series of which a class in the latest batch carries a wanted ticker."""
    wanted = list(tickers)
    rows = latest_batch(classes).where(F.col("ticker").isNotNull())
    if ignore_case:
        match = F.lower("ticker").isin([t.lower() for t in wanted])
    else:
        match = F.col("ticker").isin(wanted)
    hits = rows.where(match)
    ordered = F.array_sort(F.collect_list(F.struct("listing_pos", "class_id", "ticker")))
    return hits.groupBy("series_id").agg(
        F.max("cik").alias("cik"),
        F.transform(ordered, lambda s: s["ticker"]).alias("matched"),
    )


def distinct_series_ids(classes: DataFrame) -> DataFrame:
    """Distinct real series ids, without header and navigation artefacts."""
    sid = F.col("series_id")
    keep = (sid.startswith("S") & (F.length(sid) > 5) & ~sid.contains("Home") & ~sid.contains("EDGAR"))
    return classes.select("series_id").where(keep).distinct().orderBy("series_id")


def first_series_per_cik(classes: DataFrame, n: int | None) -> DataFrame:
    """First ``n`` series of each registrant's latest batch, in listing order."""
    rows = latest_batch(classes, by="cik")
    series = rows.groupBy("cik", "series_id").agg(F.min("listing_pos").alias("first_pos"))
    w = Window.partitionBy("cik").orderBy("first_pos", "series_id")
    out = series.select(F.col("cik").alias("parent"), F.col("series_id").alias("child"),
                        F.row_number().over(w).alias("pos"))
    if n:
        out = out.where(F.col("pos") <= n)
    return out


# Reference SQL (DuckDB) for both fund-ticker rules over each series' latest batch.
SERIES_TICKERS_SQL = r"""
WITH ranked AS (
  SELECT *, first_value(batch_id) OVER (PARTITION BY series_id ORDER BY fetched_at DESC, batch_id DESC) AS lb
  FROM fund_classes),
latest AS (SELECT * FROM ranked WHERE batch_id = lb),
first_any AS (
  SELECT series_id, ticker, class_name, class_id FROM latest
  QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY listing_pos, class_id) = 1),
first_ticker AS (
  SELECT series_id, ticker FROM latest WHERE trim(ticker) <> ''
  QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY listing_pos, class_id) = 1)
SELECT a.series_id, t.ticker AS first_ticker,
       CASE WHEN trim(a.ticker) <> '' AND starts_with(a.class_id, 'C') THEN a.ticker END AS first_class_ticker,
       CASE WHEN trim(a.ticker) <> '' AND starts_with(a.class_id, 'C') THEN a.class_name END AS first_class_name
FROM first_any a LEFT JOIN first_ticker t USING (series_id)
"""

# Reference SQL for the distinct real series ids.
DISTINCT_SERIES_IDS_SQL = r"""
SELECT DISTINCT series_id FROM fund_classes
WHERE starts_with(series_id, 'S') AND length(series_id) > 5
  AND NOT contains(series_id, 'Home') AND NOT contains(series_id, 'EDGAR')
"""


def _words(c: str | Column) -> Column:
    """A name as compared: lower case, single spaces, none around it."""
    return strip(F.regexp_replace(F.lower(c), r"(?U)\s+", " "))


def check_attribution(landed: DataFrame, info: DataFrame, classes: DataFrame) -> DataFrame:
    """Where a filing's own ids and names contradict the listing of the fund it was landed for.

    ``landed`` names the series of each ``source_file``, ``info`` is what the
    documents say (``filings.fund_info``).  ``problems`` holds, in this order,
    'series', 'unlisted', 'name', 'registrant' and 'class'.  An empty or missing
    value on either side is no problem.
    """
    listing = latest_batch(classes).groupBy("series_id").agg(
        F.min("series_name").alias("listed_name"), F.min("cik").alias("listed_cik"),
        F.collect_set(F.when(F.col("class_id") != "", F.col("class_id"))).alias("listed_classes"))
    rows = (info.select("source_file", F.col("series_id").alias("filed_series_id"), "fund_name", "reg_cik", "class_id")
            .join(landed.select("source_file", "series_id"), "source_file").join(listing, "series_id", "left"))

    def differ(one: Column, other: Column) -> Column:
        return (one != "") & (other != "") & (one != other)
    unlisted, known = F.col("listed_classes").isNull(), F.size("listed_classes") > 0
    problems = {
        "series": differ(F.col("filed_series_id"), F.col("series_id")), "unlisted": unlisted,
        "name": differ(_words("fund_name"), _words("listed_name")),
        "registrant": differ(F.col("reg_cik"), F.col("listed_cik")) & (unpad_cik("reg_cik") != unpad_cik("listed_cik")),
        "class": (F.col("class_id") != "") & known & ~F.array_contains("listed_classes", F.col("class_id"))}
    return rows.select("source_file", F.col("series_id").alias("landed_series_id"), "filed_series_id", "listed_name", "listed_cik",
                       F.array_compact(F.array(*(F.when(wrong, F.lit(name)) for name, wrong in problems.items()))).alias("problems"))
