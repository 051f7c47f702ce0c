"""Versioned history of fund series and share classes from listing batches.

Listing batches apply in order of ``fetched_at`` then ``batch_id``, each at
``as_of = fetched_at``.  Instead of replaying batches one by one, the final
history is computed in one pass: for each class, its appearances are
ordered by batch, and a new version opens wherever name or ticker differs
(null-safely) from the previous appearance, since unchanged or absent
classes keep their version open.  That is a ``lag`` over a window per
class, so the work partitions by class id and never loops on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from navlake.functions.columns import pad_cik, unpad_cik
from navlake.operators.listings import CLASS_ID_RULE, SERIES_ID_RULE

BATCH = ["fetched_at", "batch_id"]


def eligible_rows(classes: DataFrame, registrants: DataFrame) -> DataFrame:
    """Listing rows of registrants that are active under an active provider."""
    active = (registrants.where(F.col("is_active") & F.col("provider_active"))
              .select(unpad_cik("cik").alias("_ck")).distinct())
    rows = classes.join(active, unpad_cik(classes["cik"]) == active["_ck"], "left_semi")
    return rows.withColumns({
        "cik": pad_cik("cik"),
        "series_ok": F.coalesce(F.col("series_id").rlike(SERIES_ID_RULE), F.lit(False)),
        "class_ok": F.coalesce(F.col("class_id").rlike(CLASS_ID_RULE), F.lit(False)),
    })


def class_appearances(rows: DataFrame) -> DataFrame:
    """Valid class rows, one per class and batch (greatest listing_pos wins)."""
    valid = rows.where("series_ok AND class_ok")
    w = Window.partitionBy("class_id", *BATCH).orderBy(
        F.col("listing_pos").desc(), F.col("class_name").desc_nulls_last(), F.col("ticker").desc_nulls_last())
    return valid.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")


def _quoted(c: Column) -> Column:
    return F.concat(F.lit("'"), F.coalesce(c, F.lit("None")), F.lit("'"))


def _differs(new: str, old: str) -> Column:
    return ~F.col(new).eqNullSafe(F.col(old))


def _change_reason(first: Column) -> Column:
    """What changed from ``prev_name`` and ``prev_ticker``, in words."""
    def change(label: str, new: str, old: str) -> Column:
        return F.when(_differs(new, old), F.concat(F.lit(f"{label}: "), _quoted(F.col(old)), F.lit(" → "), _quoted(F.col(new))))

    return F.when(first, F.lit("new_record")).otherwise(
        F.concat_ws("; ", change("name", "class_name", "prev_name"), change("ticker", "ticker", "prev_ticker")))


def class_events(rows: DataFrame) -> DataFrame:
    """Every class appearance with its outcome: new, updated or verified."""
    return _outcomes(class_appearances(rows))


def _outcomes(app: DataFrame) -> DataFrame:
    w = Window.partitionBy("class_id").orderBy(*BATCH)
    app = app.withColumns({
        "_n": F.row_number().over(w),
        "prev_name": F.lag("class_name").over(w),
        "prev_ticker": F.lag("ticker").over(w),
    })
    name_changed, ticker_changed = _differs("class_name", "prev_name"), _differs("ticker", "prev_ticker")
    first = F.col("_n") == 1
    outcome = (F.when(first, F.lit("new")).when(name_changed | ticker_changed, F.lit("updated"))
               .otherwise(F.lit("verified")))
    return app.withColumns({"outcome": outcome, "change_reason": _change_reason(first)}).drop("_n")


def class_history(rows: DataFrame) -> DataFrame:
    """One row per class version (type-2 history with a current flag)."""
    return _versions(class_events(rows))


def _versions(events: DataFrame) -> DataFrame:
    versions = events.where(F.col("outcome") != "verified")
    w = Window.partitionBy("class_id").orderBy(*BATCH)
    out = versions.withColumns({
        "effective_date": F.col("fetched_at"),
        "end_date": F.lead("fetched_at").over(w),
    })
    return out.select("class_id", "series_id", "class_name", "ticker", "effective_date", "end_date",
                      F.col("end_date").isNull().alias("is_current"), "change_reason")


def merge_class_batch(history: DataFrame, rows: DataFrame) -> DataFrame:
    """The class history after one more listing batch (``rows``, see ``eligible_rows``).

    Only the current versions meet the batch.  Merging batches in order of
    ``fetched_at`` gives what ``class_history`` gives for all of them, and a
    batch merged again adds nothing.  Listings fetched at the same instant
    belong in one call, since a version keeps only its time.
    """
    current = history.where("is_current")
    since = current.select("class_id", F.col("effective_date").alias("_since"))
    fresh = (class_appearances(rows).join(since, "class_id", "left")
             .where(F.col("_since").isNull() | (F.col("fetched_at") > F.col("_since"))))
    columns = ["class_id", "series_id", "class_name", "ticker", "fetched_at", "batch_id"]
    known = current.withColumns({"fetched_at": F.col("effective_date"), "batch_id": F.lit(None).cast("long"),
                                 "known_reason": F.col("change_reason")})
    events = _outcomes(known.select(*columns, "known_reason").unionByName(
        fresh.select(*columns), allowMissingColumns=True))
    merged = _versions(events.withColumn("change_reason", F.coalesce("known_reason", "change_reason")))
    return history.where("NOT is_current").unionByName(merged)


def merge_listings(history: DataFrame, rows: DataFrame) -> DataFrame:
    """What the newest listings (``rows``, see ``eligible_rows``) change in the class history.

    One row per listed class: ``action`` 'new', 'updated' or 'verified'
    against its current version, with the values before.  Of several rows
    for a class the latest counts.  ``apply_listings`` gives the new history.
    """
    newest = F.max(F.struct(*BATCH, "listing_pos", "class_name", "ticker", "series_id"))
    stored = history.where("is_current").select(
        "class_id", F.col("class_name").alias("prev_name"), F.col("ticker").alias("prev_ticker"), F.lit(True).alias("known"))
    listed = rows.where("series_ok AND class_ok").groupBy("class_id").agg(newest.alias("n")).select(
        "class_id", "n.series_id", "n.class_name", "n.ticker", F.col("n.fetched_at").alias("verified_at"))
    new = F.col("known").isNull()
    action = (F.when(new, "new").when(_differs("class_name", "prev_name") | _differs("ticker", "prev_ticker"), "updated")
              .otherwise("verified"))
    return listed.join(stored, "class_id", "left").select(
        "class_id", action.alias("action"), "class_name", "ticker", F.col("prev_name").alias("old_name"),
        F.col("prev_ticker").alias("old_ticker"), F.when(action != "verified", _change_reason(new)).alias("change_reason"),
        "verified_at", "series_id")


def apply_listings(history: DataFrame, merged: DataFrame) -> DataFrame:
    """The class history after ``merge_listings``: changed versions closed, new ones opened, absent classes left open."""
    changed = merged.where("action = 'updated'").select("class_id", F.col("verified_at").alias("_end"))
    closes = F.col("is_current") & F.col("_end").isNotNull()
    kept = history.join(changed, "class_id", "left").withColumns({
        "end_date": F.when(closes, F.col("_end")).otherwise(F.col("end_date")),
        "is_current": F.col("is_current") & ~closes}).drop("_end")
    opened = merged.where("action <> 'verified'").select(
        "class_id", "series_id", "class_name", "ticker", F.col("verified_at").alias("effective_date"),
        F.lit(None).cast("timestamp").alias("end_date"), F.lit(True).alias("is_current"), "change_reason")
    return kept.unionByName(opened)


def merge_series_batch(history: DataFrame, rows: DataFrame) -> DataFrame:
    """The series history after one more listing batch: new series added, known ones verified."""
    both = history.unionByName(series_history(rows))
    return both.groupBy("cik", "series_id").agg(
        F.min("effective_date").alias("effective_date"), F.max("last_verified_date").alias("last_verified_date"),
        F.bool_or("is_current").alias("is_current"), F.min("source").alias("source"))


def series_history(rows: DataFrame) -> DataFrame:
    """One row per (cik, series): inserted at first sight, re-verified since."""
    valid = rows.where("series_ok")
    out = valid.groupBy("cik", "series_id").agg(
        F.min("fetched_at").alias("effective_date"), F.max("fetched_at").alias("last_verified_date"))
    return out.select("cik", "series_id", "effective_date", "last_verified_date",
                      F.lit(True).alias("is_current"), F.lit("sec_api").alias("source"))


def batch_outcomes(rows: DataFrame) -> DataFrame:
    """Per batch: classes new, updated, verified and rows dropped as invalid."""
    events = class_events(rows).groupBy(*BATCH).pivot("outcome", ["new", "updated", "verified"]).count()
    invalid = rows.where(~(F.col("series_ok") & F.col("class_ok"))).groupBy(*BATCH).agg(
        F.count(F.lit(1)).alias("invalid"))
    out = events.join(invalid, BATCH, "full_outer")
    return out.select(*BATCH, *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                for c in ["new", "updated", "verified", "invalid"]])


def history_stats(series_hist: DataFrame, class_hist: DataFrame) -> DataFrame:
    """Current rows, all rows and change rate of both history tables."""
    def stats(df: DataFrame, name: str) -> DataFrame:
        agg = df.agg(F.count_if("is_current").alias("current_rows"), F.count(F.lit(1)).alias("all_rows"))
        rate = F.when(F.col("all_rows") > 0, (F.col("all_rows") - F.col("current_rows")) / F.col("all_rows"))
        return agg.select(F.lit(name).alias("table_name"), "current_rows", "all_rows",
                          F.coalesce(rate, F.lit(0.0)).cast("double").alias("change_rate"))
    return stats(series_hist, "series").unionByName(stats(class_hist, "classes"))


def current_catalog(series_hist: DataFrame, class_hist: DataFrame, cik: str | None = None,
                    series_id: str | None = None) -> DataFrame:
    """Current series with their current classes, ordered by series then class."""
    series = series_hist.where("is_current").select("cik", "series_id")
    if cik is not None:
        series = series.where(unpad_cik("cik") == cik.strip().lstrip("0"))
    if series_id is not None:
        series = series.where(F.col("series_id") == series_id)
    current = class_hist.where("is_current").select("series_id", "class_id", "class_name", "ticker", "effective_date")
    return series.join(current, "series_id", "left").select(
        "cik", "series_id", "class_id", "class_name", "ticker", "effective_date").orderBy("series_id", "class_id")


def class_versions(class_hist: DataFrame, class_id: str | None = None, ticker_changes: bool = False) -> DataFrame:
    """All versions (of one class, when given) numbered from 1 by effective date."""
    w = Window.partitionBy("class_id").orderBy("effective_date")
    out = class_hist.withColumn("version", F.row_number().over(w))
    if class_id is not None:
        out = out.where(F.col("class_id") == class_id)
    if ticker_changes:
        out = out.where(F.col("change_reason").contains("ticker:"))
    return out.select("class_id", "version", "effective_date", "end_date", "class_name", "ticker", "change_reason")


def first_batch(classes: DataFrame) -> DataFrame:
    """All listing rows of the batch that was fetched first."""
    return classes.where(F.col("batch_id") == classes.agg(F.min_by("batch_id", F.struct(*BATCH))).scalar())


def first_batch_outcomes(batch: DataFrame) -> DataFrame:
    """Dry run of one listing batch (see ``eligible_rows``) on an empty history: counts per action."""
    valid_classes = class_appearances(batch).select("class_id").distinct()
    counts = batch.agg(
        F.countDistinct(F.when(F.col("series_ok"), F.struct("cik", "series_id"))).alias("series_new"),
        F.count_if(~F.col("series_ok")).alias("series_invalid"),
        F.count_if(~(F.col("series_ok") & F.col("class_ok"))).alias("classes_invalid"),
    )
    n_classes = valid_classes.agg(F.count(F.lit(1))).scalar()
    zero = F.lit(0)

    def row(entity: str, action: str, n: Column) -> Column:
        return F.struct(F.lit(entity).alias("entity"), F.lit(action).alias("action"), n.cast("long").alias("rows"))

    return counts.select(F.explode(F.array(
        row("series", "new", F.col("series_new")),
        row("series", "verified", zero),
        row("series", "invalid", F.col("series_invalid")),
        row("classes", "new", n_classes),
        row("classes", "updated", zero),
        row("classes", "verified", zero),
        row("classes", "invalid", F.col("classes_invalid")),
    )).alias("o")).select("o.*")


# Reference SQL (DuckDB): common table expressions ending in ``sh`` (series
# history) and ``ch`` (class history) after all listing batches.
CATALOG_HISTORY_DEFS = r"""
active_ciks AS (
  SELECT DISTINCT regexp_replace(trim(cik), '^0+', '') AS k FROM registrants WHERE is_active AND provider_active),
r AS (
  SELECT c.*,
         CASE WHEN regexp_full_match(trim(c.cik), '[0-9]{1,10}') THEN lpad(trim(c.cik), 10, '0')
              ELSE trim(c.cik) END AS padded,
         coalesce(regexp_full_match(series_id, 'S[0-9]{9,14}'), false) AS series_ok,
         coalesce(regexp_full_match(class_id, 'C[0-9]{9,14}'), false) AS class_ok
  FROM fund_classes c WHERE regexp_replace(trim(c.cik), '^0+', '') IN (SELECT k FROM active_ciks)),
app AS (
  SELECT * FROM r WHERE series_ok AND class_ok
  QUALIFY row_number() OVER (PARTITION BY class_id, fetched_at, batch_id
                             ORDER BY listing_pos DESC, class_name DESC NULLS LAST, ticker DESC NULLS LAST) = 1),
ev AS (
  SELECT *, row_number() OVER w AS n, lag(class_name) OVER w AS prev_name, lag(ticker) OVER w AS prev_ticker
  FROM app WINDOW w AS (PARTITION BY class_id ORDER BY fetched_at, batch_id)),
ver AS (
  SELECT *,
         CASE WHEN n = 1 THEN 'new_record' ELSE concat_ws('; ',
           CASE WHEN class_name IS DISTINCT FROM prev_name
                THEN 'name: ''' || coalesce(prev_name, 'None') || ''' → ''' || coalesce(class_name, 'None') || '''' END,
           CASE WHEN ticker IS DISTINCT FROM prev_ticker
                THEN 'ticker: ''' || coalesce(prev_ticker, 'None') || ''' → ''' || coalesce(ticker, 'None') || '''' END)
         END AS change_reason
  FROM ev WHERE n = 1 OR class_name IS DISTINCT FROM prev_name OR ticker IS DISTINCT FROM prev_ticker),
ch AS (
  SELECT *, end_date IS NULL AS is_current FROM (
    SELECT class_id, series_id, class_name, ticker, fetched_at AS effective_date,
           lead(fetched_at) OVER (PARTITION BY class_id ORDER BY fetched_at, batch_id) AS end_date, change_reason
    FROM ver)),
sh AS (
  SELECT padded AS cik, series_id, min(fetched_at) AS effective_date, max(fetched_at) AS last_verified_date,
         true AS is_current, 'sec_api' AS source
  FROM r WHERE series_ok GROUP BY padded, series_id)
"""

CATALOG_HISTORY_CTES = "WITH " + CATALOG_HISTORY_DEFS

# Reference SQL for the class history.
CLASS_HISTORY_SQL = CATALOG_HISTORY_CTES + r"""
SELECT class_id, series_id, class_name, ticker, effective_date, end_date, is_current, change_reason FROM ch
"""

# Reference SQL for the series history.
SERIES_HISTORY_SQL = CATALOG_HISTORY_CTES + r"""
SELECT cik, series_id, effective_date, last_verified_date, is_current, source FROM sh
"""

# Reference SQL for the history statistics.
HISTORY_STATS_SQL = CATALOG_HISTORY_CTES + r"""
SELECT 'series' AS table_name, count(*) FILTER (WHERE is_current) AS current_rows, count(*) AS all_rows,
       CASE WHEN count(*) > 0 THEN (count(*) - count(*) FILTER (WHERE is_current)) / count(*) ELSE 0.0 END
         AS change_rate
FROM sh
UNION ALL
SELECT 'classes', count(*) FILTER (WHERE is_current), count(*),
       CASE WHEN count(*) > 0 THEN (count(*) - count(*) FILTER (WHERE is_current)) / count(*) ELSE 0.0 END
FROM ch
"""

# Reference SQL for the current catalog.
CURRENT_CATALOG_SQL = CATALOG_HISTORY_CTES + r"""
SELECT s.cik, s.series_id, c.class_id, c.class_name, c.ticker, c.effective_date
FROM sh s LEFT JOIN (SELECT * FROM ch WHERE is_current) c USING (series_id)
WHERE s.is_current
"""

# Reference SQL for all class versions, numbered per class.
CLASS_VERSIONS_SQL = CATALOG_HISTORY_CTES + r"""
SELECT class_id, CAST(row_number() OVER (PARTITION BY class_id ORDER BY effective_date) AS INTEGER) AS version,
       effective_date, end_date, class_name, ticker, change_reason
FROM ch
"""

# Reference SQL for merging each series' newest listing into what was stored before.
MERGE_NEW_LISTINGS_SQL = CATALOG_HISTORY_CTES + r""",
newest AS (SELECT series_id, arg_max(batch_id, (fetched_at, batch_id)) AS b FROM fund_classes GROUP BY series_id),
c AS (
  SELECT r.*, r.batch_id = newest.b AS is_new FROM r JOIN newest USING (series_id) WHERE series_ok AND class_ok
  QUALIFY row_number() OVER (PARTITION BY class_id, r.batch_id = newest.b
                             ORDER BY fetched_at DESC, batch_id DESC, listing_pos DESC, class_name DESC NULLS LAST, ticker DESC NULLS LAST) = 1),
j AS (
  SELECT n.class_id, n.class_name, n.ticker, o.class_name AS old_name, o.ticker AS old_ticker, n.fetched_at AS verified_at,
         o.class_id IS NULL AS first, n.class_name IS DISTINCT FROM o.class_name AS nc, n.ticker IS DISTINCT FROM o.ticker AS tc
  FROM (SELECT * FROM c WHERE is_new) n LEFT JOIN (SELECT * FROM c WHERE NOT is_new) o USING (class_id))
SELECT class_id, CASE WHEN first THEN 'new' WHEN nc OR tc THEN 'updated' ELSE 'verified' END AS action, class_name, ticker,
       old_name, old_ticker, verified_at,
       CASE WHEN first THEN 'new_record' WHEN nc OR tc THEN concat_ws('; ',
         CASE WHEN nc THEN 'name: ''' || coalesce(old_name, 'None') || ''' → ''' || coalesce(class_name, 'None') || '''' END,
         CASE WHEN tc THEN 'ticker: ''' || coalesce(old_ticker, 'None') || ''' → ''' || coalesce(ticker, 'None') || '''' END) END
         AS change_reason
FROM j
"""
