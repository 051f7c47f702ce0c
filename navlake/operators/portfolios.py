"""What funds hold, security by security: changes between reports, owners, distance from an index, funds alike, exposures.

A security is named by its CUSIP, else its ISIN, else its name, since filings
leave identifiers out.  Amounts are summed as decimals, so totals are exact
and don't depend on how rows are spread.  All sums combine map-side: a
security that nearly every fund holds costs each task one row.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from decimal import Decimal
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from navlake.functions.columns import is_number, norm_id, strip
from navlake.functions.graph import saved
from navlake.operators.enrich import usable_cusip, usable_isin
from navlake.operators.holdings import POSITION_KEY, distinct_holdings
from navlake.session import scratch_dir

SECURITY = ["id_type", "security"]


def amount(c: str) -> Column:
    """The number in a text, exactly; 0 if it holds none."""
    return F.coalesce(F.when(is_number(strip(c)), strip(c).try_cast("decimal(38,12)")), F.lit(0).cast("decimal(38,12)"))


def securities(holdings: DataFrame, *amounts: str) -> DataFrame:
    """Every distinct position as ``source_file, series_id, name, id_type, security`` and its ``amounts``."""
    rows = distinct_holdings(holdings.select(*POSITION_KEY, "series_id", "name", "cusip", "isin", *amounts))
    cusip, isin = norm_id("cusip"), norm_id("isin")
    return rows.select(
        "source_file", "series_id", "name",
        F.when(usable_cusip(cusip), "cusip").when(usable_isin(isin), "isin").otherwise("name").alias("id_type"),
        F.when(usable_cusip(cusip), cusip).when(usable_isin(isin), isin).otherwise(F.col("name")).alias("security"),
        *[amount(c).alias(c) for c in amounts])


def latest_portfolios(holdings: DataFrame) -> DataFrame:
    """The positions of each series' latest filing: greatest report date, then accession number, then file.

    The list of these filings, one a series, is sent to the positions, which stay where they are.
    """
    latest = F.max(F.struct("report_period_date", "accession_number", "source_file"))["source_file"]
    chosen = holdings.groupBy("series_id").agg(latest.alias("source_file")).select("source_file")
    return holdings.join(F.broadcast(chosen), "source_file", "left_semi")


def portfolio_changes(holdings: DataFrame) -> DataFrame:
    """Securities opened, closed, increased or reduced since the series' report before.

    Each position counts once for its own report and once, as the state
    before, for the next one; a single aggregate then sees both sides, so no
    two portfolios are joined.
    """
    filing = F.max(F.struct("accession_number", "source_file"))["source_file"]
    dates = Window.partitionBy("series_id").orderBy("report_period_date")
    filings = holdings.groupBy("series_id", "report_period_date").agg(filing.alias("source_file")).select(
        "source_file", F.col("report_period_date").alias("date"),
        F.lag("report_period_date").over(dates).alias("before"), F.lead("report_period_date").over(dates).alias("after"))
    sides = F.array_compact(F.array(
        F.when(F.col("before").isNotNull(), F.struct(F.col("date").alias("report_period_date"), F.col("before").alias("previous_date"),
                                                     F.lit(True).alias("new"))),
        F.when(F.col("after").isNotNull(), F.struct(F.col("after").alias("report_period_date"), F.col("date").alias("previous_date"),
                                                    F.lit(False).alias("new")))))
    rows = securities(holdings, "balance", "value_usd").join(filings, "source_file").select(
        "series_id", *SECURITY, "balance", "value_usd", F.explode(sides).alias("side")).select("*", "side.*")
    sums = [F.sum(F.when(F.col("new") == new, F.col(c))).alias(name) for name, c, new in (
        ("old_balance", "balance", False), ("new_balance", "balance", True),
        ("old_value", "value_usd", False), ("new_value", "value_usd", True))]
    both = rows.groupBy("series_id", "report_period_date", *SECURITY, "previous_date").agg(*sums)
    change = (F.when(F.col("old_balance").isNull(), "opened").when(F.col("new_balance").isNull(), "closed")
              .when(F.col("new_balance") > F.col("old_balance"), "increased")
              .when(F.col("new_balance") < F.col("old_balance"), "reduced"))
    return both.withColumn("change", change).where("change is not null").select(
        "series_id", "report_period_date", *SECURITY, "previous_date", "change",
        *[F.col(c).cast("double").alias(c) for c in ("old_balance", "new_balance", "old_value", "new_value")])


def security_owners(holdings: DataFrame) -> DataFrame:
    """Per security in any latest portfolio: its funds, their total value, and the fund with the most."""
    per_fund = securities(latest_portfolios(holdings), "value_usd").groupBy(*SECURITY, "series_id").agg(
        F.min("name").alias("name"), F.sum("value_usd").alias("value"))
    top = F.min_by(F.struct("series_id", "value"), F.struct(-F.col("value"), "series_id"))
    return per_fund.groupBy(*SECURITY).agg(
        F.min("name").alias("name"), F.count("*").alias("funds"), F.sum("value").cast("double").alias("total_value"),
        top.alias("top")).select(*SECURITY, "name", "funds", "total_value", F.col("top.series_id").alias("top_series_id"),
                                 F.col("top.value").cast("double").alias("top_value"))


def active_share(holdings: DataFrame, benchmark: str) -> DataFrame:
    """Half the summed weight differences between each latest portfolio and that of the series ``benchmark``.

    Only a fund's own securities meet the benchmark's: what the fund lacks
    adds its benchmark weight, which is the benchmark's total less the part
    that was met.
    """
    weights = securities(latest_portfolios(holdings), "percent_value").groupBy("series_id", *SECURITY).agg(
        F.sum("percent_value").alias("weight"))
    index = weights.where(F.col("series_id") == benchmark).select(
        *[F.col(c).alias(f"index_{c}") for c in SECURITY], F.col("weight").alias("index_weight"))
    total = index.agg(F.sum(F.abs("index_weight"))).scalar()
    same = F.col("id_type").eqNullSafe(F.col("index_id_type")) & F.col("security").eqNullSafe(F.col("index_security"))
    held = F.coalesce("index_weight", F.lit(0))
    return (weights.where(F.col("series_id") != benchmark).join(index, same, "left").groupBy("series_id").agg(
        F.count("index_id_type").alias("shared_securities"),
        F.sum(F.abs(F.col("weight") - held) - F.abs(held)).alias("apart"))
        .withColumn("total", total).where("total is not null")
        .select("series_id", "shared_securities", ((F.col("apart") + F.col("total")) / 2).cast("double").alias("active_share")))


# What ``fund_exposures`` divides a portfolio by.
DIMENSIONS = ["asset_category", "issuer_category", "investment_country", "currency", "fair_value_level"]


def fund_exposures(holdings: DataFrame) -> DataFrame:
    """Positions, value and weight of each latest portfolio by each value of each dimension.

    Rows are added up by all dimensions at once before they are dealt out to
    the single ones, so the positions are shuffled once.
    """
    rows = distinct_holdings(latest_portfolios(holdings).select(*POSITION_KEY, "series_id", *DIMENSIONS, "value_usd", "percent_value"))
    combined = rows.groupBy("series_id", *DIMENSIONS).agg(
        F.count("*").alias("positions"), F.sum(amount("value_usd")).alias("value"), F.sum(amount("percent_value")).alias("weight"))
    each = F.array(*(F.struct(F.lit(d).alias("dimension"), F.col(d).alias("category")) for d in DIMENSIONS))
    return (combined.select("series_id", F.explode(each).alias("d"), "positions", "value", "weight").groupBy("series_id", "d.dimension", "d.category")
            .agg(F.sum("positions").alias("positions"), F.sum("value").cast("double").alias("total_value"), F.sum("weight").cast("double").alias("weight")))


# Weights for each pair of blocks in which funds are compared: both the blocks and their size grow with the root of the holdings.
WEIGHTS_A_PAIR = 50_000
# Weights are compared as whole numbers of this part of a percent; a portfolio above the limit (in percent) is too large to be added up so.
UNITS = Decimal(10) ** 12
LARGE = 9_000_000


def similar_funds(holdings: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` other funds whose latest portfolios share most weight with each fund's own.

    The overlap adds up the smaller of the two weights of every shared
    security, short positions counting nothing.  Funds are dealt into blocks,
    and a task compares the funds of one block with those of another.  It adds
    their overlaps up itself and returns the ``n`` greatest of each fund, so
    pairs of funds are never shuffled, however many share a security.
    """
    spark, path = holdings.sparkSession, scratch_dir(holdings.sparkSession, "fund-weights")
    securities(latest_portfolios(holdings), "percent_value").where("series_id is not null").groupBy(
        F.struct(*SECURITY).alias("held"), "series_id").agg(F.greatest(F.sum("percent_value"), F.lit(0)).alias("weight")).write.parquet(path)
    weights = spark.read.schema("held struct<id_type string, security string>, series_id string, weight decimal(38,12)").parquet(path)
    totals = weights.groupBy("series_id").agg(F.count("*").alias("weights"), F.sum(F.col("weight").cast("double")).alias("total"))
    size = totals.agg(F.coalesce(F.sum("weights"), F.lit(0)).alias("weights"), F.count_if(F.col("total") > LARGE).alias("large")).first()

    blocks = max(1, math.ceil(math.sqrt(size["weights"] / WEIGHTS_A_PAIR)))
    funds = _fund_blocks(weights, blocks)
    pairs = funds.select(F.col("block").alias("own_block"), F.col("funds").alias("own")).crossJoin(
        funds.select(F.col("block").alias("other_block"), F.col("funds").alias("other")))
    near = pairs.mapInArrow(partial(_nearest, n=n), "series_id string, similar_series_id string, overlap long, shared_securities long").withColumn(
        "overlap", (F.col("overlap").cast("decimal(20,0)") * F.lit(1 / UNITS)).cast("decimal(38,12)"))
    if size["large"]:
        large = weights.join(totals.where(F.col("total") > LARGE).select("series_id"), "series_id", "left_semi")
        near = near.union(_overlaps(large)).groupBy("series_id", "similar_series_id").agg(
            F.max("overlap").alias("overlap"), F.max("shared_securities").alias("shared_securities"))
    rank = F.row_number().over(Window.partitionBy("series_id").orderBy(F.desc("overlap"), "similar_series_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= n).select(
        "series_id", "rank", "similar_series_id", F.col("overlap").cast("double").alias("overlap"), "shared_securities")


def _overlaps(weights: DataFrame) -> DataFrame:
    """The exact overlap of every two of a few funds, those whose weights are too large for ``_nearest``."""
    other = weights.select("held", F.col("series_id").alias("similar_series_id"), F.col("weight").alias("other_weight"))
    return weights.join(other, "held").where("series_id <> similar_series_id").groupBy("series_id", "similar_series_id").agg(
        F.sum(F.least("weight", "other_weight")).alias("overlap"), F.count("*").alias("shared_securities")).where("overlap > 0")


def _fund_blocks(weights: DataFrame, blocks: int) -> DataFrame:
    """``block, funds``: one row a partition, its funds by id with the numbers and weights of the securities that other funds hold too."""
    shared = weights.groupBy("held").agg(F.count("*").alias("owners")).where("owners > 1")
    numbers = saved(shared.select("held", F.monotonically_increasing_id().alias("number")))
    units = (F.least("weight", F.lit(LARGE)).cast("decimal(19,12)") * F.lit(UNITS).cast("decimal(13,0)")).cast("long")
    funds = weights.join(numbers, "held").select("series_id", F.struct("number", units.alias("units")).alias("position")).groupBy("series_id").agg(
        F.sort_array(F.collect_list("position")).alias("positions"))
    fund = F.struct("series_id", F.col("positions.number").alias("numbers"), F.col("positions.units").alias("units"))
    return funds.groupBy(F.pmod(F.hash("series_id"), F.lit(blocks)).alias("block")).agg(
        F.sort_array(F.collect_list(fund)).alias("funds")).repartitionById(blocks, F.col("block"))


def _nearest(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    """For each fund of a row's ``own`` block, the ``n`` funds of the ``other`` block with the greatest overlap above 0.

    Of two funds that are both above ``LARGE``, the overlap may come out too small, never too large.
    """
    for batch in batches:
        for own_block, own, other_block, other in zip(*(batch.column(c) for c in ("own_block", "own", "other_block", "other"))):
            own, other = own.values, other.values
            names, others = own.field("series_id"), other.field("series_id")
            # The other block's positions by security, so that the owners of each stand side by side.
            numbers = other.field("numbers").flatten().to_numpy()
            order = np.argsort(numbers, kind="stable")
            numbers, units = numbers[order], other.field("units").flatten().to_numpy()[order]
            owner = np.repeat(np.arange(len(others)), other.field("numbers").value_lengths().to_numpy())[order]
            held, held_units = own.field("numbers").flatten().to_numpy(), own.field("units").flatten().to_numpy()
            first = np.searchsorted(numbers, held)
            owners = np.searchsorted(numbers, held, side="right") - first
            ends = np.cumsum(own.field("numbers").value_lengths().to_numpy())
            found = []
            for fund, (start, end) in enumerate(zip([0, *ends[:-1]], ends)):
                count = owners[start:end]
                at = np.arange(count.sum()) + np.repeat(first[start:end] - np.cumsum(count) + count, count)
                overlap = np.zeros(len(others), np.int64)
                np.add.at(overlap, owner[at], np.minimum(np.repeat(held_units[start:end], count), units[at]))
                if own_block == other_block:
                    overlap[fund] = 0
                least = np.partition(overlap, -n)[-n] if len(overlap) > n else 1
                near = np.flatnonzero(overlap >= max(least, 1))
                near = near[np.argsort(-overlap[near], kind="stable")[:n]]
                found.append((np.full(len(near), fund), near, overlap[near], np.bincount(owner[at], minlength=len(others))[near]))
            fund, near, overlap, shared = map(np.concatenate, zip(*found))
            yield pa.RecordBatch.from_arrays([names.take(pa.array(fund)), others.take(pa.array(near)), pa.array(overlap), pa.array(shared)],
                                             ["series_id", "similar_series_id", "overlap", "shared_securities"])


def _number_sql(column: str) -> str:
    return (rf"CASE WHEN regexp_full_match(trim({column}), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN CAST(trim({column}) AS DECIMAL(38, 12)) ELSE 0 END")


# Reference SQL (DuckDB): common table expressions ``s``, the securities of all positions, and ``l``, those of the latest portfolios.
SECURITIES_CTES = f"""
WITH s AS (
  SELECT source_file, series_id, report_period_date, accession_number, name,
         asset_category, issuer_category, investment_country, currency, fair_value_level,
         CASE WHEN length(trim(cusip)) = 9 AND trim(cusip) <> '000000000' THEN 'cusip'
              WHEN length(trim(isin)) = 12 THEN 'isin' ELSE 'name' END AS id_type,
         CASE WHEN length(trim(cusip)) = 9 AND trim(cusip) <> '000000000' THEN upper(trim(cusip))
              WHEN length(trim(isin)) = 12 THEN upper(trim(isin)) ELSE name END AS security,
         {_number_sql("balance")} AS balance, {_number_sql("value_usd")} AS value, {_number_sql("percent_value")} AS weight
  FROM (SELECT DISTINCT * FROM holdings_raw)),
l AS (
  SELECT * FROM s WHERE source_file IN (
    SELECT arg_max(source_file, (report_period_date, accession_number, source_file)) FROM holdings_raw GROUP BY series_id))
"""

# Reference SQL for the changes between a series' reports.
PORTFOLIO_CHANGES_SQL = SECURITIES_CTES + """,
f AS (
  SELECT series_id, report_period_date, lag(report_period_date) OVER (PARTITION BY series_id ORDER BY report_period_date) AS previous_date,
         source_file
  FROM (SELECT series_id, report_period_date, arg_max(source_file, (accession_number, source_file)) AS source_file
        FROM holdings_raw GROUP BY ALL)),
p AS (
  SELECT f.series_id, f.report_period_date, f.previous_date, id_type, security, sum(balance) AS balance, sum(value) AS value
  FROM f JOIN s USING (source_file) GROUP BY ALL),
j AS (
  SELECT n.series_id, n.report_period_date, n.id_type, n.security, n.previous_date, o.balance AS ob, n.balance AS nb, o.value AS ov, n.value AS nv
  FROM p n LEFT JOIN p o ON o.series_id = n.series_id AND o.report_period_date = n.previous_date
       AND o.id_type = n.id_type AND o.security = n.security
  WHERE n.previous_date IS NOT NULL
  UNION ALL
  SELECT f.series_id, f.report_period_date, o.id_type, o.security, f.previous_date, o.balance, NULL, o.value, NULL
  FROM f JOIN p o ON o.series_id = f.series_id AND o.report_period_date = f.previous_date
  WHERE NOT EXISTS (FROM p n WHERE n.series_id = f.series_id AND n.report_period_date = f.report_period_date
                    AND n.id_type = o.id_type AND n.security = o.security))
SELECT series_id, report_period_date, id_type, security, previous_date,
       CASE WHEN ob IS NULL THEN 'opened' WHEN nb IS NULL THEN 'closed' WHEN nb > ob THEN 'increased' ELSE 'reduced' END AS change,
       CAST(ob AS DOUBLE) AS old_balance, CAST(nb AS DOUBLE) AS new_balance, CAST(ov AS DOUBLE) AS old_value, CAST(nv AS DOUBLE) AS new_value
FROM j WHERE ob IS DISTINCT FROM nb
"""

# Reference SQL for the funds that hold each security.
SECURITY_OWNERS_SQL = SECURITIES_CTES + """,
o AS (SELECT id_type, security, series_id, min(name) AS name, sum(value) AS value FROM l GROUP BY ALL)
SELECT id_type, security, min(name) AS name, count(*) AS funds, CAST(sum(value) AS DOUBLE) AS total_value,
       arg_min(series_id, (-value, series_id)) AS top_series_id, CAST(max(value) AS DOUBLE) AS top_value
FROM o GROUP BY id_type, security
"""

# Reference SQL for the active share against series S000000417.
ACTIVE_SHARE_SQL = SECURITIES_CTES + """,
w AS (SELECT series_id, id_type, security, sum(weight) AS weight FROM l GROUP BY ALL),
b AS (SELECT * FROM w WHERE series_id = 'S000000417'),
k AS (
  SELECT series_id, id_type, security, weight, 0 AS base, 1 AS own, 0 AS other FROM w WHERE series_id <> 'S000000417'
  UNION ALL
  SELECT f.series_id, id_type, security, 0, weight, 0, 1 FROM b, (SELECT DISTINCT series_id FROM w WHERE series_id <> 'S000000417') f),
g AS (SELECT series_id, sum(weight) - sum(base) AS apart, sum(own) * sum(other) AS shared FROM k GROUP BY series_id, id_type, security)
SELECT series_id, CAST(sum(shared) AS BIGINT) AS shared_securities, CAST(sum(abs(apart)) / 2 AS DOUBLE) AS active_share
FROM g WHERE EXISTS (FROM b) GROUP BY series_id
"""

# Reference SQL for each latest portfolio by category, country, currency and level.
FUND_EXPOSURES_SQL = SECURITIES_CTES + """,
u AS (
  UNPIVOT (SELECT series_id, value, weight, asset_category, issuer_category, investment_country, currency, fair_value_level FROM l)
  ON asset_category, issuer_category, investment_country, currency, fair_value_level INTO NAME dimension VALUE category)
SELECT series_id, dimension, category, count(*) AS positions, CAST(sum(value) AS DOUBLE) AS total_value, CAST(sum(weight) AS DOUBLE) AS weight
FROM u GROUP BY series_id, dimension, category
"""

# Reference SQL for the five funds most like each.
SIMILAR_FUNDS_SQL = SECURITIES_CTES + """,
w AS (SELECT series_id, id_type, security, sum(weight) AS weight FROM l GROUP BY ALL),
p AS (
  SELECT a.series_id, b.series_id AS similar_series_id, sum(greatest(least(a.weight, b.weight), 0)) AS overlap, count(*) AS shared_securities
  FROM w a JOIN w b ON a.id_type = b.id_type AND a.security IS NOT DISTINCT FROM b.security AND a.series_id <> b.series_id GROUP BY ALL)
SELECT series_id, CAST(row_number() OVER (PARTITION BY series_id ORDER BY overlap DESC, similar_series_id) AS INTEGER) AS rank,
       similar_series_id, CAST(overlap AS DOUBLE) AS overlap, shared_securities
FROM p WHERE overlap > 0 QUALIFY rank <= 5
"""
