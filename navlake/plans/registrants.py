"""The whole run for a set of registrants: their series and filings, and what became of each filing.

The steps work on tables, not on one registrant after the other.  A page or
document that can't be read costs its own rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navlake.functions.columns import unpad_cik
from navlake.operators.holdings import distinct_holdings
from navlake.sources import pages as P

FILING = ["series_id", "accession_number"]


def listed_series(issuers: DataFrame, pages: DataFrame) -> DataFrame:
    """The series and share classes of each registrant, as on the latest page that lists the series.

    ``cik`` is that of ``issuers``.  Series found in the text of an unreadable
    page have no classes.
    """
    own = pages.withColumn("key", unpad_cik("cik")).drop("cik").join(issuers.select("cik", unpad_cik("cik").alias("key")).distinct(), "key")
    rows = P.parse_series_pages(own).unionByName(P.recover_series_ids(own), allowMissingColumns=True).join(pages.select("page_id", "fetched_at"), "page_id")
    latest = rows.groupBy("cik", "series_id").agg(F.max(F.struct("fetched_at", "page_id"))["page_id"].alias("page_id"))
    return rows.join(latest, ["cik", "series_id", "page_id"]).select(
        "cik", "series_id", F.col("class_pos").alias("listing_pos"), "class_id", "class_name", "ticker")


def series_of_registrants(listing: DataFrame) -> DataFrame:
    """``cik, series_id, fund_ticker``: the first class ticker of each listed series, else 'unknown'."""
    ticker = F.min_by("ticker", F.when(F.col("ticker") != "", F.col("listing_pos")))
    return listing.groupBy("cik", "series_id").agg(F.coalesce(ticker, F.lit("unknown")).alias("fund_ticker"))


def filing_positions(docs: DataFrame, landed: DataFrame, rejects: DataFrame, stored: DataFrame, wanted: DataFrame) -> DataFrame:
    """The positions of each ``wanted`` filing and their ``outcome``: 'extracted', or 'stored' where no document was accepted.

    Of several accepted documents of one filing the last landed counts.
    """
    accepted = docs.join(rejects, "source_file", "left_anti").groupBy(*FILING).agg(
        F.max(F.struct("landed_at", "source_file"))["source_file"].alias("source_file"))
    new = landed.drop(*FILING).join(accepted, "source_file").withColumn("outcome", F.lit("extracted"))
    old = distinct_holdings(stored.join(wanted, FILING, "left_semi")).join(accepted, FILING, "left_anti").withColumn("outcome", F.lit("stored"))
    return new.unionByName(old)


def registrant_outcomes(issuers: DataFrame, series: DataFrame, filings: DataFrame, docs: DataFrame, enriched: DataFrame) -> DataFrame:
    """One row per registrant, series and filing; those without series or filings keep one row."""
    counts = enriched.groupBy(*FILING).agg(F.max("outcome").alias("found"), F.count("*").alias("holdings"), F.count("ticker").alias("with_ticker"))
    refused = docs.select(*FILING).distinct().withColumn("refused", F.lit("rejected"))
    rows = (issuers.select("cik").distinct().join(series, "cik", "left").join(filings.select(*FILING).distinct(), "series_id", "left")
            .join(counts, FILING, "left").join(refused, FILING, "left"))
    outcome = F.when(F.col("accession_number").isNotNull(), F.coalesce("found", "refused", F.lit("missing")))
    return rows.select("cik", "series_id", "fund_ticker", "accession_number", outcome.alias("outcome"),
                       *(F.coalesce(c, F.lit(0)).alias(c) for c in ("holdings", "with_ticker")))
