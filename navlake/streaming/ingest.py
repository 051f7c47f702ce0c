"""Incremental ingestion of landed filings with Structured Streaming.

Landed documents are read as a file stream; each micro-batch is parsed,
validated and enriched exactly like the batch job.  Its holdings and the
outcome of each file are written to folders named after the batch id, so a
replayed batch rewrites its own folders, and the checkpoint makes a
restarted query skip files it has already committed.  A file that lands
again counts as it landed last: readers take each file's newest outcome and
the holdings of that batch only, none if the file is now refused.  Late
filings need no watermark: "latest" is decided by report date when
publishing, not by arrival.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from navlake.operators import enrich as E
from navlake.session import exists
from navlake.sources import filings as X
from navlake.sources.files import landed_rows

STATUS_DDL = "source_file string, accession_number string, status string, holdings long, batch long"


def process_batch(batch: DataFrame, mappings: DataFrame, classes: DataFrame, out: str, batch_id: int) -> None:
    """Parse, validate and enrich one micro-batch of landed documents; write its results."""
    stage = f"{out}/_parsed/batch={batch_id}/run={uuid.uuid4().hex[:12]}"
    parsed = X.parse_filings(batch).stage(stage)
    holdings, rejects = X.ingest(parsed)
    enriched = E.enrich_holdings(holdings, mappings, classes).select(
        *X.HOLDING_COLUMNS, "fund_ticker", "is_derivative", "ticker", "ticker_source", "enrichment_notes")
    enriched.write.mode("overwrite").parquet(f"{out}/holdings/batch={batch_id}")
    counts = holdings.groupBy("source_file").agg(F.count(F.lit(1)).alias("holdings"))
    status = (batch.select("source_file", "accession_number")
              .join(rejects.select("source_file", F.lit(True).alias("rejected")), "source_file", "left")
              .join(counts, "source_file", "left")
              .select("source_file", "accession_number",
                      F.when(F.col("rejected").isNull(), F.lit("processed")).otherwise(F.lit("failed")).alias("status"),
                      F.when(F.col("rejected").isNull(), F.coalesce("holdings", F.lit(0))).otherwise(F.lit(0))
                      .cast("long").alias("holdings")))
    status.write.mode("overwrite").parquet(f"{out}/status/batch={batch_id}")


def run_ingest(spark: SparkSession, landing: str, pattern: str, mappings: DataFrame, classes: DataFrame,
               out: str, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Process every newly landed document once (``availableNow``) and stop.

    ``landing`` is the folder documents land in; ``pattern`` selects files, or folders of files, by name.
    """
    query = (landed_rows(spark, landing, pattern, max_files_per_trigger).writeStream
             .foreachBatch(lambda df, batch_id: process_batch(df, mappings, classes, out, batch_id))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def _latest_outcomes(spark: SparkSession, out: str) -> DataFrame:
    """The newest outcome of each landed file, with the batch it belongs to."""
    if not exists(spark, f"{out}/status"):
        return spark.createDataFrame([], STATUS_DDL)
    status = spark.read.schema(STATUS_DDL).parquet(f"{out}/status")
    newest = F.max_by(F.struct("accession_number", "status", "holdings", "batch"), "batch")
    return status.groupBy("source_file").agg(newest.alias("s")).select("source_file", "s.*")


def read_status(spark: SparkSession, out: str) -> DataFrame:
    """One row per landed file: its newest outcome; none before the first batch."""
    return _latest_outcomes(spark, out).drop("batch")


def read_holdings(spark: SparkSession, out: str) -> DataFrame:
    """Accepted, enriched positions of every landed file as it landed last."""
    ddl = X.HOLDINGS_DDL + (", fund_ticker string, is_derivative boolean, ticker string, ticker_source string,"
                            " enrichment_notes string, batch long")
    current = _latest_outcomes(spark, out).where("status = 'processed'").select("source_file", "batch")
    return (spark.read.schema(ddl).parquet(f"{out}/holdings")
            .join(current, ["source_file", "batch"], "left_semi").drop("batch"))
