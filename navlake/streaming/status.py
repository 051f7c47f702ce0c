"""Applying the stream of filing status events to the ledger.

Spark keeps the event state of each ledger key in its state store: a set of
max-by folds in (ts, event_id) order (see ``ledger.latest_event_state``).  So
the ledger comes out the same however the events are split into batches, in
whatever order late events arrive, and however often one event is delivered.
A micro-batch reads and writes only the keys that its events touch: their new
ledger rows go to a folder named after the batch id, which a replayed batch
rewrites.  The checkpoint holds state and progress, so a restarted query
applies no event again; a lost state is an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from navlake.operators import ledger as G
from navlake.session import exists
from navlake.sources.files import landed_rows

LEDGER_DDL = ("series_id string, accession_number string, form_type string, download_status string, processing_status string,"
              " file_paths map<string,string>, error_message string, last_processed_at timestamp, batch long")


def write_touched(state: DataFrame, ledger: DataFrame, out: str, batch_id: int) -> None:
    """Write the new ledger rows of the keys in ``state``, what all events so far say of them."""
    G.touched_rows(ledger, state).write.mode("overwrite").parquet(f"{out}/ledger/batch={batch_id}")


def run_status_stream(spark: SparkSession, landing: str, pattern: str, ledger: DataFrame, out: str,
                      checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Apply every newly landed event once (``availableNow``) and stop.

    ``landing`` is the folder events land in; ``pattern`` selects files, or folders of files, by name.
    """
    state = G.latest_event_state(landed_rows(spark, landing, pattern, max_files_per_trigger))
    query = (state.writeStream.outputMode("update")
             .foreachBatch(lambda touched, batch_id: write_touched(touched, ledger, out, batch_id))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def current_ledger(spark: SparkSession, ledger: DataFrame, out: str) -> DataFrame:
    """The ledger with every key as the stream wrote it last; untouched keys as they stand in ``ledger``."""
    base = G.one_per_key(ledger).select(*G.STATUS_COLUMNS)
    if not exists(spark, f"{out}/ledger"):
        return base
    written = spark.read.schema(LEDGER_DDL).parquet(f"{out}/ledger")
    newest = written.groupBy(*G.LEDGER_KEY).agg(
        F.max_by(F.struct(*[c for c in G.STATUS_COLUMNS if c not in G.LEDGER_KEY]), "batch").alias("row"))
    return base.join(newest, G.LEDGER_KEY, "left_anti").unionByName(newest.select(*G.LEDGER_KEY, "row.*"))
