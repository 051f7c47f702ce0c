"""Streaming ingestion equals the batch job, in any batch split and across restarts."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

import frames
from conftest import rows_of_spark
from navlake import tables
from navlake.operators import enrich as E
from navlake.sources import filings as X
from navlake.streaming import ingest as I
from navlake.streaming import status as T
from test_filings import doc, position


def _land(src: str, dest: str, names: list[str]) -> None:
    """Copy the given landed documents into ``dest`` as one Parquet file per document."""
    docs = pq.read_table(os.path.join(src, "nport_docs.parquet"))
    os.makedirs(dest, exist_ok=True)
    for i, name in enumerate(names):
        pq.write_table(docs.filter(pc.equal(docs["source_file"], name)),
                       os.path.join(dest, f"nport_docs_{i:04d}.parquet"))


def test_stream_in_small_batches_with_a_restart_equals_batch(spark, sf001, tmp_path):
    names = sorted(pq.read_table(os.path.join(sf001, "nport_docs.parquet"), columns=["source_file"])
                   .column("source_file").to_pylist())
    landing = str(tmp_path / "landing")
    mappings, classes = tables.read(spark, sf001, "id_mappings"), tables.read(spark, sf001, "fund_classes")
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    half = len(names) // 2
    _land(sf001, landing, names[:half])
    I.run_ingest(spark, landing, "nport_docs_*.parquet", mappings, classes, out, checkpoint, max_files_per_trigger=2)
    _land(sf001, landing, names)  # the rest lands later; earlier files are rewritten unchanged
    I.run_ingest(spark, landing, "nport_docs_*.parquet", mappings, classes, out, checkpoint, max_files_per_trigger=3)
    I.run_ingest(spark, landing, "nport_docs_*.parquet", mappings, classes, out, checkpoint)

    holdings, _ = X.ingest(X.parse_filings(tables.read(spark, sf001, "nport_docs")))
    want = E.enrich_holdings(holdings, mappings, classes).select(
        *X.HOLDING_COLUMNS, "fund_ticker", "is_derivative", "ticker", "ticker_source", "enrichment_notes")
    got = I.read_holdings(spark, out).select(*want.columns)
    assert rows_of_spark(got) == rows_of_spark(want)
    status = I.read_status(spark, out)
    assert status.count() == status.select("source_file").distinct().count() == len(names)


def test_files_landed_again_count_once_and_as_they_are_now(spark, tmp_path):
    mappings, classes = frames.mappings(spark, []), frames.classes(spark, [])
    landing, out, checkpoint = (str(tmp_path / n) for n in ("landing", "out", "checkpoint"))
    short, padded = (f"nport_{cik}_S000000001_0000000042_25_000001.xml" for cik in ("42", "0000000042"))
    good, empty = doc([position(), position(name="Beta")]), doc([])

    def land(name, text):
        row = [(name, "0000000042-25-000001", text)]
        (spark.createDataFrame(row, "source_file string, accession_number string, xml string").coalesce(1)
         .write.mode("append").parquet(landing))
        I.run_ingest(spark, landing, "*.parquet", mappings, classes, out, checkpoint)
        return ({r["source_file"]: (r["status"], r["holdings"]) for r in I.read_status(spark, out).collect()},
                sorted((r["source_file"], r["holding_pos"]) for r in I.read_holdings(spark, out).collect()))

    assert I.read_status(spark, out).count() == 0
    land(short, good)
    both = ({short: ("processed", 2), padded: ("processed", 2)},
            [(padded, 0), (padded, 1), (short, 0), (short, 1)])
    assert land(padded, good) == both
    assert land(padded, good) == both
    assert land(short, empty) == ({short: ("failed", 0), padded: ("processed", 2)}, [(padded, 0), (padded, 1)])


def test_documents_and_events_may_land_in_folders_of_files(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    names = [f"nport_{cik}_S000000001_0000000042_25_000001.xml" for cik in ("41", "42")]
    for name in names:
        (spark.createDataFrame([(name, "0000000042-25-000001", doc([position()]))], "source_file string, accession_number string, xml string")
         .write.mode("append").parquet(f"{landing}/docs.parquet"))
    _land_events(spark, f"{landing}/events.parquet", [(1, "a", 5, "download", "downloaded")])
    ledger = spark.createDataFrame(
        [(1, "S1", "a", "NPORT-P", "pending", "pending", None, None, None, None)],
        "report_id long, series_id string, accession_number string, form_type string, download_status string, processing_status string,"
        " file_paths map<string,string>, error_message string, last_processed_at timestamp, updated_at timestamp")
    for _ in range(2):
        I.run_ingest(spark, landing, "docs.parquet", frames.mappings(spark, []), frames.classes(spark, []), out, f"{out}-docs")
        T.run_status_stream(spark, landing, "events.parquet", ledger, out, f"{out}-events")
    assert sorted((r["source_file"], r["holdings"]) for r in I.read_status(spark, out).collect()) == [(n, 1) for n in names]
    assert [r["download_status"] for r in T.current_ledger(spark, ledger, out).collect()] == ["downloaded"]


EVENTS = ("event_id long, series_id string, accession_number string, form_type string, ts timestamp, kind string, status string,"
          " file_paths map<string,string>, error_message string")


def _land_events(spark, landing: str, rows: list[tuple]) -> None:
    """Status events made up for the test, one file for each."""
    for number, key, day, kind, status in rows:
        row = (number, "S1", key, "NPORT-P", dt.datetime(2025, 1, day), kind, status, None, None)
        spark.createDataFrame([row], EVENTS).coalesce(1).write.mode("append").parquet(landing)


def test_a_batch_writes_only_the_ledger_rows_it_touches(spark, tmp_path):
    landing, out, checkpoint = (str(tmp_path / n) for n in ("landing", "out", "checkpoint"))
    ledger = spark.createDataFrame(
        [(i, "S1", key, "NPORT-P", "pending", "pending", None, None, None, None) for i, key in enumerate("abcd")],
        "report_id long, series_id string, accession_number string, form_type string, download_status string, processing_status string,"
        " file_paths map<string,string>, error_message string, last_processed_at timestamp, updated_at timestamp")

    def run():
        T.run_status_stream(spark, landing, "*.parquet", ledger, out, checkpoint, max_files_per_trigger=1)
        return {r["accession_number"]: (r["download_status"], r["processing_status"]) for r in T.current_ledger(spark, ledger, out).collect()}

    _land_events(spark, landing, [(1, "a", 5, "download", "downloaded"), (2, "b", 5, "download", "failed"), (3, "x", 5, "download", "failed")])
    want = {"a": ("downloaded", "pending"), "b": ("failed", "pending"), "c": ("pending",) * 2, "d": ("pending",) * 2}
    assert run() == want
    # A late event, one delivered again and one for another step; the restarted stream still knows the earlier ones.
    _land_events(spark, landing, [(4, "a", 3, "download", "failed"), (2, "b", 5, "download", "failed"), (5, "a", 6, "processing", "processed")])
    assert run() == {**want, "a": ("downloaded", "processed")} == run()
    written = spark.read.parquet(f"{out}/ledger").groupBy("batch").count().collect()
    assert len(written) > 3 and all(r["count"] == 1 for r in written)


def test_a_lost_event_state_is_an_error(spark, tmp_path):
    landing, out, checkpoint = (str(tmp_path / n) for n in ("landing", "out", "checkpoint"))
    ledger = spark.createDataFrame([], EVENTS.replace("ts timestamp", "updated_at timestamp, report_id long, last_processed_at timestamp"))
    ledger = ledger.withColumnsRenamed({"kind": "download_status", "status": "processing_status"})
    _land_events(spark, landing, [(1, "a", 5, "download", "downloaded")])
    T.run_status_stream(spark, landing, "*.parquet", ledger, out, checkpoint)
    shutil.rmtree(f"{checkpoint}/state")
    _land_events(spark, landing, [(2, "a", 6, "download", "downloaded")])
    with pytest.raises(StreamingQueryException):
        T.run_status_stream(spark, landing, "*.parquet", ledger, out, checkpoint)
