"""Writers of documents at exact paths (published JSON, flat dumps).

Spark's own writers name files ``part-*``; a published document must sit
at a fixed key such as ``latest/{ticker}/holdings_enriched.json``.  The
writer here runs on the executors: rows carrying (key, order, text) are
clustered by key and sorted, and each task streams the fragments of its
keys into files, writing ``head``, the fragments joined by ``sep``, and
``tail``.  A document is never assembled in memory, so its size is bound
by storage, not by a task's heap.  Each file is written under a temporary
name and then moved into place, so a retried task simply rewrites it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RESULT_SCHEMA = "key string, bytes long, success boolean"


# How Spark names a store's scheme, and how Arrow does.
SCHEMES = {"file": "file", "hdfs": "hdfs", "s3": "s3", "s3a": "s3", "gs": "gs", "abfs": "abfs", "abfss": "abfss"}


def qualified_root(spark: SparkSession, root: str) -> str:
    """``root`` as the whole cluster sees it: a path without a scheme lies in Spark's default file system.

    Raises a ValueError for a store that documents can't be written to.
    """
    scheme, found, path = root.partition(":")
    if not found or "/" in scheme:
        files = spark.sparkContext._jvm.org.apache.hadoop.fs
        whole = files.FileSystem.get(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(files.Path(root)).toString()
        scheme, _, path = whole.partition(":")
    if scheme not in SCHEMES:
        raise ValueError(f"documents can't be written to {scheme}: folders")
    return f"{SCHEMES[scheme]}:{path}"


def _writer(root: str):
    # The task function refers to no function of this package, so executors
    # need only pandas and pyarrow to run it.
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import pyarrow.fs as pafs

        def key_ok(key: str) -> bool:
            parts = key.split("/")
            return bool(key) and not key.startswith("/") and all(p not in ("", ".", "..") for p in parts)

        scheme, _, path = root.partition(":")
        if scheme == "file":
            fs, base = pafs.LocalFileSystem(), "/" + path.lstrip("/")
        else:
            fs, base = pafs.FileSystem.from_uri(root)
        results: list[tuple[str, int, bool]] = []
        state = {"key": None, "stream": None, "tmp": None, "bytes": 0, "sep": "", "tail": "", "first": True}

        def close() -> None:
            if state["stream"] is None:
                return
            data = state["tail"].encode("utf-8")
            state["stream"].write(data)
            state["stream"].close()
            final = f"{base}/{state['key']}"
            fs.move(state["tmp"], final)
            results.append((state["key"], state["bytes"] + len(data), True))
            state["stream"] = None

        def open_(key: str, head: str, sep: str, tail: str) -> None:
            final = f"{base}/{key}"
            parent = final.rsplit("/", 1)[0]
            fs.create_dir(parent, recursive=True)
            tmp = f"{parent}/.{final.rsplit('/', 1)[1]}.{uuid.uuid4().hex}.tmp"
            stream = fs.open_output_stream(tmp)
            data = head.encode("utf-8")
            stream.write(data)
            state.update(key=key, stream=stream, tmp=tmp, bytes=len(data), sep=sep, tail=tail, first=True)

        for pdf in batches:
            for key, head, sep, tail, text in zip(pdf["key"], pdf["head"], pdf["sep"], pdf["tail"], pdf["text"]):
                if key != state["key"]:
                    close()
                    if not key_ok(key):
                        results.append((key, 0, False))
                        state["key"] = key
                        continue
                    open_(key, head or "", sep or "", tail or "")
                if state["stream"] is None:
                    continue
                data = ((state["sep"] if not state["first"] else "") + (text or "")).encode("utf-8")
                state["stream"].write(data)
                state["bytes"] += len(data)
                state["first"] = False
            if results:
                yield pd.DataFrame(results, columns=["key", "bytes", "success"])
                results.clear()
        close()
        if results:
            yield pd.DataFrame(results, columns=["key", "bytes", "success"])

    return write


def write_documents(fragments: DataFrame, root: str) -> DataFrame:
    """Write one file per ``key`` below ``root``; return (key, bytes, success).

    ``fragments`` has columns ``key``, ``seq`` (order inside the document),
    ``text`` and the per-key ``head``, ``sep`` and ``tail``.  The result is
    lazy: writing happens when it is evaluated (once).
    """
    rows = fragments.select("key", "seq", "head", "sep", "tail", "text")
    ordered = rows.repartition("key").sortWithinPartitions("key", "seq")
    return ordered.mapInPandas(_writer(qualified_root(fragments.sparkSession, root)), RESULT_SCHEMA)


def single_document(text_col, key: str) -> dict:
    """Columns that make each row one whole document at ``key``."""
    return {"key": F.lit(key), "seq": F.lit(0), "head": F.lit(""), "sep": F.lit(""), "tail": F.lit(""),
            "text": text_col}
