"""Published documents, CSV snapshots and JSON dumps round trip exactly."""

from __future__ import annotations

import json

import frames
import pytest

from navlake.operators import enrich as E
from navlake.sources.publish import write_documents

AS_OF = "2026-01-01 00:00:00"


def _enriched(spark):
    a = "nport_0000000001_S000000001_0000000001_25_000001.xml"
    b = "nport_0000000001_S000000001_0000000001_25_000002.xml"
    rows = frames.holdings(spark, [
        dict(source_file=a, holding_pos=0, name="Old", report_period_date="2024-12-31"),
        dict(source_file=b, holding_pos=1, name="Second", lei=None, value_usd="N/A",
             report_period_date="2025-03-31"),
        dict(source_file=b, holding_pos=0, name='First "quoted", with comma', value_usd="12.5",
             report_period_date="2025-03-31"),
    ])
    classes = frames.classes(spark, [(0, frames.T0, "1", "S000000001", "F", 0, "C000000001", "A", "FUNDX")])
    return E.enrich_holdings(rows, frames.mappings(spark, []), classes)


def test_unsafe_keys_are_refused(spark, tmp_path):
    frags = spark.createDataFrame([("../escape.json", 0, "", "", "", "x"), ("ok/a.json", 0, "[", ",", "]", "1")],
                                  "key string, seq int, head string, sep string, tail string, text string")
    got = {r["key"]: r["success"] for r in write_documents(frags, str(tmp_path)).collect()}
    assert got == {"../escape.json": False, "ok/a.json": True}
    assert not (tmp_path.parent / "escape.json").exists()


def test_roots_are_qualified(spark, tmp_path):
    from navlake.sources.publish import qualified_root
    assert qualified_root(spark, str(tmp_path)) == f"file:{tmp_path}"
    assert qualified_root(spark, "s3a://bucket/x") == "s3://bucket/x"
    with pytest.raises(ValueError):
        qualified_root(spark, "odd://x/y")
