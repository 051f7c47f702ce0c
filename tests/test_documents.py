"""Fund documents hold exactly the enriched rows of their filing, in order, with nulls as ''."""

from __future__ import annotations

import json
import os

import duckdb
import pytest

from navlake import jobs
from navlake.operators.enrich import ENRICH_HOLDINGS_SQL


def _enriched_by_sql(root: str) -> dict[str, list[tuple]]:
    con = duckdb.connect()
    for name in ("holdings_raw", "id_mappings", "fund_classes"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    rows = con.execute(f"SELECT source_file, holding_pos, fund_ticker, ticker, enrichment_notes "
                       f"FROM ({ENRICH_HOLDINGS_SQL}) ORDER BY source_file, holding_pos").fetchall()
    out: dict[str, list[tuple]] = {}
    for source_file, pos, fund_ticker, ticker, notes in rows:
        out.setdefault(source_file, []).append((fund_ticker, ticker or "", notes or ""))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_documents_hold_the_enriched_rows_in_order(spark, data_dir, odd_dir, folder):
    root = odd_dir if folder == "odd" else os.path.join(data_dir, folder)
    want = _enriched_by_sql(root)
    docs = {r["source_file"]: r for r in jobs.holdings_documents(spark, root).collect()}
    assert set(docs) == set(want)
    for source_file, row in docs.items():
        doc = json.loads(row["doc"])
        holdings = doc["holdings"]
        assert row["total_holdings"] == doc["metadata"]["total_holdings"] == len(holdings) == len(want[source_file])
        assert doc["metadata"]["source_file"] == source_file
        assert doc["metadata"]["upload_timestamp"].startswith("2026-01-01T00:00:00")
        assert [(h["fund_ticker"], h["ticker"], h["enrichment_notes"]) for h in holdings] == want[source_file]
        assert all(v is not None for h in holdings for v in h.values())
        assert all(h["source_file"] == source_file for h in holdings)
