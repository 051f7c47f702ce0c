"""The run over all registrants and the attribution of filings (documents and rows made up for the tests, or compared with other jobs)."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

import frames
from navlake import jobs
from navlake.operators import listings as L
from navlake.operators.registry import active_issuers
from navlake.tables import read


def test_attribution_names_each_contradiction(spark):
    classes = frames.classes(spark, [
        (1, frames.T0, "0000000042", "S1", "Old Name", 0, "C9", "A", None),
        (2, frames.T0, "0000000042", "S1", "Big  Fund", 0, "C1", "A", None), (2, frames.T0, "0000000042", "S1", "Big  Fund", 1, "C2", "B", None)])
    landed = spark.createDataFrame([(f, "S9" if f == "unlisted" else "S1") for f in ("good", "bad", "unlisted", "empty")], "source_file string, series_id string")
    info = spark.createDataFrame([("good", "S1", " big fund\n", "42", "C2"), ("bad", "S2", "Other", "43", "C9"), ("unlisted", "S9", "x", "1", "C1"),
                                  ("empty", "", None, "", "")], "source_file string, series_id string, fund_name string, reg_cik string, class_id string")
    got = {r["source_file"]: r["problems"] for r in L.check_attribution(landed, info, classes).collect()}
    assert got == {"good": [], "bad": ["series", "name", "registrant", "class"], "unlisted": ["unlisted"], "empty": []}


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_outcomes_follow_from_the_single_jobs(spark, folder, request):
    """Each step's own job gives the rows; plain Python puts them together."""
    root = request.getfixturevalue(folder)
    short = lambda cik: cik.lstrip("0")
    pages = {r["page_id"]: r for r in read(spark, root, "edgar_pages").drop("html").collect()}
    issuers = {short(r["cik"]): r["cik"] for r in active_issuers(read(spark, root, "registrants")).collect()}
    listed = defaultdict(list)
    for r in [*jobs.parse_series_pages(spark, root).collect(), *jobs.recover_series_ids(spark, root).collect()]:
        fields = r.asDict()
        page = (pages[r["page_id"]]["fetched_at"], r["page_id"])
        listed[short(r["cik"]), r["series_id"]].append((page, -1 if fields.get("class_pos") is None else fields["class_pos"], fields.get("ticker")))
    filings = defaultdict(set)
    for r in jobs.record_filing_metadata(spark, root).collect():
        filings[r["series_id"]].add(r["accession_number"])
    refused = {r["source_file"] for r in jobs.filing_rejects(spark, root).collect()}
    sizes = Counter(r["source_file"] for r in jobs.ingest_filings(spark, root).select("source_file").collect())
    docs, stored = defaultdict(list), defaultdict(list)
    for r in read(spark, root, "nport_docs").drop("xml").collect():
        docs[r["series_id"], r["accession_number"]].append((r["source_file"] not in refused, r["landed_at"], r["source_file"]))
    for r in jobs._enriched(spark, root).select("series_id", "accession_number", "ticker").collect():
        stored[r["series_id"], r["accession_number"]].append(r["ticker"])
    want = {}
    for cik, padded in issuers.items():
        own = [key for key in listed if key[0] == cik]
        if not own:
            want[padded, None, None] = (None, None, 0)
        for key in own:
            last = max(page for page, _, _ in listed[key])
            ticker = next((t for _, t in sorted((pos, t or "") for page, pos, t in listed[key] if page == last) if t), "unknown")
            for accession in filings[key[1]] or [None]:
                landed, old = max(docs[key[1], accession], default=None), stored[key[1], accession]
                outcome = None if accession is None else "extracted" if landed and landed[0] else "stored" if old else "rejected" if landed else "missing"
                size = sizes[landed[2]] if outcome == "extracted" else len(old) if outcome == "stored" else 0
                want[padded, key[1], accession] = (ticker, outcome, size)
    rows = jobs.process_registrants(spark, root).collect()
    assert {(r["cik"], r["series_id"], r["accession_number"]): (r["fund_ticker"], r["outcome"], r["holdings"]) for r in rows} == want and len(rows) == len(want)
    for r in rows:
        known = stored[r["series_id"], r["accession_number"]]
        assert r["with_ticker"] == len([t for t in known if t]) if r["outcome"] == "stored" else r["with_ticker"] <= r["holdings"]
