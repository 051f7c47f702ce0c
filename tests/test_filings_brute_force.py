"""Filing ingestion compared with a plain Python reading of the same documents.

The documents are parsed one by one with ``xml.etree`` on the driver (fine
for the small test tables) and validated by the same rules; the Spark jobs
must give the same holdings and the same rejects.
"""

from __future__ import annotations

import os
import re
import xml.etree.ElementTree as ET

import pyarrow.parquet as pq
import pytest

from conftest import rows_of_spark
from navlake import jobs

FILE_NAME = re.compile(r"nport_([0-9]{1,10})_(S[0-9]{9})_([0-9]{10})_([0-9]{2})_([0-9]{6})\.xml")
NUMBER = re.compile(r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*")
LEAVES = ["name", "lei", "title", "cusip", "balance", "units", "curCd", "valUSD", "pctVal", "payoffProfile",
          "assetCat", "issuerCat", "invCountry", "isRestrictedSec", "fairValLevel"]


def _local(tag) -> str:
    return tag.rsplit("}", 1)[-1] if isinstance(tag, str) else ""


def _child(el, name):
    return next((c for c in el if _local(c.tag) == name), None)


def _text(el, name) -> str:
    c = None if el is None else _child(el, name)
    return "" if c is None else (c.text or "").strip()


def _descendant(el, name):
    return next((d for d in el.iter() if d is not el and _local(d.tag) == name), None)


def _number(s: str):
    return float(s.strip()) if NUMBER.fullmatch(s) else None


def _read(root_dir: str):
    """(holdings rows, reject rows) of every landed document, by the written rules."""
    holdings, rejects = [], []
    for r in pq.read_table(os.path.join(root_dir, "nport_docs.parquet"), columns=["source_file", "xml"]).to_pylist():
        name, xml = r["source_file"], r["xml"]
        m = FILE_NAME.fullmatch(name)
        if not m:
            rejects.append((name, "bad_file_name", 0))
            continue
        try:
            doc = ET.fromstring(xml.encode("utf-8"))
        except ET.ParseError:
            doc = None
        if doc is None or _local(doc.tag) != "edgarSubmission":
            rejects.append((name, "malformed_xml", 0))
            continue
        positions = [d for d in doc.iter() if _local(d.tag) == "invstOrSec"]
        if not positions:
            rejects.append((name, "no_holdings", 0))
            continue
        rows = []
        form = _child(doc, "formData")
        report = _text(_child(form, "genInfo") if form is not None else None, "repPdDate")
        for pos, p in enumerate(positions):
            leaf = {k: _text(p, k) for k in LEAVES}
            isin, other = _descendant(p, "isin"), _descendant(p, "other")
            lending = _child(p, "securityLending")
            loan = _child(lending, "loanByFundCondition") if lending is not None else None
            loan_text = "" if loan is None else loan.get("loanVal", "")
            valid = all(NUMBER.fullmatch(leaf[k]) for k in ("balance", "valUSD", "pctVal"))
            rows.append((valid, (
                name, m.group(1).zfill(10), m.group(2), f"{m.group(3)}-{m.group(4)}-{m.group(5)}", pos,
                leaf["name"], leaf["lei"], leaf["title"], leaf["cusip"],
                "" if isin is None else isin.get("value", ""),
                "" if other is None else other.get("value", ""),
                "" if other is None else other.get("otherDesc", ""),
                _number(leaf["balance"]), leaf["units"], leaf["curCd"], _number(leaf["valUSD"]),
                None if _number(leaf["pctVal"]) is None else _number(leaf["pctVal"]) / 100,
                leaf["payoffProfile"], leaf["assetCat"], leaf["issuerCat"], leaf["invCountry"],
                leaf["isRestrictedSec"], leaf["fairValLevel"],
                _text(lending, "isCashCollateral"), _text(lending, "isNonCashCollateral"),
                "" if loan is None else loan.get("isLoanByFund", ""), _number(loan_text), report)))
        bad = sum(1 for ok, _ in rows if not ok)
        if bad:
            rejects.append((name, "invalid_holding", bad))
        else:
            holdings.extend(row for _, row in rows)
    return holdings, rejects


def rows_of_spark_like(rows):
    def n(v):
        return round(v, 6) if isinstance(v, float) else v
    return sorted((tuple(n(v) for v in r) for r in rows), key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1", "odd"])
def landed(request, data_dir, odd_dir):
    root = odd_dir if request.param == "odd" else os.path.join(data_dir, request.param)
    return root, _read(root)


def test_holdings_equal_a_plain_reading(spark, landed):
    root, (holdings, _) = landed
    got = rows_of_spark(jobs.ingest_filings(spark, root))
    assert len(got) == len(holdings)
    assert got == rows_of_spark_like(holdings)


def test_rejects_equal_a_plain_reading(spark, landed):
    root, (_, rejects) = landed
    got = rows_of_spark(jobs.filing_rejects(spark, root))
    assert got == rows_of_spark_like(rejects)


def _fund_info(root_dir: str):
    """One record per document that parses with an edgarSubmission root."""
    out = []
    for r in pq.read_table(os.path.join(root_dir, "nport_docs.parquet"), columns=["source_file", "xml"]).to_pylist():
        try:
            doc = ET.fromstring(r["xml"].encode("utf-8"))
        except ET.ParseError:
            continue
        if _local(doc.tag) != "edgarSubmission":
            continue
        form = _child(doc, "formData")
        gen = None if form is None else _child(form, "genInfo")
        fund = None if form is None else _child(form, "fundInfo")
        header = _child(doc, "headerData")

        def text(section, leaf):
            return None if section is None else _text(section, leaf)

        def number(leaf):
            return None if fund is None else _number(_text(fund, leaf))

        filer = None if header is None else _child(header, "filerInfo")
        classes = None if filer is None else _child(filer, "seriesClassInfo")
        out.append((r["source_file"], *[text(gen, k) for k in (
            "seriesName", "regName", "seriesId", "regCik", "regLei", "seriesLei", "repPdEnd", "repPdDate",
            "isFinalFiling")], number("totAssets"), number("totLiabs"), number("netAssets"),
            text(header, "submissionType"), text(header, "isConfidential"),
            None if header is None else _text(classes, "classId")))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_fund_info_equals_a_plain_reading(spark, data_dir, odd_dir, folder):
    root = odd_dir if folder == "odd" else os.path.join(data_dir, folder)
    assert rows_of_spark(jobs.extract_fund_info(spark, root)) == rows_of_spark_like(_fund_info(root))


def test_reconciliation_equals_a_plain_sum(spark, landed):
    root, (holdings, _) = landed
    totals: dict[str, float] = {}
    for h in holdings:
        totals[h[0]] = totals.get(h[0], 0.0) + h[15]
    net = {r[0]: r[12] for r in _fund_info(root)}
    got = {r["source_file"]: r for r in jobs.reconcile_net_assets(spark, root).collect()}
    assert set(got) == set(totals)
    for name, total in totals.items():
        r = got[name]
        assert r["position_total"] == pytest.approx(total, rel=1e-9, abs=1e-6)
        assert r["net_assets"] == net[name]
        if net[name] is None:
            assert r["difference"] is None and r["ratio"] is None
        else:
            assert r["difference"] == pytest.approx(total - net[name], rel=1e-9, abs=1e-6)
            assert r["ratio"] == (None if net[name] == 0 else pytest.approx(total / net[name], rel=1e-9))


def test_stream_outcomes_equal_a_plain_reading(spark, landed):
    root, (holdings, rejects) = landed
    counts: dict[str, int] = {}
    for h in holdings:
        counts[h[0]] = counts.get(h[0], 0) + 1
    failed = {r[0] for r in rejects}
    docs = pq.read_table(os.path.join(root, "nport_docs.parquet"), columns=["source_file", "accession_number"])
    want = [(d["source_file"], d["accession_number"], "failed" if d["source_file"] in failed else "processed",
             0 if d["source_file"] in failed else counts.get(d["source_file"], 0)) for d in docs.to_pylist()]
    assert rows_of_spark(jobs.stream_ingest_filings(spark, root)) == rows_of_spark_like(want)
