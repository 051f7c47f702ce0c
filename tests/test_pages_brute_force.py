"""Page parsers compared with a plain Python reading of the same pages.

Each landed page is read with the standard library's HTML parser on the
driver (fine for the small test tables), and the listing rules are applied
row by row; the Spark jobs must give the same rows.
"""

from __future__ import annotations

import os
import re
from html.parser import HTMLParser

import pyarrow.parquet as pq
import pytest

from conftest import rows_of_spark
from navlake import jobs

HEADER = re.compile(r"CIK|Series|Class")
ARCHIVE_FOLDER = re.compile(r"/Archives/edgar/data/([0-9]+)/([0-9]{18})/")
ACC_NO = re.compile(r"Acc-no:\s*([0-9]{10}-[0-9]{2}-[0-9]{6})")


class _Tables(HTMLParser):
    """Tables as lists of rows; a row is (cell texts, hrefs of its links)."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.tables: list[list] = []
        self._row = None
        self._cell = None

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            self.tables.append([])
        elif tag == "tr" and self.tables:
            self._row = ([], [])
            self.tables[-1].append(self._row)
        elif tag in ("td", "th") and self._row is not None:
            self._cell = []
            self._row[0].append(self._cell)
        elif tag == "a" and self._row is not None:
            self._row[1].extend(v for k, v in attrs if k == "href" and v)

    def handle_endtag(self, tag):
        if tag in ("td", "th"):
            self._cell = None
        elif tag in ("tr", "table"):
            self._row, self._cell = None, None

    def handle_data(self, data):
        if self._cell is not None:
            self._cell.append(data)


def _tables(html: str):
    p = _Tables()
    p.feed(html)
    p.close()
    return [[(["".join(c).replace("\xa0", " ").strip() for c in cells], links) for cells, links in t]
            for t in p.tables]


def _pages(root: str, kind: str):
    cols = ["page_id", "page_kind", "cik", "series_id", "html"]
    return [r for r in pq.read_table(os.path.join(root, "edgar_pages.parquet"), columns=cols).to_pylist()
            if r["page_kind"] == kind]


def _series_rows(root: str):
    out = []
    for page in _pages(root, "series"):
        tables = _tables(page["html"] or "")
        chosen = next((t for t in tables if any(HEADER.search(" ".join(c)) for c, _ in t)), None)
        if chosen is None:
            continue
        start = next(i for i, (c, _) in enumerate(chosen) if HEADER.search(" ".join(c)))
        current, classes, named = None, {}, {}
        order = []
        for c, _ in chosen[start + 1:]:
            if len(c) >= 2 and re.fullmatch(r"S[0-9]+", c[1]):
                current = (c[1], c[3] if len(c) > 3 else None)
                if c[1] not in named:
                    named[c[1]] = current[1]
                    order.append(c[1])
            elif current and len(c) >= 3 and re.fullmatch(r"C[0-9]+", c[2]):
                n = classes.setdefault(current[0], 0)
                classes[current[0]] = n + 1
                ticker = c[4] if len(c) > 4 else None
                out.append((page["page_id"], page["cik"], current[0], current[1], n, c[2],
                            c[3] if len(c) > 3 else None, ticker if ticker != "" else None))
        out.extend((page["page_id"], page["cik"], s, named[s], None, None, None, None)
                   for s in order if s not in classes)
    return out


def _filing_rows(root: str, form_type: str = "NPORT-P"):
    out = []
    for page in _pages(root, "filings"):
        seen = set()
        for table in _tables(page["html"] or ""):
            for c, links in table:
                if len(c) < 4 or not any(form_type in x for x in c):
                    continue
                m = ACC_NO.search(" ".join(c))
                if m:
                    acc = m.group(1)
                else:
                    link = next((ARCHIVE_FOLDER.search(h) for h in links if ARCHIVE_FOLDER.search(h)), None)
                    if link is None:
                        continue
                    d = link.group(2)
                    acc = f"{d[:10]}-{d[10:12]}-{d[12:]}"
                if acc in seen:
                    continue
                seen.add(acc)
                dated = [x for x in c if len(x) == 10 and "-" in x]
                out.append((page["page_id"], page["series_id"], acc, form_type, dated[0] if dated else None,
                            dated[-1] if len(dated) > 1 else None))
    return out


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_series_pages_equal_a_plain_reading(spark, data_dir, odd_dir, folder):
    root = odd_dir if folder == "odd" else os.path.join(data_dir, folder)
    assert rows_of_spark(jobs.parse_series_pages(spark, root)) == _sorted(_series_rows(root))


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_filing_pages_equal_a_plain_reading(spark, data_dir, odd_dir, folder):
    root = odd_dir if folder == "odd" else os.path.join(data_dir, folder)
    assert rows_of_spark(jobs.parse_filing_pages(spark, root)) == _sorted(_filing_rows(root))


class _Links(HTMLParser):
    """All visible text of a page, and its links as (href, link text)."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.text: list[str] = []
        self.links: list[tuple[str, str]] = []
        self._open = None

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            href = next((v for k, v in attrs if k == "href" and v is not None), None)
            self._open = (href, []) if href is not None else None

    def handle_endtag(self, tag):
        if tag == "a" and self._open is not None:
            self.links.append((self._open[0], "".join(self._open[1])))
            self._open = None

    def handle_data(self, data):
        self.text.append(data)
        if self._open is not None:
            self._open[1].append(data)


def _links(html: str) -> _Links:
    p = _Links()
    p.feed(html or "")
    p.close()
    return p


def _all_pages(root: str):
    cols = ["page_id", "page_kind", "cik", "series_id", "accession_number", "start", "fetched_at", "html"]
    return pq.read_table(os.path.join(root, "edgar_pages.parquet"), columns=cols).to_pylist()


def _recovered_series(root: str):
    parsed = {r[0] for r in _series_rows(root)}
    out = set()
    for page in _all_pages(root):
        if page["page_kind"] != "series" or page["page_id"] in parsed:
            continue
        for s in re.findall(r"S[0-9]{9}(?![0-9])", "".join(_links(page["html"]).text)):
            out.add((page["page_id"], page["cik"], s, "regex_fallback"))
    return list(out)


def _recovered_links(root: str, form_type: str = "NPORT-P"):
    parsed = {r[0] for r in _filing_rows(root, form_type)}
    out = set()
    for page in _all_pages(root):
        if page["page_kind"] != "filings" or page["page_id"] in parsed:
            continue
        for href, label in _links(page["html"]).links:
            m = ARCHIVE_FOLDER.search(href)
            if m and form_type.lower() in label.lower():
                d = m.group(2)
                out.add((page["page_id"], page["series_id"], f"{d[:10]}-{d[10:12]}-{d[12:]}", "link_extraction"))
    return list(out)


def _picked_documents(root: str):
    out = []
    for page in _all_pages(root):
        if page["page_kind"] != "index":
            continue
        xml = [h for h, _ in _links(page["html"]).links if h.lower().endswith(".xml")]
        named = [h for h in xml if "nport" in h.split("/")[-1].lower() or "primary_doc" in h.split("/")[-1].lower()]
        chosen = (named or xml or [None])[0]
        m = re.search(r"/Archives/edgar/data/([0-9]+)", chosen or "")
        cik = m.group(1) if m else page["cik"]
        out.append((page["page_id"], page["accession_number"],
                    chosen.split("/")[-1] if chosen else "primary_doc.xml",
                    None if cik is None else re.sub(r"^0+", "", cik.strip())))
    return out


def _next_pages(root: str, page_size: int = 500):
    listed = {r[0] for r in _series_rows(root)} | {r[0] for r in _recovered_series(root)}
    last: dict[str, dict] = {}
    for page in _all_pages(root):
        if page["page_kind"] != "series":
            continue
        key = (page["start"] or 0, page["fetched_at"])
        if page["cik"] not in last or key > ((last[page["cik"]]["start"] or 0), last[page["cik"]]["fetched_at"]):
            last[page["cik"]] = page
    out = []
    for cik, page in last.items():
        start = page["start"] or 0
        offsets = [int(x) for x in re.findall(r"[?&;]start=([0-9]+)", page["html"] or "")]
        if page["page_id"] in listed and offsets and max(offsets) > start:
            out.append((cik, start, start + page_size))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
@pytest.mark.parametrize("name,reading", [
    ("recover_series_ids", _recovered_series), ("recover_filing_links", _recovered_links),
    ("pick_filing_document", _picked_documents), ("next_page_worklist", _next_pages)])
def test_page_fallbacks_equal_a_plain_reading(spark, data_dir, odd_dir, folder, name, reading):
    root = odd_dir if folder == "odd" else os.path.join(data_dir, folder)
    assert rows_of_spark(getattr(jobs, name)(spark, root)) == _sorted(reading(root))


def _discovered(root: str):
    """The ledger after upserting the filings listed on the landed pages."""
    import datetime as dt

    def day(text):
        try:
            return dt.date.fromisoformat(text) if text and len(text) == 10 else None
        except ValueError:
            return None

    fetched = {p["page_id"]: p["fetched_at"] for p in _all_pages(root)}
    cands: dict[tuple, tuple] = {}
    for page_id, series_id, acc, form, filed, reported in _filing_rows(root):
        key = (series_id, acc, form)
        rank = (fetched[page_id], page_id)
        if key not in cands or rank > cands[key][0]:
            cands[key] = (rank, day(filed), day(reported))
    cols = ["report_id", "series_id", "accession_number", "form_type", "filing_date", "report_date",
            "download_status", "processing_status", "updated_at"]
    ledger: dict[tuple, dict] = {}
    for r in pq.read_table(os.path.join(root, "filing_ledger.parquet"), columns=cols).to_pylist():
        key = (r["series_id"], r["accession_number"], r["form_type"])
        old = ledger.get(key)
        rank = (r["updated_at"] is not None, r["updated_at"] or 0, r["report_id"])
        if old is None or rank > (old["updated_at"] is not None, old["updated_at"] or 0, old["report_id"]):
            ledger[key] = r
    out = []
    for key in set(cands) | set(ledger):
        old, cand = ledger.get(key), cands.get(key)
        filed = cand[1] if cand and cand[1] is not None else (old["filing_date"] if old else None)
        reported = cand[2] if cand and cand[2] is not None else (old["report_date"] if old else None)
        out.append((*key, filed, reported, old["download_status"] if old else "pending",
                    old["processing_status"] if old else "pending", old is None))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_discovered_ledger_equals_a_plain_upsert(spark, data_dir, odd_dir, folder):
    root = odd_dir if folder == "odd" else os.path.join(data_dir, folder)
    assert rows_of_spark(jobs.discover_filings(spark, root)) == _sorted(_discovered(root))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_filing_envelopes_round_trip_the_listed_filings(spark, data_dir, odd_dir, folder):
    root = odd_dir if folder == "odd" else os.path.join(data_dir, folder)
    listed = _filing_rows(root)
    got = jobs.filing_envelopes(spark, root).collect()
    assert _sorted((r["series_id"], r["accession_number"], r["form_type"], r["filing_date"], r["report_date"])
                   for r in got) == _sorted((s, a, f, d, p) for _, s, a, f, d, p in listed)
    for r in got:
        assert r["total_filings"] == sum(1 for x in listed if x[1] == r["series_id"])
    # Newest filing date first inside each envelope.
    by_series: dict[str, list] = {}
    for r in sorted(got, key=lambda r: r["filing_pos"]):
        by_series.setdefault(r["series_id"], []).append(r["filing_date"] or "")
    assert all(dates == sorted(dates, reverse=True) for dates in by_series.values())
