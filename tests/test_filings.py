"""Filing ingestion: XML paths, whole-filing rejects and fund records (documents made up for the tests)."""

from __future__ import annotations

from pyspark.sql import functions as F

from navlake.sources import filings as X

HEAD = ('<?xml version="1.0" encoding="UTF-8"?>\n<edgarSubmission xmlns="http://www.sec.gov/edgar/nport">'
        "<headerData><submissionType>NPORT-P</submissionType><isConfidential>false</isConfidential>"
        "<filerInfo><seriesClassInfo><seriesId>S000000001</seriesId><classId>C000000007</classId>"
        "<classId>C000000008</classId></seriesClassInfo></filerInfo></headerData><formData>"
        "<genInfo><regName> Test Trust </regName><regCik>0000000042</regCik><seriesName>Test Fund</seriesName>"
        "<seriesId>S000000001</seriesId><repPdEnd>2025-06-30</repPdEnd><repPdDate>2025-03-31</repPdDate>"
        "<isFinalFiling>N</isFinalFiling></genInfo>{fund}<invstOrSecs>{positions}</invstOrSecs></formData>"
        "</edgarSubmission>\n")
FUND = "<fundInfo><totAssets>1000.5</totAssets><totLiabs>0.5</totLiabs><netAssets>{net}</netAssets></fundInfo>"


def position(name="Alpha &amp; Co", value="100.25", pct="2.5", ids="", lending=""):
    return (f"<invstOrSec><name>{name}</name><lei>L1</lei><title>Alpha</title><cusip>012345678</cusip>{ids}"
            f"<balance>10</balance><units>NS</units><curCd>USD</curCd><valUSD>{value}</valUSD><pctVal>{pct}</pctVal>"
            "<payoffProfile>Long</payoffProfile><assetCat>EC</assetCat><issuerCat>CORP</issuerCat>"
            "<invCountry>US</invCountry><isRestrictedSec>N</isRestrictedSec><fairValLevel>1</fairValLevel>"
            f"<securityLending><isCashCollateral>N</isCashCollateral><isNonCashCollateral>N</isNonCashCollateral>"
            f"{lending}</securityLending></invstOrSec>")


def doc(positions, net="900"):
    return HEAD.format(fund=FUND.format(net=net), positions="".join(positions))


GOOD = "nport_42_S000000001_0000000042_25_000001.xml"


def _docs(spark, rows):
    return spark.createDataFrame(rows, "source_file string, xml string")


def test_accepted_filing_paths_and_types(spark):
    ids = ('<identifiers><other otherDesc="SEDOL" value="B1"/><other otherDesc="Internal" value="X2"/></identifiers>'
           '<identifiers><wrapper><isin value="US0123456789"/></wrapper></identifiers>')
    lending = '<loanByFundCondition isLoanByFund="Y" loanVal="12.5"/>'
    docs = _docs(spark, [(GOOD, doc([position(ids=ids, lending=lending), position(name=" Beta ")]))])
    holdings, rejects = X.ingest(X.parse_filings(docs))
    rows = sorted(holdings.collect(), key=lambda r: r["holding_pos"])
    assert rejects.count() == 0 and len(rows) == 2
    first = rows[0]
    assert first["cik"] == "0000000042" and first["accession_number"] == "0000000042-25-000001"
    assert first["name"] == "Alpha & Co" and first["cusip"] == "012345678"
    assert first["isin"] == "US0123456789" and (first["other_id"], first["other_id_desc"]) == ("B1", "SEDOL")
    assert first["percent_value"] == 0.025 and first["value_usd"] == 100.25
    assert (first["is_loan_by_fund"], first["loan_value"]) == ("Y", 12.5)
    assert first["report_period_date"] == "2025-03-31"
    assert rows[1]["name"] == "Beta" and rows[1]["isin"] == "" and rows[1]["loan_value"] is None


def test_rejects_take_the_first_reason(spark):
    truncated = doc([position(), position()])[:-60]
    docs = _docs(spark, [
        ("backup_copy.xml", doc([position()])),
        ("nport_42_S000000001_0000000042_25_000002.xml", truncated),
        ("nport_42_S000000001_0000000042_25_000003.xml", doc([])),
        ("nport_42_S000000001_0000000042_25_000004.xml", doc([position(value="N/A"), position(pct=""),
                                                              position()])),
        (GOOD, doc([position()])),
    ])
    holdings, rejects = X.ingest(X.parse_filings(docs))
    got = {r["source_file"]: (r["reason"], r["bad_positions"]) for r in rejects.collect()}
    assert got == {
        "backup_copy.xml": ("bad_file_name", 0),
        "nport_42_S000000001_0000000042_25_000002.xml": ("malformed_xml", 0),
        "nport_42_S000000001_0000000042_25_000003.xml": ("no_holdings", 0),
        "nport_42_S000000001_0000000042_25_000004.xml": ("invalid_holding", 2),
    }
    assert {r["source_file"] for r in holdings.collect()} == {GOOD}


def test_fund_info_sections(spark):
    no_fund = HEAD.format(fund="", positions=position())
    docs = _docs(spark, [(GOOD, doc([position()], net="N/A")), ("other.xml", no_fund),
                         ("cut.xml", doc([position()])[:100])])
    got = {r["source_file"]: r for r in X.fund_info(X.parse_filings(docs)).collect()}
    assert set(got) == {GOOD, "other.xml"}
    assert got[GOOD]["reg_name"] == "Test Trust" and got[GOOD]["net_assets"] is None
    assert got[GOOD]["total_assets"] == 1000.5 and got[GOOD]["class_id"] == "C000000007"
    assert got[GOOD]["reg_lei"] == ""
    assert got["other.xml"]["total_assets"] is None and got["other.xml"]["fund_name"] == "Test Fund"


def test_reconcile_net_assets(spark):
    docs = _docs(spark, [(GOOD, doc([position(value="500"), position(value="400")], net="1000"))])
    parsed = X.parse_filings(docs)
    r = X.reconcile_net_assets(X.ingest(parsed)[0], X.fund_info(parsed)).first()
    assert (r["position_total"], r["difference"], r["ratio"]) == (900.0, -100.0, 0.9)


def test_broken_position_element_makes_the_filing_malformed(spark):
    broken = position().replace("</lei>", "")
    docs = _docs(spark, [(GOOD, doc([position(), broken, position()]))])
    holdings, rejects = X.ingest(X.parse_filings(docs))
    assert [(r["reason"], r["bad_positions"]) for r in rejects.collect()] == [("malformed_xml", 0)]
    assert holdings.count() == 0


def test_positions_of_several_sections_keep_document_order(spark):
    two = doc([position(name="A"), position(name="B")]).replace(
        "</invstOrSecs>", f"</invstOrSecs><invstOrSecs>{position(name='C')}</invstOrSecs>", 1)
    docs = _docs(spark, [(GOOD, two)])
    holdings, rejects = X.ingest(X.parse_filings(docs))
    assert rejects.count() == 0
    assert [(r["holding_pos"], r["name"]) for r in holdings.orderBy("holding_pos").collect()] == [
        (0, "A"), (1, "B"), (2, "C")]


def test_staged_parse_gives_the_same_rows(spark, tmp_path):
    docs = _docs(spark, [(GOOD, doc([position(), position(name="Beta")])),
                         ("nport_42_S000000001_0000000042_25_000004.xml", doc([position(value="N/A")]))])
    parsed = X.parse_filings(docs)
    staged = parsed.stage(str(tmp_path / "parsed"))
    for a, b in zip(X.ingest(parsed), X.ingest(staged)):
        assert sorted(a.collect()) == sorted(b.collect())
    assert sorted(X.fund_info(parsed).collect()) == sorted(X.fund_info(staged).collect())


def test_landed_files_are_read_whole_with_their_names(spark, tmp_path):
    landing = tmp_path / "landing" / "0000000042"
    landing.mkdir(parents=True)
    (landing / GOOD).write_text(doc([position(), position(name="Beta")]))
    (landing / "notes.txt").write_text("not a filing")
    docs = X.read_landed_files(spark, str(tmp_path / "landing"))
    assert [r["source_file"] for r in docs.collect()] == [GOOD]
    holdings, rejects = X.ingest(X.parse_filings(docs))
    assert rejects.count() == 0 and sorted(r["name"] for r in holdings.collect()) == ["Alpha & Co", "Beta"]


def _ingested(spark, text):
    holdings, rejects = X.ingest(X.parse_filings(_docs(spark, [(GOOD, text)])))
    return holdings.orderBy("holding_pos").collect(), [(r["reason"], r["bad_positions"]) for r in rejects.collect()]


def test_first_ids_come_in_document_order_from_any_depth(spark):
    ids = ('<debtSec><ref><isin value="US1111111111"/></ref></debtSec>'
           '<derivativeInfo><isin value="US2222222222"/><other value="D1" otherDesc="in a swap"/></derivativeInfo>'
           '<identifiers><isin value="US3333333333"/><other otherDesc="Internal" value="X2"/></identifiers>')
    rows, rejects = _ingested(spark, doc([position(ids=ids)]))
    assert rejects == []
    assert (rows[0]["isin"], rows[0]["other_id"], rows[0]["other_id_desc"]) == ("US1111111111", "D1", "in a swap")


def test_id_attributes_are_decoded_once(spark):
    first = """<identifiers><other otherDesc="5&quot; value='7' > note" value='A&amp;amp;B'/></identifiers>"""
    bare = '<identifiers><isin/><isin value="US3333333333"></isin><other value=" &#65; "></other></identifiers>'
    rows, rejects = _ingested(spark, doc([position(ids=first), position(ids=bare)]))
    assert rejects == []
    assert (rows[0]["other_id"], rows[0]["other_id_desc"]) == ("A&amp;B", "5\" value='7' > note")
    assert (rows[1]["isin"], rows[1]["other_id"], rows[1]["other_id_desc"]) == ("", " A ", "")


def test_an_empty_position_refuses_the_filing(spark):
    for empty in ("<invstOrSec/>", '<invstOrSec note="a" />', "<invstOrSec></invstOrSec>"):
        assert _ingested(spark, doc([position(), empty, position()])) == ([], [("invalid_holding", 1)])


def test_positions_in_comments_are_no_holdings(spark):
    text = doc([position(name="A"), f"<!-- {position(name='B')}\n -->", position(name="<![CDATA[C <!-- c -->]]>")])
    rows, rejects = _ingested(spark, text)
    assert rejects == [] and [r["name"] for r in rows] == ["A", "C <!-- c -->"]


def test_what_surrounds_the_root_is_no_fault(spark):
    text = doc([position()]).replace("\n<edgar", '\n<!-- two\nlines --><?sheet href="a"\n?>\n<edgar', 1)
    for whole in (text, text + "<!-- end -->\n<?end?>\n", "\ufeff" + text):
        rows, rejects = _ingested(spark, whole)
        assert rejects == [] and len(rows) == 1
        assert X.fund_info(X.parse_filings(_docs(spark, [(GOOD, whole)]))).count() == 1
    assert _ingested(spark, text + "<!-- never closed")[1] == [("malformed_xml", 0)]


def test_a_large_filing_is_parsed_by_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(X, "BLOCK_POSITIONS", 4)
    text = doc([position(name=f"Position {i}") for i in range(30)])
    small = GOOD.replace("000001.xml", "000002.xml")
    docs = _docs(spark, [(GOOD, text), (small, doc([position()])), ("no name", text.replace("invstOrSec", "other")), (GOOD + "x", None)])
    whole, spread = X.parse_filings(docs), X.parse_filings(docs, spread_from=len(text) - 1)
    for got, want in zip((*X.ingest(spread), spread.positions, X.fund_info(spread)), (*X.ingest(whole), whole.positions, X.fund_info(whole))):
        assert got.schema == want.schema and sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    tasks = spread.positions.where(F.col("source_file") == GOOD).select(F.spark_partition_id()).distinct()
    assert tasks.count() > 1
