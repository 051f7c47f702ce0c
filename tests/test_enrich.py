"""Ticker enrichment: lookup tiers, recorded misses, derivatives and quality notes."""

from __future__ import annotations

import frames
from pyspark.sql import functions as F

from navlake.operators import enrich as E


def _inputs(spark):
    holdings = frames.holdings(spark, [
        dict(name="Alder Inc", title="Alder Inc", cusip="011111111", isin="US0111111110"),
        dict(name="Birch plc", title="Birch plc", cusip="000000000", isin="IE0222222220"),
        dict(name="Cedar Co", title="Cedar Co", cusip="033333333", isin=""),
        dict(name="Dogwood Co", title="Dogwood Co", cusip="044444444", isin="US0444444440"),
        dict(name="Elm Total Return Swap", title="Elm swap", cusip="N/A", isin=""),
        dict(name="Fir Shopping Ctrs", title="Fir", cusip="011111111", isin="US0111111110"),
        dict(name="Gum Corp", title="Gum Corp", cusip=" 011111111", isin=None),
    ])
    mappings = frames.mappings(spark, [
        (1, "CUSIP", "011111111", "AAA", False, None, frames.T0),
        (2, "ISIN", "US0111111110", "ZZZ", False, None, frames.T0),
        (3, "ISIN", "IE0222222220", "BBB", False, None, frames.T0),
        (4, "CUSIP", "033333333", None, True, None, frames.T0),
        (5, "CUSIP", "044444444", "OLD", False, frames.T0, frames.T0),
    ])
    classes = frames.classes(spark, [
        (0, frames.T0, "0000000001", "S000000001", "Fund", 0, "C000000001", "Inst", None),
        (0, frames.T0, "0000000001", "S000000001", "Fund", 1, "C000000002", "Retail", "FUNDX"),
    ])
    return holdings, mappings, classes


def test_tiers_misses_and_notes(spark):
    holdings, mappings, classes = _inputs(spark)
    rows = {r["name"]: r for r in E.enrich_holdings(holdings, mappings, classes).collect()}
    assert rows["Alder Inc"]["ticker"] == "AAA" and rows["Alder Inc"]["ticker_source"] == "cusip"
    assert rows["Alder Inc"]["enrichment_notes"] == ""
    assert rows["Birch plc"]["ticker"] == "BBB" and rows["Birch plc"]["enrichment_notes"] == "missing_cusip"
    assert rows["Cedar Co"]["ticker"] is None
    assert rows["Cedar Co"]["enrichment_notes"] == "missing_isin; missing_ticker"
    assert rows["Dogwood Co"]["ticker"] is None and rows["Dogwood Co"]["enrichment_notes"] == "missing_ticker"
    assert rows["Elm Total Return Swap"]["enrichment_notes"] == "derivative_instrument; missing_cusip; missing_isin"
    assert rows["Fir Shopping Ctrs"]["ticker"] is None
    assert rows["Fir Shopping Ctrs"]["enrichment_notes"] == "derivative_instrument"
    assert rows["Gum Corp"]["ticker"] == "AAA"
    assert {r["fund_ticker"] for r in rows.values()} == {"FUNDX"}


def test_row_count_is_kept_and_repeats_count_once(spark):
    holdings, mappings, classes = _inputs(spark)
    doubled = holdings.unionByName(holdings)
    assert E.enrich_holdings(doubled, mappings, classes).count() == holdings.count()


def test_lookup_worklist_lists_unmapped_ids_only(spark):
    holdings, mappings, classes = _inputs(spark)
    got = {(r["identifier_type"], r["identifier_value"]): r["positions"]
           for r in E.lookup_worklist(E.enrich_holdings(holdings, mappings, classes)).collect()}
    assert got == {("CUSIP", "044444444"): 1}


def test_unknown_fund_ticker(spark):
    holdings, mappings, _ = _inputs(spark)
    empty = frames.classes(spark, [])
    assert {r["fund_ticker"] for r in E.enrich_holdings(holdings, mappings, empty).collect()} == {"unknown"}


def _fetched(spark):
    # Lookup responses made up for the test.
    def hit(t):
        return f'[{{"data": [{{"ticker": "{t}", "marketSector": "Equity", "exchCode": "US", ' \
               f'"securityType2": "Common Stock"}}]}}]'
    return spark.createDataFrame([
        (1, "CUSIP", "033333333", 200, hit("MISSED"), frames.T0),   # stored as a recorded miss
        (2, "CUSIP", "044444444", 200, hit("FRESH"), frames.T0),    # stored row ended, so no active row
        (3, "ISIN", "US0444444440", 200, hit("ISINX"), frames.T0),
    ], frames.RESPONSES_DDL)


def test_fetched_tier_and_order(spark):
    holdings, mappings, classes = _inputs(spark)
    cache_first = {r["name"]: r for r in E.enrich_holdings(holdings, mappings, classes, fetched=_fetched(spark))
                   .collect()}
    assert cache_first["Cedar Co"]["ticker"] is None  # a recorded miss stops the search
    assert (cache_first["Dogwood Co"]["ticker"], cache_first["Dogwood Co"]["ticker_source"]) == (
        "FRESH", "cusip_fetched")
    assert cache_first["Alder Inc"]["ticker_source"] == "cusip"
    # Stored ISIN beats a fetched CUSIP under cache_first; cusip_first tries both CUSIP tiers first.
    only_isin_stored = frames.mappings(spark, [(9, "ISIN", "US0444444440", "STORED", False, None, frames.T0)])
    a = {r["name"]: r["ticker_source"] for r in E.enrich_holdings(
        holdings, only_isin_stored, classes, fetched=_fetched(spark)).collect()}
    b = {r["name"]: r["ticker_source"] for r in E.enrich_holdings(
        holdings, only_isin_stored, classes, fetched=_fetched(spark), order="cusip_first").collect()}
    assert a["Dogwood Co"] == "isin" and b["Dogwood Co"] == "cusip_fetched"


def test_dump_tickers_count_only_without_a_stored_mapping(spark):
    holdings, mappings, classes = _inputs(spark)
    dump = spark.createDataFrame([("011111111", "DUMP1"), ("033333333", "DUMP3"), (" 044444444 ", "DUMP4"),
                                  ("US0444444440", "DUMP5"), ("odd", "DUMP6"), (None, "DUMP7"), ("055555555", None)],
                                 "identifier_value string, ticker string")
    rows = {r["name"]: r for r in E.enrich_holdings(holdings, mappings, classes, dump=dump).collect()}
    assert (rows["Alder Inc"]["ticker"], rows["Alder Inc"]["ticker_source"]) == ("AAA", "cusip")
    assert rows["Cedar Co"]["ticker"] is None
    assert (rows["Dogwood Co"]["ticker"], rows["Dogwood Co"]["ticker_source"]) == ("DUMP4", "cusip_dump")
    assert len(rows) == holdings.count()


def test_positions_without_identifiers_spread_over_tasks(spark):
    holdings = frames.holdings(spark, [dict(name=f"Bond {n}", cusip="N/A", isin="") for n in range(60)])
    _, mappings, classes = _inputs(spark)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        rows = E.enrich_holdings(holdings, mappings, classes)
        sizes = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(sizes) == 60 and len(sizes) == 4 and max(sizes) < 40
