"""Tickers from stored mappings, dumps and responses (identifiers and bodies made up for the tests)."""

from __future__ import annotations

import datetime as dt

import frames
from navlake.operators import mappings as M
from navlake.operators import tickers as T

HIT = '[{"data": [{"ticker": "%s", "marketSector": "Equity", "exchCode": "US", "securityType2": "Common Stock"}]}]'
DUMPS = "dump_id long, exported_at timestamp, body string"


def test_every_source_in_turn_and_what_is_remembered(spark):
    ids = [f"{c}" * 9 for c in "ABCDEF"]
    holdings = frames.holdings(spark, [dict(cusip=c) for c in ids] + [dict(cusip="GGGGGGGGG", name="Total Return Swap")])
    mappings = frames.mappings(spark, [(1, "cusip", ids[0], "MAP", False, None, frames.T0), (2, "CUSIP", ids[1], None, True, None, frames.T0)])
    later = frames.T0 + dt.timedelta(days=1)
    dumps = spark.createDataFrame([
        (1, frames.T0, '{"%s": "OLD", "%s": "X"}' % (ids[2], ids[1])), (2, later, '{"%s": "DUMP", "%s": " "}' % (ids[2].lower(), ids[3])),
        (3, later, '["x"]'), (4, later, '{"%s": "BAD"} {}' % ids[3]), (5, later, None)], DUMPS)
    responses = spark.createDataFrame(
        [(i, "CUSIP", c, 200, body, frames.T0) for i, (c, body) in enumerate(
            [(c, HIT % "NEW") for c in ids[:4]] + [(ids[4], '[{"warning": "none"}]'), (ids[5], "oops"), ("GGGGGGGGG", HIT % "SWAP")])],
        frames.RESPONSES_DDL)
    dump = T.dump_tickers(dumps)
    found = T.resolve_tickers(holdings, mappings, dump, responses)
    got = [(r["ticker"], r["ticker_source"]) for r in found.orderBy("holding_pos").collect()]
    assert got == [("MAP", "cusip_mapping"), (None, None), ("DUMP", "cusip_dump"), ("NEW", "cusip_response"), (None, None), (None, None), (None, None)]
    kept = T.remember_responses(found, mappings, dump, responses, later).where("mapping_id > 2")
    assert {(r["identifier_value"], r["ticker"], r["has_no_results"]) for r in kept.collect()} == {(ids[3], "NEW", False), (ids[4], None, True)}


def test_an_unreadable_response_changes_no_mapping(spark):
    mappings = frames.mappings(spark, [(1, "CUSIP", "AAAAAAAAA", "OLD", False, None, frames.T0)])
    responses = spark.createDataFrame([(1, "CUSIP", "AAAAAAAAA", 200, "oops", frames.T0), (2, "CUSIP", "BBBBBBBBB", 200, None, frames.T0)],
                                      frames.RESPONSES_DDL)
    assert [(r["ticker"], r["action"]) for r in M.upsert_mappings(mappings, responses, frames.T0).collect()] == [("OLD", "unchanged")]


def test_tickers_follow_the_report_date(spark):
    end = dt.datetime(2025, 3, 31)
    mappings = frames.mappings(spark, [(1, "cusip", "AAAAAAAAA", "OLD", False, end, frames.T0), (2, "CUSIP", "AAAAAAAAA", "NEW", False, None, end)])
    holdings = frames.holdings(spark, [dict(cusip="AAAAAAAAA", report_period_date=d) for d in ("2025-03-30", "2025-03-31", "soon", "2024-01-01")]
                               + [dict(cusip="N/A")])
    got = [tuple(r)[2:] for r in T.tickers_at_report_date(holdings, mappings).orderBy("holding_pos").collect()]
    # Both mappings started on the first day, so the greater id counts while both are in force.
    assert got == [("NEW", "NEW", False), ("NEW", "NEW", False), (None, "NEW", False), (None, "NEW", False), (None, None, False)]
    only_old = T.tickers_at_report_date(holdings, mappings.withColumn("start_date", mappings["last_fetched_date"])).orderBy("holding_pos")
    assert [r["ticker_then"] for r in only_old.collect()] == ["OLD", "NEW", None, None, None] and only_old.first()["changed"]
