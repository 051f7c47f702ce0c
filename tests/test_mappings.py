"""Identifier mappings: staleness bound, response parsing and table merges."""

from __future__ import annotations

import datetime as dt

import frames
from navlake.operators import mappings as M

AS_OF = dt.datetime(2025, 3, 2, 0, 0, 0)


def test_stale_bound_is_strict(spark):
    exact = AS_OF - dt.timedelta(days=60)
    rows = frames.mappings(spark, [
        (1, "CUSIP", "011111111", "A", False, None, exact),
        (2, "CUSIP", "022222222", "B", False, None, exact - dt.timedelta(seconds=1)),
        (3, "CUSIP", "033333333", "C", False, frames.T0, exact - dt.timedelta(days=9)),
    ])
    got = {r["mapping_id"]: r["age_days"] for r in M.stale_mappings(rows, AS_OF, 60).collect()}
    assert got == {2: 60}


def _responses(spark, rows):
    return spark.createDataFrame(rows, frames.RESPONSES_DDL)


def test_response_parsing(spark):
    cand = ('[{"data": [{"ticker": "", "marketSector": "Equity", "exchCode": "US"},'
            ' {"ticker": "PREF", "marketSector": "Equity", "exchCode": "US", "securityType2": "Preferred"},'
            ' {"ticker": "GOOD", "marketSector": "Corp", "exchCode": "US", "securityType2": "Common Stock"}]}]')
    rows = _responses(spark, [
        (1, "CUSIP", "011111111", 200, cand, frames.T0),
        (2, "isin", "US0111111110", 200, cand, frames.T0),
        (3, "CUSIP", "022222222", 200, '[{"warning": "No identifier found."}]', frames.T0),
        (4, "CUSIP", "033333333", 429, None, frames.T0),
        (5, "CUSIP", "044444444", 200, "not json", frames.T0),
    ])
    got = {r["response_id"]: (r["outcome"], r["ticker"]) for r in M.parse_mapping_responses(rows).collect()}
    assert got == {1: ("hit", "PREF"), 2: ("hit", "GOOD"), 3: ("miss", None), 4: ("error", None),
                   5: ("error", None)}


def _store(spark):
    return frames.mappings(spark, [
        (1, "CUSIP", "011111111", "OLD", False, None, frames.T0),
        (2, "CUSIP", "022222222", "SAME", False, None, frames.T0),
        (3, "CUSIP", "033333333", None, True, None, frames.T0),
    ])


def _hits(spark):
    def hit(t):
        return f'[{{"data": [{{"ticker": "{t}", "marketSector": "Equity", "exchCode": "US"}}]}}]'
    later = frames.T0 + dt.timedelta(days=1)
    return _responses(spark, [
        (1, "CUSIP", " 011111111", 200, hit("NEW"), later),
        (2, "CUSIP", "022222222", 200, hit("SAME"), later),
        (3, "CUSIP", "044444444", 200, hit("ADD"), later),
        (4, "CUSIP", "033333333", 500, None, later),
    ])


def test_version_mappings(spark):
    store, responses = _store(spark), _hits(spark)
    versions = M.version_mappings(store, responses, AS_OF)
    got = {r["identifier_value"]: (r["old_ticker"], r["new_ticker"], r["action"]) for r in versions.collect()}
    assert got == {"011111111": ("OLD", "NEW", "versioned"), "022222222": ("SAME", "SAME", "unchanged"),
                   "044444444": (None, "ADD", "inserted")}
    table = M.apply_versions(store, versions, AS_OF)
    active = {r["identifier_value"].strip(): r["ticker"] for r in table.where("end_date IS NULL").collect()}
    assert active == {"011111111": "NEW", "022222222": "SAME", "033333333": None, "044444444": "ADD"}
    assert table.count() == 5
    assert table.select("mapping_id").distinct().count() == 5


def test_upsert_mappings_in_place(spark):
    store, responses = _store(spark), _hits(spark)
    ups = M.upsert_mappings(store, responses, AS_OF)
    got = {r["identifier_value"]: r["action"] for r in ups.collect()}
    assert got == {"011111111": "updated", "022222222": "updated", "033333333": "unchanged",
                   "044444444": "inserted"}
    table = M.apply_upserts(store, ups, AS_OF)
    assert table.count() == 4
    assert {r["mapping_id"]: r["ticker"] for r in table.collect()}[1] == "NEW"


def test_upsert_can_skip_repeated_results(spark):
    store, responses = _store(spark), _hits(spark)
    ups = M.upsert_mappings(store, responses, AS_OF, skip_unchanged=True)
    got = {r["identifier_value"]: (r["action"], r["last_fetched_date"]) for r in ups.collect()}
    assert got["022222222"] == ("unchanged", frames.T0)
    assert got["011111111"] == ("updated", AS_OF) and got["044444444"][0] == "inserted"
    table = {r["mapping_id"]: r for r in M.apply_upserts(store, ups, AS_OF).collect()}
    assert table[2]["last_fetched_date"] == frames.T0 and table[2]["ticker"] == "SAME"


def test_expire_selected_keys(spark):
    store = _store(spark)
    keys = M.keys_of(spark, [("cusip", " 011111111 ")])
    got = {r["mapping_id"]: r["end_date"] for r in M.expire_mappings(store, AS_OF, keys).collect()}
    assert got == {1: AS_OF, 2: None, 3: None}


def test_refresh_only_touches_stale_rows(spark):
    store = frames.mappings(spark, [
        (1, "CUSIP", "011111111", "OLD", False, None, AS_OF - dt.timedelta(days=90)),
        (2, "CUSIP", "022222222", "SAME", False, None, AS_OF - dt.timedelta(days=1)),
        (3, "CUSIP", "033333333", None, True, None, AS_OF - dt.timedelta(days=90)),
    ])
    out = {r["mapping_id"]: r for r in M.refresh_mappings(store, _hits(spark), AS_OF, 60).collect()}
    assert out[1]["ticker"] == "NEW" and out[1]["refreshed"] and out[1]["last_fetched_date"] == AS_OF
    assert not out[2]["refreshed"] and out[2]["ticker"] == "SAME"
    assert not out[3]["refreshed"] and out[3]["has_no_results"]


def test_refreshed_table_keeps_every_row_and_column(spark):
    now, old = frames.T0 + dt.timedelta(days=100), frames.T0
    table = frames.mappings(spark, [
        (1, "CUSIP", "011111111", "AAA", False, None, old),
        (2, "CUSIP", "011111111", "OLD", False, old, old),
        (3, "CUSIP", "022222222", "BBB", False, None, now),
    ])
    answer = '[{"data": [{"ticker": "NEW", "marketSector": "Equity", "exchCode": "US"}]}]'
    responses = spark.createDataFrame([(1, "CUSIP", v, 200, answer, now) for v in ("011111111", "022222222")],
                                      frames.RESPONSES_DDL)
    after = M.apply_refresh(table, M.refresh_mappings(table, responses, now, 60), now)
    assert after.columns == table.columns
    got = {r["mapping_id"]: (r["ticker"], r["end_date"], r["updated_at"], r["created_at"]) for r in after.collect()}
    assert got == {1: ("NEW", None, now, old), 2: ("OLD", old, old, old), 3: ("BBB", None, old, old)}
