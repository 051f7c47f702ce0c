"""Per-filing metrics, weights, top positions and search on hand-made rows."""

from __future__ import annotations

import frames
from navlake.operators import holdings as H
from navlake.operators import listings as L


def test_aum_clamps_negative_totals_and_counts_repeats_once(spark):
    a = "nport_1_S000000001_0000000001_25_000001.xml"
    b = "nport_1_S000000001_0000000001_25_000002.xml"
    c = "nport_1_S000000001_0000000001_25_000003.xml"
    rows = frames.holdings(spark, [
        dict(source_file=a, holding_pos=0, value_usd="100"), dict(source_file=a, holding_pos=1, value_usd="-30"),
        dict(source_file=b, holding_pos=0, value_usd="10"), dict(source_file=b, holding_pos=1, value_usd="-30"),
        dict(source_file=c, holding_pos=0, value_usd="N/A"), dict(source_file=c, holding_pos=1, value_usd=""),
    ])
    got = {r["source_file"]: r for r in H.fund_metrics(rows.unionByName(rows)).collect()}
    assert got[a]["aum"] == 70.0 and got[a]["holdings_count"] == 2
    assert got[b]["aum"] is None and got[b]["total_value"] == -20.0
    assert got[c]["aum"] == 0.0


def test_percent_is_divided_by_100(spark):
    typed = H.type_holdings(frames.holdings(spark, [dict(percent_value="2.5", value_usd="NaN")])).first()
    assert typed["percent_value"] == 0.025 and typed["value_usd"] is None


def test_top_positions_break_ties_by_position_and_rank_negatives_low(spark):
    rows = frames.holdings(spark, [dict(value_usd=v) for v in ["5", "9", "9", "-100", "x", "1"]])
    got = [(r["rank"], r["holding_pos"]) for r in H.top_holdings_by_value(rows, 4).orderBy("rank").collect()]
    assert got == [(1, 1), (2, 2), (3, 0), (4, 5)]


def test_top_positions_do_not_depend_on_salt_buckets(spark):
    rows = frames.holdings(spark, [dict(value_usd=str(v % 7)) for v in range(50)])
    a = H.top_holdings_by_value(rows, 10, salt_buckets=1).collect()
    b = H.top_holdings_by_value(rows, 10, salt_buckets=13).collect()
    assert sorted(a) == sorted(b)


def test_weights_and_missing_fields(spark):
    rows = frames.holdings(spark, [
        dict(name="a", percent_value="60", cusip="000000000"), dict(percent_value="39.5", name="", cusip=None),
        dict(name="c", percent_value="N/A", value_usd="N/A", cusip="N/A"),
    ])
    r = H.check_weights(rows, tolerance=1.0).first()
    assert r["weight_total"] == 99.5 and r["weights_ok"]
    assert (r["missing_name"], r["missing_cusip"], r["missing_value"], r["missing_weight"]) == (1, 3, 1, 1)


def test_search_ignores_case_and_null_names(spark):
    rows = frames.holdings(spark, [dict(name="First BANCORP"), dict(name=None), dict(name="Åland Bank")])
    got = sorted(r["holding_pos"] for r in H.search_holdings(rows, "bancorp|åland").collect())
    assert got == [0, 2]


def test_filter_fund_matches_the_first_ticker_only(spark):
    classes = frames.classes(spark, [
        (0, frames.T0, "1", "S000000001", "F", 0, "C000000001", "A", "AAA"),
        (0, frames.T0, "1", "S000000001", "F", 1, "C000000002", "B", "BBB"),
    ])
    rows = frames.holdings(spark, [dict(name="x")])
    tickers = L.fund_tickers(classes)
    assert H.filter_fund(rows, tickers, "aaa").count() == 1
    assert H.filter_fund(rows, tickers, "bbb").count() == 0


def test_every_number_counts_in_the_weight_total(spark):
    from frames import holdings as rows_of
    from navlake.operators.holdings import check_weights
    rows = rows_of(spark, [{"percent_value": w} for w in ("49", "4.9E1", ".5", " 1.5 ", "N/A")])
    got = check_weights(rows).first()
    assert (got["weight_total"], got["weights_ok"], got["missing_weight"]) == (100.0, True, 1)
