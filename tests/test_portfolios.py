"""Changes, owners and distance of portfolios, holdings checks and filings folded in (rows made up for the tests)."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest

import frames
from navlake.operators import portfolios as O
from navlake.operators.holdings import fund_metrics


def _report(series: int, date: str, accession: int, *positions: dict) -> list[dict]:
    own = dict(source_file=f"f{accession}", series_id=f"S{series}", accession_number=f"a{accession}", report_period_date=date)
    return [dict(own, holding_pos=i, **p) for i, p in enumerate(positions)]


def _holdings(spark):
    rows = [
        *_report(1, "2024-03-31", 1, dict(cusip="aaaaaaaa1 ", balance=" 1E1 "), dict(name="Gold", balance="5"), dict(name="Tea", balance="x")),
        *_report(1, "2024-06-30", 2, dict(name="superseded")),
        *_report(1, "2024-06-30", 3, dict(cusip="AAAAAAAA1", balance="4", value_usd="7", percent_value="60"),
                 dict(cusip="AAAAAAAA1", balance="7", value_usd="-2", percent_value="-10"),
                 dict(cusip="000000000", isin="US0000000001", value_usd=".5", percent_value="50"), dict(name="Tea", balance="0", percent_value="0")),
        *_report(2, "2024-06-30", 4, dict(cusip="AAAAAAAA1", name="A", value_usd="5", percent_value="100")),
    ]
    return frames.holdings(spark, [*rows, rows[-1]])


def test_changes_compare_each_report_with_the_one_before(spark):
    got = {(r["id_type"], r["security"]): (r["previous_date"], r["change"], r["old_balance"], r["new_balance"])
           for r in O.portfolio_changes(_holdings(spark)).collect()}
    assert got == {("cusip", "AAAAAAAA1"): ("2024-03-31", "increased", 10.0, 11.0),
                   ("isin", "US0000000001"): ("2024-03-31", "opened", None, 1.0), ("name", "Gold"): ("2024-03-31", "closed", 5.0, None)}


def test_owners_and_active_share_use_latest_portfolios(spark):
    owners = {r["security"]: (r["name"], r["funds"], r["total_value"], r["top_series_id"], r["top_value"])
              for r in O.security_owners(_holdings(spark)).collect()}
    assert owners == {"AAAAAAAA1": ("", 2, 10.0, "S1", 5.0), "US0000000001": ("", 1, 0.5, "S1", 0.5), "Tea": ("Tea", 1, 1.0, "S1", 1.0)}
    assert [tuple(r) for r in O.active_share(_holdings(spark), "S2").collect()] == [("S1", 1, 50.0)]
    assert O.active_share(_holdings(spark), "S9").count() == 0


@pytest.mark.parametrize("large", ["7", "123456789012345678901.5"])
def test_similar_funds_match_all_pairs(spark, monkeypatch, large):
    monkeypatch.setattr(O, "WEIGHTS_A_PAIR", 10)
    draw = random.Random(5)
    funds = {s: {f"Firm {i}": draw.choice(["-3", "0", "0.000000000001", "1.5", "2", "40"]) for i in draw.sample(range(30), draw.randint(1, 12))}
             for s in range(10, 40)}
    for s in (11, 12, 13):
        funds[s] |= {"Firm 1": large, "Firm 2": large}
    rows = [r for s, held in funds.items() for r in _report(s, "2024-06-30", s, *[dict(name=c, percent_value=w) for c, w in held.items()])]
    expected = []
    for s, own in funds.items():
        near = [(-sum(max(min(Decimal(own[c]), Decimal(held[c])), 0) for c in own.keys() & held.keys()), f"S{o}", len(own.keys() & held.keys()))
                for o, held in funds.items() if o != s]
        expected += [(f"S{s}", k, o, float(-w), n) for k, (w, o, n) in enumerate(sorted(x for x in near if x[0] < 0)[:5], 1)]
    assert sorted(tuple(r) for r in O.similar_funds(frames.holdings(spark, rows)).collect()) == sorted(expected)


def test_no_funds_are_similar_to_none(spark):
    assert O.similar_funds(frames.holdings(spark, [])).count() == 0
    assert O.similar_funds(frames.holdings(spark, _report(1, "2024-06-30", 1, dict(name="Tea")))).count() == 0
