"""Large tables are not shuffled for the sake of small ones, and whole positions once at most."""

from __future__ import annotations

import re

import frames
import pytest

from conftest import rows_of_spark
from navlake.operators import enrich as E
from navlake.operators import holdings as H
from navlake.operators import portfolios as O


@pytest.fixture
def plan(spark, capsys):
    """The physical plan of a table when no size tells Spark that a table is small."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)

    def text(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out
    yield text
    for name, value in before.items():
        spark.conf.set(name, value)


def _tables(spark):
    holdings = frames.holdings(spark, [dict(name=f"Firm {n}", cusip=f"{n:09d}", isin="", lei=None) for n in range(1, 9)])
    mappings = frames.mappings(spark, [(1, "CUSIP", "000000001", "AAA", False, None, frames.T0)])
    classes = frames.classes(spark, [(0, frames.T0, "1", "S000000001", "F", 0, "C000000001", "A", "FUNDX")])
    return holdings.unionByName(holdings), mappings, classes


def test_enriched_snapshots_are_shuffled_once(spark, plan):
    holdings, mappings, classes = _tables(spark)
    text = plan(E.enrich_holdings(H.distinct_snapshots(holdings), mappings, classes))
    assert not re.search(r"SortMergeJoin .*LeftOuter", text) and text.count("rangepartitioning") == 1
    assert not re.search(r"hashpartitioning\([^)]*[ (]payoff_profile#", text)


def test_many_identifiers_give_the_same_rows(spark, monkeypatch):
    sent = rows_of_spark(E.enrich_holdings(*_tables(spark)))
    monkeypatch.setattr(E, "BROADCAST_IDENTIFIERS", 0)
    assert rows_of_spark(E.enrich_holdings(*_tables(spark))) == sent and len(sent) == 8


def test_one_fund_is_filtered_where_its_rows_are(spark, plan):
    tickers = spark.createDataFrame([("S000000001", "FUNDX")], "series_id string, fund_ticker string")
    assert "SortMergeJoin" not in plan(H.filter_fund(_tables(spark)[0], tickers, "fundx"))


def test_similar_funds_shuffle_neither_pairs_of_funds_nor_older_positions(spark, plan):
    rows = [dict(source_file=f"f{n}", series_id=f"S{n}", name="Tea") for n in range(3)]
    text = plan(O.similar_funds(frames.holdings(spark, rows)))
    assert "hashpartitioning" in text and not re.search(r"hashpartitioning\(series_id#\w+, \w+_id#", text)
    assert not re.search(r"SortMergeJoin \[source_file", plan(O.latest_portfolios(frames.holdings(spark, rows))))
