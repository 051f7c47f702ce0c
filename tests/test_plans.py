"""Plan shape on the holdings path: JVM-only expressions, no Cartesian products, pruned scans."""

from __future__ import annotations

import pytest

from navlake import jobs

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["fund_metrics", "enrichment_coverage", "unresolved_securities",
                                  "check_weights", "top_holdings_by_value", "filter_fund", "lookup_worklist"])
def test_no_python_or_cartesian_operators(spark, sf001, name):
    args = {"filter_fund": ("abc",)}.get(name, ())
    plan = _plan(getattr(jobs, name)(spark, sf001, *args))
    for op in FORBIDDEN:
        assert op not in plan, (name, op)


def test_metrics_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(jobs.fund_metrics(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "value_usd" in scan and "name" not in scan.split("ReadSchema")[1]


def test_partition_count_does_not_change_results(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted(jobs.enrichment_coverage(spark, sf001).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = sorted(jobs.enrichment_coverage(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def test_filing_parse_stays_in_the_jvm(spark, sf001):
    from navlake import tables
    from navlake.sources import filings as X
    holdings, rejects = X.ingest(X.parse_filings(tables.read(spark, sf001, "nport_docs")))
    for df in (holdings, rejects):
        plan = _plan(df)
        for op in FORBIDDEN:
            assert op not in plan, op
    assert "Generate" in _plan(holdings)
