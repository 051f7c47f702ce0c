"""Reading the landed tables of a data folder.

Each table is one Parquet dataset ``{root}/{name}.parquet``.  Reads keep the
stored schema (ids and amounts stay text), so Catalyst can push filters and
column pruning into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "holdings_raw", "nport_docs", "registrants", "fund_classes", "id_mappings",
    "figi_responses", "filing_ledger", "status_events", "edgar_pages", "submissions",
)


def path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One landed table as a DataFrame."""
    return spark.read.parquet(path(root, name))
