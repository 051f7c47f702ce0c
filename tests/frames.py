"""Builders of small input tables for the tests (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

HOLDING_FIELDS = [
    "source_file", "cik", "series_id", "accession_number", "holding_pos", "name", "lei", "title", "cusip", "isin",
    "other_id", "other_id_desc", "balance", "units", "currency", "value_usd", "percent_value", "payoff_profile",
    "asset_category", "issuer_category", "investment_country", "is_restricted_security", "fair_value_level",
    "is_cash_collateral", "is_non_cash_collateral", "is_loan_by_fund", "loan_value", "report_period_date",
]
HOLDINGS_DDL = ", ".join(f"{c} {'long' if c == 'holding_pos' else 'string'}" for c in HOLDING_FIELDS)

CLASSES_DDL = ("batch_id long, fetched_at timestamp, cik string, series_id string, series_name string, "
               "listing_pos int, class_id string, class_name string, ticker string")
MAPPINGS_DDL = ("mapping_id long, identifier_type string, identifier_value string, ticker string, "
                "has_no_results boolean, start_date timestamp, end_date timestamp, last_fetched_date timestamp, "
                "created_at timestamp, updated_at timestamp")
REGISTRANTS_DDL = ("seed_order long, provider_name string, provider_active boolean, cik string, "
                   "company_name string, is_active boolean")
RESPONSES_DDL = ("response_id long, identifier_type string, identifier_value string, status int, body string, "
                 "received_at timestamp")

T0 = dt.datetime(2025, 1, 1, 0, 0, 0)


def holdings(spark: SparkSession, rows: list[dict]) -> DataFrame:
    base = {c: "" for c in HOLDING_FIELDS}
    base.update(source_file="nport_0000000001_S000000001_0000000001_25_000001.xml", cik="0000000001",
                series_id="S000000001", accession_number="0000000001-25-000001", report_period_date="2025-03-31",
                balance="1", value_usd="1", percent_value="1", units="NS", currency="USD")
    data = []
    for i, r in enumerate(rows):
        row = dict(base, holding_pos=i)
        row.update(r)
        data.append(tuple(row[c] for c in HOLDING_FIELDS))
    return spark.createDataFrame(data, HOLDINGS_DDL)


def classes(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, CLASSES_DDL)


def mappings(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (mapping_id, type, value, ticker, miss, end_date, last_fetched)."""
    full = [(m, t, v, k, miss, T0, end, fetched, T0, T0) for m, t, v, k, miss, end, fetched in rows]
    return spark.createDataFrame(full, MAPPINGS_DDL)


def registrants(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, REGISTRANTS_DDL)
