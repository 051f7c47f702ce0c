"""Integrity audit of the catalog tables, whose file formats enforce no constraints.

Every row names the rules that it takes part in, each with the value that must
be unique, short or known there.  So each table is read once, whatever the
number of rules, and one count over all these keys finds the violations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from navlake.functions.columns import norm_id, pad_cik

# Column length limits of the catalog schema: (table, column, row id, limit).
LENGTH_LIMITS = (
    ("id_mappings", "ticker", "mapping_id", 20),
    ("id_mappings", "identifier_value", "mapping_id", 50),
    ("registrants", "company_name", "seed_order", 200),
    ("registrants", "provider_name", "seed_order", 100),
    ("fund_classes", "class_name", "class_id", 200),
    ("fund_classes", "ticker", "class_id", 20),
    ("filing_ledger", "series_id", "report_id", 15),
)


def _key(check: str, subject: Column, when: Column | None = None, least: int = 1, excuses: bool = False) -> Column:
    """A row's part in a rule: its subject breaks the rule when ``least`` rows name it and none excuses it."""
    key = F.struct(F.lit(check).alias("check"), subject.cast("string").alias("subject"), F.lit(least).alias("least"), F.lit(excuses).alias("excuses"))
    return key if when is None else F.when(when, key)


def _keys(table: DataFrame, name: str, *rules: Column) -> DataFrame:
    too_long = [_key("too_long", F.concat(F.lit(f"{t}.{column}|"), F.coalesce(F.col(row_id).cast("string"), F.lit(""))), F.length(column) > limit)
                for t, column, row_id, limit in LENGTH_LIMITS if t == name]
    return table.select(F.explode(F.array_compact(F.array(*rules, *too_long))).alias("k")).select("k.*")


def audit_constraints(registrants: DataFrame, mappings: DataFrame, ledger: DataFrame,
                      classes: DataFrame) -> DataFrame:
    """One row per violation: duplicate keys, two active mappings, bad types, orphans, over-long values."""
    mapped = F.concat_ws("|", F.upper("identifier_type"), norm_id("identifier_value"))
    known_type = F.coalesce(F.col("identifier_type").isin("CUSIP", "ISIN"), F.lit(False))
    keys = [
        _keys(ledger, "filing_ledger",
              _key("duplicate_ledger_key", F.concat_ws("|", "series_id", "accession_number", "form_type"), least=2),
              _key("orphan_series", F.col("series_id"))),
        _keys(classes, "fund_classes", _key("orphan_series", F.col("series_id"), excuses=True)),
        _keys(mappings, "id_mappings", _key("two_active_mappings", mapped, F.col("end_date").isNull(), least=2),
              _key("bad_identifier_type", F.col("mapping_id"), ~known_type)),
        _keys(registrants, "registrants", _key("duplicate_issuer", pad_cik("cik"), least=2)),
    ]
    counted = reduce(DataFrame.unionByName, keys).groupBy("check", "subject").agg(
        F.count("*").alias("count"), F.max("least").alias("least"), F.bool_or("excuses").alias("excused"))
    return counted.where("count >= least and not excused").select("check", "subject", "count")


def _too_long_sql() -> str:
    parts = [f"SELECT 'too_long' AS \"check\", '{t}.{c}|' || CAST({rid} AS VARCHAR) AS subject, count(*) AS count "
             f"FROM {t} WHERE length({c}) > {limit} GROUP BY 2" for t, c, rid, limit in LENGTH_LIMITS]
    return "\nUNION ALL\n".join(parts)


# Reference SQL (DuckDB) for the integrity audit.
AUDIT_CONSTRAINTS_SQL = r"""
SELECT 'duplicate_ledger_key' AS "check", concat_ws('|', series_id, accession_number, form_type) AS subject,
       count(*) AS count
FROM filing_ledger GROUP BY series_id, accession_number, form_type HAVING count(*) > 1
UNION ALL
SELECT 'two_active_mappings', concat_ws('|', upper(identifier_type), upper(trim(identifier_value))), count(*)
FROM id_mappings WHERE end_date IS NULL
GROUP BY upper(identifier_type), upper(trim(identifier_value)) HAVING count(*) > 1
UNION ALL
SELECT 'bad_identifier_type', CAST(mapping_id AS VARCHAR), 1
FROM id_mappings WHERE identifier_type IS NULL OR identifier_type NOT IN ('CUSIP', 'ISIN')
UNION ALL
SELECT 'duplicate_issuer', padded, count(*) FROM (
  SELECT CASE WHEN regexp_full_match(trim(cik), '[0-9]{1,10}') THEN lpad(trim(cik), 10, '0')
              ELSE trim(cik) END AS padded FROM registrants)
GROUP BY padded HAVING count(*) > 1
UNION ALL
SELECT 'orphan_series', series_id, count(*) FROM filing_ledger
WHERE series_id NOT IN (SELECT series_id FROM fund_classes WHERE series_id IS NOT NULL)
GROUP BY series_id
UNION ALL
""" + _too_long_sql()
