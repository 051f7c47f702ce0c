"""Registry of providers (brands) and issuers (registrants, by CIK).

The landed ``registrants`` table is the ordered seed list: one row per
(provider, CIK) entry with ``seed_order``.  CIKs may be unpadded and one CIK
may be seeded twice; the first entry owns it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from navlake.functions.columns import pad_cik, strip, unpad_cik


def _padded(registrants: DataFrame) -> DataFrame:
    return registrants.withColumn("cik", pad_cik("cik"))


def active_issuers(registrants: DataFrame, pattern: str | None = None, cik: str | None = None) -> DataFrame:
    """Issuers to process: active issuers of active providers.

    ``pattern`` narrows by provider name (regular expression, any case);
    ``cik`` picks one issuer (leading zeros ignored), and then only the
    issuer's own flag counts.
    """
    rows = _padded(registrants)
    if cik is not None:
        rows = rows.where(F.col("is_active") & (unpad_cik("cik") == cik.strip().lstrip("0")))
    else:
        rows = rows.where(F.col("is_active") & F.col("provider_active"))
    if pattern is not None:
        rows = rows.where(F.col("provider_name").rlike("(?iu)" + pattern))
    out = rows.groupBy("cik", "provider_name").agg(
        strip(F.min_by("company_name", "seed_order")).alias("company_name"))
    return out.select("cik", "company_name", "provider_name").orderBy("provider_name", "company_name")


def filter_issuers(registrants: DataFrame, pattern: str | None = None) -> DataFrame:
    """Registry rows whose company name contains a match of ``pattern`` (any case)."""
    rows = registrants.select("seed_order", "cik", "company_name", "provider_name")
    if pattern is None:
        return rows
    return rows.where(F.col("company_name").rlike("(?iu)" + pattern))


def provider_summary(registrants: DataFrame) -> DataFrame:
    """Active issuers per active provider, plus a total row (provider null), also without any issuer."""
    issuers = (_padded(registrants).where(F.col("is_active") & F.col("provider_active"))
               .select("cik", "provider_name").distinct())
    each = issuers.groupBy("provider_name").agg(F.countDistinct("cik").alias("active_ciks"), F.lit(None).cast("long").alias("providers"))
    total = issuers.agg(F.lit(None).cast("string").alias("provider_name"), F.countDistinct("cik").alias("active_ciks"),
                        F.countDistinct("provider_name").alias("providers"))
    return each.unionByName(total)


def issuer_names(registrants: DataFrame) -> DataFrame:
    """Unpadded CIK -> trimmed company name of its first registry entry."""
    return registrants.groupBy(unpad_cik("cik").alias("cik_key")).agg(
        strip(F.min_by("company_name", "seed_order")).alias("issuer_name"))


def attach_issuer_name(df: DataFrame, registrants: DataFrame, cik_col: str = "cik") -> DataFrame:
    """Add ``issuer_name`` by CIK ignoring leading zeros; 'Unknown' when unmatched."""
    names = issuer_names(registrants)
    joined = df.join(names, unpad_cik(cik_col) == names["cik_key"], "left")
    return joined.drop("cik_key").withColumn("issuer_name", F.coalesce("issuer_name", F.lit("Unknown")))


def seed_registry(registrants: DataFrame, as_of) -> tuple[DataFrame, DataFrame]:
    """Apply the ordered seed list to an empty registry.

    Returns ``(providers, issuers)``.  A provider row takes its flag from its
    first entry; an issuer is owned by the first entry of its padded CIK, and
    ``skipped`` counts the later entries of that CIK.
    """
    rows = _padded(registrants)
    providers = rows.groupBy("provider_name").agg(
        F.min_by("provider_active", "seed_order").alias("is_active"),
        F.min("seed_order").alias("seed_order"),
    ).withColumns({"created_at": F.lit(as_of).cast("timestamp"), "updated_at": F.lit(as_of).cast("timestamp")})
    owner = F.min_by(F.struct("provider_name", "company_name", "is_active", "seed_order"), "seed_order")
    issuers = rows.groupBy("cik").agg(owner.alias("o"), (F.count(F.lit(1)) - 1).alias("skipped"))
    issuers = issuers.select(
        "cik", F.col("o.provider_name").alias("provider_name"),
        strip(F.col("o.company_name")).alias("company_name"),
        F.col("o.is_active").alias("is_active"), "skipped",
        F.col("o.seed_order").alias("seed_order"),
        F.lit(as_of).cast("timestamp").alias("created_at"),
    )
    return providers, issuers


def remove_from_registry(providers: DataFrame, issuers: DataFrame, ciks: Iterable[str] = (),
                         provider_names: Iterable[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Remove issuers by CIK and providers by name, cascading both ways.

    Removing a provider removes its issuers; a provider that loses its last
    issuer goes too.  Returns the remaining ``(providers, issuers)``.
    """
    cik_keys = [c.strip().lstrip("0") for c in ciks]
    names = list(provider_names)
    gone: Column = unpad_cik("cik").isin(cik_keys) | F.col("provider_name").isin(names)
    removed = issuers.where(gone)
    kept = issuers.where(~gone)
    emptied = removed.select("provider_name").distinct().join(
        kept.select("provider_name").distinct(), "provider_name", "left_anti")
    kept_providers = (providers.where(~F.col("provider_name").isin(names))
                      .join(emptied, "provider_name", "left_anti"))
    return kept_providers, kept.join(kept_providers.select("provider_name"), "provider_name", "left_semi")


# Reference SQL (DuckDB) for the per-provider issuer counts with a total row.
PROVIDER_SUMMARY_SQL = r"""
WITH i AS (
  SELECT DISTINCT CASE WHEN regexp_full_match(trim(cik), '[0-9]{1,10}') THEN lpad(trim(cik), 10, '0')
                       ELSE trim(cik) END AS cik, provider_name
  FROM registrants WHERE is_active AND provider_active)
SELECT provider_name, count(DISTINCT cik) AS active_ciks, CAST(NULL AS BIGINT) AS providers FROM i GROUP BY provider_name
UNION ALL
SELECT NULL, count(DISTINCT cik), count(DISTINCT provider_name) FROM i
"""

# Reference SQL for the active issuers of active providers.
ACTIVE_ISSUERS_SQL = r"""
SELECT CASE WHEN regexp_full_match(trim(cik), '[0-9]{1,10}') THEN lpad(trim(cik), 10, '0') ELSE trim(cik) END AS cik,
       trim(arg_min(company_name, seed_order)) AS company_name, provider_name
FROM registrants WHERE is_active AND provider_active
GROUP BY 1, provider_name
"""

# Reference SQL (DuckDB) for the issuers seeded from the ordered registrant list.
SEED_ISSUERS_SQL = r"""
WITH r AS (
  SELECT *, CASE WHEN regexp_full_match(trim(cik), '[0-9]{1,10}') THEN lpad(trim(cik), 10, '0')
                 ELSE trim(cik) END AS padded
  FROM registrants)
SELECT padded AS cik, arg_min(provider_name, seed_order) AS provider_name,
       trim(arg_min(company_name, seed_order)) AS company_name, arg_min(is_active, seed_order) AS is_active,
       count(*) - 1 AS skipped
FROM r GROUP BY padded
"""
