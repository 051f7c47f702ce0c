"""Moving catalog tables to and from a relational database over JDBC.

The catalog tables (registrants, identifier mappings, filing ledger, and
the histories) are ordinary DataFrames; these helpers write and read them
with Spark's JDBC source.  Reads are split on a numeric key so several
tasks query the database in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Key columns used to split reads of each catalog table.
PARTITION_KEYS = {"registrants": "seed_order", "id_mappings": "mapping_id", "filing_ledger": "report_id"}


def write_table(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                mode: str = "overwrite") -> None:
    """Write ``df`` as ``table``; maps become JSON text, which every database can store."""
    from pyspark.sql import functions as F
    from pyspark.sql.types import MapType
    cols = [F.to_json(F.col(f.name)).alias(f.name) if isinstance(f.dataType, MapType) else F.col(f.name)
            for f in df.schema.fields]
    df.select(*cols).write.jdbc(url, table, mode=mode, properties=properties or {})


def read_table(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
               num_partitions: int = 8) -> DataFrame:
    """Read ``table``, split into ranges of its key column when it has one."""
    props = dict(properties or {})
    key = PARTITION_KEYS.get(table)
    if key is None:
        return spark.read.jdbc(url, table, properties=props)
    bounds = spark.read.jdbc(url, f"(SELECT MIN({key}) lo, MAX({key}) hi FROM {table}) b", properties=props).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=key, lowerBound=int(bounds["lo"]), upperBound=int(bounds["hi"]) + 1,
                           numPartitions=num_partitions, properties=props)
