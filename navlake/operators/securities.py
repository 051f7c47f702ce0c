"""The security master: which identifiers name the same security.

Filings give a CUSIP, an ISIN, both or neither.  A position that carries both
links them, so each connected group of identifiers is one security.  Positions
are counted per pair of identifiers first; that small table, not the holdings,
is what the links, names and totals are taken from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navlake.functions.columns import norm_id
from navlake.functions.graph import connected_components, saved
from navlake.operators.enrich import ENRICHED_POSITIONS_CTES, active_mapping_rows, is_derivative, usable_cusip, usable_isin
from navlake.operators.holdings import POSITION_KEY, distinct_holdings


def identifier_uses(holdings: DataFrame) -> DataFrame:
    """``cusip, isin, name, positions``: how many distinct positions other than derivatives use each pair under each name.

    An unusable identifier is null; positions with neither are left out.  Each
    identifier starts with its kind, so that CUSIPs sort before ISINs.
    """
    rows = distinct_holdings(holdings.select(*POSITION_KEY, "name", "title", "cusip", "isin"))
    cusip, isin = norm_id("cusip"), norm_id("isin")
    return rows.where(~is_derivative()).select(
        F.when(usable_cusip(cusip), F.concat(F.lit("CUSIP "), cusip)).alias("cusip"),
        F.when(usable_isin(isin), F.concat(F.lit("ISIN "), isin)).alias("isin"), "name").where(
        "cusip is not null or isin is not null").groupBy("cusip", "isin", "name").agg(F.count("*").alias("positions"))


def security_master(holdings: DataFrame, mappings: DataFrame) -> DataFrame:
    """One row per security: its identifiers, most frequent name, positions and tickers.

    ``conflict`` marks securities whose identifiers map to two or more
    tickers.  ``security`` is the least CUSIP, else the least ISIN.
    """
    uses = saved(identifier_uses(holdings))
    roots = connected_components(uses.where("cusip is not null and isin is not null").select(
        F.col("cusip").alias("a"), F.col("isin").alias("b")))
    ids = uses.select(F.explode(F.array_compact(F.array("cusip", "isin"))).alias("node")).distinct()
    members = ids.join(roots, "node", "left").select("node", F.coalesce("root", "node").alias("root"))
    tickers = active_mapping_rows(mappings).where("is_hit").select(F.concat_ws(" ", "id_type", "id_value").alias("node"), "ticker")

    def identifiers(kind: str):
        found = F.collect_set(F.when(F.col("node").startswith(f"{kind} "), F.substring("node", len(kind) + 2, 12)))
        return F.array_sort(found).alias(f"{kind.lower()}s")
    groups = members.join(tickers, "node", "left").groupBy("root").agg(
        identifiers("CUSIP"), identifiers("ISIN"), F.array_sort(F.collect_set("ticker")).alias("tickers"))
    names = (uses.withColumn("node", F.coalesce("cusip", "isin")).join(members, "node").groupBy("root", "name").agg(F.sum("positions").alias("positions"))
             .groupBy("root").agg(F.min_by("name", F.struct(-F.col("positions"), "name")).alias("name"), F.sum("positions").alias("positions")))
    return groups.join(names, "root").select(
        F.substring_index("root", " ", -1).alias("security"), "cusips", "isins", "name", "positions", "tickers", (F.size("tickers") > 1).alias("conflict"))


# Reference SQL (DuckDB) for the security master: groups of identifiers by recursion.
SECURITY_MASTER_SQL = ENRICHED_POSITIONS_CTES.replace("WITH d AS", "WITH RECURSIVE d AS", 1) + """,
u AS (
  SELECT name, CASE WHEN length(ck) = 9 AND ck <> '000000000' THEN 'CUSIP ' || ck END AS c, CASE WHEN length(ik) = 12 THEN 'ISIN ' || ik END AS i
  FROM h WHERE NOT is_derivative),
e AS (SELECT DISTINCT c AS a, i AS b FROM u WHERE c IS NOT NULL AND i IS NOT NULL),
r AS (
  SELECT coalesce(c, i) AS node, coalesce(c, i) AS root FROM u WHERE coalesce(c, i) IS NOT NULL
  UNION SELECT i, i FROM u WHERE i IS NOT NULL),
g(node, root) AS (
  SELECT node, root FROM r
  UNION SELECT x.b, g.root FROM g JOIN (SELECT a, b FROM e UNION ALL SELECT b, a FROM e) x ON x.a = g.node),
m AS (SELECT node, min(root) AS root FROM g GROUP BY node),
n AS (SELECT root, name, count(*) AS n FROM u JOIN m ON m.node = coalesce(u.c, u.i) GROUP BY ALL),
t2 AS (SELECT root, node, ticker FROM m LEFT JOIN am ON am.t || ' ' || am.v = m.node AND am.hit),
ids AS (
  SELECT root, coalesce(list_sort(list(DISTINCT node[7:]) FILTER (WHERE node LIKE 'CUSIP %')), []) AS cusips,
         coalesce(list_sort(list(DISTINCT node[6:]) FILTER (WHERE node LIKE 'ISIN %')), []) AS isins,
         coalesce(list_sort(list(DISTINCT ticker) FILTER (WHERE ticker IS NOT NULL)), []) AS tickers
  FROM t2 GROUP BY root)
SELECT split_part(root, ' ', 2) AS security, cusips, isins, arg_min(name, (-n, name)) AS name, CAST(sum(n) AS BIGINT) AS positions,
       tickers, len(tickers) > 1 AS conflict
FROM ids JOIN n USING (root) GROUP BY ALL
"""
