"""Judges URLs by association rules between their parts and labels.

FP-growth finds combinations of URL parts that labelled URLs share.  Those
that mostly stand for bad pages, and say more than any part of them, become
rules.  A URL meets a rule through an inverted index from each rule's rarest
part, so it is only compared with the few rules that can apply.  Curated
rules for hosts and paths go first.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from navlake.functions.graph import saved
from navlake.tables import read

BAD = "label=bad"
# A part tells something of the label if its share of bad URLs is this many standard errors off the share among all.
TELLING = 2.0
CURATED = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def host_of(url: Column) -> Column:
    """From the first :// up to /, ?, # or the end, A-Z in lower case; empty without ://."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """From the end of the host up to ?, # or the end; empty without ://."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def url_parts(url: Column) -> Column:
    """The distinct parts: words of the host, of the path, and names of query fields, each marked with where it stands."""
    words = lambda text, mark: F.transform(F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w.rlike(r"\p{L}")),
                                           lambda w: F.concat(F.lit(mark), w))
    fields = F.regexp_extract_all(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\?([^#]*)", 1), F.lit(r"(?:^|&)([^=&]+)"), F.lit(1))
    return F.array_distinct(F.concat(words(host_of(url), "host="), words(path_of(url), "path="),
                                     F.transform(fields, lambda f: F.concat(F.lit("field="), F.lower(f)))))


def telling_parts(counts: DataFrame, total: int, bad: int) -> DataFrame:
    """The rows of ``counts (part, n, n_bad, seen)`` worth mining, judged over all URLs.

    Parts that stand in bad URLs about as often as in any say nothing.  Of
    parts that stand in the very same URLs (``seen`` sums up which), one
    speaks for all.  Without this, long URLs with a common frame would give
    every combination of its parts.
    """
    share = bad / max(1, total)
    off = F.abs(F.col("n_bad") - share * F.col("n")) >= TELLING * F.sqrt(share * (1 - share) * F.col("n"))
    alone = counts.where(off & (F.col("n") < total)).groupBy("n", "n_bad", "seen").agg(F.min("part").alias("part"))
    return alone.select("part", "n", "n_bad")


def mine_rules(labelled: DataFrame, support: float = 0.002, least: int = 20, confidence: float = 0.5, lift: float = 1.5) -> DataFrame:
    """``(parts, anchor, confidence)`` from ``labelled (url, bad)``; the anchor is the rule's rarest part.

    A combination of parts becomes a rule if it stands with a bad label in a
    share ``support`` of the distinct labelled URLs and in ``least`` of them,
    is bad with the given ``confidence``, and ``lift`` times as often as a URL
    in general.  It is dropped if it is as sure without one of its parts.
    All parts that can reach the least support are mined, however many a URL
    has, except those that tell nothing of the label (``telling_parts``).
    Rows without a url or label are passed over; without bad ones there are
    no rules.
    """
    urls = saved(labelled.where("url is not null and bad is not null").select("url", "bad").distinct()
                 .select(F.xxhash64("url", "bad").alias("row"), "bad", url_parts(F.col("url")).alias("own")))
    total, bad = urls.agg(F.count("*"), F.count_if("bad")).first()
    rows = urls.select("row", "bad", F.explode_outer("own").alias("part"))
    counts = rows.groupBy("part").agg(F.count("*").alias("n"), F.count_if("bad").alias("n_bad"), F.sum(F.col("row").cast("decimal(38,0)")).alias("seen"))
    told = telling_parts(counts, total, bad).where(F.col("n_bad") >= max(support * total, least)).select("part", F.col("part").alias("item"))
    baskets = saved(rows.join(told, "part", "left").groupBy("row").agg(F.collect_list("item").alias("items"), F.max("bad").alias("bad")).select(
        F.when(F.col("bad"), F.array_append("items", F.lit(BAD))).otherwise(F.col("items")).alias("items")))
    model = FPGrowth(minSupport=min(1.0, max(support, least / max(1, total))), minConfidence=confidence).fit(baskets)
    sure = saved(model.associationRules.where((F.size("consequent") == 1) & (F.col("consequent")[0] == BAD) & (F.col("lift") >= lift))
                 .select(F.array_sort("antecedent").alias("parts"), "confidence"))
    each = sure.withColumn("part", F.explode("parts"))
    shorter = sure.select(F.col("parts").alias("rest"), F.col("confidence").alias("as_sure"))
    idle = each.withColumn("rest", F.array_remove("parts", F.col("part"))).join(shorter, "rest").where("as_sure >= confidence")
    anchors = each.join(counts, "part").groupBy("parts", "confidence").agg(F.min_by("part", F.struct("n", "part")).alias("anchor"))
    return anchors.join(idle.select("parts").distinct(), "parts", "left_anti")


def curated_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of the ``rules`` (``host/path``: verdict) that holds for the host or a domain above it, and for the path's start."""
    fitting = [F.when((F.concat(F.lit("."), host).endswith("." + rule.partition("/")[0])) & path.startswith("/" + rule.partition("/")[2]), F.lit(rule))
               for rule in sorted(rules, key=len, reverse=True)]
    return F.coalesce(*fitting, F.lit(None).cast("string"))


def judge_urls(pages: DataFrame, mined: DataFrame, curated: dict[str, str]) -> DataFrame:
    """``page_id, host, path, rule, verdict, confidence, parts`` for each row of ``pages (page_id, url)``.

    ``rule`` is the curated rule that decides, else null; then the URL is
    blocked if a mined rule fits, whose parts and confidence are given.  Null
    urls and those without :// have an empty host and path and are allowed.
    Equal rows get equal results.
    """
    asked = pages.where("url is not null").select("url").distinct().withColumn("own", url_parts(F.col("url")))
    met = (asked.withColumn("anchor", F.explode("own")).join(mined, "anchor").where(F.size(F.array_except("parts", "own")) == 0)
           .groupBy("url").agg(F.max(F.struct("confidence", "parts")).alias("mined")))
    rows = pages.select("page_id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    known = F.create_map(*(F.lit(x) for item in curated.items() for x in item))
    return (rows.withColumn("rule", curated_rule(F.col("host"), F.col("path"), curated)).join(met, "url", "left").select(
        "page_id", "host", "path", "rule",
        F.coalesce(known[F.col("rule")], F.when(F.col("mined").isNotNull(), "block").otherwise("allow")).alias("verdict"),
        "mined.confidence", "mined.parts"))


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page's URL, judged by curated rules and by rules mined from the labels of the pages' texts."""
    pages = read(spark, root, "pages").select("page_id", "url")
    labels = read(spark, root, "labels").select(F.col("doc_id").alias("page_id"), ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    return judge_urls(pages, mine_rules(pages.join(labels, "page_id")), CURATED)
