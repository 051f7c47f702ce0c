"""How far the sources of each language differ in their words, exactly, from bitmaps of terms with equal counts.

Terms of a language are numbered, and each group (a language's source) stores,
for every count, the set of terms that it has so often, as 64-bit words.  ANDing
the words of two groups and counting bits tells how many terms have count ``a``
here and ``b`` there.  A divergence that depends on the counts alone is then a
sum over such cells.  Terms that a group lacks are not stored: their cells are
what the others leave over.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from navlake.session import scratch_dir
from navlake.tables import read

# Letters of ASCII in lower case and all other characters form terms; the rest of ASCII parts them.
_TERM_BYTES = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256)).lower()
# A task sends its counts on whenever it holds so many.
MOST_HELD = 1_000_000
# Terms are numbered within so many buckets of each language, so no task numbers all.
BUCKETS = 256
SCALE = 1_000_000_000


def count_terms(documents: DataFrame) -> DataFrame:
    """``lang, source, term, n, docs``: how often each term occurs and in how many documents, for documents without nulls."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[str, str], tuple[Counter, Counter]] = {}

        def send() -> Iterator[pa.RecordBatch]:
            for (lang, source), (n, docs) in held.items():
                terms = pa.array([t.decode("utf-8", "replace") for t in n], pa.string())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(n), pa.string()), pa.array([source] * len(n), pa.string()), terms,
                     pa.array(n.values(), pa.int64()), pa.array([docs[t] for t in n], pa.int64())], ["lang", "source", "term", "n", "docs"])
            held.clear()

        size = 0
        for batch in batches:
            for lang, source, text in zip(*(batch[c] for c in ("lang", "source", "text")), strict=True):
                terms = text.as_py().encode("utf-8", "surrogatepass").translate(_TERM_BYTES).split()
                n, docs = held.setdefault((lang.as_py(), source.as_py()), (Counter(), Counter()))
                size -= len(n)
                n.update(terms)
                docs.update(set(terms))
                size += len(n)
                if size >= MOST_HELD:
                    yield from send()
                    size = 0
        yield from send()

    partial = documents.select("lang", "source", "text").mapInArrow(count, "lang string, source string, term string, n long, docs long")
    return partial.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(count: Column, total: Column, terms: Column) -> Column:
    """A term's smoothed share in billionths, rounded down, plus one."""
    top = (count + 1).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)")
    return F.call_function("div", top, (total + terms).cast("decimal(20,0)")) + 1


def _distance(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def term_bitmaps(kept: DataFrame) -> DataFrame:
    """``lang, bucket, word, source, n, bits``: of 64 neighbouring terms those that the source has ``n`` times.

    Terms are numbered by falling frequency, so neighbours share their counts
    and need few words.
    """
    number = F.dense_rank().over(Window.partitionBy("lang", "bucket").orderBy(F.desc("lang_n"), "term")) - 1
    numbered = kept.withColumn("bucket", F.pmod(F.xxhash64("term"), F.lit(BUCKETS))).withColumn("number", number)
    return (numbered.groupBy("lang", "bucket", F.floor(F.col("number") / 64).alias("word"), "source", "n")
            .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("number") % 64).cast("int"))).alias("bits")))


def divergence(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang, source, item, value`` for each two sources of a language: their distance summed over all its kept terms."""
    sized = groups.select("lang", "source", "total", "terms", _share(F.lit(0), F.col("total"), F.col("terms")).alias("none"))
    levels = (term_bitmaps(kept).join(sized, ["lang", "source"])
              .select("lang", "bucket", "word", "source", "bits", "none", _share(F.col("n"), F.col("total"), F.col("terms")).alias("p")))
    left, right = levels.alias("l"), levels.alias("r")
    p, q, p0, q0 = (F.col(c) for c in ("l.p", "r.p", "l.none", "r.none"))
    both = F.col("l.bits").bitwiseAND(F.col("r.bits"))
    # Every term first counts as missing on either side; these cells then put right those that have it on one side or both.
    shared = (left.join(right, (F.col("l.lang") == F.col("r.lang")) & (F.col("l.bucket") == F.col("r.bucket"))
                        & (F.col("l.word") == F.col("r.word")) & (F.col("l.source") != F.col("r.source")) & (both != 0))
              .select("l.lang", "l.source", F.col("r.source").alias("item"),
                      (F.bit_count(both) * (_distance(p, q) - _distance(p, q0) - _distance(p0, q) + _distance(p0, q0))).alias("value")))
    counts = levels.groupBy("lang", "source", "none", "p").agg(F.sum(F.bit_count("bits")).alias("n"))
    one, other = counts.alias("l"), sized.alias("r")
    beside = one.join(other, (F.col("l.lang") == F.col("r.lang")) & (F.col("l.source") != F.col("r.source")))
    here = beside.select("l.lang", "l.source", F.col("r.source").alias("item"), (F.col("n") * (_distance(p, q0) - _distance(p0, q0))).alias("value"))
    there = beside.select("l.lang", F.col("r.source").alias("source"), F.col("l.source").alias("item"),
                          (F.col("n") * (_distance(q0, p) - _distance(q0, p0))).alias("value"))
    pairs = sized.alias("l").join(other, (F.col("l.lang") == F.col("r.lang")) & (F.col("l.source") != F.col("r.source")))
    missing = pairs.select("l.lang", "l.source", F.col("r.source").alias("item"), (F.col("l.terms") * _distance(p0, q0)).alias("value"))
    parts = shared.unionByName(here).unionByName(there).unionByName(missing)
    return parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def audit_sources(documents: DataFrame, least_docs: int = 3, top: int = 200) -> DataFrame:
    """``lang, source, part, item, value, rank``: how each source's words differ from the others' and from its language's.

    Part ``pair`` has every other source of the language, by falling distance;
    part ``term`` the ``top`` terms that the source uses more than the language
    does.  Terms count if ``least_docs`` documents of the language have them.
    Null texts, languages and sources read as empty; a source without terms
    has pairs too.  Shares are whole billionths, so all sums are exact.  Other
    columns are ignored, and an empty table gives no rows.
    """
    spark = documents.sparkSession
    texts = documents.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    own, folder = Window.partitionBy("lang", "term"), scratch_dir(spark, "terms")
    (count_terms(texts).withColumns({"lang_docs": F.sum("docs").over(own), "lang_n": F.sum("n").over(own),
                                     "first": F.col("source") == F.min("source").over(own)})
     .where(F.col("lang_docs") >= least_docs).drop("docs", "lang_docs").write.parquet(folder))
    kept = spark.read.parquet(folder)
    of_lang = kept.groupBy("lang").agg(F.count_if("first").alias("terms"), F.sum("n").alias("lang_total"))
    of_group = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = (texts.select("lang", "source").distinct().join(of_group, ["lang", "source"], "left").join(of_lang, "lang", "left")
              .na.fill(0, ["total", "terms", "lang_total"]))
    # Without any kept term all distances are sums over nothing; one made-up count keeps the shares finite.
    groups = groups.withColumn("total", F.when(F.col("terms") == 0, 1).otherwise(F.col("total")))

    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = divergence(kept, groups).select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(ranked).alias("rank"))
    p, q = _share(F.col("n"), F.col("total"), F.col("terms")), _share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    terms = (kept.join(groups, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), p.alias("p"), q.alias("q"))
             .where("p > q").select("lang", "source", F.lit("term").alias("part"), "item", _distance(F.col("p"), F.col("q")).alias("value"))
             .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top))
    return pairs.unionByName(terms)


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """The audit of all documents' sources."""
    return audit_sources(read(spark, root, "documents"))
