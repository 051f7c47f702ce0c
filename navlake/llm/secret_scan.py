"""Finds credentials in texts, and weak parts of them that only count together.

Assignments of secrets and secret keys, cloud access keys and long hexadecimal
strings are reported wherever they stand.  A user name, a short pass phrase, a
service address or a long string of mixed characters proves nothing alone: each
becomes a finding only if its counterpart stands within reach, as the parts of
one credential do.  Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from navlake.functions.graph import saved
from navlake.tables import read

# kind: (pattern, the group that is measured, its least length), in the order of findings at one place.
BASE = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
# The secret half of a key pair, which its name gives away.
NAMED = {
    "secret_key": (r"""(?i)secret[_-]?(?:access[_-]?)?key["']?[\x20\t]*[:=][\x20\t]*["']?([^\s"'<>]+)""", 1, 8),
}
# Stands alone or after "name=", but isn't part of an address, a path or a file name.
_BARE = r"""(?:(?<![\w+/.=?&%#@~-])|(?<==)(?<=(?:^|[\s"'])\w{1,40}=))(?!//)(?<!:(?=\d{1,5}/))"""
_HAS = "".join(rf"(?=[A-Za-z0-9+/_-]*{c})" for c in ("[a-z]", "[A-Z]", "[0-9]"))
# "login: https://..." names a page, not a user or a pass phrase.
_NO_ADDRESS = r"(?![a-z]+:(?:[a-z]+:)?//)"
WEAK = {
    "identifier": (rf"""(?i)\b(user|username|login|account|client_?id|access_?id)["']?\x20*[:=]\x20*["']?{_NO_ADDRESS}([A-Za-z0-9@+/_.-]+)""", 2, 3),
    "phrase": (rf"""(?i)\b(pass|pwd|pin|passphrase|credentials?|auth)["']?\x20*[:=]\x20*["']?{_NO_ADDRESS}([^\s"']+)""", 2, 4),
    "endpoint": (r"""(?i)\b(https?|jdbc:[a-z]+|postgres(ql)?|mysql|mongodb|redis|amqp|s?ftp|ssh)://[^\s"'<>]+""", 0, 10),
    "access_key": (r"""(?i)(?<!secret[_-]?)access[_-]?key(?:[_-]?id)?["']?[\x20\t]*[:=][\x20\t]*["']?([^\s"'<>]+)""", 1, 8),
    "mixed": (_BARE + r"(?=[A-Za-z0-9+/_-]{30})" + _HAS + r"[A-Za-z0-9+/_-]++={0,2}+(?!\.\w)", 0, 30),
}
KINDS = {**BASE, **NAMED, **WEAK}
# The parts of which one must start within REACH characters of a weak part, and not overlap it, for it to count.
PARTNERS = {
    "identifier": ("assign", "phrase", "secret_key", "access_key", "mixed"),
    "phrase": ("access", "identifier", "endpoint"),
    "endpoint": ("assign", "phrase", "secret_key", "access_key"),
    "access_key": ("access", "identifier", "endpoint", "secret_key", "mixed"),
    "mixed": ("access", "identifier", "endpoint", "access_key"),
}
REACH = 200


def row_key() -> Column:
    """Names a document by its id and text; equal rows share it."""
    return F.xxhash64("doc_id", F.coalesce("text", F.lit("")))


def credential_parts(documents: DataFrame) -> DataFrame:
    """``(key, kind, start, end)`` of every match that is long enough; places count code points, the end is exclusive.

    Splitting at the matches gives the text between them, so a running sum of
    lengths gives each place.
    """
    rows = documents.select(row_key().alias("key"), "text", *(
        F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias(kind) for kind, (pattern, _, _) in KINDS.items()))
    kinds = [F.when(F.size(kind) > 0, F.struct(F.lit(kind).alias("kind"), F.arrays_zip(
        F.split("text", pattern, -1).alias("before"), F.col(kind).alias("match")).alias("matches")))
        for kind, (pattern, _, _) in KINDS.items()]
    parts = (rows.select("key", F.explode(F.array_compact(F.array(*kinds))).alias("k"))
             .select("key", "k.kind", F.posexplode("k.matches").alias("place", "m")).where("m.match is not null")
             .select("key", "kind", "place", F.length("m.before").alias("before"), F.col("m.match").alias("match")).distinct())
    end = F.sum(F.col("before") + F.length("match")).over(Window.partitionBy("key", "kind").orderBy("place"))
    measured = F.coalesce(*(F.when(F.col("kind") == kind, F.length(F.regexp_extract("match", pattern, group)) >= least)
                            for kind, (pattern, group, least) in KINDS.items()))
    return parts.select("key", "kind", (end - F.length("match")).alias("start"), end.alias("end"), measured.alias("long")).where("long").drop("long")


def linked_parts(parts: DataFrame) -> DataFrame:
    """The weak ones of ``parts`` that have a counterpart within reach.

    An interval join over cells as wide as the reach: a counterpart lies in
    the same cell or a neighbouring one.  Matches of one kind don't overlap,
    so a cell holds few of them, and every part meets a few rows, however
    many are near.  A match of another kind over the same characters is no
    counterpart: a value doesn't support itself.
    """
    cell = F.floor(F.col("start") / REACH)
    cells = parts.groupBy("key", F.col("kind").alias("partner"), cell.alias("cell")).agg(F.collect_set(F.struct("start", "end")).alias("places"))
    partners = F.coalesce(*(F.when(F.col("kind") == kind, F.array(*map(F.lit, others))) for kind, others in PARTNERS.items()))
    asked = (parts.where(F.col("kind").isin(*WEAK)).withColumn("partner", F.explode(partners))
             .withColumn("cell", F.explode(F.sequence(cell - 1, cell + 1))))
    near = F.exists("places", lambda other: (F.abs(other["start"] - F.col("start")) <= REACH)
                    & ((other["end"] <= F.col("start")) | (other["start"] >= F.col("end"))))
    return asked.join(cells, ["key", "partner", "cell"]).where(near).select("key", "kind", "start", "end").distinct()


def find_secrets(documents: DataFrame) -> DataFrame:
    """``doc_id, key, found`` for each row: its findings as an array of ``(start, rank, end, kind)`` in order.

    Null and empty texts have none.  Equal rows get equal results, and
    documents with one doc_id but other texts their own.  Other columns are
    not read.
    """
    parts = saved(credential_parts(documents))
    kept = parts.where(~F.col("kind").isin(*WEAK)).unionByName(linked_parts(parts))
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    found = kept.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("start", rank.alias("rank"), "end", "kind"))).alias("found"))
    return (documents.select("doc_id", row_key().alias("key")).join(found, "key", "left")
            .select("doc_id", "key", F.coalesce("found", F.array().cast("array<struct<start:bigint,rank:bigint,end:bigint,kind:string>>")).alias("found")))


def redact_secrets(documents: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``documents`` with each finding, or run of overlapping ones, replaced by ``mark``; all rows and columns stay."""
    found = find_secrets(documents).where(F.size("found") > 0).select("key", "found").dropDuplicates(["key"])
    # Between findings lies what runs from the furthest end so far to the next start.
    text = F.col("row.text")
    start = F.struct(F.lit(0).cast("bigint").alias("end"), F.lit("").alias("text"))
    clean = F.aggregate("found", start, lambda done, s: F.struct(
        F.greatest(done["end"], s["end"]).alias("end"),
        F.when(s["start"] < done["end"], done["text"]).otherwise(F.concat(
            done["text"], text.substr(done["end"].cast("int") + 1, (s["start"] - done["end"]).cast("int")), F.lit(mark))).alias("text")),
        lambda done: F.concat(done["text"], text.substr(done["end"].cast("int") + 1, F.length(text))))
    return (documents.select(row_key().alias("key"), F.struct("*").alias("row")).join(found, "key", "left")
            .select(F.col("row").withField("text", F.when(F.col("found").isNull(), text).otherwise(clean)).alias("row")).select("row.*"))


def count_kind(kind: str) -> Column:
    return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def secrets_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's findings: counts of the base kinds, a digest of their places, and all places."""
    place = lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    base = F.filter("found", lambda s: s["kind"].isin(*BASE))
    return find_secrets(read(spark, root, "documents")).select(
        "doc_id", *map(count_kind, BASE),
        F.sha2(F.array_join(F.transform(base, place), ","), 256).alias("base_sha256"),
        F.array_join(F.transform("found", place), ",").alias("spans"))
