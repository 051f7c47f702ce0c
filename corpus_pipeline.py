"""Turns raw documents into training text: drops, cleans and encodes them in five stages.

Each stage takes the documents that the one before it kept, with all their
columns, and the folder of the other tables.  All stages but the last return
these columns, whatever their names; the last returns the encoded texts by
doc_id.  Rows are told apart by doc_id and text together, so a missing or
repeated doc_id costs no document; of rows that are equal in both, one stays.
Null and empty texts pass every stage, and an empty table gives an empty one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from navlake.llm.decontaminate import find_benchmark_items
from navlake.llm.ngram_join import near_duplicates
from navlake.llm.pieces import encode_pieces, read_model
from navlake.llm.secret_scan import redact_secrets
from navlake.llm.toxicity import fit_toxicity, held_out, score_toxicity
from navlake.session import scratch_dir
from navlake.tables import read

TOXIC_FROM = 0.7


def keyed(docs: DataFrame) -> DataFrame:
    """``(doc_id, text, row)``: the whole row beside a key in place of its doc_id."""
    return docs.select(F.xxhash64("doc_id", F.coalesce("text", F.lit(""))).alias("doc_id"), "text", F.struct("*").alias("row"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score as toxic go."""
    model = fit_toxicity(docs, read(spark, sf_dir, "labels").where(~held_out()))
    rows = docs.select("text", F.struct("*").alias("row"))
    return score_toxicity(rows, model).where(F.col("score") < TOXIC_FROM).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates stays."""
    rows = keyed(docs)
    kept = near_duplicates(rows).where("component_id = doc_id").select("doc_id").distinct()
    first = F.row_number().over(Window.partitionBy("doc_id").orderBy("doc_id"))
    return rows.join(kept, "doc_id").withColumn("place", first).where("place = 1").select("row.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, also a re-stated one, go."""
    rows = keyed(docs)
    found = find_benchmark_items(rows, read(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return rows.join(found, "doc_id", "left_anti").select("row.*")


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Credentials give way to a mark; every document stays."""
    return redact_secrets(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as subword pieces."""
    return encode_pieces(docs, read_model())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secrets", redact),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``, each written as Parquet before the next reads it."""
    docs, folder = read(spark, sf_dir, "documents"), scratch_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
