"""Draws the documents whose words are most like a target's, by importance weights of hashed word runs.

A document's features are its words and word pairs, hashed into buckets.  A
bucket's gain says how much likelier it is in the target than in the corpus,
and a document weighs as much as its features gain on average.  Random noise
of Gumbel's law makes the highest scores a weighted draw without replacement.

Hashes are CRC-32 checksums of the features' bytes.  Distinct features of equal
length form the rows of one matrix, and all their checksums advance together,
column by column.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from navlake.session import scratch_dir
from navlake.tables import read

BUCKETS = 10_000
# Texts are taken together until they have so many characters.
CHUNK = 4_000_000
# Longer features are rare and mostly alone with their length, so each is summed on its own.
LONGEST_COLUMN = 200
# ASCII letters in lower case, digits and all other characters form words; the rest of ASCII parts them.
_WORD_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def _crc_steps() -> np.ndarray:
    """What each byte value adds to a CRC-32, by the reversed polynomial."""
    steps = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        steps = np.where(steps & 1, (steps >> 1) ^ np.uint32(0xEDB88320), steps >> 1)
    return steps


_STEPS = _crc_steps()


def checksums(buffer: bytes, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC-32 of every slice of ``buffer``, one matrix for each length."""
    source, found = np.frombuffer(buffer, np.uint8), np.zeros(len(start), np.uint32)
    order = np.argsort(length, kind="stable")
    for rows in np.split(order, np.flatnonzero(np.diff(length[order])) + 1) if len(start) else []:
        size = int(length[rows[0]])
        if size > LONGEST_COLUMN:
            found[rows] = [zlib.crc32(source[s:s + size]) for s in start[rows]]
            continue
        state = np.full(len(rows), 0xFFFFFFFF, np.uint32)
        for column in source[np.arange(size)[:, None] + start[rows]]:
            state = _STEPS[(state ^ column) & 0xFF] ^ (state >> 8)
        found[rows] = ~state
    return found


def hashed_features(texts: list[str | None], buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's number of words, and for every word of all texts the bucket of it and of the pair it starts.

    The last word of a text starts no pair; its bucket is then ``buckets``.
    """
    own = [(t or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split() for t in texts]
    counts = np.fromiter(map(len, own), np.int64, len(own))
    words = [w for ws in own for w in ws]
    if not words:
        return counts, *np.zeros((2, 0), np.int64)
    length = np.fromiter(map(len, words), np.int64, len(words))
    # One space parts neighbours, so a pair of words is a slice of the joined text too.
    joined, start = b" ".join(words), np.cumsum(length + 1) - length - 1

    def bucket_of(codes: np.ndarray, size: np.ndarray) -> np.ndarray:
        first = np.empty(codes.max(initial=-1) + 1, np.int64)
        first[codes[::-1]] = np.arange(len(codes))[::-1]
        return (checksums(joined, start[first], size[first]) % np.uint32(buckets)).astype(np.int64)[codes]

    code, names = pd.factorize(np.array(words, object))
    pair = pd.factorize(code[:-1] * len(names) + code[1:])[0]
    pairs = np.append(bucket_of(pair, length[:-1] + 1 + length[1:]), buckets)
    pairs[np.cumsum(counts)[counts > 0] - 1] = buckets
    return counts, bucket_of(code, length), pairs


def _chunks(texts: pd.Series) -> Iterator[list[str | None]]:
    sizes = np.cumsum([len(t) if t else 0 for t in texts]) // CHUNK
    for _, rows in texts.groupby(sizes, sort=True):
        yield rows.tolist()


def count_buckets(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all ``texts`` fall into each bucket; each task sends one sum a bucket."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets + 1, np.int64)
        for batch in batches:
            for chunk in _chunks(batch["text"]):
                _, single, pairs = hashed_features(chunk, buckets)
                total += np.bincount(single, minlength=buckets + 1) + np.bincount(pairs, minlength=buckets + 1)
        yield pd.DataFrame({"bucket": np.arange(buckets), "n": total[:buckets]})
    sums = texts.select("text").mapInPandas(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(buckets, np.int64)
    for row in sums.collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of each bucket's smoothed shares, rounded down."""
    own, all_own, wanted, all_wanted = len(corpus), float(corpus.sum()), target.tolist(), float(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1.0) * (all_own + own) / ((s + 1.0) * (all_wanted + own))))
                     for s, t in zip(corpus.tolist(), wanted, strict=True)], np.int64)


def weigh(documents: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id`` with ``n_words``, ``n_features`` and ``weight``, the mean gain rounded down (0 without features)."""
    sent = documents.sparkSession.sparkContext.broadcast(np.append(gains, 0))

    @F.pandas_udf("n_words long, n_features long, weight long")
    def judge(texts: pd.Series) -> pd.DataFrame:
        found = [(np.zeros(0, np.int64),) * 2]
        for chunk in _chunks(texts):
            counts, single, pairs = hashed_features(chunk, len(sent.value) - 1)
            total = np.append(0, np.cumsum(sent.value[single] + sent.value[pairs]))
            found.append((counts, np.diff(total[np.append(0, np.cumsum(counts))])))
        words, gained = map(np.concatenate, zip(*found, strict=True))
        features = np.maximum(0, 2 * words - 1)
        return pd.DataFrame({"n_words": words, "n_features": features, "weight": gained // np.maximum(1, features)})
    return documents.select("doc_id", judge("text").alias("own")).select("doc_id", "own.*")


def draw_like_target(documents: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7,
                     buckets: int = BUCKETS) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` of every document; undrawn ones have no rank.

    Draws ``percent`` of the documents that have ``least_words``, those with
    the highest scores, ranked from 1; ties go to the smaller doc_id.  The
    noise depends on ``seed`` and doc_id alone; rows without doc_id count as
    one with an empty id.  Null and empty texts weigh 0.  Both tables need
    ``text`` alone besides doc_id, and either may be empty.

    Scores are logarithms in whole thousandths, so there are some ten
    thousands of different ones at any size.  Documents are therefore counted
    by score, and ranks are given within one score at a time.
    """
    spark = documents.sparkSession
    gains = bucket_gains(count_buckets(documents, buckets), count_buckets(target, buckets))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.log(-F.log(share)))
    folder = scratch_dir(spark, "weights")
    (weigh(documents, gains).select("doc_id", "n_features", "weight", (F.col("weight") + noise).alias("score"),
                                    (F.col("n_words") >= least_words).alias("eligible")).write.parquet(folder))
    scored = spark.read.parquet(folder)
    counted = scored.where("eligible").groupBy("score").agg(F.count("*").alias("n"))
    levels = counted.select("score", F.lit(True).alias("eligible"), (F.sum("n").over(Window.orderBy(F.desc("score"))) - F.col("n")).alias("above"),
                            F.floor(F.sum("n").over(Window.partitionBy()) * percent / 100).alias("drawn"))
    place = F.col("above") + F.row_number().over(Window.partitionBy("score", "eligible").orderBy("doc_id"))
    return (scored.join(levels, ["score", "eligible"], "left").withColumn("place", place)
            .select("doc_id", "n_features", "weight", "score", F.when(F.col("place") <= F.col("drawn"), F.col("place")).cast("long").alias("rank")))


def documents_like_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """A quarter of the documents, drawn to be like the benchmark's texts."""
    return draw_like_target(read(spark, root, "documents"), read(spark, root, "benchmark"))
