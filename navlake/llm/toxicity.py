"""Toxic passages as maximum-scoring segments of word log-odds.

Each word scores how much likelier it is in toxic than in clean text, shrunk
by a Dirichlet prior from the word counts of all documents; words without
such evidence cost a little.  One linear scan finds all maximal segments: those
whose sum no longer or shorter one beats.  How much segments of clean text sum
up to gives the extreme-value law by which a passage is significant for a text
of its length.  What the significant passages of a text add up to is turned
into a probability.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from navlake.functions.graph import saved
from navlake.tables import read

# Punctuation and digits part words; each is one byte in UTF-8.
_BREAKS = bytes(c if not (c < 128) or chr(c).isalpha() else 32 for c in range(256))
# A word also counts as its first letters, which its inflected forms share.
STEMS = (5, 7)
STEP_DOWN = 0.1
PRIOR_SHARE = 0.1
DEVIATIONS = 2.0
LEAST_TEXTS = 3
SIGNIFICANT = 0.05


def letters(text: str | None) -> list[str]:
    raw = (text or "").lower().encode("utf-8", "replace").translate(_BREAKS)
    return raw.decode("utf-8").split()


def terms(words: set[str]) -> set[str]:
    return words.union(*({w[:k] + "*" for w in words if len(w) >= k} for k in STEMS))


def maximal_segments(places: list[int], before: list[float], after: list[float]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First place, last place and sum of all maximal segments, by the method of Ruzzo and Tompa.

    ``places`` are those with a positive score, with the running total before
    and after each.  A candidate remembers the nearest earlier one that starts
    from a lower total, so the time is linear.
    """
    found: list[tuple[int, int, float, float, int]] = []
    for place, low, high in zip(places, before, after, strict=True):
        first, lower = place, len(found) - 1
        while lower >= 0:
            start, _, its_low, its_high, link = found[lower]
            if its_low >= low:
                lower = link
            elif its_high >= high:
                break
            else:
                del found[lower:]
                first, low, lower = start, its_low, link
        found.append((first, place, low, high, lower))
    return (np.array([f[0] for f in found], int), np.array([f[1] for f in found], int), np.array([f[3] - f[2] for f in found], float))


@dataclass
class ToxicityModel:
    """``scores`` of words and stems, the law of clean segments, and the weights of the final probability."""
    scores: dict[str, float]
    decay: float = 1.0
    rate: float = 1e-4
    offset: float = -3.0
    slope: float = 1.0

    def segments(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First word, last word and sum of each maximal segment, in order."""
        none, get = -STEP_DOWN, self.scores.get
        steps = np.fromiter((get(w, none) for w in words), float, len(words))
        for k in STEMS:
            steps = np.maximum(steps, np.fromiter((get(w[:k] + "*", none) for w in words), float, len(words)))
        if not len(steps) or steps.max() <= 0:
            return np.empty(0, int), np.empty(0, int), np.empty(0)
        total, rising = np.append(0.0, np.cumsum(steps)), np.flatnonzero(steps > 0)
        return maximal_segments(rising.tolist(), total[rising].tolist(), total[rising + 1].tolist())

    def evidence(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The significant segments, each with minus the logarithm of how many as high a clean text would hold."""
        first, last, peak = self.segments(words)
        worth = self.decay * peak - np.log(self.rate * max(1, len(words)))
        kept = worth > -np.log(SIGNIFICANT)
        return first[kept], last[kept], worth[kept]

    def probability(self, total: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.offset + self.slope * np.log1p(total), -30, 30)))


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Offset and slope by Newton's method, with one made-up text of either kind to keep them finite."""
    x, y = np.append(x, [0.0, max(1.0, x.max(initial=0))]), np.append(y, [0.0, 1.0])
    design, w = np.stack([np.ones(len(x)), x], axis=1), np.zeros(2)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        slope = design.T @ (y - p) - 0.01 * w
        w += np.clip(np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + 0.01 * np.eye(2), slope), -2, 2)
    return float(w[0]), max(0.01, float(w[1]))


def fit_toxicity(documents: DataFrame, labels: DataFrame, most: int = 30_000) -> ToxicityModel:
    """Learn from ``labels (doc_id, toxic)``.

    ``most`` bounds the labelled texts used, chosen by a hash of doc_id; with
    them the model is bounded too.  The prior counts every document.  Rows
    without a label or doc_id are passed over, and of several labels for one
    document the toxic one holds.  Without toxic texts no word scores.
    """
    spark = documents.sparkSession
    chosen = (labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    texts = saved(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic"))

    def in_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            held = {0: Counter(), 1: Counter()}
            for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
                held[int(toxic > 0)].update(terms(set(letters(text))))
            for toxic, count in held.items():
                yield pd.DataFrame({"term": list(count), "clean": 0, "toxic": 0}).assign(**{("clean", "toxic")[toxic]: list(count.values())})
    shape = "term string, clean long, toxic long"
    counted = texts.mapInPandas(in_texts, shape).groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    sums = texts.agg(F.count("*"), F.sum((F.col("toxic") > 0).cast("long"))).first()
    toxic_texts, clean_texts = (sums[1] or 0) + 1, sums[0] - (sums[1] or 0) + 1
    found = counted.where((F.col("toxic") >= LEAST_TEXTS) & (F.col("toxic") * clean_texts > 2 * toxic_texts * F.col("clean"))).toPandas()
    wanted = spark.sparkContext.broadcast(set(found["term"]))

    def in_corpus(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            count = Counter()
            for text in batch["text"]:
                count.update(wanted.value.intersection(terms(set(letters(text)))))
            yield pd.DataFrame({"term": [None, *count], "n": [len(batch), *count.values()]})
    corpus = documents.select("text").mapInPandas(in_corpus, "term string, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    share = corpus.set_index("term")["n"]
    total = max(1, share[share.index.isna()].sum())
    prior = PRIOR_SHARE * (toxic_texts + clean_texts) * found["term"].map(share).to_numpy(float) / total
    toxic, clean = found["toxic"] + prior, found["clean"] + prior
    odds = np.log(toxic / toxic_texts) - np.log(clean / clean_texts) - DEVIATIONS * np.sqrt(1 / toxic + 1 / clean)
    model = ToxicityModel({t: float(s) for t, s in zip(found["term"], odds, strict=True) if s > 0})

    def peaks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(len(w := letters(t)), model.segments(w)[2]) for t in batch["text"]]
            yield pd.DataFrame([(n, len(p), p.sum()) for n, p in found], columns=["words", "segments", "height"])
    # Three numbers for each clean text, then two for each text; ``most`` bounds both.
    clean = texts.where("toxic <= 0").mapInPandas(peaks, "words long, segments long, height double").toPandas()
    segments = 1 + clean["segments"].sum()
    model.decay, model.rate = segments / (1 + clean["height"].sum()), segments / (1 + clean["words"].sum())

    def evidence(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"evidence": [model.evidence(letters(t))[2].sum() for t in batch["text"]], "toxic": batch["toxic"] > 0})
    rows = texts.mapInPandas(evidence, "evidence double, toxic boolean").toPandas()
    model.offset, model.slope = _logistic(np.log1p(rows["evidence"].to_numpy(float)), rows["toxic"].to_numpy(float))
    return model


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``documents`` with ``score`` (0 to 1) and ``passages``, the toxic word ranges (counted from 0) with their evidence.

    Null and empty texts score like texts without any toxic word.  Columns of
    ``documents`` that have these names are replaced.
    """
    known = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("score double, passages array<struct<first:int,last:int,evidence:double>>")
    def judge(texts: pd.Series) -> pd.DataFrame:
        found = [known.value.evidence(letters(t)) for t in texts]
        return pd.DataFrame({
            "score": known.value.probability(np.array([f[2].sum() for f in found], float)),
            "passages": [[dict(zip(("first", "last", "evidence"), x, strict=True)) for x in zip(*f, strict=True)] for f in found]})
    kept = [F.col(f"row.`{c}`") for c in documents.columns if c not in ("score", "passages")]
    return documents.select(F.struct("*").alias("row"), judge("text").alias("judged")).select(*kept, "judged.*")


def held_out(doc_id: str = "doc_id"):
    """A third of the documents, by a checksum of the id, that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its toxicity score, learnt from the labels of the documents that are not held out."""
    documents = read(spark, root, "documents").select("doc_id", "text")
    model = fit_toxicity(documents, read(spark, root, "labels").where(~held_out()))
    return score_toxicity(documents, model).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"), "passages")
