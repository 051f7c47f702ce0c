"""Removes passages that stand earlier in the corpus, found through fixed-block anchors.

Every ``length`` consecutive words hold at least one whole reference block, a
run of ``length // 2`` words that starts at a multiple of that many words.  So:

1. Index the reference blocks of all documents in a filter of fixed size.
2. Probe it with every rolling window of a block's size.  A hit is a block of
   another place (or, at a block's own start, one seen at least twice).
3. Extend each hit to the passages of ``length`` words around it, and keep
   the first place of each; overlapping later ones join to maximal repeats.
   A batch settles its own repeats and sends on only the first place of each
   passage, so a passage that very many documents hold costs one row a batch.

The filter only saves work: what it lets through by chance is compared like
any other passage, so results don't depend on its size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from navlake.llm.words import as_long, pair_hash, split_words, window_hashes, word_hashes
from navlake.tables import read

# The filter: so many parts of so many bits each, 32 MB for "seen" and 32 MB for "seen twice".
PARTS, PART_BITS, PROBES = 4096, 1 << 16, 4
_LOW = np.uint64(PART_BITS - 1)


def _bits(hashes: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The part of the filter that holds each hash, and its bits there."""
    return (hashes >> np.uint64(52)).astype(np.int64), [((hashes >> np.uint64(12 * k)) & _LOW).astype(np.int64) for k in range(PROBES)]


def _held(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    part, bits = _bits(hashes)
    found = np.ones(len(hashes), bool)
    for bit in bits:
        found &= (table[part, bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1
    return found


def anchor_filter(documents: DataFrame, block: int) -> tuple[Broadcast, Broadcast]:
    """Which reference blocks exist, and which of them exist at least twice."""
    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = [window_hashes(word_hashes(split_words(t)), block)[::block] for t in batch["text"]]
            hashes, count = np.unique(np.concatenate([np.empty(0, np.uint64), *own]), return_counts=True)
            yield pd.DataFrame({"part": _bits(hashes)[0], "hash": as_long(hashes), "many": count > 1})

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, last, seen = None, None, None
        for batch in batches:
            hashes = batch["hash"].to_numpy().view(np.uint64)
            again = np.append(hashes[:1] == last if last is not None else [False], hashes[1:] == hashes[:-1])
            for at in np.unique(batch["part"]):
                if at != part:
                    if part is not None:
                        yield _row(part, seen)
                    part, seen = at, np.zeros((2, PART_BITS), bool)
                own = (batch["part"] == at).to_numpy()
                for k, which in enumerate((own, own & (again | batch["many"].to_numpy()))):
                    for bit in _bits(hashes[which])[1]:
                        seen[k, bit] = True
            last = hashes[-1] if len(hashes) else last
        if part is not None:
            yield _row(part, seen)

    def _row(part: int, seen: np.ndarray) -> pd.DataFrame:
        packed = np.packbits(seen, axis=1, bitorder="little")
        return pd.DataFrame({"part": [part], "once": [packed[0].tobytes()], "twice": [packed[1].tobytes()]})

    rows = (documents.select("text").mapInPandas(blocks, "part long, hash long, many boolean")
            .repartition("part").sortWithinPartitions("part", "hash")
            .mapInPandas(fill, "part long, once binary, twice binary"))
    once, twice = (np.zeros((PARTS, PART_BITS // 8), np.uint8) for _ in range(2))
    for row in rows.toLocalIterator():  # at most PARTS rows of 16 KB, whatever the input
        once[row["part"]], twice[row["part"]] = np.frombuffer(row["once"], np.uint8), np.frombuffer(row["twice"], np.uint8)
    context = documents.sparkSession.sparkContext
    return context.broadcast(once), context.broadcast(twice)


def text_tie(text: str | None) -> int:
    """31 bits that tell rows of one doc_id apart by their texts."""
    return int.from_bytes(hashlib.blake2b((text or "").encode("utf-8", "surrogatepass"), digest_size=4).digest()) >> 1


def settle(hashes: np.ndarray, doc_ids: np.ndarray, places: np.ndarray) -> pd.DataFrame:
    """``(hash, doc_id, place, run)`` of a batch's windows, given in the order of (doc_id, place).

    Windows that start nowhere earlier in the batch come one by one, with a
    ``run`` of 0.  The others are repeats whatever other batches hold: ``run``
    of them in a row make one row, with a hash of its own place.
    """
    order = np.argsort(hashes, kind="stable")
    sorted_hashes = hashes[order]
    lead = order[np.maximum.accumulate(np.where(np.append(True, sorted_hashes[1:] != sorted_hashes[:-1]), np.arange(len(order)), 0))]
    later = np.empty(len(order), bool)
    later[order] = (doc_ids[lead] != doc_ids[order]) | (places[lead] != places[order])
    first, known = np.flatnonzero(~later), np.flatnonzero(later)
    starts = np.flatnonzero(np.append(True, (np.diff(known) != 1) | (np.diff(places[known]) != 1) | (np.diff(doc_ids[known]) != 0))[:len(known)])
    runs, at = np.diff(np.append(starts, len(known))), known[starts]
    own = pair_hash(doc_ids[at].view(np.uint64), places[at].view(np.uint64))
    return pd.DataFrame({"hash": as_long(np.append(hashes[first], own)), "doc_id": np.append(doc_ids[first], doc_ids[at]),
                         "place": np.append(places[first], places[at]), "run": np.append(np.zeros(len(first), np.int64), runs)})


def candidate_windows(documents: DataFrame, length: int) -> DataFrame:
    """``(hash, doc_id, place, run)`` of the windows that hold an anchor; ``place`` is the start below the text's tie."""
    block = length // 2
    once, twice = anchor_filter(documents, block)

    def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc_id, tie, text in sorted(zip(batch["doc_id"], map(text_tie, batch["text"]), batch["text"], strict=True), key=lambda r: r[:2]):
                words = word_hashes(split_words(text))
                if len(words) < length:
                    continue
                rolling = window_hashes(words, block)
                hit = _held(once.value, rolling)
                hit[::block] = _held(twice.value, rolling[::block])
                if not hit.any():
                    continue
                before = np.append(0, np.cumsum(hit))
                start = np.flatnonzero(before[length - block + 1:] > before[:len(words) - length + 1])
                out.append((window_hashes(words, length)[start], np.full(len(start), doc_id, np.int64), (tie << 32) + start))
            if out:
                yield settle(*map(np.concatenate, zip(*out, strict=True)))
    return (documents.where("doc_id is not null").select("doc_id", "text")
            .mapInPandas(probe, "hash long, doc_id long, place long, run long"))


def remove_repeats(documents: DataFrame, length: int = 20) -> DataFrame:
    """``doc_id, n_words, n_removed, kept``: each text without the passages that start earlier in the corpus.

    A window is ``length`` (an even number) consecutive words of a document.
    A word goes if a window covers it whose words also start earlier: in a
    smaller doc_id, or in the same document before it.  Windows are judged on
    the input, not on what is left.  ``kept`` joins the remaining words by
    single spaces.

    Null and empty texts have no words.  Rows without a doc_id stay whole and
    count as no one's earlier copy.  Rows that share a doc_id but not a text
    are ordered by a hash of the text; equal rows count as one document and
    get the same result.  An empty table gives an empty result.
    """
    if length < 2 or length % 2:
        raise ValueError("length must be an even number of words")
    documents = documents.select("doc_id", "text")
    same = Window.partitionBy("hash").orderBy("doc_id", "place")
    start = F.col("place").bitwiseAND(F.lit((1 << 32) - 1))
    # The start of each run of repeated windows, below the number of windows that follow it.
    later = (candidate_windows(documents, length).withColumn("rank", F.rank().over(same)).where("rank > 1 or run > 0")
             .groupBy("doc_id", F.shiftright("place", 32).alias("tie"))
             .agg(F.collect_list(F.shiftleft(F.greatest(F.col("run") - 1, F.lit(0)), 32) + start).alias("runs")))

    def tied(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(tie=[text_tie(t) for t in batch["text"]])

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc_id, text, runs in zip(batch["doc_id"], batch["text"], batch["runs"], strict=True):
                words = split_words(text)
                total = len(words)
                if runs is not None:
                    edge, runs = np.zeros(total + 1, np.int64), np.asarray(runs, np.int64)
                    start = runs & 0xFFFFFFFF
                    np.add.at(edge, start, 1)
                    np.add.at(edge, start + (runs >> 32) + length, -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(edge[:-1]) == 0)]
                out.append((doc_id, total, total - len(words), b" ".join(words).decode("utf-8", "surrogatepass")))
            yield pd.DataFrame(out, columns=["doc_id", "n_words", "n_removed", "kept"]).astype({"doc_id": "Int64"})
    return (documents.mapInPandas(tied, "doc_id long, text string, tie long").join(later, ["doc_id", "tie"], "left")
            .select("doc_id", "text", "runs")
            .mapInPandas(cut, "doc_id long, n_words long, n_removed long, kept string"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """All documents without passages of 20 words that stand earlier; the text left is given by its SHA-256."""
    return remove_repeats(read(spark, root, "documents"), length=20).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
