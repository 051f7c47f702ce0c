"""Encodes texts into subword pieces with the N best segmentations, and decodes them exactly.

The pieces of a SentencePiece vocabulary span a lattice over a text.  A
forward Viterbi pass gives the best score up to every position; searching
backwards from the end, these scores say exactly what is still to come, so an
A-star search yields segmentations in the order of their scores.

Pieces hold spaces only at their start, so the segmentations of a text combine
those of its words.  The forward pass takes all distinct words of one length
at once.  It also tells how much each word's second choice loses, and only the
few words whose second choice can matter to a text are searched.
"""

from __future__ import annotations

import heapq
import math
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from navlake.llm.words import Memo
from navlake.tables import read

# A word with the spaces before it; tabs and newlines stand alone.
_WORDS = re.compile(r" *[^ \t\n]+| +|[\t\n]")
BEST = 4
# Texts are encoded together until they have so many characters.
CHUNK = 4_000_000
_BASE = np.uint64(0x9E3779B97F4A7C15)
Segmentation = tuple[float, tuple[int, ...]]


class Vocabulary:
    """Pieces of a SentencePiece model with byte fallback, and their log probabilities.

    Models made by merging pairs store merge ranks instead of probabilities;
    a rank then counts as the frequency rank of Zipf's law.
    """

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor
        source = SentencePieceProcessor(model_proto=model)
        size = source.get_piece_size()
        usual = [i for i in range(size) if not (source.is_control(i) or source.is_unknown(i) or source.is_byte(i) or source.is_unused(i))]
        scores = {i: source.get_score(i) for i in usual}
        if min(scores.values()) < -1000:
            total = math.log(sum(1 / (r + 1) for r in range(len(usual))))
            scores = {i: -math.log(1 - min(0.0, s)) - total for i, s in scores.items()}
        self.text = {i: source.id_to_piece(i).replace("▁", " ") for i in usual}
        if any(len(_WORDS.findall(t)) > 1 for t in self.text.values()):
            raise ValueError("this vocabulary has pieces that reach over white space")
        self.pieces = {t: (i, scores[i]) for i, t in self.text.items()}
        self.longest = max(map(len, self.pieces))
        self.bytes = {int(source.id_to_piece(i)[3:5], 16): i for i in range(size) if source.is_byte(i)}
        if len(self.bytes) < 256:
            raise ValueError("this vocabulary has no pieces for single bytes, so it can't encode every text")
        self.values = {i: b for b, i in self.bytes.items()}
        self.rare = min(scores.values()) - 1
        self.ids = np.array([i for i, _ in self.pieces.values()] + [-1])
        self.scores = np.array([s for _, s in self.pieces.values()] + [-np.inf])
        self.index = pd.Index([_text_hash(t) for t in self.pieces], dtype="uint64")
        self.raw = {i: t.encode() for i, t in self.text.items()} | {i: bytes((b,)) for i, b in self.values.items()}

    def edges(self, word: str, end: int) -> Iterator[tuple[int, tuple[int, ...], float]]:
        """The lattice's edges that end at ``end``: where they start, their piece ids and score."""
        for start in range(max(0, end - self.longest), end):
            if found := self.pieces.get(word[start:end]):
                yield start, found[:1], found[1]
        if word[end - 1] not in self.pieces:
            ids = tuple(self.bytes[b] for b in word[end - 1].encode("utf-8", "surrogatepass"))
            yield end - 1, ids, self.rare * len(ids)

    def segment(self, word: str, best: int) -> list[Segmentation]:
        """Up to ``best`` segmentations of a word as (score, ids), the likeliest first."""
        score, into = [0.0], [[]]
        for end in range(1, len(word) + 1):
            into.append(list(self.edges(word, end)))
            score.append(max(score[start] + s for start, _, s in into[end]))
        found, left = [], [best] * (len(word) + 1)
        heap = [(-score[-1], len(word), (), 0.0)]
        while heap and len(found) < best:
            _, at, path, sofar = heapq.heappop(heap)
            if not at:
                ids = []
                while path:
                    ids.extend(path[0])
                    path = path[1]
                found.append((sofar, tuple(ids)))
            elif left[at]:  # no more than `best` ways on from a position can matter
                left[at] -= 1
                for start, ids, s in into[at]:
                    heapq.heappush(heap, (-(sofar + s + score[start]), start, (ids, path), sofar + s))
        return found

    def likeliest(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """For each word its best score, what the second choice loses (infinite without one), and the best ids.

        The ids of all words lie in one array; the last two results tell where each word's begin and how many it has.
        """
        best, loss, start, count = np.empty(len(words)), np.full(len(words), np.inf), *np.zeros((2, len(words)), np.int64)
        lengths, parts, used = np.fromiter(map(len, words), np.int64, len(words)), [np.empty(0, np.int64)], 0
        order = np.argsort(lengths, kind="stable")
        for group in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1) if len(words) else []:
            size, single = int(lengths[group[0]]), group
            if size <= 4 * self.longest:
                best[group], loss[group], ids, count[group] = self._together([words[i] for i in group], size)
                start[group] = used + np.cumsum(count[group]) - count[group]
                parts.append(ids)
                used += len(ids)
                single = group[~np.isfinite(best[group])]
            for i in single:  # long words, and those with characters that have no piece
                found = self.segment(words[i], 2)
                best[i], loss[i] = found[0][0], found[0][0] - found[1][0] if len(found) > 1 else np.inf
                start[i], count[i] = used, len(found[0][1])
                parts.append(np.array(found[0][1]))
                used += count[i]
        return best, loss, np.concatenate(parts), start, count

    def _together(self, words: list[str], size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Best scores, losses, ids and their counts for words of one length; minus infinity and no ids where a character has no piece."""
        codes = np.array(words, f"U{size}").view(np.uint32).reshape(len(words), size).astype(np.uint64)
        place, forward = {}, np.full((size + 1, len(words)), -np.inf)
        for start in range(size):
            h = np.zeros(len(words), np.uint64)
            for end in range(start + 1, min(size, start + self.longest) + 1):
                h = (h + codes[:, end - 1] + np.uint64(1)) * _BASE
                place[start, end] = self.index.get_indexer(h ^ (h >> np.uint64(31)))
        forward[0], back = 0, np.zeros((size + 1, len(words)), np.int64)
        for end in range(1, size + 1):
            for start in range(max(0, end - self.longest), end):
                score = forward[start] + self.scores[place[start, end]]
                better = score > forward[end]
                forward[end][better], back[end][better] = score[better], start
        later = np.full((size + 1, len(words)), -np.inf)
        later[size], second = 0, np.full(len(words), -np.inf)
        used, at = np.zeros((size + 1, len(words)), bool), np.full(len(words), size)
        every = np.arange(len(words))
        for _ in range(size):
            used[at, every] = True
            at = back[at, every]
        chosen = np.full((size, len(words)), -1)
        for start in range(size - 1, -1, -1):
            for end in range(start + 1, min(size, start + self.longest) + 1):
                score = self.scores[place[start, end]] + later[end]
                np.maximum(later[start], score, out=later[start])
                best = used[end] & (back[end] == start)
                np.maximum(second, np.where(best, -np.inf, forward[start] + score), out=second)
                chosen[start][best] = self.ids[place[start, end][best]]
        flat = chosen.T
        count = np.where(np.isfinite(forward[size]), (flat >= 0).sum(axis=1), 0)
        with np.errstate(invalid="ignore"):
            return forward[size], forward[size] - second, flat[(flat >= 0) & (count > 0)[:, None]], count

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.raw.__getitem__, ids)).decode("utf-8", "surrogatepass")[1:]


@lru_cache(maxsize=2)
def _vocabulary(model: bytes) -> Vocabulary:
    """One for all tasks of a Python worker."""
    return Vocabulary(model)


def _text_hash(text: str) -> int:
    h = 0
    for c in text:
        h = (h + ord(c) + 1) * int(_BASE) % 2**64
    return h ^ (h >> 31)


def combine(choices: dict[int, list[tuple[float, tuple[int, ...]]]], best: int) -> list[tuple[float, dict[int, tuple[int, ...]]]]:
    """The next best segmentations of a text from the other choices of its words: what each loses, and the words' new ids."""
    ways = [(0.0, {})]
    for at, others in choices.items():
        more = [(lost + loss, chosen | {at: ids}) for lost, chosen in ways for loss, ids in others]
        ways = sorted(ways + more, key=lambda w: w[0])[:best]
    return ways[1:]


def encode_pieces(documents: DataFrame, model: bytes, best: int = BEST) -> DataFrame:
    """``doc_id, ids, score, others, n_pieces, exact`` for each row of ``documents``.

    ``ids`` is the likeliest segmentation of the whole text and ``score`` its
    log probability.  ``others`` holds the following ``best - 1`` as what they
    lose and what they change: ``count`` pieces from ``at`` on give way to
    ``ids``.  ``exact`` says that decoding gives the text again.  Null and
    empty texts have no pieces.  Equal rows get equal results.
    """
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def encode(vocabulary: Vocabulary, search: Memo, texts: list[str | None]) -> list[pa.Array]:
        words = [_WORDS.findall(" " + t) if t else [] for t in texts]
        ends = np.cumsum([0] + [len(own) for own in words])
        number, distinct = pd.factorize(np.array([w for own in words for w in own], object))
        scores, losses, ids, start, count = vocabulary.likeliest(list(distinct))
        place = np.append(0, np.cumsum(count[number]))  # of each word's first piece among all
        ids = ids[np.repeat(start[number] - place[:-1], count[number]) + np.arange(place[-1])]
        score, loss, bounds = scores[number], losses[number], place[ends]
        others, exact = [], []
        for row, text in enumerate(texts):
            begin, end, first = ends[row], ends[row + 1], bounds[row]
            # Only the words whose second choice loses least can take part in the next best segmentations.
            own = loss[begin:end]
            near = begin + (np.sort(np.argpartition(own, best - 2)[:best - 1]) if best < len(own) else np.arange(len(own)))
            choices = {i: [(score[i] - s, x) for s, x in search[distinct[number[i]]] if x != tuple(ids[place[i]:place[i + 1]].tolist())][:best - 1]
                       for i in near[np.isfinite(loss[near])].tolist()}
            others.append([{"loss": lost, "changes": [
                {"at": int(place[i] - first), "count": int(place[i + 1] - place[i]), "ids": x} for i, x in sorted(new.items())]}
                for lost, new in combine(choices, best)])
            exact.append(vocabulary.decode(ids[first:bounds[row + 1]].tolist()) == (text or ""))
        total = np.append(0.0, np.cumsum(score))[ends]
        return [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32())), pa.array(np.diff(total)),
                pa.array(others, others_type), pa.array(np.diff(bounds), pa.int32()), pa.array(exact)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(sent.value)
        search = Memo(lambda word: vocabulary.segment(word, best), most=100_000)
        for batch in batches:
            start, sizes = 0, np.cumsum([len(t) if t else 0 for t in batch["text"].to_pylist()])
            while start < len(batch):
                stop = max(start + 1, int(np.searchsorted(sizes, (sizes[start - 1] if start else 0) + CHUNK)))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][start:stop].cast(pa.int64()), *encode(vocabulary, search, batch["text"][start:stop].to_pylist())],
                    ["doc_id", "ids", "score", "others", "n_pieces", "exact"])
                start = stop

    change = pa.struct([("at", pa.int32()), ("count", pa.int32()), ("ids", pa.list_(pa.int32()))])
    others_type = pa.list_(pa.struct([("loss", pa.float64()), ("changes", pa.list_(change))]))
    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, ids array<int>, score double, "
             "others array<struct<loss:double,changes:array<struct<at:int,count:int,ids:array<int>>>>>, n_pieces int, exact boolean")


def decode_pieces(encoded: DataFrame, model: bytes) -> DataFrame:
    """``encoded`` with ``text``, decoded from ``ids``; null ids give null."""
    sent = encoded.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        vocabulary = _vocabulary(sent.value)
        for ids in batches:
            yield ids.map(lambda x: None if x is None else vocabulary.decode(list(x)))
    return encoded.withColumn("text", decode("ids"))


def read_model(path: str | None = None) -> bytes:
    """The model file's bytes, read on the driver; by default the piece model in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document as pieces, with the next best segmentations."""
    return encode_pieces(read(spark, root, "documents"), read_model())
