"""Finds benchmark questions in documents, word for word or with other numbers, names or units.

Numbers, names and units become typed placeholders; what is left of a question
is its template.  Documents and benchmark items meet by the hash of windows of
their plain words and of their templates.  A template meeting counts only if
the filled-in values correspond: a value of the item always stands for the
same value of the document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from navlake.functions.graph import saved
from navlake.llm.words import Memo, as_long, window_hashes, word_hashes
from navlake.tables import read

# Units of measure and currency that questions are often re-stated in.
UNITS = frozenset("""
    mm cm m km inch inches foot feet yard yards mile miles g kg mg gram grams kilogram kilograms ton tons ounce ounces
    pound pounds ml l litre litres liter liters gallon gallons second seconds minute minutes hour hours day days week
    weeks month months year years percent degree degrees celsius fahrenheit dollar dollars cent cents euro euros yen
    watt watts volt volts joule joules newton newtons meter meters metre metres centimeters centimetres kilometers
    kilometres usd eur gbp mph kmh
""".split())
NUMBER = re.compile(r"[+-]?[$€£]?\d[\d.,:/]*(?:%|st|nd|rd|th)?")
_EDGES = ".,;:!?\"'()[]{}<>*#&%$|`~"
# Stands for a line break after a word.
_BREAK = "\0"
_END = (".", "!", "?", ":", _BREAK)
# What a word can be: itself, a number or unit, or a name if it is capitalised.
_WORD, _VALUE, _CAPITAL = range(3)
# About so many benchmark windows are sent to all tasks at a time (32 MB); more take further passes over the documents.
MOST_SENT = 4_000_000
# Rows whose words are held at a time.
ROWS = 2_000


def _plain(word: str) -> tuple[str, str, int]:
    """The word in lower case, its template form, and what it can be."""
    word = word.rstrip(_BREAK)
    bare = word.strip(_EDGES) or word
    low = bare.lower()
    if NUMBER.fullmatch(bare):
        return low, "\0number", _VALUE
    if low in UNITS:
        return low, "\0unit", _VALUE
    return (low, "\0name", _CAPITAL) if bare[:1].isupper() and bare[1:].islower() else (low, low, _WORD)


def _known(word: str) -> tuple[int, int, int, bool]:
    low, form, kind = _plain(word)
    own, filled = word_hashes([low.encode("utf-8", "replace"), form.encode("utf-8", "replace")])
    return int(own), int(filled), kind, word.endswith(_END)


class Words:
    """The words of many texts in a row, and their three readings.

    ``readings`` holds (hashes, slots): the plain words; the template in which
    every capitalised word is a name; and the one in which a capitalised word
    at the start of a sentence or line is no name, as the start may be all that
    capitalises it.  ``sure`` marks the slots that both templates have.
    """

    def __init__(self, texts: pa.Array, memo: Memo):
        lines = pc.replace_substring_regex(pc.utf8_trim_whitespace(pc.fill_null(texts, "")), r"\s*[\n\r\v\f]\s*", _BREAK + " ")
        split = pc.utf8_split_whitespace(lines)
        self.ends = np.asarray(split.offsets)[1:] - split.offsets[0].as_py()
        coded = split.flatten().dictionary_encode()
        self.codes, self.words = np.asarray(coded.indices), coded.dictionary.to_pylist()
        known = [memo[w] for w in self.words]
        own, filled, kind, ending = (np.array(x, t)[self.codes] for x, t in zip(
            zip(*known, strict=True), (np.uint64, np.uint64, np.int8, bool), strict=True))
        starts = np.append(True, ending[:-1])
        starts[self.ends[:-1]] = True
        self.sure = (kind == _VALUE) | ((kind == _CAPITAL) & ~starts)
        slots = kind != _WORD
        self.readings = [(own, np.zeros(len(own), bool)), (np.where(slots, filled, own), slots), (np.where(self.sure, filled, own), self.sure)]

    def values(self, slots: np.ndarray, start: int, length: int) -> list[str]:
        return [_plain(self.words[self.codes[start + i]])[0] for i in np.flatnonzero(slots[start:start + length])]


def _count(marks: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """How many are marked in each window."""
    total = np.append(0, np.cumsum(marks))
    return total[starts + length] - total[starts]


class Wanted:
    """Picks the places of wanted hashes: by their first bits, then exactly."""

    def __init__(self, hashes: np.ndarray):
        self.hashes, bits = hashes, min(24, 6 + len(hashes).bit_length())
        self.shift = np.uint64(64 - bits)
        self.first = np.zeros(1 << bits, bool)
        self.first[hashes >> self.shift] = True

    def places(self, windows: np.ndarray) -> np.ndarray:
        likely = np.flatnonzero(self.first[windows >> self.shift])
        at = np.minimum(np.searchsorted(self.hashes, windows[likely]), len(self.hashes) - 1)
        return likely[self.hashes[at] == windows[likely]] if len(self.hashes) else likely


def word_windows(rows: DataFrame, key: str, lengths: list[int], least: int, least_fixed: float = 0.0, whole: bool = False,
                 wanted: np.ndarray | None = None) -> DataFrame:
    """``(hash, <key>, start, length, slots)`` for the windows of all readings of ``rows (<key>, text)``.

    Windows have each of the ``lengths`` or, with ``whole``, the greatest
    length that the text has words for.  Templates under ``least`` words, and
    those with less than a share ``least_fixed`` of fixed words, say too little
    and are left out; plain words always count.  ``wanted`` holds the sorted
    hashes to return; None returns all.
    """
    sent = rows.sparkSession.sparkContext.broadcast(wanted)
    shape = pa.schema([("hash", pa.int64()), (key, pa.int64()), ("start", pa.int64()), ("length", pa.int32()), ("slots", pa.list_(pa.string()))])

    def found(words: Words, look: Wanted | None) -> Iterator[tuple[int, int, int, int, list[str]]]:
        sizes = np.diff(words.ends, prepend=0)
        for length in lengths:
            for reading, (hashes, slots) in enumerate(words.readings if length >= least else words.readings[:1]):
                windows = window_hashes(hashes, length)
                starts = look.places(windows) if look else np.arange(len(windows))
                owners = np.searchsorted(words.ends, starts, "right")
                good = starts + length <= words.ends[owners]
                if whole:
                    good &= (sizes[owners] == length) | (length == lengths[-1])
                if reading:
                    sure = _count(words.sure, starts, length)
                    good &= (sure <= (1 - least_fixed) * length) & (_count(slots, starts, length) > 0)
                    # Without other slots, or without a capital in doubt, an earlier reading has the same window.
                    if reading == 2:
                        good &= _count(words.readings[1][1], starts, length) > sure
                for start, owner in zip(starts[good].tolist(), owners[good].tolist(), strict=True):
                    yield (int(as_long(windows[start:start + 1])[0]), owner, start - int(words.ends[owner] - sizes[owner]), length,
                           words.values(slots, start, length))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo, look = Memo(_known), None if sent.value is None else Wanted(sent.value)
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                part = batch.slice(at, ROWS)
                owners = part.column(0).to_pylist()
                out = [(h, owners[owner], *rest) for h, owner, *rest in found(Words(part.column(1), memo), look)]
                yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], f.type) for i, f in enumerate(shape)], schema=shape)
    return (rows.where(F.col("text").rlike(r"(?U)\S")).select(F.col(key).cast("long"), "text")
            .mapInArrow(run, f"hash long, {key} long, start long, length int, slots array<string>"))


def _good_windows(windows: Column) -> Column:
    """Those that agree word for word, or whose item values each stand for one value in all of the passage."""
    pairs = F.array_distinct(F.flatten(windows["pairs"]))
    split = F.filter(pairs, lambda p: F.exists(pairs, lambda q: (q["item"] == p["item"]) & (q["document"] != p["document"])))["item"]
    return F.filter(windows, lambda w: w["same"] | ~F.arrays_overlap(w["pairs"]["item"], split))


def _agreements(windows: Column) -> Column:
    """``(start, end, same)`` of each run of words that the sorted windows cover."""
    none = F.array().cast("array<struct<start:bigint,end:bigint,same:boolean>>")

    def add(runs: Column, w: Column) -> Column:
        last = F.try_element_at(runs, F.lit(-1))
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], w["end"]).alias("end"), (last["same"] & w["same"]).alias("same"))
        return F.when(last["end"] >= w["start"], F.array_append(F.slice(runs, 1, F.size(runs) - 1), joined)).otherwise(
            F.array_append(runs, F.struct(w["start"].alias("start"), w["end"].alias("end"), w["same"].alias("same"))))
    return F.aggregate(windows, none, add)


def find_benchmark_items(documents: DataFrame, benchmark: DataFrame, size: int = 10, least: int = 6,
                         least_fixed: float = 0.5) -> DataFrame:
    """``doc_id, item_id, n_words, same_values``: which documents hold which items of ``benchmark (item_id, text)``.

    A document holds an item if ``size`` consecutive words agree, or all words
    of a shorter item; ``n_words`` is the length of the longest agreement.
    Case and punctuation don't count.  ``same_values`` is false where numbers,
    names or units were replaced.  Items under ``least`` words are only found
    word for word, wherever these words stand.  Null texts and rows without an
    id match nothing; repeated rows give one result; empty tables give none.
    """
    items = saved(word_windows(benchmark.where("item_id is not null"), "item_id", list(range(1, size + 1)), least, least_fixed, whole=True).distinct())
    present = {r["length"]: r["count"] for r in items.groupBy("length").count().collect()}  # at most one row per length
    passes = max(1, -(-sum(present.values()) // MOST_SENT))

    def matches(turn: int) -> DataFrame:
        """The documents' windows whose hash is a benchmark window's and belongs to this pass."""
        hashes = items.where(F.pmod("hash", F.lit(passes)) == turn).select("hash").distinct().toPandas()["hash"].to_numpy(np.int64)
        return word_windows(documents.where("doc_id is not null"), "doc_id", sorted(present), least, wanted=np.sort(hashes.view(np.uint64)))
    found = reduce(DataFrame.union, map(matches, range(passes)))
    items = items.select("hash", "length", "item_id", F.col("start").alias("item_start"), F.col("slots").alias("item_slots"))
    pairs = F.zip_with("item_slots", "slots", lambda a, b: F.struct(a.alias("item"), b.alias("document")))
    met = found.join(items, ["hash", "length"]).withColumn("pairs", pairs).select(
        "doc_id", "item_id", (F.col("start") - F.col("item_start")).alias("shift"),
        F.struct("start", (F.col("start") + F.col("length")).alias("end"),
                 F.forall("pairs", lambda p: p["item"] == p["document"]).alias("same"), "pairs").alias("window"))
    # Windows on one diagonal belong to the same passage; its slots are judged together.
    passages = met.groupBy("doc_id", "item_id", "shift").agg(F.sort_array(F.collect_set("window")).alias("windows"))
    return (passages.select("doc_id", "item_id", _good_windows(F.col("windows")).alias("windows"))
            .select("doc_id", "item_id", F.explode(_agreements(F.col("windows"))).alias("run")).groupBy("doc_id", "item_id")
            .agg(F.max(F.col("run.end") - F.col("run.start")).cast("long").alias("n_words"), F.max("run.same").alias("same_values")))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it holds."""
    return find_benchmark_items(read(spark, root, "documents"), read(spark, root, "benchmark"))
