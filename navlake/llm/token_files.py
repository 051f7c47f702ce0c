"""Token ids as Arrow files of equal-length sequences with masks, for training jobs that read them at random.

Documents are sorted by doc_id, encoded, and laid end to end, each followed by
an end id.  This stream is cut into sequences of equal length.  Every range of
documents fills one file in Arrow's IPC file format: batches of a fixed number
of sequences, each with the fixed-size lists ``ids`` and ``mask`` (true for a token,
false for the padding at the end of a file).  So sequence ``i`` is row ``i % rows``
of batch ``i // rows``, and a memory-mapped reader gets it without copying.  An
index table tells where each document lies.
"""

from __future__ import annotations

import json
import os
import re
import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from navlake.llm.words import Memo
from navlake.session import scratch_dir
from navlake.sources.publish import qualified_root
from navlake.tables import read

SEQUENCE = 2048
# Sequences in each batch of a file.
ROWS = 256
# Characters in a file: as many as keep every core busy, within these bounds.
LEAST_CHARS, MOST_CHARS = 4_000_000, 1_000_000_000
# A space after anything but white space always starts a new word for a byte-level tokenizer.
_CUT = re.compile(r"(?<=\S) ")
_TWO_SPACES = tuple(c + " " for c in map(chr, range(0x3001)) if c.isspace())
# How the tokenizers of this kind split texts before they merge bytes, and the characters they write for bytes.
_SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_PRINTED = {*range(33, 127), *range(161, 173), *range(174, 256)}
_LETTERS = dict(zip(sorted(set(range(256)) - _PRINTED), range(256, 512)))


class WordIds(dict):
    """The ids, as bytes, of each word with a space before it; forgets all when it holds ``most`` words.

    Most words of a text are known already.  A new one is split as the
    tokenizer does, and only the parts that are new too go to its model.
    """

    def __init__(self, path: str, most: int = 500_000, longest: int = 40):
        super().__init__()
        from tokenizers import Tokenizer
        tokenizer = Tokenizer.from_file(path)
        stated = json.loads(tokenizer.to_str())
        kind = stated["pre_tokenizer"] or {}
        if stated["normalizer"] or kind.get("type") != "ByteLevel" or kind["add_prefix_space"] or not kind.get("use_regex", True):
            raise ValueError("this tokenizer doesn't split texts as byte-level ones do")
        self.model, self.most, self.longest = tokenizer.model, most, longest
        self.type = np.dtype(np.uint16 if tokenizer.get_vocab_size() <= 1 << 16 else np.uint32)
        self.parts = Memo(self._merge, most)

    def _merge(self, part: str) -> bytes:
        if part.isascii() and part.isprintable():
            letters = part.replace(" ", chr(_LETTERS[32]))
        else:
            letters = part.encode("utf-8", "surrogatepass").decode("latin-1").translate(_LETTERS)
        return array(self.type.char, [t.id for t in self.model.tokenize(letters)]).tobytes()

    def __missing__(self, word: str) -> bytes:
        parts = (" " + word,) if word.isalpha() else _SPLIT.findall(" " + word)
        if len(word) > self.longest:
            return b"".join(map(self._merge, parts))
        if len(self) >= self.most:
            self.clear()
        ids = self[word] = b"".join(map(self.parts.__getitem__, parts))
        return ids

    def ids(self, text: str | None) -> np.ndarray:
        """The ids of a whole text, the same as encoding it in one go; names of special tokens are ordinary text."""
        text = text or ""
        first, *others = _CUT.split(text) if any(map(text.__contains__, _TWO_SPACES)) else text.split(" ")
        return np.frombuffer(b"".join([*map(self._merge, _SPLIT.findall(first)), *map(self.__getitem__, others)]), self.type)


@lru_cache(maxsize=2)
def _words(path: str) -> WordIds:
    """One for all tasks of a Python worker."""
    return WordIds(path)


def _store(root: str) -> tuple[pafs.FileSystem, str]:
    scheme, _, path = root.partition(":")
    return (pafs.LocalFileSystem(), "/" + path.lstrip("/")) if scheme == "file" else pafs.FileSystem.from_uri(root)


class SequenceWriter:
    """Lays ids end to end and writes them as batches of equal-length sequences; holds one batch at most."""

    def __init__(self, sink, type_: np.dtype, length: int, rows: int):
        self.length, self.size, self.held, self.parts, self.written = length, length * rows, 0, [], 0
        self.schema = pa.schema([("ids", pa.list_(pa.from_numpy_dtype(type_), length)), ("mask", pa.list_(pa.bool_(), length))])
        self.file = pa.ipc.new_file(sink, self.schema)

    def add(self, ids: np.ndarray) -> int:
        """Append ids; gives the place of the first one in the file."""
        first = self.written
        self.written += len(ids)
        while self.held + len(ids) >= self.size:
            cut = self.size - self.held
            self._write([*self.parts, ids[:cut]])
            self.parts, self.held, ids = [], 0, ids[cut:]
        self.parts.append(ids)
        self.held += len(ids)
        return first

    def _write(self, parts: list[np.ndarray]) -> None:
        ids = np.concatenate(parts)
        padding = -len(ids) % self.length
        values = (np.pad(ids, (0, padding)), np.repeat([True, False], (len(ids), padding)))
        self.file.write_batch(pa.record_batch(
            [pa.FixedSizeListArray.from_arrays(pa.array(v), self.length) for v in values], schema=self.schema))

    def close(self) -> None:
        if self.held:
            self._write(self.parts)
        self.file.close()


class SequenceFile:
    """Random access to a file's sequences; with a memory-mapped ``source`` nothing is copied."""

    def __init__(self, source):
        self.file = pa.ipc.open_file(source)
        self.length = self.file.schema.field("ids").type.list_size
        self.rows = self.file.get_batch(0).num_rows if self.file.num_record_batches else 1
        self.at, self.batch = -1, None

    def _column(self, batch: int, name: str) -> pa.Array:
        if batch != self.at:
            self.at, self.batch = batch, self.file.get_batch(batch)
        return self.batch.column(name).flatten()

    def sequence(self, number: int) -> tuple[pa.Array, pa.Array]:
        """Ids and mask of one sequence."""
        batch, row = divmod(number, self.rows)
        return tuple(self._column(batch, name).slice(row * self.length, self.length) for name in ("ids", "mask"))

    def tokens(self, first: int, count: int) -> np.ndarray:
        """``count`` ids of the stream from ``first`` on, over as many sequences as they fill."""
        size, end, parts = self.rows * self.length, first + count, []
        for batch in range(first // size, -(-end // size)):
            parts.append(self._column(batch, "ids").to_numpy()[max(0, first - batch * size):end - batch * size])
        return parts[0] if len(parts) == 1 else np.concatenate(parts or [np.empty(0, np.uint16)])


def write_token_files(documents: DataFrame, folder: str, tokenizer: str, end_id: int, length: int = SEQUENCE, rows: int = ROWS) -> DataFrame:
    """Write the documents' token ids below ``folder``, a new one; returns the index, which lies in ``folder/index``.

    The index has a row for each document: ``doc_id``, ``part`` (the number in
    the name of its file), ``first`` (its first id's place in that file) and
    ``n_tokens`` with the end id.  Files follow each other by doc_id; missing
    ids come first, and rows with the same id follow a hash of their text.
    Null and empty texts have the end id alone.  Other columns are ignored,
    and an empty table gives an empty index.

    ``tokenizer`` is the path of a byte-level tokenizer's JSON file on every
    executor.  A task writes its file under a temporary name and then moves it
    into place, so a repeated task replaces it by the same one.
    """
    spark = documents.sparkSession
    root = qualified_root(spark, folder)
    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("mark"))
    chars = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    files = max(chars // MOST_CHARS, min(4 * spark.sparkContext.defaultParallelism, chars // LEAST_CHARS)) + 1
    ordered = texts.repartitionByRange(files, "doc_id", "mark").sortWithinPartitions("doc_id", "mark")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, writer, words = TaskContext.get().partitionId(), None, _words(tokenizer)
        store, base = _store(root)
        hidden = f"{base}/.{part:06d}.{uuid.uuid4().hex}.tmp"
        end = np.array([end_id], words.type)
        for batch in batches:
            if writer is None:
                store.create_dir(base, recursive=True)
                sink = store.open_output_stream(hidden)
                writer = SequenceWriter(sink, words.type, length, rows)
            first, count = [], []
            for text in batch["text"]:
                ids = np.append(words.ids(text.as_py()), end)
                first.append(writer.add(ids))
                count.append(len(ids))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.int64()), pa.array([part] * len(first), pa.int32()), pa.array(first, pa.int64()), pa.array(count, pa.int64())],
                ["doc_id", "part", "first", "n_tokens"])
        if writer is not None:
            writer.close()
            sink.close()
            store.move(hidden, f"{base}/{part:06d}.arrow")

    index = ordered.mapInArrow(write, "doc_id long, part int, first long, n_tokens long")
    index.write.parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Each document as its files hold it: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it, and ``ids_crc32`` is
    the checksum of its ids as little-endian 32-bit integers.
    """
    root = qualified_root(spark, folder)
    index = spark.read.parquet(f"{folder}/index")
    # One row for each file of up to a billion characters: little enough for one task to add up and for all to hold.
    sizes = index.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = sizes.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"))
    placed = index.join(F.broadcast(before), "part").select("doc_id", "part", "first", "n_tokens", (F.col("before") + F.col("first")).alias("start"))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (store, base), open_part, file = _store(root), None, None
        for batch in batches:
            sums = []
            for part, first, count in zip(*(batch[c].to_pylist() for c in ("part", "first", "n_tokens")), strict=True):
                if part != open_part:
                    path = f"{base}/{part:06d}.arrow"
                    local = isinstance(store, pafs.LocalFileSystem)
                    open_part, file = part, SequenceFile(pa.memory_map(path) if local else store.open_input_file(path))
                sums.append(zlib.crc32(file.tokens(first, count).astype("<u4")))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["start"], batch["n_tokens"], pa.array(sums, pa.int64())],
                                             ["doc_id", "start", "n_tokens", "ids_crc32"])

    return placed.mapInArrow(check, "doc_id long, start long, n_tokens long, ids_crc32 long")


def documents_in_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Writes all documents as token files and reads every one back from them."""
    folder = scratch_dir(spark, "tokens")
    write_token_files(read(spark, root, "documents"), folder, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=2)
    return read_token_files(spark, folder)
