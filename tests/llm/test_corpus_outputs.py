"""Token files, weighted draws and the source audit against plain computations; all texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter
from glob import glob

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from navlake.llm import resampling, source_audit, token_files

DOCS = "doc_id long, text string, score string, part string, lang string, source string, n long"


@pytest.fixture(scope="module")
def rows():
    """Texts of four sources in two languages, with nulls, empty texts, odd characters and a repeated row."""
    pick = random.Random(11)
    words = ["The", "cat", "Straße", "naïve", "x1", "语言", "it's", "42", "rare", "\U0001F600", "a" * 300, "end"]
    texts = [" ".join(pick.choices(words, [90, 60, 9, 9, 9, 9, 9, 5, 1, 2, 1, 30], k=pick.choice((1, 5, 21, 60)))) for _ in range(120)]
    texts += [None, "", " \n", "two  spaces \n and\ttabs\n\n  end ", "  hard  space \u0001", "<|endoftext|> x", "?! #2", texts[0]]
    pick.shuffle(texts)
    made = [(i, t, "s", "p", pick.choice(("en", "de", None)), pick.choice(("a", "b", "c", None)), 5) for i, t in enumerate(texts)]
    return [*made, made[3], (900, None, "", "", "fr", "x", 1), (901, "only two", "", "", "fr", "y", 1)]


def test_token_files_hold_every_text(spark, rows, tmp_path, monkeypatch):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    whole = Tokenizer.from_file(path)
    whole.encode_special_tokens = True
    monkeypatch.setattr(token_files, "LEAST_CHARS", 1000)  # several files
    token_files.write_token_files(spark.createDataFrame(rows, DOCS), str(tmp_path / "out"), path, 2, length=8, rows=4)
    got = sorted(tuple(r) for r in token_files.read_token_files(spark, str(tmp_path / "out")).collect())
    want, start = [], 0
    for doc_id, text, *_ in sorted(rows, key=lambda r: r[0]):
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        want.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert got == want
    files = sorted(glob(str(tmp_path / "out" / "*.arrow")))
    assert len(files) > 1
    tokens = 0
    for name in files:
        file = token_files.SequenceFile(pa.memory_map(name))
        for i in range(sum(file.file.get_batch(b).num_rows for b in range(file.file.num_record_batches))):
            ids, mask = file.sequence(i)
            assert len(ids) == len(mask) == 8 and not any(ids.filter(pc.invert(mask)).to_pylist())
            tokens += mask.true_count
    assert tokens == start


def test_an_empty_table_gives_an_empty_index(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_token_files(spark.createDataFrame([], DOCS), str(tmp_path / "none"), path, 2)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_checksums_of_slices():
    text = bytes(random.Random(2).randrange(256) for _ in range(3000))
    start, length = np.array([0, 5, 9, 9, 700, 100]), np.array([4, 4, 0, 1, 1999, 200])
    assert resampling.checksums(text, start, length).tolist() == [zlib.crc32(text[s:s + n]) for s, n in zip(start, length)]


def test_draws_match_a_plain_computation(spark, rows, monkeypatch):
    monkeypatch.setattr(resampling, "CHUNK", 500)  # several chunks to a batch
    target = [(1, "the cat and the naïve cat"), (2, None), (3, "END 42")]

    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return len(words), [zlib.crc32(f.encode()) % 50 for f in [*words, *map(" ".join, zip(words, words[1:]))]]
    own, wanted = Counter(), Counter()
    for r in rows:
        own.update(features(r[1])[1])
    for r in target:
        wanted.update(features(r[1])[1])
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (own.total() + 50) / ((own[b] + 1) * (wanted.total() + 50)))) for b in range(50)]
    want, able = [], []
    for doc_id, text, *_ in rows:
        n, found = features(text)
        share = (int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16) + 0.5) / 4294967296
        weight = sum(gain[b] for b in found) // max(1, len(found))
        want.append([doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log(share))), None])
        if n >= 20:
            able.append(want[-1])
    for rank, row in enumerate(sorted(able, key=lambda r: (-r[3], r[0]))[:25 * len(able) // 100], 1):
        row[4] = rank
    got = resampling.draw_like_target(spark.createDataFrame(rows, DOCS), spark.createDataFrame(target, "n long, text string"), buckets=50)
    assert sorted(map(str, map(list, got.collect()))) == sorted(map(str, want)) and any(r[4] for r in want)
    none = spark.createDataFrame([], DOCS)
    assert resampling.draw_like_target(none, none).count() == 0


def test_source_audit_matches_a_plain_computation(spark, rows, monkeypatch):
    monkeypatch.setattr(source_audit, "MOST_HELD", 7)  # counts are sent on many times
    docs, counts = {}, {}
    for _, text, _, _, lang, source, _ in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        counts.setdefault((lang or "", source or ""), Counter()).update(terms)
        docs.setdefault(lang or "", Counter()).update(set(terms))
    want = []
    for (lang, source), own in counts.items():
        kept = [t for t, n in docs[lang].items() if n >= 3]

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 1) // (total + len(kept)) for t in kept}
        p, every = shares(own), {s: c for (x, s), c in counts.items() if x == lang}
        pairs = {s: sum((p[t] - q[t]) ** 2 // q[t] for t in kept) for s, q in ((s, shares(c)) for s, c in every.items() if s != source)}
        q = shares(sum(every.values(), Counter()))
        terms = {t: (p[t] - q[t]) ** 2 // q[t] for t in kept if own[t] and p[t] > q[t]}
        for part, found, most in (("pair", pairs, None), ("term", terms, 4)):
            ranked = sorted(found.items(), key=lambda x: (-x[1], x[0].encode()))[:most]
            want += [(lang, source, part, item, value, rank) for rank, (item, value) in enumerate(ranked, 1)]
    got = source_audit.audit_sources(spark.createDataFrame(rows, DOCS), top=4)
    assert sorted(map(tuple, got.collect())) == sorted(want) and {r[2] for r in want} == {"pair", "term"}
    assert source_audit.audit_sources(spark.createDataFrame([], DOCS)).count() == 0
