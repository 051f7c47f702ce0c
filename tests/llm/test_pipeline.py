"""What each stage of the corpus pipeline keeps; all texts, insults and credentials are made up for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline
from navlake.llm.pieces import decode_pieces, read_model

# Columns named like those that the stages work with.
SHAPE = "doc_id long, text string, lang string, row int, score string, place string, node string"


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", 1, "own", "own", "own") for i, t in texts], SHAPE)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Labels for documents 0 to 399, every fifth of them toxic, and one benchmark item."""
    root = tmp_path_factory.mktemp("tables")
    spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)], "doc_id long, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, "How many of the twelve old clocks in the hall still show the right time at noon?")],
                          "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return str(root)


def kept(spark, stage, texts, folder):
    docs = documents(spark, texts)
    result = stage(spark, docs, folder)
    assert result.columns == docs.columns
    rows = result.collect()
    assert all(tuple(r)[2:] == ("en", 1, "own", "own", "own") for r in rows)
    return sorted(((r["doc_id"], r["text"]) for r in rows), key=str)


def test_toxic_documents_go(spark, folder):
    pick = random.Random(2)
    texts = [(i, " ".join([*(f"w{pick.randrange(300)}" for _ in range(40)), *(["vileword", "foulword"] if i % 5 == 0 else [])])) for i in range(400)]
    odd = [(401, None), (402, ""), (None, "a calm text")]
    assert kept(spark, pipeline.drop_toxic, texts + odd, folder) == sorted([t for t in texts if t[0] % 5] + odd, key=str)


def test_one_of_each_group_of_near_duplicates_stays(spark, folder):
    words = [f"w{i}" for i in range(100)]
    text, near = " ".join(words), " ".join([*words[:-1], "other"])
    odd = [(4, None), (5, ""), (5, "same id, other text"), (None, "no id")]
    left = kept(spark, pipeline.drop_near_duplicates, [(1, text), (2, text), (3, near), (3, near), *odd], folder)
    assert len(left) == 5 and set(odd) < set(left)


def test_benchmark_items_go(spark, folder):
    leak = "Quiz: How many of the twelve old clocks in the hall still show the right time at noon?"
    clean = [(2, "The clocks in the hall are old."), (3, None), (4, ""), (None, "no id"), (2, "The clocks in the hall are old.")]
    assert kept(spark, pipeline.drop_benchmark_leaks, [(1, leak), (None, leak), *clean], folder) == sorted(clean, key=str)


def test_secrets_are_masked_and_documents_stay(spark, folder):
    left = kept(spark, pipeline.redact, [(1, "password = hunter2hunter2 ok"), (2, "nothing here"), (3, None), (None, "")], folder)
    assert [i for i, _ in left] == [1, 2, 3, None] and "hunter2" not in str(left) and (2, "nothing here") in left


def test_texts_are_encoded_whole(spark, folder):
    texts = [(1, "An ordinary text, with 2 numbers: 10."), (2, ""), (3, None)]
    encoded = pipeline.encode(spark, documents(spark, texts), folder)
    assert {r["doc_id"]: r["text"] or "" for r in decode_pieces(encoded, read_model()).collect()} == {i: t or "" for i, t in texts}


def test_empty_tables_pass_every_stage(spark, folder):
    for _, stage in pipeline.STAGES:
        assert stage(spark, documents(spark, []), folder).count() == 0
