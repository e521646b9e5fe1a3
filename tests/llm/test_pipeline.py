"""The corpus pipeline on a small corpus with odd rows; all texts are made up for the test."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def text(seed: int, size: int = 120) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("bdfklmnprst") + rng.choice("aeiou") for _ in range(rng.randint(1, 4))) for _ in range(size))


def rows(docs: list[tuple]) -> list[tuple]:
    return [(i, t, "en", "web", len(t or "")) for i, t in docs]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A data folder whose documents can be replaced by a stage's own."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    good = [(i, text(i)) for i in range(300)]
    junk = [(1000 + i, "### $$ 00 | ## 11 %% " * 12 + text(i, 3)) for i in range(120)]
    spark.createDataFrame(rows(good + junk), SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, 0) for i in range(200)] + [(1000 + i, 0, 0) for i in range(80)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, text(900, 40))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def kept(spark, stage, folder, docs: list[tuple]) -> list[tuple]:
    result = stage(spark, spark.createDataFrame(rows(docs), SCHEMA).repartition(3), folder)
    assert result.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    return sorted(((r["doc_id"], r["text"]) for r in result.collect()), key=str)


def test_exact_copies_go_row_by_row(spark, corpus):
    a, b = text(1), text(2)
    docs = [(5, a), (3, a), (5, b), (7, b + " x"), (8, "c"), (8, "c"), (None, "d"), (None, "d"), (9, None), (4, "")]
    expected = [(3, a), (5, b), (7, b + " x"), (8, "c"), (None, "d"), (4, "")]
    assert kept(spark, corpus_pipeline.drop_exact_copies, corpus, docs) == sorted(expected, key=str)


def test_near_copies_go_row_by_row(spark, corpus):
    a, b = text(3), text(4)
    docs = [(5, a), (6, a + " more"), (6, b), (None, a + " again"), (None, text(5)), (7, None), (8, "")]
    expected = [(5, a), (6, b), (None, text(5)), (7, None), (8, "")]
    assert kept(spark, corpus_pipeline.drop_near_copies, corpus, docs) == sorted(expected, key=str)


def test_benchmark_passages_go_row_by_row(spark, corpus):
    leak = f"{text(6)} {text(900, 40)} {text(7)}"
    docs = [(5, leak), (5, text(8)), (None, text(9)), (None, leak), (6, None)]
    assert kept(spark, corpus_pipeline.drop_benchmark_passages, corpus, docs) == sorted([(5, text(8)), (None, text(9)), (6, None)], key=str)


def test_bad_quality_goes_row_by_row(spark, corpus):
    documents = spark.read.parquet(f"{corpus}/documents.parquet")
    odd = spark.createDataFrame(rows([(250, "### $$ 00 | ## 11 %% " * 12), (None, text(10))]), SCHEMA)
    left = {(r["doc_id"], r["text"]) for r in corpus_pipeline.keep_good_quality(spark, documents.union(odd), corpus).collect()}
    assert {(250, text(250)), (None, text(10))} <= left
    assert not any(t.startswith("###") for _, t in left)


def test_stages_take_an_empty_table(spark, corpus):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES[:4]:
        assert stage(spark, docs, corpus).collect() == []


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_the_whole_run_packs_what_is_left(spark, corpus):
    packed = {r["doc_id"] for r in corpus_pipeline.run(spark, corpus).collect()}
    assert packed == set(range(300))
