"""Restoring disguised words, against trying all ways to read them, and toxicity learned from labels.

All texts are made up for the test; the words called toxic are invented.
"""

from __future__ import annotations

import random
from itertools import product

import numpy as np
import pytest

from starforge.llm.toxicity import CONTEXT, SYMBOL_BITS, Restorer, _RUNS, character_model, score_toxicity

TOXIC = ["grobnik", "fleuchter", "snarpold"]


def sentences(seed: int, count: int) -> list[str]:
    """Texts of invented words; every fourth one has a toxic word, sometimes in disguise."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("bdfklmnprst") + rng.choice("aeiou") for _ in range(rng.randint(1, 4))) for _ in range(300)]
    texts = []
    for i in range(count):
        text = rng.choices(words, k=rng.randint(5, 40))
        if i % 4 == 0:
            text[rng.randrange(len(text))] = rng.choice(TOXIC)
        texts.append(" ".join(text))
    return texts


@pytest.fixture(scope="module")
def texts():
    return sentences(1, 1200)


@pytest.fixture(scope="module")
def model(spark, texts):
    return character_model(spark.createDataFrame([(t,) for t in texts], "body string"))


def test_model_gives_chances(model):
    assert np.allclose(np.exp(model.astype(float)).reshape(-1, 1 << SYMBOL_BITS).sum(axis=1), 1, atol=1e-3)


def test_reading_is_the_likeliest_of_all(model):
    restorer = Restorer(model)
    for text in ("gr0bn1k", "s.n.a rp", "l00k", "bb1!", "3a a4"):
        units = [(m[1], m.end() - m.start()) for m in _RUNS.finditer(text)]
        best = None
        for way in product(*(restorer._ways(*unit) for unit in units)):
            score, context = 0.0, 0
            for _, symbols, cost in [*way, ("", (0,), 0.0)]:
                score -= cost
                for symbol in symbols:
                    if symbol or context:
                        score += model[context << SYMBOL_BITS | symbol]
                    context = (context << SYMBOL_BITS | symbol) % (1 << SYMBOL_BITS * CONTEXT) if symbol else 0
            if best is None or score > best[0]:
                best = score, "".join(out for out, _, _ in way).split()
        assert restorer.read(text) == best[1]


def test_disguised_words_are_restored(model):
    restorer = Restorer(model)
    for disguised in ("gr0bn1k", "GROBNIK!", "g r o b n i k", "g.r.o.b.n.i.k", "grobniiiiik", "gr0bn!k,"):
        assert restorer.read(disguised.lower()) == ["grobnik"]
    assert restorer.words("1984") == ["1984"]
    assert restorer.words("...") == restorer.words("") == []


def test_held_out_texts_are_told_apart(spark, texts):
    disguised = ["fl3ucht3r", "s n a r p o l d", "SNARPOOOOLD", "g-r-o-b-n-i-k", "5narp0ld"]
    fresh = sentences(2, 100)
    rows = [*enumerate(texts), *((2000 + i, t) for i, t in enumerate(fresh)), *((3000 + i, f"{fresh[1]} {w} {fresh[2]}") for i, w in enumerate(disguised)),
            (4000, None), (4001, ""), (4002, "a " * 100_000), (None, texts[0])]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, score int").repartition(4)
    labels = spark.createDataFrame([*((i, i % 4 == 0) for i in range(1200)), (None, True), (5, None), (9999, True)], "doc_id long, toxic boolean")
    found = {r["doc_id"]: r["score"] for r in score_toxicity(docs, labels).collect()}
    assert len(found) == len(rows)
    assert all(0 <= score <= 1 for score in found.values())
    assert all(found[2000 + i] >= 0.7 for i in range(0, 100, 4))
    assert all(found[3000 + i] >= 0.7 for i in range(len(disguised)))
    assert all(found[i] < 0.7 for i in [*(2000 + i for i in range(100) if i % 4), 4000, 4001, 4002])


def test_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic boolean")
    assert {tuple(r) for r in score_toxicity(docs, labels).collect()} == {(1, 0.0), (2, 0.0)}
    assert score_toxicity(docs.limit(0), labels).collect() == []
