"""Exact copies and similar texts against brute force, on texts made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import combinations

import numpy as np
import pytest

import corpus_pipeline
from starforge.llm import jaccard_join
from starforge.llm.components import connected_components
from starforge.llm.exact_dedup import exact_duplicates, golomb_decode, golomb_encode

SCHEMA = "doc_id long, text string, keep_id string, body int"  # the last two clash with names used inside


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA)


def variants(seed: int, count: int) -> list[tuple[int, str]]:
    """Long and short texts, many of them copies of another one with some words changed."""
    rng, words = random.Random(seed), [f"w{i}" for i in range(4000)]
    texts = [" ".join(rng.choices(words, k=rng.choice([1, 3, 4, 5, 9, 20, 60, 300, 1500]))) for _ in range(count // 3)]
    while len(texts) < count:
        parts = rng.choice(texts).split()
        for _ in range(rng.choice([0, 0, 1, 1, 2, 5, len(parts) // 50])):
            parts[rng.randrange(len(parts))] = rng.choice(words)
        texts.append(" ".join(parts))
    return list(enumerate(texts))


def test_golomb_codes_round_trip():
    rng = np.random.default_rng(1)
    for size, span in ((1, 1), (1, 1 << 50), (1000, 1 << 40), (1000, 1001)):
        values = np.unique(rng.integers(0, span, size))
        assert (golomb_decode(golomb_encode(values)) == values).all()


def test_exact_duplicates_match_brute_force(spark):
    rows = [(5, "a  b"), (3, "a\tb"), (4, "a b "), (9, None), (8, ""), (7, "A b"), (None, "a b"), (6, "é\n\nb"), (2, "é b"),
            *((100 + i, "copy") for i in range(50)), (1, "x" * 200_000)]
    groups: dict[str, list] = {}
    for i, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(i)
    expected = set()
    for text, ids in groups.items():
        first = min(i for i in ids if i is not None)
        expected |= {(i, first, len(ids), i == first, hashlib.sha256(text.encode()).hexdigest()) for i in ids}
    assert {tuple(r) for r in exact_duplicates(frame(spark, rows).repartition(5)).collect()} == expected
    assert exact_duplicates(frame(spark, []).limit(0)).collect() == []


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 102), (102, 101)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 0 for i in range(1, 61)} | {101: 100, 102: 100}


def components(rows, size=4, percent=85):
    sets = {}
    for i, text in rows:
        words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").split()
        sets[i] = {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    label = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and label[a] != label[b]:
            old, new = max(label[a], label[b]), min(label[a], label[b])
            label = {i: new if c == old else c for i, c in label.items()}
    return {(i, len(sets[i]), label[i]) for i in sets}


@pytest.mark.parametrize("group_sets", [2_000, 5])
def test_similar_documents_match_brute_force(spark, monkeypatch, group_sets):
    monkeypatch.setattr(jaccard_join, "GROUP_SETS", group_sets)  # 5: groups are compared in blocks
    rows = variants(group_sets, 240) + [(1000, None), (1001, ""), (1002, " \n"), (1003, "One two"), (1004, "one TWO")]
    found = jaccard_join.similar_documents(frame(spark, rows).repartition(4)).collect()
    assert {tuple(r) for r in found} == components(rows)


def test_similar_documents_by_other_shingles_and_overlap(spark):
    rows = variants(9, 240)
    found = jaccard_join.similar_documents(frame(spark, rows).repartition(4), words=5, percent=80).collect()
    assert {tuple(r) for r in found} == components(rows, 5, 80) != components(rows)


def test_the_corpus_keeps_no_copy_with_a_fifth_more_text(spark):
    words = [f"w{i}" for i in range(360)]
    rows = [(1, " ".join(words[:300])), (2, " ".join(words)), (3, "another text")]
    kept = corpus_pipeline.drop_near_copies(spark, frame(spark, rows), "").collect()
    assert {r.doc_id for r in kept} == {1, 3}


@pytest.mark.parametrize("percent", [50, 80, 85, 100])
def test_sets_of_a_group_are_linked_as_by_comparing_all(percent):
    rng = np.random.default_rng(percent)
    common, sets = rng.integers(0, 1000, 8), []
    for _ in range(150):
        base = sets[rng.integers(len(sets))] if sets and rng.random() < 0.6 else np.append(rng.integers(0, 3000, rng.integers(1, 60)), common)
        changed = rng.random(len(base)) < rng.choice([0, 0.05, 0.12, 0.3])
        sets.append(np.unique(np.where(changed, rng.integers(0, 3000, len(base)), base)))
    expected = np.arange(len(sets))
    similar = [(i, j) for i, j in combinations(range(len(sets)), 2)
               if 100 * len(np.intersect1d(sets[i], sets[j])) >= percent * len(np.union1d(sets[i], sets[j]))]
    found = np.arange(len(sets))
    for links, labels in ((similar, expected), (jaccard_join.group_links(np.arange(len(sets)), sets, np.ones(len(sets), bool), percent), found)):
        for i, j in links:
            labels[labels == labels[j]] = labels[i]
    assert similar and ((expected[:, None] == expected) == (found[:, None] == found)).all()


def test_similar_documents_of_an_empty_table(spark):
    assert jaccard_join.similar_documents(frame(spark, []).limit(0)).collect() == []


@pytest.mark.parametrize("percent", [50, 80, 85, 100])
def test_similar_sets_have_the_needed_number_of_sent_shingles_in_common(percent):
    rng = np.random.default_rng(percent)
    similar = 0
    for _ in range(400):
        one = np.unique(rng.integers(0, 1 << 40, rng.integers(1, 80), dtype=np.uint64))
        other = np.unique(np.concatenate([one[rng.random(len(one)) > rng.choice([0, 0.1, 0.3])], rng.integers(0, 1 << 40, rng.choice([0, 0, 6, 12]), dtype=np.uint64)]))
        if 100 * len(np.intersect1d(one, other)) >= percent * len(np.union1d(one, other)):
            keys, sets, needed = jaccard_join.common_shingles(np.concatenate([one, other]), np.array([0, len(one), len(one) + len(other)]), percent)
            assert len(np.intersect1d(keys[sets == 0], keys[sets == 1])) >= needed.max() > 0
            similar += 1
    assert similar > 20


def test_only_sets_that_may_have_similar_ones_send_signatures(spark):
    rng, words = random.Random(3), [f"w{i}" for i in range(4000)]
    texts = [" ".join(rng.choices(words, k=200)) for _ in range(200)]
    rows = frame(spark, enumerate(texts + [t + " more" for t in texts[:10]])).selectExpr("doc_id as row_id", "text as body")
    described, likely = jaccard_join._described(rows, 4, 85)
    assert described.count() == 210 and likely.distinct().count() == 20
    assert jaccard_join._sets(rows, likely, 4).count() < 30
