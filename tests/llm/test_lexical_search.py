"""Ranked search against scoring every document for every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from starforge.llm import lexical_search
from starforge.llm.lexical_search import ranked_search

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> Counter:
    return Counter(TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def ranking(docs: list[tuple], queries: dict[int, list[str]], places: int) -> set[tuple]:
    counted = [(i, terms(text)) for i, text, _ in docs]
    n, total = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    holders, rows = Counter(t for _, c in counted for t in c), set()
    for item, texts in queries.items():
        scores = []
        for i, count in counted:
            spread = 75 + 25 * count.total() * n // total
            score = sum(times * math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1))) * (10**9 * count[t] // (1000 * count[t] + 12 * spread))
                        for text in texts for t, times in terms(text).items() if t in count)
            if score and i is not None:
                scores.append((-score, i))
        rows |= {(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:places], 1)}
    return rows


def test_ranking_matches_scoring_everything(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK", 4)  # several passes
    monkeypatch.setattr(lexical_search, "BUCKET_CELLS", 2000)  # and several buckets
    rng = random.Random(2)
    words = [f"w{int(rng.expovariate(0.02))}" for _ in range(3000)] + ["ÉÀ", "the", "The", "x_y", "a\xa0b", "word.next", "日本語"] * 60
    docs = [(i, " ".join(rng.choices(words, k=rng.choice([1, 5, 40, 300]))), 0) for i in range(600)]
    docs += [(1000 + i, docs[3][1], 0) for i in range(60)]  # many equal scores
    docs += [(700, None, 0), (701, "", 0), (702, "?!", 0), (None, docs[5][1], 0), (703, "the " * 50_000, 0)]
    queries = {i: [" ".join(rng.choices(words, k=rng.choice([1, 4, 30])))] for i in range(9)}
    queries |= {20: [docs[3][1]], 21: ["nowhere"], 22: ["the the", "w1"]}
    table = [(i, text) for i, texts in queries.items() for text in texts] + [(23, None), (22, "w1")]
    found = ranked_search(spark.createDataFrame(docs, "doc_id long, text string, score int").repartition(3),
                          spark.createDataFrame(table, "item_id int, text string"), places=7)
    assert {tuple(r) for r in found.collect()} == ranking(docs, queries, 7)


def test_empty_tables_have_no_ranking(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search(docs.limit(0), items).collect() == []
    assert ranked_search(docs, items.limit(0)).collect() == []
