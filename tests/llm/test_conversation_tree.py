"""The conversation tree against a tree built turn by turn, on chat turns made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from starforge.llm import conversation_tree
from starforge.llm.conversation_tree import describe_turns, prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string, depth int"  # the last one clashes with a result


def conversations(seed: int) -> list[tuple]:
    """Made-up chats: most go on from another one's beginning, some are copies, one is long, some have odd turns."""
    rng, chats = random.Random(seed), {7: [(0, "user", "hi"), (1, "assistant", None)], 9: [(None, None, "b"), (None, None, "a"), (3, "user", "")]}
    for c in range(100, 160):
        start = list(rng.choice(list(chats.values())))[:rng.randrange(12)]
        chats[c] = [(i, r, t) for i, (_, r, t) in enumerate(start + [(0, "user", rng.choice("xyzé") * rng.randrange(9))] * rng.randrange(5))]
    chats[160] = chats[161] = chats[120]
    chats[5] = [(i, "user", str(i % 7)) for i in range(90)]
    return [(c, t, r, x, 1) for c, turns in chats.items() for t, r, x in turns]


def tree(rows: list[tuple], silent: list[int]) -> set[tuple]:
    chats = defaultdict(list, {c: [] for c in silent})
    for c, t, r, x, _ in rows:
        chats[c].append((t is not None, t or 0, r or "", x or ""))
    chats = {c: tuple(turn[2:] for turn in sorted(turns)) for c, turns in chats.items()}
    members, below = defaultdict(list), defaultdict(list)
    for c, turns in chats.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    for node in members:
        for d in range(len(node) + 1):
            below[node[:d]].append(node)
    parents = {node[:-1] for node in members if node}
    return {(min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
             sum(len(n) == len(node) + 1 for n in below[node]), sum(n not in parents for n in below[node]),
             sum((len(members[n]) - 1) * len(n[-1][1]) for n in below[node] if n),
             hashlib.sha256(",".join(str(c) for c in sorted(convs) if chats[c] == node).encode()).hexdigest())
            for node, convs in members.items()}


def test_tree_matches_one_built_turn_by_turn(spark, monkeypatch):
    monkeypatch.setattr(conversation_tree, "CHUNK", 8)  # so that the long chat is summed in several parts
    monkeypatch.setattr(conversation_tree, "IDS_BITS", 2)
    rows = conversations(3)
    silent = spark.createDataFrame([(1,), (200,), (7,), (None,)], "conv_id long")
    found = prefix_tree(describe_turns(spark.createDataFrame([*rows, (None, 1, "user", "lost", 1)], SCHEMA)), silent)
    assert {tuple(r) for r in found.collect()} == tree(rows, [1, 200])
    assert found.count() == len(tree(rows, [1, 200]))


def test_tree_without_conversations(spark):
    assert prefix_tree(describe_turns(spark.createDataFrame([], SCHEMA))).collect() == []
