"""Approximate queries stay within their stated error against exact brute-force answers."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from starforge.plans.arrivals import queries as arrivals
from starforge.plans.listening import queries as listening


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_listeners_within_five_percent(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    plays = listening.play_events(spark, d).select("song", "artist", "user_id").collect()
    users, counts = defaultdict(set), defaultdict(int)
    for r in plays:
        users[(r["song"], r["artist"])].add(r["user_id"])
        counts[(r["song"], r["artist"])] += 1
    got = {(r["song"], r["artist"]): r["listeners_approx"]
           for r in listening.approx_listeners_per_song(spark, d).collect()}
    assert set(got) == set(users)
    close = sum(abs(got[k] - len(v)) <= 0.05 * len(v) for k, v in users.items())
    assert close >= 0.99 * len(users)
    assert all(got[k] <= 1.05 * counts[k] for k in got)


def test_age_quantiles_within_rank_error(spark, data_root):
    d = f"{data_root}/sf0.01"
    ages = defaultdict(list)
    for r in arrivals.clean_arrivals(spark, d).select("arrival_port", "immigrant_age").collect():
        if r["immigrant_age"] >= 0:
            ages[r["arrival_port"]].append(r["immigrant_age"])
    for r in arrivals.approx_age_quantiles_by_port(spark, d).collect():
        values = sorted(ages[r["arrival_port"]])
        n = len(values)
        assert r["n"] == n
        for q, got in ((0.5, r["median_age"]), (0.9, r["p90_age"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9
