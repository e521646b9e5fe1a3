"""Properties on random made-up plays: chunked sequence logic equals a per-user scan,
and results do not depend on how the input is partitioned."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starforge.plans.listening import analyses
from tests.compare import assert_same, rows_of, spark_rows

BASE = dt.datetime(2018, 11, 30, 22, 0)

# made-up plays: few users (one dominant), minute offsets that cross hour and day boundaries
play = st.tuples(st.sampled_from(["17", "17", "17", "2", "3"]),
                 st.integers(min_value=0, max_value=600),
                 st.sampled_from(["free", "paid"]),
                 st.integers(min_value=1, max_value=3))
plays_strategy = st.lists(play, min_size=1, max_size=60)


def _frame(spark, plays, partitions):
    rows = [(u, BASE + dt.timedelta(minutes=m), "f", i, lvl, s)
            for i, (u, m, lvl, s) in enumerate(plays)]
    df = spark.createDataFrame(rows, "user_id string, start_time timestamp_ntz, source_file string, "
                                     "line_no int, level string, session_id long")
    return df.repartition(partitions)


def _ordered(plays):
    per_user = defaultdict(list)
    for i, (u, m, lvl, s) in enumerate(plays):
        per_user[u].append((BASE + dt.timedelta(minutes=m), i, lvl, s))
    return {u: sorted(v) for u, v in per_user.items()}


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(plays=plays_strategy, partitions=st.integers(min_value=1, max_value=6),
       chunk_plays=st.integers(min_value=1, max_value=20))
def test_level_changes_match_a_scan(spark, plays, partitions, chunk_plays):
    expected = []
    for u, seq in _ordered(plays).items():
        levels = [lvl for _, _, lvl, _ in seq]
        pairs = list(zip(levels, levels[1:]))
        expected.append({"user_id": u, "first_level": levels[0], "last_level": levels[-1],
                         "upgrades": pairs.count(("free", "paid")),
                         "downgrades": pairs.count(("paid", "free"))})
    columns, got = spark_rows(analyses.user_level_changes(_frame(spark, plays, partitions), chunk_plays))
    assert_same(got, rows_of(expected, columns), "user_level_changes")


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(plays=plays_strategy, partitions=st.integers(min_value=1, max_value=6),
       chunk_plays=st.integers(min_value=1, max_value=20))
def test_session_gaps_match_a_scan(spark, plays, partitions, chunk_plays):
    expected = []
    for u, seq in _ordered(plays).items():
        sessions, prev = [], None
        for t, _, _, s in seq:
            if prev is None or t - prev > dt.timedelta(minutes=30):
                sessions.append([])
            sessions[-1].append((t, s))
            prev = t
        for n, sess in enumerate(sessions, start=1):
            expected.append({"user_id": u, "session_no": n, "first_play": sess[0][0],
                             "last_play": sess[-1][0], "plays": len(sess),
                             "logged_sessions": len({s for _, s in sess})})
    columns, got = spark_rows(analyses.session_gap_audit(_frame(spark, plays, partitions),
                                                          chunk_plays=chunk_plays))
    assert_same(got, rows_of(expected, columns), "session_gap_audit")


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(plays=plays_strategy, chunk_plays=st.integers(min_value=1, max_value=20))
def test_user_history_matches_a_scan(spark, plays, chunk_plays):
    frame = _frame(spark, plays, 3).selectExpr("*", "string(null) first_name", "'L' last_name", "'F' gender")
    expected = []
    for u, seq in _ordered(plays).items():
        periods = []
        for t, _, level, _ in seq:
            if not periods or periods[-1]["level"] != level:
                if periods:
                    periods[-1]["valid_to"] = t
                periods.append({"user_id": u, "period_no": len(periods) + 1, "first_name": None, "last_name": "L",
                                "gender": "F", "level": level, "valid_from": t, "valid_to": None, "plays": 0})
            periods[-1]["plays"] += 1
        expected += periods
    columns, got = spark_rows(analyses.user_history(frame, chunk_plays))
    assert_same(got, rows_of(expected, columns), "user_history")


def test_one_busy_hour_is_cut_into_chunks(spark):
    plays = [("17", 5, "free", 1)] * 50
    sizes = [r["count"] for r in analyses.in_chunks(_frame(spark, plays, 2), 10).groupBy("_chunk").count().collect()]
    assert len(sizes) >= 5 and max(sizes) <= 10


keys_strategy = st.lists(st.tuples(st.one_of(st.none(), st.integers(min_value=-50, max_value=50)),
                                   st.sampled_from(["a", "b", "c"])), min_size=1, max_size=120)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=keys_strategy, per_range=st.integers(min_value=1, max_value=40),
       partitions=st.integers(min_value=1, max_value=5))
def test_dense_row_id_equals_a_sort(spark, rows, per_range, partitions):
    from starforge.operators.keys import dense_row_id

    data = [(k, f, i) for i, (k, f) in enumerate(rows)]
    df = spark.createDataFrame(data, "k long, f string, u int").repartition(partitions)
    got = {r["u"]: r["rid"] for r in dense_row_id(df, ["k", "f", "u"], "rid",
                                                   partitions=per_range).collect()}
    ordered = sorted(data, key=lambda r: (r[0] is not None, r[0] if r[0] is not None else 0, r[1], r[2]))
    assert got == {u: n for n, (_, _, u) in enumerate(ordered, start=1)}
