"""Surrogate keys, ordinals, merge laws and versioned publishing."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from starforge.operators.keys import dense_row_id, identity_key, ordinal_within
from starforge.operators.merge import VersionedTable, insert_ignore, last_write_upsert
from starforge.plans.listening import queries as listening
from starforge.plans.listening import star
from starforge.session import run_folder
from tests.compare import assert_same, spark_rows


def test_dense_row_id_orders_by_dates(spark):
    df = spark.range(2000).selectExpr("date_add(date'2020-01-01', cast(id * 7919 % 2000 as int)) as day", "id")
    rows = dense_row_id(df.repartition(7), ["day", "id"], "n", partitions=25).orderBy("day").collect()
    assert [r["n"] for r in rows] == list(range(1, 2001))


def test_dense_row_id_is_gapless_across_many_ranges(spark):
    rng = random.Random(7)
    rows = [(rng.randint(0, 50), f"f{rng.randint(0, 3)}", i) for i in range(3000)]
    rows += [(None, "f0", 10_000), (None, "f1", 10_001)]
    df = spark.createDataFrame(rows, "k long, f string, u int").repartition(5)
    numbered = dense_row_id(df, ["k", "f", "u"], "rid", partitions=40).collect()
    got = sorted((r["rid"], (r["k"] is not None, r["k"] or 0, r["f"], r["u"])) for r in numbered)
    assert [g[0] for g in got] == list(range(1, len(rows) + 1))
    assert [g[1] for g in got] == sorted(g[1] for g in got)


def test_ordinal_within_blocks(spark):
    rows = [("a", i) for i in range(0, 500, 3)] + [("b", i) for i in range(7)]
    df = spark.createDataFrame(rows, "g string, n int")
    out = ordinal_within(df, ["g"], ["n"], F.floor(F.col("n") / 10), "o").collect()
    for g in ("a", "b"):
        mine = sorted((r["n"], r["o"]) for r in out if r["g"] == g)
        assert [o for _, o in mine] == list(range(len(mine)))


def test_identity_key_is_unique_and_above_start(spark):
    df = identity_key(spark.range(1000).repartition(7), "sid", start_after=41)
    ids = [r["sid"] for r in df.collect()]
    assert len(set(ids)) == 1000 and min(ids) > 41


def test_insert_ignore_songs_equals_dim_songs_over_all_records(spark, small_dir):
    columns, got = spark_rows(listening.insert_ignore_songs(spark, small_dir))
    _, expected = spark_rows(listening.dim_songs(spark, small_dir))
    assert_same(got, expected, "insert_ignore_songs")


def test_insert_ignore_replay_changes_nothing(spark, small_dir):
    songs = listening.songs_table(spark, small_dir)
    target = star.dim_songs(songs.where(F.col("source_file") < "song_data/8"))
    batch = songs.where(F.col("source_file") >= "song_data/8")
    once = insert_ignore(target, batch, ["song_id"], ["source_file", "record_no"])
    twice = insert_ignore(once, batch, ["song_id"], ["source_file", "record_no"])
    assert_same(spark_rows(twice)[1], spark_rows(once)[1], "replay")


def test_last_write_upsert_replay(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    batch = spark.createDataFrame([(2, "c", 5), (3, "d", 1), (2, "e", 9)], "k int, v string, o int")
    merged = last_write_upsert(target, batch, ["k"], ["o"])
    assert sorted(map(tuple, merged.collect())) == [(1, "a"), (2, "e"), (3, "d")]


def test_conditional_upsert_users_never_downgrades(spark, small_dir):
    merged = {r["user_id"]: r for r in listening.conditional_upsert_users(spark, small_dir).collect()}
    plays = [r for r in pq.read_table(f"{small_dir}/listen_log.parquet").to_pylist()
             if r["page"] == "NextSong" and r["userId"]]
    for user, row in merged.items():
        paid = any(p["level"] == "paid" for p in plays if p["userId"] == user)
        assert row["level"] == ("paid" if paid else "free")


def test_append_fact_batch_keeps_target_ids(spark, small_dir):
    out = listening.append_fact_batch(spark, small_dir).collect()
    ids = [r["songplay_id"] for r in out]
    assert len(ids) == len(set(ids))
    early, late = listening._split_plays(spark, small_dir, listening.MERGE_CUTOFF)
    n_target = star.matched_plays(early, listening.songs_table(spark, small_dir)).count()
    n_batch = star.matched_plays(late, listening.songs_table(spark, small_dir)).count()
    assert len(ids) == n_target + n_batch


def test_versioned_table_publishes_whole_versions(spark):
    root = run_folder(spark, "versioned_test")
    table = VersionedTable(spark, "versioned_test", root)
    assert table.current() is None
    table.publish(spark.range(3))
    table.publish(spark.range(5))
    fresh = VersionedTable(spark, "versioned_test_again", root)
    assert fresh.current().count() == 5
