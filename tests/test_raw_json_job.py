"""The whole star job on raw JSON files laid out as the original systems wrote them.

Records carry no provenance fields: file names and line positions must come
from the scan, and the result must equal the builders run on the tables.
"""

from __future__ import annotations

import json
import math
import os

import pyarrow.parquet as pq

from starforge.plans.listening import jobs, star
from starforge.session import run_folder
from starforge.sources.tables import read_table
from tests.compare import assert_same, physical_plan, spark_rows


def _write_tree(table_path: str, root: str, position: str) -> None:
    rows = pq.read_table(table_path).to_pylist()
    by_file: dict[str, list] = {}
    for r in rows:
        by_file.setdefault(r["source_file"], []).append(r)
    for name, recs in by_file.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as f:
            for r in sorted(recs, key=lambda r: r[position]):
                body = {k: v for k, v in r.items() if k not in ("source_file", position)
                        and v is not None and not (isinstance(v, float) and math.isnan(v))}
                f.write(json.dumps(body, ensure_ascii=False) + "\n")


def test_star_from_raw_files_equals_table_build(spark, small_dir):
    root = run_folder(spark, "raw_json_star").removeprefix("file:")
    _write_tree(f"{small_dir}/song_records.parquet", f"{root}/songs", "record_no")
    _write_tree(f"{small_dir}/listen_log.parquet", f"{root}/logs", "line_no")
    songplays = jobs.listening_star_build(spark, f"{root}/songs", f"{root}/logs", f"{root}/star")
    songs = read_table(spark, small_dir, "song_records")
    plays = star.play_events(read_table(spark, small_dir, "listen_log"))
    expected = star.fact_plays_all(plays, star.song_catalog(songs))
    assert_same(spark_rows(songplays.drop("songplay_id"))[1],
                spark_rows(expected.drop("songplay_id"))[1], "songplays")
    for name, built in (("users", star.dim_users(plays)), ("songs", star.dim_songs(songs)),
                        ("artists", star.dim_artists(songs)), ("time", star.dim_time(plays))):
        stored = spark.read.parquet(f"{root}/star/{name}")
        assert_same(spark_rows(stored.select(*built.columns))[1], spark_rows(built)[1], name)
    staged = spark.read.parquet(f"{root}/star/staging_plays").select("source_file", "line_no")
    assert_same(spark_rows(staged)[1], spark_rows(plays.select("source_file", "line_no"))[1],
                "recovered positions")


def test_warehouse_tables_join_on_user_without_shuffle(spark, small_dir):
    root = run_folder(spark, "raw_json_warehouse").removeprefix("file:")
    # the warehouse stages records by field name, so these JSON records carry their positions
    for name in ("song_records", "listen_log"):
        read_table(spark, small_dir, name).write.json(f"{root}/{name}_json")
    fact = jobs.warehouse_star_load(spark, f"{root}/song_records_json", f"{root}/listen_log_json",
                                    f"{root}/warehouse", namespace="wh_test", buckets=8)
    users = spark.table("wh_test.users")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = fact.join(users, "user_id")
        plan = physical_plan(joined)
        assert "Exchange" not in plan
        assert joined.select("songplay_id").distinct().count() == fact.count()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_lake_datasets_read_back_with_declared_types(spark, small_dir):
    root = run_folder(spark, "raw_json_lake").removeprefix("file:")
    _write_tree(f"{small_dir}/song_records.parquet", f"{root}/songs", "record_no")
    _write_tree(f"{small_dir}/listen_log.parquet", f"{root}/logs", "line_no")
    jobs.lake_star_write(spark, f"{root}/songs", f"{root}/logs", f"{root}/lake",
                         song_partitions=("year", "artist_id"))
    lake = jobs.read_lake(spark, f"{root}/lake")
    assert dict(lake["songs"].dtypes)["year"] == "int"
    assert dict(lake["time"].dtypes)["month"] == "int"
    songs = read_table(spark, small_dir, "song_records")
    assert_same(spark_rows(lake["songs"])[1], spark_rows(star.dim_songs(songs))[1], "lake songs")
