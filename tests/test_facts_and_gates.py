"""Play facts (rows apart from their generated ids), quality gates and the serving whole job."""

from __future__ import annotations

import re
from importlib import resources

import pytest
from pyspark.sql import functions as F

from starforge.operators.quality import DataQualityError, TableChecks, gate, quality_report
from starforge.operators.sinks import bucket_of, colocated_layout
from starforge.plans.listening import queries as listening, star
from starforge.plans.serving import queries as serving
from starforge.session import run_folder
from tests.compare import assert_same, duckdb_rows, physical_plan, spark_rows


def _rows_sql(name: str) -> str:
    return resources.files("starforge.plans.listening").joinpath(f"{name}.rows.sql").read_text()


def _ids_unique(df) -> None:
    counts = df.groupBy("songplay_id").count().where("count > 1").count()
    nulls = df.where(F.col("songplay_id").isNull()).count()
    assert counts == 0 and nulls == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", ["fact_plays_all", "fact_plays_matched"])
def test_fact_rows_match_sql(spark, data_root, folder, name):
    d = f"{data_root}/{folder}"
    fact = getattr(listening, name)(spark, d)
    _ids_unique(fact)
    columns, got = spark_rows(fact.drop("songplay_id"))
    assert_same(got, duckdb_rows(d, _rows_sql(name), columns), name)


def test_append_fact_batch_is_target_plus_batch(spark, small_dir):
    out = listening.append_fact_batch(spark, small_dir)
    _ids_unique(out)
    early, late = listening._split_plays(spark, small_dir, listening.MERGE_CUTOFF)
    songs = listening.songs_table(spark, small_dir)
    from starforge.plans.listening import star
    expected = star.matched_plays(early, songs).unionByName(star.matched_plays(late, songs))
    assert_same(spark_rows(out.drop("songplay_id"))[1],
                spark_rows(expected.select(*[c for c in out.columns if c != "songplay_id"]))[1],
                "append_fact_batch")


def test_quality_report_and_gate(spark):
    # made-up tables: one clean, one with a null key, a duplicate key and an over-long name
    good = spark.createDataFrame([(1, "a"), (2, "b")], "k int, name string")
    bad = spark.createDataFrame([(1, "a"), (1, "toolong"), (None, "c")], "k int, name string")
    empty = spark.createDataFrame([], "k int, name string")
    report = quality_report([
        TableChecks("good", good, ("k",), ("k", "name")),
        TableChecks("bad", bad, ("k",), ("k",), (("name", 3),)),
        TableChecks("empty", empty, ("k",), ("k",)),
    ])
    rows = {(r["table_name"], r["check_name"], r["column_name"]): (r["observed"], r["passed"])
            for r in report.collect()}
    assert rows[("good", "not_empty", None)] == (2, True)
    assert rows[("good", "unique", "k")] == (0, True)
    assert rows[("bad", "not_null", "k")] == (1, False)
    assert rows[("bad", "unique", "k")] == (1, False)
    assert rows[("bad", "max_length", "name")] == (1, False)
    assert rows[("empty", "not_empty", None)] == (0, False)
    with pytest.raises(DataQualityError, match="bad"):
        gate(report)
    gate(quality_report([TableChecks("good", good, ("k",), ("k", "name"))]))


def test_star_gate_reports_every_check(spark, small_dir):
    report = listening.star_quality_gate(spark, small_dir)
    rows = report.collect()
    assert all(r["passed"] for r in rows)
    checks = {(r["table_name"], r["check_name"]) for r in rows}
    for table in ("songplays", "users", "songs", "artists", "time"):
        assert {(table, "not_empty"), (table, "unique"), (table, "not_null")} <= checks
    nullable = {r["column_name"] for r in rows
                if r["table_name"] == "songplays" and r["check_name"] == "not_null"}
    assert "song_id" not in nullable and "location" in nullable


def test_star_gate_fails_after_reporting_on_odd_rows(spark, data_root):
    with pytest.raises(DataQualityError, match="songplays"):
        listening.star_quality_gate(spark, f"{data_root}/odd")


def test_serving_job_returns_consolidated_rows(spark, small_dir):
    got = spark_rows(serving.serving_tables_build(spark, small_dir))[1]
    assert_same(got, spark_rows(serving.consolidate_events(spark, small_dir))[1], "serving job")


def test_plays_match_through_any_name_of_an_artist(spark):
    from starforge.plans.listening import star

    # made up: artist A1 has two names, and the play names the one that is not on the played song's record
    songs = spark.createDataFrame([("t1", "Ann", 10.0, "S1", "A1"), ("t2", "Anna", 20.0, "S2", "A1")],
                                  "title string, artist_name string, duration double, song_id string, artist_id string")
    plays = spark.sql("""select timestamp_ntz'2018-11-01 10:00:00' start_time, '1' user_id, 'free' level, 't1' song,
                         'Anna' artist, 10.0D length, 5L session_id, 'x' location, 'y' user_agent""")
    assert star.matched_plays(plays, songs).count() == 0
    assert [(r.song_id, r.artist_id, r.year) for r in star.plays_matched_by_any_artist_name(plays, songs).collect()] == [("S1", "A1", 2018)]


def test_matched_plays_are_gathered_as_they_will_be_stored(spark, small_dir):
    plays, songs = listening.plays(spark, small_dir), listening.songs_table(spark, small_dir)
    expected = spark_rows(star.matched_plays(plays, songs))[1]
    for along in ([F.col("start_time")], [bucket_of("user_id", 4), F.col("start_time")]):
        fact = star.matched_plays(plays, songs, along)
        assert re.search(r"Exchange (\w+)", physical_plan(fact)).group(1) == "rangepartitioning"  # moved so last
        assert_same(spark_rows(fact)[1], expected, "matched plays")


def test_bucket_of_names_the_bucket_that_holds_a_row(spark):
    rows = spark.range(100).select(F.col("id").cast("string").alias("user_id"))
    root = run_folder(spark, "test_buckets")
    stored = colocated_layout(spark, rows, "bucket_test", f"{root}/t", "user_id", 4, ["user_id"])
    held_in = F.regexp_extract("_metadata.file_name", r"_(\d{5})\.", 1).cast("int")
    assert stored.where(held_in != bucket_of("user_id", 4)).isEmpty() and stored.count() == 100
