"""Streaming jobs: results equal the batch build, and a restart resumes without duplicates."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from starforge.operators.transforms import keep_one_per_key
from starforge.plans.listening import jobs, queries as listening, star
from starforge.plans.serving import queries as serving_queries
from starforge.session import run_folder
from starforge.sources.files import source_date
from starforge.sources.tables import read_table
from starforge.specs import schema_of
from starforge.streaming import hourly, incremental, serving
from tests.compare import assert_same, spark_rows


def _land(df, path, by, cut):
    """Write rows whose ``by`` sorts before ``cut`` now, the rest in a second drop."""
    df.where(F.col(by) < cut).repartition(3, by).write.mode("append").json(path)


def _land_rest(df, path, by, cut):
    df.where(F.col(by) >= cut).repartition(3, by).write.mode("append").json(path)


def test_hourly_counts_survive_restart_and_late_files(spark, small_dir):
    log = read_table(spark, small_dir, "listen_log")
    root = run_folder(spark, "test_hourly")
    landing, out = f"{root}/landing", f"{root}/out"
    cut = "log_data/2018/12/01"
    _land(log, landing, "source_file", cut)
    hourly.plays_per_hour_stream(spark, landing, jobs.LOG_JSON_WITH_SOURCE, out)
    _land_rest(log, landing, "source_file", cut)
    got = hourly.plays_per_hour_stream(spark, landing, jobs.LOG_JSON_WITH_SOURCE, out)
    expected = hourly.hourly_counts(star.play_events(log))
    assert_same(spark_rows(got)[1], spark_rows(expected.select(*got.columns))[1], "hourly")


def test_incremental_load_equals_batch_build(spark, small_dir):
    log = read_table(spark, small_dir, "listen_log")
    songs = read_table(spark, small_dir, "song_records")
    root = run_folder(spark, "test_incremental")
    landing, out = f"{root}/landing", f"{root}/star"
    cut = "log_data/2018/11/20"
    _land(log, landing, "source_file", cut)
    incremental.incremental_star_load(spark, songs, landing, jobs.LOG_JSON_WITH_SOURCE, out)
    _land_rest(log, landing, "source_file", cut)
    plays = incremental.incremental_star_load(spark, songs, landing, jobs.LOG_JSON_WITH_SOURCE, out)
    again = incremental.incremental_star_load(spark, songs, landing, jobs.LOG_JSON_WITH_SOURCE, out)
    ids = [r["songplay_id"] for r in again.collect()]
    assert len(ids) == len(set(ids)) == plays.count()
    expected = star.fact_plays_all(star.play_events(log), star.song_catalog(songs))
    cols = [c for c in expected.columns if c != "songplay_id"]
    assert_same(spark_rows(again.select(*cols))[1], spark_rows(expected.select(*cols))[1], "songplays")
    p = star.play_events(log)
    names = keep_one_per_key(p, ["user_id"], ["source_file", "line_no"], "first",
                             ["first_name", "last_name", "gender"])
    levels = p.groupBy("user_id").agg(
        F.when(F.max((F.col("level") == "paid").cast("int")) == 1, "paid").otherwise("free").alias("level"))
    users = incremental.stored_users(spark, out)
    assert_same(spark_rows(users)[1], spark_rows(names.join(levels, "user_id").select(*users.columns))[1],
                "users")


def test_redelivered_files_and_new_songs(spark, small_dir):
    log = read_table(spark, small_dir, "listen_log").where("source_file < 'log_data/2018/11/2018-11-06'")
    songs = read_table(spark, small_dir, "song_records")
    root = run_folder(spark, "test_redelivery")
    landing, out = f"{root}/landing", f"{root}/star"
    log.repartition(1).write.json(landing)
    load = lambda known: incremental.incremental_star_load(spark, known, landing, jobs.LOG_JSON_WITH_SOURCE, out)
    early = songs.where("song_id < 'SOM'")
    star.dim_songs(early).write.parquet(f"{out}/songs")  # a run that stopped before it wrote the artists
    first = load(early).count()
    log.repartition(1).write.mode("append").json(landing)
    assert first > 0 and load(songs).count() == first
    stored = {r.song_id for r in spark.read.parquet(f"{out}/songs").collect()}
    assert stored == {r.song_id for r in songs.select("song_id").distinct().collect()}


def test_refreshes_keep_what_is_stored_and_add_the_rest(spark, small_dir):
    songs, log = (read_table(spark, small_dir, name) for name in ("song_records", "listen_log"))
    root = run_folder(spark, "test_refresh")
    early = source_date("source_file") <= "2018-11-30"

    def refresh(run, new_songs, new_log):
        new_songs.write.json(f"{root}/songs/{run}")
        new_log.repartition(3).write.json(f"{root}/logs/{run}")
        plays = incremental.refresh_star(spark, f"{root}/songs/*", f"{root}/logs/*", f"{root}/star")
        return spark_rows(plays)[1]

    first = refresh(1, songs.where("source_file < 'song_data/M'"), log.where(early))
    second = refresh(2, songs.where("source_file >= 'song_data/M'"), log)  # early log lines come again
    assert first and not first - second
    assert len({row[0] for row in second}) == sum(second.values())
    late = star.fact_plays_all(star.play_events(log.where(~early)), star.catalog_join(star.dim_songs(songs), star.dim_artists(songs)))
    without_id = lambda rows: Counter(row[1:] for row in rows.elements())
    columns = [c for c in star.FACT_COLUMNS if c != "songplay_id"]
    assert_same(without_id(second - first), spark_rows(late.select(*columns))[1], "plays of the second run")
    stored = {"songs": spark.read.parquet(f"{root}/star/songs"), "artists": spark.read.parquet(f"{root}/star/artists"),
              "time": incremental.stored_time(spark, f"{root}/star"), "users": incremental.stored_users(spark, f"{root}/star")}
    expected = {"songs": listening.dim_songs, "artists": listening.dim_artists, "time": listening.dim_time,
                "users": listening.conditional_upsert_users}
    for name, table in stored.items():
        want = spark_rows(expected[name](spark, small_dir))
        assert_same(spark_rows(table.select(*want[0]))[1], want[1], name)


def test_serving_stream_equals_batch_tables(spark, small_dir):
    lines = read_table(spark, small_dir, "event_csv_lines")
    root = run_folder(spark, "test_serving_stream")
    landing, out = f"{root}/landing", f"{root}/out"
    schema = schema_of("file_name STRING, line_no INT, line STRING")
    cut = "event_data/2018-11-15"
    lines.where(F.col("file_name") >= cut).repartition(2, "file_name").write.parquet(landing)
    serving.serving_stream_upsert(spark, landing, schema, out)
    lines.where(F.col("file_name") < cut).repartition(2, "file_name").write.mode("append").parquet(landing)
    result = serving.serving_stream_upsert(spark, landing, schema, out)
    expected = {
        "song_info": serving_queries.song_info_table(spark, small_dir),
        "artist_user_info": serving_queries.artist_user_info_table(spark, small_dir),
        "song_user_info": serving_queries.song_user_info_table(spark, small_dir),
    }
    for name, df in expected.items():
        assert_same(spark_rows(result[name])[1], spark_rows(df)[1], name)


def _forget_last_commit(checkpoint: str) -> None:
    """Drop the newest commit marker this test's own run wrote, so the next run replays that batch."""
    import os

    commits = f"{checkpoint}/commits"
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    os.remove(f"{commits}/{last}")
    if os.path.exists(f"{commits}/.{last}.crc"):
        os.remove(f"{commits}/.{last}.crc")


def test_replayed_batches_change_nothing(spark, small_dir):
    log = read_table(spark, small_dir, "listen_log")
    songs = read_table(spark, small_dir, "song_records")
    root = run_folder(spark, "test_replay").removeprefix("file:")
    landing, out = f"{root}/landing", f"{root}/star"
    log.repartition(4, "source_file").write.json(landing)
    first = incremental.incremental_star_load(spark, songs, landing, jobs.LOG_JSON_WITH_SOURCE, out)
    before = spark_rows(first)[1]
    _forget_last_commit(f"{out}/checkpoint")
    replayed = incremental.incremental_star_load(spark, songs, landing, jobs.LOG_JSON_WITH_SOURCE, out)
    assert_same(spark_rows(replayed)[1], before, "replayed songplays")
    times = incremental.stored_time(spark, out)
    expected = star.dim_time(star.play_events(log))
    assert_same(spark_rows(times.select(*expected.columns))[1], spark_rows(expected)[1], "time")

    lines = read_table(spark, small_dir, "event_csv_lines")
    schema = schema_of("file_name STRING, line_no INT, line STRING")
    landing2, out2 = f"{root}/lines", f"{root}/serving"
    lines.repartition(3, "file_name").write.parquet(landing2)
    once = serving.serving_stream_upsert(spark, landing2, schema, out2)["song_info"]
    before = spark_rows(once)[1]
    _forget_last_commit(f"{out2}/checkpoint")
    again = serving.serving_stream_upsert(spark, landing2, schema, out2)["song_info"]
    assert_same(spark_rows(again)[1], before, "replayed song_info")


def test_whole_plays_move_only_if_lines_were_delivered_again(spark):
    columns = "source_file STRING, line_no INT, song STRING"
    plays = spark.createDataFrame([("a", 0, "x"), ("a", 1, "x"), ("b", 0, "y")], columns)  # made up for the test
    assert incremental._new_lines(plays, None) is plays
    again = plays.union(spark.createDataFrame([("b", 0, "y"), (None, 3, "z"), (None, 3, "z")], columns))
    known = spark.createDataFrame([("a", 1, "x"), (None, 3, "z"), ("c", 7, "x")], columns)
    found = sorted(map(tuple, incremental._new_lines(again, known).collect()), key=str)
    assert found == [("a", 0, "x"), ("b", 0, "y"), (None, 3, "z")]


def test_files_without_new_lines_are_left_out_by_name(spark):
    columns = "source_file STRING, line_no INT, song STRING"
    rows = [("a", 0, "x"), ("a", 1, "x"), ("a", 1, "x"), ("b", 0, "y"), ("b", 2, "y"), (None, 0, "z")]  # made up for the test
    plays = incremental._staged(spark.createDataFrame(rows, columns))
    known = spark.createDataFrame([("a", 0, "x"), ("a", 1, "x"), ("a", 7, "x"), (None, 0, "z")], columns)
    found = incremental._new_lines(plays, known)
    assert set(plays.inputFiles()) <= set(found.inputFiles())  # the other plays were not written again
    assert sorted(map(tuple, found.collect()), key=str) == [("b", 0, "y"), ("b", 2, "y"), (None, 0, "z")]
    known = known.union(spark.createDataFrame([("b", 0, "y")], columns))
    assert sorted(map(tuple, incremental._new_lines(plays, known).collect()), key=str) == [("b", 2, "y"), (None, 0, "z")]
