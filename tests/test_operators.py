"""Generic operators and column functions on small made-up rows, odd values included."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from starforge.functions import codes, text, time
from starforge.operators import joins, transforms as T
from starforge.operators.sinks import colocated_layout, csv_quoted_sink, reset_tables
from starforge.session import run_folder
from starforge.sources.files import csv_delimited_scan, csv_multi_scan
from starforge.specs import CITY_CENSUS, SONGS, USERS
from tests.compare import physical_plan


def test_one_row_per_key_and_null_profile(spark):
    df = spark.createDataFrame([(1, "free", "a"), (1, "paid", "b"), (1, "paid", "b"), (2, None, "c")],
                               "k int, level string, name string")
    last = T.keep_one_per_key(df, ["k"], ["name"], "last").orderBy("k").collect()
    assert [(r["k"], r["name"]) for r in last] == [(1, "b"), (2, "c")]
    profile = {r["column_name"]: r["null_count"] for r in T.null_profile(df).collect()}
    assert profile == {"k": 0, "level": 1, "name": 0}


def test_time_functions(spark):
    df = spark.createDataFrame([(1546300799999,), (1543622400000,), (None,)], "ts long")
    rows = df.select(time.epoch_millis_to_ts("ts").alias("t"),
                     time.format_epoch("ts", "Asia/Kolkata").alias("txt"),
                     time.epoch_seconds_to_ts(F.lit(0)).alias("e")).collect()
    assert rows[0]["t"] == dt.datetime(2018, 12, 31, 23, 59, 59, 999000)
    assert rows[0]["txt"] == "2019-01-01 05:29:59"
    assert rows[2]["t"] is None and rows[0]["e"] == dt.datetime(1970, 1, 1)
    parts = df.select(time.epoch_millis_to_ts("ts").alias("t")).select(
        *[c.alias(k) for k, c in time.calendar_parts("t").items()],
        time.weekday_number("t", "mon0").alias("m0"), time.weekday_number("t", "sun0").alias("s0"),
        time.weekday_number("t", "sun1").alias("s1")).collect()
    assert (parts[0]["week"], parts[0]["year"], parts[0]["m0"], parts[0]["s0"], parts[0]["s1"]) == (1, 2018, 0, 1, 2)
    assert (parts[1]["m0"], parts[1]["s0"]) == (5, 6)  # 2018-12-01 is a Saturday
    sas = spark.createDataFrame([(20545.0,), (0.0,), (float("nan"),), (None,), (-1.5,)], "d double")
    assert [r[0] for r in sas.select(time.sas_days_to_date("d")).collect()] == [
        dt.date(2016, 4, 1), dt.date(1960, 1, 1), None, None, dt.date(1959, 12, 30)]


def test_text_and_code_functions(spark):
    df = spark.createDataFrame([("  New  York ", "NEW YORK, NY", 1.0, 2.0),
                                ("", "x", float("nan"), 9.0), (None, "y", None, 3.5)],
                               "city string, label string, mode double, visa double")
    rows = df.select(text.strip_whitespace("city").alias("s"), text.match_key("city").alias("k"),
                     text.contains_ignore_case(text.strip_whitespace("label"), text.strip_whitespace("city")).alias("c"),
                     text.regex_capture("label", r",\s*(\w+)$").alias("st"),
                     codes.decode_travel_mode("mode").alias("m"),
                     codes.decode_visit_purpose("visa").alias("v"),
                     text.nan_to_null("mode").alias("n")).collect()
    assert rows[0]["s"] == "NewYork" and rows[0]["k"] == "newyork" and rows[0]["c"] is True
    assert rows[0]["st"] == "NY" and rows[1]["st"] == ""
    assert [r["m"] for r in rows] == ["Air", "Not reported", "Not reported"]
    assert [r["v"] for r in rows] == ["Pleasure", "Unknown", "Unknown"]
    assert rows[1]["n"] is None and rows[0]["n"] == 1.0


def test_quoted_csv_round_trip_and_delimited_scan(spark):
    root = run_folder(spark, "csv_round_trip")
    # made-up rows with quotes, commas, padding and doubly encoded text
    rows = [('Say "hi", CafÃ©', " padded ", None), ("plain", "", "x")]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    csv_quoted_sink(df, f"{root}/out")
    folder = f"{root}/out".removeprefix("file:")
    raw = "".join(open(os.path.join(folder, f)).read() for f in sorted(os.listdir(folder))
                  if f.endswith(".csv"))
    assert '"Say ""hi"", CafÃ©"' in raw and '" padded "' in raw
    back = csv_multi_scan(spark, f"{root}/out", ["a", "b", "c"]).collect()
    # an empty field reads back as null: the quoted format does not tell "" from null
    assert sorted((r["a"], r["b"]) for r in back) == sorted([('Say "hi", CafÃ©', " padded "), ("plain", None)])
    semi = f"{root}/census.csv".removeprefix("file:")
    with open(semi, "w") as f:
        f.write(";".join(CITY_CENSUS.fieldNames()) + "\n")
        f.write("Ann Arbor;State;33.1;1;2;3;4;5;2.1;MI;Group A;7\n")
    got = csv_delimited_scan(spark, semi, CITY_CENSUS).collect()
    assert got[0]["city"] == "Ann Arbor" and got[0]["race_count"] == "7"


def test_colocated_tables_join_without_shuffle(spark):
    root = run_folder(spark, "colocated")
    plays = spark.range(2000).select((F.col("id") % 50).cast("string").alias("user_id"), "id")
    users = spark.range(50).select(F.col("id").cast("string").alias("user_id"))
    a = colocated_layout(spark, plays.repartition(8, "user_id"), "colo_plays", f"{root}/p", "user_id", 8, ["user_id"])
    b = colocated_layout(spark, users.repartition(8, "user_id"), "colo_users", f"{root}/u", "user_id", 8, ["user_id"])
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = a.join(b, "user_id")
        plan = physical_plan(joined)
        assert "Exchange" not in plan and joined.count() == 2000
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_reset_tables_creates_empty_typed_tables(spark):
    root = run_folder(spark, "reset")
    reset_tables(spark, "reset_ns", [SONGS, USERS], root, drop_first=True)
    reset_tables(spark, "reset_ns", [SONGS, USERS], root, drop_first=True)
    assert spark.table("reset_ns.songs").count() == 0
    assert dict(spark.table("reset_ns.songs").dtypes)["year"] == "int"


def test_rows_among_keys_move_only_what_may_match(spark):
    rows = spark.range(20_000).selectExpr("if(id % 1000 = 7, null, cast(id % 9000 as string)) as k", "id")
    keys = spark.range(0, 9000, 30).selectExpr("cast(id as string) as k").union(spark.createDataFrame([(None,)], "k string"))
    known = {row["k"] for row in keys.collect()}
    expected = {row["id"] for row in rows.collect() if row["k"] in known}
    inside, outside = ([row["id"] for row in part(rows, keys, "k").collect()] for part in (joins.rows_among, joins.rows_not_among))
    assert len(inside) == len(expected) and set(inside) == expected
    assert len(outside) == 20_000 - len(expected) and not expected & set(outside)
    assert joins._marked(rows, keys, "k").where("_may").count() < 3 * len(expected) + 100
    none = keys.where("false")
    assert joins.rows_among(rows, none, "k").count() == 0 and joins.rows_not_among(rows, none, "k").count() == 20_000


def test_events_are_not_sorted_to_find_their_catalogue_rows(spark):
    events = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4)], "song STRING, n INT")
    catalog = spark.createDataFrame([("a", "S1"), ("a", "S2"), ("c", "S3"), (None, "S4")], "title STRING, song_id STRING")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = joins.match_inner_join(events, catalog, [("song", "title")], ["song_id"])
        assert "SortMergeJoin" not in physical_plan(joined)
        assert {tuple(r) for r in joined.collect()} == {("a", n, s) for n in (1, 2) for s in ("S1", "S2")}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
