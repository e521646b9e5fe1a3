"""Tables published together, merged by key range, and staged with rejects."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starforge.operators.versions import TableVersions, read_if_written
from starforge.plans.arrivals import queries as arrivals
from starforge.plans.listening import queries as listening
from starforge.session import run_folder
from starforge.sources.staging import TooManyRejects, stage_with_rejects
from tests.compare import assert_same, spark_rows


@pytest.fixture
def store(spark):
    return TableVersions(spark, run_folder(spark, "versions-test"))


def test_tables_change_together(spark, store):
    assert store.newest() == 0 and store.tables() == {}
    store.publish({"a": spark.range(3), "b": spark.range(2)})
    store.publish({"a": spark.range(5)})  # b stays
    earlier = store.tables(1)
    store.restore(1)
    sizes = [{name: df.count() for name, df in store.tables(v).items()} for v in (1, 2, 3, None)]
    assert sizes == [{"a": 3, "b": 2}, {"a": 5, "b": 2}, {"a": 3, "b": 2}, {"a": 3, "b": 2}]
    assert earlier["a"].count() == 3
    assert {tuple(r) for r in store.row_counts().where("is_current").collect()} == {(3, "a", 3, True), (3, "b", 2, True)}
    with pytest.raises(ValueError):
        store.tables(9)


def test_a_load_that_stops_halfway_publishes_nothing(spark, store):
    store.publish({"a": spark.range(3), "b": spark.range(3)})
    failing = spark.range(4).select(F.raise_error(F.lit("made to fail")).cast("bigint").alias("id"))
    with pytest.raises(Exception, match="made to fail"):
        store.publish({"a": spark.range(4), "b": failing})
    assert {name: df.count() for name, df in store.tables().items()} == {"a": 3, "b": 3}


def test_a_damaged_log_raises(spark, store):
    store.publish({"a": spark.range(3)})
    spark.createDataFrame([("no", "log")], "version STRING, other STRING").write.mode("append").parquet(store.log)
    with pytest.raises(Exception):
        store.tables()


def test_a_merge_rewrites_only_the_ranges_it_touches(spark, store):
    rows = lambda pairs: spark.createDataFrame(pairs, "k long, v string")
    newer = lambda stored, batch: batch.where("v is not null") if stored is None else stored.join(batch, "k", "left_anti").union(batch.where("v is not null"))
    merge = lambda pairs: store.merge("t", rows(pairs), F.floor(F.col("k") / 10), F.floor(F.col("k") / 10), newer)
    merge([(1, "a"), (12, "a"), (25, "a"), (None, "a")])
    first = store.files()["t"].folders
    merge([(13, "b"), (12, "b"), (31, "b")])
    second = store.files()["t"].folders
    assert len(second) == 5 and {r for r in first if first[r] != second[r]} == {1}
    merge([(25, None), (26, None)])  # its range becomes empty
    assert 2 not in store.files()["t"].folders
    assert {tuple(r) for r in store.tables()["t"].collect()} == {(1, "a"), (12, "b"), (13, "b"), (31, "b"), (None, "a")}
    merge([])
    assert store.tables()["t"].count() == 5
    with pytest.raises(ValueError, match="doesn't touch"):
        store.merge("t", rows([(1, "x")]), F.lit(0), F.floor(F.col("k") / 10), lambda stored, batch: rows([(99, "x")]))


def test_merge_writes_stored_rows_where_they_lie(spark, store):
    files = lambda: store.tables()["t"].groupBy(F.input_file_name()).count().count()
    rows = spark.range(0, 100, 1, 3).withColumnRenamed("id", "k")
    store.merge("t", rows, F.lit(0), F.lit(0), lambda stored, batch: batch)
    assert files() == 3
    store.merge("t", rows.limit(1), F.lit(0), F.lit(0), lambda stored, batch: stored)
    assert files() == 3 and store.tables()["t"].count() == 100


def test_monthly_refresh_keeps_ranges_of_earlier_months(spark, small_dir):
    store = TableVersions(spark, run_folder(spark, "refresh-test"))
    records, codes = arrivals.records(spark, small_dir), arrivals.catalog(spark, small_dir)
    months = [f"2016-{m:02}" for m in range(1, 13)]
    before, kept = {}, 0
    for month in months:
        arrivals.refresh_air_arrivals(store, records.where(F.col("source_file").contains(month)), codes, id_range=50)
        now = store.files()["air_arrivals"].folders
        kept += sum(now.get(r) == path for r, path in before.items())
        before = now
    assert kept > len(before)
    columns, got = spark_rows(store.tables()["air_arrivals"])
    assert_same(got, spark_rows(arrivals.monthly_arrivals_refresh(spark, small_dir).select(*columns))[1], "air_arrivals")


def test_star_versions(spark, small_dir):
    rows = {(r["version"], r["table_name"]): (r["row_count"], r["is_current"]) for r in listening.star_versions(spark, small_dir).collect()}
    assert len(rows) == 15
    for version, name in rows:
        assert rows[version, name][1] == (version == 3)
        assert rows[1, name][0] == rows[3, name][0] <= rows[2, name][0]
    assert rows[2, "songplays"][0] == listening.fact_plays_all(spark, small_dir).count()


TARGET = StructType().add("n", "long").add("x", "double").add("s", "string").add("odd name", "boolean")


def test_unreadable_lines_are_set_aside(spark, store):
    # made-up lines, many deliberately damaged
    lines = ['{"n":1,"x":2,"s":"a"}', '{"n":1', '{"n":"n/a"}', '{"n":2}zz', '{"n":2} {"n":3}', "[]", "5", "", "null", '{"n":1.5,"x":"y"}', "{}",
             '{"n":3,"s":{"t":1},"odd name":true}', '{"odd name":"no"}', '{"n":3}}', ' {"n":4,"more":1} ', '{"s":"x"},"whole":"yes"', '{"N":7}']
    landing = f"{store.root}/landing"
    spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1).write.text(landing)
    rejects = stage_with_rejects(store, landing, TARGET, "t")
    found = {r["line_no"]: (r["reason"], r["field"], r["line"]) for r in rejects.collect()}
    malformed = {1, 3, 4, 5, 6, 7, 8, 13}
    types = {2: "n", 9: "n", 12: "odd name"}
    assert found.items() >= {i: ("malformed", None, lines[i]) for i in malformed}.items()
    assert found.items() >= {i: ("type", f, lines[i]) for i, f in types.items()}.items()
    staged = {r["line_no"]: tuple(r[2:]) for r in store.tables()["t"].collect()}
    assert len(found) + len(staged) == len(lines) and not found.keys() & staged.keys()
    assert staged[0] == (1, 2.0, "a", None) and staged[11] == (3, None, json.dumps({"t": 1}, separators=(",", ":")), True)
    assert staged[10] == staged[16] == (None, None, None, None)


def test_a_load_with_too_many_rejects_leaves_the_staged_table(spark, store):
    good, bad = f"{store.root}/good", f"{store.root}/bad"
    spark.createDataFrame([('{"n":1}',)], "value string").write.text(good)
    spark.createDataFrame([('{"n":2}',), ("x",), ("y",)], "value string").write.text(bad)
    assert stage_with_rejects(store, good, TARGET, "t", max_rejects=0).count() == 0
    with pytest.raises(TooManyRejects):
        stage_with_rejects(store, bad, TARGET, "t", max_rejects=1)
    tables = store.tables()
    assert [r["n"] for r in tables["t"].collect()] == [1] and tables["t_rejects"].count() == 2
    assert stage_with_rejects(store, bad, TARGET, "t", max_rejects=2).count() == 2
    assert [r["n"] for r in store.tables()["t"].collect()] == [2]


def test_only_a_missing_dataset_counts_as_unwritten(spark, store):
    assert read_if_written(spark, f"{store.root}/nowhere") is None
    with pytest.raises(Exception):
        read_if_written(spark, "nosuchscheme://x/y")
