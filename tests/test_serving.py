"""Serving queries against a brute-force reading of the CSV lines with Python's csv module."""

from __future__ import annotations

import csv
from collections import Counter

import pyarrow.parquet as pq
import pytest

from starforge.plans.serving import queries as serving
from starforge.plans.serving import tables
from starforge.specs import CONSOLIDATED_FIELDS, EVENT_CSV_FIELDS
from tests.compare import assert_same, physical_plan, rows_of, spark_rows


def _parsed_lines(data_dir):
    rows = pq.read_table(f"{data_dir}/event_csv_lines.parquet").to_pylist()
    out = []
    for r in rows:
        if r["line_no"] == 0:
            continue
        fields = next(csv.reader([r["line"]]))
        fields += [""] * (len(EVENT_CSV_FIELDS) - len(fields))
        rec = {k: (v if v != "" else None) for k, v in zip(EVENT_CSV_FIELDS, fields)}
        rec["file_name"], rec["line_no"] = r["file_name"], r["line_no"]
        out.append(rec)
    return out


def _kept(data_dir):
    return [r for r in _parsed_lines(data_dir) if r["artist"]]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_csv_event_parse_matches_python_csv(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    columns, got = spark_rows(serving.csv_event_parse(spark, d))
    assert_same(got, rows_of(_parsed_lines(d), columns), "csv_event_parse")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_consolidation_and_counts(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    columns, got = spark_rows(serving.consolidate_events(spark, d))
    assert_same(got, rows_of(_kept(d), CONSOLIDATED_FIELDS), "consolidate_events")
    lines = pq.read_table(f"{d}/event_csv_lines.parquet").to_pylist()
    files = {r["file_name"] for r in lines}
    data = Counter(r["file_name"] for r in lines if r["line_no"] > 0)
    kept = Counter(r["file_name"] for r in _kept(d))
    expected = Counter((f, data[f], kept[f]) for f in files)
    columns, got = spark_rows(serving.consolidation_counts(spark, d))
    assert_same(got, expected, "consolidation_counts")


def _last_wins(rows, key, value):
    best = {}
    for r in sorted(rows, key=lambda r: (r["file_name"], r["line_no"])):
        if all(r[k] is not None for k in key[1]):
            best[key[0](r)] = value(r)
    return Counter(k + v for k, v in best.items())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_keyed_tables_keep_the_last_write(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    kept = _kept(d)
    song_info = _last_wins(kept, (lambda r: (int(r["sessionId"]), int(r["itemInSession"])),
                                  ["sessionId", "itemInSession"]),
                           lambda r: (r["artist"], r["song"], float(r["length"]) if r["length"] else None))
    _, got = spark_rows(serving.song_info_table(spark, d))
    assert_same(got, song_info, "song_info_table")
    artist_user = _last_wins(kept, (lambda r: (int(r["userId"]), int(r["sessionId"]), int(r["itemInSession"])),
                                    ["userId", "sessionId", "itemInSession"]),
                             lambda r: (r["artist"], r["song"], r["firstName"], r["lastName"]))
    _, got = spark_rows(serving.artist_user_info_table(spark, d))
    assert_same(got, artist_user, "artist_user_info_table")
    song_user = _last_wins(kept, (lambda r: (r["song"], int(r["userId"])), ["song", "userId"]),
                           lambda r: (r["firstName"], r["lastName"]))
    _, got = spark_rows(serving.song_user_info_table(spark, d))
    assert_same(got, song_user, "song_user_info_table")


def test_lookups_are_ordered_and_exact(spark, small_dir):
    playlist = serving.session_playlist(spark, small_dir).collect()
    items = [r["item_in_session"] for r in playlist]
    assert items == sorted(items) and len(items) == len(set(items)) and items
    listeners = serving.song_listeners(spark, small_dir).collect()
    ids = [r["user_id"] for r in listeners]
    assert ids == sorted(ids) and ids
    assert len(serving.session_item_lookup(spark, small_dir).collect()) == 1
    assert serving.session_item_lookup(spark, small_dir, session_id=-1, item_in_session=0).count() == 0


def test_lookups_open_what_an_earlier_one_stored(spark, small_dir, monkeypatch):
    first = serving.song_listeners(spark, small_dir).collect()
    monkeypatch.setattr(serving, "store_serving_table", None)  # nothing may be built or written again
    assert serving.song_listeners(spark, small_dir).collect() == first
    monkeypatch.setattr(serving, "_buckets", lambda *_: 7)  # another layout isn't stored yet
    with pytest.raises(TypeError):
        serving.song_listeners(spark, small_dir)


def test_lookup_in_a_table_of_several_buckets(spark, small_dir, monkeypatch):
    monkeypatch.setattr(serving, "_buckets", lambda *_: 5)
    built = serving.artist_user_info_table(spark, small_dir).orderBy("user_id", "session_id", "item_in_session").collect()
    for row in (built[0], built[len(built) // 2], built[-1]):
        found = serving.session_playlist(spark, small_dir, row["user_id"], row["session_id"])
        expected = [tuple(r[2:]) for r in built if r[:2] == row[:2]]
        assert [tuple(r) for r in found.collect()] == expected
    monkeypatch.setattr(serving, "_store", None)  # the table is stored by now
    spark.conf.set("spark.sql.sources.bucketing.autoBucketedScan.enabled", "false")
    try:
        assert "SelectedBucketsCount: 1 out of 5" in physical_plan(serving.session_playlist(spark, small_dir, 1, 1))
    finally:
        spark.conf.unset("spark.sql.sources.bucketing.autoBucketedScan.enabled")


def test_stored_lookup_reads_one_bucket(spark, small_dir):
    spark.conf.set("spark.sql.sources.bucketing.autoBucketedScan.enabled", "false")
    try:
        stored = serving.song_info_table(spark, small_dir)
        probe = tables.session_item_lookup(stored, 10000007, 1)
        plan = physical_plan(probe)
        assert "SelectedBucketsCount: 1 out of" in plan
    finally:
        spark.conf.unset("spark.sql.sources.bucketing.autoBucketedScan.enabled")


def test_parse_keeps_quotes_and_padding(spark):
    # made-up lines: doubled quotes, a quoted comma, padding and doubly encoded text
    header = ",".join(EVENT_CSV_FIELDS)
    line = ('" Café Band ",Logged In,Ann,F,3,Lee,12.5,free,"Town, ST",PUT,NextSong,1.5E+12,'
            '42,"Say ""hi"", CafÃ©",200,1.5E+12,7')
    df = spark.createDataFrame([("f.csv", 0, header), ("f.csv", 1, line)], "file_name string, line_no int, line string")
    row = tables.csv_event_parse(df).collect()[0]
    assert row["artist"] == " Café Band "
    assert row["song"] == 'Say "hi", CafÃ©'
    assert row["location"] == "Town, ST"
