"""File sources: provenance recovered from the scan, fail-fast JSON, staged JSON, label parsing."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.errors import SparkRuntimeException

from starforge import specs
from starforge.session import run_folder
from starforge.sources.files import json_stage_by_name, json_stage_by_paths, json_tree_scan, source_date
from starforge.sources.labels import label_catalog


def _write(path, lines, final_newline=True):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write("\n".join(lines) + ("\n" if final_newline else ""))


def test_json_tree_scan_recovers_file_and_line(spark):
    root = tempfile.mkdtemp(prefix="json-tree-")
    _write(f"{root}/log/2018/11/a.json", [json.dumps({"ts": i, "page": "NextSong"}) for i in range(5)])
    _write(f"{root}/log/2018/12/b.json", [json.dumps({"ts": 100 + i}) for i in range(3)],
           final_newline=False)
    _write(f"{root}/log/notes.txt", ["not json"])
    rows = json_tree_scan(spark, f"{root}/log", specs.LOG_JSON).select(
        "source_file", "line_no", "ts").collect()
    got = sorted((r["source_file"], r["line_no"], r["ts"]) for r in rows)
    assert got == [("2018/11/a.json", i, i) for i in range(5)] + \
        [("2018/12/b.json", i, 100 + i) for i in range(3)]


def test_json_tree_scan_fails_fast_on_malformed_record(spark):
    root = tempfile.mkdtemp(prefix="json-bad-")
    _write(f"{root}/a.json", ['{"ts": 1}', '{"ts": 2'])
    with pytest.raises(Exception):
        json_tree_scan(spark, root, specs.LOG_JSON).collect()


def test_stage_by_name_matches_keys_exactly(spark):
    root = tempfile.mkdtemp(prefix="json-stage-")
    _write(f"{root}/a.json", ['{"userId": "7", "USERID": "x", "ts": 5, "extra": 1}'])
    row = json_stage_by_name(spark, root, specs.LOG_JSON).collect()[0]
    assert row["userId"] == "7" and row["ts"] == 5 and row["song"] is None


def test_source_date(spark):
    df = spark.createDataFrame([("log_data/2018/11/2018-11-03-events-x.json",), ("none",)], "f string")
    assert [r[0] for r in df.select(source_date("f")).collect()][1] is None


def test_label_catalog_handles_comments_quotes_and_terminators(spark):
    # a made-up label file in proc-format shape
    text = [
        "/* a comment with 'AAA' = 'NOT AN ENTRY' ; inside",
        "   spanning lines */",
        "value $portl",
        "\t'ABC'\t=\t'FIRST PORT, XY   '",
        "   'Q''R' = 'IT''S; HERE, ZZ' ;",
        "value numl",
        "   1 = 'One'",
        "   2 = 'INVALID: Two'",
        ";",
        "value $i94prtl 'XXX'='UNKNOWN' 'ABC' = 'No PORT Code (ABC)';",
    ]
    lines = spark.createDataFrame([("f", i, t) for i, t in enumerate(text)],
                                  "file_name string, line_no int, line string")
    rows = sorted(tuple(r) for r in label_catalog(lines).collect())
    assert rows == sorted([
        ("f", "$portl", 0, "ABC", "FIRST PORT, XY", True),
        ("f", "$portl", 1, "Q'R", "IT'S; HERE, ZZ", True),
        ("f", "numl", 0, "1", "One", True),
        ("f", "numl", 1, "2", "INVALID: Two", False),
        ("f", "$i94prtl", 0, "XXX", "UNKNOWN", False),
        ("f", "$i94prtl", 1, "ABC", "No PORT Code (ABC)", False),
    ])


def test_sas_extract_job_decodes_every_file(spark, small_dir, tmp_path):
    import io

    import pandas as pd
    import pyarrow.parquet as pq

    from starforge.plans.arrivals.tables import arrival_extract_read
    from starforge.sources.sas import sas_extract_decode

    records = pq.read_table(f"{small_dir}/arrival_records.parquet").to_pandas()
    for i, (_, part) in enumerate(records.groupby("source_file")):
        part.drop(columns=["source_file"]).to_parquet(tmp_path / f"extract-{i:02d}.bin")

    def substitute_decoder(content):
        # stands in for the SAS decoder: the test extracts are Parquet bytes
        yield pd.read_parquet(io.BytesIO(content))

    got = sas_extract_decode(spark, str(tmp_path / "*.bin"), specs.ARRIVAL_RECORD, substitute_decoder)
    expected = arrival_extract_read(spark.read.parquet(f"{small_dir}/arrival_records.parquet"))
    cols = [c for c in expected.columns if c != "source_file"]
    from tests.compare import assert_same, spark_rows
    assert_same(spark_rows(got.select(*cols))[1], spark_rows(expected.select(*cols))[1], "sas job")
    assert got.select("source_file").distinct().count() == 12


def test_json_glob_scan_reads_fixed_depth_with_or_without_schema(spark):
    from starforge.sources.files import json_glob_scan

    root = tempfile.mkdtemp(prefix="json-glob-")
    _write(f"{root}/A/B/one.json", ['{"song_id": "S1", "year": 0}'])
    _write(f"{root}/A/C/two.json", ['{"song_id": "S2", "year": 1999}'])
    _write(f"{root}/A/deeper/x/three.json", ['{"song_id": "S3", "year": 2000}'])
    typed = json_glob_scan(spark, f"{root}/*/*/*.json", specs.SONG_JSON)
    assert sorted(r["song_id"] for r in typed.collect()) == ["S1", "S2"]
    assert dict(typed.dtypes)["year"] == "int"
    inferred = json_glob_scan(spark, f"{root}/*/*/*.json")
    assert dict(inferred.dtypes)["year"] == "bigint"


def test_stage_by_paths_fills_columns_in_path_order(spark):
    from starforge.sources.files import json_stage_by_paths, read_json_paths
    from starforge.specs import schema_of

    root = tempfile.mkdtemp(prefix="json-paths-")
    _write(f"{root}/data/a.json", ['{"userId": "7", "ts": 5, "nested": {"x": "deep"}}',
                                   '{"other": 1}'])
    _write(f"{root}/paths.json", ['{"jsonpaths": ["$.ts", "$.userId", "$.nested.x"]}'])
    paths = read_json_paths(spark, f"{root}/paths.json")
    assert paths == ["$.ts", "$.userId", "$.nested.x"]
    target = schema_of("ts BIGINT, user_id STRING, x STRING")
    rows = sorted(json_stage_by_paths(spark, f"{root}/data", target, paths).collect(),
                  key=lambda r: r["ts"] is None)
    assert (rows[0]["ts"], rows[0]["user_id"], rows[0]["x"]) == (5, "7", "deep")
    assert rows[1]["ts"] is None and rows[1]["user_id"] is None
    _write(f"{root}/bad/a.json", ['{"ts": "not a number"}'])  # made up: a value that doesn't fit its column
    with pytest.raises(SparkRuntimeException, match="INVALID_VARIANT_CAST"):
        json_stage_by_paths(spark, f"{root}/bad", target, paths).collect()


def test_malformed_records_fail_the_load(spark):
    from starforge.sources.files import json_stage_by_name
    from starforge.specs import schema_of

    for line in ('{"ts": 5', '{"ts": "abc"}'):  # made up: a cut record, and a text in a number column
        root = tempfile.mkdtemp(prefix="json-bad-")
        _write(f"{root}/a.json", [line])
        with pytest.raises(Exception, match="MALFORMED|FAILFAST"):
            json_stage_by_name(spark, root, schema_of("ts BIGINT")).collect()


def test_delimited_field_holds_quotes_and_separators(spark):
    from starforge.sources.files import csv_delimited_scan
    from starforge.specs import schema_of

    root = tempfile.mkdtemp(prefix="csv-quotes-")
    _write(f"{root}/a.csv", ["a;b", '"say ""x""; then";2'])
    assert [tuple(r) for r in csv_delimited_scan(spark, root, schema_of("a STRING, b STRING")).collect()] == [
        ('say "x"; then', "2")]


def test_json_jobs_read_compressed_files(spark):
    root = run_folder(spark, "test-compressed")
    rows = spark.createDataFrame([("NextSong", 1), ("Home", 2)], "page STRING, ts BIGINT")  # made up for the test
    rows.coalesce(1).write.option("compression", "gzip").json(f"{root}/log")
    assert {(r.page, r.ts) for r in json_tree_scan(spark, f"{root}/log", specs.LOG_JSON).collect()} == {("NextSong", 1), ("Home", 2)}
    staged = json_stage_by_paths(spark, f"{root}/log", specs.schema_of("kind STRING, at BIGINT"), ["$.page", "$.ts"])
    assert {tuple(r) for r in staged.collect()} == {("NextSong", 1), ("Home", 2)}
