"""The serving and arrivals jobs on raw files give what the queries give on the same rows as tables."""

from __future__ import annotations

import csv
import io

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from starforge import specs
from starforge.plans.arrivals import jobs as arrivals_jobs, queries as arrivals
from starforge.plans.serving import jobs as serving_jobs, queries as serving
from starforge.sources.files import csv_delimited_scan, text_lines
from tests.compare import assert_same, spark_rows


def rows(small_dir, table):
    return pq.read_table(f"{small_dir}/{table}.parquet").to_pylist()


def write_lines(lines, root, end):
    files = {}
    for row in sorted(lines, key=lambda r: r["line_no"]):
        files.setdefault(row["file_name"], []).append(row["line"] + end)
    for name, text in files.items():
        path = root / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes("".join(text).encode())


def test_serving_tables_from_csv_files(spark, small_dir, tmp_path):
    write_lines(rows(small_dir, "event_csv_lines"), tmp_path / "raw", "\r\n")
    got = serving_jobs.serving_load_from_files(spark, str(tmp_path / "raw"), str(tmp_path / "out"))
    got = spark_rows(got)
    read = spark_rows(text_lines(spark, str(tmp_path / "raw")))
    assert_same(read[1], spark_rows(serving.lines(spark, small_dir).select(*read[0]))[1], "lines read")
    assert_same(got[1], spark_rows(serving.artist_user_info_table(spark, small_dir))[1], "artist_user_info")


def test_arrival_tables_from_raw_files(spark, small_dir, tmp_path):
    decoded = []
    for file in rows(small_dir, "sas_extract_files"):
        path = tmp_path / "extracts" / file["file_name"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(file["content"])
        frame = pd.read_sas(io.BytesIO(file["content"]), format="sas7bdat", encoding="utf-8")
        decoded.append(frame.reindex(columns=specs.ARRIVAL_RECORD.fieldNames()).assign(source_file=file["file_name"]))
    census = rows(small_dir, "city_census")
    with open(tmp_path / "census.csv", "w", newline="") as file:
        writer = csv.DictWriter(file, census[0], delimiter=";")
        writer.writeheader()
        writer.writerows(census)
    write_lines(rows(small_dir, "label_lines"), tmp_path / "labels", "\n")
    got = spark_rows(arrivals_jobs.arrivals_load_from_files(
        spark, str(tmp_path / "extracts"), str(tmp_path / "census.csv"), str(tmp_path / "labels"), str(tmp_path / "out")))
    cities = spark_rows(csv_delimited_scan(spark, str(tmp_path / "census.csv"), specs.CITY_CENSUS))
    assert_same(cities[1], spark_rows(arrivals.census(spark, small_dir).select(*cities[0]))[1], "census read")

    same = tmp_path / "tables"
    same.mkdir()
    kinds = [(f.name, pa.float64() if f.dataType.simpleString() == "double" else pa.string()) for f in specs.ARRIVAL_RECORD]
    records = pa.Table.from_pandas(pd.concat([d for d in decoded if len(d)]), pa.schema([*kinds, ("source_file", pa.string())]),
                                   preserve_index=False)
    pq.write_table(records, same / "arrival_records.parquet")
    for table in ("city_census", "label_lines"):
        pq.write_table(pq.read_table(f"{small_dir}/{table}.parquet"), same / f"{table}.parquet")
    assert len(got[1]) > 50
    assert_same(got[1], spark_rows(arrivals.immigrant_stats(spark, str(same)))[1], "immigrant_stats")
