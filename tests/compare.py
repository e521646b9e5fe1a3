"""Comparing a Spark result with rows from DuckDB or a brute-force computation."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

PROJECT_TABLES = ["song_records", "listen_log", "event_csv_lines", "arrival_records",
                  "city_census", "label_lines"]


def norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return float(f"{value:.10g}")
    if isinstance(value, decimal.Decimal):
        return float(f"{float(value):.10g}")
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, norm(v)) for k, v in value.items()))
    return value


def rows_of(records, columns) -> Counter:
    return Counter(tuple(norm(r[c]) for c in columns) for r in records)


def duckdb_rows(data_dir: str, sql: str, columns) -> Counter:
    con = duckdb.connect()
    for t in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    data = [dict(zip(names, r)) for r in cur.fetchall()]
    return rows_of(data, columns)


def spark_rows(df) -> tuple[list[str], Counter]:
    columns = df.columns
    return columns, rows_of([r.asDict(recursive=True) for r in df.collect()], columns)


def assert_same(spark_counter: Counter, expected: Counter, label: str = "") -> None:
    missing = expected - spark_counter
    extra = spark_counter - expected
    assert not missing and not extra, (
        f"{label}: {sum(missing.values())} expected rows missing, {sum(extra.values())} unexpected; "
        f"missing e.g. {list(missing)[:3]}, unexpected e.g. {list(extra)[:3]}")


def physical_plan(df) -> str:
    """The physical plan text, as ``df.explain()`` prints it."""
    import contextlib
    import io

    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain()
    return buffer.getvalue()
