"""Physical-plan properties: native expressions only, pushed filters, pruned scans, no global windows."""

from __future__ import annotations

import pytest

from starforge.plans.arrivals import queries as arrivals
from starforge.plans.listening import queries as listening
from starforge.plans.serving import queries as serving
from tests.compare import physical_plan


def _plan(df) -> str:
    return physical_plan(df)


PLAN_QUERIES = {
    "fact_plays_matched": listening.fact_plays_matched,
    "dim_users": listening.dim_users,
    "user_level_changes": listening.user_level_changes,
    "per_file_ordinal": listening.per_file_ordinal,
    "csv_event_parse": serving.csv_event_parse,
    "clean_arrivals": arrivals.clean_arrivals,
    "city_port_match": arrivals.city_port_match,
    "approx_age_quantiles_by_port": arrivals.approx_age_quantiles_by_port,
}


@pytest.mark.parametrize("name", sorted(PLAN_QUERIES))
def test_no_python_in_the_plan(spark, small_dir, name):
    plan = _plan(PLAN_QUERIES[name](spark, small_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_play_filter_reaches_the_scan(spark, small_dir):
    plan = _plan(listening.play_events(spark, small_dir))
    assert "PushedFilters: [IsNotNull(page), EqualTo(page,NextSong)" in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(listening.dim_time(spark, small_dir))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "userAgent" not in scan and "artist" not in scan


def test_row_numbering_has_no_single_partition_window_over_rows(spark, small_dir):
    plan = _plan(arrivals.clean_arrivals(spark, small_dir))
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            # the only single-partition step is over the per-range count table
            below = "\n".join(lines[i:i + 4])
            assert "HashAggregate" in below


def test_partitioned_lake_prunes_partitions(spark, small_dir, tmp_path):
    from pyspark.sql import functions as F

    from starforge.operators.sinks import parquet_partitioned_sink
    from starforge.plans.listening.jobs import LAKE_SONGPLAYS
    from starforge.sources.files import parquet_partitioned_scan

    path = str(tmp_path / "songplays")
    parquet_partitioned_sink(listening.fact_plays_matched(spark, small_dir), path, ["year", "month"])
    back = parquet_partitioned_scan(spark, path, LAKE_SONGPLAYS)
    assert dict(back.dtypes)["year"] == "int"
    plan = _plan(back.where((F.col("year") == 2018) & (F.col("month") == 11)))
    assert "PartitionFilters: [isnotnull(year" in plan


def test_top_songs_limits_each_month_before_the_shuffle(spark, small_dir):
    plan = _plan(listening.top_songs_per_month(spark, small_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_catalogue_scan_reads_only_join_columns(spark, small_dir):
    plan = _plan(listening.fact_plays_matched(spark, small_dir))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "song_id" in line]
    assert scans and all("artist_location" not in s and "year" not in s.split("ReadSchema")[-1]
                         for s in scans)
