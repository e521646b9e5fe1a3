"""The serving job over raw event CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge.operators.sinks import parquet_sink
from starforge.plans.serving.queries import load_serving_tables
from starforge.sources.files import text_lines


def serving_load_from_files(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Load the three keyed serving tables from all event CSV files below ``root``.

    Lines are stored once with their file and position, which decide the last
    write of a repeated key.  Returns the stored ``artist_user_info`` table.
    """
    parquet_sink(text_lines(spark, root), f"{out}/event_lines")
    return load_serving_tables(spark, spark.read.parquet(f"{out}/event_lines"), out)["artist_user_info"]
