"""Reading the project's Parquet tables (one file or folder per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``.

    Parquet carries its schema, so nothing is inferred; later projections and
    filters are pruned and pushed into this scan by the optimizer.
    """
    return spark.read.parquet(table_path(data_dir, name))


def table_state(spark: SparkSession, data_dir: str, name: str) -> str:
    """A hash that changes whenever the table's files do; their contents aren't read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(table_path(data_dir, name))
    state = F.sha2(F.concat_ws("|", "path", "length", "modificationTime"), 256)
    return files.agg(F.sha2(F.array_join(F.array_sort(F.collect_list(state)), ""), 256)).first()[0]
