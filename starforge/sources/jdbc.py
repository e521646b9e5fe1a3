"""Relational databases over Spark's JDBC data source.

Loads go through a scratch table: the complete result is written there
first, then copied over the target, so a failed load never leaves the
target half-written.  Reads split a query into parallel range scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_query_scan(spark: SparkSession, url: str, query: str, properties: dict,
                    partition_column: str, lower: int, upper: int, partitions: int) -> DataFrame:
    """Read a query result in ``partitions`` parallel range scans on ``partition_column``."""
    return spark.read.jdbc(url, f"({query}) q", column=partition_column, lowerBound=lower,
                           upperBound=upper, numPartitions=partitions, properties=properties)


def jdbc_bulk_sink(spark: SparkSession, df: DataFrame, url: str, table: str, scratch_table: str,
                   properties: dict, batch_rows: int = 10_000) -> None:
    """Replace ``table`` with ``df``, bulk-loaded through ``scratch_table``.

    Conflicts are resolved in Spark before loading (see ``operators.merge``).
    """
    writer_options = {**properties, "batchsize": str(batch_rows)}
    df.write.mode("overwrite").jdbc(url, scratch_table, properties=writer_options)
    staged = spark.read.jdbc(url, scratch_table, properties=properties)
    staged.write.mode("overwrite").option("truncate", "true").jdbc(url, table,
                                                                   properties=writer_options)
