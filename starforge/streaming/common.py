"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType


def file_stream(spark: SparkSession, path: str, schema: StructType, fmt: str = "json",
                files_per_batch: int | None = 1) -> DataFrame:
    """A stream of the files arriving below ``path``, ``files_per_batch`` files (None: all) per micro-batch."""
    reader: DataStreamReader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if fmt == "json":
        reader = reader.option("mode", "FAILFAST")
    return reader.format(fmt).load(path)


def run_available(df: DataFrame, checkpoint: str, handle_batch=None, output_mode: str = "append",
                  query_name: str | None = None) -> None:
    """Process every file available now (resuming from ``checkpoint``), then stop."""
    writer = df.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode) \
        .trigger(availableNow=True)
    if query_name:
        writer = writer.queryName(query_name)
    if handle_batch is not None:
        writer = writer.foreachBatch(handle_batch)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
