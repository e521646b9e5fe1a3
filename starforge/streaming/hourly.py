"""Plays per hour of event time, maintained as log files arrive.

The running aggregate is keyed by hour window only, so its state holds one
row per hour ever seen (small at any data volume) and no watermark is set:
a play delivered days late still lands in its own hour.  Each micro-batch
publishes the complete, current table as a new version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starforge.operators.merge import VersionedTable
from starforge.plans.listening.star import play_events
from starforge.streaming.common import file_stream, run_available


def hourly_counts(plays: DataFrame) -> DataFrame:
    """Plays and paid plays per one-hour window of ``start_time`` (UTC)."""
    return plays.groupBy(F.window("start_time", "1 hour").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_if(F.col("level") == "paid").alias("paid_plays"))


def plays_per_hour_stream(spark: SparkSession, landing: str, schema: StructType, out_root: str,
                          fmt: str = "json", files_per_batch: int = 1,
                          table_name: str = "plays_per_hour") -> DataFrame:
    """Fold every log file in ``landing`` into the hourly counts; returns the current counts.

    Restarting with the same ``out_root`` resumes from its checkpoint and
    only reads files that arrived since.
    """
    table = VersionedTable(spark, table_name, f"{out_root}/table")

    def publish(batch: DataFrame, batch_id: int) -> None:
        table.publish(batch)

    counts = hourly_counts(play_events(file_stream(spark, landing, schema, fmt, files_per_batch)))
    run_available(counts, f"{out_root}/checkpoint", publish, output_mode="complete")
    return table.current()
