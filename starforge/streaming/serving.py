"""Keeping the three serving tables current as event CSV files arrive.

Each micro-batch of raw CSV lines is parsed and consolidated like the batch
job, then upserted key-wise into ``song_info``, ``artist_user_info`` and
``song_user_info`` through an append-only upsert log per table.  Every stored row keeps the position ``(file_name,
line_no)`` of the line that wrote it, and a key takes the row with the
latest position among stored and incoming rows.  The result therefore does
not depend on the order batches arrive in, and replaying a batch changes
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starforge import specs
from starforge.operators.merge import VersionedTable
from starforge.operators.transforms import keep_one_per_key
from starforge.plans.serving import tables
from starforge.streaming.common import file_stream, run_available

#: (spec, builder) of each serving table kept current by the stream.
SERVING_TABLES = (
    (specs.SONG_INFO, tables.song_info),
    (specs.ARTIST_USER_INFO, tables.artist_user_info),
    (specs.SONG_USER_INFO, tables.song_user_info),
)


def upsert_rows(stored: DataFrame | None, incoming: DataFrame, spec: specs.TableSpec) -> DataFrame:
    """Key-wise latest write wins across stored and incoming rows (both carry their position)."""
    rows = incoming if stored is None else stored.unionByName(incoming)
    payload = [c for c in spec.columns if c not in spec.key] + tables.WRITE_ORDER
    last = keep_one_per_key(rows, list(spec.key), tables.WRITE_ORDER, "last", payload)
    return last.select(*spec.columns, *tables.WRITE_ORDER)


def current_rows(spark: SparkSession, out_root: str, spec: specs.TableSpec) -> DataFrame:
    """The table as of now: the latest write of every key across all logged batches."""
    from pyspark.errors import AnalysisException

    try:
        log = spark.read.parquet(f"{out_root}/{spec.name}/log")
    except AnalysisException:
        return spark.createDataFrame([], spec.schema)
    return upsert_rows(None, log.drop("batch_id"), spec).select(*spec.columns)


def serving_stream_upsert(spark: SparkSession, landing: str, schema: StructType, out_root: str,
                          fmt: str = "parquet", files_per_batch: int = 1,
                          compact: bool = True) -> dict[str, DataFrame]:
    """Fold every event-line file in ``landing`` into the three serving tables; returns them.

    ``schema`` is that of the raw line files: ``file_name, line_no, line``.
    Each batch writes its resolved rows, with their positions, into its own
    ``batch_id`` partition of each table's upsert log (dynamic partition
    overwrite, so a replayed batch replaces its own rows): a batch costs
    work proportional to the batch only.  Readers resolve the latest write
    per key; with ``compact`` the resolved tables are also published, laid
    out for key lookups, once the available files are processed.  Running
    again with the same ``out_root`` resumes from the checkpoint.
    """

    def fold(batch: DataFrame, batch_id: int) -> None:
        kept = tables.keep_with_artist(tables.csv_event_parse(batch))
        for spec, builder in SERVING_TABLES:
            incoming = builder(kept, with_position=True).withColumn("batch_id", F.lit(batch_id))
            (incoming.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("batch_id").parquet(f"{out_root}/{spec.name}/log"))

    run_available(file_stream(spark, landing, schema, fmt, files_per_batch),
                  f"{out_root}/checkpoint", fold)
    result = {spec.name: current_rows(spark, out_root, spec) for spec, _ in SERVING_TABLES}
    if compact:
        result = {spec.name: VersionedTable(spark, f"stream_{spec.name}",
                                            f"{out_root}/{spec.name}/compacted")
                  .publish(result[spec.name].hint("rebalance", spec.key[0])
                           .sortWithinPartitions(*spec.key))
                  for spec, _ in SERVING_TABLES}
    return result
