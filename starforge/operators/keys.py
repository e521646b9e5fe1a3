"""Surrogate keys and ordinals that hold up at any scale.

``dense_row_id`` gives gapless ids 1..N in a total order without a global
single-partition window: sorted range partitions are written once, and each
partition's offset comes from a table with one row per partition.
``ordinal_within`` does the same inside each group (for example per file),
so one huge group is still numbered by many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.session import run_folder


def dense_row_id(df: DataFrame, order: Sequence[str], alias: str = "row_id",
                 partitions: int | None = None) -> DataFrame:
    """Number rows 1..N without gaps in ascending ``order`` (nulls first).

    ``order`` must be a total order over the rows; its columns may have any
    sortable type.  Rows are range-partitioned on the whole order, sorted and
    written once to the shared folder with their place in their partition;
    a table of one row per partition then gives each partition's offset.
    """
    columns = [F.col(c) for c in order]
    spread = df.repartitionByRange(*([partitions] if partitions else []), *columns)
    placed = spread.sortWithinPartitions(*columns).withColumn("_at", F.monotonically_increasing_id())
    path = run_folder(df.sparkSession, "row-ids")
    placed.write.parquet(path)
    rows = df.sparkSession.read.schema(placed.schema).parquet(path).withColumn("_part", F.shiftright("_at", 33))
    counts = rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"))
    place = F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    return (rows.join(F.broadcast(offsets), "_part")
            .withColumn(alias, (F.col("_off") + place + 1).cast("bigint"))
            .drop("_part", "_at", "_off"))


def identity_key(df: DataFrame, alias: str = "id", start_after: Column | int = 0) -> DataFrame:
    """A unique generated BIGINT per row, greater than ``start_after``.

    Values are unique within one evaluation and otherwise unspecified (not
    consecutive), like an identity column; no shuffle is needed.
    """
    base = start_after if isinstance(start_after, Column) else F.lit(start_after)
    return df.withColumn(alias, (base + F.lit(1) + F.monotonically_increasing_id()).cast("bigint"))


def ordinal_within(df: DataFrame, groups: Sequence[str], order: Sequence[str],
                   block: Column, alias: str = "ordinal") -> DataFrame:
    """0-based ordinal of each row within its group, gapless in ``order``.

    ``block`` must be non-decreasing in ``order`` within a group (for example
    ``floor(line_no / 1e6)``); each (group, block) is numbered by its own
    task and shifted by the row count of the group's earlier blocks.
    """
    keyed = df.withColumn("_blk", block)
    counts = keyed.groupBy(*groups, "_blk").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy(*groups).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*groups, "_blk",
                            F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"))
    within = Window.partitionBy(*groups, "_blk").orderBy(*[F.col(c).asc() for c in order])
    return (keyed.withColumn("_rn", F.row_number().over(within) - 1)
            .join(offsets, [*groups, "_blk"])
            .withColumn(alias, (F.col("_off") + F.col("_rn")).cast("bigint"))
            .drop("_blk", "_rn", "_off"))
