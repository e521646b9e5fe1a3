"""Load policies as pure ``(target, batch) -> merged`` functions, and versioned publishing.

Plain Parquet has no ``MERGE``; a merge is computed as a new DataFrame from
the stored target and the incoming batch, written to a fresh version folder,
and only then published as the table's current version.  Readers never see
a half-written table, and the input is never overwritten while being read.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.transforms import keep_one_per_key, q
from starforge.operators.versions import read_if_written


def insert_ignore(target: DataFrame, batch: DataFrame, keys: Sequence[str],
                  order: Sequence[str]) -> DataFrame:
    """Insert only unseen keys: stored rows win; within the batch the first row by ``order`` wins.

    Merging the same batch twice changes nothing.
    """
    cols = target.columns
    first = keep_one_per_key(batch, keys, order, "first", [c for c in cols if c not in keys])
    fresh = first.join(target.select(*[q(k) for k in keys]), list(keys), "left_anti")
    return target.unionByName(fresh.select(*[q(c) for c in cols]))


def conditional_upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str],
                       updates: Mapping[str, Callable[[Column, Column], Column]]) -> DataFrame:
    """Insert new keys; for stored keys replace only the ``updates`` columns, conditionally.

    ``batch`` must hold one row per key.  ``updates[c](stored, incoming)``
    returns the new value of column ``c`` for a stored key; every other
    column of a stored row stays as it is.
    """
    cols = target.columns
    t = target.select(*[q(c).alias(f"t_{c}") for c in cols], F.lit(True).alias("_stored"))
    b = batch.select(*[q(c).alias(f"b_{c}") for c in cols])
    cond = None
    for k in keys:
        c = F.col(f"t_{k}") == F.col(f"b_{k}")
        cond = c if cond is None else cond & c
    joined = t.join(b, cond, "full_outer")
    stored = F.col("_stored").isNotNull()
    matched = stored & F.col(f"b_{keys[0]}").isNotNull()
    out = []
    for c in cols:
        old, new = F.col(f"t_{c}"), F.col(f"b_{c}")
        if c in keys:
            value = F.when(stored, old).otherwise(new)
        elif c in updates:
            value = F.when(matched, updates[c](old, new)).when(stored, old).otherwise(new)
        else:
            value = F.when(stored, old).otherwise(new)
        out.append(value.alias(c))
    return joined.select(*out)


def last_write_upsert(target: DataFrame | None, batch: DataFrame, keys: Sequence[str],
                      order: Sequence[str]) -> DataFrame:
    """Key-wise last write wins: a later row (by ``order``; batch after target) replaces an earlier one.

    ``target`` rows need not carry the order columns; they sort before any
    batch row.  Replaying a batch changes nothing.
    """
    cols = [c for c in batch.columns if c not in order]
    tagged_batch = batch.select(*[q(c) for c in cols], F.lit(1).alias("_gen"), *[q(o) for o in order])
    if target is not None:
        tagged_target = target.select(*[q(c) for c in cols], F.lit(0).alias("_gen"),
                                      *[F.lit(None).cast(dict(batch.dtypes)[o]).alias(o) for o in order])
        tagged_batch = tagged_target.unionByName(tagged_batch)
    last = keep_one_per_key(tagged_batch, keys, ["_gen", *order], "last",
                            [c for c in cols if c not in keys])
    return last.select(*[q(c) for c in cols])


class VersionedTable:
    """A table whose contents are replaced by publishing whole new versions.

    Each ``publish`` writes the new contents to a fresh folder below
    ``root`` and only then appends one row naming that folder to the
    table's version log (``root/_versions``).  The current version is the
    newest logged one, so a reader, or a job restarted in a new session,
    never sees a half-written version.  Old versions stay for readers still
    using them.  The current version is also exposed as temporary view
    ``name``.
    """

    def __init__(self, spark: SparkSession, name: str, root: str):
        self.spark, self.name, self.root = spark, name, root.rstrip("/")
        self.log = f"{self.root}/_versions"

    def current_path(self) -> str | None:
        log = read_if_written(self.spark, self.log)
        newest = log.orderBy(F.col("seq").desc()).first() if log is not None else None
        return newest["path"] if newest else None

    def current(self) -> DataFrame | None:
        path = self.current_path()
        return self.spark.read.parquet(path) if path else None

    def publish(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        path = f"{self.root}/v-{uuid.uuid4().hex}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        entry = self.spark.createDataFrame([(time.time_ns(), path)], "seq BIGINT, path STRING")
        entry.coalesce(1).write.mode("append").parquet(self.log)
        published = self.spark.read.parquet(path)
        published.createOrReplaceTempView(self.name)
        return published
