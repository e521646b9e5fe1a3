"""Columns by exact name, one row per key, and counts of missing values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def q(name: str) -> Column:
    """Column by exact name, even one holding spaces, dots or hyphens."""
    return F.col(f"`{name}`")


def keep_one_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                     keep: str = "first", columns: Sequence[str] | None = None) -> DataFrame:
    """The whole first (or last) row per key under an explicit, total ``order``.

    Written as a ``min``/``max`` of a struct led by the order columns, so the
    map side already reduces each key to one candidate row before the
    shuffle: a key holding a third of the table costs one row per task, not a
    third of the table in one task.
    """
    columns = list(columns or [c for c in df.columns if c not in keys])
    payload = [q(c).alias(f"_o{i}") for i, c in enumerate(order)] + \
              [q(c).alias(f"_p{i}") for i, c in enumerate(columns)]
    pick = F.min if keep == "first" else F.max
    if keep not in ("first", "last"):
        raise ValueError("keep must be 'first' or 'last'")
    picked = df.groupBy(*[q(k) for k in keys]).agg(pick(F.struct(*payload)).alias("_row"))
    return picked.select(*[q(k) for k in keys],
                         *[F.col(f"_row._p{i}").alias(c) for i, c in enumerate(columns)])


def null_profile(df: DataFrame, columns: Sequence[str] | None = None,
                 with_nan: bool = True) -> DataFrame:
    """Null (and NaN) count of every column in one pass, one row per column.

    Result columns: ``column_name``, ``null_count``, ``nan_count`` (always 0
    for non-floating columns).  All counts come from a single aggregate.
    """
    columns = list(columns or df.columns)
    types = dict(df.dtypes)
    aggs = []
    for i, c in enumerate(columns):
        aggs.append(F.count_if(q(c).isNull()).alias(f"n{i}"))
        if with_nan and types[c] in ("double", "float"):
            aggs.append(F.count_if(F.isnan(q(c))).alias(f"x{i}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"x{i}"))
    wide = df.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_count"),
                 F.col(f"x{i}").alias("nan_count"))
        for i, c in enumerate(columns)]))
    return wide.select(rows.alias("r")).select("r.*")
