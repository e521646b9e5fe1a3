"""Data-quality checks: a report of every check, and a gate that fails the run.

Each table costs one aggregate pass for its row count and null counts, plus
one grouped pass per key for duplicates; the report is a small DataFrame of
``(table_name, check_name, column_name, observed, passed)`` rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

class DataQualityError(ValueError):
    """Raised by a gate; the message names the first failing check."""


@dataclass(frozen=True)
class TableChecks:
    """What to check on one table: its key and the columns that must be filled."""

    name: str
    df: DataFrame
    key: tuple[str, ...]
    not_null: tuple[str, ...]
    max_length: tuple[tuple[str, int], ...] = ()


def _row(order: int, table: str, check: str, column, observed, passed):
    return F.struct(F.lit(order).alias("_order"), F.lit(table).alias("table_name"),
                    F.lit(check).alias("check_name"),
                    F.lit(column).cast("string").alias("column_name"),
                    observed.cast("bigint").alias("observed"), passed.alias("passed"))


def table_report(checks: TableChecks, order_base: int = 0) -> DataFrame:
    """Checks of one table: not_empty, not_null per column, max_length, unique key."""
    df = checks.df
    aggs = [F.count(F.lit(1)).alias("_n")]
    aggs += [F.count_if(F.col(f"`{c}`").isNull()).alias(f"_null{i}")
             for i, c in enumerate(checks.not_null)]
    aggs += [F.count_if(F.length(F.col(f"`{c}`")) > n).alias(f"_long{i}")
             for i, (c, n) in enumerate(checks.max_length)]
    counts = df.agg(*aggs)
    rows = [_row(order_base, checks.name, "not_empty", None, F.col("_n"), F.col("_n") > 0)]
    rows += [_row(order_base + 1 + i, checks.name, "not_null", c, F.col(f"_null{i}"),
                  F.col(f"_null{i}") == 0) for i, c in enumerate(checks.not_null)]
    base = order_base + 1 + len(checks.not_null)
    rows += [_row(base + i, checks.name, "max_length", c, F.col(f"_long{i}"), F.col(f"_long{i}") == 0)
             for i, (c, _) in enumerate(checks.max_length)]
    report = counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    if checks.key:
        dupes = (df.groupBy(*[F.col(f"`{k}`") for k in checks.key]).agg(F.count(F.lit(1)).alias("_c"))
                 .where(F.col("_c") > 1).agg(F.count(F.lit(1)).alias("_d")))
        unique = dupes.select(F.explode(F.array(_row(
            base + len(checks.max_length), checks.name, "unique", ",".join(checks.key),
            F.col("_d"), F.col("_d") == 0))).alias("r")).select("r.*")
        report = report.unionByName(unique)
    return report


def quality_report(tables: Sequence[TableChecks]) -> DataFrame:
    """All checks of all tables, in a stable order (``_order`` column kept for gating)."""
    parts = [table_report(t, 1000 * i) for i, t in enumerate(tables)]
    return reduce(lambda a, b: a.unionByName(b), parts)


def gate(report: DataFrame) -> None:
    """Raise ``DataQualityError`` naming the first failing check of a materialised report.

    The report holds one row per check (a few per table), so it is small
    enough to bring to the driver.
    """
    failed = report.where(~F.col("passed")).orderBy("_order").limit(1).collect()
    if failed:
        r = failed[0]
        column = f" on {r['column_name']}" if r["column_name"] is not None else ""
        raise DataQualityError(
            f"quality check {r['check_name']}{column} failed for table {r['table_name']}: "
            f"observed {r['observed']}")


def check_not_empty(tables: Sequence[TableChecks]) -> DataFrame:
    """Row count of each table and whether it is non-empty."""
    return quality_report([TableChecks(t.name, t.df, (), ()) for t in tables]) \
        .where(F.col("check_name") == "not_empty")
