"""Tables that change together, kept as versions in one commit log.

A load first writes its files into new folders and then adds one entry to the log that
names every table's files. Readers take all tables from one entry, so they see either the
whole load or nothing of it, and can still read earlier versions. A merge replaces only
the files of the key ranges that its batch touches; the new version shares the others.

One writer at a time may add versions to a folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import LongType, StructField, StructType

ENTRY = "version INT, table_name STRING, fields STRING, key_range BIGINT, path STRING"
RANGE = "_key_range"
#: Range of rows without a key.
NO_KEY = -1 << 62


@dataclass
class Files:
    """A table's columns and the folders of its key ranges (one under ``None`` if it isn't cut into ranges)."""

    schema: StructType
    folders: dict[int | None, str]


def read_if_written(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame | None:
    """The Parquet dataset at ``path``, or None if nothing was written there; any other fault is raised."""
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):  # not written, or no rows yet
            raise
        return None


class TableVersions:
    """The versions of a group of tables below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.log = f"{self.root}/_commits"

    def newest(self) -> int:
        """Number of the newest version, 0 before the first one."""
        log = read_if_written(self.spark, self.log, ENTRY)
        return (log.agg(F.max("version")).first()[0] or 0) if log is not None else 0

    def files(self, version: int | None = None) -> dict[str, Files]:
        """Where each table of a version (by default the newest) lies."""
        log = read_if_written(self.spark, self.log, ENTRY)
        if log is None:
            return {}
        version = self.newest() if version is None else version
        tables: dict[str, Files] = {}
        for row in log.where(F.col("version") == version).collect():  # one row for each table and key range
            files = tables.setdefault(row["table_name"], Files(StructType.fromDDL(row["fields"]), {}))
            if row["path"] is not None:
                files.folders[row["key_range"]] = row["path"]
        if not tables:
            raise ValueError(f"no version {version} below {self.root}")
        return tables

    def _open(self, files: Files) -> DataFrame:
        if not files.folders:
            return self.spark.createDataFrame([], files.schema)
        return self.spark.read.schema(files.schema).parquet(*files.folders.values())

    def tables(self, version: int | None = None) -> dict[str, DataFrame]:
        """All tables of one version (by default the newest), by name."""
        return {name: self._open(files) for name, files in self.files(version).items()}

    def commit(self, tables: Mapping[str, Files]) -> int:
        """Publish a version that consists of ``tables``, whose files are complete; returns its number."""
        version = self.newest() + 1
        rows = []
        for name, files in tables.items():
            fields = files.schema.toDDL()
            rows.append((version, name, fields, None, None))
            rows += [(version, name, fields, key_range, path) for key_range, path in files.folders.items()]
        self.spark.createDataFrame(rows, ENTRY).coalesce(1).write.mode("append").parquet(self.log)
        return version

    def new_folder(self) -> str:
        """A new folder for the files of a load."""
        return f"{self.root}/load-{uuid.uuid4().hex}"

    def publish(self, tables: Mapping[str, DataFrame]) -> int:
        """Write ``tables`` and publish them together; tables not named stay as they are."""
        folder, written = self.new_folder(), self.files()
        for name, df in tables.items():
            df.write.parquet(f"{folder}/{name}")
            written[name] = Files(df.schema, {None: f"{folder}/{name}"})
        return self.commit(written)

    def restore(self, version: int) -> int:
        """Publish an earlier version again; its files are shared, not copied."""
        return self.commit(self.files(version))

    def row_counts(self) -> DataFrame:
        """``version, table_name, row_count, is_current`` for every table of every version."""
        newest, counts = self.newest(), self.spark.createDataFrame([], "version INT, table_name STRING, row_count BIGINT")
        for version in range(1, newest + 1):
            for name, df in self.tables(version).items():
                counts = counts.union(df.agg(F.lit(version), F.lit(name), F.count("*")))
        return counts.withColumn("is_current", F.col("version") == newest)

    def merge(self, table: str, batch: DataFrame, batch_range: Column, stored_range: Column,
              fold: Callable[[DataFrame | None, DataFrame], DataFrame]) -> int:
        """Fold ``batch`` into ``table``, rewriting only the key ranges that it touches.

        ``batch_range`` and ``stored_range`` number the range of a batch row's and a
        stored row's key. ``fold(stored, batch)`` gets the stored rows of the touched
        ranges (None at the first merge) and returns what they become; it must not
        make rows of other ranges. A range without rows left has no files. Rows are
        written where they lie, so stored ones aren't shuffled; ``fold`` should gather new ones by range.
        """
        known = self.files()
        # ranges are few: each stands for a folder of the table
        touched = {row[0] for row in batch.select(F.coalesce(batch_range.cast("bigint"), F.lit(NO_KEY))).distinct().collect()}
        before = known.get(table)
        stored = None
        if before is not None:
            stored = self._open(Files(before.schema, {r: p for r, p in before.folders.items() if r in touched}))
        merged, folder = fold(stored, batch), f"{self.new_folder()}/{table}"
        (merged.withColumn(RANGE, F.coalesce(stored_range.cast("bigint"), F.lit(NO_KEY)))
         .write.partitionBy(RANGE).parquet(folder))
        written = read_if_written(self.spark, folder, StructType([*merged.schema.fields, StructField(RANGE, LongType())]))
        ranges = {row[0] for row in written.select(RANGE).distinct().collect()} if written is not None else set()
        if ranges - touched:
            raise ValueError(f"the merge made rows of key ranges that its batch doesn't touch: {sorted(ranges - touched)[:5]}")
        kept = {r: p for r, p in before.folders.items() if r not in touched} if before is not None else {}
        known[table] = Files(merged.schema, kept | {r: f"{folder}/{RANGE}={r}" for r in ranges})
        return self.commit(known)
