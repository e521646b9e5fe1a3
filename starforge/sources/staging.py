"""Staging of JSON lines that sets unreadable lines aside instead of failing at the first one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import StringType, StructField, StructType

from starforge.operators.versions import Files, TableVersions, read_if_written
from starforge.sources.files import text_lines
from starforge.specs import schema_of

#: Lines set aside: where they stood, why (``malformed``, or ``type`` with the field concerned), and their text.
REJECTS = schema_of("source_file STRING, line_no INT, reason STRING, field STRING, line STRING")
POSITION = schema_of("source_file STRING, line_no INT")


class TooManyRejects(ValueError):
    """A load set more lines aside than it may."""


def _parsed(line: str, fields: list[StructField]) -> Column:
    """``row``, the line's values; ``whole``, set if the line is one JSON value; ``bad``, set if anything didn't fit.

    The line is read inside an object with another field behind it, so text after the record is noticed.
    """
    schema = StructType([StructField("row", StructType(fields)), StructField("whole", StringType()), StructField("bad", StringType())])
    return F.from_json(F.concat(F.lit('{"row":'), line, F.lit(',"whole":"yes"}')), schema,
                       {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "bad"})


def read_or_reject(lines: DataFrame, target: StructType) -> DataFrame:
    """Lines (``source_file, line_no, line``) as ``target``'s columns, with ``reason`` and ``field`` where that fails.

    A line is rejected if it isn't one complete JSON object, or for the first field in
    ``target``'s order whose value has another type. Keys match column names exactly; missing
    ones give null.
    """
    parsed = lines.withColumn("parsed", _parsed("line", target.fields))
    whole = F.col("parsed.whole").isNotNull() & F.startswith(F.ltrim("line"), F.lit("{"))
    misfit = F.coalesce(*(F.when(_parsed("line", [f])["bad"].isNotNull(), F.lit(f.name)) for f in target.fields))
    reason = F.when(~F.coalesce(whole, F.lit(False)), "malformed").when(F.col("parsed.bad").isNotNull(), "type")
    return (parsed.withColumn("reason", reason).withColumn("field", F.when(F.col("reason") == "type", misfit))
            .select("source_file", "line_no", "reason", "field", F.when(F.col("reason").isNotNull(), F.col("line")).alias("line"),
                    *(F.col(f"parsed.row.`{f.name}`").alias(f.name) for f in target.fields)))


def stage_with_rejects(store: TableVersions, root: str, target: StructType, table: str, max_rejects: int | None = None) -> DataFrame:
    """Stage the JSON lines of all files below ``root`` as ``table``; returns the lines set aside.

    Each line is parsed and written once. The staged rows and the rejects (table
    ``<table>_rejects``) are published together. With more than ``max_rejects`` rejects
    only these are published, the staged table stays as it was, and ``TooManyRejects`` is raised.
    """
    folder, spark = f"{store.new_folder()}/{table}", store.spark
    lines = text_lines(spark, root).withColumnRenamed("file_name", "source_file")
    read_or_reject(lines, target).withColumn("rejected", F.col("reason").isNotNull()).write.partitionBy("rejected").parquet(folder)
    counts = {row["rejected"]: row["n"] for row in _by_outcome(store, folder)}
    tables = store.files()
    parts = {table: (StructType([*POSITION.fields, *target.fields]), False), f"{table}_rejects": (REJECTS, True)}
    too_many = max_rejects is not None and counts.get(True, 0) > max_rejects
    for name, (schema, rejected) in parts.items():
        if rejected or not too_many:
            tables[name] = Files(schema, {None: f"{folder}/rejected={str(rejected).lower()}"} if rejected in counts else {})
    store.commit(tables)
    if too_many:
        raise TooManyRejects(f"{counts[True]} lines below {root} can't be read; {max_rejects} are allowed")
    return store.tables()[f"{table}_rejects"]


def _by_outcome(store: TableVersions, folder: str) -> list:
    written = read_if_written(store.spark, folder, "rejected BOOLEAN")
    return written.groupBy("rejected").agg(F.count("*").alias("n")).collect() if written is not None else []
