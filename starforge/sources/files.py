"""File sources: JSON trees and globs, staged JSON, CSV folders, partitioned Parquet.

Every reader takes a declared schema, so no pass is spent on inference and a
column never changes type between runs.  Records keep where they came from:
``source_file`` (path below the scanned root) and ``line_no`` (0-based record
position in its file), recovered from the scan itself so that "first" and
"last" are defined without trusting directory-listing order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

#: Names of JSON files, compressed ones too.
JSON_FILES = "*.{json,json.gz}"


def _strip_scheme(path: str) -> str:
    for prefix in ("file://", "file:"):
        if path.startswith(prefix):
            return path[len(prefix):]
    return path


def with_source_position(df: DataFrame, root: str) -> DataFrame:
    """Add ``source_file`` and ``line_no`` to rows fresh off a file scan.

    Within one file split, rows leave the reader in file order and
    ``monotonically_increasing_id`` numbers them consecutively, so a record's
    position is the rows of earlier splits of its file plus its distance from
    the first row of its own split.  The split table is tiny (one row per
    file block), so no file is ever gathered into a single task.
    """
    root_path = _strip_scheme(root).rstrip("/")
    path = F.col("_metadata.file_path")
    tagged = df.select(
        "*",
        path.alias("_sf_path"),
        F.col("_metadata.file_block_start").alias("_sf_block"),
        F.monotonically_increasing_id().alias("_sf_row"),
    )
    blocks = tagged.groupBy("_sf_path", "_sf_block").agg(
        F.min("_sf_row").alias("_sf_first"), F.count(F.lit(1)).alias("_sf_n"))
    earlier = Window.partitionBy("_sf_path").orderBy("_sf_block").rowsBetween(
        Window.unboundedPreceding, -1)
    blocks = blocks.select(
        "_sf_path", "_sf_block", "_sf_first",
        F.coalesce(F.sum("_sf_n").over(earlier), F.lit(0)).alias("_sf_offset"))
    relative = F.substring(
        F.col("_sf_path"),
        F.instr(F.col("_sf_path"), F.lit(root_path + "/")) + F.lit(len(root_path) + 1),
        1 << 30)
    return (tagged.join(blocks, ["_sf_path", "_sf_block"])
            .withColumn("source_file", relative)
            .withColumn("line_no", (F.col("_sf_offset") + F.col("_sf_row")
                                    - F.col("_sf_first")).cast("int"))
            .drop("_sf_path", "_sf_block", "_sf_row", "_sf_first", "_sf_offset"))


def json_tree_scan(spark: SparkSession, root: str, schema: StructType,
                   mode: str = "FAILFAST", with_position: bool = True) -> DataFrame:
    """Read every ``*.json`` or ``*.json.gz`` file at any depth below ``root`` as JSON lines.

    ``mode='FAILFAST'`` makes a malformed record fail the job instead of
    silently turning into nulls.
    """
    df = (spark.read.schema(schema)
          .option("recursiveFileLookup", "true")
          .option("pathGlobFilter", JSON_FILES)
          .option("mode", mode)
          .json(root))
    return with_source_position(df, root) if with_position else df


def json_glob_scan(spark: SparkSession, pattern: str,
                   schema: StructType | None = None) -> DataFrame:
    """Read the JSON files matching a fixed-depth glob (any Hadoop filesystem URI).

    Without ``schema`` the schema is inferred, which costs an extra pass.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(pattern)


def json_stage_by_name(spark: SparkSession, path: str, target: StructType) -> DataFrame:
    """Stage JSON into ``target``'s columns, matching keys to column names exactly.

    Keys absent from a record give nulls, keys without a column are dropped,
    and values are read straight into the declared types.  A malformed record
    or a value of another type fails the load.
    """
    return (spark.read.schema(target).option("mode", "FAILFAST")
            .option("recursiveFileLookup", "true")
            .json(path)
            .select(*[F.col(f"`{f.name}`") for f in target.fields]))


def read_json_paths(spark: SparkSession, paths_file: str) -> list[str]:
    """The JSONPath expressions of a paths file, in file order.

    Accepts one path per line or the ``{"jsonpaths": [...]}`` document form.
    The file lists one path per target column, so it is small by design.
    """
    import json

    text = "\n".join(r.value for r in spark.read.text(paths_file, wholetext=True).collect())
    text = text.strip()
    if text.startswith("{"):
        return list(json.loads(text)["jsonpaths"])
    return [line.strip() for line in text.splitlines() if line.strip()]


def json_stage_by_paths(spark: SparkSession, path: str, target: StructType,
                        json_paths: list[str]) -> DataFrame:
    """Stage JSON lines where the i-th JSONPath fills the i-th target column.

    Each line is parsed once.  A path that a record lacks gives null; a
    malformed record or a value that doesn't fit its column fails the load.
    """
    if len(json_paths) != len(target.fields):
        raise ValueError(
            f"{len(json_paths)} JSON paths for {len(target.fields)} target columns")
    lines = (spark.read.option("recursiveFileLookup", "true")
             .option("pathGlobFilter", JSON_FILES).text(path))
    parsed = lines.where(F.trim(F.col("value")) != "").select(F.parse_json("value").alias("record"))
    return parsed.select(*[F.variant_get("record", json_path, field.dataType.simpleString()).alias(field.name)
                           for json_path, field in zip(json_paths, target.fields)])


def text_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line of the text files at any depth below ``root``: ``file_name, line_no, line``.

    Line ends of any kind (LF, CR LF) are not part of ``line``.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(root)
    return with_source_position(lines, root).select(
        F.col("source_file").alias("file_name"), "line_no", F.col("value").alias("line"))


def csv_multi_scan(spark: SparkSession, root: str, fields: list[str]) -> DataFrame:
    """Read a folder tree of UTF-8 CSV files with a header line, all fields as text.

    A field in double quotes may hold commas, and a doubled quote inside it
    stands for one quote; whitespace is kept as written.
    """
    schema = StructType([StructField(name, StringType()) for name in fields])
    return (spark.read.schema(schema)
            .option("header", "true")
            .option("quote", '"')
            .option("escape", '"')
            .option("recursiveFileLookup", "true")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .csv(root))


def csv_delimited_scan(spark: SparkSession, path: str, schema: StructType,
                       sep: str = ";") -> DataFrame:
    """Read delimiter-separated text with a header; columns keep the declared (text) types."""
    return (spark.read.schema(schema)
            .option("header", "true")
            .option("sep", sep)
            .option("escape", '"')
            .csv(path))


def parquet_partitioned_scan(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Re-read a partitioned Parquet dataset with partition column types pinned.

    Partition values live in directory names; the declared schema keeps them
    from being re-inferred (``year`` stays an INT, a code stays text).
    """
    return spark.read.schema(schema).parquet(path)


def source_date(source_file: Column | str) -> Column:
    """The ``yyyy-mm-dd`` date embedded in a file name, as a DATE (null if absent)."""
    col = F.col(source_file) if isinstance(source_file, str) else source_file
    text = F.regexp_extract(col, r"(\d{4}-\d{2}-\d{2})", 1)
    return F.when(text != "", F.to_date(text, "yyyy-MM-dd"))
