"""Writers and table-level load policies.

File sinks write whole datasets (many part files, one per task); catalog
sinks create external tables at a given location so the data lives in the
shared folder, not in a machine-local warehouse directory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starforge.specs import TableSpec


def parquet_sink(df: DataFrame, path: str) -> None:
    """Overwrite an unpartitioned Parquet dataset."""
    df.write.mode("overwrite").parquet(path)


def parquet_partitioned_sink(df: DataFrame, path: str, partition_by: Sequence[str], gathered: bool = False) -> None:
    """Overwrite a Parquet dataset partitioned by ``partition_by``.

    Rows are rebalanced on the partition columns first, so each output
    directory gets a few well-sized files instead of one per task, while
    adaptive execution still splits a hot partition value over several tasks.
    Rows that are ``gathered`` already, in the order of these columns, stay where they are.
    """
    ((df if gathered else df.hint("rebalance", *partition_by)).write.mode("overwrite")
     .partitionBy(*partition_by).parquet(path))


def json_sink(df: DataFrame, path: str) -> None:
    """Overwrite a JSON-lines dataset (null fields are left out of each record)."""
    df.write.mode("overwrite").option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSS").json(path)


def csv_quoted_sink(df: DataFrame, path: str) -> None:
    """Overwrite a CSV dataset with a header line and every field quoted.

    Inner quotes are doubled; leading and trailing spaces are kept as written.
    Null and the empty string are both written as ``""``.
    """
    (df.write.mode("overwrite")
     .option("header", "true")
     .option("quoteAll", "true")
     .option("quote", '"')
     .option("escape", '"')
     .option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false")
     .csv(path))


def create_namespace(spark: SparkSession, namespace: str, location: str) -> None:
    """Create ``namespace`` (stored under ``location``) unless it exists."""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}` LOCATION '{location}'")


def reset_tables(spark: SparkSession, namespace: str, specs: Sequence[TableSpec],
                 location: str, drop_first: bool = True) -> None:
    """Create a model's empty typed tables in ``namespace``, dropping old ones first.

    Tables are external, stored below ``location``; dropping one removes its
    catalog entry only.
    """
    create_namespace(spark, namespace, f"{location}/{namespace}.db")
    for spec in specs:
        name = f"`{namespace}`.`{spec.name}`"
        if drop_first:
            spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.createTable(f"{namespace}.{spec.name}", path=f"{location}/{spec.name}",
                                  source="parquet", schema=spec.schema)


def replace_table(spark: SparkSession, df: DataFrame, name: str, path: str,
                  partition_by: Sequence[str] = ()) -> DataFrame:
    """Replace table ``name`` with ``df``, stored at ``path``; returns the stored table."""
    writer = df.write.mode("overwrite").format("parquet").option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    writer.saveAsTable(name)
    return spark.table(name)


def align_to(df: DataFrame, target_columns: Sequence[str]) -> DataFrame:
    """Reorder (and restrict) ``df``'s columns to the target's column order."""
    missing = [c for c in target_columns if c not in df.columns]
    if missing:
        raise ValueError(f"batch lacks target columns {missing}")
    return df.select(*[F.col(f"`{c}`") for c in target_columns])


def append_table(spark: SparkSession, df: DataFrame, name: str) -> None:
    """Append ``df`` to table ``name``, matching columns to the target by name.

    ``insertInto`` is positional, so columns are aligned to the target's
    order first.  Appending twice duplicates rows.
    """
    df_aligned = align_to(df, spark.table(name).columns)
    df_aligned.write.insertInto(name)


#: Rows in a bucket of a stored table.
ROWS_PER_BUCKET = 2_000_000


def bucket_count(spark: SparkSession, rows: int) -> int:
    """Buckets for a table of at most ``rows`` rows, within what the session allows."""
    most = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    return min(rows // ROWS_PER_BUCKET + 1, most)


def bucket_of(column: str, buckets: int) -> Column:
    """The bucket in which a table bucketed on ``column`` keeps a row."""
    return F.pmod(F.hash(column), F.lit(buckets))


def colocated_layout(spark: SparkSession, df: DataFrame, name: str, path: str,
                     bucket_by: str | None, buckets: int, sort_by: Sequence[str],
                     looked_up_by: Sequence[str] = ()) -> DataFrame:
    """Store ``df`` as a table bucketed on ``bucket_by`` and sorted within buckets.

    Two tables bucketed on the same key with the same bucket count join
    without a shuffle.  Without ``bucket_by`` the table is only sorted within
    its files.  Callers rebalance ``df`` on the bucket column first (a
    ``rebalance`` hint) or gather it in ranges of ``bucket_of``, so each bucket gets few files while adaptive
    execution can still split a hot key's rows over several writing tasks.
    Columns in ``looked_up_by`` get Bloom filters, which tell a lookup which
    parts of a file can't hold its key.
    """
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    if bucket_by:
        writer = df.write.mode("overwrite").format("parquet").option("path", path) \
            .bucketBy(buckets, bucket_by).sortBy(*sort_by)
    else:
        writer = df.sortWithinPartitions(*sort_by).write.mode("overwrite") \
            .format("parquet").option("path", path)
    for column in looked_up_by:
        writer = writer.option(f"parquet.bloom.filter.enabled#{column}", "true").option("parquet.bloom.filter.adaptive.enabled", "true")
    writer.saveAsTable(name)
    return spark.table(name)


def open_bucketed(spark: SparkSession, schema: StructType, name: str, path: str, bucket_by: str, buckets: int,
                  sort_by: Sequence[str]) -> DataFrame:
    """The table that ``colocated_layout`` stored at ``path``, known as ``name`` in this session, too."""
    if not spark.catalog.tableExists(name):
        quoted = lambda columns: ", ".join(f"`{c}`" for c in columns)
        spark.sql(f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet CLUSTERED BY ({quoted([bucket_by])}) "
                  f"SORTED BY ({quoted(sort_by)}) INTO {buckets} BUCKETS LOCATION '{path}'")
    return spark.table(name)


def keyed_layout(spark: SparkSession, df: DataFrame, name: str, path: str,
                 partition_key: Sequence[str], clustering: Sequence[str],
                 buckets: int) -> DataFrame:
    """Store a query table laid out for lookups by its partition key.

    Rows are bucketed on the first partition-key column (one bucket column
    lets an equality lookup read a single bucket) and sorted by the whole
    partition key, then the clustering columns, inside each bucket.
    """
    return colocated_layout(spark, df, name, path, partition_key[0], buckets,
                            [*partition_key, *clustering], [*partition_key, *clustering])
