"""Intermediate tables written once to the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starforge.session import run_folder


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet below ``spark.checkpoint.dir`` and read it back.

    Later steps start from the files, so a lost executor costs no recomputation
    and values such as partition numbers stay as they were written.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
