"""Decoding binary SAS7BDAT arrival extracts as a Spark job.

Files are read with the ``binaryFile`` source, from any store that Spark can
read; Spark gives each large extract its own task and packs small ones
together.  Tasks decode their files in bounded chunks with ``mapInPandas``.
The default decoder is ``pandas.read_sas``; any callable
``bytes -> iterable of pandas DataFrames`` can stand in for it.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

Decoder = Callable[[bytes], Iterable]


def read_sas_chunks(content: bytes, chunk_rows: int = 100_000):
    """Decode one SAS7BDAT file in chunks of ``chunk_rows`` rows, in the encoding that its header names."""
    import pandas as pd

    with pd.read_sas(io.BytesIO(content), format="sas7bdat", chunksize=chunk_rows, encoding="infer") as reader:
        yield from reader


def sas_extract_decode(spark: SparkSession, path: str, schema: StructType,
                       decoder: Decoder = read_sas_chunks) -> DataFrame:
    """Rows of every extract at any depth below ``path`` (a folder or glob), typed by ``schema``, plus ``source_file``.

    Columns are matched by name: those missing from a file come out null, extra
    ones are dropped.  Missing numbers and all-blank texts become null.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
             .select("path", "content"))
    out_schema = StructType([*schema.fields, StructField("source_file", StringType())])
    names = [f.name for f in schema.fields]

    def decode(batches: Iterator) -> Iterator:
        import pandas as pd

        for batch in batches:
            for file, content in zip(batch["path"], batch["content"]):
                for chunk in decoder(content):
                    frame = pd.DataFrame({n: chunk[n] if n in chunk else None for n in names}, index=chunk.index)
                    frame["source_file"] = file
                    yield frame

    decoded = files.mapInPandas(decode, out_schema)
    return decoded.select(*[F.nanvl(F.col(f.name), F.lit(None).cast("double")).alias(f.name)
                            if isinstance(f.dataType, DoubleType) else F.col(f.name)
                            for f in out_schema.fields])
