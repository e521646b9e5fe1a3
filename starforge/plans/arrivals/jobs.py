"""The arrivals job over raw files: binary extracts, the city census and the code labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge import specs
from starforge.operators.sinks import parquet_sink
from starforge.plans.arrivals.queries import build_arrivals_star, check_arrivals_star, line_catalog
from starforge.sources.files import csv_delimited_scan, text_lines
from starforge.sources.sas import sas_extract_decode


def arrivals_load_from_files(spark: SparkSession, extracts: str, census: str, labels: str, out: str) -> DataFrame:
    """Replace the six arrival tables from raw files and check them; returns ``immigrant_stats``.

    ``extracts`` and ``labels`` are folders of SAS7BDAT and label text files,
    ``census`` is the city census with ``;`` between fields.  Extracts and
    labels are read once and stored, since several tables need them.
    """
    parquet_sink(sas_extract_decode(spark, extracts, specs.ARRIVAL_RECORD), f"{out}/extracts")
    parquet_sink(text_lines(spark, labels), f"{out}/label_lines")
    stored = build_arrivals_star(spark, spark.read.parquet(f"{out}/extracts"),
                                 csv_delimited_scan(spark, census, specs.CITY_CENSUS),
                                 line_catalog(spark.read.parquet(f"{out}/label_lines")), out)
    check_arrivals_star(spark, stored, out)
    return stored["immigrant_stats"]
