"""Arrivals queries over ``arrival_records``, ``city_census`` and ``label_lines``.

Every function takes ``(spark, data_dir)``.  The whole job
(``arrivals_star_load``) cleans once, hands the cleaned rows off as JSON
lines, stages them back by field name, replaces the six star tables and
gates them on quality checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge import specs
from starforge.operators.versions import TableVersions
from starforge.operators.quality import TableChecks, gate, quality_report
from starforge.operators.sinks import json_sink, replace_table, reset_tables
from starforge.plans.arrivals import tables
from starforge.session import run_folder
from starforge.sources.files import json_stage_by_name
from starforge.operators.joins import BROADCAST_ROW_LIMIT
from starforge.sources.labels import catalog_is_small, label_catalog
from starforge.sources.tables import read_table


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "arrival_records")


def census(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "city_census")


def line_catalog(lines: DataFrame) -> tables.CodeCatalog:
    """The catalogue in the lines of label files, with its size bounded once."""
    return tables.CodeCatalog(label_catalog(lines), catalog_is_small(lines, BROADCAST_ROW_LIMIT))


def catalog(spark: SparkSession, data_dir: str) -> tables.CodeCatalog:
    """The code-label catalogue, with its size bounded once for the whole query."""
    return line_catalog(read_table(spark, data_dir, "label_lines"))


def label_catalog_build(spark, data_dir):
    """Every entry of every value block of the label files, with validity."""
    return label_catalog(read_table(spark, data_dir, "label_lines"))


def arrival_extract_read(spark, data_dir):
    """All arrival extracts with decoder NaN turned into null."""
    return tables.arrival_extract_read(records(spark, data_dir))


def arrival_null_profile(spark, data_dir):
    """Null and NaN counts of every arrival column, in one pass."""
    from starforge.operators.transforms import null_profile
    return null_profile(records(spark, data_dir))


def country_decode(spark, data_dir):
    """Each arrival's residence country label, else 'Other'."""
    return tables.country_decode(records(spark, data_dir), catalog(spark, data_dir))


def port_validate(spark, data_dir):
    """Each arrival's port code if valid, else 'Other'."""
    return tables.port_validate(records(spark, data_dir), catalog(spark, data_dir))


def arrival_code_decode(spark, data_dir):
    """Each arrival's dates and travel-mode and visit-purpose labels."""
    return tables.arrival_code_decode(records(spark, data_dir))


def clean_arrivals(spark, data_dir):
    """Cleaned air arrivals numbered 1..N."""
    return tables.clean_arrivals(records(spark, data_dir), catalog(spark, data_dir))


def city_port_match(spark, data_dir):
    """Each census city with the first valid port of its state naming it."""
    return tables.city_port_match(census(spark, data_dir), catalog(spark, data_dir))


def clean_demographics(spark, data_dir):
    """Cleaned census rows with counts parsed and a port attached."""
    return tables.clean_demographics(census(spark, data_dir), catalog(spark, data_dir))


def immigrant(spark, data_dir):
    """The arrivals hub table."""
    return tables.immigrant(clean_arrivals(spark, data_dir))


def immigrant_stats(spark, data_dir):
    """Per-arrival traveller attributes."""
    return tables.immigrant_stats(clean_arrivals(spark, data_dir))


def arrival_info(spark, data_dir):
    """Per-arrival travel details."""
    return tables.arrival_info(clean_arrivals(spark, data_dir))


def arrival_dates(spark, data_dir):
    """Distinct arrival dates with their records' year and month."""
    return tables.arrival_dates(_air(spark, data_dir))


def _cleaned(spark, data_dir):
    """Cleaned census rows and cleaned arrivals without surrogate ids, sharing one parsed code catalogue."""
    codes = catalog(spark, data_dir)
    return (tables.clean_demographics(census(spark, data_dir), codes),
            tables.cleaned_air_arrivals(records(spark, data_dir), codes))


def _air(spark, data_dir):
    """Cleaned arrivals without surrogate ids."""
    return tables.cleaned_air_arrivals(records(spark, data_dir), catalog(spark, data_dir))


def city_population(spark, data_dir):
    """Population figures of cities whose port received arrivals."""
    return tables.city_population(*_cleaned(spark, data_dir))


def city_demographics(spark, data_dir):
    """People per population group in cities whose port received arrivals."""
    return tables.city_demographics(*_cleaned(spark, data_dir))


def city_makeup_by_visitor_type(spark, data_dir):
    """City population groups against visitor types arriving at the city's port."""
    return tables.city_makeup_by_visitor_type(*_cleaned(spark, data_dir))


def arrivals_by_destination_age_visitor(spark, data_dir):
    """Arrivals per state of residence, age and visitor type."""
    return tables.arrivals_by_destination_age_visitor(_air(spark, data_dir))


def arrivals_by_port_month(spark, data_dir):
    """Arrivals and distinct origin countries per port and arrival month."""
    return tables.arrivals_by_port_month(_air(spark, data_dir))


def approx_age_quantiles_by_port(spark, data_dir):
    """Exact count and approximate median and 90th-percentile age per port."""
    return tables.approx_age_quantiles_by_port(_air(spark, data_dir))


def hand_off(spark: SparkSession, df: DataFrame, path: str, target) -> DataFrame:
    """Write ``df`` as JSON lines at ``path`` (overwriting) and stage it back typed by field name."""
    json_sink(df, path)
    return json_stage_by_name(spark, path, target)


def arrivals_json_handoff(spark, data_dir):
    """Cleaned arrivals written as JSON lines and staged back into the typed clean-arrivals shape."""
    out = run_folder(spark, "arrivals_json_handoff")
    return hand_off(spark, clean_arrivals(spark, data_dir), f"{out}/handoff/immigration",
                    specs.CLEAN_ARRIVALS.schema)


def arrival_star_checks(stored: dict[str, DataFrame]) -> list[TableChecks]:
    """Non-empty, key filled and key unique for each of the six arrival tables.

    Keys are the tables' declared keys.  ``arrival_dates`` is keyed by date
    and the record's year and month, because a record extracted late gives
    its date a second (year, month) row.
    """
    return [TableChecks(spec.name, stored[spec.name], spec.key, spec.key)
            for spec in specs.ARRIVALS_STAR]


def build_arrivals_star(spark: SparkSession, arrivals: DataFrame, cities: DataFrame, codes: tables.CodeCatalog,
                        out: str, namespace: str = "arrivals") -> dict[str, DataFrame]:
    """Clean once, hand off, stage back, and replace the six arrival tables; returns them stored."""
    clean = hand_off(spark, tables.clean_arrivals(arrivals, codes), f"{out}/handoff/immigration",
                     specs.CLEAN_ARRIVALS.schema)
    demo = hand_off(spark, tables.clean_demographics(cities, codes), f"{out}/handoff/demographics",
                    specs.CLEAN_DEMOGRAPHICS.schema)
    reset_tables(spark, namespace, specs.ARRIVALS_STAR, f"{out}/tables", drop_first=True)
    builders = {
        "immigrant": tables.immigrant(clean),
        "immigrant_stats": tables.immigrant_stats(clean),
        "arrival_info": tables.arrival_info(clean),
        "arrival_dates": tables.arrival_dates(clean),
        "city_population": tables.city_population(demo, clean),
        "city_demographics": tables.city_demographics(demo, clean),
    }
    return {name: replace_table(spark, df, f"`{namespace}`.`{name}`", f"{out}/tables/{name}")
            for name, df in builders.items()}


def check_arrivals_star(spark: SparkSession, stored: dict[str, DataFrame], out: str) -> DataFrame:
    """Write the report of every check, then fail if any check failed; returns the report."""
    quality_report(arrival_star_checks(stored)).write.parquet(f"{out}/_quality")
    report = spark.read.parquet(f"{out}/_quality")
    gate(report)
    return report.drop("_order")


def _inputs(spark, data_dir):
    return records(spark, data_dir), census(spark, data_dir), catalog(spark, data_dir)


def arrivals_quality_gate(spark, data_dir):
    """Build the six arrival tables, report every check, then fail if any check failed."""
    out = run_folder(spark, "arrivals_quality_gate")
    return check_arrivals_star(spark, build_arrivals_star(spark, *_inputs(spark, data_dir), out), out)


def arrivals_star_load(spark, data_dir):
    """Whole job: clean, hand off, load the six tables by replacement, gate; returns the hub table."""
    out = run_folder(spark, "arrivals_star_load")
    stored = build_arrivals_star(spark, *_inputs(spark, data_dir), out)
    check_arrivals_star(spark, stored, out)
    return stored["immigrant"]


def stay_length_by_origin(spark, data_dir):
    """How long air travellers stay, per country of residence and visitor type."""
    return tables.stay_length_by_origin(_air(spark, data_dir))


#: Record ids in a key range of the stored air arrivals; ids are unique, so a range holds no more rows.
ID_RANGE = 4_000_000


def refresh_air_arrivals(store: TableVersions, extracts: DataFrame, codes, id_range: int = ID_RANGE) -> int:
    """Fold newer extracts into the stored ``air_arrivals``, rewriting only the id ranges they touch."""
    stored_range = F.floor(F.col("immigration_id") / id_range)
    return store.merge("air_arrivals", extracts, F.floor(F.col("cicid").cast("bigint") / id_range), stored_range,
                       lambda stored, batch: tables.fold_in_extracts(stored, batch, codes, stored_range))


def monthly_arrivals_refresh(spark, data_dir):
    """Fold the extracts into a stored table of air arrivals month by month; returns the table.

    The month is the yyyy-mm in ``source_file``.  A month's result is
    published once it is written whole, and only that month's files are read.
    """
    store = TableVersions(spark, run_folder(spark, "monthly_arrivals_refresh"))
    extracts, codes = records(spark, data_dir), catalog(spark, data_dir)
    month = F.regexp_extract("source_file", r"(\d{4}-\d{2})", 1)
    # the range of file names lets the scan skip the other months' data
    months = (extracts.groupBy(month.alias("month"))
              .agg(F.min("source_file").alias("first"), F.max("source_file").alias("last")).orderBy("month").collect())
    for m in months:
        refresh_air_arrivals(store, extracts.where(F.col("source_file").between(m["first"], m["last"]) & (month == m["month"])), codes)
    return store.tables()["air_arrivals"]


def overstays_by_origin(spark, data_dir, as_of: str = "2016-12-31"):
    """How many air travellers stayed longer than they were allowed to, by country of residence and visitor type."""
    return tables.overstays_by_origin(records(spark, data_dir), catalog(spark, data_dir), as_of)


def makeup_visitor_correlation(spark, data_dir):
    """Whether a city's demographic make-up goes with its type of visitors."""
    codes = catalog(spark, data_dir)
    return tables.makeup_visitor_correlation(tables.clean_demographics(census(spark, data_dir), codes),
                                             tables.cleaned_air_arrivals(records(spark, data_dir), codes))
