"""Cleaning arrival records and city census rows, and the six arrivals star tables.

Code lists (countries, ports) come from the label catalogue and are joined,
not looked up in Python; fixed code sets (travel mode, visit purpose) are
literal maps.  Arrival rows keep ``(source_file, immigration_id)`` as their
identity: a record re-extracted in a later month is a separate row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions.codes import decode_travel_mode, decode_visit_purpose
from starforge.functions.text import is_missing, nan_to_null
from starforge.functions.time import sas_days_to_date
from starforge.operators.joins import (BROADCAST_ROW_LIMIT, decode_lookup, destination_semi_join, substring_first_match,
                                       validate_domain)
from starforge.operators.keys import dense_row_id
from starforge.operators.transforms import keep_one_per_key
from starforge.session import written_once
from starforge.sources.labels import COUNTRY_FORMAT, PORT_FORMAT, valid_codes

@dataclass(frozen=True)
class CodeCatalog:
    """A parsed label catalogue and whether it is small enough to broadcast."""

    df: DataFrame
    small: bool


#: Fill values for missing arrival attributes.
UNKNOWN = "Unknown"
UNKNOWN_GENDER = "X"
UNKNOWN_AGE = -1
OTHER = "Other"

CLEAN_ARRIVAL_COLUMNS = [
    "immigrant_id", "immigration_id", "immigration_year", "immigration_month", "origin_country",
    "arrival_port", "arrival_date", "departure_date", "port_type", "state_of_residence",
    "immigrant_age", "visitor_type", "airline_code", "airline_flight_number", "visa_type",
    "gender", "source_file",
]


def arrival_extract_read(records: DataFrame) -> DataFrame:
    """All extracts with decoder NaN turned into null in every double column."""
    types = dict(records.dtypes)
    return records.select(*[nan_to_null(c).alias(c) if types[c] in ("double", "float") else F.col(c)
                            for c in records.columns])


def _identity(records: DataFrame) -> list:
    return [F.col("source_file"), F.col("cicid").cast("bigint").alias("immigration_id")]


def country_codes(catalog: DataFrame) -> DataFrame:
    """Valid country codes as numbers, one row per code (first listed wins)."""
    valid = valid_codes(catalog, COUNTRY_FORMAT).withColumn(
        "code_num", F.col("code").try_cast("double")).where(F.col("code_num").isNotNull())
    return keep_one_per_key(valid, ["code_num"], ["position"], "first", ["label"])


def port_codes(catalog: DataFrame) -> DataFrame:
    """Valid port codes with their label, position and state (text after the last comma)."""
    ports = valid_codes(catalog, PORT_FORMAT)
    after_comma = F.trim(F.substring_index(F.col("label"), ",", -1))
    state = F.when(F.instr(F.col("label"), ",") > 0, F.split(after_comma, " ").getItem(0))
    return ports.withColumn("state", state)


def code_catalog(catalog: DataFrame) -> CodeCatalog:
    """The catalogue with one size check deciding how every code table from it is joined."""
    return CodeCatalog(catalog, catalog.limit(BROADCAST_ROW_LIMIT + 1).count() <= BROADCAST_ROW_LIMIT)


def _codes(catalog) -> CodeCatalog:
    return catalog if isinstance(catalog, CodeCatalog) else code_catalog(catalog)


def with_origin_country(records: DataFrame, catalog, alias: str = "origin_country") -> DataFrame:
    """Add the residence country label of ``i94res``; null, NaN, unlisted or invalid give 'Other'."""
    codes = _codes(catalog)
    keyed = records.withColumn("_res", F.when(~is_missing("i94res"), F.col("i94res")))
    return decode_lookup(keyed, "_res", country_codes(codes.df), "code_num", "label", alias, OTHER,
                         broadcast=codes.small).drop("_res")


def with_arrival_port(records: DataFrame, catalog, alias: str = "arrival_port") -> DataFrame:
    """Add ``i94port`` if it is a valid listed port code (exact match), else 'Other'."""
    codes = _codes(catalog)
    return validate_domain(records, "i94port", port_codes(codes.df), "code", alias, OTHER,
                           broadcast=codes.small)


def country_decode(records: DataFrame, catalog) -> DataFrame:
    return with_origin_country(records, catalog).select(*_identity(records), "origin_country")


def port_validate(records: DataFrame, catalog) -> DataFrame:
    return with_arrival_port(records, catalog).select(*_identity(records), "arrival_port")


def decoded_codes(records: DataFrame) -> list:
    """Dates from SAS day numbers and labels of the mode and visit-purpose codes."""
    return [sas_days_to_date("arrdate").alias("arrival_date"),
            sas_days_to_date("depdate").alias("departure_date"),
            decode_travel_mode("i94mode").alias("port_type"),
            decode_visit_purpose("i94visa").alias("visitor_type")]


def arrival_code_decode(records: DataFrame) -> DataFrame:
    return records.select(*_identity(records), *decoded_codes(records))


def _text_or(col: str, default: str):
    return F.coalesce(F.col(col), F.lit(default))


def clean_arrivals(records: DataFrame, catalog) -> DataFrame:
    """Air arrivals (mode 1), renamed, decoded and filled, numbered 1..N.

    ``immigrant_id`` is gapless in ascending (immigration_id, source_file).
    """
    numbered = dense_row_id(cleaned_air_arrivals(records, catalog),
                            ["immigration_id", "source_file"], "immigrant_id")
    return numbered.select(*CLEAN_ARRIVAL_COLUMNS)


def cleaned_air_arrivals(records: DataFrame, catalog) -> DataFrame:
    """The clean-arrival rows without their surrogate id, for analyses that do not need it."""
    codes = _codes(catalog)
    air = records.where(F.col("i94mode") == 1.0)
    air = with_arrival_port(with_origin_country(air, codes), codes)
    age = F.when(is_missing("i94bir"), F.lit(UNKNOWN_AGE)).otherwise(F.floor("i94bir")).cast("bigint")
    return air.select(
        F.col("cicid").cast("bigint").alias("immigration_id"),
        F.col("i94yr").cast("bigint").alias("immigration_year"),
        F.col("i94mon").cast("bigint").alias("immigration_month"),
        "origin_country", "arrival_port", *decoded_codes(air),
        _text_or("i94addr", UNKNOWN).alias("state_of_residence"),
        age.alias("immigrant_age"),
        _text_or("airline", UNKNOWN).alias("airline_code"),
        _text_or("fltno", UNKNOWN).alias("airline_flight_number"),
        _text_or("visatype", UNKNOWN).alias("visa_type"),
        _text_or("gender", UNKNOWN_GENDER).alias("gender"),
        "source_file")


def immigrant(clean: DataFrame) -> DataFrame:
    return clean.select("immigrant_id", F.col("arrival_port").alias("port"),
                        F.col("state_of_residence").alias("state"), "arrival_date")


def immigrant_stats(clean: DataFrame) -> DataFrame:
    return clean.select("immigrant_id", "immigration_id", "gender",
                        F.col("immigrant_age").alias("age"), "origin_country", "visa_type",
                        "visitor_type")


def arrival_info(clean: DataFrame) -> DataFrame:
    return clean.select("immigrant_id", F.col("arrival_port").alias("port"), "port_type",
                        "airline_code", "airline_flight_number")


def arrival_dates(clean: DataFrame) -> DataFrame:
    """Distinct (arrival date, record year, record month) of arrivals with a date."""
    return (clean.where(F.col("arrival_date").isNotNull())
            .select("arrival_date", "immigration_year", "immigration_month").distinct())


def city_port_match(census: DataFrame, catalog) -> DataFrame:
    """Each distinct (city, state) with the first valid port of that state whose label contains the city.

    Containment ignores case and whitespace; a city empty after removing
    whitespace gets no port.
    """
    cities = census.select("city", "state_code")
    matched = substring_first_match(cities, "city", port_codes(_codes(catalog).df), "label", "position",
                                    "code", "port", equal_keys=[("state_code", "state")])
    return matched.select("city", F.col("state_code").alias("state"), "port")


#: Census count columns and their cleaned names.
CENSUS_COUNTS = [("male_population", "male_population"), ("female_population", "female_population"),
                 ("total_population", "total_population"), ("foreign_born", "foreign_born"),
                 ("race_count", "n_persons")]


def clean_demographics(census: DataFrame, catalog) -> DataFrame:
    """Census rows renamed, counts parsed as integers, each city given its port; exact repeats collapse."""
    counts = {dst: F.nullif(F.trim(F.col(src)), F.lit("")).cast("bigint") for src, dst in CENSUS_COUNTS}
    rows = census.select("city", F.col("state_code").alias("state"),
                         counts["male_population"].alias("male_population"),
                         counts["female_population"].alias("female_population"),
                         counts["total_population"].alias("total_population"),
                         counts["foreign_born"].alias("foreign_born"),
                         "race", counts["n_persons"].alias("n_persons"))
    ports = city_port_match(census, catalog)
    return (rows.join(ports, ["city", "state"], "left")
            .select("city", "state", "male_population", "female_population", "total_population",
                    "foreign_born", "race", "n_persons", "port")
            .distinct())


def destination_cities(demographics: DataFrame, clean: DataFrame) -> DataFrame:
    """Cleaned census rows whose port received at least one cleaned arrival (a semi join)."""
    return destination_semi_join(demographics.where(F.col("port").isNotNull()), clean,
                                 "port", "arrival_port")


def city_population(demographics: DataFrame, clean: DataFrame) -> DataFrame:
    return destination_cities(demographics, clean).select(
        "city", "port", "state", "male_population", "female_population", "total_population",
        "foreign_born").distinct()


def city_demographics(demographics: DataFrame, clean: DataFrame) -> DataFrame:
    return destination_cities(demographics, clean).select(
        "city", "port", "state", "race", "n_persons").distinct()


def city_makeup_by_visitor_type(demographics: DataFrame, clean: DataFrame) -> DataFrame:
    """Each destination city's population groups against the visitor types arriving at its port.

    Arrivals are counted per (port, visitor type) before the join, so the
    join multiplies city rows by at most a handful of visitor types.
    """
    per_port = (clean.groupBy(F.col("arrival_port").alias("port"), "visitor_type")
                .agg(F.count(F.lit(1)).alias("arrivals")))
    cities = city_demographics(demographics, clean)
    return cities.join(per_port, "port").select(
        "city", "state", "port", "race", "n_persons", "visitor_type", "arrivals")


def arrivals_by_destination_age_visitor(clean: DataFrame) -> DataFrame:
    return clean.groupBy("state_of_residence", "immigrant_age", "visitor_type").agg(
        F.count(F.lit(1)).alias("arrivals"))


def arrivals_by_port_month(clean: DataFrame) -> DataFrame:
    """Arrivals and distinct origin countries per (port, first day of arrival month)."""
    dated = clean.where(F.col("arrival_date").isNotNull())
    per_country = dated.groupBy("arrival_port", F.trunc("arrival_date", "month").alias("arrival_month"),
                                "origin_country").agg(F.count(F.lit(1)).alias("_n"))
    return per_country.groupBy("arrival_port", "arrival_month").agg(
        F.sum("_n").cast("bigint").alias("arrivals"), F.count(F.lit(1)).alias("countries"))


def approx_age_quantiles_by_port(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per port: exact count and approximate median / 90th-percentile age (known ages only).

    ``percentile_approx`` returns ages that occur in the group with rank
    error at most ``n / accuracy``; its sketches merge map-side, so a port
    holding a large share of arrivals is summarised by many tasks.
    """
    known = clean.where(F.col("immigrant_age") >= 0)
    q = F.percentile_approx("immigrant_age", [0.5, 0.9], accuracy)
    return known.groupBy("arrival_port").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "arrival_port", "n", F.col("_q")[0].cast("double").alias("median_age"),
        F.col("_q")[1].cast("double").alias("p90_age"))


def stay_length_by_origin(clean: DataFrame) -> DataFrame:
    """Arrivals, known stays and their exact median length in days, per origin country and visitor type.

    A stay is known when both dates are and the departure isn't before the
    arrival.  Lengths are counted per value before the shuffle.
    """
    days = F.date_diff("departure_date", "arrival_date")
    stay = F.when(days >= 0, days)
    return (clean.groupBy("origin_country", "visitor_type")
            .agg(F.count(F.lit(1)).alias("arrivals"), F.count(stay).alias("stays"),
                 F.percentile(stay, 0.5).alias("median_days")))


#: Record fields that cleaned arrivals are made of.
CLEANED_FIELDS = {"cicid", "i94yr", "i94mon", "i94res", "i94port", "arrdate", "i94mode", "i94addr", "depdate", "i94bir", "i94visa",
                  "gender", "airline", "fltno", "visatype", "source_file"}


def fold_in_extracts(stored: DataFrame | None, records: DataFrame, catalog, gather_by: Column) -> DataFrame:
    """Stored air arrivals after newer extracts, whose records replace stored ones of the same id.

    Of several records of one id, that of the greatest ``source_file`` counts.
    An arrival corrected to another travel mode leaves the table. New rows are gathered by
    ``gather_by``. Stored ones stay where they lie: the records' ids are first looked up
    among the stored ids alone.
    """
    keyed = records.select(F.col("cicid").cast("bigint").alias("_id"), *[c for c in records.columns if c in CLEANED_FIELDS])
    latest = keep_one_per_key(keyed, ["_id"], ["source_file"], "last")
    fresh = cleaned_air_arrivals(latest, catalog)
    fresh = fresh.withColumn("_near", gather_by).hint("rebalance", "_near").drop("_near")
    if stored is None:
        return fresh
    # mostly few, so that the planner can broadcast them
    replaced = written_once(stored.select("immigration_id").join(
        keyed.select(F.col("_id").alias("immigration_id")), "immigration_id", "left_semi"), "refreshed-ids")
    return stored.join(replaced, "immigration_id", "left_anti").select(fresh.columns).union(fresh)


def overstays_by_origin(records: DataFrame, catalog, as_of: str) -> DataFrame:
    """Air travellers per country of residence and visitor type: all, those with a date to leave by, those who
    left after it, and those who hadn't left by ``as_of`` though it had passed.

    A record delivered again counts in its latest form. Only eight digits that form a
    real date (mmddyyyy) limit a stay.
    """
    latest = keep_one_per_key(records.withColumn("_id", F.col("cicid").cast("bigint")), ["_id"], ["source_file"], "last")
    digits = F.when(F.col("dtaddto").rlike(r"^[0-9]{8}$"), F.col("dtaddto"))
    limits = latest.where("i94mode = 1").select(F.col("_id").alias("immigration_id"), F.try_to_date(digits, "MMddyyyy").alias("leave_by"))
    stays = cleaned_air_arrivals(latest, catalog).join(limits, "immigration_id")
    late = F.col("leave_by") < F.lit(as_of).cast("date")
    return stays.groupBy("origin_country", "visitor_type").agg(
        F.count("*").alias("arrivals"), F.count("leave_by").alias("limited"),
        F.count_if(F.col("departure_date") > F.col("leave_by")).alias("left_late"),
        F.count_if(F.col("departure_date").isNull() & late).alias("overdue"))


def makeup_visitor_correlation(demographics: DataFrame, clean: DataFrame) -> DataFrame:
    """How each population group's share of a city goes with each visitor type's share of arrivals at its port.

    Pearson correlation over the destination cities, rounded to 6 decimals; null where one
    of the shares is the same everywhere.
    """
    per_type = clean.where("arrival_port is not null").groupBy("arrival_port", "visitor_type").agg(F.count("*").alias("n"))
    ports = per_type.groupBy(F.col("arrival_port").alias("port")).agg(
        F.map_from_entries(F.collect_list(F.struct("visitor_type", "n"))).alias("by_type"), F.sum("n").alias("all"))
    types = [row[0] for row in clean.select("visitor_type").distinct().collect()]  # the few labels of visit purposes
    cities = demographics.where("n_persons is not null and total_population > 0").join(ports, "port").select(
        "race", (F.col("n_persons") / F.col("total_population")).alias("group_share"), "by_type", "all",
        F.explode(F.lit(types) if types else F.array().cast("array<string>")).alias("visitor_type"))
    share = F.coalesce(F.try_element_at("by_type", F.col("visitor_type")), F.lit(0)) / F.col("all")
    varies = lambda column: F.min(column) < F.max(column)
    return cities.withColumn("visitor_share", share).groupBy("race", "visitor_type").agg(
        F.count("*").alias("cities"),
        F.when(varies("group_share") & varies("visitor_share"), F.round(F.try_divide(
            F.covar_pop("group_share", "visitor_share"), F.stddev_pop("group_share") * F.stddev_pop("visitor_share")), 6)).alias("correlation"))
