"""Declared schemas and table specs.

Raw-source schemas are declared, never inferred: inference costs an extra
pass over the input and can silently change a column's type.  Each output
table spec names its columns, its key and the columns that must be filled;
the quality gates and the table-reset operator are driven by these specs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (BooleanType, DataType, DateType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampNTZType)

#: Column type names used in the schemas below.
_TYPES: dict[str, DataType] = {
    "STRING": StringType(), "INT": IntegerType(), "BIGINT": LongType(), "DOUBLE": DoubleType(),
    "DATE": DateType(), "TIMESTAMP_NTZ": TimestampNTZType(), "BOOLEAN": BooleanType(),
}


def schema_of(columns: str) -> StructType:
    """A flat schema from ``"name TYPE, name TYPE, ..."`` (types from ``_TYPES``)."""
    fields = []
    for item in columns.split(","):
        name, type_name = item.split()
        fields.append(StructField(name, _TYPES[type_name.upper()]))
    return StructType(fields)

#: Song catalogue record, one JSON object per record.
SONG_JSON = schema_of(
    "num_songs INT, artist_id STRING, artist_latitude DOUBLE, artist_longitude DOUBLE, "
    "artist_location STRING, artist_name STRING, song_id STRING, title STRING, "
    "duration DOUBLE, year INT")

#: Activity-log event, one JSON object per line.
LOG_JSON = schema_of(
    "artist STRING, auth STRING, firstName STRING, gender STRING, itemInSession INT, "
    "lastName STRING, length DOUBLE, level STRING, location STRING, method STRING, "
    "page STRING, registration DOUBLE, sessionId BIGINT, song STRING, status BIGINT, "
    "ts BIGINT, userAgent STRING, userId STRING")

#: Field order of the daily event CSV files (all text).
EVENT_CSV_FIELDS = [
    "artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length",
    "level", "location", "method", "page", "registration", "sessionId", "song",
    "status", "ts", "userId",
]

#: Fields kept when event CSV files are consolidated, in output order.
CONSOLIDATED_FIELDS = [
    "artist", "firstName", "gender", "itemInSession", "lastName", "length", "level",
    "location", "sessionId", "song", "userId",
]

#: Decoded arrival extract: numbers are doubles as the SAS decoder gives them.
ARRIVAL_RECORD = schema_of(
    "cicid DOUBLE, i94yr DOUBLE, i94mon DOUBLE, i94cit DOUBLE, i94res DOUBLE, "
    "i94port STRING, arrdate DOUBLE, i94mode DOUBLE, i94addr STRING, depdate DOUBLE, "
    "i94bir DOUBLE, i94visa DOUBLE, count DOUBLE, dtadfile STRING, visapost STRING, "
    "occup STRING, entdepa STRING, entdepd STRING, entdepu STRING, matflag STRING, "
    "biryear DOUBLE, dtaddto STRING, gender STRING, insnum STRING, airline STRING, "
    "admnum DOUBLE, fltno STRING, visatype STRING")

#: City census CSV: every field is text.
CITY_CENSUS = schema_of(
    "city STRING, state_name STRING, median_age STRING, male_population STRING, "
    "female_population STRING, total_population STRING, number_of_veterans STRING, "
    "foreign_born STRING, average_household_size STRING, state_code STRING, "
    "race STRING, race_count STRING")


@dataclass(frozen=True)
class TableSpec:
    """Name, typed columns, key and the columns that may hold nulls."""

    name: str
    ddl: str
    key: tuple[str, ...] = ()
    nullable: tuple[str, ...] = ()

    @property
    def schema(self) -> StructType:
        return schema_of(self.ddl)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def required(self) -> list[str]:
        return [c for c in self.columns if c not in self.nullable]


# Listening star.
SONGPLAYS = TableSpec(
    "songplays",
    "songplay_id BIGINT, start_time TIMESTAMP_NTZ, user_id STRING, level STRING, "
    "song_id STRING, artist_id STRING, session_id STRING, location STRING, user_agent STRING",
    key=("songplay_id",), nullable=("song_id", "artist_id"))
USERS = TableSpec(
    "users", "user_id STRING, first_name STRING, last_name STRING, gender STRING, level STRING",
    key=("user_id",))
SONGS = TableSpec(
    "songs", "song_id STRING, title STRING, artist_id STRING, year INT, duration DOUBLE",
    key=("song_id",))
ARTISTS = TableSpec(
    "artists", "artist_id STRING, name STRING, location STRING, latitude DOUBLE, longitude DOUBLE",
    key=("artist_id",), nullable=("location", "latitude", "longitude"))
TIME = TableSpec(
    "time", "start_time TIMESTAMP_NTZ, hour INT, day INT, week INT, month INT, year INT, weekday INT",
    key=("start_time",))
LISTENING_STAR = (SONGPLAYS, USERS, SONGS, ARTISTS, TIME)

# Serving tables: partition key columns first, then clustering columns.
SONG_INFO = TableSpec(
    "song_info", "session_id INT, item_in_session INT, artist STRING, song STRING, length DOUBLE",
    key=("session_id", "item_in_session"))
ARTIST_USER_INFO = TableSpec(
    "artist_user_info",
    "user_id INT, session_id INT, item_in_session INT, artist STRING, song STRING, "
    "first_name STRING, last_name STRING",
    key=("user_id", "session_id", "item_in_session"))
SONG_USER_INFO = TableSpec(
    "song_user_info", "song STRING, user_id INT, first_name STRING, last_name STRING",
    key=("song", "user_id"))

# Arrivals star.
IMMIGRANT = TableSpec(
    "immigrant", "immigrant_id BIGINT, port STRING, state STRING, arrival_date DATE",
    key=("immigrant_id",), nullable=("port", "state", "arrival_date"))
IMMIGRANT_STATS = TableSpec(
    "immigrant_stats",
    "immigrant_id BIGINT, immigration_id BIGINT, gender STRING, age BIGINT, "
    "origin_country STRING, visa_type STRING, visitor_type STRING",
    key=("immigrant_id",), nullable=("immigration_id", "gender", "age", "origin_country",
                                     "visa_type", "visitor_type"))
ARRIVAL_INFO = TableSpec(
    "arrival_info",
    "immigrant_id BIGINT, port STRING, port_type STRING, airline_code STRING, "
    "airline_flight_number STRING",
    key=("immigrant_id",), nullable=("port", "port_type", "airline_code", "airline_flight_number"))
ARRIVAL_DATES = TableSpec(
    "arrival_dates", "arrival_date DATE, immigration_year BIGINT, immigration_month BIGINT",
    key=("arrival_date", "immigration_year", "immigration_month"))
CITY_POPULATION = TableSpec(
    "city_population",
    "city STRING, port STRING, state STRING, male_population BIGINT, female_population BIGINT, "
    "total_population BIGINT, foreign_born BIGINT",
    key=("city", "state"), nullable=("port", "male_population", "female_population",
                                     "total_population", "foreign_born"))
CITY_DEMOGRAPHICS = TableSpec(
    "city_demographics", "city STRING, port STRING, state STRING, race STRING, n_persons BIGINT",
    key=("city", "state", "race"), nullable=("port", "n_persons"))
ARRIVALS_STAR = (IMMIGRANT, IMMIGRANT_STATS, ARRIVAL_INFO, ARRIVAL_DATES,
                 CITY_POPULATION, CITY_DEMOGRAPHICS)

#: Clean arrivals, the staging table the arrivals star is loaded from.
CLEAN_ARRIVALS = TableSpec(
    "clean_arrivals",
    "immigrant_id BIGINT, immigration_id BIGINT, immigration_year BIGINT, "
    "immigration_month BIGINT, origin_country STRING, arrival_port STRING, arrival_date DATE, "
    "departure_date DATE, port_type STRING, state_of_residence STRING, immigrant_age BIGINT, "
    "visitor_type STRING, airline_code STRING, airline_flight_number STRING, visa_type STRING, "
    "gender STRING, source_file STRING",
    key=("immigrant_id",))
CLEAN_DEMOGRAPHICS = TableSpec(
    "clean_demographics",
    "city STRING, state STRING, male_population BIGINT, female_population BIGINT, "
    "total_population BIGINT, foreign_born BIGINT, race STRING, n_persons BIGINT, port STRING")
