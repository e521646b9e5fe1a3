"""Star tables built from song catalogue records and activity-log lines.

Inputs are DataFrames shaped like the raw sources plus their provenance:
song records carry ``source_file`` and ``record_no``, log lines carry
``source_file`` and ``line_no``.  "First" always means smallest by an
explicit order, never whatever order files were listed in.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions.time import calendar_parts, epoch_millis_to_ts, weekday_number
from starforge.operators.joins import catalog_join, enrich_left_join, match_inner_join, resolve_one
from starforge.operators.keys import identity_key
from starforge.operators.transforms import keep_one_per_key

#: Order in which a user's plays count as earlier or later.
PLAY_ORDER = ["start_time", "source_file", "line_no"]

#: The grain at which matched plays collapse into one fact row.
PLAY_GRAIN = ["start_time", "user_id", "song_id", "artist_id", "session_id", "location", "user_agent"]

FACT_COLUMNS = ["songplay_id", "start_time", "user_id", "level", "song_id", "artist_id",
                "session_id", "location", "user_agent"]


def play_events(log: DataFrame) -> DataFrame:
    """Plays: ``NextSong`` lines of a logged-in user, with the epoch-ms time as a UTC timestamp.

    Repeated log lines stay separate rows; text is copied unchanged.
    """
    plays = log.where((F.col("page") == "NextSong") & F.col("userId").isNotNull()
                      & (F.col("userId") != ""))
    return plays.select(
        "source_file", "line_no",
        epoch_millis_to_ts("ts").alias("start_time"),
        F.col("userId").alias("user_id"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender", "level", "song", "artist", "length",
        F.col("sessionId").alias("session_id"),
        F.col("itemInSession").alias("item_in_session"),
        "location",
        F.col("userAgent").alias("user_agent"),
    )


def dim_songs(songs: DataFrame) -> DataFrame:
    """One row per song id; the first-loaded record (smallest source_file, record_no) wins."""
    picked = keep_one_per_key(songs.where(F.col("song_id").isNotNull()), ["song_id"],
                              ["source_file", "record_no"], "first",
                              ["title", "artist_id", "year", "duration"])
    return picked.select("song_id", "title", "artist_id", F.col("year").cast("int"),
                         F.col("duration").cast("double"))


def dim_artists(songs: DataFrame) -> DataFrame:
    """One row per artist id; the first-loaded record supplies name, location and coordinates."""
    picked = keep_one_per_key(songs.where(F.col("artist_id").isNotNull()), ["artist_id"],
                              ["source_file", "record_no"], "first",
                              ["artist_name", "artist_location", "artist_latitude",
                               "artist_longitude"])
    return picked.select("artist_id", F.col("artist_name").alias("name"),
                         F.col("artist_location").alias("location"),
                         F.col("artist_latitude").alias("latitude"),
                         F.col("artist_longitude").alias("longitude"))


def dim_artists_distinct(songs: DataFrame) -> DataFrame:
    """Distinct artist attribute rows: an artist id appears once per attribute variant."""
    return (songs.where(F.col("artist_id").isNotNull())
            .select("artist_id", F.col("artist_name").alias("name"),
                    F.col("artist_location").alias("location"),
                    F.col("artist_latitude").alias("latitude"),
                    F.col("artist_longitude").alias("longitude"))
            .distinct())


def dim_users(plays: DataFrame) -> DataFrame:
    """One row per user with a play: names from the earliest play, 'paid' if any play was paid.

    One aggregate does both: the earliest play is the ``min`` of a struct
    led by the play order, combined map-side before the shuffle.
    """
    first = F.min(F.struct(*[F.col(c) for c in PLAY_ORDER], "first_name", "last_name", "gender"))
    paid = F.max((F.col("level") == "paid").cast("int"))
    users = plays.groupBy("user_id").agg(first.alias("_first"), paid.alias("_paid"))
    return users.select(
        "user_id", F.col("_first.first_name").alias("first_name"),
        F.col("_first.last_name").alias("last_name"), F.col("_first.gender").alias("gender"),
        F.when(F.col("_paid") == 1, "paid").otherwise("free").alias("level"))


def dim_users_by_name(plays: DataFrame) -> DataFrame:
    """One row per (user, first name, last name, gender) with the greatest level string."""
    return (plays.groupBy("user_id", "first_name", "last_name", "gender")
            .agg(F.max("level").alias("level")))


def dim_time(plays: DataFrame) -> DataFrame:
    """One row per distinct play timestamp with UTC calendar parts (ISO week, Monday-0 weekday)."""
    times = plays.select("start_time").where(F.col("start_time").isNotNull()).distinct()
    parts = calendar_parts("start_time")
    return times.select("start_time", *[parts[k].alias(k) for k in
                                        ("hour", "day", "week", "month", "year")],
                        weekday_number("start_time", "mon0").alias("weekday"))


def time_weekday_variants(plays: DataFrame) -> DataFrame:
    """Each distinct play timestamp with its weekday under the three numberings."""
    times = plays.select("start_time").where(F.col("start_time").isNotNull()).distinct()
    return times.select("start_time",
                        weekday_number("start_time", "mon0").alias("weekday_mon0"),
                        weekday_number("start_time", "sun0").alias("weekday_sun0"),
                        weekday_number("start_time", "sun1").alias("weekday_sun1"))


def song_catalog(songs: DataFrame) -> DataFrame:
    """The lookup catalogue plays are matched against: songs joined to their artists."""
    return catalog_join(dim_songs(songs), dim_artists(songs))


def _fact_columns(df: DataFrame) -> DataFrame:
    return df.select("start_time", "user_id", "level", "song_id", "artist_id",
                     F.col("session_id").cast("string").alias("session_id"),
                     "location", "user_agent")


def fact_plays_all(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every play, left-joined to the catalogue on song, artist and length (exact).

    Unmatched plays keep null ids; a play matching several catalogue rows
    yields one row per match.  ``songplay_id`` is unique.
    """
    joined = enrich_left_join(plays, catalog,
                              [("song", "song"), ("artist", "artist"), ("length", "length")],
                              ["song_id", "artist_id"])
    fact = identity_key(_fact_columns(joined), "songplay_id")
    return fact.select(*FACT_COLUMNS)


def matched_plays(plays: DataFrame, songs: DataFrame, along: Sequence[Column] = ()) -> DataFrame:
    """Plays matched to song records by title, artist name and duration, collapsed to the play grain.

    Plays equal on the grain collapse into one row with the greatest level
    string; a song record repeated across files matches once.  Few plays are
    equal, so they are gathered by their grain first and sorted only there;
    every partition then holds one range of the values ``along``, if given.
    These must follow from the grain, so that equal plays have equal ones.
    """
    catalog = songs.select("title", "artist_name", "duration", "song_id", "artist_id").distinct()
    joined = match_inner_join(plays, catalog,
                              [("song", "title"), ("artist", "artist_name"), ("length", "duration")],
                              ["song_id", "artist_id"])
    fact = _fact_columns(joined)
    places = {f"_along{i}": value for i, value in enumerate(along)}
    gathered = fact.withColumns(places).repartitionByRange(*places) if places else fact.repartition(*PLAY_GRAIN)
    return (gathered.groupBy(*places, *PLAY_GRAIN).agg(F.max("level").alias("level"))
            .select("start_time", "user_id", "level", "song_id", "artist_id", "session_id",
                    "location", "user_agent"))


def plays_matched_by_any_artist_name(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Matched, collapsed plays where the played artist may be any recorded name of the song's artist."""
    names = songs.select("artist_id", "artist_name").distinct()
    named = songs.select("title", "duration", "song_id", "artist_id").distinct().join(names, "artist_id")
    fact = matched_plays(plays, named)
    return fact.withColumn("year", F.year("start_time")).withColumn("month", F.month("start_time"))


def fact_plays_matched(plays: DataFrame, songs: DataFrame, with_partitions: bool = True,
                       along: Sequence[Column] = ()) -> DataFrame:
    """Matched, collapsed plays with a unique ``songplay_id`` (plus UTC ``year``, ``month``), gathered ``along`` the given values."""
    fact = identity_key(matched_plays(plays, songs, along), "songplay_id").select(*FACT_COLUMNS)
    if with_partitions:
        fact = fact.withColumn("year", F.year("start_time")).withColumn("month", F.month("start_time"))
    return fact


def resolve_song_ids(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each play's song and artist id: the matching catalogue row with the smallest song_id, or nulls."""
    resolved = resolve_one(plays, catalog,
                           [("song", "song"), ("artist", "artist"), ("length", "length")],
                           "song_id", ["song_id", "artist_id"])
    return resolved.select("source_file", "line_no", "song_id", "artist_id")


def first_record_per_file(songs: DataFrame) -> DataFrame:
    """Only the first record (smallest record_no) of each song file, all columns unchanged."""
    cols = [c for c in songs.columns if c != "source_file"]
    picked = keep_one_per_key(songs, ["source_file"], ["record_no"], "first", cols)
    return picked.select(*songs.columns)
