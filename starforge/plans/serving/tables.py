"""Parsing daily event CSV lines, consolidating them and building keyed lookup tables.

The input is a table of raw CSV lines: ``file_name``, ``line_no`` and
``line`` (line 0 of each file is its header).  Lines are parsed in place by
the JVM CSV parser; the position columns travel along so "last write wins"
has a defined order: ``(file_name, line_no)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.csvline import parse_csv_line
from starforge.operators.transforms import keep_one_per_key
from starforge.specs import CONSOLIDATED_FIELDS, EVENT_CSV_FIELDS

#: Order in which event lines were written; later lines overwrite earlier ones.
WRITE_ORDER = ["file_name", "line_no"]


def csv_event_parse(lines: DataFrame) -> DataFrame:
    """Every data line (header lines skipped) split into the seventeen text fields."""
    parsed = lines.where(F.col("line_no") > 0).select(
        "file_name", "line_no", parse_csv_line("line", EVENT_CSV_FIELDS).alias("_f"))
    return parsed.select("file_name", "line_no", *[F.col(f"_f.{c}").alias(c) for c in EVENT_CSV_FIELDS])


def keep_with_artist(parsed: DataFrame) -> DataFrame:
    """Events that have an artist (neither null nor empty), position columns kept."""
    return parsed.where(F.col("artist").isNotNull() & (F.col("artist") != "")).select(
        *WRITE_ORDER, *CONSOLIDATED_FIELDS)


def consolidate_events(parsed: DataFrame) -> DataFrame:
    """The eleven consolidated text columns of events with an artist; repeats kept."""
    return keep_with_artist(parsed).select(*CONSOLIDATED_FIELDS)


def consolidation_counts(lines: DataFrame) -> DataFrame:
    """Per file: data lines read (header excluded) and lines kept by consolidation."""
    parsed = lines.select("file_name", "line_no",
                          parse_csv_line("line", EVENT_CSV_FIELDS).getField("artist").alias("artist"))
    data = F.col("line_no") > 0
    kept = data & F.col("artist").isNotNull() & (F.col("artist") != "")
    return parsed.groupBy("file_name").agg(F.count_if(data).alias("data_rows"),
                                           F.count_if(kept).alias("kept_rows"))


def _winning(with_position: bool) -> list[str]:
    return WRITE_ORDER if with_position else []


def song_info(kept: DataFrame, with_position: bool = False) -> DataFrame:
    """(session, item) -> artist, song, length; the last write of a key wins.

    ``with_position`` adds the winning line's ``file_name`` and ``line_no``.
    """
    typed = kept.where(F.col("sessionId").isNotNull() & F.col("itemInSession").isNotNull()).select(
        *WRITE_ORDER,
        F.col("sessionId").cast("int").alias("session_id"),
        F.col("itemInSession").cast("int").alias("item_in_session"),
        "artist", "song", F.col("length").cast("double").alias("length"))
    return keep_one_per_key(typed, ["session_id", "item_in_session"], WRITE_ORDER, "last",
                            ["artist", "song", "length", *_winning(with_position)])


def artist_user_info(kept: DataFrame, with_position: bool = False) -> DataFrame:
    """(user, session, item) -> artist, song, user's name; the last write of a key wins."""
    typed = kept.where(F.col("userId").isNotNull() & F.col("sessionId").isNotNull()
                       & F.col("itemInSession").isNotNull()).select(
        *WRITE_ORDER,
        F.col("userId").cast("int").alias("user_id"),
        F.col("sessionId").cast("int").alias("session_id"),
        F.col("itemInSession").cast("int").alias("item_in_session"),
        "artist", "song", F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"))
    return keep_one_per_key(typed, ["user_id", "session_id", "item_in_session"], WRITE_ORDER, "last",
                            ["artist", "song", "first_name", "last_name", *_winning(with_position)])


def song_user_info(kept: DataFrame, with_position: bool = False) -> DataFrame:
    """(song title, user) -> user's name; the last write of a key wins."""
    typed = kept.where(F.col("song").isNotNull() & F.col("userId").isNotNull()).select(
        *WRITE_ORDER, "song", F.col("userId").cast("int").alias("user_id"),
        F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"))
    return keep_one_per_key(typed, ["song", "user_id"], WRITE_ORDER, "last",
                            ["first_name", "last_name", *_winning(with_position)])


def session_item_lookup(song_info_table: DataFrame, session_id: int, item_in_session: int) -> DataFrame:
    """Artist, song and length heard at one (session, item): zero or one row."""
    return song_info_table.where((F.col("session_id") == session_id)
                                 & (F.col("item_in_session") == item_in_session)) \
        .select("artist", "song", "length")


def session_playlist(artist_user_table: DataFrame, user_id: int, session_id: int) -> DataFrame:
    """What one user played in one session, in item order, with the user's name."""
    return (artist_user_table.where((F.col("user_id") == user_id) & (F.col("session_id") == session_id))
            .select("item_in_session", "artist", "song", "first_name", "last_name")
            .orderBy("item_in_session"))


def song_listeners(song_user_table: DataFrame, song: str) -> DataFrame:
    """Every listener (one row per user id) of one exact song title, ordered by user id."""
    return (song_user_table.where(F.col("song") == F.lit(song))
            .select("user_id", "first_name", "last_name").orderBy("user_id"))
