"""Listening queries over the song catalogue table and the activity-log table.

Every function takes ``(spark, data_dir)``: ``data_dir`` holds the tables
``song_records.parquet`` and ``listen_log.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.merge import VersionedTable, conditional_upsert, insert_ignore
from starforge.operators.quality import gate
from starforge.operators.sinks import append_table, replace_table
from starforge.operators.versions import TableVersions
from starforge.plans.listening import analyses, jobs, star
from starforge.session import run_folder
from starforge.sources.files import source_date
from starforge.sources.tables import read_table

#: Files dated up to this day form the stored target in the merge queries.
MERGE_CUTOFF = "2018-11-30"
#: Song files sorting before this prefix form the stored songs target.
SONG_SPLIT = "song_data/M"


def songs_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "song_records")


def log_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listen_log")


def plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.play_events(log_table(spark, data_dir))


def play_events(spark, data_dir):
    """Plays of logged-in users with their UTC start time; repeated lines kept."""
    return plays(spark, data_dir)


def dim_songs(spark, data_dir):
    """Songs dimension: one row per song id, first-loaded record wins."""
    return star.dim_songs(songs_table(spark, data_dir))


def dim_artists(spark, data_dir):
    """Artists dimension: one row per artist id, first-loaded record wins."""
    return star.dim_artists(songs_table(spark, data_dir))


def dim_artists_distinct(spark, data_dir):
    """Artists as distinct attribute rows (one per variant of an artist id)."""
    return star.dim_artists_distinct(songs_table(spark, data_dir))


def dim_users(spark, data_dir):
    """Users dimension: names from the earliest play, 'paid' if any play was paid."""
    return star.dim_users(plays(spark, data_dir))


def dim_users_by_name(spark, data_dir):
    """Users at the per-name grain with the greatest level string."""
    return star.dim_users_by_name(plays(spark, data_dir))


def dim_time(spark, data_dir):
    """Time dimension: each distinct play timestamp with its UTC calendar parts."""
    return star.dim_time(plays(spark, data_dir))


def time_weekday_variants(spark, data_dir):
    """Each play timestamp's weekday under the three numberings."""
    return star.time_weekday_variants(plays(spark, data_dir))


def catalog_join(spark, data_dir):
    """Songs joined to their artists: the catalogue plays are matched against."""
    return star.song_catalog(songs_table(spark, data_dir))


def resolve_song_ids(spark, data_dir):
    """Each play's song and artist id (smallest matching song id) or nulls."""
    return star.resolve_song_ids(plays(spark, data_dir), star.song_catalog(songs_table(spark, data_dir)))


def fact_plays_all(spark, data_dir):
    """Play fact keeping every play; ids null when unmatched, repeats kept."""
    return star.fact_plays_all(plays(spark, data_dir), star.song_catalog(songs_table(spark, data_dir)))


def fact_plays_matched(spark, data_dir):
    """Play fact of matched plays collapsed to the play grain, with year and month."""
    return star.fact_plays_matched(plays(spark, data_dir), songs_table(spark, data_dir))


def plays_matched_by_any_artist_name(spark, data_dir):
    """Play fact matched through any name that an artist has on record."""
    return star.plays_matched_by_any_artist_name(plays(spark, data_dir), songs_table(spark, data_dir))


def first_record_per_file(spark, data_dir):
    """The first record of each song file."""
    return star.first_record_per_file(songs_table(spark, data_dir))


def song_play_counts(spark, data_dir):
    """Plays and distinct listeners per song of the matched fact."""
    return analyses.song_play_counts(fact_plays_matched(spark, data_dir))


def top_songs_per_month(spark, data_dir):
    """The ten most played songs of each UTC month."""
    return analyses.top_songs_per_month(fact_plays_matched(spark, data_dir))


def plays_by_level_hour(spark, data_dir):
    """Plays and distinct users per level and UTC hour, over every play."""
    return analyses.plays_by_level_hour(fact_plays_all(spark, data_dir))


def user_level_changes(spark, data_dir):
    """Each user's first and last level and free/paid steps in play order."""
    return analyses.user_level_changes(plays(spark, data_dir))


def session_summary(spark, data_dir):
    """Per (user, session): plays, distinct songs, first and last play time."""
    return analyses.session_summary(plays(spark, data_dir))


def log_event_dedupe(spark, data_dir):
    """Distinct log events with delivery counts and first delivery position."""
    return analyses.log_event_dedupe(log_table(spark, data_dir))


def late_event_audit(spark, data_dir):
    """Per log file: lines dated before or after the file's date, and ts range."""
    return analyses.late_event_audit(log_table(spark, data_dir))


def daily_active_users(spark, data_dir):
    """Per UTC day: distinct users, users with paid / free plays, and plays."""
    return analyses.daily_active_users(plays(spark, data_dir))


def per_file_ordinal(spark, data_dir):
    """Each play's 0-based position among its file's plays."""
    return analyses.per_file_ordinal(plays(spark, data_dir))


def format_play_times(spark, data_dir, zone: str = "UTC"):
    """Each distinct play ts as second-precision wall time in ``zone`` (default UTC)."""
    return analyses.format_play_times(log_table(spark, data_dir), zone)


def approx_listeners_per_song(spark, data_dir):
    """Estimated distinct listeners per exact (song, artist)."""
    return analyses.approx_listeners_per_song(plays(spark, data_dir))


def star_quality_gate(spark, data_dir):
    """Build the five star tables from the tables, report every check, then gate.

    Returns the report; raises ``DataQualityError`` (after the report is
    written) if any check failed.
    """
    out = run_folder(spark, "star_quality_gate")
    tables = jobs.build_listening_star(spark, songs_table(spark, data_dir),
                                       log_table(spark, data_dir), out)
    report = jobs.star_quality_report(spark, tables, f"{out}/_quality")
    gate(report)
    return report.drop("_order")


# --- merges into stored tables ------------------------------------------------


def _split_plays(spark, data_dir, cutoff: str):
    p = plays(spark, data_dir).withColumn("_file_date", source_date("source_file"))
    early = p.where(F.col("_file_date") <= F.lit(cutoff).cast("date")).drop("_file_date")
    late = p.where(~(F.col("_file_date") <= F.lit(cutoff).cast("date"))
                   | F.col("_file_date").isNull()).drop("_file_date")
    return early, late


def insert_ignore_songs(spark, data_dir, split: str = SONG_SPLIT):
    """Store songs from files before ``split``, then merge the rest inserting only unseen ids.

    Each result is written as a new version and published only once written.
    """
    out = run_folder(spark, "insert_ignore_songs")
    songs = songs_table(spark, data_dir)
    table = VersionedTable(spark, "starforge_songs_" + out.rsplit("/", 1)[1], f"{out}/songs")
    stored = table.publish(star.dim_songs(songs.where(F.col("source_file") < split)))
    batch = songs.where(~(F.col("source_file") < split) & F.col("song_id").isNotNull())
    merged = insert_ignore(stored, batch, ["song_id"], ["source_file", "record_no"])
    return table.publish(merged)


def upgrade_only_level(stored, incoming):
    """Level after a merge: paid stays paid, free becomes paid on a paid batch, never back."""
    return F.when((stored == "paid") | (incoming == "paid"), F.lit("paid")).otherwise(F.lit("free"))


def conditional_upsert_users(spark, data_dir, cutoff: str = MERGE_CUTOFF):
    """Store users of plays in files up to ``cutoff``; merge later plays with upgrade-only levels."""
    out = run_folder(spark, "conditional_upsert_users")
    early, late = _split_plays(spark, data_dir, cutoff)
    table = VersionedTable(spark, "starforge_users_" + out.rsplit("/", 1)[1], f"{out}/users")
    stored = table.publish(star.dim_users(early))
    merged = conditional_upsert(stored, star.dim_users(late), ["user_id"],
                                {"level": upgrade_only_level})
    return table.publish(merged)


def append_fact_batch(spark, data_dir, cutoff: str = MERGE_CUTOFF):
    """Store the matched fact of early files, then append the later files' fact with fresh ids.

    Batch ids start above the stored maximum, so ids stay unique; a play in
    both parts is kept twice (appending does not deduplicate).
    """
    out = run_folder(spark, "append_fact_batch")
    songs = songs_table(spark, data_dir)
    early, late = _split_plays(spark, data_dir, cutoff)
    name = "starforge_songplays_" + out.rsplit("/", 1)[1]
    stored = replace_table(spark, star.fact_plays_matched(early, songs, with_partitions=False),
                           name, f"{out}/songplays")
    top = stored.agg(F.max("songplay_id")).first()[0]
    batch = star.matched_plays(late, songs)
    batch = batch.withColumn("songplay_id", (F.lit(top or 0) + 1
                                             + F.monotonically_increasing_id()).cast("bigint"))
    append_table(spark, batch, name)
    return spark.table(name)


def session_gap_audit(spark, data_dir):
    """Sessions rebuilt from 30-minute play gaps against logged session ids."""
    return analyses.session_gap_audit(plays(spark, data_dir))


def user_history(spark, data_dir):
    """Each user's names and level as dated periods."""
    return analyses.user_history(plays(spark, data_dir))


def weekly_user_retention(spark, data_dir):
    """How many users who started listening in a week come back in each later week."""
    return analyses.weekly_user_retention(plays(spark, data_dir))


def unmatched_play_causes(spark, data_dir):
    """Why plays find no song in the catalogue, per played song, artist and length."""
    return analyses.unmatched_play_causes(plays(spark, data_dir), catalog_join(spark, data_dir))


def songs_played_together(spark, data_dir):
    """The ten songs most often heard in the same sessions as each song."""
    return analyses.songs_played_together(star.matched_plays(plays(spark, data_dir), songs_table(spark, data_dir)))


def star_versions(spark, data_dir, cutoff: str = MERGE_CUTOFF):
    """Publish the star of files up to ``cutoff``, then that of all files, then bring the first one back.

    Returns the number of rows of each table in each of the three versions.
    """
    store = TableVersions(spark, run_folder(spark, "star_versions"))
    songs, log = songs_table(spark, data_dir), log_table(spark, data_dir)
    first = jobs.publish_star(store, songs, log.where(source_date("source_file") <= F.lit(cutoff).cast("date")))
    jobs.publish_star(store, songs, log)
    store.restore(first)
    return store.row_counts()


def song_feedback(spark, data_dir):
    """How listeners react to each song: thumbs and playlist additions."""
    return analyses.song_feedback(log_table(spark, data_dir))
