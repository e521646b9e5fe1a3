"""Folding activity-log files into a stored listening star as they arrive.

Unseen songs and artists are added first.  Each micro-batch of log
files then, idempotently:

* writes its plays (deduplicated on ``source_file`` and ``line_no`` before
  any id is given) into its own partition of ``songplays``;
* writes unseen play times into its own partitions of ``time``;
* records its users (names of their first play in the batch, whether any
  play was paid) in its own partition of the users log; the users table
  resolves to: unseen users inserted, a stored 'free' level becoming 'paid'
  on a paid play (never the reverse), names from the user's earliest play
  in file order;
* notes in a commit log that it is complete, which makes it visible in all tables.

A batch costs work proportional to the batch (plus the stored days it
touches); nothing is rewritten per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starforge.operators.joins import enrich_left_join
from starforge.operators.keys import dense_row_id
from starforge.operators.versions import read_if_written
from starforge.plans.listening import star
from starforge.plans.listening.jobs import LOG_JSON_WITH_SOURCE, SONG_JSON_WITH_SOURCE
from starforge.session import run_folder
from starforge.sources.files import source_date
from starforge.streaming.common import file_stream, run_available

#: One row for each batch whose tables are all written, with its number of plays.
COMMITS = "batch_id BIGINT, plays BIGINT"


def _last_commit(spark: SparkSession, out_root: str) -> tuple[int, int]:
    """The newest batch that is complete (-1 before the first one), and how many plays are stored."""
    log = read_if_written(spark, f"{out_root}/commits", COMMITS)
    newest, plays = log.agg(F.max("batch_id"), F.sum("plays")).first() if log is not None else (None, None)
    return (-1, 0) if newest is None else (newest, plays)


def _committed(spark: SparkSession, out_root: str, name: str) -> DataFrame | None:
    """A table as of the last complete batch; what a stopped batch has written so far is left out."""
    table = read_if_written(spark, f"{out_root}/{name}")
    return table.where(F.col("batch_id") <= _last_commit(spark, out_root)[0]) if table is not None else None


def _insert_unseen(spark: SparkSession, rows: DataFrame, key: str, path: str) -> None:
    """Append the rows whose key is not stored below ``path`` yet."""
    stored = read_if_written(spark, path)
    if stored is not None:
        rows = rows.join(stored.select(key), key, "left_anti").select(stored.columns)
    rows.write.mode("append").parquet(path)


def _staged(df: DataFrame) -> DataFrame:
    """The rows written once to the shared folder, for steps that each need some of their columns."""
    path = run_folder(df.sparkSession, "star-batch")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _new_lines(plays: DataFrame, stored_plays: DataFrame | None) -> DataFrame:
    """``plays`` without lines that another batch has stored, and each line once.

    Only the lines' names and numbers are compared. Files that hold nothing new are left out by
    name; whole plays move only if some of another file were delivered again.
    """
    lines = ["source_file", "line_no"]
    delivered = plays.select(*lines, F.lit(False).alias("known"))
    if stored_plays is not None:
        delivered = delivered.union(stored_plays.select(*lines, F.lit(True)).dropna(subset=lines).distinct())
    again = _staged(delivered.groupBy(*lines).agg(F.max("known").alias("known"), F.count_if(~F.col("known")).alias("times"))
                    .where("times > 1 or (known and times > 0)").select(*[F.col(c).alias(f"again_{c}") for c in lines], "known", "times"))
    if again.isEmpty():
        return plays
    same_file = F.col("source_file").eqNullSafe(F.col("again_source_file"))
    stored_lines = again.where("known").groupBy("again_source_file").agg(F.sum("times").alias("stored_lines"))
    stored_files = _staged(plays.groupBy("source_file").count().join(stored_lines, same_file & (F.col("count") == F.col("stored_lines")))
                           .select("again_source_file"))
    if not stored_files.isEmpty():
        plays = plays.join(stored_files, same_file, "left_anti")
        again = again.join(stored_files.withColumnRenamed("again_source_file", "source_file"), same_file, "left_anti")
        if again.isEmpty():
            return plays
    same = F.lit(True)
    for c in lines:
        same = same & F.col(c).eqNullSafe(F.col(f"again_{c}"))
    repeated = plays.join(again.where("not known"), same, "left_semi").dropDuplicates(lines)
    return _staged(plays.join(again, same, "left_anti").union(repeated))


def batch_users(plays: DataFrame, order: tuple[str, ...] = ("source_file", "line_no")) -> DataFrame:
    """Users of a batch: names of their first play in ``order``, and whether any play was paid."""
    first = F.min(F.struct(*order, "first_name", "last_name", "gender"))
    users = plays.groupBy("user_id").agg(
        first.alias("_f"), F.max((F.col("level") == "paid").cast("int")).alias("_paid"))
    return users.select(
        "user_id", F.col("_f.first_name").alias("first_name"),
        F.col("_f.last_name").alias("last_name"), F.col("_f.gender").alias("gender"),
        F.when(F.col("_paid") == 1, "paid").otherwise("free").alias("level"),
        F.struct(*[F.col(f"_f.{c}").alias(c) for c in order]).alias("first_seen"))


def resolve_users(logged: DataFrame) -> DataFrame:
    """Users from their per-batch rows: names of the first play in the logged order, paid if ever paid.

    Inserting unseen users and upgrading 'free' to 'paid' (never back) in
    batch order gives exactly this, whatever order batches arrive in.
    """
    first = F.min(F.struct("first_seen", "first_name", "last_name", "gender"))
    users = logged.groupBy("user_id").agg(
        first.alias("_f"), F.max((F.col("level") == "paid").cast("int")).alias("_paid"))
    return users.select("user_id", F.col("_f.first_name").alias("first_name"),
                        F.col("_f.last_name").alias("last_name"), F.col("_f.gender").alias("gender"),
                        F.when(F.col("_paid") == 1, "paid").otherwise("free").alias("level"))


def incremental_star_load(spark: SparkSession, songs: DataFrame, landing: str, schema: StructType,
                          out_root: str, fmt: str = "json", files_per_batch: int | None = 1,
                          keep_names: bool = False) -> DataFrame:
    """Add unseen songs and artists of ``songs``, then fold every log file in ``landing`` into the star.

    ``schema`` must include ``source_file`` and ``line_no``.  Returns the
    stored songplays (without bookkeeping columns).  Running again with the
    same ``out_root`` resumes from the checkpoint and adds nothing twice, also
    when a file is delivered again: lines already stored by another batch are
    left out, looked up among the plays of the same file dates only.

    Users are named as in their earliest play in file order; with ``keep_names``
    stored names stay, and new users are named as in the batch's earliest play in time.

    Each batch writes its plays, times and users into its own ``batch_id``
    partitions, then its row of the commit log. Readers leave out batches without
    such a row, so a batch appears in all tables at once; a batch that was stopped
    is written again over what it left. Play ids go on without gaps from batch to
    batch, in (line_no, source_file, song_id) order within one. New times are
    looked up only among the stored days that the batch touches.
    """
    songs_path, artists_path = f"{out_root}/songs", f"{out_root}/artists"
    _insert_unseen(spark, star.dim_songs(songs), "song_id", songs_path)
    _insert_unseen(spark, star.dim_artists(songs), "artist_id", artists_path)
    catalog = star.catalog_join(spark.read.parquet(songs_path), spark.read.parquet(artists_path))

    def fold(batch: DataFrame, batch_id: int) -> None:
        newest, n_stored = _last_commit(spark, out_root)
        if batch_id <= newest:  # complete, but the stream stopped before it noted so
            return
        plays = _staged(star.play_events(batch).withColumn(
            "file_date", F.coalesce(source_date("source_file").cast("string"), F.lit("none"))))
        stored_plays = _committed(spark, out_root, "songplays")
        if stored_plays is not None:
            dates = [r["file_date"] for r in plays.select("file_date").distinct().collect()]
            stored_plays = stored_plays.where(F.col("file_date").cast("string").isin(dates))
        plays = _new_lines(plays, stored_plays)
        joined = enrich_left_join(plays, catalog,
                                  [("song", "song"), ("artist", "artist"), ("length", "length")],
                                  ["song_id", "artist_id"])
        fact = joined.select("start_time", "user_id", "level", "song_id", "artist_id", F.col("session_id").cast("string").alias("session_id"),
                             "location", "user_agent", "source_file", "line_no", "file_date")
        numbered = dense_row_id(fact, ["line_no", "source_file", "song_id"], "_n")
        fact = numbered.select((F.lit(n_stored) + F.col("_n")).cast("bigint").alias("songplay_id"), *fact.columns)
        times = star.dim_time(plays).withColumn("play_date", F.to_date("start_time"))
        stored_times = _committed(spark, out_root, "time")
        if stored_times is not None:
            dates = [r["play_date"] for r in times.select("play_date").distinct().collect()]
            times = times.join(stored_times.where(F.col("play_date").isin(dates)).select("start_time"), "start_time", "left_anti")
        users = (batch_users(plays.withColumn("batch", F.lit(batch_id).cast("bigint")),
                             ("batch", "start_time", "source_file", "line_no")) if keep_names else batch_users(plays))
        for name, rows, days in (("users_log", users, []), ("time", times, ["play_date"]), ("songplays", fact, ["file_date"])):
            (rows.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy(*days, "batch_id").parquet(f"{out_root}/{name}"))
        written = read_if_written(spark, f"{out_root}/songplays")
        n_plays = written.where(F.col("batch_id") == batch_id).count() if written is not None else 0
        spark.createDataFrame([(batch_id, n_plays)], COMMITS).coalesce(1).write.mode("append").parquet(f"{out_root}/commits")

    stream = file_stream(spark, landing, schema, fmt, files_per_batch)
    run_available(stream, f"{out_root}/checkpoint", fold)
    stored = _committed(spark, out_root, "songplays")
    if stored is None:
        from starforge.specs import SONGPLAYS
        return spark.createDataFrame([], SONGPLAYS.schema)
    return stored.select(*star.FACT_COLUMNS)


def refresh_star(spark: SparkSession, songs: str, logs: str, out_root: str) -> DataFrame:
    """Fold the song and log JSON files matching two patterns into the stored star; returns songplays.

    Run it again whenever files have arrived. All new log files form one batch.
    Records must name their file and position. Stored songs, artists, user names and
    play ids stay as they are; a log line counts once, however often it is delivered.
    """
    records = spark.read.schema(SONG_JSON_WITH_SOURCE).option("mode", "FAILFAST").json(songs)
    return incremental_star_load(spark, records, logs, LOG_JSON_WITH_SOURCE, out_root, files_per_batch=None, keep_names=True)


def stored_time(spark: SparkSession, out_root: str) -> DataFrame | None:
    """The time table of an incremental load (without its partition columns)."""
    current = _committed(spark, out_root, "time")
    return current.drop("play_date", "batch_id") if current is not None else None


def stored_users(spark: SparkSession, out_root: str) -> DataFrame | None:
    """The users table of an incremental load, resolved from its per-batch rows."""
    logged = _committed(spark, out_root, "users_log")
    return resolve_users(logged) if logged is not None else None
