"""Analyses over plays, the play facts and the raw log.

Skew note: one user can hold a large share of all plays.  Every per-user
computation here either aggregates with map-side combining or orders plays
only within chunks of a bounded number of plays, so no single task receives a
whole user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions.time import epoch_millis_to_ts, format_epoch
from starforge.operators.keys import dense_row_id, ordinal_within
from starforge.plans.listening.star import PLAY_ORDER
from starforge.sources.files import source_date

#: Lines per block when numbering a file's plays (bounds the rows one task numbers).
ORDINAL_BLOCK_LINES = 1_000_000
#: Most consecutive plays of a user that one task orders.
CHUNK_PLAYS = 1_000_000


def in_chunks(plays: DataFrame, chunk_plays: int = CHUNK_PLAYS) -> DataFrame:
    """Plays with ``_place``, their place in (user, play order), and ``_chunk``.

    Chunks of a user follow each other in play order and hold at most
    ``chunk_plays`` plays, however many fall into one hour.
    """
    placed = dense_row_id(plays, ["user_id", *PLAY_ORDER], "_place")
    return placed.withColumn("_chunk", F.floor(F.col("_place") / F.lit(chunk_plays)))


def song_play_counts(fact: DataFrame) -> DataFrame:
    """Plays and distinct listeners per song id of the matched fact."""
    per_user = fact.groupBy("song_id", "user_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_user.groupBy("song_id").agg(F.sum("_n").cast("bigint").alias("plays"),
                                           F.count("user_id").alias("listeners"))


def top_songs_per_month(fact: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most played songs of each UTC calendar month (ties by song_id), ranked 1..k."""
    counts = (fact.groupBy(F.year("start_time").alias("year"), F.month("start_time").alias("month"),
                           "song_id")
              .agg(F.count(F.lit(1)).alias("plays")))
    rank = F.row_number().over(Window.partitionBy("year", "month")
                               .orderBy(F.col("plays").desc(), F.col("song_id").asc()))
    return (counts.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("year", "month", "rank", "song_id", "plays"))


def plays_by_level_hour(fact: DataFrame) -> DataFrame:
    """Fact rows and distinct users per (level, UTC hour of day)."""
    per_user = (fact.groupBy("level", F.hour("start_time").alias("hour"), "user_id")
                .agg(F.count(F.lit(1)).alias("_n")))
    return per_user.groupBy("level", "hour").agg(F.sum("_n").cast("bigint").alias("plays"),
                                                 F.count("user_id").alias("users"))


def user_level_changes(plays: DataFrame, chunk_plays: int = CHUNK_PLAYS) -> DataFrame:
    """Per user: first and last level, and free->paid / paid->free steps between consecutive plays.

    Steps are counted within chunks of plays; the chunk summaries (first
    level, last level, inner steps) are then chained per user, a table with
    one row per user and chunk.
    """
    within = Window.partitionBy("user_id", "_chunk").orderBy("_place")
    stepped = (in_chunks(plays.select("user_id", "level", *PLAY_ORDER), chunk_plays)
               .withColumn("_prev", F.lag("level").over(within)))
    chunks = stepped.groupBy("user_id", "_chunk").agg(
        F.min_by("level", "_place").alias("_first"), F.max_by("level", "_place").alias("_last"),
        F.count_if((F.col("_prev") == "free") & (F.col("level") == "paid")).alias("_up"),
        F.count_if((F.col("_prev") == "paid") & (F.col("level") == "free")).alias("_down"))
    chained = chunks.withColumn(
        "_before", F.lag("_last").over(Window.partitionBy("user_id").orderBy("_chunk")))
    return chained.groupBy("user_id").agg(
        F.min_by("_first", "_chunk").alias("first_level"),
        F.max_by("_last", "_chunk").alias("last_level"),
        (F.sum("_up") + F.count_if((F.col("_before") == "free") & (F.col("_first") == "paid")))
        .cast("bigint").alias("upgrades"),
        (F.sum("_down") + F.count_if((F.col("_before") == "paid") & (F.col("_first") == "free")))
        .cast("bigint").alias("downgrades"))


def session_summary(plays: DataFrame) -> DataFrame:
    """Per (user, session): plays, distinct (song, artist) pairs, first and last play time."""
    return plays.groupBy("user_id", "session_id").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct(F.struct("song", "artist")).alias("songs"),
        F.min("start_time").alias("first_play"),
        F.max("start_time").alias("last_play"))


#: Event columns of a log line (everything except its position in the files).
LOG_EVENT_COLUMNS = ["artist", "auth", "firstName", "gender", "itemInSession", "lastName",
                     "length", "level", "location", "method", "page", "registration",
                     "sessionId", "song", "status", "ts", "userAgent", "userId"]


def log_event_dedupe(log: DataFrame) -> DataFrame:
    """Distinct events (equal in every column but position), with delivery count and first position."""
    events = log.groupBy(*LOG_EVENT_COLUMNS).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min(F.struct("source_file", "line_no")).alias("_first"))
    return events.select(*LOG_EVENT_COLUMNS, "deliveries",
                         F.col("_first.source_file").alias("first_file"),
                         F.col("_first.line_no").alias("first_line"))


def late_event_audit(log: DataFrame) -> DataFrame:
    """Per log file: lines, lines dated before / after the file's date (UTC), and ts range."""
    day = F.to_date(epoch_millis_to_ts("ts"))
    per_file = log.select("source_file", "ts", day.alias("_day")).withColumn(
        "file_date", source_date("source_file"))
    return per_file.groupBy("source_file", "file_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("_day") < F.col("file_date")).alias("earlier"),
        F.count_if(F.col("_day") > F.col("file_date")).alias("later"),
        F.min("ts").alias("min_ts"), F.max("ts").alias("max_ts"))


def daily_active_users(plays: DataFrame) -> DataFrame:
    """Per UTC day with plays: distinct users, users with a paid / a free play, and plays.

    Two plain aggregations (per day and user, then per day) replace three
    distinct counts, so rows are combined map-side at both levels.
    """
    per_user = plays.groupBy(F.to_date("start_time").alias("play_date"), "user_id").agg(
        F.max((F.col("level") == "paid").cast("int")).alias("_paid"),
        F.max((F.col("level") == "free").cast("int")).alias("_free"),
        F.count(F.lit(1)).alias("_n"))
    return per_user.groupBy("play_date").agg(
        F.count(F.lit(1)).alias("users"),
        F.sum("_paid").cast("bigint").alias("paid_users"),
        F.sum("_free").cast("bigint").alias("free_users"),
        F.sum("_n").cast("bigint").alias("plays"))


def per_file_ordinal(plays: DataFrame) -> DataFrame:
    """0-based position of each play among the plays of its file, in line order."""
    block = F.floor(F.col("line_no") / F.lit(ORDINAL_BLOCK_LINES))
    numbered = ordinal_within(plays.select("source_file", "line_no"), ["source_file"],
                              ["line_no"], block, "ordinal")
    return numbered.select("source_file", "line_no", "ordinal")


def format_play_times(log: DataFrame, zone: str = "UTC") -> DataFrame:
    """Each distinct play ts rendered as second-precision wall time in ``zone``."""
    plays = log.where((F.col("page") == "NextSong") & F.col("userId").isNotNull()
                      & (F.col("userId") != ""))
    return plays.select("ts").distinct().select(
        "ts", format_epoch("ts", zone).alias("start_time_text"))


def approx_listeners_per_song(plays: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Estimated distinct listeners per exact (song, artist), capped by the group's plays.

    Sketches are merged map-side and stay small for songs with few listeners.
    ``sketch_bits=14`` keeps the estimate within 5% for all but a vanishing
    share of groups.
    """
    return plays.groupBy("song", "artist").agg(
        F.least(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", sketch_bits)).cast("double"),
                F.count(F.lit(1)).cast("double")).alias("listeners_approx"))


#: Inactivity after which the next play starts a new rebuilt session.
SESSION_GAP_MINUTES = 30


def session_gap_audit(plays: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES,
                      chunk_plays: int = CHUNK_PLAYS) -> DataFrame:
    """Sessions rebuilt from play gaps, against the logged session numbers.

    Per user, in play order (start_time, source_file, line_no), a session
    starts at the first play and after every gap longer than
    ``gap_minutes``.  One row per rebuilt session: ``user_id``,
    ``session_no`` (1-based per user), first and last play time, plays, and
    ``logged_sessions``, the distinct logged session numbers among its
    plays (above 1 when a logged number was reused or a session was split).

    Plays are scanned only within chunks of bounded size; each chunk's first
    play is resolved against the previous chunk's last play, and session
    numbers continue across chunks through a per-chunk table, so a user with
    a large share of all plays is still spread over many tasks.
    """
    gap = F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")
    rows = in_chunks(plays.select("user_id", "session_id", *PLAY_ORDER), chunk_plays)
    within = Window.partitionBy("user_id", "_chunk").orderBy("_place")
    rows = rows.withColumn("_prev", F.lag("start_time").over(within)).withColumn(
        "_k", F.row_number().over(within))
    inner_start = (F.col("_prev").isNotNull()
                   & (F.col("start_time") > F.col("_prev") + gap)).cast("int")
    rows = rows.withColumn("_inner", inner_start)
    chunks = rows.groupBy("user_id", "_chunk").agg(
        F.min("start_time").alias("_first"), F.max("start_time").alias("_last"),
        F.sum("_inner").alias("_inner_starts"))
    per_user = Window.partitionBy("user_id").orderBy("_chunk")
    chunks = chunks.withColumn("_before", F.lag("_last").over(per_user))
    opens = (F.col("_before").isNull() | (F.col("_first") > F.col("_before") + gap)).cast("int")
    chunks = chunks.withColumn("_opens", opens).withColumn(
        "_starts", F.col("_opens") + F.col("_inner_starts"))
    earlier = per_user.rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.withColumn("_offset", F.coalesce(F.sum("_starts").over(earlier), F.lit(0)))
    running = within.rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.join(chunks.select("user_id", "_chunk", "_opens", "_offset"), ["user_id", "_chunk"])
    first_row = (F.col("_k") == 1).cast("int") * F.col("_opens")
    numbered = rows.withColumn("_start", first_row + F.col("_inner")).withColumn(
        "session_no", (F.col("_offset") + F.sum("_start").over(running)).cast("bigint"))
    per_logged = numbered.groupBy("user_id", "session_no", "session_id").agg(
        F.min("start_time").alias("_a"), F.max("start_time").alias("_b"),
        F.count(F.lit(1)).alias("_n"))
    return per_logged.groupBy("user_id", "session_no").agg(
        F.min("_a").alias("first_play"), F.max("_b").alias("last_play"),
        F.sum("_n").cast("bigint").alias("plays"),
        F.count(F.lit(1)).alias("logged_sessions"))


#: What makes up a user's profile, in the order in which the history lists it.
PROFILE = ["first_name", "last_name", "gender", "level"]


def user_history(plays: DataFrame, chunk_plays: int = CHUNK_PLAYS) -> DataFrame:
    """Each user's names and level as dated periods.

    A period is a longest run of consecutive plays with an equal profile
    (nulls are equal).  It ends where the user's next period starts; the last
    one has no end.  Periods are numbered from 1 per user, across chunks by
    the number of changes in each chunk.
    """
    rows = (in_chunks(plays.select("user_id", *PROFILE, *PLAY_ORDER), chunk_plays)
            .withColumn("_profile", F.struct(*PROFILE)))
    within = Window.partitionBy("user_id", "_chunk").orderBy("_place")
    changed = F.lag("_profile").over(within).isNotNull() & ~F.col("_profile").eqNullSafe(
        F.lag("_profile").over(within))
    rows = rows.withColumn("_change", changed.cast("int"))

    chunks = rows.groupBy("user_id", "_chunk").agg(
        F.min_by("_profile", "_place").alias("_first"), F.max_by("_profile", "_place").alias("_last"),
        F.sum("_change").alias("_changes"))
    per_user = Window.partitionBy("user_id").orderBy("_chunk")
    opens = (~F.col("_first").eqNullSafe(F.lag("_last").over(per_user))).cast("int")
    chunks = chunks.withColumn("_opens", opens)
    earlier = per_user.rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum(F.col("_opens") + F.col("_changes")).over(earlier), F.lit(0)) + F.col("_opens")
    numbered = rows.join(chunks.select("user_id", "_chunk", offset.alias("_offset")), ["user_id", "_chunk"])
    so_far = F.sum("_change").over(within.rowsBetween(Window.unboundedPreceding, 0))
    periods = (numbered.withColumn("period_no", (F.col("_offset") + so_far).cast("bigint"))
               .groupBy("user_id", "period_no")
               .agg(F.min(F.struct("start_time", "_profile")).alias("_start"),
                    F.count(F.lit(1)).alias("plays")))

    # each period also tells the one before it when it ended
    period, start = F.struct("_start", "plays"), F.col("_start.start_time")
    own = F.struct("period_no", period.alias("own"), F.when(F.lit(False), start).alias("ended"))
    previous = F.struct((F.col("period_no") - 1).alias("period_no"), F.when(F.lit(False), period).alias("own"),
                        start.alias("ended"))
    told = periods.select("user_id", F.inline(F.array(own, previous))).where("period_no > 0")
    return (told.groupBy("user_id", "period_no").agg(F.max("own").alias("own"), F.max("ended").alias("valid_to"))
            .select("user_id", "period_no", *[F.col(f"own._start._profile.{c}").alias(c) for c in PROFILE],
                    F.col("own._start.start_time").alias("valid_from"), "valid_to",
                    F.col("own.plays").alias("plays")))


def weekly_user_retention(plays: DataFrame) -> DataFrame:
    """Users of each starting week who play again in each later week (weeks start on Monday, UTC).

    ``week_no`` counts weeks since the users' first one, where it is 0 and
    holds the whole cohort.
    """
    weeks = plays.select("user_id", F.trunc(F.to_date("start_time"), "week").alias("week")).distinct()
    first = F.min("week").over(Window.partitionBy("user_id"))
    users = (weeks.withColumn("cohort_week", first)
             .groupBy("cohort_week", (F.date_diff("week", "cohort_week") / 7).cast("int").alias("week_no"))
             .agg(F.count(F.lit(1)).alias("users")))
    cohort = F.max(F.when(F.col("week_no") == 0, F.col("users"))).over(Window.partitionBy("cohort_week"))
    return users.withColumn("cohort_users", cohort)


def unmatched_play_causes(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct (song, artist, length) of plays without a catalogue song, with the likely cause.

    ``length``: song and artist are in the catalogue, with another length.
    ``text``: the length is, with song and artist that differ only in case or
    outer spaces.  ``unknown``: neither.
    """
    def loose(column: str):
        return F.trim(F.lower(column))

    missing = (plays.groupBy("song", "artist", "length").agg(F.count(F.lit(1)).alias("plays"))
               .join(catalog, ["song", "artist", "length"], "left_anti"))
    by_name = catalog.select("song", "artist").distinct().withColumn("_named", F.lit(True))
    by_text = (catalog.select("length", loose("song").alias("_song"), loose("artist").alias("_artist"))
               .distinct().withColumn("_alike", F.lit(True)))
    return (missing.join(by_name, ["song", "artist"], "left")
            .withColumn("_song", loose("song")).withColumn("_artist", loose("artist"))
            .join(by_text, ["length", "_song", "_artist"], "left")
            .select("song", "artist", "length", "plays",
                    F.when(F.col("_named"), "length").when(F.col("_alike"), "text")
                    .otherwise("unknown").alias("cause")))


def songs_played_together(fact: DataFrame, k: int = 10) -> DataFrame:
    """For each song, the ``k`` others heard in most of the same sessions (ties by song id).

    Each pair of a session is counted once, in id order, and mirrored only
    after counting.
    """
    heard = fact.select("user_id", "session_id", "song_id").distinct()
    other = heard.withColumnRenamed("song_id", "other_song_id")
    pairs = (heard.join(other, ["user_id", "session_id"]).where(F.col("song_id") < F.col("other_song_id"))
             .groupBy("song_id", "other_song_id").agg(F.count(F.lit(1)).alias("sessions")))
    a, b = F.col("song_id"), F.col("other_song_id")
    both = pairs.select("sessions", F.inline(F.array(
        F.struct(a.alias("song_id"), b.alias("other_song_id")),
        F.struct(b.alias("song_id"), a.alias("other_song_id")))))
    rank = F.row_number().over(Window.partitionBy("song_id").orderBy(F.col("sessions").desc(), "other_song_id"))
    return (both.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("song_id", "rank", "other_song_id", "sessions"))


def song_feedback(log: DataFrame) -> DataFrame:
    """Plays, thumbs and playlist additions per song; feedback counts for the last song played before it in the session.

    Lines delivered again count once. Feedback before a session's first play is left out.
    """
    events = log_event_dedupe(log.where(F.col("userId") != ""))
    so_far = Window.partitionBy("userId", "sessionId").orderBy("ts", "itemInSession", "first_file", "first_line")
    play = F.when(F.col("page") == "NextSong", F.struct("song", "artist"))
    heard = events.select("page", F.last(play, ignorenulls=True).over(so_far).alias("_heard")).where("_heard is not null")
    kinds = {"plays": "NextSong", "thumbs_up": "Thumbs Up", "thumbs_down": "Thumbs Down", "playlist_adds": "Add to Playlist"}
    return heard.groupBy(F.col("_heard.song").alias("song"), F.col("_heard.artist").alias("artist")).agg(
        *(F.count_if(F.col("page") == page).alias(name) for name, page in kinds.items()))
