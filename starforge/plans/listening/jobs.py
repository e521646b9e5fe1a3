"""Whole listening jobs: the file-by-file star, the staged warehouse load, the Parquet lake.

Each job reads raw JSON with declared schemas and writes its tables below an
output root.  Parsed plays are staged to Parquet once and every table that
needs them reads the staged copy, so the JSON is parsed a single time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from starforge import specs
from starforge.operators.quality import TableChecks, gate, quality_report
from starforge.operators.sinks import colocated_layout, parquet_partitioned_sink, parquet_sink
from starforge.operators.versions import Files, TableVersions
from starforge.plans.listening import star
from starforge.sources.files import json_stage_by_name, json_tree_scan, parquet_partitioned_scan


def _with_fields(schema: StructType, *extra: StructField) -> StructType:
    return StructType([*extra, *schema.fields])


#: Song JSON whose records name their file and position.
SONG_JSON_WITH_SOURCE = _with_fields(specs.SONG_JSON, StructField("source_file", StringType()),
                                     StructField("record_no", IntegerType()))
#: Log JSON whose records name their file and line.
LOG_JSON_WITH_SOURCE = _with_fields(specs.LOG_JSON, StructField("source_file", StringType()),
                                    StructField("line_no", IntegerType()))


def read_song_files(spark: SparkSession, root: str, provenance: str = "scan") -> DataFrame:
    """Song records below ``root``, failing on a malformed record.

    ``provenance='scan'`` takes ``source_file``/``record_no`` from the scan
    (file path and record position); ``'fields'`` reads them from the records.
    """
    if provenance == "fields":
        return json_tree_scan(spark, root, SONG_JSON_WITH_SOURCE, with_position=False)
    return json_tree_scan(spark, root, specs.SONG_JSON).withColumnRenamed("line_no", "record_no")


def read_log_files(spark: SparkSession, root: str, provenance: str = "scan") -> DataFrame:
    """Activity-log lines below ``root``, failing on a malformed line (see ``read_song_files``)."""
    if provenance == "fields":
        return json_tree_scan(spark, root, LOG_JSON_WITH_SOURCE, with_position=False)
    return json_tree_scan(spark, root, specs.LOG_JSON)


def star_checks(tables: dict[str, DataFrame]) -> list[TableChecks]:
    """Checks of the five star tables: non-empty, unique key, required columns filled."""
    return [TableChecks(s.name, tables[s.name], s.key, tuple(s.required))
            for s in specs.LISTENING_STAR]


def build_listening_star(spark: SparkSession, songs: DataFrame, log: DataFrame,
                         out_root: str) -> dict[str, DataFrame]:
    """Write songs, artists, users, time and songplays (all plays kept) below ``out_root``.

    Songs and artists are written first and plays are matched against the
    stored catalogue.  Returns the stored tables, keyed by name.
    """
    parquet_sink(star.dim_songs(songs), f"{out_root}/songs")
    parquet_sink(star.dim_artists(songs), f"{out_root}/artists")
    stored_songs = spark.read.parquet(f"{out_root}/songs")
    stored_artists = spark.read.parquet(f"{out_root}/artists")
    parquet_sink(star.play_events(log), f"{out_root}/staging_plays")
    plays = spark.read.parquet(f"{out_root}/staging_plays")
    parquet_sink(star.dim_users(plays), f"{out_root}/users")
    parquet_sink(star.dim_time(plays), f"{out_root}/time")
    catalog = star.catalog_join(stored_songs, stored_artists)
    parquet_sink(star.fact_plays_all(plays, catalog), f"{out_root}/songplays")
    return {name: spark.read.parquet(f"{out_root}/{name}")
            for name in ("songplays", "users", "songs", "artists", "time")}


def star_quality_report(spark: SparkSession, tables: dict[str, DataFrame], out_path: str) -> DataFrame:
    """Write the star's quality report to ``out_path`` and return it (with its ``_order``)."""
    quality_report(star_checks(tables)).write.mode("errorifexists").parquet(out_path)
    return spark.read.parquet(out_path)


def listening_star_build(spark: SparkSession, song_root: str, log_root: str, out_root: str,
                         provenance: str = "scan") -> DataFrame:
    """Whole job: JSON songs and logs to the checked five-table star; returns songplays.

    Raises ``DataQualityError`` if any star check fails.
    """
    songs = read_song_files(spark, song_root, provenance)
    log = read_log_files(spark, log_root, provenance)
    tables = build_listening_star(spark, songs, log, out_root)
    gate(star_quality_report(spark, tables, f"{out_root}/_quality"))
    return tables["songplays"]


def publish_star(store: TableVersions, songs: DataFrame, log: DataFrame) -> int:
    """Build the five tables from song records and log lines and publish them together; returns the version.

    A load that stops before its last table is complete publishes nothing.
    """
    folder = store.new_folder()
    tables = build_listening_star(store.spark, songs, log, folder)
    return store.commit({name: Files(df.schema, {None: f"{folder}/{name}"}) for name, df in tables.items()})


def warehouse_star_load(spark: SparkSession, song_root: str, log_root: str, out_root: str,
                        namespace: str = "warehouse", buckets: int | None = None) -> DataFrame:
    """Whole job: stage raw JSON by field name, then load the star at the warehouse grain.

    Staging tables keep every source field under its own name.  The fact is
    loaded first (matched, collapsed plays), then users (one row per name
    variant), songs, artists (distinct attribute rows) and time.  Songplays
    and users are bucketed on ``user_id``, by default in as many buckets as the events need, so their
    join needs no shuffle; every table is sorted on its join key.
    """
    from starforge.operators.sinks import bucket_count, bucket_of, create_namespace

    create_namespace(spark, namespace, f"{out_root}/{namespace}.db")
    staged_events = json_stage_by_name(spark, log_root, LOG_JSON_WITH_SOURCE)
    staged_songs = json_stage_by_name(spark, song_root, SONG_JSON_WITH_SOURCE)
    parquet_sink(staged_events, f"{out_root}/staging_events")
    parquet_sink(staged_songs, f"{out_root}/staging_songs")
    events = spark.read.parquet(f"{out_root}/staging_events")
    songs = spark.read.parquet(f"{out_root}/staging_songs")
    plays = star.play_events(events)
    buckets = buckets or bucket_count(spark, events.count())

    fact = star.fact_plays_matched(plays, songs, with_partitions=False,
                                   along=[bucket_of("user_id", buckets), F.col("start_time")])
    stored_fact = colocated_layout(
        spark, fact, f"`{namespace}`.songplays",
        f"{out_root}/songplays", "user_id", buckets, ["user_id", "start_time"])
    colocated_layout(spark, star.dim_users_by_name(plays).hint("rebalance", "user_id"),
                     f"`{namespace}`.users", f"{out_root}/users", "user_id", buckets, ["user_id"])
    colocated_layout(spark, star.dim_songs(songs), f"`{namespace}`.songs", f"{out_root}/songs",
                     None, buckets, ["song_id"])
    colocated_layout(spark, star.dim_artists_distinct(songs), f"`{namespace}`.artists",
                     f"{out_root}/artists", None, buckets, ["artist_id"])
    colocated_layout(spark, star.dim_time(plays), f"`{namespace}`.time", f"{out_root}/time",
                     None, buckets, ["start_time"])
    return stored_fact


#: Songplays dataset schema with its partition columns, for reading it back.
LAKE_SONGPLAYS = specs.schema_of(specs.SONGPLAYS.ddl + ", year INT, month INT")

#: Schemas of the lake datasets; partition columns (songs: year and maybe artist_id; time and
#: songplays: year, month) get their declared types instead of types guessed from folder names.
LAKE_SCHEMAS = {
    "songs": specs.SONGS.schema,
    "artists": specs.ARTISTS.schema,
    "users": specs.USERS.schema,
    "time": specs.TIME.schema,
    "songplays": LAKE_SONGPLAYS,
}


def read_lake(spark: SparkSession, out_root: str) -> dict[str, DataFrame]:
    """The five lake datasets read back with their declared schemas and column order."""
    return {name: parquet_partitioned_scan(spark, f"{out_root}/{name}", schema)
            .select(*schema.fieldNames())
            for name, schema in LAKE_SCHEMAS.items()}


def lake_star_write(spark: SparkSession, song_root: str, log_root: str, out_root: str,
                    song_partitions: tuple[str, ...] = ("year",),
                    provenance: str = "scan") -> DataFrame:
    """Whole job: the star as partitioned Parquet datasets; returns songplays read back.

    songs by ``song_partitions`` (``("year", "artist_id")`` on request),
    artists unpartitioned (distinct rows), users at the per-name grain, time
    and songplays by (year, month).  Every dataset is overwritten.
    """
    songs = read_song_files(spark, song_root, provenance)
    log = read_log_files(spark, log_root, provenance)
    parquet_sink(star.play_events(log), f"{out_root}/staging_plays")
    plays = spark.read.parquet(f"{out_root}/staging_plays")
    parquet_partitioned_sink(star.dim_songs(songs), f"{out_root}/songs", list(song_partitions))
    parquet_sink(star.dim_artists_distinct(songs), f"{out_root}/artists")
    parquet_sink(star.dim_users_by_name(plays), f"{out_root}/users")
    parquet_partitioned_sink(star.dim_time(plays), f"{out_root}/time", ["year", "month"])
    parquet_partitioned_sink(star.fact_plays_matched(plays, songs, along=[F.col("start_time")]), f"{out_root}/songplays",
                             ["year", "month"], gathered=True)
    return read_lake(spark, out_root)["songplays"]
