"""Serving queries over the event CSV line table (``event_csv_lines.parquet``).

Every function takes ``(spark, data_dir)``.  Table builders store their
result laid out for lookups by key in a fresh run folder and return the
stored table; the three lookups open a table that an earlier one has stored
if the event lines are still the same.  They take their parameters as keyword
arguments and default to the smallest key present.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge import specs
from starforge.operators.sinks import bucket_count, create_namespace, csv_quoted_sink, keyed_layout, open_bucketed, parquet_sink
from starforge.operators.versions import Files, TableVersions
from starforge.plans.serving import tables
from starforge.session import run_folder, shared_root
from starforge.sources.tables import read_table, table_state

log = logging.getLogger(__name__)

def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "event_csv_lines")


def csv_event_parse(spark, data_dir):
    """Every data line of the event CSV files split into its seventeen text fields."""
    return tables.csv_event_parse(lines(spark, data_dir))


def report_consolidation(spark: SparkSession, raw_lines: DataFrame, out: str) -> DataFrame:
    """Write the per-file audit (data lines read, lines kept) and log the totals."""
    parquet_sink(tables.consolidation_counts(raw_lines), f"{out}/consolidation_report")
    report = spark.read.parquet(f"{out}/consolidation_report")
    totals = report.agg(F.sum("data_rows").alias("read"), F.sum("kept_rows").alias("kept")).first()
    log.info("consolidated event files: %s data rows read, %s kept", totals["read"], totals["kept"])
    return report


def consolidate_events(spark, data_dir):
    """Consolidated events; also written as one header-first, fully quoted CSV dataset.

    The per-file audit of rows read and kept is written beside it.
    """
    out = run_folder(spark, "consolidate_events")
    raw = lines(spark, data_dir)
    consolidated = tables.consolidate_events(tables.csv_event_parse(raw))
    csv_quoted_sink(consolidated, f"{out}/event_datafile")
    report_consolidation(spark, raw, out)
    return consolidated


def consolidation_counts(spark, data_dir):
    """Per event file: data lines read and lines kept by consolidation."""
    return tables.consolidation_counts(lines(spark, data_dir))


def _kept(spark, data_dir):
    return tables.keep_with_artist(tables.csv_event_parse(lines(spark, data_dir)))


def store_serving_table(spark: SparkSession, df: DataFrame, spec: specs.TableSpec, out: str,
                        partition_key: list[str], clustering: list[str], buckets: int,
                        namespace: str = "serving") -> DataFrame:
    """Drop and re-create ``namespace.<spec.name>`` laid out by its partition and clustering keys."""
    create_namespace(spark, namespace, f"{out}/{namespace}.db")
    df = df.select(*spec.columns).hint("rebalance", partition_key[0])
    return keyed_layout(spark, df, f"`{namespace}`.`{spec.name}`", f"{out}/{spec.name}",
                        partition_key, clustering, buckets)


def _buckets(spark, data_dir) -> int:
    return bucket_count(spark, lines(spark, data_dir).count())


#: Each table's builder, and the columns that it is looked up and ordered by.
LAYOUTS = {
    specs.SONG_INFO: (tables.song_info, ["session_id", "item_in_session"], []),
    specs.ARTIST_USER_INFO: (tables.artist_user_info, ["user_id", "session_id"], ["item_in_session"]),
    specs.SONG_USER_INFO: (tables.song_user_info, ["song"], ["user_id"]),
}


def _store(spark: SparkSession, data_dir: str, spec: specs.TableSpec, out: str) -> DataFrame:
    build, key, clustering = LAYOUTS[spec]
    return store_serving_table(spark, build(_kept(spark, data_dir)), spec, out, key, clustering, _buckets(spark, data_dir))


def song_info_table(spark, data_dir):
    """Stored (session, item) -> artist, song, length table; last write wins."""
    return _store(spark, data_dir, specs.SONG_INFO, run_folder(spark, "song_info_table"))


def artist_user_info_table(spark, data_dir):
    """Stored (user, session, item) -> play and user name table; last write wins."""
    return _store(spark, data_dir, specs.ARTIST_USER_INFO, run_folder(spark, "artist_user_info_table"))


def song_user_info_table(spark, data_dir):
    """Stored (song, user) -> user name table; last write wins."""
    return _store(spark, data_dir, specs.SONG_USER_INFO, run_folder(spark, "song_user_info_table"))


def open_serving_table(spark: SparkSession, data_dir: str, spec: specs.TableSpec) -> DataFrame:
    """The serving table of the event lines as they are now, built only if no earlier lookup has stored it.

    Tables are kept in the shared folder under the state of the files they were made
    from, so changed event lines give a new table.
    """
    state, buckets = table_state(spark, data_dir, "event_csv_lines"), _buckets(spark, data_dir)
    store = TableVersions(spark, f"{shared_root(spark)}/starforge/serving-lookups/{spec.name}-{state}-{buckets}")
    if not store.newest():
        folder = store.new_folder()
        _store(spark, data_dir, spec, folder)
        store.commit({spec.name: Files(spec.schema, {None: f"{folder}/{spec.name}"})})
    _, key, clustering = LAYOUTS[spec]
    create_namespace(spark, "lookups", f"{shared_root(spark)}/starforge/lookups.db")
    return open_bucketed(spark, spec.schema, f"`lookups`.`{spec.name}_{state}_{buckets}`", store.files()[spec.name].folders[None],
                         key[0], buckets, [*key, *clustering])


def _smallest(df: DataFrame, cols: list[str]):
    row = df.select(*cols).orderBy(*cols).limit(1).collect()
    return tuple(row[0]) if row else tuple(None for _ in cols)


def session_item_lookup(spark, data_dir, session_id: int | None = None,
                        item_in_session: int | None = None):
    """Artist, song and length at one (session, item) of the stored table."""
    stored = open_serving_table(spark, data_dir, specs.SONG_INFO)
    if session_id is None or item_in_session is None:
        session_id, item_in_session = _smallest(stored, ["session_id", "item_in_session"])
    return tables.session_item_lookup(stored, session_id, item_in_session)


def session_playlist(spark, data_dir, user_id: int | None = None, session_id: int | None = None):
    """One user's plays in one session, in item order, from the stored table."""
    stored = open_serving_table(spark, data_dir, specs.ARTIST_USER_INFO)
    if user_id is None or session_id is None:
        user_id, session_id = _smallest(stored, ["user_id", "session_id"])
    return tables.session_playlist(stored, user_id, session_id)


def song_listeners(spark, data_dir, song: str | None = None):
    """Listeners of one song title, ordered by user id, from the stored table."""
    stored = open_serving_table(spark, data_dir, specs.SONG_USER_INFO)
    if song is None:
        (song,) = _smallest(stored, ["song"])
    return tables.song_listeners(stored, song)


def load_serving_tables(spark: SparkSession, raw_lines: DataFrame, out: str) -> dict[str, DataFrame]:
    """Consolidate event lines once, write the quoted CSV, load the three keyed tables, answer lookups.

    The consolidated events (with their positions) are staged once as
    Parquet; the CSV hand-off and all three tables read that staged copy.
    Returns the consolidated ``events`` and the stored tables by name.
    """
    parquet_sink(tables.keep_with_artist(tables.csv_event_parse(raw_lines)), f"{out}/staging_events")
    kept = spark.read.parquet(f"{out}/staging_events")
    csv_quoted_sink(kept.select(*specs.CONSOLIDATED_FIELDS), f"{out}/event_datafile")
    report_consolidation(spark, raw_lines, out)
    buckets = bucket_count(spark, kept.count())
    song_info = store_serving_table(spark, tables.song_info(kept), specs.SONG_INFO, out,
                                    ["session_id", "item_in_session"], [], buckets=buckets)
    artist_user = store_serving_table(spark, tables.artist_user_info(kept), specs.ARTIST_USER_INFO,
                                      out, ["user_id", "session_id"], ["item_in_session"],
                                      buckets=buckets)
    song_user = store_serving_table(spark, tables.song_user_info(kept), specs.SONG_USER_INFO, out,
                                    ["song"], ["user_id"], buckets=buckets)
    s, i = _smallest(song_info, ["session_id", "item_in_session"])
    u, s2 = _smallest(artist_user, ["user_id", "session_id"])
    (title,) = _smallest(song_user, ["song"])
    if s is not None:
        parquet_sink(tables.session_item_lookup(song_info, s, i), f"{out}/answers/session_item")
    if u is not None:
        parquet_sink(tables.session_playlist(artist_user, u, s2), f"{out}/answers/session_playlist")
    if title is not None:
        parquet_sink(tables.song_listeners(song_user, title), f"{out}/answers/song_listeners")
    return {"events": kept.select(*specs.CONSOLIDATED_FIELDS), "song_info": song_info,
            "artist_user_info": artist_user, "song_user_info": song_user}


def serving_tables_build(spark, data_dir):
    """Whole job: write the quoted CSV and load the three keyed tables; returns the consolidated rows."""
    return load_serving_tables(spark, lines(spark, data_dir), run_folder(spark, "serving_tables_build"))["events"]
