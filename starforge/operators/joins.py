"""Joins: equi-joins on natural keys, lookups, semi joins and a substring match.

Broadcasts are never forced on tables that grow with the data.  Code tables
parsed from a label file are broadcast only after a bounded row count
confirms they are small; otherwise the planner (with adaptive execution)
chooses the join strategy from runtime sizes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.text import match_key
from starforge.operators.transforms import keep_one_per_key, q

#: Largest lookup table (rows) that is ever broadcast by hint.
BROADCAST_ROW_LIMIT = 200_000

#: Most 64-bit words of the filter that tells which rows may have one of many keys. With very many keys it lets others pass,
#: too, which costs only time.
FILTER_WORDS = 1 << 18


def broadcast_bounded(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast only when ``df`` has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows.  A larger table is returned
    unhinted and joined by shuffle.
    """
    small = df.limit(max_rows + 1).count() <= max_rows
    return F.broadcast(df) if small else df


def catalog_join(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Songs with their artist: ``song, artist, length, song_id, artist_id``.

    Inner join on ``artist_id``; songs whose artist is unknown drop out.
    """
    return (songs.alias("s").join(artists.alias("a"), F.col("s.artist_id") == F.col("a.artist_id"))
            .select(F.col("s.title").alias("song"), F.col("a.name").alias("artist"),
                    F.col("s.duration").alias("length"), F.col("s.song_id"),
                    F.col("s.artist_id")))


def enrich_left_join(events: DataFrame, catalog: DataFrame,
                     pairs: Sequence[tuple[str, str]], take: Sequence[str]) -> DataFrame:
    """Left join on exact key equality, adding ``take`` columns of the catalogue.

    Unmatched rows keep nulls; a key matching several catalogue rows fans out.
    """
    right = catalog.select(*[F.col(r).alias(f"_k{i}") for i, (_, r) in enumerate(pairs)],
                           *[q(c) for c in take])
    cond = None
    for i, (lcol, _) in enumerate(pairs):
        c = events[lcol] == right[f"_k{i}"]
        cond = c if cond is None else cond & c
    joined = events.join(right, cond, "left")
    return joined.drop(*[f"_k{i}" for i in range(len(pairs))])


def match_inner_join(events: DataFrame, catalog: DataFrame,
                     pairs: Sequence[tuple[str, str]], take: Sequence[str]) -> DataFrame:
    """Inner join on exact key equality, adding ``take`` columns of the catalogue.

    Each partition's catalogue rows are held in a hash table, so the events, the larger side, are not sorted.
    """
    right = catalog.select(*[F.col(r).alias(f"_k{i}") for i, (_, r) in enumerate(pairs)],
                           *[q(c) for c in take]).hint("shuffle_hash")
    cond = None
    for i, (lcol, _) in enumerate(pairs):
        c = events[lcol] == right[f"_k{i}"]
        cond = c if cond is None else cond & c
    return events.join(right, cond, "inner").drop(*[f"_k{i}" for i in range(len(pairs))])


def resolve_one(events: DataFrame, catalog: DataFrame, pairs: Sequence[tuple[str, str]],
                pick_by: str, take: Sequence[str]) -> DataFrame:
    """Left join to at most one catalogue row per key: the one with the smallest ``pick_by``.

    The catalogue is reduced to one row per natural key first, so events
    never fan out and each key is matched by a plain equi-join.
    """
    keys = [r for _, r in pairs]
    extra = [c for c in take if c != pick_by]
    one = keep_one_per_key(catalog, keys, [pick_by, *extra], "first", [pick_by, *extra])
    return enrich_left_join(events, one, pairs, take)


def destination_semi_join(left: DataFrame, right: DataFrame, left_col: str,
                          right_col: str) -> DataFrame:
    """Rows of ``left`` whose ``left_col`` equals ``right_col`` of at least one ``right`` row.

    A semi join: each ``left`` row appears at most once however many rows
    of ``right`` match it.  ``right`` is reduced to its distinct keys first,
    combined map-side, so a large ``right`` ships only its key set.
    """
    keys = right.select(q(right_col).alias("_key")).where(F.col("_key").isNotNull()).distinct()
    return left.join(keys, left[left_col] == keys["_key"], "left_semi")


def _marked(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """``df`` with ``_may``: false for rows whose ``key`` is surely not in ``keys``.

    Every key sets one of about 16 bits for each key; the words that hold them are joined to the rows by broadcast.
    """
    words = min(FILTER_WORDS, keys.count() // 4 + 1)
    place = F.pmod(F.xxhash64(q(key)), F.lit(64 * words))
    word, bit = F.shiftright(place, 6), place.bitwiseAND(F.lit(63)).cast("int")
    filled = keys.select(word.alias("_word"), bit.alias("_bit")).groupBy("_word").agg(
        F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_bits"))
    marked = df.withColumn("_at", word).join(F.broadcast(filled), F.col("_at") == F.col("_word"), "left")
    return marked.withColumn("_may", F.getbit(F.coalesce("_bits", F.lit(0).cast("bigint")), bit) == 1).drop("_at", "_word", "_bits")


def rows_among(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` is in ``keys``, null among nulls; only rows that may be are shuffled."""
    known = keys.select(q(key).alias("_key"))
    return _marked(df, keys, key).where("_may").drop("_may").join(known, q(key).eqNullSafe(F.col("_key")), "left_semi")


def rows_not_among(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` isn't in ``keys``, where null equals null; only rows that may be are shuffled."""
    known, marked = keys.select(q(key).alias("_key")), _marked(df, keys, key)
    unsure = marked.where("_may").join(known, q(key).eqNullSafe(F.col("_key")), "left_anti")
    return marked.where("not _may").union(unsure).drop("_may")


def _maybe_broadcast(df: DataFrame, broadcast: bool | None) -> DataFrame:
    if broadcast is None:
        return broadcast_bounded(df)
    return F.broadcast(df) if broadcast else df


def decode_lookup(df: DataFrame, column: str, codes: DataFrame, code_col: str,
                  label_col: str, alias: str, default: str,
                  broadcast: bool | None = None) -> DataFrame:
    """Add ``alias``: the label of ``column``'s code in ``codes``, else ``default``.

    ``codes`` must hold each code once.  ``broadcast`` says whether the
    caller has already established that ``codes`` is small; ``None`` checks
    it here with a bounded count.
    """
    lookup = codes.select(q(code_col).alias("_code"), q(label_col).alias("_label"))
    lookup = _maybe_broadcast(lookup, broadcast)
    joined = df.join(lookup, df[column] == lookup["_code"], "left")
    return joined.withColumn(alias, F.coalesce(F.col("_label"), F.lit(default))).drop("_code", "_label")


def validate_domain(df: DataFrame, column: str, valid: DataFrame, code_col: str,
                    alias: str, default: str, broadcast: bool | None = None) -> DataFrame:
    """Add ``alias``: ``column`` if it is one of the valid codes (exact match), else ``default``.

    ``broadcast`` as in ``decode_lookup``.
    """
    codes = valid.select(q(code_col).alias("_valid")).distinct()
    codes = _maybe_broadcast(codes, broadcast)
    joined = df.join(codes, df[column] == codes["_valid"], "left")
    return joined.withColumn(alias, F.coalesce(F.col("_valid"), F.lit(default))).drop("_valid")


def substring_first_match(needles: DataFrame, needle_col: str, haystack: DataFrame,
                          hay_col: str, position_col: str, code_col: str, alias: str,
                          equal_keys: Sequence[tuple[str, str]] = ()) -> DataFrame:
    """Per distinct needle row, the code of the first haystack row containing it.

    Containment ignores case and all whitespace on both sides; an empty
    needle matches nothing.  ``equal_keys`` pairs (needle column, haystack
    column) must also be equal, which turns the theta join into an equi-join
    with a containment filter.  Among matches the smallest ``position_col``
    wins; no match gives null.  Needles are deduplicated before matching, so
    the cost is distinct needles times candidate labels.
    """
    key_cols = [n for n, _ in equal_keys]
    distinct = needles.select(q(needle_col), *[q(c) for c in key_cols]).distinct()
    left = distinct.withColumn("_needle", match_key(q(needle_col)))
    right = haystack.select(match_key(q(hay_col)).alias("_hay"), q(position_col).alias("_pos"),
                            q(code_col).alias("_code"),
                            *[q(h).alias(f"_eq{i}") for i, (_, h) in enumerate(equal_keys)])
    cond = (F.length(left["_needle"]) > 0) & F.contains(right["_hay"], left["_needle"])
    for i, (n, _) in enumerate(equal_keys):
        cond = cond & (left[n] == right[f"_eq{i}"])
    matched = left.join(right, cond, "inner")
    best = matched.groupBy(q(needle_col), *[q(c) for c in key_cols]).agg(
        F.min(F.struct("_pos", "_code")).alias("_best"))
    result = distinct.join(best, [needle_col, *key_cols], "left") \
        .select(q(needle_col), *[q(c) for c in key_cols], F.col("_best._code").alias(alias))
    return result
