"""Packs tokenized documents into sequences of fixed capacity, planned on lengths alone.

Best-fit runs over the histogram of piece lengths, which has at most ``capacity`` rows
however many documents there are. It yields slots for the first, second, ... piece of
each length; pieces take their slot by a join on their rank within their length.
"""

from __future__ import annotations

import bisect
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from starforge.llm.storage import stored
from starforge.llm.text import text_slices
from starforge.llm.tokenizing import TokenIds

#: The id that closes every document.
END_ID = 0
SLOTS = "length int, first_rank long, last_rank long, per_sequence long, first_sequence long, first_offset long"


def plan_slots(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over counts of lengths.

    Sequences filled alike are held as one entry (room left, contents, how many), so the
    work depends on the number of distinct lengths only. Returns rows as in ``SLOTS``:
    pieces ``first_rank`` to ``last_rank`` of a length lie ``per_sequence`` to a sequence.
    """
    rooms: list[int] = []  # sorted room sizes that have open sequences
    opened: dict[int, list[tuple[tuple, int]]] = defaultdict(list)

    def put(room: int, contents: tuple, count: int) -> None:
        if not opened[room]:
            bisect.insort(rooms, room)
        opened[room].append((contents, count))

    for length, left in sorted(histogram.items(), reverse=True):
        while left:
            at = bisect.bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                contents, count = opened[room].pop()
                if not opened[room]:
                    rooms.pop(at)
            else:
                room, contents, count = capacity, (), left
            each = min(room // length, left)
            used = min(count, left // each)
            put(room - each * length, (*contents, (length, each)), used)
            if count > used and contents:
                put(room, contents, count - used)
            left -= used * each
    slots, sequence, ranks = [], 0, defaultdict(int)
    for groups in opened.values():
        for contents, count in groups:
            offset = 0
            for length, each in contents:
                slots.append((length, ranks[length], ranks[length] + count * each - 1, each, sequence, offset))
                ranks[length] += count * each
                offset += length * each
            sequence += count
    return slots


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, id_column: str = "doc_id",
                 text_column: str = "text", with_ids: bool = False) -> DataFrame:
    """Documents as pieces of at most ``capacity`` token ids, each document closed by ``END_ID``.

    Only longer documents are cut; all pieces but the first then have full length.
    ``block`` and ``rank`` number the pieces of one length within one task.
    """
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, ranks = TokenIds(tokenizer), defaultdict(int)
        block = TaskContext.get().partitionId()
        for batch in text_slices(batches, "body"):
            rows = []
            for row, ids in enumerate(encoder.encode(batch["body"])):
                ids = np.append(ids, np.uint32(END_ID)).astype("<u4")
                cuts = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
                for piece, (start, stop) in enumerate(zip(cuts, cuts[1:])):
                    part = ids[start:stop].tobytes()
                    rows.append((row, piece, start, stop - start, zlib.crc32(part), ranks[stop - start],
                                 part if with_ids else None))
                    ranks[stop - start] += 1
            row, piece, start, length, crc, rank, part = zip(*rows)
            columns = [batch["row_id"].take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                       pa.array(length, pa.int32()), pa.array(crc, pa.int64()), pa.array([block] * len(rows), pa.int32()),
                       pa.array(rank, pa.int64()), pa.array(part, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    names = ["row_id", "piece", "start", "length", "ids_crc32", "block", "rank", "ids"]
    ids = docs.select(F.col(id_column).alias("row_id"), F.col(text_column).alias("body"))
    kind = ids.schema["row_id"].dataType.simpleString()
    return ids.mapInArrow(pieces, f"row_id {kind}, piece int, start long, length int, ids_crc32 long, "
                                  "block int, rank long, ids binary")


def pack(docs: DataFrame, tokenizer: str, capacity: int = 2048, id_column: str = "doc_id",
         text_column: str = "text", with_ids: bool = False) -> DataFrame:
    """Place every document in sequences of at most ``capacity`` tokens.

    ``tokenizer`` is the JSON definition of a byte-level BPE tokenizer. Returns a row per
    piece: the id, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id`` and
    ``offset``, and with ``with_ids`` the ids themselves (``ids``: unsigned 32-bit,
    little-endian). A null or empty text is one piece holding just the closing id. Rows
    with a null or repeated id are packed like any other; an empty table gives no rows.
    """
    spark = docs.sparkSession
    pieces = stored(token_pieces(docs, tokenizer, capacity, id_column, text_column, with_ids), "packing")
    counts = pieces.groupBy("block", "length").count()
    before = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    earlier = counts.select("block", "length", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    slots = spark.createDataFrame(plan_slots(histogram, capacity), SLOTS)
    ranked = pieces.join(earlier, ["block", "length"]).withColumn("rank", F.col("rank") + F.col("earlier"))
    placed = ranked.join(F.broadcast(slots), "length").where("rank between first_rank and last_rank")
    nth = F.col("rank") - F.col("first_rank")
    return placed.select(
        F.col("row_id").alias(id_column), "piece", "start", F.col("length").cast("long").alias("length"), "ids_crc32",
        (F.col("first_sequence") + F.floor(nth / F.col("per_sequence"))).alias("sequence_id"),
        (F.col("first_offset") + nth % F.col("per_sequence") * F.col("length")).alias("offset"),
        *(["ids"] if with_ids else []))
