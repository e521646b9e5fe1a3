"""Exact duplicates found by exchanging compressed fingerprints instead of texts.

Every input partition sends its sorted fingerprints, Golomb coded, to the owners of
the value ranges. An owner answers each sender with a bitmap that marks fingerprints
seen more than once. Only texts with a marked fingerprint are shuffled and compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from starforge.llm.storage import stored
from starforge.operators.joins import rows_among

#: Runs of white space count as one space when texts are compared.
WHITE_SPACE = r"[\x20\x09-\x0D]+"
#: Fingerprint bits beyond those that number the rows: about one text in 2^12 is compared in vain.
SPARE_BITS = 12
#: Fingerprints that one owner handles; the number of owners follows from it.
OWNER_ROWS = 2_000_000
#: Into so many parts each group's rows are dealt when they learn which row stays.
GROUP_PARTS = 16


def golomb_encode(values: np.ndarray) -> bytes:
    """Sorted distinct non-negative integers as Golomb-Rice coded gaps."""
    gaps = np.diff(values, prepend=0)
    low = max(0, int(values[-1] // len(values)).bit_length() - 1) if len(values) else 0
    remainders = (gaps[:, None] >> np.arange(low)) & 1
    quotients = np.zeros(int((gaps >> low).sum()) + len(gaps), np.uint8)
    quotients[np.cumsum((gaps >> low) + 1) - 1] = 1
    head = np.array([len(values), low], "<u4").tobytes()
    return head + np.packbits(remainders.astype(np.uint8)).tobytes() + np.packbits(quotients).tobytes()


def golomb_decode(code: bytes) -> np.ndarray:
    """The integers that ``golomb_encode`` was given."""
    count, low = (int(x) for x in np.frombuffer(code, "<u4", 2))
    middle = 8 + (count * low + 7) // 8
    remainders = np.unpackbits(np.frombuffer(code[8:middle], np.uint8), count=count * low).reshape(count, low)
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(code[middle:], np.uint8)))[:count]
    quotients = np.diff(ends, prepend=-1) - 1
    return np.cumsum((quotients << low) + remainders.astype(np.int64) @ (1 << np.arange(low, dtype=np.int64)))


def _suspects(prints: DataFrame, bits: int, owners: int) -> DataFrame:
    """``row_id`` of the rows whose fingerprint occurs more than once."""
    width = -(-(1 << bits) // owners)

    def send(table: pa.Table) -> pa.Table:
        values, counts = np.unique(table["fingerprint"].to_numpy(), return_counts=True)
        edges = np.searchsorted(values, np.arange(owners + 1) * width)
        filled = np.flatnonzero(np.diff(edges))
        parts = [(values[edges[o]:edges[o + 1]] - o * width, counts[edges[o]:edges[o + 1]] > 1) for o in filled]
        return pa.table({
            "owner": pa.array(filled, pa.int32()),
            "sender": pa.array([table["sender"][0].as_py()] * len(filled), pa.int32()),
            "values": pa.array([golomb_encode(v) for v, _ in parts], pa.binary()),
            "repeated": pa.array([np.packbits(r).tobytes() for _, r in parts], pa.binary()),
        })

    def answer(table: pa.Table) -> pa.Table:
        sent = [golomb_decode(code) for code in table["values"].to_pylist()]
        repeated = [np.unpackbits(np.frombuffer(r, np.uint8), count=len(v)) for r, v in zip(table["repeated"].to_pylist(), sent)]
        _, where, counts = np.unique(np.concatenate(sent), return_inverse=True, return_counts=True)
        marked = (counts[where] > 1) | (np.bincount(where, np.concatenate(repeated)) > 0)[where]
        bitmaps = np.split(marked, np.cumsum([len(v) for v in sent])[:-1])
        return pa.table({
            "sender": table["sender"], "owner": table["owner"],
            "bitmap": pa.array([np.packbits(b).tobytes() for b in bitmaps], pa.binary()),
            "size": pa.array([len(b) for b in bitmaps], pa.int64()),
        })

    def resolve(rows: pa.Table, answers: pa.Table) -> pa.Table:
        prints = rows["fingerprint"].to_numpy()
        answers = answers.sort_by("owner")
        marks = [np.unpackbits(np.frombuffer(b, np.uint8), count=n)
                 for b, n in zip(answers["bitmap"].to_pylist(), answers["size"].to_pylist())]
        found = np.unique(prints)[np.concatenate(marks).astype(bool)]
        return rows.select(["row_id"]).filter(pa.array(np.isin(prints, found)))

    sent = prints.select("sender", "fingerprint").groupBy("sender").applyInArrow(
        send, "owner int, sender int, values binary, repeated binary")
    answers = sent.groupBy("owner").applyInArrow(answer, "sender int, owner int, bitmap binary, size long")
    return prints.select("sender", "fingerprint", "row_id").groupBy("sender").cogroup(
        answers.groupBy("sender")).applyInArrow(resolve, f"row_id {prints.schema['row_id'].dataType.simpleString()}")


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """For every row the row that stays of its group of equal texts.

    Texts are equal when they are identical after each run of ASCII white space is
    replaced by one space; null counts as empty. The row with the smallest id stays.
    Returns one row per input row: the id, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256`` of the normalised text. Rows that repeat an id and its text are
    all kept or all dropped; a null id stays only where no other row has its text.
    An empty table gives an empty result; other columns are not looked at.
    """
    spark = docs.sparkSession
    texts = docs.select(
        F.col(id_column).alias("row_id"),
        F.regexp_replace(F.coalesce(F.col(text_column), F.lit("")), WHITE_SPACE, " ").alias("body"))
    prints = stored(texts.select(
        "row_id", F.sha2("body", 256).alias("text_sha256"), F.xxhash64("body").alias("hash"),
        F.spark_partition_id().alias("sender")), "exact-dedup")
    rows = prints.count()
    bits = min(62, rows.bit_length() + SPARE_BITS)
    owners = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // OWNER_ROWS))
    prints = prints.withColumn("fingerprint", F.shiftrightunsigned("hash", 64 - bits))
    suspects = stored(_suspects(prints, bits, owners).distinct(), "exact-dedup")
    compared = stored(rows_among(texts, suspects, "row_id"), "exact-dedup")
    parts = F.explode(F.sequence(F.lit(0), F.lit(GROUP_PARTS - 1))).alias("part")
    groups = compared.groupBy("body").agg(F.min("row_id").alias("first"), F.count("*").alias("copies")).where(
        "copies > 1").select(F.sha2("body", 256).alias("text_sha256"), "first", "copies", parts)
    part = F.pmod(F.xxhash64("row_id", "hash"), F.lit(GROUP_PARTS)).cast("int")
    keep = F.when(F.col("copies").isNull(), F.col("row_id")).otherwise(F.col("first"))
    return prints.withColumn("part", part).join(groups, ["text_sha256", "part"], "left").select(
        F.col("row_id").alias(id_column), keep.alias("keep_id"), F.coalesce("copies", F.lit(1)).alias("group_size"),
        F.col("row_id").eqNullSafe(keep).alias("kept"), "text_sha256")
