"""Cross-entropy difference between a target and a background language model.

Both are character n-gram models over one shared vocabulary of n-grams, counted over
all documents. A document's score is the mean difference of its per-character losses.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from starforge.llm.text import text_slices

#: Longest n-gram.
ORDER = 4
#: N-grams are numbered by a hash of so many bits; the number bounds the models' size.
VOCABULARY_BITS = 21
#: Weight of the shorter n-gram's estimate, in observations.
BACK_OFF = 8.0


def _ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the n-grams that end at each character, a row per order, and for each character its text.

    Texts stand between boundary marks (text -1), so no n-gram spans two of them.
    """
    texts = pc.utf8_lower(pc.fill_null(texts, ""))
    sizes = pc.utf8_length(texts).to_numpy(zero_copy_only=False)
    gap = "\0" * ORDER
    codes = np.frombuffer((gap + gap.join(texts.to_pylist())).encode("utf-32-le"), "<u4").astype(np.uint64)
    owner = np.full(len(codes), -1, np.int32)
    rows = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    owner[np.arange(len(rows)) + (rows.astype(np.int64) + 1) * ORDER] = rows
    grams = np.empty((ORDER, len(codes)), np.int32)
    key = np.zeros(len(codes), np.uint64)
    for order in range(ORDER):
        key = (np.concatenate(([np.uint64(0)], key[:-1])) + codes + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        key ^= key >> np.uint64(29)
        grams[order] = key >> np.uint64(64 - VOCABULARY_BITS)
    return grams, owner


def count_ngrams(docs: DataFrame, is_target: Column, text_column: str = "text") -> DataFrame:
    """How often each n-gram of the vocabulary occurs in all documents and in the target's."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, 1 << VOCABULARY_BITS), np.int64)
        for batch in text_slices(batches, "body"):
            grams, owner = _ngrams(batch["body"])
            wanted = np.append(pc.fill_null(batch["target"], False).to_numpy(zero_copy_only=False), False)[owner]
            for order in grams:
                totals[0] += np.bincount(order[owner >= 0], minlength=totals.shape[1])
                totals[1] += np.bincount(order[wanted], minlength=totals.shape[1])
        found = np.flatnonzero(totals[0])
        for part in np.array_split(found, len(found) // 100_000 + 1):
            yield pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), pa.array(totals[0, part]), pa.array(totals[1, part])],
                                             names=["ngram", "background", "target"])

    counts = docs.select(F.col(text_column).alias("body"), is_target.alias("target")).mapInArrow(
        count, "ngram int, background long, target long")
    return counts.groupBy("ngram").agg(F.sum("background").alias("background"), F.sum("target").alias("target"))


def character_losses(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Bits that a model needs for each character; shorter n-grams smooth the longer ones."""
    seen = counts[grams[0]]
    chance = (seen + 1) / (counts[-1] + (1 << VOCABULARY_BITS))
    for order in range(1, ORDER):
        context = np.concatenate(([0], seen[:-1]))
        seen = counts[grams[order]]
        chance = (np.minimum(seen, context) + BACK_OFF * chance) / (context + BACK_OFF)
    return -np.log2(chance)


def cross_entropy_difference(docs: DataFrame, is_target: Column, scored: DataFrame | None = None,
                             id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score documents by how much better the target's model predicts them than the background's.

    ``is_target`` says which rows of ``docs`` are the target; null means no. All rows of
    ``docs`` make up the background. Scores ``scored``, or else ``docs``. Returns the id,
    ``n_tokens`` (characters), ``target_loss`` and ``background_loss`` in bits a token, and
    ``score``, their difference: the lower, the closer to the target. Null and empty texts
    have no tokens and null losses. Repeated rows count as often as they occur, null ids
    are scored like others, and an empty table gives no rows.
    """
    scored = docs if scored is None else scored
    table = count_ngrams(docs, is_target, text_column).toArrow()  # at most 2^VOCABULARY_BITS rows
    counts = np.zeros((2, (1 << VOCABULARY_BITS) + 1), np.float32)
    for model, name in enumerate(("target", "background")):
        counts[model, table["ngram"].to_numpy()] = table[name].to_numpy()
        counts[model, -1] = counts[model].sum() / ORDER
    shared = docs.sparkSession.sparkContext.broadcast(counts)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "body"):
            grams, owner = _ngrams(batch["body"])
            inside = owner >= 0
            tokens = np.bincount(owner[inside], minlength=batch.num_rows)
            target, background = (
                pa.array(np.bincount(owner[inside], character_losses(grams, model)[inside], minlength=batch.num_rows)
                         / np.maximum(tokens, 1), mask=tokens == 0) for model in shared.value)
            yield pa.RecordBatch.from_arrays(
                [batch["row_id"], pa.array(tokens), target, background, pc.subtract(target, background)],
                names=[id_column, "n_tokens", "target_loss", "background_loss", "score"])

    kind = scored.schema[id_column].dataType.simpleString()
    return scored.select(F.col(id_column).alias("row_id"), F.col(text_column).alias("body")).mapInArrow(
        score, f"`{id_column}` {kind}, n_tokens long, target_loss double, background_loss double, score double")
