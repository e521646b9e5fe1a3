"""Quality classifier trained by co-training on two views of a document.

One classifier sees the text, the other the metadata. In each round either one labels
documents of an unlabelled pool that it is sure of, for the other to learn from. Their
scores are then calibrated together on labelled documents that neither has seen.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import NumericType

from starforge.llm.text import character_kinds, split_words, text_slices

#: Words and metadata values are numbered by a hash of so many bits.
FEATURE_BITS = 17
#: Labelled rows to learn from, and unlabelled rows to exchange labels on.
LABELLED_ROWS, POOL_ROWS = 6_000, 3_000
#: Rounds of exchange, and how sure a classifier must be of a label that it passes on.
ROUNDS, SURE = 3, 0.95
#: Occurrences added to each feature before classes are compared.
RARE = 10
#: Squared log-ratio between the classes from which a feature is used.
TELLING = 0.5
#: Columns that say how a text is written, after the constant.
STYLE = 6


@dataclass
class Features:
    """Sparse rows: ``columns[starts[i]:starts[i + 1]]`` and their ``values`` are those of row ``i``."""

    columns: np.ndarray
    values: np.ndarray
    starts: np.ndarray

    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))

    def scores(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows(), weights[self.columns] * self.values, minlength=len(self.starts) - 1)


def _joined(parts: list[Features]) -> Features:
    starts = np.concatenate(([0], np.cumsum(np.concatenate([np.diff(p.starts) for p in parts]))))
    return Features(np.concatenate([p.columns for p in parts]), np.concatenate([p.values for p in parts]), starts)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def text_features(texts: pa.Array) -> Features:
    """Distinct words of each text, and how it is written: shares of letters, capitals,
    digits and other signs, of distinct words, and the length of its words."""
    texts = pc.fill_null(texts, "")
    words = split_words(texts)
    numbers = STYLE + 1 + (words.hashes() >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
    pairs = np.unique(words.rows() << 32 | words.codes.astype(np.int64))
    rows, columns = pairs >> 32, numbers[pairs & 0xFFFFFFFF]
    distinct = np.bincount(rows, minlength=len(texts))
    kinds = character_kinds(texts)
    size, count = np.maximum(kinds.sum(axis=1), 1), np.maximum(words.counts, 1)
    style = np.column_stack([np.ones(len(texts)), *(np.minimum(k, size / 4) * 4 / size for k in kinds.T[1:]),
                             distinct / count, np.minimum(size / count, 40) / 10])
    columns = np.concatenate((np.tile(np.arange(STYLE + 1), len(texts)), columns))
    values = np.concatenate((style.ravel(), np.ones(len(rows))))
    rows = np.concatenate((np.repeat(np.arange(len(texts)), STYLE + 1), rows))
    order = np.argsort(rows, kind="stable")
    return Features(columns[order], values[order], np.concatenate(([0], np.cumsum(np.bincount(rows, minlength=len(texts))))))


def metadata_features(values: pa.Array) -> Features:
    """A constant and every metadata value of each row."""
    rows = [[0, *(1 + (xxhash.xxh3_64_intdigest(v) >> 64 - FEATURE_BITS) for v in row)] for row in values.to_pylist()]
    starts = np.concatenate(([0], np.cumsum([len(row) for row in rows], dtype=np.int64)))
    columns = np.array([c for row in rows for c in row], np.int64)
    return Features(columns, np.ones(len(columns)), starts)


def fit(features: Features, good: np.ndarray, known: np.ndarray, steps: int = 60, decay: float = 1e-4) -> np.ndarray:
    """Logistic regression on the ``known`` rows, both classes weighing the same.

    Features are scaled by how differently they occur in the classes; those that hardly
    differ, like the many rare words, are left out.
    """
    rows, size = features.rows(), STYLE + 2 + (1 << FEATURE_BITS)
    shares = [(np.bincount(features.columns[part[rows]], minlength=size) + RARE * part.sum() / known.sum()) / max(part.sum(), 1)
              for part in (known & good, known & ~good)]
    scale = np.log(shares[0] / shares[1]) ** 2
    scale[scale < TELLING] = 0
    scale[:STYLE + 1] = 1
    used = scale[features.columns] > 0
    rows, columns = rows[used], features.columns[used]
    values = features.values[used] * scale[columns]
    cost = known / np.maximum(np.where(good, (known & good).sum(), (known & ~good).sum()), 1) / 2
    weights, squares = np.zeros(size), 1e-8
    for _ in range(steps):
        scores = np.bincount(rows, weights[columns] * values, minlength=len(good))
        slope = (_sigmoid(scores) - good) * cost
        gradient = np.bincount(columns, slope[rows] * values, minlength=size) + decay * weights
        squares = squares + gradient ** 2
        weights -= 0.5 * gradient / np.sqrt(squares)
    return weights * scale


def co_train(text: Features, metadata: Features, good: np.ndarray, labelled: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Weights of both views and how to combine their scores.

    A quarter of the labelled rows is kept for calibration; pseudo-labels go from each
    view to the other one only.
    """
    calibration = labelled & (np.arange(len(good)) % 4 == 0)
    views, labels = (text, metadata), [good.copy(), good.copy()]
    known = [labelled & ~calibration for _ in views]
    weights = [fit(view, good, known[0]) for view in views]
    for _ in range(ROUNDS):
        chances = [_sigmoid(view.scores(w)) for view, w in zip(views, weights)]
        for me, other in ((0, 1), (1, 0)):
            sure = ~labelled & (np.abs(chances[me] - 0.5) > SURE - 0.5)
            labels[other][sure] = chances[me][sure] > 0.5
            known[other] = known[other] | sure
        weights = [fit(view, label, k) for view, label, k in zip(views, labels, known)]
    scores = np.column_stack([np.ones(len(good)), *(view.scores(w) for view, w in zip(views, weights))])[calibration]
    mix = np.zeros(3)
    for _ in range(50):  # Newton steps; a little decay keeps separable scores finite
        chance = _sigmoid(scores @ mix)
        bend = (scores * (chance * (1 - chance))[:, None]).T @ scores + 0.1 * np.eye(3)
        mix -= np.linalg.solve(bend, scores.T @ (chance - good[calibration]) + 0.1 * mix)
    return weights[0], weights[1], mix


def _views(docs: DataFrame, id_column: str, text_column: str, metadata: Sequence[str]) -> DataFrame:
    """Id, text and metadata values; numbers count by their order of magnitude."""
    def value(name: str) -> Column:
        column = F.col(name)
        if isinstance(docs.schema[name].dataType, NumericType):
            column = F.round(2 * F.log2(F.abs(column) + 1))
        return F.concat(F.lit(f"{name}="), F.coalesce(column.cast("string"), F.lit("")))

    return docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("body"),
                       F.array(*map(value, metadata)).alias("metadata"))


def score_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  metadata: Sequence[str] = ("source", "lang", "n_chars"), threshold: float = 0.5) -> DataFrame:
    """Learn from ``labels`` (the id and boolean ``good``) and score every row of ``docs``.

    Learns from at most ``LABELLED_ROWS`` labelled and ``POOL_ROWS`` other rows, those
    with the smallest hashed ids. Returns the id, ``quality`` (the chance of being good)
    and ``kept``. Null texts count as empty, null metadata as a value of its own; labels
    that are null or whose row is missing are passed over. Without labels of both kinds
    everything is kept with quality 1. An empty table gives no rows.
    """
    rows = _views(docs, id_column, text_column, metadata)
    known = labels.select(F.col(id_column).alias("id"), "good").where("id is not null and good is not null")
    known = known.groupBy("id").agg(F.min("good").alias("good"))
    numbered = rows.select("id").where("id is not null").join(known, "id", "left")
    place = F.xxhash64("id")
    known_first, others_first = (numbered.where(part).distinct().orderBy(place, "id").limit(size) for part, size in (
        ("good is not null", LABELLED_ROWS), ("good is null", POOL_ROWS)))
    sample = rows.join(F.broadcast(known_first.union(others_first)), "id").orderBy(place).toArrow()
    labelled = sample["good"].is_valid().to_numpy()
    good = pc.fill_null(sample["good"], False).to_numpy()
    model = None
    if (good & labelled).any() and (~good & labelled).any():
        text = _joined([text_features(part["body"]) for part in text_slices(sample.to_batches(), "body")])
        model = co_train(text, metadata_features(sample["metadata"].combine_chunks()), good, labelled)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "body"):
            chance = np.ones(batch.num_rows)
            if shared.value is not None:
                by_text, by_metadata, mix = shared.value
                chance = _sigmoid(mix[0] + mix[1] * text_features(batch["body"]).scores(by_text)
                                  + mix[2] * metadata_features(batch["metadata"]).scores(by_metadata))
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(chance), pa.array(chance >= threshold)],
                                             names=[id_column, "quality", "kept"])

    kind = docs.schema[id_column].dataType.simpleString()
    return rows.mapInArrow(score, f"`{id_column}` {kind}, quality double, kept boolean")
