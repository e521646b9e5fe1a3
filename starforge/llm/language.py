"""Language identification by cross-parsing.

A text is cut greedily into the longest phrases that occur in a language's sample.
The language whose sample needs the fewest bits for them wins. Each sample is held as
a suffix automaton, laid out as a table so that many texts advance together.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F

from starforge.llm.text import text_slices

#: Predicted for texts without letters.
UNDETERMINED = "und"
#: Letters with a class of their own; rarer ones share classes by code point.
OWN_CLASSES, SHARED_CLASSES = 160, 16
#: A new phrase starts after so many characters at the latest, so that parts of long texts run side by side.
STRETCH = 1024


@dataclass
class LanguageModel:
    """``steps[state * classes + letter]`` is the next state, or its complement where a phrase ends."""

    languages: list[str]
    letters: np.ndarray
    classes: int
    steps: np.ndarray
    roots: np.ndarray
    bits: np.ndarray


def suffix_automaton(codes: list[int]) -> list[dict[int, int]]:
    """Transitions by state; every path from state 0 spells a substring of ``codes``."""
    moves, links, lengths, last = [{}], [-1], [0], 0
    for code in codes:
        new = len(moves)
        moves.append({})
        lengths.append(lengths[last] + 1)
        links.append(0)
        at = last
        while at != -1 and code not in moves[at]:
            moves[at][code] = new
            at = links[at]
        if at != -1:
            target = moves[at][code]
            if lengths[target] == lengths[at] + 1:
                links[new] = target
            else:
                copy = len(moves)
                moves.append(dict(moves[target]))
                lengths.append(lengths[at] + 1)
                links.append(links[target])
                while at != -1 and moves[at].get(code) == target:
                    moves[at][code] = copy
                    at = links[at]
                links[target] = links[new] = copy
        last = new
    return moves


def _letter_codes(texts: pa.Array, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Classes of the letters of all texts, one 0 for each run of other characters, and the texts' ends."""
    texts = pc.utf8_lower(pc.fill_null(texts, ""))
    sizes = pc.utf8_length(texts).to_numpy(zero_copy_only=False)
    codes = letters[np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le"), "<u4")]
    keep = codes > 0
    keep[1:] |= codes[:-1] > 0
    starts = np.cumsum(sizes) - sizes
    starts = starts[sizes > 0]
    keep[starts] = codes[starts] > 0  # no run before the first letter
    return codes[keep], np.concatenate(([0], np.cumsum(keep)))[np.cumsum(sizes)]


def fit_languages(labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  lang_column: str = "lang", texts_per_language: int = 64, sample_chars: int = 24_000) -> LanguageModel:
    """Learn each language from a bounded sample of its rows.

    Of every language the ``texts_per_language`` rows with the smallest hashed ids give
    ``sample_chars`` characters in all. Rows without text or language are passed over.
    """
    rows = labelled.select(F.col(id_column).alias("id"), F.col(text_column).alias("body"), F.col(lang_column).alias("lang"))
    rows = rows.where("body is not null and lang is not null and id is not null").withColumn("place", F.xxhash64("id"))
    first = Window.partitionBy("lang").orderBy("place", "id")
    chosen = rows.select("lang", "place", "id").withColumn("nth", F.row_number().over(first)).where(
        F.col("nth") <= texts_per_language)
    ids = [r["id"] for r in chosen.select("id").distinct().collect()]
    part = F.substring("body", 1, sample_chars)
    sample = sorted(rows.where(F.col("id").isin(ids)).select("lang", "place", part.alias("body")).collect())
    letters = Counter(c for r in sample for c in r["body"].lower() if c.isalpha())
    own = [c for c, _ in sorted(letters.items(), key=lambda x: (-x[1], x[0]))[:OWN_CLASSES]]
    table = np.array([(1 + len(own) + i % SHARED_CLASSES) * chr(i).isalpha() for i in range(0x110000)], np.uint8)
    table[[ord(c) for c in own]] = 1 + np.arange(len(own))
    classes = 2 + len(own) + SHARED_CLASSES  # the last one fills up short texts
    languages, steps, roots, bits = sorted({r["lang"] for r in sample}), [], [], []
    for language in languages:
        bodies = [r["body"] for r in sample if r["lang"] == language]
        share = -(-sample_chars // len(bodies))
        codes, _ = _letter_codes(pa.array([" ".join(b[:share] for b in bodies)]), table)
        moves = suffix_automaton(codes.tolist())
        first_state = sum(map(len, steps))
        restart = np.zeros(classes, np.int64)
        restart[list(moves[0])] = list(moves[0].values())
        following = np.tile(~(restart + first_state), (len(moves), 1))
        for state, targets in enumerate(moves):
            following[state, list(targets)] = np.array(list(targets.values()), np.int64) + first_state
        following[:, -1] = first_state + np.arange(len(moves))
        steps.append(following.astype(np.int32))
        roots.append(first_state)
        bits.append(math.log2(len(codes) + 2))
    steps = np.concatenate(steps) if steps else np.zeros((1, classes), np.int32)
    return LanguageModel(languages, table, classes, steps.ravel(), np.array(roots, np.int32), np.array(bits))


def phrases_per_text(texts: pa.Array, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """For each text the number of phrases by language, and its letters and gaps."""
    codes, ends = _letter_codes(texts, model.letters)
    sizes = np.diff(ends, prepend=0)
    parts = -(-sizes // STRETCH)
    row = np.repeat(np.arange(len(sizes)), parts)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(parts) - parts, parts)
    begin = (ends - sizes)[row] + nth * STRETCH
    length = np.minimum(ends[row] - begin, STRETCH)
    order = np.argsort(-length, kind="stable")
    begin, length = begin[order], length[order]
    codes = np.append(codes, np.zeros(STRETCH, np.uint8))
    states = np.tile(model.roots[:, None], (1, len(row)))
    phrases = np.ones(states.shape, np.int32)
    running = np.searchsorted(-length, -np.arange(STRETCH), "left")  # parts longer than the step's number
    for step, live in enumerate(running):
        if not live:
            break
        at = states[:, :live].astype(np.int64) * model.classes + codes[begin[:live] + step]
        reached = model.steps[at]
        ended = reached < 0
        phrases[:, :live] += ended
        states[:, :live] = np.where(ended, ~reached, reached)
    totals = np.stack([np.bincount(row[order], p, minlength=len(sizes)) for p in phrases], axis=1)
    return totals, sizes


def predict_language(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """The id, ``lang_pred`` and ``score`` of every row, from its whole text alone.

    ``score`` is the share of bits by which the runner-up needs more, 1 with a single
    language. Texts that are null or have no letter get ``und`` and 0; ties go to the
    language first in the alphabet. Repeated rows and null ids are handled like others,
    an empty table gives no rows, and without any learned language all get ``und``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNDETERMINED], object)
        for batch in text_slices(batches, "body"):
            best, score = np.full(batch.num_rows, -1), np.zeros(batch.num_rows)
            if model.languages:
                phrases, sizes = phrases_per_text(batch["body"], model)
                bits = np.column_stack([phrases * model.bits, np.full(len(sizes), np.inf)])
                ordered = np.sort(bits, axis=1)
                best = np.where(sizes > 0, bits.argmin(axis=1), -1)
                with np.errstate(invalid="ignore"):
                    score = np.where(sizes > 0, 1 - ordered[:, 0] / ordered[:, 1], 0)
            yield pa.RecordBatch.from_arrays([batch["row_id"], pa.array(names[best], pa.string()), pa.array(score)],
                                             names=[id_column, "lang_pred", "score"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column).alias("row_id"), F.col(text_column).alias("body")).mapInArrow(
        predict, f"`{id_column}` {kind}, lang_pred string, score double")
