"""Toxicity of texts, disguised words included.

A disguised word is seen as the output of a noisy channel that writes letters as digits or
signs, repeats them or spaces them out. All ways to read it form a lattice, from which
Viterbi's algorithm takes the one that a character model of the corpus finds likeliest.
Restored words are then weighed by how much more often toxic texts have them.
"""

from __future__ import annotations

import re
import string
import unicodedata
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from starforge.llm.storage import stored
from starforge.llm.text import Words, character_class_table, split_words, text_slices

#: Letters that digits and signs are written for.
DISGUISES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "+": "t"}
#: How unlikely (in nats) a letter is to be written as another sign, doubled, or followed by a sign or space that is no word's end.
DISGUISED, DOUBLED, SEPARATED = 3.0, 9.0, 2.0
#: Letters that stand alone count as spaced out from so many in a row.
SPACED = 3
#: The character model tells signs apart in so many bits: 0 ends a word, 1-26 are a-z, then digits and other letters.
SYMBOL_BITS, DIGIT, OTHER_LETTER = 5, 27, 28
#: Characters that the model predicts the next one from, and the weight of its shorter contexts.
CONTEXT, BACKOFF = 3, 5.0
#: Lengths of the word beginnings that are weighed like words.
BEGINNINGS = range(4, 8)
#: How much more often (in nats) toxic texts must have a word, and for how many in all, before it has weight.
TELLING, EVIDENCE = 1.2, 25.0
#: Words remembered by a task.
REMEMBERED = 1 << 20

_RUNS = re.compile(r"(.)\1*", re.DOTALL)
_REPEATED = re.compile(r"(.)\1")
_PUNCTUATION = "".join(c for c in string.punctuation if c not in DISGUISES) + "!"


@cache
def _symbols() -> np.ndarray:
    """The model's symbol for every code point; accents don't count."""
    kinds = character_class_table()
    table = np.select([(kinds == 1) | (kinds == 2), kinds == 3], [OTHER_LETTER, DIGIT], 0).astype(np.uint8)
    for code in range(0x250):  # Latin letters
        letter = unicodedata.normalize("NFD", chr(code))[0].lower()
        if letter in string.ascii_lowercase:
            table[code] = ord(letter) - 96
    return table


def character_model(docs: DataFrame) -> np.ndarray:
    """Log-probabilities of a symbol after ``CONTEXT`` others, counted over the words of all texts (column ``body``)."""
    size = 1 << SYMBOL_BITS * (CONTEXT + 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(size, np.int64)
        for batch in text_slices(batches, "body"):
            words = split_words(batch["body"])
            joined = "".join("\n" * CONTEXT + w for w in words.vocabulary) + "\n" * CONTEXT
            signs = _symbols()[np.frombuffer(joined.encode("utf-32-le"), "<u4")].astype(np.int64)
            sizes = np.fromiter(map(len, words.vocabulary), np.int64, len(words.vocabulary)) + CONTEXT
            weights = np.append(np.repeat(np.bincount(words.codes, minlength=len(sizes)), sizes), [0] * CONTEXT)
            grams = sum(signs[i:len(signs) - CONTEXT + i] << SYMBOL_BITS * (CONTEXT - i) for i in range(CONTEXT + 1))
            # a word's last letter is followed by one end; its weight is that of the letters before
            real = (signs[CONTEXT:] > 0) | (signs[CONTEXT - 1:-1] > 0)
            owner = np.where(signs[CONTEXT:] > 0, weights[CONTEXT:], weights[CONTEXT - 1:-1])
            totals += np.bincount(grams[real], owner[real], size).astype(np.int64)
        cells = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(totals[cells])], names=["cell", "n"])

    found = docs.select("body").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(size)  # at most one row per cell was gathered
    counts[found["cell"].to_numpy()] = found["n"].to_numpy()
    chances = np.full(1 << SYMBOL_BITS, 1 / (1 << SYMBOL_BITS))
    for length in range(CONTEXT + 1):
        seen = counts.reshape(-1, 1 << SYMBOL_BITS * (length + 1)).sum(axis=0).reshape(-1, 1 << SYMBOL_BITS)
        shorter = np.tile(chances.reshape(-1, 1 << SYMBOL_BITS), (len(seen) // max(chances.size >> SYMBOL_BITS, 1), 1))
        chances = (seen + BACKOFF * shorter) / (seen.sum(axis=1, keepdims=True) + BACKOFF)
    return np.log(chances).ravel().astype(np.float32)


class Restorer:
    """Reads disguised words as their likeliest originals."""

    def __init__(self, model: np.ndarray):
        self.chances = array("f", model.tobytes())
        self.ways: dict[tuple[str, int], list] = {}

    def _ways(self, sign: str, run: int) -> list[tuple[str, tuple[int, ...], float]]:
        """What a run of one sign may stand for, with its symbols and cost."""
        symbol = int(_symbols()[ord(sign)])
        number = lambda text: tuple(int(_symbols()[ord(c)]) for c in text)
        if symbol and symbol != DIGIT:
            ways = [(sign, (symbol,), 0.0 if run != 2 else DOUBLED)]
            if run > 1:
                ways.append((sign * 2, (symbol, symbol), 0.0))
        else:
            ways = [(sign * run, (DIGIT,) * min(run, CONTEXT + 1), 0.0)] if symbol else [(" ", (0,), 0.0), ("", (), SEPARATED)]
            for letter in DISGUISES.get(sign, ""):
                ways += [(letter * n, number(letter * n), DISGUISED * n) for n in {1, min(run, 2)}]
        return ways

    def read(self, text: str) -> list[str]:
        """The words that a lower-cased text most likely stands for."""
        chances, past = self.chances, (1 << SYMBOL_BITS * CONTEXT) - 1
        paths = {0: (0.0, None)}
        for match in _RUNS.finditer(text):
            unit = match[1], match.end() - match.start()
            ways = self.ways.get(unit) or self.ways.setdefault(unit, self._ways(*unit))
            step: dict[int, tuple[float, tuple]] = {}
            for context, (score, before) in paths.items():
                for out, symbols, cost in ways:
                    total, now = score - cost, context
                    for symbol in symbols:
                        if symbol:
                            total += chances[now << SYMBOL_BITS | symbol]
                            now = (now << SYMBOL_BITS | symbol) & past
                        elif now:
                            total += chances[now << SYMBOL_BITS]
                            now = 0
                    if now not in step or total > step[now][0]:
                        step[now] = total, (before, out)
            paths = step
        ends = ((score + (chances[now << SYMBOL_BITS] if now else 0.0), way) for now, (score, way) in paths.items())
        _, way = max(ends, key=lambda end: end[0])
        parts = []
        while way:
            way, out = way
            parts.append(out)
        return "".join(reversed(parts)).split()

    def words(self, word: str) -> list[str]:
        """The words behind what stands between two white spaces; without any letter it is no disguised word."""
        word = word.lower()
        plain = word.strip(_PUNCTUATION)
        if plain.isalpha() and not _REPEATED.search(plain) or not any(map(str.isalpha, plain)):
            return [plain] if plain else []
        return self.read(word)


def _spaced(words: Words) -> Iterator[tuple[int, str]]:
    """Letters that stand alone one after the other, with the number of their text."""
    alone = np.fromiter((len(w.strip(_PUNCTUATION)) == 1 for w in words.vocabulary), bool, len(words.vocabulary))[words.codes]
    rows = words.rows()
    linked = np.append(alone[1:] & alone[:-1] & (rows[1:] == rows[:-1]), False)
    edges = np.diff(np.concatenate(([0], linked, [0])))
    for start, stop in zip(np.flatnonzero(edges == 1).tolist(), np.flatnonzero(edges == -1).tolist()):
        if stop - start + 1 >= SPACED:
            yield int(rows[start]), " ".join(words.vocabulary[c] for c in words.codes[start:stop + 1].tolist()).lower()


@dataclass
class Reader:
    """Turns texts into the distinct words behind them, or into what those words weigh."""

    restorer: Restorer
    weights: dict[str, float]

    def __post_init__(self):
        self.known: dict[str, tuple[float, float, int]] = {}

    def weigh(self, words: list[str]) -> tuple[float, float, int]:
        """Sum and maximum of the weights of some words, and their number."""
        each = [max([self.weights.get(w, 0.0), *(self.weights.get(w[:n] + "-", 0.0) for n in BEGINNINGS if n < len(w))]) for w in words]
        return sum(each), max(each, default=0.0), len(each)

    def distinct_words(self, texts: pa.Array) -> list[set[str]]:
        words = split_words(texts)
        read = [self.restorer.words(w) for w in words.vocabulary]
        found = [{w for code in set(words.codes[a:b].tolist()) for w in read[code]} for a, b in zip(words.starts, words.starts[1:])]
        for row, letters in _spaced(words):
            found[row].update(self.restorer.read(letters))
        return found

    def measures(self, texts: pa.Array) -> np.ndarray:
        """For each text a constant, the sum of its words' weights, the highest one, and its number of words, the sums as logarithms."""
        words = split_words(texts)
        if len(self.known) > REMEMBERED:
            self.known.clear()
        table = []
        for word in words.vocabulary:
            found = self.known.get(word)
            if found is None:
                found = self.known[word] = self.weigh(self.restorer.words(word))
            table.append(found)
        table = np.array(table, float).reshape(-1, 3)
        pairs = np.unique(words.rows() << 32 | words.codes.astype(np.int64))
        rows, each = pairs >> 32, table[pairs & 0xFFFFFFFF]
        total, count = (np.bincount(rows, each[:, i], len(texts)) for i in (0, 2))
        most = np.zeros(len(texts))
        np.maximum.at(most, rows, each[:, 1])
        for row, letters in _spaced(words):
            weight, highest, _ = self.weigh(self.restorer.read(letters))
            total[row] += weight
            most[row] = max(most[row], highest)
        return np.column_stack([np.ones(len(texts)), np.log1p(total), most, np.log1p(count)])


def _telling_words(read: DataFrame) -> tuple[dict[str, float], dict[str, float], dict[str, float]]:
    """Words and beginnings of words (ending in ``-``) that toxic texts have clearly more often, with the logarithm of how much:
    as found in all texts, in those of the second half, and in those of the first half."""
    beginnings = [F.transform(F.filter("words", lambda w, n=n: F.length(w) > n), lambda w, n=n: F.concat(F.substring(w, 1, n), F.lit("-")))
                  for n in BEGINNINGS]
    kinds = [F.count_if((F.col("toxic") == toxic) & (F.col("half") == half)).alias(f"n{half}{toxic:d}") for half in (0, 1) for toxic in (True, False)]
    texts = read.agg(*kinds).first()
    counts = read.select("toxic", "half", F.explode(F.array_distinct(F.concat("words", *beginnings))).alias("word")).groupBy("word").agg(*kinds)
    tables, columns = [], []
    for halves in ((0, 1), (1,), (0,)):
        toxic, clean = (sum(F.col(f"n{half}{kind}") for half in halves) for kind in (1, 0))
        more = F.log((toxic + 0.5) / (sum(texts[f"n{half}1"] for half in halves) + 1)) - F.log(
            (clean + 0.5) / (sum(texts[f"n{half}0"] for half in halves) + 1))
        columns.append(F.when((more > TELLING) & (toxic * more >= EVIDENCE), more).alias(f"more{len(columns)}"))
    found = counts.select("word", *columns).where("coalesce(more0, more1, more2) is not null").collect()  # bounded by the rows learned from
    for i in range(len(columns)):
        tables.append({row["word"]: row[f"more{i}"] for row in found if row[f"more{i}"] is not None})
    return tuple(tables)


def _fit(measures: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's steps; a little decay keeps separable classes finite."""
    mix = np.zeros(measures.shape[1])
    for _ in range(60):
        chance = 1 / (1 + np.exp(-np.clip(measures @ mix, -30, 30)))
        bend = (measures * (chance * (1 - chance))[:, None]).T @ measures + 0.1 * np.eye(len(mix))
        mix -= np.linalg.solve(bend, measures.T @ (chance - toxic) + 0.1 * mix)
    return mix


def score_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   labelled_rows: int = 20_000) -> DataFrame:
    """Learn from ``labels`` (the id and boolean ``toxic``) and score every row of ``docs``.

    Returns the id and ``score``, the chance of being toxic. Only texts are looked at. The
    character model is counted over all texts; of the labelled rows at most
    ``labelled_rows`` are learned from, those with the smallest hashed ids. What the words
    of a text amount to is learned with weights from the half that the text isn't in. Null texts count as empty;
    labels that are null or whose row is missing are passed over. Without labels of both
    kinds every row scores 0. An empty table gives no rows.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("body"))
    known = labels.select(F.col(id_column).alias("id"), "toxic").where("id is not null and toxic is not null")
    known = known.groupBy("id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("id"), "id").limit(labelled_rows)
    half = (F.xxhash64("id", F.lit(1)) % 2 == 0).cast("int").alias("half")
    sample = stored(rows.join(F.broadcast(known), "id").select("body", "toxic", half), "toxicity")
    context = docs.sparkSession.sparkContext
    model = context.broadcast(character_model(rows))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(Restorer(model.value), {})
        for batch in text_slices(batches, "body"):
            words = pa.array([sorted(w) for w in reader.distinct_words(batch["body"])], pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([batch["toxic"], batch["half"], words], names=["toxic", "half", "words"])

    weights = context.broadcast(_telling_words(stored(sample.mapInArrow(read, "toxic boolean, half int, words array<string>"), "toxicity")))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        readers = [Reader(Restorer(model.value), table) for table in weights.value[1:]]
        for batch in text_slices(batches, "body"):
            both = [reader.measures(batch["body"]) for reader in readers]
            measures = np.where((batch["half"].to_numpy() == 0)[:, None], *both)
            measures = pa.FixedSizeListArray.from_arrays(pa.array(measures.ravel()), 4).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch["toxic"], measures], names=["toxic", "measures"])

    measured = sample.mapInArrow(measure, "toxic boolean, measures array<double>").toArrow()  # four numbers a row
    toxic = measured["toxic"].to_numpy().astype(float)
    mix = None
    if 0 < toxic.sum() < len(toxic):
        mix = _fit(np.array(measured["measures"].to_pylist()), toxic)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(Restorer(model.value), weights.value[0])
        for batch in text_slices(batches, "body"):
            chance = np.zeros(batch.num_rows) if mix is None else 1 / (1 + np.exp(-np.clip(reader.measures(batch["body"]) @ mix, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(chance)], names=[id_column, "score"])

    return rows.mapInArrow(score, f"`{id_column}` {docs.schema[id_column].dataType.simpleString()}, score double")
