"""Finds benchmark passages in documents, reworded ones included.

Passages of documents and benchmark are TF-IDF vectors over the benchmark's words. A
randomised SVD, summed up over all documents, gives the latent space in which passages
near a benchmark passage become candidates, and so does every place that has the
passage's most telling words one after the other. A candidate counts if enough words
follow each other in the same order, or fewer but with the benchmark item's answer.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from starforge.llm.storage import stored
from starforge.llm.text import split_words, text_slices

#: Words in a passage; document passages begin at every half of it.
PASSAGE = 64
#: Benchmark passages searched at once; more are searched in further passes.
BLOCK = 512
#: Random directions in which the documents' passages are summed up, and directions of the latent space.
PROBES, DIRECTIONS = 32, 128
#: Cosine from which a passage is a candidate: by shared words, and by words that documents use together.
NEAR, RELATED = 0.4, 0.9
#: Share of a benchmark passage's latent weight that a candidate must have, and that makes one at any cosine.
SHARED, HELD = 0.15, 0.5
#: Candidates whose words are compared at once.
CANDIDATES = 8192
#: Share of a benchmark passage's words, in order, that proves a copy, and that suffices if the answer stands there too.
COPIED, REWORDED = 0.6, 0.5
#: Shorter benchmark passages count only word for word.
SHORT = 8


@dataclass
class Probe:
    """Benchmark passages as numbers of words, with the items they are from and the items' answers."""

    words: dict[str, int]
    items: list
    passages: list[np.ndarray]
    answers: list[np.ndarray]


#: Letters of scripts that put no spaces between words: Thai to Lao, Burmese, Khmer, Japanese and Chinese.
_SPACELESS = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
_PIECES = re.compile(rf"[{_SPACELESS}]|[^\s{_SPACELESS}]+")
_WITHOUT_SIGNS = re.compile(r"[^\W_](?:.*[^\W_])?", re.DOTALL)


def plain_words(text: str) -> list[str]:
    """Words of a text without their case, in any script, and without the signs around them.

    They are split at any white space; scripts without spaces are split into letters.
    """
    if text.isalnum() and max(text) < "\u0e00":
        return [text.casefold()]
    return [found[0].casefold() for piece in _PIECES.findall(text) if (found := _WITHOUT_SIGNS.search(piece))]


def _blocks(benchmark: DataFrame, item: str, text: str, answer: str | None) -> Iterator[Probe]:
    """The benchmark in blocks of bounded size; without an answer column the last sentence is the answer."""
    words, items, passages, answers = {}, [], [], []
    number = lambda part: np.array([words.setdefault(w, len(words) + 1) for w in plain_words(part)], np.int32)
    for row in benchmark.where(F.col(text).isNotNull()).toLocalIterator():
        body = row[text]
        told = row[answer] if answer else body.rstrip(" .!?\n").rpartition(".")[2]
        numbers, told = number(body), number(told or "")
        for part in np.array_split(numbers, -(-len(numbers) // PASSAGE)) if len(numbers) else []:
            items.append(row[item])
            passages.append(part)
            answers.append(told)
        if len(items) >= BLOCK:
            yield Probe(words, items, passages, answers)
            words, items, passages, answers = {}, [], [], []
    if items:
        yield Probe(words, items, passages, answers)


def _numbered(docs: DataFrame, words: dict[str, int]) -> DataFrame:
    """Texts as numbers of the benchmark's words, 0 for any other word."""
    shared = docs.sparkSession.sparkContext.broadcast(words)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        single, other = {w: (n,) for w, n in known.items()} | {"": ()}, (0,)
        for batch in text_slices(batches, "body"):
            split = split_words(batch["body"])
            numbers = [single.get(w.strip(punctuation), other) if w.isascii() and w.isprintable()  # plain_words would give the same
                       else [known.get(p, 0) for p in plain_words(w)] for w in split.vocabulary]
            sizes = np.fromiter(map(len, numbers), np.int64, len(numbers))
            first, sizes = (np.cumsum(sizes) - sizes)[split.codes], sizes[split.codes]
            ends = np.cumsum(sizes)
            flat = np.fromiter(chain.from_iterable(numbers), np.int32)
            texts = flat[np.repeat(first - ends + sizes, sizes) + np.arange(sizes.sum())].tobytes()
            ends = (4 * np.concatenate(([0], ends))[split.starts]).tolist()
            parts = pa.array([texts[a:b] for a, b in zip(ends, ends[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["row_id"], parts], names=["row_id", "words"])

    return stored(docs.mapInArrow(number, f"row_id {docs.schema['row_id'].dataType.simpleString()}, words binary"),
                  "decontamination")


def _passages(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Half passages of a batch: which half each known word is in, the word, and each half's document."""
    sizes = np.array([len(w) // 4 for w in batch["words"].to_pylist()], np.int64)
    words = np.frombuffer(b"".join(batch["words"].to_pylist()), np.int32)
    halves = np.maximum(-(-sizes // (PASSAGE // 2)), 1)
    first = np.cumsum(halves) - halves
    place = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    known = words > 0
    return (np.repeat(first, sizes) + place // (PASSAGE // 2))[known], words[known], np.repeat(np.arange(len(sizes)), halves)


def _vectors(halves: np.ndarray, words: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Entries of the TF-IDF vectors: which half, the word, its weight."""
    entries, counts = np.unique(halves * len(idf) + words, return_counts=True)
    return entries // len(idf), entries % len(idf), (counts * idf[entries % len(idf)]).astype(np.float32)


def _summed(matrix_rows: np.ndarray, order: np.ndarray, size: int) -> np.ndarray:
    """Sums of the rows that have the same, ascending, number."""
    total = np.zeros((size, matrix_rows.shape[1]), np.float32)
    if len(order):
        begins = np.flatnonzero(np.diff(order, prepend=-1))
        total[order[begins]] = np.add.reduceat(matrix_rows, begins)
    return total


def _projected(halves: np.ndarray, words: np.ndarray, weights: np.ndarray, directions: np.ndarray, size: int) -> np.ndarray:
    """Every half passage in the given directions, adding up its first words, its second ones, and so on."""
    total = np.zeros((size, directions.shape[1]), np.float32)
    begins = np.flatnonzero(np.diff(halves, prepend=-1))
    counts = np.diff(begins, append=len(halves))
    for i in range(counts.max(initial=0)):
        at = begins[counts > i] + i
        total[halves[at]] += directions[words[at]] * weights[at, None]
    return total


def corpus_statistics(numbered: DataFrame, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many half passages hold each benchmark word, and the passages' Gram matrix times ``probes``.

    Number 0 counts all half passages. One pass over the documents gives both; the words'
    weights, known only then, are applied to the sums.
    """
    size, width = probes.shape

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, sums = np.zeros(size, np.int64), np.zeros((size, width))
        for batch in text_slices(batches, "words"):
            halves, words, documents = _passages(batch)
            halves, words, counts = _vectors(halves, words, np.ones(size))
            totals += np.bincount(words, minlength=size)
            totals[0] += len(documents)
            seen = _projected(halves, words, counts, probes, len(documents))
            order = np.argsort(words, kind="stable")
            sums += _summed(seen[halves[order]] * counts[order, None], words[order], size)
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(np.arange(size), width + 1)), pa.array(np.tile(np.arange(width + 1), size)),
                                          pa.array(np.column_stack([totals, sums]).ravel())], names=["word", "part", "value"])

    found = numbered.select("words").mapInArrow(count, "word long, part long, value double")
    table = found.groupBy("word", "part").agg(F.sum("value").alias("value")).toArrow()  # benchmark words x probes
    gathered = np.zeros((size, width + 1))
    gathered[table["word"].to_numpy(), table["part"].to_numpy()] = table["value"].to_numpy()
    return gathered[:, 0], gathered[:, 1:]


def latent_space(sums: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, int]:
    """Orthonormal directions, at most ``DIRECTIONS``, and how many of them are the documents' leading ones.

    In those, words that stand together in documents count as alike. The others are the
    leading ones of what they leave of the benchmark's passages; in all of them together
    passages are near if they share words.
    """
    def leading(columns: np.ndarray, number: int) -> np.ndarray:
        found, sizes, _ = np.linalg.svd(columns, full_matrices=False)
        return found[:, :number][:, sizes[:number] > 1e-6 * max(sizes[0], 1)]

    documents = leading(sums / max(np.linalg.norm(sums, axis=0).max(), 1e-9), PROBES)
    rest = leading(queries.T - documents @ (documents.T @ queries.T), DIRECTIONS - PROBES)
    return np.column_stack([documents, rest]).astype(np.float32), documents.shape[1]


def cosines(passages: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Cosine of every passage with every query; 0 for one without length."""
    unit = lambda rows: rows / np.maximum(np.linalg.norm(rows, axis=1), 1e-9)[:, None]
    return unit(passages) @ unit(queries).T


def _runs(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` words from each place on."""
    total = np.zeros(max(len(words) - length + 1, 0), np.uint64)
    for i in range(length):
        total = (total ^ words[i:i + len(total)].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    return total


def telling_runs(passages: list[np.ndarray], idf: np.ndarray) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """By length, the hash of each passage's most telling run of up to ``SHORT`` words, ascending, and the passage."""
    found: dict[int, list[tuple[int, int]]] = {}
    for i, passage in enumerate(passages):
        length = min(len(passage), SHORT)
        best = np.convolve(idf[passage], np.ones(length), "valid").argmax()
        found.setdefault(length, []).append((int(_runs(passage[best:best + length], length)[0]), i))
    return {length: (np.array([h for h, _ in sorted(runs)], np.uint64), np.array([i for _, i in sorted(runs)]))
            for length, runs in found.items()}


def _copied(batch: pa.RecordBatch, runs: dict[int, tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[int, int, int]]:
    """Document, benchmark passage and half passage wherever a telling run stands."""
    texts = batch["words"].to_pylist()
    ends = np.cumsum([len(t) // 4 for t in texts])
    words = np.frombuffer(b"".join(texts), np.int32)
    for length, (hashes, passages) in runs.items():
        seen = _runs(words, length)
        first = np.searchsorted(hashes, seen)
        for at in np.flatnonzero(hashes[np.minimum(first, len(hashes) - 1)] == seen):
            document = int(np.searchsorted(ends, at, "right"))
            half = int(at - (ends[document - 1] if document else 0)) // (PASSAGE // 2)
            for query in passages[first[at]:np.searchsorted(hashes, seen[at], "right")]:
                yield document, int(query), half


def _surroundings(batch: pa.RecordBatch, documents: np.ndarray) -> np.ndarray:
    """For each half passage, a row each, the words it is compared by, with 0 behind them."""
    texts = batch["words"].to_pylist()
    ends = np.cumsum([len(t) // 4 for t in texts])
    starts = np.concatenate(([0], ends[:-1]))[documents]
    half = np.arange(len(documents)) - np.searchsorted(documents, documents)
    stops = np.minimum(starts + (half + 3) * (PASSAGE // 2), ends[documents])
    at = (starts + np.maximum(half - 1, 0) * (PASSAGE // 2))[:, None] + np.arange(2 * PASSAGE + 1)
    return np.frombuffer(b"".join([*texts, bytes(4)]), np.int32)[np.where(at < stops[:, None], at, -1)]


def _places(texts: np.ndarray, queries: np.ndarray, passages: list[np.ndarray], size: int) -> np.ndarray:
    """For every word of the texts, a row each, a bit for each place where the row's benchmark passage has it.

    ``queries`` numbers the passages, in ascending order; words are numbers below ``size``.
    """
    table, places = np.zeros(size, np.uint64), np.empty(texts.shape, np.uint64)
    ends = [*(np.flatnonzero(np.diff(queries)) + 1).tolist(), len(queries)]
    for begin, end in zip([0, *ends], ends):
        passage = passages[queries[begin]]
        np.bitwise_or.at(table, passage, np.uint64(1) << np.arange(len(passage), dtype=np.uint64))
        places[begin:end] = table[texts[begin:end]]
        table[passage] = 0
    return places


def _common_words(places: np.ndarray, rows: np.ndarray, begins: np.ndarray, widths: np.ndarray) -> np.ndarray:
    """``common_words`` for many stretches of texts at once, given by row, begin and width; the last column has no words."""
    row, last = np.full(len(rows), ~np.uint64(0)), places.shape[1] - 1
    flat, first = places.ravel(), rows * places.shape[1]
    for i in range(widths.max(initial=0)):
        met = row & flat[first + np.where(i < widths, np.minimum(begins + i, last), last)]
        row = row + met | row - met
    return np.bitwise_count(~row)


def could_match(queries: np.ndarray, texts: np.ndarray, passages: list[np.ndarray], size: int) -> np.ndarray:
    """Whether each text has enough of its benchmark passage's words close together, in order unless the passage is short.

    Texts are rows with a 0 behind their words; ``queries``, ascending, numbers their passages.
    """
    places = _places(texts, queries, passages, size)
    lengths = np.array([len(p) for p in passages])[queries]
    enough = np.bitwise_count(np.bitwise_or.reduce(places, axis=1)) >= REWORDED * lengths
    rows = np.flatnonzero(enough & (lengths >= SHORT))
    whole = np.full(len(rows), texts.shape[1] - 1)
    ordered = rows[_common_words(places, rows, np.zeros_like(rows), whole) >= REWORDED * lengths[rows]]
    widths, steps = lengths[ordered] * 3 // 2, lengths[ordered] // 4  # the stretches of share_in_order
    stretches = -(-np.maximum(texts.shape[1] - 1 - widths, 0) // steps) + 1
    owner = np.repeat(np.arange(len(ordered)), stretches)
    begins = (np.arange(len(owner)) - np.repeat(np.cumsum(stretches) - stretches, stretches)) * steps[owner]
    common = _common_words(places, ordered[owner], begins, widths[owner])
    enough[rows] = False
    enough[ordered[owner[common >= REWORDED * lengths[ordered[owner]]]]] = True
    return enough


def common_words(passage: np.ndarray, text: np.ndarray) -> int:
    """Length of the longest common subsequence, a bit for each word of the passage."""
    places: dict[int, int] = {}
    for i, word in enumerate(passage.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(passage)) - 1
    row = full
    for word in text.tolist():
        met = row & places.get(word, 0)
        row = (row + met | row - met) & full
    return len(passage) - row.bit_count()


def share_in_order(passage: np.ndarray, text: np.ndarray) -> float:
    """Largest share of a passage's words that stand in order within a stretch of the text half again as long.

    In a longer one, common words would by chance stand in any order.
    """
    if common_words(passage, text) < REWORDED * len(passage):
        return 0.0
    width, step = len(passage) * 3 // 2, max(len(passage) // 4, 1)
    return max(common_words(passage, text[a:a + width]) for a in range(0, max(len(text) - width, 0) + step, step)) / len(passage)


def _holds(text: np.ndarray, part: np.ndarray) -> bool:
    """Whether the words of ``part`` stand in ``text`` one after the other."""
    words, sought = text.tobytes(), part.tobytes()
    at = words.find(sought) if sought else -1
    while at > 0 and at % part.itemsize:  # found across two words
        at = words.find(sought, at + 1)
    return at >= 0


def _search(numbered: DataFrame, probe: Probe, item_type: DataType) -> DataFrame:
    spark = numbered.sparkSession
    size = len(probe.words) + 1
    frequent = np.bincount(np.concatenate(probe.passages), minlength=size)  # common words would drown the others
    probes = np.random.default_rng(0).standard_normal((size, PROBES)) / np.maximum(frequent, 1)[:, None]
    counts, sums = corpus_statistics(numbered, probes.astype(np.float32))
    idf = np.log1p(counts[0] / (counts + 1))  # above 0 for a word that stands everywhere, too
    idf[0] = 0
    queries = np.stack([np.bincount(p, minlength=size) * idf for p in probe.passages])
    space, related = latent_space(sums * idf[:, None], queries / np.maximum(np.linalg.norm(queries, axis=1), 1e-9)[:, None])
    latent = (queries @ space).astype(np.float32)
    shared = spark.sparkContext.broadcast((probe, idf, space, latent, telling_runs(probe.passages, idf)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        probe, idf, space, latent, runs = shared.value
        norms = np.maximum(np.linalg.norm(latent, axis=1), 1e-9)
        for batch in text_slices(batches, "words"):
            halves, words, documents = _passages(batch)
            halves, words, weights = _vectors(halves, words, idf)
            places = _projected(halves, words, weights, space, len(documents))
            joined = np.flatnonzero(documents[1:] == documents[:-1])
            places[joined] += places[joined + 1]  # a passage is a half and the next one
            alike = places @ (latent / norms[:, None]).T
            enough = np.maximum(np.minimum(NEAR * np.linalg.norm(places, axis=1)[:, None], HELD * norms), SHARED * norms)
            near_pairs = np.argwhere((alike >= enough) | (cosines(places[:, :related], latent[:, :related]) >= RELATED))
            first = np.searchsorted(documents, np.arange(batch.num_rows))
            near: dict[tuple[int, int], set[int]] = {}
            near_pairs = near_pairs[np.argsort(near_pairs[:, 1], kind="stable")]
            around = _surroundings(batch, documents)
            for begin in range(0, len(near_pairs), CANDIDATES):
                some = near_pairs[begin:begin + CANDIDATES]
                for half, query in some[could_match(some[:, 1], around[some[:, 0]], probe.passages, len(idf))].tolist():
                    near.setdefault((int(documents[half]), query), set()).add(half)
            for document, query, half in _copied(batch, runs):
                near.setdefault((document, query), set()).add(int(first[document]) + half)
            yield matches(batch, documents, near, probe)

    def matches(batch: pa.RecordBatch, documents: np.ndarray, near: dict, probe: Probe) -> pa.RecordBatch:
        first = np.searchsorted(documents, np.arange(batch.num_rows))
        rows, items, shares = [], [], []
        for (document, query), places in near.items():
            text = np.frombuffer(batch["words"][document].as_py(), np.int32)
            passage, answer = probe.passages[query], probe.answers[query]
            best = 0.0
            for half in places:
                start = (half - first[document]) * (PASSAGE // 2)
                around = text[max(0, start - PASSAGE // 2):start + PASSAGE * 3 // 2]
                if len(passage) < SHORT:
                    share = float(_holds(around, passage))
                else:
                    share = share_in_order(passage, around)
                    share *= share >= COPIED or share >= REWORDED and _holds(around, answer)
                best = max(best, share)
            if best:
                rows.append(document)
                items.append(probe.items[query])
                shares.append(best)
        return pa.RecordBatch.from_arrays([batch["row_id"].take(pa.array(rows, pa.int64())), pa.array(items, kind), pa.array(shares, pa.float64())],
                                          names=["row_id", "item", "share"])

    kind = to_arrow_type(item_type)
    return numbered.mapInArrow(search, f"row_id {numbered.schema['row_id'].dataType.simpleString()}, "
                                       f"item {item_type.simpleString()}, share double")


def contaminated(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 item_column: str = "item_id", item_text: str = "text", answer_column: str | None = None) -> DataFrame:
    """Documents that hold passages of a benchmark: the id, the item and ``share`` of its words found in order.

    One row for each document and item. Case and the signs around words don't count. Null
    and empty texts match nothing; an empty table on either side gives no rows. Repeated
    rows give one result; other columns are not read.
    """
    spark: SparkSession = docs.sparkSession
    rows = docs.select(F.col(id_column).alias("row_id"), F.col(text_column).alias("body"))
    item_type, found = benchmark.schema[item_column].dataType, None
    for probe in _blocks(benchmark, item_column, item_text, answer_column):
        part = _search(_numbered(rows, probe.words), probe, item_type)
        found = part if found is None else found.union(part)
    if found is None:
        found = spark.createDataFrame([], f"row_id {rows.schema['row_id'].dataType.simpleString()}, "
                                          f"item {item_type.simpleString()}, share double")
    return found.groupBy(F.col("row_id").alias(id_column), F.col("item").alias(item_column)).agg(F.max("share").alias("share"))
