"""Ranked search: the documents whose words answer a query best.

Documents and queries are vectors over the queries' terms; a score is their product.
Document vectors are ordered by length and cut into buckets. A bucket whose longest vector
can't reach a query's worst place so far is passed over (Cauchy-Schwarz). Inside a bucket
the telling terms are summed up exactly and the common ones bounded by their length; only
documents that may still reach a place are scored in whole numbers.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.pandas.types import to_arrow_type

from starforge.llm.storage import stored
from starforge.llm.text import split_words, text_slices

#: Queries searched together are at most so many, or have so many terms; further ones take another pass.
BLOCK, BLOCK_TERMS = 256, 20_000
#: Cells of a bucket: documents times terms.
BUCKET_CELLS = 1 << 21
#: A term is common from this share of documents on.
COMMON = 0.05
#: Steepness of a term's repetition, and how far a long document counts less, in per cent.
REPEATS, LENGTH_SHARE = 12, 25
#: ASCII signs that separate terms.
_SEPARATORS = bytes(c for c in range(128) if chr(c) not in string.ascii_letters + string.digits)
_TERMS_ONLY = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))


@dataclass
class Queries:
    """Terms of several queries with their number, and each query's terms and how often it has them."""

    terms: dict[str, int]
    items: list
    counts: list[tuple[np.ndarray, np.ndarray]]


def terms_only(texts: pa.Array) -> pa.Array:
    """Texts with a space for every ASCII sign that isn't a letter or digit."""
    texts = pc.fill_null(texts, "")
    ends = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, texts.offset * 4)
    body = texts.buffers()[2]
    signs = bytes(memoryview(body)[ends[0]:ends[-1]]) if body else b""
    return pa.StringArray.from_buffers(len(texts), pa.py_buffer(ends - ends[0]), pa.py_buffer(signs.translate(_TERMS_ONLY)))


def _blocks(queries: DataFrame) -> Iterator[Queries]:
    """Queries in blocks of bounded size. An id with several texts is one query with the terms of all."""
    block = Queries({}, [], [])
    texts = queries.where("query is not null").distinct().groupBy("item").agg(F.array_sort(F.collect_list("query")).alias("texts"))
    for item, parts in texts.toLocalIterator():
        words = split_words(terms_only(pa.array(parts)))
        counts = Counter(words.vocabulary[c] for c in words.codes.tolist())
        if not counts:
            continue
        numbers = [block.terms.setdefault(term, len(block.terms)) for term in counts]
        block.items.append(item)
        block.counts.append((np.array(numbers), np.array(list(counts.values()))))
        if len(block.items) == BLOCK or len(block.terms) >= BLOCK_TERMS:
            yield block
            block = Queries({}, [], [])
    if block.items:
        yield block


def _counted(docs: DataFrame, terms: dict[str, int]) -> DataFrame:
    """For every document its number of terms, and which of ``terms`` it has how often."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in text_slices(batches, "body"):
            words = split_words(terms_only(batch["body"]))
            numbers = np.fromiter((known.get(w, -1) for w in words.vocabulary), np.int64, len(words.vocabulary))[words.codes]
            found = numbers >= 0
            entries, times = np.unique(words.rows()[found] * len(known) + numbers[found], return_counts=True)
            ends = pa.array(np.searchsorted(entries, np.arange(batch.num_rows + 1) * len(known)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch["doc"], pa.array(words.counts, pa.int64()), pa.ListArray.from_arrays(ends, pa.array((entries % len(known)).astype(np.int32))),
                 pa.ListArray.from_arrays(ends, pa.array(times, pa.int64()))], names=["doc", "size", "terms", "times"])

    return stored(docs.mapInArrow(count, "doc long, size long, terms array<int>, times array<long>"), "lexical-search")


class _Ranking:
    """The best documents of each query so far, ordered by descending score and ascending id."""

    def __init__(self, queries: int, places: int):
        self.places, self.floor = places, np.ones(queries, np.int64)
        self.ids = [np.zeros(0, np.int64)] * queries
        self.scores = [np.zeros(0, np.int64)] * queries

    def add(self, query: int, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.append(self.ids[query], ids), np.append(self.scores[query], scores)
        best = np.lexsort((ids, -scores))[:self.places]
        best = best[scores[best] > 0]
        self.ids[query], self.scores[query] = ids[best], scores[best]
        if len(best) == self.places:
            self.floor[query] = scores[best[-1]]


class _Searcher:
    """Scores stored documents against a block of queries."""

    def __init__(self, queries: Queries, holders: np.ndarray, documents: int, total: int):
        self.queries, self.documents, self.total = queries, documents, total
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)
        self.weights = [weights[terms] * times for terms, times in queries.counts]
        #: lengths count a term by the root of its weight on either side
        self.roots = np.sqrt(weights)
        self.common = holders >= COMMON * documents
        self.telling = np.zeros((len(holders), len(queries.items)), np.float32)
        lengths = []
        for query, (terms, times) in enumerate(queries.counts):
            self.telling[terms, query] = np.where(self.common[terms], 0, self.weights[query])
            squares = weights[terms] * times.astype(float) ** 2
            lengths.append((squares.sum(), squares[self.common[terms]].sum()))
        self.lengths, self.common_lengths = np.sqrt(np.array(lengths)).T

    def search(self, batch: pa.RecordBatch, ranking: _Ranking) -> None:
        sizes = np.diff(batch["terms"].offsets.to_numpy())
        rows, terms = np.repeat(np.arange(batch.num_rows), sizes), batch["terms"].flatten().to_numpy()
        times = batch["times"].flatten().to_numpy()
        spread = 100 - LENGTH_SHARE + LENGTH_SHARE * batch["size"].to_numpy() * self.documents // max(self.total, 1)
        impacts = 1_000_000_000 * times // (1000 * times + REPEATS * spread[rows])
        squares = (impacts * self.roots[terms]) ** 2
        lengths = np.sqrt(np.bincount(rows, squares, batch.num_rows))
        common = np.sqrt(np.bincount(rows, squares * self.common[terms], batch.num_rows))
        order = np.argsort(-lengths, kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        by_place = np.argsort(place[rows], kind="stable")
        rows, terms, impacts = place[rows][by_place], terms[by_place], impacts[by_place]
        ids, lengths, common = batch["doc"].to_numpy()[order], lengths[order], common[order]
        step = max(1, BUCKET_CELLS // len(self.common))
        for start in range(0, len(order), step):
            # sums in floating point err by far less than the margin
            active = np.flatnonzero(self.lengths * lengths[start] * 1.0001 >= ranking.floor)
            if not len(active):
                break
            stop = min(start + step, len(order))
            inside = slice(*np.searchsorted(rows, (start, stop)))
            bucket = np.zeros((stop - start, len(self.common)), np.int64)
            bucket[rows[inside] - start, terms[inside]] = impacts[inside]
            self._bucket(bucket, ids[start:stop], common[start:stop], active, ranking)

    def _bucket(self, bucket: np.ndarray, ids: np.ndarray, common: np.ndarray, active: np.ndarray, ranking: _Ranking) -> None:
        used = np.flatnonzero(~self.common & bucket.any(axis=0))
        reach = bucket[:, used].astype(np.float32) @ self.telling[np.ix_(used, active)] + np.outer(common, self.common_lengths[active])
        near = reach * 1.0001 >= ranking.floor[active]
        for column in np.flatnonzero(near.any(axis=0)).tolist():
            query, close = int(active[column]), np.flatnonzero(near[:, column])
            scores = bucket[np.ix_(close, self.queries.counts[query][0])] @ self.weights[query]
            best = scores >= ranking.floor[query]
            if best.any():
                ranking.add(query, ids[close[best]], scores[best])


def ranked_search(docs: DataFrame, queries: DataFrame, places: int = 20, id_column: str = "doc_id", text_column: str = "text",
                  item_column: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``places`` best documents for each query: the query's id, ``rank`` from 1, the document's id and ``score``.

    A term is a run of ASCII letters and digits and of any other non-ASCII signs; only A-Z
    lose their case. Rare terms weigh more, repetitions and those of long documents less.
    Equal scores are ranked by the smaller integer id. Repeated documents are ranked each
    for itself, repeated queries once. Null and empty texts have no terms; queries without
    a match have no rows, and documents without an id count but are not ranked.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).alias("body"))
    items = queries.select(F.col(item_column).alias("item"), F.col(item_text).alias("query"))
    kind, found = items.schema["item"].dataType, None
    for block in _blocks(items):
        part = _search(_counted(rows, block.terms), block, places, f"item {kind.simpleString()}", to_arrow_type(kind))
        found = part if found is None else found.union(part)
    if found is None:
        found = docs.sparkSession.createDataFrame([], f"item {kind.simpleString()}, doc long, score long, part int")
    by_score = [F.col("score").desc(), F.col("doc")]
    for keys in (["item", "part"], ["item"]):  # so that no task ranks what all tasks found
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*by_score))).where(F.col("rank") <= places)
    return found.select(F.col("item").alias(item_column), "rank", F.col("doc").alias(id_column), "score")


def _search(counted: DataFrame, queries: Queries, places: int, item: str, item_type: pa.DataType) -> DataFrame:
    documents, total = counted.agg(F.count_if(F.col("size") > 0), F.coalesce(F.sum("size"), F.lit(0))).first()
    holders = np.zeros(len(queries.terms), np.int64)
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # terms of the block
        holders[term] = n
    shared = counted.sparkSession.sparkContext.broadcast(_Searcher(queries, holders, documents, total))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searcher = shared.value
        ranking = _Ranking(len(searcher.queries.items), places)
        for batch in batches:
            searcher.search(batch, ranking)
        sizes = [len(ids) for ids in ranking.ids]
        numbers = np.repeat(np.arange(len(sizes)), sizes)
        yield pa.RecordBatch.from_arrays([pa.array([searcher.queries.items[i] for i in numbers], item_type),
                                          pa.array(np.concatenate(ranking.ids)), pa.array(np.concatenate(ranking.scores))], names=["item", "doc", "score"])

    return (counted.where("doc is not null and size > 0").mapInArrow(search, f"{item}, doc long, score long")
            .withColumn("part", F.spark_partition_id() % 256))
