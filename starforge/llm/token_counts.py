"""Counts the tokens of texts under a unigram vocabulary without building them.

An Aho-Corasick automaton lists the vocabulary's matches in a word; the best path is
found by dynamic programming that carries only its score and its number of pieces.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from starforge.llm.text import text_slices

#: Marks the start of a word in the vocabulary.
WORD_START = "▁"
#: Score of pieces that are never used.
NEVER = -1e9
#: Mandelbrot's shift of the ranks in Zipf's law.
RANK_SHIFT = 2.7
#: How much worse than the worst piece an unknown character scores.
UNKNOWN_PENALTY = 10.0
#: Words whose count a worker remembers before it starts afresh.
REMEMBERED_WORDS = 1 << 19


def read_vocabulary(model: bytes) -> list[tuple[str, float]]:
    """Pieces and scores of a serialized SentencePiece model, in the order of their ids.

    Control, byte and unused pieces, which no text is cut into, score ``NEVER``.
    """
    from sentencepiece import SentencePieceProcessor

    pieces = SentencePieceProcessor(model_proto=model)
    special = lambda i: pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_byte(i) or pieces.is_unused(i)
    return [(pieces.id_to_piece(i), NEVER if special(i) else max(pieces.get_score(i), NEVER)) for i in range(len(pieces))]


def probabilities_from_ranks(vocabulary: list[tuple[str, float]]) -> list[tuple[str, float]]:
    """Log-probabilities for the pieces of a merge vocabulary, whose scores are negative ranks.

    Merges are ranked by how frequent they are, so the Zipf-Mandelbrot law gives each
    piece's share of a text: 1 / (rank + ``RANK_SHIFT``), scaled to add up to 1.
    """
    total = math.log(sum(1 / (RANK_SHIFT - score) for _, score in vocabulary if score > NEVER))
    return [(piece, -math.log(RANK_SHIFT - score) - total if score > NEVER else NEVER) for piece, score in vocabulary]


class PieceCounter:
    """Number of pieces on the best path of a word.

    Of paths with equal scores the one whose last piece starts first wins, at every
    position. A character without a piece of its own counts as its UTF-8 bytes.
    """

    def __init__(self, vocabulary: list[tuple[str, float]]):
        self.pieces = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.pieces.add_word(piece, (len(piece), score))
        self.pieces.make_automaton()
        self.single = {piece for piece, _ in vocabulary if len(piece) == 1}
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY
        self.known: dict[str, int] = {}

    def count(self, word: str) -> int:
        scores, counts = [0.0], [0]
        best, number = float("-inf"), 0

        def close() -> None:
            """Settle the position behind the next character."""
            nonlocal best, number
            char = word[len(scores) - 1]
            if char not in self.single and scores[-1] + self.unknown > best:
                best, number = scores[-1] + self.unknown, counts[-1] + len(char.encode())
            scores.append(best)
            counts.append(number)
            best = float("-inf")

        for end, (length, score) in self.pieces.iter(word):  # the longest match of an end comes first
            while len(scores) <= end:
                close()
            start = end + 1 - length
            if scores[start] + score > best:
                best, number = scores[start] + score, counts[start] + 1
        while len(scores) <= len(word):
            close()
        return counts[-1]

    def counts(self, words: list[str]) -> np.ndarray:
        if len(self.known) > REMEMBERED_WORDS:
            self.known = {}
        for word in words:
            if word not in self.known:
                self.known[word] = self.count(WORD_START + word)
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))


def count_tokens(docs: DataFrame, vocabulary: list[tuple[str, float]], id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """The id and ``n_tokens`` of every row.

    Texts are cut before each space, as a unigram tokenizer with word-start marks and
    byte fallback does. Null and empty texts have 0 tokens. Repeated rows and null ids
    are counted like others; an empty table gives no rows; other columns are not read.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(vocabulary)
        for batch in text_slices(batches, "body"):
            texts = pc.replace_substring(pc.fill_null(batch["body"], ""), WORD_START, " ")
            texts = pc.if_else(pc.starts_with(texts, " "), pc.utf8_slice_codeunits(texts, 1), texts)
            empty = pc.equal(pc.fill_null(pc.binary_length(batch["body"]), 0), 0).to_numpy(zero_copy_only=False)
            words = pc.split_pattern(texts, " ")
            rows = np.repeat(np.arange(len(texts)), pc.list_value_length(words).to_numpy(zero_copy_only=False))
            coded = words.flatten().dictionary_encode()
            counts = counter.counts(coded.dictionary.to_pylist())[coded.indices.to_numpy(zero_copy_only=False)]
            totals = np.bincount(rows, counts, minlength=len(texts)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch["row_id"], pa.array(np.where(empty, 0, totals))],
                                             names=[id_column, "n_tokens"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column).alias("row_id"), F.col(text_column).alias("body")).mapInArrow(
        count, f"`{id_column}` {kind}, n_tokens long")
