"""Whole texts as arrays of words, for code that runs on Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Bytes of text handled at a time inside a task; a longer text is handled alone.
SLICE_BYTES = 2 << 20


@dataclass
class Words:
    """Words of several texts: ``codes[starts[i]:starts[i + 1]]`` are those of text ``i``."""

    codes: np.ndarray
    starts: np.ndarray
    vocabulary: list[str]

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.starts)

    def rows(self) -> np.ndarray:
        """For each word the number of its text."""
        return np.repeat(np.arange(len(self.starts) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash for each entry of the vocabulary."""
        return np.fromiter((xxhash.xxh3_64_intdigest(w) for w in self.vocabulary), np.uint64, len(self.vocabulary))


def text_slices(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about ``SLICE_BYTES`` of text, so that memory stays bounded."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + SLICE_BYTES, "right")))
            yield batch.slice(start, stop - start)
            start = stop
        pa.default_memory_pool().release_unused()  # workers live on and would keep it


def split_words(texts: pa.Array) -> Words:
    """Lower-case A-Z and split at runs of ASCII white space; null and blank texts have no words."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    encoded = lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy(zero_copy_only=False)
    counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()  # much faster than to_pylist
    if "" in vocabulary:  # white space at the ends of a text
        real = codes != vocabulary.index("")
        rows = np.repeat(np.arange(len(counts)), counts)[real]
        codes, counts = codes[real], np.bincount(rows, minlength=len(counts))
    return Words(codes, np.concatenate(([0], np.cumsum(counts))), vocabulary)


@cache
def character_class_table() -> np.ndarray:
    """By code point: 0 white space, 1 small or caseless letter, 2 capital, 3 digit, 4 any other sign."""
    kind = lambda c: 0 if c.isspace() else (2 if c.isupper() else 1) if c.isalpha() else 3 if c.isdigit() else 4
    return np.fromiter((kind(chr(i)) for i in range(0x110000)), np.uint8, 0x110000)


def character_kinds(texts: pa.Array) -> np.ndarray:
    """For each text how many characters it has of each of the five kinds."""
    sizes = pc.utf8_length(texts).to_numpy(zero_copy_only=False)
    kinds = character_class_table()[np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le"), "<u4")]
    ends = np.cumsum(sizes)
    return np.column_stack([np.diff(np.concatenate(([0], np.cumsum(kinds == k)))[ends], prepend=0) for k in range(5)])
