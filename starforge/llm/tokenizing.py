"""Byte-level BPE token ids for many texts at once."""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

#: The tokenizer's split pattern; a match never reaches past white space that follows a word.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Chunks whose ids a worker remembers before it starts afresh.
REMEMBERED_CHUNKS = 1 << 18


def _byte_values() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: printable ones
    stand for themselves, the others follow from U+0100 in the order of their values."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenIds:
    """Encodes texts as the tokenizer given by its JSON definition does, special tokens included.

    A text is cut before each single space, and each distinct chunk is encoded once.
    Where that could change the result (double spaces, special tokens), and for letters
    beyond Latin, the tokenizer itself encodes.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [t["content"] for t in json.loads(definition).get("added_tokens", [])]
        special, letters = set(self.special), _byte_values()
        ranks = {bytes(letters[c] for c in token): i for token, i in self.tokenizer.get_vocab().items()
                 if token not in special}
        self.fast = tiktoken.Encoding("chunks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.known: dict[str, bytes] = {}

    def _chunk(self, chunk: str) -> bytes:
        if chunk.isascii() or max(chunk) < "ɐ":
            ids = self.fast.encode_ordinary(chunk)
        else:
            ids = self.tokenizer.encode(chunk, add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """One array of unsigned 32-bit ids for each text; null counts as empty."""
        texts = pc.fill_null(texts, "")
        whole = pc.or_(pc.match_substring(texts, "  "), pc.match_substring(texts, "\0"))
        for token in self.special:
            whole = pc.or_(whole, pc.match_substring(texts, token))
        whole = whole.to_numpy(zero_copy_only=False)
        cut = pc.split_pattern(pc.replace_substring(pc.if_else(pa.array(whole), "", texts), " ", "\0 "), "\0")
        chunks = cut.flatten().dictionary_encode()
        if len(self.known) > REMEMBERED_CHUNKS:
            self.known = {}
        coded, known = [], self.known
        for chunk in chunks.dictionary.to_pylist():
            ids = known.get(chunk)
            if ids is None:
                ids = known[chunk] = self._chunk(chunk)
            coded.append(ids)
        sizes = np.fromiter(map(len, coded), np.int64, len(coded)) // 4
        store, begins = np.frombuffer(b"".join(coded), "<u4"), np.cumsum(sizes) - sizes
        codes = chunks.indices.to_numpy(zero_copy_only=False)
        lengths = sizes[codes]
        ends = np.cumsum(lengths)
        ids = store[np.repeat(begins[codes] - (ends - lengths), lengths) + np.arange(lengths.sum())]
        last = np.concatenate(([0], ends))[np.cumsum(pc.list_value_length(cut).to_numpy(zero_copy_only=False))]
        found = np.split(ids, last[:-1]) if len(last) else []
        for i in np.flatnonzero(whole):
            found[i] = np.array(self.tokenizer.encode(texts[int(i)].as_py(), add_special_tokens=False).ids, "<u4")
        return found
