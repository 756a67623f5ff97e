"""Words of whole texts as hashes, straight from Arrow's UTF-8 buffers.

Scoring a corpus touches every word once; building a Python string for each
would dominate the run. Here a block of texts stays one byte array: word edges
come from a lookup table over byte values and each word's 64-bit hash from
differences of one running polynomial sum.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Texts are taken together up to this many bytes and texts; one longer text forms a block of its own.
BLOCK_BYTES = 1 << 20
BLOCK_TEXTS = 512
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_FINISH = np.uint64(0xBF58476D1CE4E5B9)

#: A-Z to a-z, every other byte unchanged.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Every byte as it is.
SAME_CASE = np.arange(256, dtype=np.uint8)
#: All bytes but white space.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[list(b" \t\n\x0b\x0c\r")] = False
#: Bytes of words: letters, digits and all bytes of non-ASCII characters.
WORD_BYTES = np.zeros(256, bool)
WORD_BYTES[48:58] = WORD_BYTES[65:91] = WORD_BYTES[97:123] = WORD_BYTES[128:] = True


class Block(NamedTuple):
    """Texts `first` to `first + len(edges) - 2` of a column; `data[edges[i]:edges[i+1]]` is the i-th."""

    first: int
    data: np.ndarray
    edges: np.ndarray


class Words(NamedTuple):
    """One entry per word, in text order: its text within the block, byte range and hash."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def text_blocks(column: pa.Array) -> Iterator[Block]:
    """A string column cut into byte blocks; null texts are empty."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    edges = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(edges, edges[first] + BLOCK_BYTES, "right")) - 1)
        last = min(last, first + BLOCK_TEXTS, len(column))
        yield Block(first, data[edges[first]:edges[last]], edges[first:last + 1] - edges[first])
        first = last


def _powers(base: np.uint64, n: int, known: dict = {}) -> np.ndarray:
    if base not in known or len(known[base]) < n:
        table = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        table[0] = 1
        known[base] = np.multiply.accumulate(table)
    return known[base][:n]


def block_words(block: Block, letters: np.ndarray = WORD_BYTES, case: np.ndarray = LOWER, splits: np.ndarray | None = None) -> Words:
    """Words of a block, runs of bytes that `letters` marks, lower-cased or mapped as `case` says.

    A run is cut before each byte in `splits`. Equal words have equal hashes wherever they stand.
    """
    n = len(block.data)
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = letters[block.data]
    begins = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    cuts = block.edges[1:-1] if splits is None else np.concatenate([block.edges[1:-1], splits])
    cuts = cuts[(cuts > 0) & (cuts < n)]
    joined = cuts[inside[cuts] & inside[cuts + 1]]
    begins[joined] = True
    ends[joined - 1] = True
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    total = np.zeros(n + 1, np.uint64)
    np.cumsum((case[block.data].astype(np.uint64) + np.uint64(1)) * _powers(_BASE, n), out=total[1:])
    value = (total[end] - total[start]) * _powers(_INVERSE, n + 1)[start]
    value = (value ^ (value >> np.uint64(29))) * _FINISH
    return Words(np.searchsorted(block.edges, start, "right") - 1, start, end, value ^ (value >> np.uint64(32)))


def word_hash(word: str) -> int:
    """The hash that `block_words` gives this single word."""
    return int(block_words(next(text_blocks(pa.array([word])))).hash[0])


def word_texts(block: Block, start: np.ndarray, end: np.ndarray, case: np.ndarray = LOWER) -> pa.Array:
    """The words at these byte ranges as strings, lower-cased or mapped as `case` says."""
    sizes = end - start
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    data = case[block.data[np.repeat(start - offsets[:-1], sizes) + np.arange(offsets[-1])]]
    return pa.LargeStringArray.from_buffers(len(sizes), pa.py_buffer(offsets), pa.py_buffer(data))
