"""Texts of an Arrow batch as flat byte arrays, so that numpy can find and hash
the words of many texts at once.

Word and window hashes are multilinear: every position has its own odd random
factor, so two different words or windows collide with a chance near 2**-57.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 4 << 20


def byte_table(members: bytes) -> np.ndarray:
    """A lookup table that is true for the given bytes."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = byte_table(b"\x20\x09\x0a\x0b\x0c\x0d")


class Block(NamedTuple):
    """Consecutive texts: ``data[offsets[i]:offsets[i + 1]]`` is the text of row ``first + i``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


def text_blocks(texts: pa.Array, most_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """The texts in blocks of at most ``most_bytes``; a longer text stands alone. Null counts as empty."""
    if not len(texts):
        return
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + most_bytes, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield Block(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


class Words(NamedTuple):
    """``starts`` and ``ends`` in the block's bytes; row ``i`` has the words ``firsts[i]`` to ``firsts[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.firsts)


def find_words(block: Block, breaks: np.ndarray = WHITE_SPACE) -> Words:
    """The runs of bytes that are no break; no word reaches over the end of a text."""
    inside = ~breaks[block.data]
    begins, stops = inside.copy(), inside.copy()
    if len(inside):
        begins[1:] &= ~inside[:-1]
        stops[:-1] &= ~inside[1:]
        edges = block.offsets[1:-1]
        edges = edges[(edges > 0) & (edges < len(inside))]
        begins[edges] = inside[edges]
        stops[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, block.offsets))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def factors(count: int, seed: int) -> np.ndarray:
    """Odd random factors, one for each position."""
    steps = np.arange(1, count + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return mix(steps + np.uint64(seed)) | np.uint64(1)


def hash_words(data: np.ndarray, words: Words, seed: int = 1, longest: int | None = None) -> np.ndarray:
    """A 64-bit hash of every word, or of its first ``longest`` bytes."""
    lengths = words.ends - words.starts
    if longest is not None:
        lengths = np.minimum(lengths, longest)
    if not len(lengths):
        return np.zeros(0, np.uint64)
    packed = np.cumsum(lengths) - lengths
    places = np.arange(int(lengths.sum())) - np.repeat(packed, lengths)
    values = data[np.repeat(words.starts, lengths) + places].astype(np.uint64) + np.uint64(1)
    values *= factors(int(lengths.max()), seed)[places]
    return mix(np.add.reduceat(values, packed) + lengths.astype(np.uint64))


def hash_windows(hashes: np.ndarray, size: int, seed: int = 2) -> np.ndarray:
    """A 64-bit hash of every ``size`` consecutive words, by the position of the first."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for place, factor in enumerate(factors(size, seed)):
        total += hashes[place : place + count] * factor
    return mix(total)


def list_array(values: np.ndarray, offsets: np.ndarray, kind: pa.DataType) -> pa.Array:
    """An Arrow list column from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, kind))
