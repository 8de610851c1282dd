"""Whole-array hashing of words and byte runs in Arrow string columns.

Texts are handled as one long byte array per slice of a batch, so hashing a word costs a
few numpy operations per byte instead of a Python call per word.  A slice holds about
``SLICE_BYTES`` of text; a longer document is a slice of its own and is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

U64 = np.uint64
_BASE = U64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = U64(pow(int(_BASE), -1, 1 << 64))

# One random number per byte value; A-Z share the numbers of a-z, so hashes ignore ASCII case.
_BYTE_CODES = np.random.default_rng(20240501).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_CODES[65:91] = _BYTE_CODES[97:123]

# White space that separates words: space, tab, line feed, vertical tab, form feed, return.
WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
# Bytes of letters: a-z, A-Z and every byte of a non-ASCII character.
LETTERS = np.zeros(256, dtype=bool)
LETTERS[65:91] = LETTERS[97:123] = LETTERS[128:] = True


class Slice(NamedTuple):
    """Rows ``first`` to ``first + len(offsets) - 2`` of a batch as one byte array."""
    first: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words of a slice: 64-bit hashes, their document (row of the slice), and the number
    of words before each document."""
    hashes: np.ndarray
    rows: np.ndarray
    bounds: np.ndarray


def slices(column: pa.Array | pa.ChunkedArray, max_bytes: int = SLICE_BYTES) -> Iterator[Slice]:
    """The column's texts (null: empty) as byte arrays of about ``max_bytes``."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield Slice(first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


_powers = {"up": np.ones(1, U64), "down": np.ones(1, U64)}


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < n:
        size = max(n, SLICE_BYTES + 1)
        for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            steps = np.full(size, base, U64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def words(piece: Slice, word_bytes: np.ndarray) -> Words:
    """Hash every maximal run of bytes marked in ``word_bytes``; runs end with their document."""
    data, offsets = piece.data, piece.offsets
    inside = word_bytes[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    cuts = offsets[1:-1]
    cuts = cuts[cuts < len(data)]
    starts[cuts] = inside[cuts]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    cuts = cuts[cuts > 0]
    ends[cuts - 1] = inside[cuts - 1]
    begin, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    up, down = _power_table(len(data) + 1)
    sums = np.zeros(len(data) + 1, U64)
    np.cumsum(_BYTE_CODES[data] * up[:len(data)], out=sums[1:])
    hashes = mix((sums[end] - sums[begin]) * down[begin])
    bounds = np.searchsorted(begin, offsets)
    return Words(hashes, np.repeat(np.arange(len(offsets) - 1), np.diff(bounds)), bounds)


def grams(found: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, and the number of runs before each document.

    A document with fewer words (but at least one) has one run: its whole sequence.
    """
    counts = np.diff(found.bounds)
    short = np.flatnonzero((counts > 0) & (counts < width))
    n = len(found.hashes)
    total = np.zeros(n, U64)
    factor = U64(0xD6E8FEB86659FD93)
    weight = U64(1)
    for j in range(width):
        weight = U64(int(weight) * int(factor) % (1 << 64))
        total[:n - j] += found.hashes[j:] * weight
    left = found.bounds[1:][found.rows] - np.arange(n)
    keep = left >= width
    for row in short:
        at, m = found.bounds[row], counts[row]
        weight, value = 1, int(m)
        for h in found.hashes[at:at + m]:
            weight = weight * int(factor) % (1 << 64)
            value = (value + int(h) * weight) % (1 << 64)
        total[at], keep[at] = value, True
    bounds = np.concatenate([[0], np.cumsum(keep)])[found.bounds]
    return mix(total[keep]), bounds
