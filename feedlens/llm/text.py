"""Word hashing over Arrow string columns, without a Python step per word.

A word is a maximal run of characters other than the six ASCII white-space
characters. Those are single bytes in UTF-8, so words are found on the raw
bytes. Every word gets a 64-bit polynomial hash of its bytes, taken as a
difference of prefix sums: a batch costs a few vectorised passes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes hashed at once; keeps the prefix sums inside the processor's cache.
BLOCK = 1 << 18
#: Bytes of text that callers should hold as word arrays at a time.
GROUP = 4 << 20
_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_FOLDED = _BYTES.copy()
_FOLDED[65:91] = _BYTES[97:123]


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_UP = _powers(_BASE, BLOCK + 1)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), BLOCK + 1)


class Words(NamedTuple):
    """Words of some texts: hash, first byte and end byte of each, and where each text's words begin."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def string_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offset of each value; nulls are empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def groups(offsets: np.ndarray, limit: int = GROUP) -> Iterator[tuple[int, int]]:
    """Ranges of texts of at most ``limit`` bytes together; a longer text is a range of its own."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), n)
        yield first, last
        first = last


def _edges(data: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and end byte of every word; no word crosses a position in ``cuts``."""
    solid = ~_SPACE[data]
    opens, closes = solid.copy(), solid.copy()
    opens[1:] &= ~solid[:-1]
    closes[:-1] &= ~solid[1:]
    inner = cuts[(cuts > 0) & (cuts < len(data))]
    opens[inner] = solid[inner]
    closes[inner - 1] = solid[inner - 1]
    return np.flatnonzero(opens), np.flatnonzero(closes) + 1


def words(data: np.ndarray, offsets: np.ndarray, fold_case: bool = True) -> Words:
    """Hash every word of the texts that ``offsets`` cuts ``data`` into.

    ``fold_case`` gives A-Z the hashes of a-z. Equal words have equal hashes in
    any text, batch and process.
    """
    if not len(data):
        none = np.zeros(0, dtype=np.int64)
        return Words(none.astype(np.uint64), none, none, np.zeros(len(offsets), dtype=np.int64))
    starts, ends = _edges(data, offsets)
    hashes = np.zeros(len(starts), dtype=np.uint64)
    table = _FOLDED if fold_case else _BYTES
    i = 0
    while i < len(starts):
        low = int(starts[i])
        j = max(int(np.searchsorted(ends, low + BLOCK, side="right")), i + 1)
        size = int(ends[j - 1]) - low
        up, down = (_UP, _DOWN) if size <= BLOCK else (_powers(_BASE, size), _powers(pow(_BASE, -1, 1 << 64), size))
        sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum(table[data[low : low + size]] * up[:size], out=sums[1:])
        a, b = starts[i:j] - low, ends[i:j] - low
        hashes[i:j] = mix((sums[b] - sums[a]) * down[a])
        i = j
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets))


def shingles(found: Words, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``width`` words in a row, and where each text's begin.

    A text of fewer words has one shingle of them all; a text without words has none.
    """
    counts = np.diff(found.bounds)
    made = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(made)])
    where = np.arange(bounds[-1]) + np.repeat(found.bounds[:-1] - bounds[:-1], made)
    size = np.repeat(np.minimum(counts, width), made)
    padded = np.concatenate([found.hashes, np.zeros(width, dtype=np.uint64)])
    total = np.zeros(len(where), dtype=np.uint64)
    for k in range(width):
        total = total * np.uint64(_BASE) + np.where(size > k, padded[where + k], np.uint64(0))
    return mix(total), bounds
