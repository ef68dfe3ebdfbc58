"""Word and shingle hashes of whole Arrow text columns, vectorised over bytes.

A word is a run of characters other than the ASCII white space characters;
``A``-``Z`` count as ``a``-``z``. Each byte maps to a fixed random 64-bit
value, a word's hash is the polynomial of those values, and a shingle's hash
mixes the hashes of its words in order. Two different shingles get the same
64-bit value with a chance near 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
#: Bytes hashed at once; a longer text is hashed alone.
BLOCK = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTES = mix((np.arange(256, dtype=np.uint64)[_LOWER] + np.uint64(1)) * np.uint64(BASE))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_TABLES: dict[str, np.ndarray] = {}


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, for n positions."""
    if len(_TABLES.get("up", ())) < n:
        _TABLES["up"] = _powers(BASE, n)
        _TABLES["down"] = _powers(pow(BASE, -1, 1 << 64), n)
    return _TABLES["up"], _TABLES["down"]


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts in a byte buffer, and where each text's words begin.

    ``offsets`` holds the begin of each text and the end of the last one.
    """
    base = int(offsets[0])
    data = data[base:int(offsets[-1])]
    cuts = (offsets - base).astype(np.int64)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(cuts), np.int64)
    inside = ~_SPACE[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    edges = cuts[:-1][(cuts[:-1] < len(data)) & (cuts[:-1] < cuts[1:])]
    starts[edges] = inside[edges]
    at = np.flatnonzero(starts)
    if not len(at):
        return np.zeros(0, np.uint64), np.zeros(len(cuts), np.int64)
    up, down = _tables(len(data))
    values = _BYTES[data]
    values *= up[:len(data)]
    values *= inside
    return mix(np.add.reduceat(values, at) * down[at]), np.searchsorted(at, cuts)


def text_blocks(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, word hashes, word begins by text) for runs of texts of about BLOCK bytes."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK, "right")) - 1)
        last = min(last, len(column))
        yield first, *word_hashes(data, offsets[first:last + 1])
        first = last


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The distinct shingles of each text, in ascending order; a text of fewer words is one shingle."""
    for _, words, begins in text_blocks(column):
        count = max(0, len(words) - width + 1)
        joined = _joined(words, width, count)
        for first, last in zip(begins.tolist(), begins[1:].tolist()):
            if last - first >= width:
                found = np.sort(joined[first:last - width + 1])
                yield found[np.concatenate(([True], found[1:] != found[:-1]))]
            elif last > first:
                yield _joined(words[first:last], last - first, 1)
            else:
                yield np.zeros(0, np.uint64)


def _joined(words: np.ndarray, width: int, count: int) -> np.ndarray:
    total = np.full(count, width, np.uint64)
    for k in range(width):
        total = mix(total) + words[k:k + count]
    return mix(total)
