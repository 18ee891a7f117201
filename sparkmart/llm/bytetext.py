"""Vectorised word and n-gram hashing over Arrow text columns.

A text column is read as one UTF-8 byte array with document offsets, in
blocks of whole documents, so that numpy does the work of a whole block at
once. Nothing here keeps state between blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 18
WHITE_SPACE = np.array([0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D], dtype=np.uint8)

SPACE, LETTER, DIGIT, SYMBOL = range(4)

# Character class of each byte; bytes of multi-byte characters count as letters.
CLASSES = np.full(256, SYMBOL, dtype=np.uint8)
CLASSES[WHITE_SPACE] = SPACE
CLASSES[ord("0"):ord("9") + 1] = DIGIT
CLASSES[ord("a"):ord("z") + 1] = LETTER
CLASSES[ord("A"):ord("Z") + 1] = LETTER
CLASSES[128:] = LETTER

# White space against everything else: runs are the words of a text.
WORD_CLASSES = np.where(CLASSES == SPACE, SPACE, LETTER).astype(np.uint8)

# Value of each byte in a hash: white space adds nothing, so a run's sum ends at its last character.
EXACT = np.arange(1, 257, dtype=np.uint64)
EXACT[WHITE_SPACE] = 0
FOLDED = EXACT.copy()
FOLDED[ord("A"):ord("Z") + 1] = EXACT[ord("a"):ord("z") + 1]

BASE = 0x9E3779B97F4A7C15 | 1
MIX = np.uint64(0xD6E8FEB86659FD93)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and document offsets of a string column; NULL is an empty text."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data, offsets


def blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of documents of about ``size`` bytes: first, end, bytes, offsets from 0.

    A longer document is a block of its own.
    """
    data, offsets = utf8(column)
    first = 0
    while first < len(column):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, end, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


def runs(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start of each maximal run of one class inside a document, without white space, and the
    bounds of each document's runs: document d has runs ``bounds[d]`` to ``bounds[d + 1]``."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    kind = classes[data]
    cut = np.empty(len(data) + 1, bool)
    np.not_equal(kind[1:], kind[:-1], out=cut[1:-1])
    cut[0] = True
    cut[offsets] = True
    starts = np.flatnonzero(cut[:-1])
    starts = starts[kind[starts] != SPACE]
    return starts, np.searchsorted(starts, offsets)


def grow_powers(count: int) -> None:
    while len(_powers[0]) < count:
        n = max(BLOCK_BYTES, 2 * count)
        for k, base in enumerate((BASE, pow(BASE, -1, 1 << 64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of the bytes from each start to its end; spans may overlap."""
    grow_powers(len(data))
    until = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * _powers[0][:len(data)])])
    return mixed((until[ends] - until[starts]) * _powers[1][starts])


def run_hashes(data: np.ndarray, starts: np.ndarray, values: np.ndarray) -> np.ndarray:
    """64-bit hash of each run (equal runs, equal hashes)."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    grow_powers(len(data))
    sums = np.add.reduceat(values[data] * _powers[0][:len(data)], starts)
    return mixed(sums * _powers[1][starts])


def mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * MIX
    return h ^ (h >> np.uint64(29))


def ngrams(hashes: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the n runs from each position on, and whether they lie in one document."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64), np.zeros(0, bool)
    count = len(hashes) - n + 1
    out = hashes[:count].copy()
    whole = np.ones(len(hashes), bool)
    for k in range(1, n):
        out = mixed(out * np.uint64(31) + hashes[k:k + count])
        ends = bounds[1:] - k
        whole[ends[ends >= 0]] = False
    return out, whole[:count]


def sums_between(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` from each bound to the next."""
    total = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])
    return total[bounds[1:]] - total[bounds[:-1]]


def pieces(column: pa.Array, classes: np.ndarray, size: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """As `blocks`, with long documents cut between runs: first document, bytes, offsets from 0.

    A document may come in several pieces, each about ``size`` bytes or one run long.
    """
    for first, end, data, offsets in blocks(column, size):
        start = 0
        while len(data) - start > 2 * size:
            until = start + size
            while until < len(data) and classes[data[until]] != SPACE:
                step = np.flatnonzero(classes[data[until:until + size]] == SPACE)
                until += int(step[0]) if len(step) else min(size, len(data) - until)
            yield first, data[start:until], np.array([0, until - start])
            start = until
        yield first, data[start:], offsets if not start else np.array([0, len(data) - start])


def places_between(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All positions from each start to its end."""
    sizes = ends - starts
    until = np.cumsum(sizes)
    return np.arange(until[-1] if len(until) else 0) + np.repeat(starts - until + sizes, sizes)
