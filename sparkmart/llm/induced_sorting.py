"""Suffix order of a text by induced sorting, with the common prefix of neighbours, in bounded memory.

A suffix whose first byte is followed by a smaller one is *falling*, else *rising*.
A rising suffix after a falling one is a *seed*. Once the seeds are in order, one
upward sweep puts all falling suffixes in order, and one downward sweep the rising
ones: whenever a suffix is reached, the one that starts a byte earlier gets its place.
The seeds are ordered by the same two sweeps over the stretches between them; where
stretches are equal, their ranks form a shorter text that is sorted the same way, or
directly once it fits in memory.

A sweep is driven by a priority queue of tuples (sort key, position, common prefix).
The smallest tuples are taken as a batch, as many as no later tuple can precede, so
that numpy does the work. Queue, text and results move to unnamed temporary files
once they outgrow ``MEMORY``; the files vanish with the task.

The order may be limited to the first ``reach`` characters: suffixes that agree that
far come in any order.
"""

from __future__ import annotations

import math
import tempfile

import numpy as np

from sparkmart.llm import bytetext

MEMORY = 64 << 20
LONGEST_PREFIX = 250


class Column:
    """A growing array of one type: in memory while small, in a temporary file beyond that."""

    def __init__(self, dtype):
        self.dtype, self.parts, self.count, self.file = np.dtype(dtype), [], 0, None

    def add(self, values: np.ndarray) -> None:
        self.parts.append(np.ascontiguousarray(values, self.dtype))
        self.count += len(values)
        if self.file or self.count * self.dtype.itemsize > MEMORY:
            self.file = self.file or tempfile.TemporaryFile()
            for part in self.parts:
                part.tofile(self.file)
            self.parts = []

    def array(self) -> np.ndarray:
        if self.file:
            self.file.flush()
            return np.memmap(self.file, self.dtype, "r", shape=(self.count,)) if self.count else np.zeros(0, self.dtype)
        return np.concatenate(self.parts) if self.parts else np.zeros(0, self.dtype)


class TupleQueue:
    """Priority queue for keys that never fall below what was taken: equal keys leave as they came.

    Tuples wait unsorted in ranges of keys; a range is sorted when it is taken.
    """

    def __init__(self, keys: int, tuples: int):
        self.width = -(-keys // max(1024, math.isqrt(tuples)))
        self.ranges: dict[int, list] = {}
        self.held, self.file, self.next = 0, None, 0

    def put(self, keys: np.ndarray, *values: np.ndarray) -> None:
        if not len(keys):
            return
        ranges = keys // self.width
        order = np.argsort(ranges.astype(np.uint16) if ranges.max() < 1 << 16 else ranges, kind="stable")
        ranges, columns = ranges[order], [c[order] for c in (keys, *values)]
        edges = np.flatnonzero(np.concatenate([[True], ranges[1:] != ranges[:-1], [True]]))
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
            self.ranges.setdefault(int(ranges[a]), []).append([c[a:b] for c in columns])
        self.held += sum(c.nbytes for c in columns)
        if self.held > MEMORY:
            self.spill()

    def spill(self) -> None:
        self.file = self.file or tempfile.TemporaryFile()
        self.file.seek(0, 2)
        for waiting in self.ranges.values():
            for k, chunk in enumerate(waiting):
                if isinstance(chunk, list):
                    waiting[k] = self.file.tell()
                    for c in chunk:
                        np.save(self.file, c)
        self.held = 0

    def take(self) -> list[np.ndarray] | None:
        """All tuples of the first range, by key."""
        if not self.ranges:
            return None
        while self.next not in self.ranges:
            self.next += 1
        chunks = self.ranges.pop(self.next)
        for k, chunk in enumerate(chunks):
            if isinstance(chunk, int):
                self.file.seek(chunk)
                chunks[k] = [np.load(self.file) for _ in range(3)]
            else:
                self.held -= sum(c.nbytes for c in chunk)
        columns = [np.concatenate(c) for c in zip(*chunks)]
        return columns if self.width == 1 else by_key(columns)


def by_key(columns: list[np.ndarray]) -> list[np.ndarray]:
    order = np.argsort(columns[0], kind="stable")
    return [c[order] for c in columns]


class PrefixCarrier:
    """Common prefix of each new tuple with the last one of its key, from those of the suffixes swept since."""

    def __init__(self, keys: int):
        self.batch = np.full(keys, -1)
        self.tail = np.zeros(keys, np.uint8)
        self.since, self.batches = np.zeros(1024, np.uint8), 0

    def carry(self, common: np.ndarray, inducers: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """``common``: of each suffix of the batch with the one before; ``inducers``: places in the batch; ``keys``: of the new tuples."""
        order = np.argsort(keys, kind="stable")
        at, to = inducers[order], keys[order]
        first = np.concatenate([[True], to[1:] != to[:-1]])[:len(to)]
        least = np.empty(len(to), np.uint8)
        again = np.flatnonzero(~first)
        least[again] = smallest_between(common, at[again - 1] + 1, at[again])
        known = self.batch[to[first]]
        least[first] = np.minimum(np.minimum(self.tail[to[first]], self.since[known]), np.minimum.accumulate(common)[at[first]])
        last = np.concatenate([first[1:], [True]])[:len(to)]
        after = np.append(np.minimum.accumulate(common[::-1])[::-1], np.uint8(255))
        self.since[:self.batches] = np.minimum(self.since[:self.batches], common.min())
        if self.batches == len(self.since):
            self.since = np.concatenate([self.since, np.zeros_like(self.since)])
        self.since[self.batches] = 255
        self.batch[to[last]], self.tail[to[last]] = self.batches, after[at[last] + 1]
        self.batches += 1
        out = np.empty(len(to), np.uint8)
        out[order] = np.minimum(least, LONGEST_PREFIX - 1) + 1
        return out


def smallest_between(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Minimum of ``values`` from each ``first`` to its ``last``, both included."""
    out = np.empty(len(first), values.dtype)
    level = np.frexp((last - first + 1).astype(float))[1] - 1
    for k in range(int(level.max()) + 1 if len(level) else 0):
        own = np.flatnonzero(level == k)
        out[own] = np.minimum(values[first[own]], values[last[own] - (1 << k) + 1])
        values = np.minimum(values[:-(1 << k)], values[1 << k:]) if len(values) > 1 << k else values
    return out


def sweep(text: np.ndarray, rising: np.ndarray, seeds: np.ndarray, prefixes: np.ndarray | None, down: bool) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order from ordered ``seeds``: upwards, the falling ones are induced; downwards, the rising ones.

    Returns their positions and, if the seeds come with theirs, the common prefix of each with the one before.
    """
    top = 2 * int(text.max()) + 1

    def key(at: np.ndarray) -> np.ndarray:
        keys = 2 * text[at].astype(np.int64) + rising[at]
        return top - keys if down else keys

    carrier = PrefixCarrier(top + 1) if prefixes is not None else None
    run_ends = np.flatnonzero(text[1:] != text[:-1]) if carrier else None
    queue = TupleQueue(top + 1, len(text))
    queue.put(key(seeds), seeds, prefixes if carrier else np.zeros(len(seeds), np.uint8))
    places, commons = Column(np.int64), Column(np.uint8)
    last = np.array([-1])
    while (columns := queue.take()) is not None:
        within = queue.next
        while len(columns[0]):
            keys, at, common = columns
            earlier = at - 1
            induces = (at > 0) & (rising[earlier] == down)
            to = np.where(induces, key(earlier), top + 1)
            overtaken = keys[1:] > np.minimum.accumulate(to)[:-1]
            now = int(np.argmax(overtaken)) + 1 if overtaken.any() else len(keys)
            rest = [c[now:] for c in columns]
            at, common, chosen = at[:now], common[:now], np.flatnonzero(induces[:now])
            if carrier:
                before = np.concatenate([last, at[:-1]])
                new = np.flatnonzero(np.concatenate([[last[0] < 0 or key(last)[0] != keys[0]], keys[1:now] != keys[:now - 1]]))
                same = (before[new] >= 0) & (text[before[new]] == text[at[new]])
                runs = [run_ends[np.minimum(np.searchsorted(run_ends, x), len(run_ends) - 1)] - x + 1 for x in (before[new], at[new])] if len(run_ends) else [0, 0]
                common = common.copy()
                common[new] = np.where(same, np.clip(np.minimum(*runs), 0, LONGEST_PREFIX), 0)
                last = at[-1:]
            places.add(at)
            commons.add(common)
            to, earlier = to[chosen], earlier[chosen]
            carried = carrier.carry(common, chosen, to) if carrier else np.zeros(len(to), np.uint8)
            here = to // queue.width == within
            columns = rest
            if here.any():
                columns = [np.concatenate([r, c[here]]) for r, c in zip(rest, (to, earlier, carried))]
                columns = by_key(columns) if len(rest[0]) or queue.width > 1 else columns
            queue.put(to[~here], earlier[~here], carried[~here])
    return places.array(), commons.array()


def rising_suffixes(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is greater than the next character's; the last one, an end mark, is rising."""
    ends = np.append(np.flatnonzero(text[1:] != text[:-1]), len(text) - 1)
    kinds = np.append(text[ends[:-1]] < text[ends[:-1] + 1], True)
    return np.repeat(kinds, np.diff(ends, prepend=-1))


def measured_prefixes(text: np.ndarray, a: np.ndarray, b: np.ndarray, most: int) -> np.ndarray:
    """Length of the common prefix of the suffixes at ``a`` and ``b``; long ones are exact up to ``most``."""
    padded = np.append(text, np.zeros(4)).astype("<u2")
    fours = np.ndarray((len(text),), "<u8", padded.tobytes(), 0, (2,))
    out = np.zeros(len(a), np.uint8)
    equal = np.arange(len(a))
    for k in range(0, min(most, LONGEST_PREFIX - 4), 4):
        differ = fours[a[equal] + k] ^ fours[b[equal] + k]
        for characters in (1, 2, 3, 4):
            out[equal] += (differ << np.uint64(64 - 16 * characters)) == 0
        equal = equal[differ == 0]
    return out


def doubled_order(ranks: np.ndarray, reach: int) -> np.ndarray:
    """Suffix order of a text that fits in memory: ranks of pairs, then of pairs of these, and so on."""
    length = 1
    while length < reach and ranks.max() < len(ranks) - 1:
        pairs = ranks * np.int64(len(ranks) + 1)
        pairs[:-length] += ranks[length:] + 1
        ranks = np.unique(pairs, return_inverse=True)[1]
        length *= 2
    return np.argsort(ranks, kind="stable")


def ordered_seeds(text: np.ndarray, rising: np.ndarray, reach: int) -> np.ndarray:
    seeds = np.flatnonzero(rising[1:] & ~rising[:-1]) + 1
    falling, _ = sweep(text, rising, seeds[np.argsort(text[seeds], kind="stable")], None, False)
    order, _ = sweep(text, rising, falling[~rising[falling]][::-1], None, True)
    is_seed = np.zeros(len(text), bool)
    is_seed[seeds] = True
    # The end mark induces nothing and is not induced: it comes first.
    order = np.concatenate([seeds[-1:], order[is_seed[order] & (order != seeds[-1])][::-1]])
    # Rank the stretches from each seed to the next; both ends belong to a stretch.
    number = np.zeros(len(text), np.int64)
    number[seeds] = np.arange(len(seeds))
    hashes = bytetext.run_hashes(np.arange(len(text)), seeds, text.astype(np.uint64) + np.uint64(1))
    following = np.append(seeds[1:], seeds[-1])
    stretch = number[order]
    differs = np.zeros(len(seeds), bool)
    for values in (hashes, following - seeds, text[following]):
        differs[1:] |= values[stretch][1:] != values[stretch][:-1]
    ranks = np.empty(len(seeds), np.int64)
    ranks[stretch] = np.cumsum(differs)
    if reach <= 2 or ranks.max() == len(seeds) - 1:
        return order
    reach = (reach + 1) // 2
    return seeds[doubled_order(ranks, reach) if ranks.nbytes <= MEMORY else suffix_order(ranks, reach)[0]]


def suffix_order(text: np.ndarray, reach: int, common: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
    """Positions of all suffixes in ascending order and, if asked for, the common prefix of each with the one before.

    ``text`` ends with its only 0. Prefixes are exact up to ``reach`` and at least ``reach`` beyond.
    """
    if len(text) == 1:
        return np.zeros(1, np.int64), np.zeros(1, np.uint8)
    rising = rising_suffixes(text)
    seeds = ordered_seeds(text, rising, reach)
    prefixes = np.append(np.uint8(0), measured_prefixes(text, seeds[:-1], seeds[1:], reach)) if common else None
    up, shared = sweep(text, rising, seeds, prefixes, False)
    falling = np.flatnonzero(~rising[up])
    down, shared = sweep(text, rising, up[falling][::-1], np.append(np.uint8(0), shared[falling][:0:-1]) if common else None, True)
    # The end mark is a seed of the first sweep alone.
    order = np.append(down, len(text) - 1)[::-1]
    return order, np.concatenate([np.zeros(2, np.uint8), shared[:0:-1]]) if common else None
