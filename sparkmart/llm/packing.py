"""Harmonic packing of tokenised documents into training sequences.

Lengths fall into reciprocal-capacity classes: a piece of class k fits k times
into a sequence. A document is cut into full sequences first; the rest is cut
to the largest class size that it fills exactly, and again, until what is left
is so short that its class wastes next to nothing. Every class fills its own
bins with k pieces each. Workers pack their partitions independently, without a
shuffle; what is left in half-full bins at the end of a partition is laid end
to end, so a partition pads at most its last sequence.

A document is the token ids of its text and an end id. NULL and empty texts are
the end id alone. Repeated rows are packed each on its own.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmart.llm import bytetext

CAPACITY = 2048
SHORT = 96
END_ID = 1
CACHE_WORDS = 300_000
ENCODED_AT_ONCE = 4096
PIECES = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"

# Letters and digits that can be tokenised apart from their neighbours.
ASCII_LETTER = np.zeros(256, bool)
ASCII_LETTER[ord("a"):ord("z") + 1] = ASCII_LETTER[ord("A"):ord("Z") + 1] = True
PLAIN_SYMBOL = bytetext.CLASSES == bytetext.SYMBOL
PLAIN_SYMBOL[ord("'")] = False
ASCII_DIGIT = bytetext.CLASSES == bytetext.DIGIT
IS_SPACE = bytetext.CLASSES == bytetext.SPACE


class WordTokenizer:
    """Token ids of whole texts from a tokenizer that drops white space and ignores case.

    Such a tokenizer splits at white space, between an ASCII letter and an ASCII symbol or
    digit, and around digits, so each fragment between these cuts is encoded once and remembered. What is remembered
    lies in a few arrays: as Python objects, it would take several times the memory in every worker.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        added = self.tokenizer.get_added_tokens_decoder()
        self.special = [t.content.encode() for t in added.values()]
        # Stands between fragments that are encoded together; none of them holds it.
        self.separator = next(((i, t.content) for i, t in added.items() if t.special and not (t.single_word or t.lstrip or t.rstrip)), None)
        self.forget()

    def forget(self) -> None:
        """Start with no known fragment: sorted hashes, and where the ids of each begin and end in ``ids``."""
        self.known = np.zeros(0, np.uint64)
        self.begins, self.ends, self.ids = np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(0, np.uint32)

    def learn(self, names: np.ndarray, texts: list[str]) -> None:
        """Encode new fragments, given with their sorted hashes."""
        found = [self.encode_fragments(texts[k:k + ENCODED_AT_ONCE]) for k in range(0, len(texts), ENCODED_AT_ONCE)]
        ends = len(self.ids) + np.cumsum(np.concatenate([lengths for _, lengths in found]))
        begins = np.concatenate([[len(self.ids)], ends[:-1]])
        places = np.searchsorted(self.known, names)
        self.known = np.insert(self.known, places, names)
        self.begins, self.ends = np.insert(self.begins, places, begins), np.insert(self.ends, places, ends)
        self.ids = np.concatenate([self.ids, *(ids for ids, _ in found)])

    def encode_fragments(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all fragments end to end, and how many each has."""
        if self.separator is None:
            each = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            return np.array([i for ids in each for i in ids], np.uint32), np.array([len(ids) for ids in each])
        between, content = self.separator
        ids = np.array(self.tokenizer.encode_batch_fast([content.join(texts)], add_special_tokens=False)[0].ids, np.uint32)
        cuts = np.flatnonzero(ids == between)
        return np.delete(ids, cuts), np.diff(cuts, prepend=-1, append=len(ids)) - 1

    def fragments(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of each fragment, and each document's bounds in them."""
        cut = np.zeros(len(data) + 1, bool)
        space = IS_SPACE[data]
        digit, letter, symbol = ASCII_DIGIT[data], ASCII_LETTER[data], PLAIN_SYMBOL[data]
        other = symbol | digit
        cut[1:-1] = (space[1:] != space[:-1]) | (letter[:-1] & other[1:]) | (other[:-1] & letter[1:]) | (digit[:-1] & digit[1:])
        cut[offsets] = True
        edges = np.flatnonzero(cut)
        words = ~space[edges[:-1]]
        starts = edges[:-1][words]
        return starts, edges[1:][words], np.searchsorted(starts, offsets)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all documents end to end, and each document's bounds in them."""
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        raw = data.tobytes()
        if any(s in raw for s in self.special):
            return self.encode_whole(raw, offsets)
        starts, ends, bounds = self.fragments(data, offsets)
        # A capital before a byte of a longer character stays as it is: the two may combine.
        folded = bytetext.EXACT[data]
        capital = (data >= 65) & (data <= 90)
        capital[:-1] &= data[1:] < 128
        folded[capital] += np.uint64(32)
        keys, first, where = np.unique(self.hashes(folded, starts), return_index=True, return_inverse=True)
        if len(self.known) > CACHE_WORDS:
            self.forget()
        new = np.flatnonzero(np.searchsorted(self.known, keys) == np.searchsorted(self.known, keys, "right"))
        if len(new):
            self.learn(keys[new], [raw[a:b].decode() for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist())])
        at = np.searchsorted(self.known, keys)[where]
        begins, ends = self.begins[at], self.ends[at]
        until = np.concatenate([[0], np.cumsum(ends - begins, dtype=np.int64)])
        return self.ids[bytetext.places_between(begins, ends)], until[bounds]

    @staticmethod
    def hashes(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return bytetext.run_hashes(np.arange(len(values)), starts, values)

    def encode_whole(self, raw: bytes, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """As `encode`, for texts that hold a special token's string."""
        texts = [raw[a:b].decode() for a, b in zip(offsets[:-1], offsets[1:])]
        ids = [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.concatenate(ids), np.concatenate([[0], np.cumsum([len(x) for x in ids])])


def cut_lengths(tokens: int, capacity: int = CAPACITY, short: int = SHORT) -> list[tuple[int, int]]:
    """(length, class) of the pieces of a document."""
    pieces = [(capacity, 1)] * (tokens // capacity)
    rest = tokens % capacity
    while rest:
        k = capacity // rest
        if rest > short and k * rest < capacity - capacity // 64:
            k += 1
            pieces.append((capacity // k, k))
            rest -= capacity // k
        else:
            pieces.append((rest, k))
            rest = 0
    return pieces


class HarmonicBins:
    """Open bins of one worker: class k closes a bin after k pieces."""

    def __init__(self, first_id: int, capacity: int = CAPACITY):
        self.next_id, self.capacity, self.open = first_id, capacity, {}

    def add(self, piece: tuple, length: int, k: int) -> list[tuple[tuple, int, int]]:
        """The pieces of the bin that this one closes, with sequence and offset."""
        bin_ = self.open.setdefault(k, [])
        bin_.append((piece, length))
        return self.close(self.open.pop(k)) if len(bin_) == k else []

    def close(self, bin_: list) -> list[tuple[tuple, int, int]]:
        out, offset = [], 0
        for piece, length in bin_:
            out.append((piece, self.next_id, offset))
            offset += length
        self.next_id += 1
        return out


def pack_batches(batches: Iterator[pa.RecordBatch], definition: str, worker: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Pieces of all documents of one partition. Open bins hold fewer than one piece per class size."""
    tokenizer, bins, rows = WordTokenizer(definition), HarmonicBins(worker << 40), []

    def record(closed):
        rows.extend((*piece[:5], sequence, offset) for piece, sequence, offset in closed)

    def batch():
        out = pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
        rows.clear()
        return out

    for b in batches:
        names = b.column(0).to_pylist()
        for first, _, data, offsets in bytetext.blocks(b.column(1)):
            ids, bounds = tokenizer.encode(data, offsets)
            for d in range(len(offsets) - 1):
                own = ids[bounds[d]:bounds[d + 1]].tobytes() + END_ID.to_bytes(4, "little")
                start, tokens = 0, len(own) // 4
                for length, k in cut_lengths(tokens):
                    content = own[4 * start:4 * (start + length)]
                    record(bins.add((names[first + d], start, length, zlib.crc32(content), tokens, content if k > 1 else b""), length, k))
                    start += length
            if len(rows) > 20_000:
                yield batch()
    # Half-full bins: lay their pieces end to end and cut where a sequence is full.
    full, room = [], CAPACITY
    for (name, start, length, _, tokens, content), _ in (x for k in sorted(bins.open) for x in bins.open[k]):
        while length:
            part = min(length, room)
            full.append(((name, start, part, zlib.crc32(content[:4 * part]), tokens), part))
            start, length, content, room = start + part, length - part, content[4 * part:], room - part
            if not room:
                record(bins.close(full))
                full, room = [], CAPACITY
    if full:
        record(bins.close(full))
    if rows:
        yield batch()


def pack(docs: DataFrame, tokenizer_file: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per piece: ``doc_id``, ``start`` and ``length`` in its document, ``ids_crc32``, ``doc_tokens``,
    and where it lies: ``sequence_id``, ``offset``. The file is read on the driver and sent to the workers."""
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    kind = docs.schema[key].dataType
    from pyspark.sql.pandas.types import to_arrow_type

    schema = pa.schema([("doc_id", to_arrow_type(kind)), *[(c.split()[0], pa.int64()) for c in PIECES.split(", ")]])
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return pack_batches(batches, shared.value, TaskContext.get().partitionId(), schema)

    return docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text")).mapInArrow(work, f"doc_id {kind.simpleString()}, {PIECES}")
