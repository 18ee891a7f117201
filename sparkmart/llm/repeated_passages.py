"""Removal of passages that an earlier document already has, byte by byte.

A byte goes if a 50-byte string that covers it also starts in a document with a
smaller id. Every such string has an *anchor*: the smallest hash among its 16-byte
parts, so equal strings have equal anchors. The work narrows in steps:

1. Anchors that occur in one document only are dropped; most text ends here.
2. The strings around each remaining anchor form a passage, known by its hash. Equal
   passages become one row with their smallest document, so a passage that thousands
   of documents share is sorted once.
3. Where an anchor has several passages, these are cut out of their first documents
   and spread over shards by anchor, so that equal strings meet. Each
   shard is sorted by suffixes (`induced_sorting`); neighbours in this order that
   share 50 bytes are repeats, also where passages differ elsewhere.
4. What was found goes back to the documents, whose bytes are cut.

Texts are UTF-8 bytes; NULL is an empty text. Matches never cross documents.
Documents with a NULL id come last: they neither lose bytes nor cause removals.
Rows that repeat an id with the same text are one document; rows that share an id
but not the text are told apart and do not count as repeats of each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructType

from sparkmart.llm import bytetext, induced_sorting
from sparkmart.llm.tables import stored_lean as stored

LENGTH = 50
PART = 16
SIDE = (LENGTH - PART + 1) // 2
SHARD_BYTES = 2 << 20
# The anchors of all texts take more disk than the texts, so they are shuffled part by part, in this many turns.
TURNS = 2
# No UTF-8 text holds this byte.
BETWEEN = b"\xff"
PASSAGE = ["anchor", "start", "strings", "digest"]
ANCHORS = ArrayType(StructType().add("anchor", LongType()).add("start", IntegerType()).add("strings", IntegerType()).add("digest", LongType()))
SPANS = ArrayType(StructType().add("begin", IntegerType()).add("end", IntegerType()))


def part_hashes(data: np.ndarray) -> np.ndarray:
    words = np.ndarray((len(data) - 7,), "<u8", data.tobytes(), 0, (1,))
    parts = len(data) - PART + 1
    return bytetext.mixed(words[:parts] * np.uint64(bytetext.BASE) + bytetext.mixed(words[PART - 8:PART - 8 + parts]))


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring 50-byte strings with one anchor: document, anchor, first string's start in the document, strings, hash of their bytes."""
    count = len(data) - LENGTH + 1
    if count <= 0:
        return (np.zeros(0, np.int64),) * 5
    least = part_hashes(data)
    width, window = 1, LENGTH - PART + 1
    while 2 * width <= window:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:count], least[window - width:])
    document = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    whole = document[:count] == document[LENGTH - 1:]
    cut = np.concatenate([[True], (least[1:] != least[:-1]) | (document[1:count] != document[:count - 1]) | (whole[1:] != whole[:-1]), [True]])
    edges = np.flatnonzero(cut)
    starts, ends = edges[:-1], edges[1:]
    starts, ends = starts[whole[starts]], ends[whole[starts]]
    digests = bytetext.span_hashes(data, starts, ends + LENGTH - 1).astype(np.int64)
    return document[starts], least[starts].astype(np.int64), starts - offsets[document[starts]], ends - starts, digests


def text_anchors(texts: pa.Array, turn: int | None = None) -> pa.ListArray:
    """Rows of `anchors` for each text; with a ``turn``, only those whose anchor has it."""
    found = []
    for first, end, data, offsets in bytetext.blocks(texts):
        if end - first > 1 or len(data) <= 2 * bytetext.BLOCK_BYTES:
            document, *rest = anchors(data, offsets)
            found.append((document + first, *rest))
            continue
        # A long document in pieces that overlap by all but one byte of a string.
        for at in range(0, len(data) - LENGTH + 1, bytetext.BLOCK_BYTES):
            piece = data[at:at + bytetext.BLOCK_BYTES + LENGTH - 1]
            document, anchor, start, *rest = anchors(piece, np.array([0, len(piece)]))
            found.append((document + first, anchor, start + at, *rest))
    document, anchor, start, strings, digest = (np.concatenate([f[k] for f in found]) if found else np.zeros(0, np.int64) for k in range(5))
    if turn is not None:
        document, anchor, start, strings, digest = (x[anchor % TURNS == turn] for x in (document, anchor, start, strings, digest))
    rows = pa.StructArray.from_arrays([pa.array(anchor), pa.array(start, pa.int32()), pa.array(strings, pa.int32()), pa.array(digest)], PASSAGE)
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(document, np.arange(len(texts) + 1)), pa.int32()), rows)


@arrow_udf(ArrayType(LongType()))
def anchors_alone(texts: pa.Array) -> pa.Array:
    found = text_anchors(texts)
    return pa.ListArray.from_arrays(found.offsets, found.values.field("anchor"))


@arrow_udf(ANCHORS)
def anchors_of_turn(texts: pa.Array, turns: pa.Array) -> pa.Array:
    return text_anchors(texts, turns[0].as_py() if len(turns) else None)


@arrow_udf(ArrayType(BinaryType()))
def cut_out(texts: pa.Array, places: pa.Array) -> pa.Array:
    """The passages of each text at its ``places`` (``start``, ``strings``)."""
    out = []
    for text, own in zip(texts, places):
        data = text.as_py().encode()
        out.append([data[p["start"]:p["start"] + p["strings"] + LENGTH - 1] for p in own.as_py()])
    return pa.array(out, pa.list_(pa.binary()))


def repeated_strings(text: np.ndarray, starts: np.ndarray, lengths: np.ndarray, documents: np.ndarray) -> np.ndarray:
    """Places in ``text`` of the 50-byte strings that a passage of a smaller document has too.

    Passage k lies at ``starts[k]`` and belongs to ``documents[k]``.
    """
    order, common = induced_sorting.suffix_order(text, LENGTH, True)
    edges = np.append(np.flatnonzero(common < LENGTH), len(order))
    shared = np.diff(edges) > 1
    first, end = edges[:-1][shared], edges[1:][shared]
    group = np.repeat(np.arange(len(first)), end - first)
    at = order[bytetext.places_between(first, end)]
    passage = np.searchsorted(starts, at, "right") - 1
    whole = at + LENGTH <= starts[passage] + lengths[passage]
    at, group, document = at[whole], group[whole], documents[passage[whole]]
    least = np.full(len(first), np.iinfo(np.int64).max)
    np.minimum.at(least, group, document)
    return np.sort(at[document > least[group]])


def joined_bytes(passages: pa.Array) -> np.ndarray:
    """Passages end to end, each followed by a byte that no text has."""
    return np.frombuffer(BETWEEN.join([*passages.to_pylist(), b""]), np.uint8)


def passage_sides(passages: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of each passage's anchor with the 17 bytes before and after it (0: fewer), and whether the anchor occurs again."""
    data, lengths = joined_bytes(passages), pc.binary_length(passages).to_numpy().astype(np.int64)
    starts = np.cumsum(lengths + 1) - lengths - 1
    hashes = part_hashes(data)
    owner = np.repeat(np.arange(len(starts)), lengths + 1)[:len(hashes)]
    inside = np.arange(len(hashes)) + PART <= (starts + lengths)[owner]
    anchor = np.minimum.reduceat(np.where(inside, hashes, np.uint64(0xFFFFFFFFFFFFFFFF)), starts)
    at = np.flatnonzero(inside & (hashes == anchor[owner]))
    first = at[np.searchsorted(owner[at], np.arange(len(starts)))]
    out = []
    for begin in (first - SIDE, first + PART):
        fits = (begin >= starts) & (begin + SIDE <= starts + lengths)
        begin = np.where(fits, begin, 0)
        out.append(np.where(fits, bytetext.mixed(hashes[begin] + bytetext.mixed(hashes[begin + SIDE - PART] + anchor)), np.uint64(0)))
    return *out, np.bincount(owner[at], minlength=len(starts)) > 1


def occurs_again(values: np.ndarray) -> np.ndarray:
    _, where, count = np.unique(values, return_inverse=True, return_counts=True)
    return (count[where] > 1) & (values > 0)


def sort_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of the passages of one shard (``anchor``, ``digest``, ``passage``, ``first_doc``), the spans that a smaller document has.

    Of the 34 bytes that a 50-byte string holds beside its anchor, at least 17 lie on one side. So
    only passages that agree with another one in such a side are sorted.
    """
    batches = [b for b in batches if len(b)]
    if not batches:
        return
    before, after, several = (np.concatenate(x) for x in zip(*(passage_sides(b["passage"]) for b in batches)))
    table = pa.Table.from_batches(batches).filter(pa.array(occurs_again(before) | occurs_again(after) | several))
    text, lengths = induced_sorting.Column(np.uint16), pc.binary_length(table["passage"]).to_numpy().astype(np.int64)
    for b in table.to_batches():
        text.add(joined_bytes(b["passage"]).astype(np.uint16) + 1)
    text.add(np.zeros(1))
    names = table.drop_columns("passage").combine_chunks()
    del batches, table
    starts = np.cumsum(lengths + 1) - lengths - 1
    documents = pc.rank(names["first_doc"], tiebreaker="dense").to_numpy().astype(np.int64)
    found = repeated_strings(text.array(), starts, lengths, documents)
    if not len(found):
        return
    passage = np.searchsorted(starts, found, "right") - 1
    new = np.concatenate([[True], (np.diff(found) > 1) | (np.diff(passage) > 0)])
    begin, end = found[new], found[np.append(new[1:], True)] + LENGTH
    passage = passage[new]
    spans = pa.StructArray.from_arrays([pa.array(x - starts[passage], pa.int32()) for x in (begin, end)], ["begin", "end"])
    own, first = np.unique(passage, return_index=True)
    rows = names.take(pa.array(own)).combine_chunks().to_batches()[0]
    yield pa.RecordBatch.from_arrays([rows["anchor"], rows["digest"], pa.ListArray.from_arrays(pa.array(np.append(first, len(passage)), pa.int32()), spans)], ["anchor", "digest", "own"])


@arrow_udf(StructType().add("kept", BinaryType()).add("removed", SPANS))
def without(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """The bytes of each text outside of its spans, and the spans joined where they touch."""
    kept, removed = [], []
    for text, own in zip(texts, spans):
        data, at, out, joined = (text.as_py() or "").encode(), 0, [], []
        for begin, end in sorted((s["begin"], s["end"]) for s in own.as_py() or []):
            if joined and begin <= joined[-1]["end"]:
                joined[-1]["end"] = max(end, joined[-1]["end"])
            else:
                joined.append({"begin": begin, "end": end})
        for span in joined:
            out.append(data[at:span["begin"]])
            at = span["end"]
        kept.append(b"".join([*out, data[at:]]))
        removed.append(joined)
    return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(removed, pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())])))], ["kept", "removed"])


def repeated_spans(texts: DataFrame) -> DataFrame:
    """``doc_id``, ``mark``, ``spans``: for each of ``texts`` (``doc_id``, ``mark``, ``text``) that repeats an earlier document."""
    found = texts.select("doc_id", F.explode(anchors_alone("text")).alias("anchor"))
    shared = stored(found.groupBy("anchor").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").select("anchor"), "shared-anchors")
    turns = [texts.select("doc_id", "mark", F.inline(anchors_of_turn("text", F.lit(turn)))) for turn in range(TURNS)]
    turns = [stored(found.join(shared, "anchor"), "passages") for found in turns]
    passages = reduce(DataFrame.unionByName, turns)

    place = F.struct("doc_id", "mark", "start", "strings")
    firsts = passages.groupBy("anchor", "digest").agg(F.min(place).alias("first"), F.max("doc_id").alias("last_doc"))
    distinct = stored(firsts.select(
        "anchor", "digest", "first.*", (F.col("first.doc_id") < F.col("last_doc")).alias("shared"),
        (F.count("*").over(Window.partitionBy("anchor")) > 1).alias("varies")), "distinct-passages")
    places = distinct.where("varies").groupBy("doc_id", "mark").agg(F.collect_list(F.struct(*PASSAGE)).alias("places"))
    cut = texts.dropDuplicates(["doc_id", "mark"]).join(places, ["doc_id", "mark"]).select(
        F.col("doc_id").alias("first_doc"), F.explode(F.arrays_zip("places", cut_out("text", "places").alias("passage"))).alias("p"))
    cut = stored(cut.select("p.places.anchor", "p.places.digest", "p.passage", "first_doc"), "passages-to-sort")
    shards = cut.agg(F.coalesce(F.sum(F.length("passage")), F.lit(0))).first()[0] // SHARD_BYTES + 1
    own = cut.repartition(shards, "anchor").mapInArrow(sort_shard, f"anchor long, digest long, own {SPANS.simpleString()}")
    firsts = distinct.select("anchor", "digest", F.col("doc_id").alias("first_doc"), "shared")
    repeated = stored(firsts.join(stored(own, "sorted-passages"), ["anchor", "digest"], "left").where("shared or own is not null").drop("shared"), "repeated-passages")

    # A passage as a whole is repeated in all its documents but the first; there, what the shard found.
    whole = F.array(F.struct(F.lit(0).alias("begin"), (F.col("strings") + LENGTH - 1).alias("end")))
    spans = passages.join(repeated, ["anchor", "digest"]).select(
        "doc_id", "mark", "start", F.explode(F.when(F.col("doc_id") > F.col("first_doc"), whole).otherwise(F.col("own"))).alias("s"))
    place = F.struct((F.col("start") + F.col("s.begin")).alias("begin"), (F.col("start") + F.col("s.end")).alias("end"))
    return stored(spans.groupBy("doc_id", "mark").agg(F.collect_list(place).alias("spans")), "repeated-spans")


def remove_repeats(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes``, ``kept`` (its remaining bytes), ``removed`` (spans of bytes, ends excluded)."""
    texts = docs.select(F.col(key).alias("doc_id"), F.hash(F.col(text)).alias("mark"), F.col(text).alias("text"))
    spans = repeated_spans(texts.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull()))
    return texts.join(spans, ["doc_id", "mark"], "left").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), without("text", "spans").alias("cut")).select("doc_id", "n_bytes", "cut.*")
