"""Near-duplicate detection with order MinHash and banded alignment.

Every text is sketched by its word 3-grams, each labelled with how often it
occurred before, so that repeats count. A sketch hashes all labelled 3-grams
with its own seed, picks the smallest few and keeps them in text order; two
texts agree on a sketch with a probability that follows their edit similarity.

Texts that agree on a sketch form a bucket. Within it, each text is compared
with a leader, the most central one (the one that shares buckets with most others),
so the comparisons grow with the texts, not with the square of a group. Texts that
their leader does not link are compared with a second leader, chosen among them, and
a third. Two depths per sketch keep passages that many texts share from hiding a
closer relative. An alignment of the word sequences within a band decides: texts are
linked when the 5-word shingles aligned in both are at least 0.8 of all. Linked
texts form a class.

Where a bucket still holds several classes, leaders alone may have missed a link between
them. Two linked texts share most of their shingles, so they also share one of their
rarest: all texts of different classes that do are compared as well. No two texts of a
bucket are linked and end in different classes.

Texts with the same words are one text from the start. Texts without a word
form no class with others. Rows that repeat an id are one document; rows without
an id are not compared and are classes of their own. Ids may be of any type that
can be ordered.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, DoubleType, LongType

from sparkmart.llm import bytetext
from sparkmart.llm.components import connected_components
from sparkmart.llm.key_filter import key_filter
from sparkmart.llm.tables import stored

SKETCHES = 14
DEPTHS = (4, 8)
GRAM = 3
SHINGLE = 5
SIMILARITY = 0.8
# Leaders that a text of a bucket is compared with, one after the other, until one is linked to it.
# They settle large classes in few comparisons; what they leave is compared by shared shingles.
LEADERS = 3
_seeds = np.random.default_rng(5).integers(1, 1 << 63, SKETCHES, dtype=np.uint64) | np.uint64(1)


def labelled_grams(words: np.ndarray, size: int = GRAM) -> np.ndarray:
    """Hash of each run of ``size`` words with the number of equal ones before it."""
    n = max(1, len(words) - size + 1)
    grams = words[:n].copy()
    for k in range(1, min(size, len(words))):
        grams = bytetext.mixed(grams * np.uint64(31) + words[k:k + n])
    order = np.argsort(grams, kind="stable")
    ordered = grams[order]
    first = np.concatenate([[True], ordered[1:] != ordered[:-1]])
    place = np.arange(n)
    earlier = np.empty(n, np.uint64)
    earlier[order] = place - np.maximum.accumulate(np.where(first, place, 0))
    return bytetext.mixed(grams + earlier * np.uint64(0x9E3779B97F4A7C15))


def order_sketches(words: np.ndarray) -> np.ndarray:
    """Bucket ids of a text: one for each sketch and depth."""
    grams = labelled_grams(words)
    ranks = bytetext.mixed(grams[None, :] * _seeds[:, None])
    deepest = min(DEPTHS[-1], len(grams))
    smallest = np.argpartition(ranks, deepest - 1, axis=1)[:, :deepest] if deepest < len(grams) else np.tile(np.arange(len(grams)), (SKETCHES, 1))
    rows = np.arange(SKETCHES)[:, None]
    smallest = smallest[rows, np.argsort(ranks[rows, smallest], axis=1)]
    out = []
    for depth in DEPTHS:
        in_text_order = grams[np.sort(smallest[:, :depth], axis=1)]
        bucket = _seeds * np.uint64(depth)
        for k in range(in_text_order.shape[1]):
            bucket = bytetext.mixed(bucket * np.uint64(31) + in_text_order[:, k])
        out.append(bucket)
    return np.concatenate(out)


@arrow_udf(ArrayType(LongType()))
def text_sketches(texts: pa.Array) -> pa.Array:
    """Bucket ids of each text; NULL without a word."""
    out = []
    for _, _, data, offsets in bytetext.blocks(texts):
        starts, bounds = bytetext.runs(data, offsets, bytetext.WORD_CLASSES)
        words = bytetext.run_hashes(data, starts, bytetext.EXACT)
        for a, b in zip(bounds[:-1], bounds[1:]):
            out.append(order_sketches(words[a:b]).astype(np.int64) if b > a else None)
    return pa.array(out, pa.list_(pa.int64()))


@arrow_udf(ArrayType(LongType()))
def text_shingles(texts: pa.Array) -> pa.Array:
    """The shingles of each text, repeats told apart."""
    out = []
    for _, _, data, offsets in bytetext.blocks(texts):
        starts, bounds = bytetext.runs(data, offsets, bytetext.WORD_CLASSES)
        words = bytetext.run_hashes(data, starts, bytetext.EXACT)
        out.extend(labelled_grams(words[a:b], SHINGLE).astype(np.int64) if b > a else [] for a, b in zip(bounds[:-1], bounds[1:]))
    return pa.array(out, pa.list_(pa.int64()))


def aligned(a: list, b: list, band: int) -> int:
    """Length of the longest common subsequence of two sequences whose matches lie at most ``band`` apart.

    Bit-parallel: each item of ``b`` updates a row of the alignment as one integer.
    """
    places: dict = {}
    for i, x in enumerate(a):
        places[x] = places.get(x, 0) | 1 << i
    full = (1 << len(a)) - 1
    window = (1 << (2 * band + 1)) - 1
    row = full
    for j, x in enumerate(b):
        match = places.get(x, 0)
        if match:
            match &= window << (j - band) if j >= band else window >> (band - j)
            both = row & match
            row = ((row + both) | (row - both)) & full
    return len(a) - row.bit_count()


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Share of all shingles that align in both texts, given their word hashes; 0 where the lengths forbid ``least``."""
    def shingles(words: np.ndarray) -> np.ndarray:
        n = max(1, len(words) - SHINGLE + 1)
        out = words[:n].copy()
        for k in range(1, min(SHINGLE, len(words))):
            out = bytetext.mixed(out * np.uint64(31) + words[k:k + n])
        return out

    a, b = shingles(a), shingles(b)
    if min(len(a), len(b)) < least * max(len(a), len(b)):
        return 0.0
    shorter = min(len(a), len(b))
    differ = np.flatnonzero(a[:shorter] != b[:shorter])
    head = int(differ[0]) if len(differ) else shorter
    differ = np.flatnonzero(a[::-1][:shorter - head] != b[::-1][:shorter - head])
    tail = int(differ[0]) if len(differ) else shorter - head
    # At this similarity, insertions shift a match by no more than the shingles that may be missing.
    band = int((1 - least) * (len(a) + len(b))) + 1
    common = head + tail
    if common < shorter:
        common += aligned(a[head:len(a) - tail].tolist(), b[head:len(b) - tail].tolist(), band)
    return common / (len(a) + len(b) - common)


@arrow_udf(DoubleType())
def text_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
    out = []
    for a, b in zip(left, right):
        pair = pa.array([a.as_py(), b.as_py()], pa.large_string())
        data, offsets = bytetext.utf8(pair)
        starts, bounds = bytetext.runs(data[:offsets[-1]], offsets, bytetext.WORD_CLASSES)
        words = bytetext.run_hashes(data[:offsets[-1]], starts, bytetext.EXACT)
        out.append(aligned_similarity(words[:bounds[1]], words[bounds[1]:]) if 0 < bounds[1] < len(words) else 0.0)
    return pa.array(out, pa.float64())


# Spark would run deterministic functions twice, for the filter on their result and for the result itself.
text_similarity = text_similarity.asNondeterministic()
text_shingles = text_shingles.asNondeterministic()


def bucket_entries(sketched: DataFrame) -> DataFrame:
    """``bucket``, ``id`` and ``centrality`` of the texts (``id``, ``sketches``) that share a bucket with another."""
    entries = sketched.select("id", F.explode("sketches").alias("bucket"))
    shared = stored(entries.groupBy("bucket").agg(F.count("*").alias("texts")).where("texts > 1"), "buckets")
    crowded = stored(entries.join(shared, "bucket"), "shared-buckets")
    return stored(crowded.join(crowded.groupBy("id").agg(F.sum("texts").alias("centrality")), "id").select("bucket", "id", "centrality"), "bucket-entries")


def with_leaders(entries: DataFrame) -> DataFrame:
    """Every other entry of a bucket with its ``leader``, the most central text."""
    leaders = stored(entries.groupBy("bucket").agg(F.min_by("id", F.struct((-F.col("centrality")).alias("last"), "id")).alias("leader")), "bucket-leaders")
    return stored(entries.join(leaders, "bucket").where("id <> leader"), "led-entries")


def similar_pairs(pairs: DataFrame, texts_of: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Those of the stored ``pairs`` (``a``, ``b``) whose texts are similar enough to be linked."""
    texts = texts_of(stored(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "candidates"))
    left, right = (texts.select(F.col("id").alias(x), F.col("text").alias(f"text_{x}")) for x in "ab")
    similar = pairs.join(left, "a").join(right, "b").select("a", "b", text_similarity("text_a", "text_b").alias("similarity"))
    return stored(similar.where(F.col("similarity") >= SIMILARITY), "near-links")


def unsettled_texts(entries: DataFrame, links: DataFrame) -> DataFrame:
    """``id`` and ``component`` of the texts in buckets that hold several classes. A bucket of two is settled by its leader."""
    placed = stored(entries.join(connected_components(links), "id", "left").select("bucket", "id", F.coalesce("component", "id").alias("component")), "placed-entries")
    several = placed.groupBy("bucket").agg(F.count("*").alias("texts"), F.min("component").alias("first"), F.max("component").alias("last"))
    return stored(placed.join(several.where("texts > 2 and first < last").select("bucket"), "bucket").select("id", "component").distinct(), "unsettled-texts")


def pairs_across_classes(texts: DataFrame) -> DataFrame:
    """All pairs ``a``, ``b`` of ``texts`` (``id``, ``component``, ``text``) that may be linked and differ in ``component``.

    Linked texts of x and y shingles share at least SIMILARITY / (1 + SIMILARITY) * (x + y). With
    all shingles in one order, the rarest first, the first shared one has as many after it in both texts.
    Shingles of one class only are in no such pair.
    """
    shingles = texts.select("id", "component", text_shingles("text").alias("all")).select("id", "component", F.size("all").alias("n"), F.explode("all").alias("shingle"))
    shingles = stored(shingles, "shingles")
    across = shingles.groupBy("shingle").agg(F.count("*").alias("texts"), F.min("component").alias("first"), F.max("component").alias("last")).where("first < last")
    commonest_first = Window.partitionBy("id").orderBy(F.desc("texts"), "shingle")
    ranked = shingles.join(across.select("shingle", "texts"), "shingle").withColumn("from_end", F.row_number().over(commonest_first))
    # Less than any difference between two whole numbers of shingles at this similarity.
    slack = 1e-6
    rare = stored(ranked.where(F.col("from_end") >= SIMILARITY * F.col("n") - slack).select("shingle", "id", "component", "n", "from_end"), "rare-shingles")
    # Texts of a shingle's largest class are only paired with others, so that a large class is not paired with itself.
    largest = rare.groupBy("shingle").agg(F.mode("component", True).alias("largest"), F.min("component").alias("first"), F.max("component").alias("last"))
    rare = stored(rare.join(largest.where("first < last"), "shingle").withColumn("in_largest", F.col("component") == F.col("largest")).drop("largest", "first", "last"), "rare-shingles")
    shorter = rare.where(F.col("from_end") >= 2 * SIMILARITY / (1 + SIMILARITY) * F.col("n") - slack)

    def paired(shorter: DataFrame, longer: DataFrame) -> DataFrame:
        enough = (1 + SIMILARITY) * F.least("s.from_end", "l.from_end") >= SIMILARITY * (F.col("s.n") + F.col("l.n")) - slack
        both = shorter.alias("s").join(longer.alias("l"), (F.col("s.shingle") == F.col("l.shingle")) & (F.col("s.component") != F.col("l.component")) & (F.col("s.n") <= F.col("l.n")) & enough)
        return both.select(F.least("s.id", "l.id").alias("a"), F.greatest("s.id", "l.id").alias("b"))

    return paired(shorter.where("not in_largest"), rare).unionByName(paired(shorter.where("in_largest"), rare.where("not in_largest"))).distinct()


def linked_texts(distinct: DataFrame, texts_of: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Verified links ``a``, ``b`` between the texts ``distinct`` (``id``, ``sketches``)."""
    pair = F.least("id", "leader").alias("a"), F.greatest("id", "leader").alias("b")
    shared = bucket_entries(distinct)
    entries, compared, links = shared, None, None
    for _ in range(LEADERS):
        led = with_leaders(entries)
        pairs = led.select(*pair).distinct()
        pairs = stored(pairs if compared is None else pairs.join(compared, ["a", "b"], "left_anti"), "candidate-pairs")
        found = similar_pairs(pairs, texts_of)
        links = found if links is None else links.unionByName(found)
        compared = pairs if compared is None else compared.unionByName(pairs)
        # Texts that are linked to their leader have their class; the others look for another one.
        entries = led.select("*", *pair).join(links.select("a", "b"), ["a", "b"], "left_anti").select("bucket", "id", "centrality")
    unsettled = unsettled_texts(shared, links)
    across = pairs_across_classes(texts_of(unsettled.select("id")).join(unsettled, "id"))
    return links.unionByName(similar_pairs(stored(across.join(compared, ["a", "b"], "left_anti"), "candidate-pairs"), texts_of))


def word_key(text: Column) -> Column:
    """Equal for texts of the same words."""
    return F.md5(F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")))


def near_duplicate_classes(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document: ``doc_id``, ``class_id`` (the smallest id of its class), ``class_size``,
    ``links`` (links of its text to other texts that were verified to find the class) and ``kept`` (whether it stands for its class)."""
    sketched = stored(docs.where(F.col(key).isNotNull()).select(F.col(key).alias("doc_id"), word_key(F.col(text)).alias("words"), text_sketches(text).alias("sketches")), "sketches")
    with_words = sketched.where(F.col("sketches").isNotNull())
    distinct = stored(with_words.groupBy("words").agg(F.min_by("sketches", "doc_id").alias("sketches"), F.min("doc_id").alias("id")), "distinct-texts")
    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))

    def texts_of(ids: DataFrame) -> DataFrame:
        # Only texts that the filter lets through are shuffled.
        possible = key_filter(ids, "id").flag(texts, F.col("id"), "wanted").where("wanted").drop("wanted")
        return stored(possible.join(ids, "id").dropDuplicates(["id"]), "candidate-texts")

    links = linked_texts(distinct, texts_of)
    degree = links.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count("*").alias("links"))
    classes = connected_components(links).join(degree, "id")
    labelled = stored(distinct.select("words", "id").join(classes, "id", "left").select(
        "words", F.coalesce("component", "id").alias("class_id"), F.coalesce("links", F.lit(0)).alias("links")), "text-classes")
    members = stored(with_words.select("doc_id", "words").join(labelled, "words").drop("words"), "class-members")
    sizes = stored(members.groupBy("class_id").agg(F.count("*").alias("class_size")), "class-sizes")
    alone = sketched.where(F.col("sketches").isNull()).select("doc_id").unionByName(docs.where(F.col(key).isNull()).select(F.col(key).alias("doc_id")))
    alone = alone.select(
        "doc_id", F.col("doc_id").alias("class_id"), F.lit(1).cast("long").alias("class_size"), F.lit(0).cast("long").alias("links"))
    return members.join(sizes, "class_id").select("doc_id", "class_id", "class_size", "links").unionByName(alone).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("class_id")))


def drop_near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` with one document of each class, columns unchanged. NULL ids stay."""
    dropped = stored(near_duplicate_classes(docs, text, key).where("not kept").select(F.col("doc_id").alias("dropped_id")), "near-duplicates")
    names = [F.col(f"`{c}`") for c in docs.columns]
    flagged = key_filter(dropped, "dropped_id").flag(docs.select(F.struct(*names).alias("row"), F.col(key).alias("id")), F.col("id"), "may_go")
    checked = flagged.where("may_go").join(dropped, F.col("id") == F.col("dropped_id"), "left_anti")
    return flagged.where("not may_go").select("row.*").unionByName(checked.select("row.*"))
