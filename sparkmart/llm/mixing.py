"""Mix sources to target weights with hash-threshold histograms.

Each source has a word budget. A document's hash decides whether the mix
takes it: all hashes below the source's threshold are in. The threshold comes
from nested histograms: words are summed by source and hash bucket, the bucket
in which the budget runs out is split again by the next bits of the hash, and
so on until it holds one document. No row is sorted, and a rerun takes the
same documents. A budget above the source's size takes every document once and
the rest by threshold, so none is taken more than twice.

Sources in order of code point, NULL last, weigh 5, 2, 1, repeating. NULL and
empty texts have size 0 and cost nothing. Rows that repeat an id and text share
a hash and are taken together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkmart.llm.tables import stored

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
LEVEL_BITS = 12
LEVELS = 4


def source_targets(sizes: DataFrame, share: float, most: float, weights: tuple[int, ...]) -> DataFrame:
    """Add ``target`` to one row per source with ``source``, ``source_size``.

    ``share`` of all words is dealt out by weight; what exceeds ``most`` times a source's
    size is dealt to the others, until no target is above.
    """
    # One row per source, so this window orders names, not documents.
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sizes = stored(sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))), "source-sizes")
    budget = share * (sizes.agg(F.sum("source_size")).first()[0] or 0)
    rate = 0.0
    while True:
        full = F.lit(rate) * F.col("weight") >= most * F.col("source_size")
        capped, open_weight = sizes.agg(
            F.sum(F.when(full, most * F.col("source_size")).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight")))).first()
        if not open_weight:
            break
        new_rate = (budget - capped) / open_weight
        if new_rate <= rate * (1 + 1e-12):
            break
        rate = new_rate
    return sizes.select("source", "source_size", F.least(F.lit(rate) * F.col("weight"), most * F.col("source_size")).alias("target"))


def thresholds(docs: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: ``copies`` that every document gets, and the hash ``below`` which one more is taken."""
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-12)).otherwise(0).cast("long")
    state = targets.select("source", "source_size", "target", whole.alias("copies"), F.lit(0).cast("long").alias("below"),
                           (F.col("target") - whole * F.col("source_size")).alias("budget"), (F.col("target") - whole * F.col("source_size") >= 0.5).alias("open"))
    for level in range(1, LEVELS + 1):
        state = stored(state, "mix-thresholds")
        if not state.where("open").take(1):
            break
        shift = LEVEL_BITS * (LEVELS - level)
        edge = state.where("open").select(F.col("source").alias("edge_source"), "below")
        bucket = F.shiftright("hash", shift)
        inside = docs.join(edge, F.col("source").eqNullSafe(F.col("edge_source")) & (F.shiftright("hash", shift + LEVEL_BITS) == F.shiftright("below", shift + LEVEL_BITS)))
        histogram = inside.groupBy("source", bucket.alias("bucket")).agg(F.sum("size").alias("words"), F.count("*").alias("docs"))
        # At most 4096 buckets per source.
        order = Window.partitionBy("source").orderBy("bucket")
        running = histogram.withColumn("until", F.sum("words").over(order))
        found = running.join(state.select(F.col("source").alias("s"), "budget"), F.col("source").eqNullSafe(F.col("s")))
        crossing = found.where(F.col("until") > F.col("budget")).groupBy(F.col("source").alias("cross_source")).agg(
            F.min_by(F.struct("bucket", (F.col("until") - F.col("words")).alias("before"), "words", "docs"), "bucket").alias("cross"))
        joined = state.join(crossing, F.col("source").eqNullSafe(F.col("cross_source")), "left")
        cross, left = F.col("cross"), F.col("budget") - F.col("cross.before")
        last = (cross["docs"] <= 1) | F.lit(level == LEVELS)
        # The last bucket is taken whole if that ends nearer to the budget.
        taken = last & (left * 2 >= cross["words"])
        start = F.call_function("shiftleft", cross["bucket"] + taken.cast("long"), F.lit(shift))
        hit = F.col("open") & cross.isNotNull()
        state = joined.select(
            "source", "source_size", "target", "copies",
            # Without a crossing bucket the budget outlasts every document.
            F.when(hit, start).when(F.col("open") & (F.col("budget") > 0), F.lit(1 << (LEVEL_BITS * LEVELS)).cast("long")).otherwise(F.col("below")).alias("below"),
            F.when(hit, left).otherwise(F.col("budget")).alias("budget"), (hit & ~last).alias("open"))
    return stored(state, "mix-thresholds")


def mixture(docs: DataFrame, share: float = 1.5, most: float = 2.0, weights: tuple[int, ...] = WEIGHTS,
            text: str = "text", source: str = "source", key: str = "doc_id") -> DataFrame:
    """One row per document: ``doc_id``, ``size`` (words), ``source_size``, ``target``, ``taken`` (words, repeats counted)."""
    hashed = F.pmod(F.xxhash64(F.col(key), F.crc32(F.coalesce(F.col(text), F.lit("")).cast("binary"))), F.lit(1 << (LEVEL_BITS * LEVELS)))
    narrow = stored(docs.select(F.col(key).alias("doc_id"), F.col(source).alias("source"), words_in(text).alias("size"), hashed.alias("hash")), "mix-sizes")
    targets = source_targets(narrow.groupBy("source").agg(F.sum("size").alias("source_size")), share, most, weights)
    limits = thresholds(narrow, targets).withColumnRenamed("source", "limit_source")
    return narrow.join(limits, F.col("source").eqNullSafe(F.col("limit_source"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * (F.col("copies") + (F.col("hash") < F.col("below")).cast("long"))).alias("taken"))


def words_in(text: str):
    """Number of words of a text column; NULL has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def mix(docs: DataFrame, share: float = 1.5, most: float = 2.0, weights: tuple[int, ...] = WEIGHTS,
        text: str = "text", source: str = "source", key: str = "doc_id") -> DataFrame:
    """``docs`` as the mix takes them, columns unchanged: a document taken twice is two rows.

    Texts without a word cost nothing and stay once.
    """
    hashed = F.pmod(F.xxhash64(F.col(key), F.crc32(F.coalesce(F.col(text), F.lit("")).cast("binary"))), F.lit(1 << (LEVEL_BITS * LEVELS)))
    narrow = stored(docs.select(F.col(source).alias("source"), words_in(text).alias("size"), hashed.alias("hash")), "mix-sizes")
    targets = source_targets(narrow.groupBy("source").agg(F.sum("size").alias("source_size")), share, most, weights)
    limits = thresholds(narrow, targets).select(F.col("source").alias("limit_source"), "copies", "below")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), hashed.alias("hash"), F.col(source).alias("mixed_source"))
    joined = rows.join(limits, F.col("mixed_source").eqNullSafe(F.col("limit_source")))
    empty = ~F.coalesce(F.col("row")[text], F.lit("")).rlike(WORD)
    copies = F.when(empty, 1).otherwise(F.col("copies") + (F.col("hash") < F.col("below")).cast("long")).cast("int")
    return joined.select("row", F.explode(F.array_repeat(F.lit(0), copies))).select("row.*")
