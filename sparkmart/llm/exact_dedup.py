"""Exact de-duplication of texts with a two-pass Bloom filter.

The first pass sets two bits per text in a Bloom filter and notes the bits
that a second text sets again. A text whose two bits were both set again may
have a copy; any other text is certainly unique. In the second pass only the
possible copies are shuffled and grouped by their SHA-256; unique texts pass
straight through. False alarms of the filter cost a shuffle, never a result.

Texts are equal when they are identical after every run of white space
(``[\\x20\\x09-\\x0D]+``) is replaced by one space; NULL counts as empty. Of equal
texts the row with the smallest ``doc_id`` stays. NULL ids come last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmart.llm.key_filter import MOST_WORDS, KeyFilter, packed, place, words_for
from sparkmart.llm.tables import stored

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def normalised(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def text_sha256(text: Column) -> Column:
    return F.sha2(normalised(text), 256)


def repeat_filter(fingerprints: DataFrame, most_words: int = MOST_WORDS) -> KeyFilter:
    """Filter of the stored ``fingerprints`` that keeps the bits which more than one text has set."""
    words = words_for(fingerprints.count(), most_words)
    word, mask = place(F.col("text_sha256"), words)
    masks = fingerprints.groupBy(word.alias("word"), mask.alias("mask")).agg(F.count("*").alias("texts"))
    # At most 64 x 63 / 2 different masks exist per word, so the list is short whatever the input.
    once_and_again = F.aggregate(
        F.collect_list(F.struct("mask", "texts")),
        F.struct(F.lit(0).cast("long").alias("seen"), F.lit(0).cast("long").alias("again")),
        lambda acc, x: F.struct(
            acc["seen"].bitwiseOR(x["mask"]).alias("seen"),
            acc["again"].bitwiseOR(acc["seen"].bitwiseAND(x["mask"])).bitwiseOR(F.when(x["texts"] > 1, x["mask"]).otherwise(F.lit(0).cast("long"))).alias("again"),
        ),
        lambda acc: acc["again"],
    )
    return packed(fingerprints.sparkSession, masks.groupBy("word").agg(once_and_again.alias("bits")), words)


def duplicate_report(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id`` (the document of equal text that stays),
    ``group_size``, ``kept``, ``text_sha256``. Rows that repeat an id are one document."""
    fingerprints = stored(docs.select(F.col(key).alias("doc_id"), text_sha256(F.col(text)).alias("text_sha256")), "fingerprints")
    flagged = repeat_filter(fingerprints).flag(fingerprints, F.col("text_sha256"), "may_repeat")
    unique = flagged.where(~F.col("may_repeat")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_sha256")
    candidates = flagged.where("may_repeat").drop("may_repeat")
    # Stored, so that the join below reads both sides plainly and a hot group of copies can be split.
    groups = stored(candidates.groupBy("text_sha256").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")), "copy-groups")
    checked = candidates.join(groups, "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
    return unique.unionByName(checked)


def drop_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` with one row of each group of equal texts, columns unchanged.

    The row with the smallest id stays; of rows that share it, one fixed by the hash of the row.
    """
    fingerprints = stored(docs.select(text_sha256(F.col(text)).alias("text_sha256")), "fingerprints")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), text_sha256(F.col(text)).alias("text_sha256"))
    flagged = repeat_filter(fingerprints).flag(rows, F.col("text_sha256"), "may_repeat")
    first = F.struct(F.col("row")[key].isNull(), F.col("row")[key], F.xxhash64("row"))
    kept = flagged.where("may_repeat").groupBy("text_sha256").agg(F.min_by("row", first).alias("row"))
    return flagged.where(~F.col("may_repeat")).select("row.*").unionByName(kept.select("row.*"))
