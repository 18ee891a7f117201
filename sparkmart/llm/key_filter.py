"""Bloom filters that Spark broadcasts: which rows may hold one of many keys.

A filter is a table of pages, each an array of 64-bit words. A key falls into one word and
sets two bits there. Its size follows the number of keys up to a fixed bound (``most_words``),
so it can be broadcast at any size of the input. Beyond the bound it fills up: more rows pass
that hold none of the keys, and none that does is missed. Rows that pass still need an exact check.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.llm.tables import stored

PAGE = 512
KEYS_PER_WORD = 8
# 64 MB.
MOST_WORDS = 1 << 23


@dataclass
class KeyFilter:
    pages: DataFrame  # page, bits
    words: int

    def flag(self, rows: DataFrame, key: Column, name: str) -> DataFrame:
        """``rows`` with a boolean column ``name``: whether the filter holds ``key``. No row is shuffled."""
        word, mask = place(key, self.words)
        pages = self.pages.select(F.col("page").alias(f"{name}_page"), F.col("bits").alias(f"{name}_bits"))
        bits = F.get(F.col(f"{name}_bits"), (word % PAGE).cast("int"))
        joined = rows.join(F.broadcast(pages), F.floor(word / PAGE) == F.col(f"{name}_page"), "left")
        return joined.select(*[F.col(f"`{c}`") for c in rows.columns], F.coalesce(bits.bitwiseAND(mask) == mask, F.lit(False)).alias(name))


def words_for(keys: int, most_words: int = MOST_WORDS) -> int:
    """Words of a filter for ``keys`` keys, in whole pages."""
    return (min(keys // KEYS_PER_WORD, most_words - 1) // PAGE + 1) * PAGE


def place(key: Column, words: int) -> tuple[Column, Column]:
    """The word that a key falls into, and the two bits it sets there."""
    h = F.xxhash64(key)
    one, first, step = F.lit(1).cast("long"), F.pmod(F.shiftright(h, 40), F.lit(64)).cast("int"), F.pmod(F.shiftright(h, 48), F.lit(63)).cast("int")
    bits = F.call_function("shiftleft", one, first).bitwiseOR(F.call_function("shiftleft", one, F.pmod(first + 1 + step, F.lit(64)).cast("int")))
    return F.pmod(F.xxhash64(key, F.lit(1)), F.lit(words)), bits


def packed(spark: SparkSession, bits: DataFrame, words: int) -> KeyFilter:
    """The filter whose word ``word`` has the set ``bits`` (one row a word at most; none: no bits)."""
    every = spark.range(words).select(F.col("id").alias("word"), F.lit(0).cast("long").alias("bits")).unionByName(bits)
    whole = every.groupBy("word").agg(F.bit_or("bits").alias("bits"))
    in_order = F.transform(F.array_sort(F.collect_list(F.struct("word", "bits"))), lambda w: w["bits"])
    return KeyFilter(stored(whole.groupBy(F.floor(F.col("word") / PAGE).alias("page")).agg(in_order.alias("bits")), "key-filter"), words)


def key_filter(keys: DataFrame, key: str, most_words: int = MOST_WORDS) -> KeyFilter:
    """Filter of all values of the column ``key`` of a stored table."""
    words = words_for(keys.count(), most_words)
    word, mask = place(F.col(key), words)
    return packed(keys.sparkSession, keys.select(word.alias("word"), mask.alias("mask")).groupBy("word").agg(F.bit_or("mask").alias("bits")), words)
