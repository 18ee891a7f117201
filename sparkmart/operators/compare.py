"""Table comparison: multiset differences, keyed diffs and keyless summaries.

All three are aggregations over a tagged union or a full outer join, so a
large or skewed table is compared without collecting it anywhere.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _side_counts(a: DataFrame, b: DataFrame, columns: Sequence[str]) -> DataFrame:
    tagged = a.select(*columns, F.lit(1).alias("_a"), F.lit(0).alias("_b")).unionByName(
        b.select(*columns, F.lit(0).alias("_a"), F.lit(1).alias("_b"))
    )
    return tagged.groupBy(*columns).agg(F.sum("_a").alias("na"), F.sum("_b").alias("nb"))


def check_equality(a: DataFrame, b: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows of A minus B and of B minus A as multisets, with the surplus count ``n``.

    A row twice in A and once in B appears once, with side ``a`` and n = 1.
    NULLs compare equal.
    """
    counts = _side_counts(a, b, columns)
    surplus_a = counts.where("na > nb").select(F.lit("a").alias("side"), *columns, (F.col("na") - F.col("nb")).alias("n"))
    surplus_b = counts.where("nb > na").select(F.lit("b").alias("side"), *columns, (F.col("nb") - F.col("na")).alias("n"))
    return surplus_a.unionByName(surplus_b).withColumn("n", F.col("n").cast("bigint"))


def compare_queries(a: DataFrame, b: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row: rows in both, only in A and only in B, compared as multisets (NULLs equal)."""
    counts = _side_counts(a, b, columns)
    both = F.least("na", "nb")
    return counts.agg(
        F.coalesce(F.sum(both), F.lit(0)).cast("bigint").alias("in_both"),
        F.coalesce(F.sum(F.col("na") - both), F.lit(0)).cast("bigint").alias("only_a"),
        F.coalesce(F.sum(F.col("nb") - both), F.lit(0)).cast("bigint").alias("only_b"),
    )


def compare_relations(a: DataFrame, b: DataFrame, keys: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """Diff two tables by key: ``same``, ``changed``, ``only_a`` or ``only_b`` per key.

    Compared columns default to every non-key column; NULLs are equal.
    """
    columns = list(columns or [c for c in a.columns if c not in keys])
    ta = a.select(*keys, *[F.col(c).alias(f"a_{c}") for c in columns], F.lit(True).alias("in_a"))
    tb = b.select(*[F.col(k).alias(f"_b_{k}") for k in keys], *[F.col(c).alias(f"b_{c}") for c in columns],
                  F.lit(True).alias("in_b"))
    cond = None
    for k in keys:
        c = ta[k].eqNullSafe(tb[f"_b_{k}"])
        cond = c if cond is None else cond & c
    j = ta.join(tb, cond, "full_outer")
    same = F.lit(True)
    for c in columns:
        same = same & F.col(f"a_{c}").eqNullSafe(F.col(f"b_{c}"))
    in_a = F.coalesce(F.col("in_a"), F.lit(False))
    in_b = F.coalesce(F.col("in_b"), F.lit(False))
    outcome = (
        F.when(in_a & ~in_b, "only_a").when(in_b & ~in_a, "only_b").when(same, "same").otherwise("changed")
    )
    return j.select(
        *[F.coalesce(F.col(k), F.col(f"_b_{k}")).alias(k) for k in keys],
        in_a.alias("in_a"),
        in_b.alias("in_b"),
        outcome.alias("outcome"),
    )


def bucket_checksums(df: DataFrame, keys: Sequence[str], buckets: int) -> DataFrame:
    """Rows and checksums of each bucket of keys. Equal rows of a pair do not cancel out."""
    row = F.struct(*[F.col(c) for c in sorted(df.columns)])
    return df.groupBy(F.pmod(F.xxhash64(*keys), F.lit(buckets)).alias("bucket")).agg(
        F.count("*").alias("rows"), F.bit_xor(F.xxhash64(row)).alias("mixed"), F.sum(F.hash(row).cast("long")).alias("total"))


def differing_buckets(a: DataFrame, b: DataFrame, keys: Sequence[str], buckets: int = 4096) -> DataFrame:
    """Numbers of the buckets of keys in which two tables of the same columns differ.

    Each table is read once and reduced to a row per bucket; no row is joined.
    """
    sides = [bucket_checksums(t, keys, buckets).select("bucket", F.struct("rows", "mixed", "total").alias(name)) for t, name in ((a, "a"), (b, "b"))]
    return sides[0].join(sides[1], "bucket", "full_outer").where("not (a <=> b)").select("bucket")


def compare_by_checksum(a: DataFrame, b: DataFrame, keys: Sequence[str], buckets: int = 4096) -> DataFrame:
    """As :func:`compare_relations`, joining only the rows of buckets that differ.

    Worth it where most rows are equal. Both tables are read twice, so they should be stored ones.
    """
    differing = F.broadcast(differing_buckets(a, b, keys, buckets))  # at most one row per bucket
    bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets)) == F.col("bucket")
    same = a.join(differing, bucket, "left_anti").select(*keys, F.lit(True).alias("in_a"), F.lit(True).alias("in_b"), F.lit("same").alias("outcome"))
    return same.unionByName(compare_relations(a.join(differing, bucket, "left_semi"), b.join(differing, bucket, "left_semi"), keys))
