"""Relational building blocks: deduplication, numbering, lookups, pivots, top-k.

All operators are DataFrame compositions. Where a group may be hot (one key
holding a large share of the rows) they use aggregates, which combine on the
map side, instead of windows that would pull the whole group into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Lookup tables up to this many rows are broadcast to every task.
BROADCAST_MAX_ROWS = 100_000


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def _one_row_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str], pick) -> DataFrame:
    # Each row crosses the shuffle once: the columns that decide come first, the others settle ties.
    fields = list(dict.fromkeys([*order_by, *[c for c in df.columns if c not in keys]]))
    picked = df.groupBy(*keys).agg(pick(F.struct(*fields)).alias("_row"))
    return picked.select(*[F.col(c) if c in keys else F.col("_row")[c].alias(c) for c in df.columns])


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order_by`` values.

    Ties on ``order_by`` are broken by the row's own values, so the choice is
    deterministic. Runs as an aggregate, combined map-side, so a key with
    millions of versions never lands whole in one task. Select the columns you
    need first: all columns of ``df`` are read and shuffled.
    """
    return _one_row_per_key(df, keys, order_by, F.max)


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per key: the row with the smallest ``order_by`` values."""
    return _one_row_per_key(df, keys, order_by, F.min)


def drop_copies(df: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Collapse repeated deliveries. Rows equal on ``keys`` are copies."""
    return df.dropDuplicates(list(keys)) if keys else df.dropDuplicates()


def row_number_within(
    df: DataFrame,
    by: Sequence[str],
    time_col: str,
    tiebreak: Sequence[str],
    name: str,
    bucket: str = "hour",
) -> DataFrame:
    """Number rows 1.. within each ``by`` group in ``(time_col, *tiebreak)`` order.

    Equal to ``row_number()`` over ``partitionBy(by)``, but a hot group is split
    into time buckets: rows are numbered inside ``(by, bucket)`` and shifted by
    the row count of the group's earlier buckets, taken from a small
    aggregate. No task ever holds more than one bucket of one group. Groups
    match null-safely (NULL keys form one group); NULL times sort first.
    """
    t = F.col(time_col)
    bucket_col = "_bucket"
    # Bucket number from the date and clock fields, free of any time zone.
    # NULL times form one bucket, which sorts first like the times themselves.
    day = F.unix_date(F.to_date(t)).cast("bigint")
    if bucket == "hour":
        key = day * 24 + F.hour(t)
    elif bucket == "day":
        key = day
    else:
        raise ValueError(f"unsupported bucket {bucket!r}")
    keyed = df.withColumn(bucket_col, key)
    w = Window.partitionBy(*by, bucket_col).orderBy(t.asc_nulls_first(), *_cols(tiebreak))
    local = keyed.withColumn("_local", F.row_number().over(w))

    counts = keyed.groupBy(*by, bucket_col).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*by).orderBy(F.col(bucket_col).asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.select(
        *[F.col(c).alias(f"_o_{c}") for c in by],
        F.col(bucket_col).alias("_o_bucket"),
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"),
    )
    cond = [local[c].eqNullSafe(offsets[f"_o_{c}"]) for c in by]
    cond.append(local[bucket_col].eqNullSafe(offsets["_o_bucket"]))
    joined = local.join(offsets, cond, "inner")
    return joined.select(
        *[local[c] for c in df.columns],
        (F.col("_offset") + F.col("_local")).cast("int").alias(name),
    )


def checked_lookup(lookup: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast a lookup table only if it is proven small.

    Counts at most ``max_rows + 1`` rows; above the bound the table is left to
    the planner, which shuffles both sides instead.
    """
    n = lookup.limit(max_rows + 1).count()
    return F.broadcast(lookup) if n <= max_rows else lookup


def enrich(df: DataFrame, lookup: DataFrame, left_key: str, right_key: str | None = None) -> DataFrame:
    """Left equi-join of a lookup; unmatched rows keep NULL attributes.

    The lookup's key column is dropped from the result.
    """
    right_key = right_key or left_key
    renamed = lookup.withColumnRenamed(right_key, "_lk")
    return df.join(renamed, df[left_key] == renamed["_lk"], "left").drop("_lk")


def anti_join(df: DataFrame, parents: DataFrame, key: str, parent_key: str | None = None,
              keep_null_keys: bool = True) -> DataFrame:
    """Rows of ``df`` without a parent.

    A NULL key has no parent, so it is reported unless ``keep_null_keys`` is
    False. Unlike ``NOT IN``, a NULL among the parents does not hide orphans.
    """
    parent_key = parent_key or key
    p = parents.select(F.col(parent_key).alias("_pk")).where(F.col("_pk").isNotNull())
    orphans = df.join(p, df[key] == p["_pk"], "left_anti")
    if not keep_null_keys:
        orphans = orphans.where(F.col(key).isNotNull())
    return orphans


def point_in_time_join(
    facts: DataFrame,
    versions: DataFrame,
    key: str,
    at: str,
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
) -> DataFrame:
    """Give each fact the version valid at its time: ``from <= at < to``.

    A NULL ``valid_to`` is open. The key equality keeps it a hash or
    sort-merge join with a residual range test, never a nested loop; facts
    without a matching version keep NULL attributes.
    """
    v = versions.withColumnRenamed(key, "_vk")
    cond = (
        (facts[key] == v["_vk"])
        & (v[valid_from] <= facts[at])
        & (v[valid_to].isNull() | (facts[at] < v[valid_to]))
    )
    return facts.join(v, cond, "left").drop("_vk")


def pivot_counts(
    df: DataFrame,
    by: Sequence[str],
    pivot_col: str,
    values: Sequence[str],
    value_col: str | None = None,
    agg: str = "count",
    else_value=0,
    column_names: Sequence[str] | None = None,
) -> DataFrame:
    """One column per listed value, as conditional aggregates in one pass.

    Rows whose pivot value is not listed count in no column. Names default
    to the values lower-cased with spaces as underscores.
    """
    names = list(column_names or [str(v).lower().replace(" ", "_") for v in values])
    if len(set(names)) != len(names):
        raise ValueError(f"pivot column names collide: {names}")
    aggs = []
    for value, name in zip(values, names):
        hit = F.col(pivot_col) == F.lit(value)
        if agg == "count":
            e = F.count_if(hit)
        elif agg == "sum":
            e = F.sum(F.when(hit, F.col(value_col)))
        else:
            raise ValueError(f"unsupported pivot aggregate {agg!r}")
        if else_value is not None:
            e = F.coalesce(e, F.lit(else_value))
        aggs.append(e.alias(name))
    return df.groupBy(*by).agg(*aggs)


def column_values(df: DataFrame, column: str | Column, name: str = "value") -> DataFrame:
    """Sorted distinct non-NULL values of a column (ascending by code point)."""
    c = F.col(column) if isinstance(column, str) else column
    return df.select(c.alias(name)).where(F.col(name).isNotNull()).distinct().orderBy(name)


def pivot_dynamic(
    df: DataFrame,
    by: Sequence[str],
    pivot_col: str,
) -> DataFrame:
    """Pivot counts on the values found in the data.

    The distinct values name the columns, so they pass through the driver.
    """
    found = [r[0] for r in column_values(df, pivot_col).collect()]
    names = [str(v).lower().replace(" ", "_") for v in found]
    return pivot_counts(df, by, pivot_col, found, column_names=names)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_name: str | None = None) -> DataFrame:
    """The first ``k`` rows in ``order`` (give a unique tie-breaker last).

    ``orderBy().limit()`` plans as a TakeOrderedAndProject: each task keeps
    its own top k and only those reach the final merge.
    """
    out = df.orderBy(*order).limit(k)
    if rank_name:
        out = out.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)))
    return out


def with_group_total(df: DataFrame, by: Sequence[str], value: str, name: str) -> DataFrame:
    """Put the group total of ``value`` on every row.

    Computed as a map-side-combined aggregate joined back on the key, not as
    ``sum() over (partition by)``: a hot group is then split by adaptive skew
    handling instead of being windowed in one task.
    """
    totals = df.groupBy(*by).agg(F.sum(value).alias(name))
    cond = [df[c].eqNullSafe(totals[c]) for c in by]
    return df.join(totals, cond, "left").select(df["*"], totals[name])
