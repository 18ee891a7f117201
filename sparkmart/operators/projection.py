"""Projection helpers used while staging: renames, casts, exclusions, masking, recency."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.functions.dates import as_timestamp
from sparkmart.functions.keys import hash_pii
from sparkmart.functions.text import mask_email, mask_keep_first, mask_phone

_TRUE_TEXT = ("true", "t", "yes", "y", "1")
_FALSE_TEXT = ("false", "f", "no", "n", "0")


def text_to_boolean(c: Column) -> Column:
    """'true'/'false' style text to boolean; anything else is NULL."""
    v = F.lower(F.trim(c.cast("string")))
    return F.when(v.isin(*_TRUE_TEXT), F.lit(True)).when(v.isin(*_FALSE_TEXT), F.lit(False))


def rename_and_cast(
    df: DataFrame,
    renames: Mapping[str, str] | None = None,
    casts: Mapping[str, str] | None = None,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Select, rename from a mapping and cast; a cast to boolean also reads 'true' text.

    ``keep`` lists the output columns (after renaming); by default all.
    Casts follow ANSI rules, so a value that cannot be represented raises.
    """
    renames = dict(renames or {})
    casts = dict(casts or {})
    out = []
    for c in df.columns:
        name = renames.get(c, c)
        col = F.col(c)
        target = casts.get(name)
        if target == "boolean" and dict(df.dtypes)[c] == "string":
            col = text_to_boolean(col)
        elif target:
            col = col.cast(target)
        out.append(col.alias(name))
    result = df.select(*out)
    return result.select(*keep) if keep else result


def select_except(df: DataFrame, excluded: Sequence[str]) -> DataFrame:
    """All columns but the listed ones."""
    return df.drop(*excluded)


def filter_recent(df: DataFrame, column: str, as_of: dt.datetime, n: int, unit: str = "day") -> DataFrame:
    """Rows whose time is within the last ``n`` units up to ``as_of`` (both ends included)."""
    delta = {"day": dt.timedelta(days=n), "hour": dt.timedelta(hours=n), "minute": dt.timedelta(minutes=n)}[unit]
    c = F.col(column)
    return df.where((c >= as_timestamp(as_of - delta)) & (c <= as_timestamp(as_of)))


# Masks by policy name.
MASKS = {
    "email": mask_email,
    "phone": mask_phone,
    "first_char": mask_keep_first,
    "hash": hash_pii,
    "redact": lambda c: F.when(F.col(c).isNotNull() if isinstance(c, str) else c.isNotNull(), F.lit("***")),
}


def apply_masking_policies(df: DataFrame, policies: Mapping[str, str], privileged: bool = False) -> DataFrame:
    """Mask the listed columns for non-privileged readers; other columns pass through."""
    if privileged:
        return df
    return df.withColumns({col: MASKS[policy](col) for col, policy in policies.items()})


def filtered_metric(name: str, aggregation: str, column: str | Column, predicate: Column | None = None) -> Column:
    """A named aggregate over the rows meeting ``predicate`` (all rows without one)."""
    value = F.col(column) if isinstance(column, str) else column
    if predicate is not None:
        value = F.when(predicate, value)
    fn = {
        "sum": F.sum, "avg": F.avg, "min": F.min, "max": F.max, "count": F.count,
        "count_distinct": F.count_distinct,
    }[aggregation]
    return fn(value).alias(name)


def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """Register the model as a view: every read recomputes it from current data."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def register_sql_macro(spark: SparkSession, name: str, params: str, body: str) -> None:
    """Make an expression callable from SQL: ``CREATE TEMPORARY FUNCTION name(params) RETURN body``."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURN {body}")


def partition_key(column: str | Column, granularity: str = "day") -> Column:
    """Partition value of a time column at ``day``, ``month`` or ``year`` granularity (as a date)."""
    c = F.col(column) if isinstance(column, str) else column
    d = F.to_date(c)
    if granularity == "day":
        return d
    if granularity in ("month", "year"):
        return F.trunc(d, granularity)
    raise ValueError(f"unsupported granularity {granularity!r}")


def distribute(df: DataFrame, style: str, n: int | None = None, key: Sequence[str] = ()) -> DataFrame:
    """Row placement: ``key`` hash-partitions by key, ``even`` spreads rows
    round-robin over ``n`` partitions, ``all`` marks a small table for
    broadcast to every task."""
    if style == "key":
        return df.repartition(n, *key) if n else df.repartition(*key)
    if style == "even":
        return df.repartition(n)
    if style == "all":
        return F.broadcast(df)
    raise ValueError(f"unknown distribution {style!r}")
