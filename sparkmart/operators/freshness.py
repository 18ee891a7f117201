"""Source freshness: age of the newest load per table against warn and error limits."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmart.functions.dates import as_timestamp


def source_freshness(
    sources: Mapping[str, tuple[DataFrame, str, dt.timedelta | None, dt.timedelta | None]],
    snapshotted_at: dt.datetime,
    row_filter=None,
) -> DataFrame:
    """One row per source: ``max_loaded_at``, ``age_in_seconds`` and ``status``.

    ``sources`` maps a name to ``(table, loaded_at column, warn_after,
    error_after)``. Only rows loaded at or before ``snapshotted_at`` (and
    matching ``row_filter``) count; the filter reaches the scan. status is
    ``error`` with no rows or an age strictly above the error limit, else
    ``warn`` strictly above the warn limit, else ``pass``.
    """
    snap = as_timestamp(snapshotted_at)
    parts = []
    for name, (df, loaded_at, warn_after, error_after) in sources.items():
        rows = df.where(F.col(loaded_at) <= snap)
        if row_filter is not None:
            rows = rows.where(row_filter)
        latest = rows.agg(F.max(loaded_at).alias("max_loaded_at"))
        age = F.timestamp_diff("SECOND", F.col("max_loaded_at"), snap)
        status = F.when(F.col("max_loaded_at").isNull(), "error")
        if error_after is not None:
            status = status.when(age > int(error_after.total_seconds()), "error")
        if warn_after is not None:
            status = status.when(age > int(warn_after.total_seconds()), "warn")
        parts.append(
            latest.select(
                F.lit(name).alias("source_name"), "max_loaded_at", snap.alias("snapshotted_at"),
                age.alias("age_in_seconds"), status.otherwise("pass").alias("status"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


@dataclass(frozen=True)
class Freshness:
    """What one source must meet: its time column, which rows count (all if None), and the ages that warn and stop."""

    time: str
    warn_after: dt.timedelta
    error_after: dt.timedelta
    rows: Column | None = None


class StaleSource(Exception):
    """A source is older than its error limit, or has no rows that count."""


def check_freshness(sources: Mapping[str, tuple[DataFrame, Freshness]], snapshotted_at: dt.datetime) -> DataFrame:
    """One row per source: ``rows_checked``, ``max_loaded_at``, ``age_in_seconds``, ``status``.

    Rows count if they pass the source's own filter and their time is set and not after
    ``snapshotted_at``. An age equal to a limit does not exceed it.
    """
    now = as_timestamp(snapshotted_at)

    def report(name: str, table: DataFrame, rule: Freshness) -> DataFrame:
        rows = table.where(F.col(rule.time) <= now)
        found = (rows if rule.rows is None else rows.where(rule.rows)).agg(F.count("*").alias("rows_checked"), F.max(rule.time).alias("max_loaded_at"))
        age = F.timestamp_diff("SECOND", F.col("max_loaded_at"), now)
        # Limits are compared with the times themselves: the age in whole seconds is rounded down.
        status = F.when(F.col("max_loaded_at").isNull() | (F.col("max_loaded_at") < now - F.lit(rule.error_after)), "error").when(
            F.col("max_loaded_at") < now - F.lit(rule.warn_after), "warn").otherwise("pass")
        return found.select(F.lit(name).alias("source_name"), "rows_checked", "max_loaded_at", age.alias("age_in_seconds"), status.alias("status"))

    return reduce(DataFrame.unionByName, [report(name, *source) for name, source in sources.items()])
