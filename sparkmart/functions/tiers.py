"""Labelling helpers: thresholds, value maps and never-NULL flags."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkmart.functions.text import ColumnOrName, col


def tier_by_thresholds(
    value: ColumnOrName,
    tiers: Sequence[tuple[str, float]],
    fallback: str,
    strict_last: Sequence[str] = (),
) -> Column:
    """Label of the first ``(label, threshold)`` met by ``value >= threshold``.

    Labels listed in ``strict_last`` use ``>`` instead of ``>=``. NULL values
    meet no threshold and get ``fallback``.
    """
    v = col(value)
    expr = None
    for label, threshold in tiers:
        cond = v > F.lit(threshold) if label in strict_last else v >= F.lit(threshold)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(fallback) if expr is None else expr.otherwise(F.lit(fallback))


def map_values(value: ColumnOrName, mapping: Mapping, else_value=None) -> Column:
    """Recode values through a small dictionary; unknown values get ``else_value``.

    Large mappings belong in a lookup table joined with a size-checked broadcast.
    """
    v = col(value)
    expr = None
    for k, out in mapping.items():
        cond = v == F.lit(k)
        expr = F.when(cond, F.lit(out)) if expr is None else expr.when(cond, F.lit(out))
    fallback = F.lit(else_value)
    return fallback if expr is None else expr.otherwise(fallback)


def flag(predicate: Column) -> Column:
    """Boolean flag that is never NULL: a NULL predicate counts as false."""
    return F.coalesce(predicate, F.lit(False))
