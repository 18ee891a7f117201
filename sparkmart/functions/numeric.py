"""Money and arithmetic helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkmart.functions.text import ColumnOrName, col


def cents_to_amount(c: ColumnOrName, precision: int = 2) -> Column:
    """Integer cents to currency units, rounded half up, returned as double.

    The division and rounding run in decimal so that ``x.xx5`` rounds up
    exactly; only the final value becomes a double.
    """
    amount = col(c).cast("decimal(38,0)") / F.lit(100)
    return F.round(amount, precision).cast("double")


def round_half_up(c: ColumnOrName, scale: int = 2) -> Column:
    """Round a double half up to ``scale`` decimals through decimal arithmetic."""
    return F.round(col(c).cast("decimal(38,10)"), scale).cast("double")


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName, default=0) -> Column:
    """Numerator over denominator; ``default`` when the denominator is 0 or NULL.

    A NULL numerator over a usable denominator gives NULL.
    """
    n, d = col(numerator), col(denominator)
    fallback = F.lit(default) if default is not None else F.lit(None)
    return F.when(F.coalesce(d, F.lit(0)) == 0, fallback).otherwise(n / d)
