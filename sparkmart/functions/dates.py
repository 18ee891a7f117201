"""Date and time helpers: boundaries, shifts, calendars and fiscal periods.

Timestamps are ``timestamp_ntz`` (UTC by convention). Differences count unit
boundaries crossed, computed from the date and clock fields so that no session
time zone can shift them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.functions.text import ColumnOrName, col


def as_timestamp(value) -> Column:
    """A literal ``timestamp_ntz`` from a datetime, date or ISO text.

    Built from text so that neither the Python nor the session time zone
    can shift the wall-clock value.
    """
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    elif isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    return F.lit(value.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def as_date(value) -> Column:
    if isinstance(value, str):
        value = dt.date.fromisoformat(value[:10])
    elif isinstance(value, dt.datetime):
        value = value.date()
    return F.lit(value).cast("date")


def to_date(c: ColumnOrName) -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(col(c))


def month_start(c: ColumnOrName) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(col(c)), "month")


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Calendar-day boundaries from ``start`` to ``end`` (dates of both sides)."""
    return F.datediff(F.to_date(col(end)), F.to_date(col(start)))


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Hour boundaries from ``start`` to ``end``: difference of hour-truncated times.

    10:50 to 12:10 is 2. Negative when ``end`` is earlier; NULL if either is NULL.
    """
    s, e = col(start), col(end)
    return (
        days_between(s, e).cast("bigint") * 24 + (F.hour(e) - F.hour(s)).cast("bigint")
    )


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Minute boundaries from ``start`` to ``end``."""
    s, e = col(start), col(end)
    return hours_between(s, e) * 60 + (F.minute(e) - F.minute(s)).cast("bigint")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Whole seconds elapsed from ``start`` to ``end`` (truncated toward zero)."""
    s, e = col(start), col(end)
    return F.timestamp_diff("SECOND", s, e)


def shift(c: ColumnOrName, amount: int, unit: str = "day") -> Column:
    """Move a timestamp by ``amount`` units (day, hour, minute, month, ...)."""
    return F.timestamp_add(unit.upper(), F.lit(amount), col(c))


def format_date(c: ColumnOrName, fmt: str = "yyyy-MM-dd") -> Column:
    """Format a date or timestamp as text with a Spark datetime pattern."""
    return F.date_format(col(c), fmt)


def week_start(c: ColumnOrName) -> Column:
    """Monday of the week of a date."""
    return F.trunc(F.to_date(col(c)), "week")


def month_end(c: ColumnOrName) -> Column:
    """Last day of the month of a date."""
    return F.last_day(F.to_date(col(c)))


def date_spine(spark: SparkSession, start, end, unit: str = "day") -> DataFrame:
    """One row per period from ``start`` (included) to ``end`` (excluded).

    Column ``date_<unit>``. The row count is fixed by the two parameters, so
    the spine is generated in parallel with ``spark.range``.
    """
    start_d = dt.date.fromisoformat(str(start)[:10])
    end_d = dt.date.fromisoformat(str(end)[:10])
    if unit == "day":
        n = (end_d - start_d).days
        value = F.date_add(as_date(start_d), F.col("id").cast("int"))
    elif unit == "week":
        n = -(-(end_d - start_d).days // 7)
        value = F.date_add(as_date(start_d), (F.col("id") * 7).cast("int"))
    elif unit == "month":
        n = (end_d.year - start_d.year) * 12 + end_d.month - start_d.month
        if end_d.day > start_d.day:
            n += 1
        value = F.add_months(as_date(start_d), F.col("id").cast("int"))
    else:
        raise ValueError(f"unsupported spine unit {unit!r}")
    return spark.range(max(n, 0)).select(value.alias(f"date_{unit}"))


def fiscal_columns(d: ColumnOrName, month_offset: int) -> dict[str, Column]:
    """Fiscal year, quarter, month and week of a date.

    ``month_offset`` is the number of months from January to the fiscal start
    (6 for a year starting in July). A fiscal year is named for the calendar
    year in which it ends; weeks are 7-day blocks from the fiscal start.
    """
    d = F.to_date(col(d))
    shifted = F.add_months(d, (12 - month_offset) % 12)
    fiscal_start = F.add_months(F.trunc(shifted, "year"), -((12 - month_offset) % 12))
    return {
        "fiscal_year": F.year(shifted),
        "fiscal_quarter": F.quarter(shifted),
        "fiscal_month": F.month(shifted),
        "fiscal_week": (F.floor(F.datediff(d, fiscal_start) / 7) + 1).cast("int"),
    }


def date_dimension(spark: SparkSession, start, end, fiscal_month_offset: int = 0) -> DataFrame:
    """Calendar table from ``start`` to ``end``, both included, one row per day."""
    end_d = dt.date.fromisoformat(str(end)[:10]) + dt.timedelta(days=1)
    days = date_spine(spark, start, end_d, "day").withColumnRenamed("date_day", "date_day")
    d = F.col("date_day")
    cols = {
        "year": F.year(d),
        "quarter": F.quarter(d),
        "month": F.month(d),
        "month_name": F.date_format(d, "MMMM"),
        "day_of_month": F.dayofmonth(d),
        "day_of_week": F.weekday(d) + 1,
        "day_name": F.date_format(d, "EEEE"),
        "week_of_year": F.weekofyear(d),
        "is_weekend": F.weekday(d) >= 5,
        "week_start": week_start(d),
        "month_start": month_start(d),
        "month_end": month_end(d),
    }
    cols.update(fiscal_columns(d, fiscal_month_offset))
    return days.withColumns(cols)
