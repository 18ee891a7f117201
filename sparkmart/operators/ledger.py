"""Event loads that accept late rows within a window, with a ledger of every run.

The ledger keeps one row per load date: how many rows were read, what became of
them, and the high-water mark, the latest event time loaded so far. The next run
starts from this mark, so the table of events is not scanned for it.

The events are partitioned by load date. A run replaces its own partition, and it
looks for repeats only in the partitions that can hold an event inside the window.
So a run repeated after a failure, or for no reason, leaves both tables as they were.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkmart.functions.dates import shift
from sparkmart.operators.relational import checked_lookup, first_per_key

LOAD_DATE = "load_date"
MARK = "high_water_mark"
COUNTS = ("invalid", "too_late", "repeated", "loaded")


def _fate(valid: Column, time: str, mark: Column, late_days: int, repeated: Column) -> Column:
    """What becomes of a row: the first that fits."""
    too_late = F.coalesce(F.col(time) <= shift(mark, -late_days), F.lit(False))
    return F.when(~F.coalesce(valid, F.lit(False)), "invalid").when(too_late, "too_late").when(repeated, "repeated").otherwise("loaded")


def _ledger(judged: DataFrame, time: str) -> DataFrame:
    return judged.groupBy(LOAD_DATE).agg(
        F.count("*").alias("rows_read"), *[F.count_if(F.col("_fate") == c).alias(c) for c in COUNTS],
        F.max(F.when(F.col("_fate") == "loaded", F.col(time))).alias("_latest"))


def load_history(rows: DataFrame, key: str, time: str, valid: Column, late_days: int) -> tuple[DataFrame, DataFrame]:
    """Events and ledger after one run for each load date of ``rows``, in one pass.

    Equal to the runs one by one: a run's mark is the latest valid time of all runs so
    far, as a row that came too late is never later than the mark.
    """
    per_run = rows.groupBy(LOAD_DATE).agg(F.max(F.when(valid, F.col(time))).alias("_latest"))
    earlier = Window.orderBy(LOAD_DATE).rowsBetween(Window.unboundedPreceding, -1)  # one row per run
    marks = checked_lookup(per_run.select(F.col(LOAD_DATE).alias("_date"), F.max("_latest").over(earlier).alias("_mark")))
    judged = rows.join(marks, F.col(LOAD_DATE) == F.col("_date")).drop("_date").withColumn(
        "_fate", _fate(valid, time, F.col("_mark"), late_days, F.lit(False)))
    accepted = first_per_key(judged.where("_fate = 'loaded'"), [key], [LOAD_DATE])
    counted = _ledger(judged, time).drop("repeated", "loaded", "_latest")
    loaded = accepted.groupBy(LOAD_DATE).agg(F.count("*").alias("loaded"), F.max(time).alias("_latest"))
    so_far = Window.orderBy(LOAD_DATE).rowsBetween(Window.unboundedPreceding, 0)
    ledger = counted.join(loaded, LOAD_DATE, "left").withColumn("loaded", F.coalesce("loaded", F.lit(0))).select(
        LOAD_DATE, "rows_read", "invalid", "too_late", (F.col("rows_read") - F.col("invalid") - F.col("too_late") - F.col("loaded")).alias("repeated"),
        "loaded", F.max("_latest").over(so_far).alias(MARK))
    return accepted.select(*rows.columns), ledger


def load_day(warehouse, events: str, ledger: str, batch: DataFrame, day: dt.date, key: str, time: str, valid: Column, late_days: int) -> None:
    """Load the rows of one date into the stored ``events`` and enter the run in the stored ``ledger``.

    A date that is in the ledger already is not loaded again.
    """
    runs = warehouse.read(ledger)
    if runs.where(F.col(LOAD_DATE) == F.lit(day)).take(1):
        return
    mark = runs.where(F.col(LOAD_DATE) < F.lit(day)).agg(F.max(MARK)).first()[0]
    stored = warehouse.read(events).where(F.col(LOAD_DATE) < F.lit(day))
    if mark is not None:
        # No event is loaded before it happens, so older partitions hold none inside the window.
        cutoff = mark - dt.timedelta(days=late_days)
        stored = stored.where((F.col(LOAD_DATE) >= F.lit(cutoff.date())) & (F.col(time) > F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz")))
    known = stored.select(F.col(key).alias("_known"))
    mark_column = F.lit(mark.isoformat(sep=" ") if mark else None).cast("timestamp_ntz")
    judged = batch.withColumn(LOAD_DATE, F.lit(day)).join(known, F.col(key) == F.col("_known"), "left").withColumn(
        "_fate", _fate(valid, time, mark_column, late_days, F.col("_known").isNotNull()))
    new = first_per_key(judged.where("_fate = 'loaded'"), [key], [time]).select(*warehouse.read(events).columns)
    warehouse.insert_overwrite(new, events)
    loaded, latest = warehouse.read(events).where(F.col(LOAD_DATE) == F.lit(day)).agg(F.count("*"), F.max(time)).first()
    counts = _ledger(judged, time).select(
        LOAD_DATE, "rows_read", "invalid", "too_late", (F.col("repeated") + F.col("loaded") - F.lit(loaded)).alias("repeated"), F.lit(loaded).cast("long").alias("loaded"),
        F.greatest(mark_column, F.lit(latest.isoformat(sep=" ") if latest else None).cast("timestamp_ntz")).alias(MARK))
    warehouse.write(counts, ledger, mode="append")
