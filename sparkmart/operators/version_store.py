"""A type 2 history in two tables, so that a run never rewrites closed versions.

``<name>_closed`` holds the versions that have ended, in one partition per run that
ended them (those of a first build share one): a run only adds its own partition. ``<name>_open`` holds the open version
of each key, partitioned by the month in which it began; a run rewrites the months that
its keys' open versions lie in. The key may have several columns.

A key gets a new version when a row of it is newer, by ``time``, than its open version.
A run that is repeated, also after it failed between the two tables, ends with the same
history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkmart.operators.incremental import rewrite_touched_partitions
from sparkmart.operators.relational import latest_per_key

ENDED_BY = "_ended_by"
MONTH = "_month"


def versions_of_runs(rows: DataFrame, keys: Sequence[str], run: str, time: str) -> DataFrame:
    """History after all runs of ``rows`` in one pass: each run's latest row of a key opens a version if it is newer than all before.

    Windows span the rows of one key, at most one per run.
    """
    latest = latest_per_key(rows, [*keys, run], [time])
    in_order = Window.partitionBy(*keys).orderBy(run)
    newest = F.max(time).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opened = latest.withColumn("_newest", newest).where(F.col("_newest").isNull() | (F.col(time) > F.col("_newest"))).drop("_newest")
    return opened.select(*[c for c in rows.columns if c not in (run, time)], F.col(time).alias("valid_from"),
                         F.lead(time).over(in_order).alias("valid_to"), F.lead(run).over(in_order).alias(ENDED_BY))


class VersionStore:
    """The stored history ``name`` of rows with the columns ``keys``."""

    def __init__(self, warehouse, name: str, keys: Sequence[str], schema: str | None = None):
        self.warehouse, self.keys = warehouse, list(keys)
        self.open, self.closed = (warehouse.relation(f"{name}_{part}", schema) for part in ("open", "closed"))

    @staticmethod
    def _with_month(versions: DataFrame) -> DataFrame:
        return versions.withColumn(MONTH, F.date_format("valid_from", "yyyy-MM"))

    def create(self, versions: DataFrame) -> None:
        """Store a history from :func:`versions_of_runs`, replacing what is there."""
        ended = versions.where(F.col("valid_to").isNotNull()).withColumn(ENDED_BY, F.lit(None).cast(versions.schema[ENDED_BY].dataType))
        self.warehouse.write(ended, self.closed, partition_by=[ENDED_BY])
        still = self._with_month(versions.where(F.col("valid_to").isNull()).drop("valid_to", ENDED_BY))
        self.warehouse.write(still.hint("rebalance", F.col(MONTH)), self.open, partition_by=[MONTH])

    def apply(self, rows: DataFrame, run, time: str) -> None:
        """Advance the history by the rows of one run."""
        current = self.warehouse.read(self.open)
        latest = latest_per_key(rows, self.keys, [time]).withColumnRenamed(time, "valid_from")
        new = self._with_month(latest).select(*current.columns)
        changes = new.select(*self.keys, F.col("valid_from").alias("_from"))
        ended = current.join(changes, self.keys).where("_from > valid_from").withColumnRenamed("_from", "valid_to").withColumn(ENDED_BY, F.lit(run))
        # The partition also keeps what an earlier attempt, or an earlier load of the same run, has ended.
        before = self.warehouse.read(self.closed).where(F.col(ENDED_BY) == F.lit(run))
        self.warehouse.insert_overwrite(ended.select(*before.columns).unionByName(before).dropDuplicates([*self.keys, "valid_from"]), self.closed)
        rewrite_touched_partitions(self.warehouse, self.open, new, self.keys, MONTH,
                                   lambda old, batch: latest_per_key(old.unionByName(batch), self.keys, ["valid_from"]))

    def history(self) -> DataFrame:
        """All versions; ``valid_to`` is NULL for the open ones."""
        still = self.warehouse.read(self.open).drop(MONTH)
        return self.warehouse.read(self.closed).drop(ENDED_BY).unionByName(still, allowMissingColumns=True)
