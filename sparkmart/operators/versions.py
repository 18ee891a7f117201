"""A stored version history that each new full extract advances.

A key gets a new version when it has none open or its ``updated_at`` is greater than
the open version's; a key missing from an extract has its open version closed at the
extract's time. Dates of a key never run backwards: one that would fall before the
key's latest date so far becomes that latest date, so versions never overlap.

The stored table holds ``scd_id``, the key, ``version_number``, the attributes,
``valid_from``, ``valid_to`` (NULL while open) and the extracts that opened and closed
each version (``opened_by``, ``closed_by``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkmart.functions.dates import as_timestamp
from sparkmart.functions.keys import surrogate_key
from sparkmart.operators.relational import checked_lookup

UPDATED = "updated_at"


def _arranged(versions: DataFrame, key: str, attributes: Sequence[str]) -> DataFrame:
    return versions.select(
        surrogate_key(key, "version_number").alias("scd_id"), key, "version_number", *attributes,
        "valid_from", "valid_to", "opened_by", "closed_by",
    )


def history_of_extracts(extracts: DataFrame, runs: DataFrame, key: str, run: str, run_time: str,
                        attributes: Sequence[str]) -> DataFrame:
    """The history after all ``extracts`` (one row per key and run), built in one pass.

    ``runs`` has one row per extract. Windows span the rows of one key, at most one per extract.
    """
    in_order = Window.orderBy(run)  # one row per extract
    numbered = runs.select(
        F.col(run).alias("_run"), F.row_number().over(in_order).alias("_place"),
        F.lead(run).over(in_order).alias("_next_run"), F.lead(run_time).over(in_order).alias("_next_time"),
    )
    rows = extracts.join(checked_lookup(numbered), F.col(run) == F.col("_run"))

    by_key = Window.partitionBy(key).orderBy("_place")
    returns = F.coalesce(F.lag("_place").over(by_key) < F.col("_place") - 1, F.lit(True))
    leaves = F.coalesce(F.lead("_place").over(by_key) > F.col("_place") + 1, F.lit(True)) & F.col("_next_run").isNotNull()
    rows = rows.select("*", returns.alias("_returns"), leaves.alias("_leaves"))
    rows = rows.withColumn("_stay", F.count_if("_returns").over(by_key))

    by_stay = Window.partitionBy(key, "_stay").orderBy("_place")
    earlier = by_stay.rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_opens", F.col("_returns") | F.coalesce(F.col(UPDATED) > F.max(UPDATED).over(earlier), F.lit(False)))
    opened = F.when(F.col("_opens"), F.col(UPDATED))
    left = F.when(F.col("_leaves"), F.col("_next_time"))
    before = F.max(F.greatest(opened, left)).over(by_key.rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.select("*", F.greatest(opened, before).alias("valid_from"), F.greatest(opened, before, left).alias("_latest"))

    whole_stay = Window.partitionBy(key, "_stay")
    rows = rows.select(
        "*", F.max(F.when(F.col("_leaves"), F.col("_latest"))).over(whole_stay).alias("_left_at"),
        F.max(F.when(F.col("_leaves"), F.col("_next_run"))).over(whole_stay).alias("_left_by"),
    )
    versions = rows.where("_opens").select(
        key, *attributes, "valid_from",
        F.row_number().over(by_key).alias("version_number"),
        F.coalesce(F.lead("valid_from").over(by_stay), F.col("_left_at")).alias("valid_to"),
        F.col(run).alias("opened_by"),
        F.coalesce(F.lead(run).over(by_stay), F.col("_left_by")).alias("closed_by"),
    )
    return _arranged(versions, key, attributes)


def apply_extract(history: DataFrame, extract: DataFrame, key: str, run, run_time, attributes: Sequence[str]) -> DataFrame:
    """The history after one more extract (one row per key), number ``run``, taken at ``run_time``.

    Closed versions pass through. Applying the same extract again changes nothing.
    """
    number_type = history.schema["opened_by"].dataType
    number = F.lit(run).cast(number_type)
    last = history.groupBy(F.col(key).alias("_key")).agg(
        F.max_by(F.struct("version_number", UPDATED, "valid_from", "valid_to"), "version_number").alias("_last"))
    found = extract.select(key, *attributes, F.lit(True).alias("_found")).join(last, F.col(key) == F.col("_key"), "full_outer")

    is_open = F.col("_last").isNotNull() & F.col("_last.valid_to").isNull()
    latest = F.coalesce("_last.valid_to", "_last.valid_from")
    opens = F.col("_found").isNotNull() & (~is_open | F.coalesce(F.col(UPDATED) > F.col(f"_last.{UPDATED}"), F.lit(False)))
    found = found.select("*", is_open.alias("_is_open"), opens.alias("_opens"),
                         F.greatest(F.when(opens, F.col(UPDATED)).otherwise(as_timestamp(run_time)), latest).alias("_date"))

    ended = found.where(F.col("_is_open") & (F.col("_opens") | F.col("_found").isNull())).select("_key", "_date")
    still = history.where(F.col("valid_to").isNull()).join(ended, F.col(key) == F.col("_key"), "left")
    still = still.withColumn("valid_to", F.col("_date")).withColumn("closed_by", F.when(F.col("_key").isNotNull(), number))
    new = found.where("_opens").select(
        key, *attributes, F.col("_date").alias("valid_from"), F.lit(None).cast("timestamp_ntz").alias("valid_to"),
        (F.coalesce("_last.version_number", F.lit(0)) + 1).alias("version_number"),
        number.alias("opened_by"), F.lit(None).cast(number_type).alias("closed_by"),
    )
    closed = history.where(F.col("valid_to").isNotNull())
    return closed.unionByName(still.select(*history.columns)).unionByName(_arranged(new, key, attributes))
