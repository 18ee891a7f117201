"""Slowly changing dimensions: type 0, 1, 2 (snapshots) and 3.

Snapshots record every version of a key with ``valid_from`` / ``valid_to``
(NULL while open). A run compares the source with the open versions only;
closed history passes through untouched (:func:`snapshot_run`). Building a
history from many extracts at once uses the equivalent one-pass form
(:func:`snapshot_history`): per key, the extracts are a short sequence (at
most one row per extract), so ``lag``/``lead`` windows over a key see a
number of rows bounded by the extract count, never by the data size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkmart.functions.dates import as_timestamp
from sparkmart.functions.keys import surrogate_key
from sparkmart.operators.relational import checked_lookup, first_per_key, latest_per_key


def _changed(columns: Sequence[str], prefix: str = "_prev_") -> Column:
    """Any column differs from its previous value (exact, NULLs equal)."""
    diff = F.lit(False)
    for c in columns:
        diff = diff | ~F.col(c).eqNullSafe(F.col(prefix + c))
    return diff


def snapshot_history(
    extracts: DataFrame,
    key: str,
    run_col: str,
    run_time_col: str,
    attributes: Sequence[str],
    strategy: str = "timestamp",
    updated_at: str = "updated_at",
    check_cols: Sequence[str] | None = None,
    hard_deletes: bool = False,
) -> DataFrame:
    """Type 2 history from a sequence of full extracts, in one pass.

    ``extracts`` holds one row per key and run (copies already collapsed);
    runs are ordered by ``run_col`` and happen at ``run_time_col``.

    - ``timestamp``: a version opens when the key has no open version or its
      ``updated_at`` is greater than the open version's; ``valid_from`` is
      that ``updated_at``.
    - ``check``: a version opens when any of ``check_cols`` differs from the
      open version (exact, NULLs equal); ``valid_from`` is the run time.

    With ``hard_deletes`` a key missing from a run has its open version
    closed at that run's time, and on return opens a version from the later
    of its ``updated_at`` and its last ``valid_to``. Versions end where the
    next one starts. Dates of a key never run backwards: one before the key's
    latest date so far becomes that date, so versions never overlap. ``scd_id``
    is a hash of the key and ``valid_from`` (see :func:`version_id`).
    """
    # One row per run (its earliest time), numbered in run order: bounded by the run count.
    runs = extracts.groupBy(run_col).agg(F.min(run_time_col).alias(run_time_col))
    order = Window.orderBy(run_col)
    run_index = runs.select(
        run_col,
        run_time_col,
        F.row_number().over(order).alias("_ri"),
        F.lead(run_time_col).over(order).alias("_next_run_time"),
    )
    run_index = checked_lookup(run_index)
    rows = extracts.drop(run_time_col).join(run_index, run_col, "inner")

    w = Window.partitionBy(key).orderBy("_ri")
    watched = list(check_cols or attributes)
    rows = rows.withColumn("_prev_ri", F.lag("_ri").over(w))
    rows = rows.withColumn("_next_ri", F.lead("_ri").over(w))
    # A gap before this row means the key was absent from an extract in between.
    gap_before = F.lit(hard_deletes) & F.col("_prev_ri").isNotNull() & (F.col("_ri") > F.col("_prev_ri") + 1)
    rows = rows.withColumn("_reopen", gap_before)
    # Presence segments: a new segment starts at the first row and after each gap.
    rows = rows.withColumn(
        "_segment",
        F.sum(F.when(F.col("_prev_ri").isNull() | F.col("_reopen"), 1).otherwise(0)).over(
            w.rowsBetween(Window.unboundedPreceding, 0)
        ),
    )
    seg_w = Window.partitionBy(key, "_segment").orderBy("_ri")
    first_in_segment = F.col("_prev_ri").isNull() | F.col("_reopen")
    if strategy == "timestamp":
        prior_max = F.max(updated_at).over(seg_w.rowsBetween(Window.unboundedPreceding, -1))
        opens = first_in_segment | (F.col(updated_at) > prior_max)
        start = F.col(updated_at)
    elif strategy == "check":
        for c in watched:
            rows = rows.withColumn("_prev_" + c, F.lag(c).over(seg_w))
        opens = first_in_segment | _changed(watched)
        start = F.col(run_time_col)
    else:
        raise ValueError(f"unknown snapshot strategy {strategy!r}")
    started = F.when(opens, start)
    missed_next = (F.col("_next_ri").isNull() | (F.col("_next_ri") > F.col("_ri") + 1)) & F.col("_next_run_time").isNotNull()
    left = F.when(F.lit(hard_deletes) & missed_next, F.col("_next_run_time"))
    rows = rows.select("*", opens.alias("_opens"), started.alias("_started"), left.alias("_left"))
    before = F.max(F.greatest("_started", "_left")).over(w.rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("_before", before)
    closed_at = F.when(F.col("_left").isNotNull(), F.greatest("_started", "_before", "_left"))
    rows = rows.withColumn("_segment_closed_at", F.max(closed_at).over(Window.partitionBy(key, "_segment")))
    attributes = [*attributes, *([] if updated_at in attributes else [updated_at])]
    versions = rows.where("_opens").select(
        key, *attributes, "_ri", "_segment", "_segment_closed_at", F.greatest("_started", "_before").alias("valid_from"))
    # Versions follow each other in run order; a version ends where the next one starts.
    versions = versions.select(
        "*",
        F.coalesce(F.lead("valid_from").over(seg_w), F.col("_segment_closed_at")).alias("valid_to"),
        (F.row_number().over(Window.partitionBy(key, "valid_from").orderBy("_ri")) - 1).alias("_same_start"),
    )
    return versions.select(version_id(key, F.col("_same_start")).alias("scd_id"), key, *attributes, "valid_from", "valid_to")


def version_id(key: str, same_start: Column) -> Column:
    """Id of a version: a hash of its key and ``valid_from``, and of the number of
    the key's earlier versions with the same ``valid_from`` if there are any."""
    first = surrogate_key(key, "valid_from")
    return F.when(same_start > 0, F.md5(F.concat_ws("|", first, same_start.cast("string")))).otherwise(first)


def snapshot_run(
    history: DataFrame | None,
    source: DataFrame,
    key: str,
    run_time,
    attributes: Sequence[str],
    strategy: str = "timestamp",
    updated_at: str = "updated_at",
    check_cols: Sequence[str] | None = None,
    hard_deletes: bool = False,
) -> DataFrame:
    """One snapshot run: compare the source with the open versions and emit the new history.

    Closed versions pass through unchanged; only open versions are joined
    with the source, on the key. ``run_time`` is a literal timestamp.
    """
    src = source.dropDuplicates([key])
    rt = as_timestamp(run_time)
    cols = [key, *attributes] + ([updated_at] if updated_at not in attributes else [])

    def new_version(df: DataFrame, start: Column) -> DataFrame:
        return df.select(*[F.col(c) for c in cols], start.alias("valid_from"),
                         F.lit(None).cast("timestamp_ntz").alias("valid_to"))

    if history is None:
        start = F.col(updated_at) if strategy == "timestamp" else rt
        fresh = new_version(src, start)
        return fresh.select(surrogate_key(key, "valid_from").alias("scd_id"), *fresh.columns)

    closed = history.where(F.col("valid_to").isNotNull())
    open_v = history.where(F.col("valid_to").isNull())
    o = open_v.select(*[F.col(c).alias("_o_" + c) for c in open_v.columns])
    s = src.select(*[F.col(c).alias("_s_" + c) for c in cols])
    j = o.join(s, o["_o_" + key] == s["_s_" + key], "full_outer")
    has_open = F.col("_o_" + key).isNotNull()
    in_src = F.col("_s_" + key).isNotNull()
    if strategy == "timestamp":
        changed = F.col("_s_" + updated_at) > F.col("_o_" + updated_at)
        start = F.col("_s_" + updated_at)
    else:
        watched = list(check_cols or attributes)
        changed = F.lit(False)
        for c in watched:
            changed = changed | ~F.col("_s_" + c).eqNullSafe(F.col("_o_" + c))
        start = rt
    changed = F.coalesce(changed, F.lit(False))
    # Dates of a key never run backwards.
    start = F.greatest(start, F.col("_o_valid_from"))
    # Open versions: closed by a change, closed by absence (hard deletes), or kept.
    close_at = F.when(has_open & in_src & changed, start)
    if hard_deletes:
        close_at = F.when(has_open & ~in_src, F.greatest(rt, F.col("_o_valid_from"))).otherwise(close_at)
    kept_open = j.where(has_open).select(
        *[F.col("_o_" + c).alias(c) for c in open_v.columns if c != "valid_to"],
        close_at.alias("valid_to"),
    ).select(*history.columns)
    opened_new = j.where(in_src & (~has_open | changed))
    newcomers = opened_new.select(*[F.col("_s_" + c).alias(c) for c in cols], start.alias("valid_from"))
    same_start = F.lit(0)
    if hard_deletes:
        last_close = closed.groupBy(key).agg(F.max("valid_to").alias("_last_close"))
        newcomers = newcomers.join(last_close, key, "left").withColumn("valid_from", F.greatest("valid_from", "_last_close")).drop("_last_close")
        starts = history.groupBy(key, "valid_from").agg(F.count("*").alias("_same_start"))
        newcomers = newcomers.join(starts, [key, "valid_from"], "left")
        same_start = F.coalesce("_same_start", F.lit(0))
    newcomers = newcomers.withColumn("valid_to", F.lit(None).cast("timestamp_ntz")).withColumn(
        "scd_id", version_id(key, same_start)
    ).select(*history.columns)
    return closed.unionByName(kept_open).unionByName(newcomers)


def current_versions(history: DataFrame) -> DataFrame:
    """Open versions: the current state of each key."""
    return history.where(F.col("valid_to").isNull())


def state_as_of(history: DataFrame, t) -> DataFrame:
    """Versions valid at instant ``t``: ``valid_from <= t < valid_to`` (NULL is open)."""
    ts = as_timestamp(t)
    return history.where((F.col("valid_from") <= ts) & (F.col("valid_to").isNull() | (ts < F.col("valid_to"))))


def key_history(history: DataFrame, key: str, value) -> DataFrame:
    """All versions of one key, numbered in ``valid_from`` order."""
    one = history.where(F.col(key) == F.lit(value))
    w = Window.partitionBy(key).orderBy("valid_from")
    return one.withColumn("version_number", F.row_number().over(w)).orderBy("version_number")


def scd_type0(extracts: DataFrame, key: str, run_col: str) -> DataFrame:
    """First extracted values per key, kept for good."""
    return first_per_key(extracts, [key], [run_col])


def scd_type1(extracts: DataFrame, key: str, run_col: str) -> DataFrame:
    """Latest extracted values per key; no history."""
    return latest_per_key(extracts, [key], [run_col])


def scd_type3(extracts: DataFrame, key: str, run_col: str, run_time_col: str, column: str) -> DataFrame:
    """Current and previous value of ``column`` side by side.

    ``previous_<column>`` is the value held just before the most recent
    change (comparing consecutive extracts of the key; NULLs equal), and
    ``<column>_changed_at`` the run time where that change was first seen.
    """
    w = Window.partitionBy(key).orderBy(run_col)
    prev = F.lag(column).over(w)
    rows = extracts.withColumn("_prev", prev).withColumn("_has_prev", F.lag(run_col).over(w).isNotNull())
    rows = rows.withColumn("_change", F.col("_has_prev") & ~F.col(column).eqNullSafe(F.col("_prev")))
    change = rows.where("_change")
    last_change = change.groupBy(key).agg(
        F.max_by(F.struct(F.col("_prev").alias("previous"), F.col(run_time_col).alias("at")), F.col(run_col)).alias("_c")
    )
    current = extracts.groupBy(key).agg(F.max_by(F.col(column), F.col(run_col)).alias(f"current_{column}"))
    return current.join(last_change, key, "left").select(
        key,
        f"current_{column}",
        F.col("_c.previous").alias(f"previous_{column}"),
        F.col("_c.at").alias(f"{column}_changed_at"),
    )
