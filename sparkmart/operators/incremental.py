"""Incremental loads: per-run operators and one-pass backfills of many runs.

Per-run operators are pure functions ``(target, batch) -> new target`` that a
daily job applies and writes (see :func:`run_daily_load`). Replaying a long
history run by run would cost one Spark job per day, so each strategy also
has a backfill: the state after all runs, computed in one pass with
aggregates. The backfills rest on one fact: with the strict newer-than-max
filter, the target's maximum after run ``d`` is the maximum over all valid
rows delivered up to ``d``, so a row is loaded iff its time beats the
maximum of the valid rows of earlier runs. Tests check every backfill
against a run-by-run replay.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkmart.functions.dates import as_timestamp
from sparkmart.operators.relational import checked_lookup

RUN = "_run"


class DuplicateKeyError(ValueError):
    """A merge batch holds several different rows for one key."""


class SchemaDriftError(ValueError):
    """A batch's columns differ from the target's under the ``fail`` policy."""


# -- per-run operators ------------------------------------------------------------
def target_max(target: DataFrame | None, column: str):
    """Greatest value of ``column`` in the target; None for a missing or empty target."""
    if target is None:
        return None
    return target.agg(F.max(column)).first()[0]


def incremental_filter(batch: DataFrame, target: DataFrame | None, column: str, lookback=None) -> DataFrame:
    """Rows strictly newer than the target's maximum; all rows on a first run.

    The maximum becomes a literal, so the filter reaches the source scan.
    ``lookback`` (a timedelta) widens the window for use with merge.
    """
    latest = target_max(target, column)
    if latest is None:
        return batch
    if lookback is not None:
        return batch.where(F.col(column) >= as_timestamp(latest - lookback))
    return batch.where(F.col(column) > as_timestamp(latest))


def append(target: DataFrame | None, batch: DataFrame) -> DataFrame:
    return batch if target is None else target.unionByName(batch)


def _key_match(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def one_row_per_key(batch: DataFrame, keys: Sequence[str], order_by: Sequence[str] | None = None) -> DataFrame:
    """Collapse copies; with ``order_by`` keep the greatest row per key."""
    from sparkmart.operators.relational import latest_per_key

    if order_by:
        return latest_per_key(batch, keys, order_by)
    return batch.dropDuplicates()


def unique_rows(batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The batch without copies; different rows for one key raise. NULL keys are not compared."""
    rows = batch.dropDuplicates()
    keyed = rows.select(F.struct(*keys).alias("key")).where(" and ".join(f"key.`{k}` is not null" for k in keys))
    twice = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").first()
    if twice:
        raise DuplicateKeyError(f"the batch holds different rows for key {tuple(twice['key'])}")
    return rows


def merge(target: DataFrame | None, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert: batch rows replace target rows with the same key (null-safe), new keys insert."""
    if target is None:
        return batch
    batch = unique_rows(batch, keys)
    batch_keys = batch.select(*keys).distinct()
    kept = target.join(batch_keys, _key_match(target, batch_keys, keys), "left_anti")
    return kept.unionByName(batch)


def merge_update_columns(
    target: DataFrame | None,
    batch: DataFrame,
    keys: Sequence[str],
    update_columns: Sequence[str] | None = None,
    exclude_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Upsert that sets only some columns on a match; new keys insert in full.

    The listed columns (or all but the excluded ones) take the batch value,
    NULL included; the other columns keep the target's value.
    """
    if target is None:
        return batch
    batch = unique_rows(batch, keys)
    non_keys = [c for c in target.columns if c not in keys]
    if update_columns is not None:
        updated = set(update_columns)
    else:
        updated = set(non_keys) - set(exclude_columns or ())
    t = target.select(*[F.col(c).alias(f"t_{c}") for c in target.columns], F.lit(True).alias("_in_t"))
    b = batch.select(*[F.col(c).alias(f"b_{c}") for c in target.columns], F.lit(True).alias("_in_b"))
    cond = None
    for k in keys:
        c = t[f"t_{k}"].eqNullSafe(b[f"b_{k}"])
        cond = c if cond is None else cond & c
    j = t.join(b, cond, "full_outer")
    in_t = F.coalesce(F.col("_in_t"), F.lit(False))
    in_b = F.coalesce(F.col("_in_b"), F.lit(False))
    out = []
    for c in target.columns:
        if c in keys:
            out.append(F.when(in_t, F.col(f"t_{c}")).otherwise(F.col(f"b_{c}")).alias(c))
        elif c in updated:
            out.append(F.when(in_b, F.col(f"b_{c}")).otherwise(F.col(f"t_{c}")).alias(c))
        else:
            out.append(F.when(in_t, F.col(f"t_{c}")).otherwise(F.col(f"b_{c}")).alias(c))
    return j.select(*out)


def merge_with_predicate(
    target: DataFrame | None, batch: DataFrame, keys: Sequence[str], eligible: Column
) -> DataFrame:
    """Upsert where only target rows meeting ``eligible`` can match.

    A batch key found only in ineligible rows is inserted as an extra row and
    the old rows stay: bounding the matched part bounds the rewrite.
    """
    if target is None:
        return batch
    flagged = target.withColumn("_eligible", F.coalesce(eligible, F.lit(False)))
    open_part = flagged.where("_eligible").drop("_eligible")
    closed_part = flagged.where(~F.col("_eligible")).drop("_eligible")
    return closed_part.unionByName(merge(open_part, batch, keys))


def delete_insert(target: DataFrame | None, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Delete target rows whose key is in the batch, then insert the whole batch.

    NULL keys delete nothing; batch rows are inserted as they are. Rerunning
    a batch is idempotent except for its NULL-key rows, which are inserted
    again.
    """
    if target is None:
        return batch
    batch_keys = batch.select(*keys).where(
        F.greatest(*[F.col(k).isNotNull() for k in keys]) if len(keys) > 1 else F.col(keys[0]).isNotNull()
    ).distinct()
    kept = target.join(batch_keys, [target[k] == batch_keys[k] for k in keys], "left_anti")
    return kept.unionByName(batch)


def insert_overwrite(target: DataFrame | None, batch: DataFrame, partition_col: str) -> DataFrame:
    """Replace the partitions present in the batch; other partitions stay."""
    if target is None:
        return batch
    present = batch.select(partition_col).distinct()
    kept = target.join(present, target[partition_col].eqNullSafe(present[partition_col]), "left_anti")
    return kept.unionByName(batch)


def reconcile_schema(target_columns: Sequence[tuple[str, str]], batch: DataFrame, policy: str) -> tuple[DataFrame, list[tuple[str, str]]]:
    """Apply an ``on_schema_change`` policy to a batch.

    ``target_columns`` is the target's ``(name, type)`` list. Returns the batch
    shaped for the target and the target's new column list:

    - ``ignore``: keep the target's columns; new batch columns are dropped,
      missing ones are NULL.
    - ``fail``: raise :class:`SchemaDriftError` on any difference.
    - ``append_new_columns``: add new columns to the target; missing ones are NULL.
    - ``sync_all_columns``: the target takes the batch's columns exactly.
    """
    target_names = [n for n, _ in target_columns]
    batch_types = dict(batch.dtypes)
    added = [(n, t) for n, t in batch.dtypes if n not in target_names]
    removed = [n for n in target_names if n not in batch_types]
    if policy == "fail" and (added or removed):
        raise SchemaDriftError(f"added {[n for n, _ in added]}, removed {removed}")
    if policy == "ignore" or policy == "fail":
        new_columns = list(target_columns)
    elif policy == "append_new_columns":
        new_columns = list(target_columns) + added
    elif policy == "sync_all_columns":
        new_columns = list(batch.dtypes)
    else:
        raise ValueError(f"unknown schema change policy {policy!r}")
    shaped = batch.select(
        *[
            (F.col(n) if n in batch_types else F.lit(None)).cast(t).alias(n)
            for n, t in new_columns
        ]
    )
    return shaped, new_columns


# -- backfills ------------------------------------------------------------------------
def with_run(source: DataFrame, loaded_at: str) -> DataFrame:
    """Tag each row with its run: the calendar date of its load time."""
    return source.withColumn(RUN, F.to_date(F.col(loaded_at)))


def accept_newer_than_max(runs: DataFrame, ts: str, valid: Column | None = None) -> DataFrame:
    """Rows a sequence of strict newer-than-max runs would load, in one pass.

    ``runs`` carries the ``_run`` tag. A valid row is loaded iff no valid row
    came in an earlier run, or its ``ts`` is greater than the greatest valid
    ``ts`` of the earlier runs. The per-run maxima form a table of one row per
    run, bounded by the number of runs, broadcast after a size check.
    """
    rows = runs if valid is None else runs.where(valid)
    per_run = rows.groupBy(RUN).agg(F.max(ts).alias("_run_max"))
    earlier = Window.orderBy(RUN).rowsBetween(Window.unboundedPreceding, -1)
    prior = per_run.select(F.col(RUN).alias("_pr"), F.max("_run_max").over(earlier).alias("_prior_max"))
    prior = checked_lookup(prior)
    joined = rows.join(prior, rows[RUN] == prior["_pr"], "left").drop("_pr")
    accepted = joined.where(F.col("_prior_max").isNull() | (F.col(ts) > F.col("_prior_max")))
    return accepted.drop("_prior_max")


def backfill_merge(accepted: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Final target of a run-by-run merge: per key, the last run's greatest row."""
    from sparkmart.operators.relational import latest_per_key

    return latest_per_key(accepted, keys, [RUN, *order_by]).drop(RUN)


def backfill_merge_update_columns(
    accepted: DataFrame, keys: Sequence[str], order_by: Sequence[str], update_columns: Sequence[str]
) -> DataFrame:
    """Final target of run-by-run merges that update only ``update_columns`` on a match.

    Per key, the other columns come from the chosen row of the first run that
    carried the key, the updated columns from the chosen row of the last run.
    """
    from sparkmart.operators.relational import latest_per_key

    chosen = latest_per_key(accepted, [*keys, RUN], list(order_by))
    cols = [c for c in accepted.columns if c not in keys and c != RUN]
    first = F.struct(*[F.col(c) for c in cols])
    last = F.struct(*[F.col(c) for c in update_columns])
    folded = chosen.groupBy(*keys).agg(
        F.min_by(first, F.col(RUN)).alias("_first"), F.max_by(last, F.col(RUN)).alias("_last")
    )
    return folded.select(
        *keys,
        *[
            (F.col(f"_last.{c}") if c in update_columns else F.col(f"_first.{c}")).alias(c)
            for c in cols
        ],
    )


def backfill_merge_with_predicate(
    accepted: DataFrame, keys: Sequence[str], order_by: Sequence[str], ts: str, window_days: int
) -> DataFrame:
    """Final target of run-by-run merges where a target row matches only if
    ``ts >= run date - window_days``.

    Loaded times only grow, so only a key's most recent row can be eligible.
    That row is replaced at the key's next run iff it is still inside the
    window then; otherwise it stays beside the new one. Per key there is at
    most one row per run, so the window below is bounded by the run count.
    """
    from sparkmart.operators.relational import latest_per_key

    chosen = latest_per_key(accepted, [*keys, RUN], list(order_by))
    w = Window.partitionBy(*keys).orderBy(RUN)
    next_run = F.lead(RUN).over(w)
    cutoff = F.date_sub(next_run, window_days).cast("timestamp_ntz")
    survives = next_run.isNull() | (F.col(ts) < cutoff)
    return chosen.withColumn("_keep", survives).where("_keep").drop("_keep", RUN)


def backfill_delete_insert(runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Final target of run-by-run delete+insert: per key, all rows of its last run.

    Rows with a NULL key are never deleted and all stay.
    """
    last = runs.where(F.col(keys[0]).isNotNull()).groupBy(*keys).agg(F.max(RUN).alias("_last"))
    renamed = last.select(*[F.col(k).alias(f"_k_{k}") for k in keys], "_last")
    cond = [runs[k] == renamed[f"_k_{k}"] for k in keys]
    joined = runs.join(renamed, cond, "left")
    keep = F.col("_last").isNull() | (F.col(RUN) == F.col("_last"))
    return joined.where(keep).select(*[c for c in runs.columns if c != RUN])


def backfill_insert_overwrite(runs: DataFrame, partition_col: str) -> DataFrame:
    """Final target of run-by-run partition overwrites: per partition, the rows of
    the last run that delivered any row of it. The per-partition table is one
    row per partition value, checked before broadcast.
    """
    last = runs.groupBy(partition_col).agg(F.max(RUN).alias("_last"))
    last = checked_lookup(last.withColumnRenamed(partition_col, "_p"))
    joined = runs.join(last, runs[partition_col].eqNullSafe(last["_p"]), "inner")
    return joined.where(F.col(RUN) == F.col("_last")).select(*[c for c in runs.columns if c != RUN])


# -- daily job -------------------------------------------------------------------------
def rewrite_touched_partitions(
    warehouse, relation: str, batch: DataFrame, keys: Sequence[str], partition_col: str,
    combine: Callable[[DataFrame, DataFrame], DataFrame], matchable: Column | None = None,
) -> None:
    """Store ``combine(target, batch)``, rewriting only the partitions it can change.

    Those hold a key of the batch (among the ``matchable`` rows, if given) or
    receive a row of it; the files of all others stay as they are. A partition
    whose every row moves elsewhere is dropped before the write, so that a run
    repeated after a failure ends with the same table.
    """
    target = warehouse.read(relation)
    batch_keys = batch.select(*keys).distinct()
    candidates = (target if matchable is None else target.where(matchable)).select(*keys, partition_col)
    holding = candidates.join(batch_keys, _key_match(candidates, batch_keys, keys), "left_semi")

    def partitions(df: DataFrame) -> set:
        return {r[0] for r in df.select(partition_col).distinct().collect()}

    def within(values: set) -> DataFrame:
        known = F.col(partition_col).isin([v for v in values if v is not None])
        return target.where(known | F.col(partition_col).isNull() if None in values else known)

    touched = partitions(holding.select(partition_col).union(batch.select(partition_col)))
    if not touched:
        return
    emptied = touched - partitions(combine(within(touched), batch))
    for value in emptied:
        warehouse.drop_partition(relation, partition_col, value)
    warehouse.refresh(relation)
    target = warehouse.read(relation)
    new = combine(within(touched - emptied), batch)
    warehouse.insert_overwrite(new.hint("rebalance", F.col(partition_col)), relation)


def run_daily_load(
    warehouse,
    table: str,
    batch: DataFrame,
    strategy: str,
    keys: Sequence[str] = (),
    ts: str | None = None,
    partition_col: str | None = None,
    update_columns: Sequence[str] | None = None,
    eligible: Column | None = None,
    full_refresh: bool = False,
    order_by: Sequence[str] | None = None,
) -> str:
    """One incremental run against a stored table, written back.

    Strategies: ``append``, ``merge``, ``merge_update_columns``,
    ``merge_predicate``, ``delete_insert``, ``insert_overwrite``. A missing
    or empty target (or ``full_refresh``) is a first run. With ``ts`` set, the
    batch is first narrowed by the strict newer-than-max filter. Rerunning
    the same batch changes nothing. For the merge strategies each key keeps
    its greatest row by ``order_by`` (default ``ts``). With ``partition_col``
    only the partitions that the batch touches are rewritten.
    """
    relation = warehouse.relation(table)
    target = None if full_refresh or not warehouse.exists(relation) else warehouse.read(relation)
    if target is not None and ts is not None:
        batch = incremental_filter(batch, target, ts)
    if strategy in ("merge", "merge_update_columns", "merge_predicate") and ts is not None:
        batch = one_row_per_key(batch, keys, list(order_by or [ts]))
    combine = {
        "merge": lambda old, new: merge(old, new, keys),
        "merge_update_columns": lambda old, new: merge_update_columns(old, new, keys, update_columns),
        "merge_predicate": lambda old, new: merge_with_predicate(old, new, keys, eligible),
        "delete_insert": lambda old, new: delete_insert(old, new, keys),
    }
    partition_by = [partition_col] if partition_col else None
    if strategy not in (*combine, "append", "insert_overwrite"):
        raise ValueError(f"unknown strategy {strategy!r}")
    if target is None:
        return warehouse.replace(batch, relation, partition_by=partition_by)
    if strategy == "append":
        return warehouse.write(batch.select(*target.columns), relation, mode="append", partition_by=partition_by)
    if strategy == "insert_overwrite":
        warehouse.insert_overwrite(batch, relation)
    elif partition_col:
        rewrite_touched_partitions(warehouse, relation, batch, keys, partition_col, combine[strategy],
                                   eligible if strategy == "merge_predicate" else None)
    else:
        warehouse.replace(combine[strategy](target, batch), relation)
    return relation
