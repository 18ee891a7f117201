"""Incremental load jobs on the event stream and the order feed.

Every job replays the landing history as daily runs, one run per calendar
date of ``_loaded_at``, starting from an empty target. The history is
computed in one pass with the backfill operators (equal to running the days
one by one) and written as the target table; :func:`daily_run` is the job a
scheduler calls for one new day against the stored table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.functions.dates import as_timestamp
from sparkmart.functions.json import flatten_json
from sparkmart.operators import incremental as inc
from sparkmart.operators.maintenance import write_partitioned
from sparkmart.operators.relational import latest_per_key
from sparkmart.sources.tables import Sources
from sparkmart.sources.warehouse import Warehouse

EVENT_COLUMNS = ["event_id", "user_id", "session_id", "event_type", "event_timestamp", "properties", "_loaded_at"]
ORDER_COLUMNS = [
    "order_id", "customer_id", "product_id", "quantity", "status_code", "payment_method_code",
    "order_total_cents", "discount_cents", "ordered_at", "shipped_at", "delivered_at", "updated_at",
    "_loaded_at",
]
LOADS_SCHEMA = "loads"
# The loaded tables are partitioned by month, so that a day's load rewrites few files.
MONTH = "_month"
MERGE_WINDOW_DAYS = 30
DAILY_RUN_DATE = dt.date(2024, 12, 31)
SCHEMA_DRIFT_CUTOFF = dt.datetime(2024, 10, 1)


def valid_events() -> F.Column:
    """An event loads only with a time that is set and not after its arrival."""
    return F.col("event_timestamp").isNotNull() & (F.col("event_timestamp") <= F.col("_loaded_at"))


def with_month(df: DataFrame, time: str) -> DataFrame:
    """Add the month of ``time`` as text; rows without a time have their own."""
    return df.withColumn(MONTH, F.coalesce(F.date_format(time, "yyyy-MM"), F.lit("none")))


def _store(spark: SparkSession, df: DataFrame, name: str, partition_by=None, spread_by=()) -> DataFrame:
    wh = Warehouse.for_session(spark)
    if partition_by:
        relation = write_partitioned(wh, df, name, partition_by, LOADS_SCHEMA, spread_by=spread_by)
    else:
        relation = wh.write(df, name, LOADS_SCHEMA)
    return wh.read(relation)


def _latest_run(runs: DataFrame):
    """The latest load date of a run-tagged source (a scalar)."""
    return runs.agg(F.max(inc.RUN)).first()[0]


def _history_then_latest_day(
    spark: SparkSession,
    runs: DataFrame,
    name: str,
    backfill,
    columns: list[str],
    strategy: str,
    partition_by: list[str] | None = None,
    spread_by=(),
    **options,
) -> DataFrame:
    """Backfill every load date but the latest in one pass, store the target,
    then apply the latest date as the stored daily run (written again).

    The result equals the one-pass backfill of all dates; the latest day
    goes through the same writer a scheduler calls every day.
    """
    latest = _latest_run(runs)
    earlier = runs.where(F.col(inc.RUN) < F.lit(latest)) if latest is not None else runs
    stored = _store(spark, backfill(earlier).select(*columns), name, partition_by, spread_by)
    if latest is None:
        return stored.drop(MONTH)
    wh = Warehouse.for_session(spark)
    batch = runs.where(F.col(inc.RUN) == F.lit(latest)).select(*columns)
    relation = wh.relation(name, LOADS_SCHEMA)
    partition_col = partition_by[0] if partition_by else None
    inc.run_daily_load(wh, relation, batch, strategy, partition_col=partition_col, **options)
    return wh.read(relation).drop(MONTH)


def _event_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return inc.with_run(Sources(spark, data_dir)("raw_events"), "_loaded_at")


def events_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily loads of events newer than the loaded maximum, merged on event_id."""
    runs = with_month(_event_runs(spark, data_dir).where(valid_events()), "event_timestamp")

    def backfill(r):
        accepted = inc.accept_newer_than_max(r, "event_timestamp")
        return inc.backfill_merge(accepted, ["event_id"], ["event_timestamp", "_loaded_at"])

    return _history_then_latest_day(spark, runs, "events_merged", backfill, [*EVENT_COLUMNS, MONTH], "merge",
                                    partition_by=[MONTH], spread_by=["event_id"],
                                    keys=["event_id"], ts="event_timestamp",
                                    order_by=["event_timestamp", "_loaded_at"])


def events_incremental_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily appends of events newer than the loaded maximum, without key matching."""
    runs = _event_runs(spark, data_dir).where(valid_events())
    return _history_then_latest_day(
        spark, runs, "events_appended", lambda r: inc.accept_newer_than_max(r, "event_timestamp"),
        EVENT_COLUMNS, "append", ts="event_timestamp",
    )


def _order_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = Sources(spark, data_dir)("raw_orders").where(F.col("order_id").isNotNull())
    return inc.with_run(with_month(orders, "ordered_at"), "_loaded_at")


def orders_incremental_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily merge of the order feed into current orders, filtered on updated_at."""
    def backfill(r):
        return inc.backfill_merge(inc.accept_newer_than_max(r, "updated_at"), ["order_id"], ["updated_at"])

    return _history_then_latest_day(spark, _order_runs(spark, data_dir), "orders_current", backfill,
                                    [*ORDER_COLUMNS, MONTH], "merge", partition_by=[MONTH], spread_by=["order_id"],
                                    keys=["order_id"], ts="updated_at")


def orders_daily_run(spark: SparkSession, data_dir: str, run_date: dt.date = DAILY_RUN_DATE) -> DataFrame:
    """Apply one day's load to the stored orders, twice, and compare the table with a backfill.

    The stored table holds the loads before ``run_date``; later ones have not arrived.
    Returns the table with what the day did to each order: ``inserted``, ``updated`` or
    ``unchanged``. Raises if the table differs from the backfill up to ``run_date``.
    """
    wh = Warehouse.for_session(spark)
    runs = _order_runs(spark, data_dir)
    day = F.lit(run_date)

    def backfill(r):
        return inc.backfill_merge(inc.accept_newer_than_max(r, "updated_at"), ["order_id"], ["updated_at"])

    columns = [*ORDER_COLUMNS, MONTH]
    relation = write_partitioned(wh, backfill(runs.where(F.col(inc.RUN) < day)).select(*columns), "orders_daily", [MONTH], LOADS_SCHEMA, spread_by=["order_id"])
    batch = runs.where(F.col(inc.RUN) == day).select(*columns)
    known = wh.read(relation).select("order_id").join(batch.select("order_id").distinct(), "order_id", "left_semi")
    known = wh.read(wh.write(known.select(F.col("order_id").alias("known_id")), "orders_daily_known", LOADS_SCHEMA))
    for _ in range(2):
        inc.run_daily_load(wh, relation, batch, "merge", keys=["order_id"], ts="updated_at", partition_col=MONTH)

    stored = wh.read(relation)
    version = ["order_id", "updated_at"]
    expected = backfill(runs.where(F.col(inc.RUN) <= day)).select(*version)
    found = stored.select(*version)
    if found.exceptAll(expected).unionAll(expected.exceptAll(found)).take(1):
        raise ValueError(f"the stored orders differ from the backfill up to {run_date}")
    loaded_today = F.to_date("_loaded_at") == day
    change = F.when(loaded_today & F.col("known_id").isNull(), "inserted").when(loaded_today, "updated").otherwise("unchanged")
    return stored.join(known, F.col("order_id") == F.col("known_id"), "left").select(*ORDER_COLUMNS, change.alias("change"))


def orders_merge_update_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily order merge that updates only status and update time on a match."""
    updated = ["status_code", "updated_at"]

    def backfill(r):
        accepted = inc.accept_newer_than_max(r, "updated_at")
        return inc.backfill_merge_update_columns(accepted, ["order_id"], ["updated_at"], updated)

    return _history_then_latest_day(spark, _order_runs(spark, data_dir), "orders_status_tracked", backfill,
                                    [*ORDER_COLUMNS, MONTH], "merge_update_columns", partition_by=[MONTH], spread_by=["order_id"],
                                    keys=["order_id"], ts="updated_at",
                                    update_columns=updated)


def orders_merge_predicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily order merge where only target rows updated in the last 30 days can match."""
    runs = _order_runs(spark, data_dir)

    def backfill(r):
        accepted = inc.accept_newer_than_max(r, "updated_at")
        return inc.backfill_merge_with_predicate(accepted, ["order_id"], ["updated_at"], "updated_at",
                                                 MERGE_WINDOW_DAYS)

    latest = _latest_run(runs)
    window_start = F.date_sub(F.lit(latest), MERGE_WINDOW_DAYS).cast("timestamp_ntz") if latest else F.lit(None)
    return _history_then_latest_day(spark, runs, "orders_recent_merge", backfill, [*ORDER_COLUMNS, MONTH],
                                    "merge_predicate", partition_by=[MONTH], spread_by=["order_id"],
                                    keys=["order_id"], ts="updated_at",
                                    eligible=F.col("updated_at") >= window_start)


def orders_delete_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily delete+insert by order_id, without a newer-than filter."""
    runs = inc.with_run(with_month(Sources(spark, data_dir)("raw_orders"), "ordered_at"), "_loaded_at")
    return _history_then_latest_day(
        spark, runs, "orders_delete_insert", lambda r: inc.backfill_delete_insert(r, ["order_id"]),
        [*ORDER_COLUMNS, MONTH], "delete_insert", partition_by=[MONTH], spread_by=["order_id"], keys=["order_id"],
    )


def events_insert_overwrite_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily loads that replace only the event-date partitions present in each batch."""
    events = Sources(spark, data_dir)("raw_events").withColumn("event_date", F.to_date("event_timestamp"))
    runs = inc.with_run(events, "_loaded_at")
    return _history_then_latest_day(
        spark, runs, "events_by_day", lambda r: inc.backfill_insert_overwrite(r, "event_date"),
        [*EVENT_COLUMNS, "event_date"], "insert_overwrite", partition_by=["event_date"], spread_by=["event_id"],
    )


def orders_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discard the incremental orders table and rebuild it from the whole feed."""
    orders = Sources(spark, data_dir)("raw_orders").where(F.col("order_id").isNotNull())
    final = latest_per_key(orders, ["order_id"], ["updated_at"])
    return _store(spark, final.select(*ORDER_COLUMNS), "orders_current_full")


def append_with_schema_policy(wh: Warehouse, relation: str, batch: DataFrame, policy: str) -> None:
    """Append ``batch`` to a stored table under an ``on_schema_change`` policy.

    New columns are added to the stored table (``ALTER TABLE ... ADD COLUMNS``)
    before the append; under ``fail`` a drift raises and nothing is written.
    """
    target = wh.read(relation)
    shaped, columns = inc.reconcile_schema(target.dtypes, batch, policy)
    added = [(n, t) for n, t in columns if n not in target.columns]
    if policy == "sync_all_columns":
        wh.replace(inc.reconcile_schema(columns, target, "ignore")[0].unionByName(shaped), relation)
        return
    if added:
        spec = ", ".join(f"`{n}` {t}" for n, t in added)
        wh.spark.sql(f"ALTER TABLE {relation} ADD COLUMNS ({spec})")
    shaped.select(*wh.read(relation).columns).write.insertInto(relation)


def events_schema_evolution(spark: SparkSession, data_dir: str, policy: str = "append_new_columns") -> DataFrame:
    """Append a drifted event batch (properties gone, device_os new) to an older target."""
    events = Sources(spark, data_dir)("raw_events")
    cutoff = as_timestamp(SCHEMA_DRIFT_CUTOFF)
    target = events.where(F.col("_loaded_at") < cutoff).select(
        "event_id", "user_id", "event_type", "event_timestamp", "properties"
    )
    device = flatten_json("properties", {"device_os": ("device.os", "string")})
    batch = events.where(F.col("_loaded_at") >= cutoff).select(
        "event_id", "user_id", "event_type", "event_timestamp", device["device_os"].alias("device_os")
    )
    wh = Warehouse.for_session(spark)
    relation = wh.write(target, "events_drift", LOADS_SCHEMA)
    append_with_schema_policy(wh, relation, batch, policy)
    return wh.read(relation)


def daily_run(spark: SparkSession, data_dir: str, table: str, strategy: str, run_date: dt.date, **options) -> str:
    """Run one day's incremental load of ``raw_events`` or ``raw_orders`` into ``table``.

    The batch is the source rows loaded on ``run_date``.
    """
    source = options.pop("source", "raw_events")
    rows = Sources(spark, data_dir)(source).where(F.to_date("_loaded_at") == F.lit(run_date))
    if source == "raw_events":
        rows = rows.where(valid_events())
    else:
        rows = rows.where(F.col("order_id").isNotNull())
    wh = Warehouse.for_session(spark)
    return inc.run_daily_load(wh, wh.relation(table, LOADS_SCHEMA), rows, strategy, **options)
