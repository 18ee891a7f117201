"""Daily jobs on stored tables that must take late rows: the event ledger and the history of order lines.

Each job brings its tables up to the last date but one in one pass and then runs the
last date the way a scheduler runs every day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.operators import ledger
from sparkmart.operators.version_store import VersionStore, versions_of_runs
from sparkmart.plans.loads import EVENT_COLUMNS, LOADS_SCHEMA, valid_events
from sparkmart.sources.tables import Sources
from sparkmart.sources.warehouse import Warehouse

LATE_DAYS = 3
LINE_KEYS = ["order_id", "line_number"]
LINE_VALUES = ["product_id", "quantity", "unit_price_cents", "is_removed"]


def _by_load_date(spark: SparkSession, data_dir: str, table: str):
    rows = Sources(spark, data_dir)(table).withColumn(ledger.LOAD_DATE, F.to_date("_loaded_at")).where(F.col(ledger.LOAD_DATE).isNotNull())
    return rows, rows.agg(F.max(ledger.LOAD_DATE)).first()[0]


def events_late_arrival_load(spark: SparkSession, data_dir: str, late_days: int = LATE_DAYS) -> DataFrame:
    """Load events day by day, late ones within ``late_days`` included; returns the ledger of the runs."""
    wh = Warehouse.for_session(spark)
    rows, last = _by_load_date(spark, data_dir, "raw_events")
    is_last = F.col(ledger.LOAD_DATE) == F.lit(last)
    rule = {"key": "event_id", "time": "event_timestamp", "valid": valid_events(), "late_days": late_days}
    events, runs = ledger.load_history(rows.where(~is_last).select(*EVENT_COLUMNS, ledger.LOAD_DATE), **rule)
    events_table = wh.write(events.hint("rebalance", F.col(ledger.LOAD_DATE)), "events_with_late", LOADS_SCHEMA, partition_by=[ledger.LOAD_DATE])
    ledger_table = wh.write(runs, "events_ledger", LOADS_SCHEMA)
    if last is not None:
        ledger.load_day(wh, events_table, ledger_table, rows.where(is_last).select(*EVENT_COLUMNS), last, **rule)
    return wh.read(ledger_table)


def order_line_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every order line, under the key of order and line number."""
    rows, last = _by_load_date(spark, data_dir, "raw_order_line_changes")
    rows = rows.select(*LINE_KEYS, *LINE_VALUES, "updated_at", ledger.LOAD_DATE)
    is_last = F.col(ledger.LOAD_DATE) == F.lit(last)
    store = VersionStore(Warehouse.for_session(spark), "order_lines_history", LINE_KEYS, LOADS_SCHEMA)
    store.create(versions_of_runs(rows.where(~is_last), LINE_KEYS, ledger.LOAD_DATE, "updated_at"))
    if last is not None:
        store.apply(rows.where(is_last).drop(ledger.LOAD_DATE), last, "updated_at")
    return store.history().select(*LINE_KEYS, *LINE_VALUES, "valid_from", "valid_to")
