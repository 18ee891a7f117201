"""Run audit log: start and end events appended as runs happen, folded per run.

Parquet has no UPDATE, so a run is recorded as two appended events (start,
end) and folded into one row per run by an aggregate when read.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from sparkmart.functions.dates import as_timestamp, seconds_between

RUN_LOG_SCHEMA = (
    "run_id string, target_name string, node_name string, phase string, logged_at timestamp_ntz, "
    "status string, rows_affected bigint, models_run int, models_failed int, tests_passed int, "
    "tests_failed int"
)


def new_run_id() -> str:
    return "run_" + uuid.uuid4().hex[:16]


def event(
    warehouse,
    run_id: str,
    phase: str,
    node_name: str | None = None,
    status: str | None = None,
    rows_affected: int | None = None,
    models_run: int | None = None,
    models_failed: int | None = None,
    tests_passed: int | None = None,
    tests_failed: int | None = None,
) -> tuple:
    """A start or end event of a run (``node_name`` None) or of a model, as of now."""
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return (run_id, warehouse.target, node_name, phase, now, status, rows_affected, models_run, models_failed, tests_passed, tests_failed)


def log_events(warehouse, events: list[tuple], table: str = "run_log", custom_schema: str | None = "audit") -> None:
    warehouse.write(warehouse.spark.createDataFrame(events, RUN_LOG_SCHEMA), table, custom_schema, mode="append")


def log_event(warehouse, run_id: str, phase: str, *, table: str = "run_log", custom_schema: str | None = "audit", **details) -> None:
    """Append one event to the run log; ``details`` as in :func:`event`."""
    log_events(warehouse, [event(warehouse, run_id, phase, **details)], table, custom_schema)


def observed_write(warehouse, df: DataFrame, name: str, custom_schema: str | None = None, **measures: Column) -> tuple[str, dict]:
    """Write a table and measure it on the way: its name, and ``rows`` with each aggregate of ``measures``.

    The figures come from the write itself; the table is not read again.
    """
    seen = Observation()
    measured = df.observe(seen, F.count(F.lit(1)).alias("rows"), *[m.alias(n) for n, m in measures.items()])
    relation = warehouse.write(measured, name, custom_schema)
    return relation, {"rows": 0, **seen.get}


class ModelLog:
    """Writes the models of one run and logs the start and end of each, with its rows.

    The end of a model and the start of the next are one append. A model that fails is logged as an error.
    """

    def __init__(self, warehouse, run_id: str):
        self.warehouse, self.run_id, self.rows, self._ended = warehouse, run_id, {}, []

    def write(self, df: DataFrame, name: str, custom_schema: str | None = None) -> str:
        log_events(self.warehouse, [*self._ended, event(self.warehouse, self.run_id, "start", name)])
        self._ended = []
        try:
            relation, measured = observed_write(self.warehouse, df, name, custom_schema)
        except Exception:
            self._ended = [event(self.warehouse, self.run_id, "end", name, "error")]
            raise
        self.rows[name] = measured["rows"]
        self._ended = [event(self.warehouse, self.run_id, "end", name, "success", measured["rows"])]
        return relation

    def close(self, status: str, **details) -> None:
        """Log the end of the last model and of the run."""
        log_events(self.warehouse, [*self._ended, event(self.warehouse, self.run_id, "end", status=status, **details)])


def fold_runs(run_log: DataFrame) -> DataFrame:
    """One row per run from the run-level events (``node_name`` NULL), copies collapsed.

    status is the end event's, or ``incomplete`` without one; the counts come
    from the end event; ``duration_seconds`` needs both events.
    """
    runs = run_log.where(F.col("node_name").isNull()).dropDuplicates()
    is_start = F.col("phase") == "start"
    is_end = F.col("phase") == "end"
    end_row = F.struct("logged_at", "status", "models_run", "models_failed", "tests_passed", "tests_failed")
    folded = runs.groupBy("run_id").agg(
        F.first("target_name", ignorenulls=True).alias("target_name"),
        F.min(F.when(is_start, F.col("logged_at"))).alias("started_at"),
        F.max_by(F.when(is_end, end_row), F.when(is_end, F.col("logged_at"))).alias("_end"),
    )
    return folded.select(
        "run_id",
        "target_name",
        "started_at",
        F.col("_end.logged_at").alias("completed_at"),
        F.coalesce(F.col("_end.status"), F.when(F.col("_end").isNull(), F.lit("incomplete"))).alias("status"),
        F.col("_end.models_run").alias("models_run"),
        F.col("_end.models_failed").alias("models_failed"),
        F.col("_end.tests_passed").alias("tests_passed"),
        F.col("_end.tests_failed").alias("tests_failed"),
        seconds_between("started_at", F.col("_end.logged_at")).alias("duration_seconds"),
    )


def daily_run_history(runs: DataFrame, as_of: dt.datetime, days: int = 30) -> DataFrame:
    """Runs, mean minutes, failed runs and failed tests per day over the last ``days``."""
    start = as_of - dt.timedelta(days=days)
    recent = runs.where(
        (F.col("started_at") >= as_timestamp(start)) & (F.col("started_at") < as_timestamp(as_of))
    )
    return recent.groupBy(F.to_date("started_at").alias("run_date")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.avg(F.col("duration_seconds") / 60.0).alias("avg_minutes"),
        F.count_if(F.col("status").isin("error", "incomplete")).alias("failed_runs"),
        F.coalesce(F.sum("tests_failed"), F.lit(0)).cast("bigint").alias("tests_failed"),
    )
