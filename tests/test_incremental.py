"""Incremental strategies: each one-pass backfill equals replaying the daily runs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sparkmart.operators import incremental as inc

T = dt.datetime


@pytest.fixture(scope="module")
def feed(spark):
    # Made-up order feed: versions, a late version, copies, a NULL key, ties.
    rows = [
        (1, "NEW", T(2024, 1, 1, 9), T(2024, 1, 1, 10)),
        (2, "NEW", T(2024, 1, 1, 11), T(2024, 1, 1, 12)),
        (2, "NEW", T(2024, 1, 1, 11), T(2024, 1, 1, 12)),
        (None, "NEW", T(2024, 1, 1, 13), T(2024, 1, 1, 14)),
        (1, "SHP", T(2024, 1, 2, 9), T(2024, 1, 2, 10)),
        (3, "NEW", T(2024, 1, 2, 8), T(2024, 1, 2, 9)),
        (2, "SHP", T(2024, 1, 1, 20), T(2024, 1, 3, 1)),   # late: older than the day-2 maximum
        (1, "DLV", T(2024, 2, 20, 9), T(2024, 2, 20, 10)),
        (3, "SHP", T(2024, 3, 30, 9), T(2024, 3, 30, 10)),  # day 3 row is old by then
        (4, "NEW", T(2024, 3, 30, 9), T(2024, 3, 30, 11)),
    ]
    df = spark.createDataFrame(rows, "order_id bigint, status string, updated_at timestamp_ntz, _loaded_at timestamp_ntz")
    return df


def replay(spark, feed, step):
    target = None
    days = sorted(r[0] for r in feed.select(F.to_date("_loaded_at")).distinct().collect())
    for d in days:
        batch = feed.where(F.to_date("_loaded_at") == F.lit(d))
        target = step(target, batch, d)
        target = spark.createDataFrame(target.collect(), target.schema)
    return target


def rows(df):
    out = [tuple(r) for r in df.select("order_id", "status", "updated_at", "_loaded_at").collect()]
    return sorted(out, key=lambda r: tuple((v is None, v if v is not None else 0) for v in r))


def keyed(feed):
    return feed.where(F.col("order_id").isNotNull())


def test_merge_backfill_equals_replay(spark, feed):
    def step(target, batch, d):
        b = inc.incremental_filter(keyed(batch), target, "updated_at")
        b = inc.one_row_per_key(b, ["order_id"], ["updated_at"])
        return inc.merge(target, b, ["order_id"])

    runs = inc.with_run(keyed(feed), "_loaded_at")
    fast = inc.backfill_merge(inc.accept_newer_than_max(runs, "updated_at"), ["order_id"], ["updated_at"])
    assert rows(fast) == rows(replay(spark, feed, step))


def test_append_backfill_equals_replay(spark, feed):
    def step(target, batch, d):
        return inc.append(target, inc.incremental_filter(keyed(batch), target, "updated_at"))

    runs = inc.with_run(keyed(feed), "_loaded_at")
    fast = inc.accept_newer_than_max(runs, "updated_at").drop(inc.RUN)
    assert rows(fast) == rows(replay(spark, feed, step))


def test_merge_update_columns_backfill_equals_replay(spark, feed):
    def step(target, batch, d):
        b = inc.incremental_filter(keyed(batch), target, "updated_at")
        b = inc.one_row_per_key(b, ["order_id"], ["updated_at"])
        return inc.merge_update_columns(target, b, ["order_id"], ["status", "updated_at"])

    runs = inc.with_run(keyed(feed), "_loaded_at")
    fast = inc.backfill_merge_update_columns(
        inc.accept_newer_than_max(runs, "updated_at"), ["order_id"], ["updated_at"], ["status", "updated_at"])
    assert rows(fast) == rows(replay(spark, feed, step))


def test_merge_predicate_backfill_equals_replay(spark, feed):
    def step(target, batch, d):
        b = inc.incremental_filter(keyed(batch), target, "updated_at")
        b = inc.one_row_per_key(b, ["order_id"], ["updated_at"])
        eligible = F.col("updated_at") >= F.lit(d - dt.timedelta(days=30)).cast("timestamp_ntz")
        return inc.merge_with_predicate(target, b, ["order_id"], eligible)

    runs = inc.with_run(keyed(feed), "_loaded_at")
    fast = inc.backfill_merge_with_predicate(
        inc.accept_newer_than_max(runs, "updated_at"), ["order_id"], ["updated_at"], "updated_at", 30)
    slow = replay(spark, feed, step)
    assert rows(fast) == rows(slow)
    assert slow.where("order_id = 1").count() == 2  # the day-2 row was outside the window on 2024-02-20


def test_delete_insert_backfill_equals_replay(spark, feed):
    def step(target, batch, d):
        return inc.delete_insert(target, batch, ["order_id"])

    fast = inc.backfill_delete_insert(inc.with_run(feed, "_loaded_at"), ["order_id"])
    assert rows(fast) == rows(replay(spark, feed, step))


def test_insert_overwrite_backfill_equals_replay(spark, feed):
    dated = feed.withColumn("d", F.to_date("updated_at"))

    def step(target, batch, d):
        return inc.insert_overwrite(target, batch, "d")

    fast = inc.backfill_insert_overwrite(inc.with_run(dated, "_loaded_at"), "d")
    assert rows(fast) == rows(replay(spark, dated, step))


def test_schema_policies(spark):
    batch = spark.createDataFrame([(1, "x")], "id bigint, extra string")
    target_cols = [("id", "bigint"), ("old", "string")]
    with pytest.raises(inc.SchemaDriftError):
        inc.reconcile_schema(target_cols, batch, "fail")
    shaped, cols = inc.reconcile_schema(target_cols, batch, "append_new_columns")
    assert [c for c, _ in cols] == ["id", "old", "extra"]
    assert shaped.first()["old"] is None
    shaped, cols = inc.reconcile_schema(target_cols, batch, "ignore")
    assert shaped.columns == ["id", "old"]
    shaped, cols = inc.reconcile_schema(target_cols, batch, "sync_all_columns")
    assert shaped.columns == ["id", "extra"]


def test_rerun_of_a_day_changes_nothing(spark, feed):
    first = keyed(feed).where(F.to_date("_loaded_at") == F.lit(dt.date(2024, 1, 1)))
    target = inc.merge(None, inc.one_row_per_key(first, ["order_id"], ["updated_at"]), ["order_id"])
    target = spark.createDataFrame(target.collect(), target.schema)
    again = inc.incremental_filter(first, target, "updated_at")
    assert again.count() == 0
