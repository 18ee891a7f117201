"""Properties on random feeds: backfills equal day-by-day replays; without late
versions the incremental upsert equals a full refresh."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sparkmart.operators import incremental as inc
from sparkmart.operators.relational import latest_per_key

BASE = dt.datetime(2024, 3, 1)
SCHEMA = "order_id bigint, status string, updated_at timestamp_ntz, _loaded_at timestamp_ntz"


@st.composite
def feeds(draw):
    # Made-up order versions: (key, status, minutes after base, load delay in hours).
    n = draw(st.integers(min_value=1, max_value=14))
    rows = []
    for _ in range(n):
        key = draw(st.one_of(st.none(), st.integers(1, 4)))
        status = draw(st.sampled_from(["NEW", "SHP", "DLV"]))
        minute = draw(st.integers(0, 4 * 24 * 60))
        delay = draw(st.integers(0, 60))
        t = BASE + dt.timedelta(minutes=minute)
        rows.append((key, status, t, t + dt.timedelta(hours=delay)))
    return rows


def replay(spark, feed, step):
    target = None
    for d in sorted({r[3].date() for r in feed}):
        batch = spark.createDataFrame([r for r in feed if r[3].date() == d], SCHEMA)
        target = step(target, batch, d)
        target = spark.createDataFrame(target.collect(), target.schema)
    return target


def rows(df):
    out = [tuple(r) for r in df.select("order_id", "status", "updated_at", "_loaded_at").collect()]
    return sorted(out, key=lambda r: tuple((v is None, v if v is not None else 0) for v in r))


def merge_step(target, batch, d):
    b = inc.incremental_filter(batch.where("order_id is not null"), target, "updated_at")
    return inc.merge(target, inc.one_row_per_key(b, ["order_id"], ["updated_at"]), ["order_id"])


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(feed=feeds())
def test_merge_backfill_equals_replay(spark, feed):
    df = spark.createDataFrame(feed, SCHEMA).where("order_id is not null")
    fast = inc.backfill_merge(inc.accept_newer_than_max(inc.with_run(df, "_loaded_at"), "updated_at"),
                              ["order_id"], ["updated_at"])
    keyed = [r for r in feed if r[0] is not None]
    if not keyed:
        assert fast.count() == 0
        return
    assert rows(fast) == rows(replay(spark, keyed, merge_step))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(feed=feeds())
def test_merge_predicate_backfill_equals_replay(spark, feed):
    keyed = [r for r in feed if r[0] is not None]
    if not keyed:
        return
    df = spark.createDataFrame(keyed, SCHEMA)

    def step(target, batch, d):
        b = inc.incremental_filter(batch, target, "updated_at")
        b = inc.one_row_per_key(b, ["order_id"], ["updated_at"])
        eligible = F.col("updated_at") >= F.lit(d - dt.timedelta(days=1)).cast("timestamp_ntz")
        return inc.merge_with_predicate(target, b, ["order_id"], eligible)

    fast = inc.backfill_merge_with_predicate(
        inc.accept_newer_than_max(inc.with_run(df, "_loaded_at"), "updated_at"),
        ["order_id"], ["updated_at"], "updated_at", 1)
    assert rows(fast) == rows(replay(spark, keyed, step))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(feed=feeds())
def test_upsert_equals_full_refresh_without_late_versions(spark, feed):
    # Load each version at its own time: nothing arrives late.
    on_time = [(k, s, t, t) for k, s, t, _ in feed if k is not None]
    if not on_time:
        return
    df = spark.createDataFrame(on_time, SCHEMA)
    incremental = inc.backfill_merge(inc.accept_newer_than_max(inc.with_run(df, "_loaded_at"), "updated_at"),
                                     ["order_id"], ["updated_at"])
    full = latest_per_key(df, ["order_id"], ["updated_at"])
    assert rows(incremental) == rows(full)
