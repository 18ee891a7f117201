"""Physical plans of the main jobs: no cartesian product, no nested-loop join,
no Python evaluation; seed lookups broadcast; filters reach the scan."""

import contextlib
import io

import pytest

from conftest import sf_dir
from sparkmart.operators import history
from sparkmart.operators import incremental as inc
from sparkmart.plans import analytics, loads, snapshots
from sparkmart.plans.shop import Shop
from sparkmart.sources.tables import Sources


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def events_backfill(spark, data):
    events = inc.with_run(Sources(spark, data)("raw_events"), "_loaded_at")
    accepted = inc.accept_newer_than_max(events, "event_timestamp", loads.valid_events())
    return inc.backfill_merge(accepted, ["event_id"], ["event_timestamp"])


BUILDERS = {
    "fct_orders": lambda spark, data: Shop(spark, data).fct_orders(),
    "dim_customers": lambda spark, data: Shop(spark, data).dim_customers(),
    "dim_products": lambda spark, data: Shop(spark, data).dim_products(),
    "events_backfill": events_backfill,
    "snapshot": lambda spark, data: history.snapshot_history(snapshots.extracts(spark, data), snapshots.KEY, snapshots.RUN, snapshots.RUN_TIME, snapshots.ATTRIBUTES, hard_deletes=True),
    "point_in_time": snapshots.orders_point_in_time_customer,
    "funnel": analytics.product_conversion_funnel,
    "cohorts": analytics.customer_cohort_retention,
}


@pytest.mark.parametrize("name", sorted(BUILDERS))
def test_plan_has_no_slow_operators(spark, name):
    text = plan_text(BUILDERS[name](spark, sf_dir("0.01")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in text, f"{name}: {bad}"


def test_seed_lookups_broadcast_and_filters_push_down(spark):
    text = plan_text(Shop(spark, sf_dir("0.01")).fct_orders())
    assert text.count("BroadcastHashJoin") >= 3
    assert "PushedFilters: [IsNotNull(order_id), IsNotNull(ordered_at)]" in text


def test_recent_events_scan_is_pruned(spark):
    text = plan_text(analytics.filter_recent_events(spark, sf_dir("0.01")))
    assert "ReadSchema: struct<event_id:bigint,user_id:bigint,event_type:string,event_timestamp:timestamp_ntz>" in text
    assert "GreaterThanOrEqual(event_timestamp" in text
