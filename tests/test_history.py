"""Type 2 snapshots: the one-pass history equals applying the extracts one by one."""

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from conftest import sf_dir
from sparkmart.operators import history as H
from sparkmart.plans import snapshots as S

ATTRS = ["name", "city", "updated_at"]


def replay(spark, extracts, attributes, strategy, hard_deletes, check_cols=None, key="id"):
    """Apply the extracts one run at a time with the per-run operator."""
    hist = None
    runs = sorted(extracts.select("run", "run_time").distinct().collect())
    for r in runs:
        batch = extracts.where(F.col("run") == r["run"]).select(key, *attributes)
        hist = H.snapshot_run(hist, batch, key, r["run_time"], attributes, strategy,
                              check_cols=check_cols, hard_deletes=hard_deletes)
        hist = spark.createDataFrame(hist.collect(), hist.schema)
    return hist


def as_set(df, cols):
    out = [tuple(r) for r in df.select(*cols).collect()]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


@pytest.fixture(scope="module")
def small_extracts(spark):
    t = dt.datetime
    # Made-up customer extracts for the test.
    rows = [
        # run 1
        (1, t(2024, 1, 7), 1, "ann", "paris", t(2024, 1, 1)),
        (1, t(2024, 1, 7), 2, "bob", None, t(2024, 1, 2)),
        (1, t(2024, 1, 7), 3, "cid", "rome", t(2024, 1, 3)),
        # run 2: ann moves (newer time), bob changes city but keeps his time, cid vanishes
        (2, t(2024, 1, 14), 1, "ann", "lyon", t(2024, 1, 10)),
        (2, t(2024, 1, 14), 2, "bob", "oslo", t(2024, 1, 2)),
        # run 3: cid returns unchanged, ann's time moves without a change, dan is new
        (3, t(2024, 1, 21), 1, "ann", "lyon", t(2024, 1, 15)),
        (3, t(2024, 1, 21), 2, "bob", "oslo", t(2024, 1, 2)),
        (3, t(2024, 1, 21), 3, "cid", "rome", t(2024, 1, 3)),
        (3, t(2024, 1, 21), 4, "dan", "nice", t(2024, 1, 20)),
        # run 4: bob vanishes for good
        (4, t(2024, 1, 28), 1, "ann", "lyon", t(2024, 1, 15)),
        (4, t(2024, 1, 28), 3, "cid", "Rome", t(2024, 1, 25)),
        (4, t(2024, 1, 28), 4, "dan", "nice", t(2024, 1, 20)),
    ]
    return spark.createDataFrame(
        rows, "run int, run_time timestamp_ntz, id bigint, name string, city string, updated_at timestamp_ntz"
    )


@pytest.mark.parametrize("strategy,hard", [("timestamp", False), ("timestamp", True), ("check", False), ("check", True)])
def test_one_pass_equals_replay_small(spark, small_extracts, strategy, hard):
    check = ["name", "city"] if strategy == "check" else None
    fast = H.snapshot_history(small_extracts, "id", "run", "run_time", ATTRS, strategy,
                              check_cols=check, hard_deletes=hard)
    slow = replay(spark, small_extracts, ATTRS, strategy, hard, check)
    cols = ["scd_id", "id", "name", "city", "updated_at", "valid_from", "valid_to"]
    assert as_set(fast, cols) == as_set(slow, cols)


def test_hard_deletes_close_and_reopen(spark, small_extracts):
    hist = H.snapshot_history(small_extracts, "id", "run", "run_time", ATTRS, "timestamp", hard_deletes=True)
    cid = sorted((r["valid_from"], r["valid_to"]) for r in hist.where("id = 3").collect())
    # closed when missing from run 2, reopened at its last close on return, then a newer version
    assert cid[0] == (dt.datetime(2024, 1, 3), dt.datetime(2024, 1, 14))
    assert cid[1] == (dt.datetime(2024, 1, 14), dt.datetime(2024, 1, 25))
    assert cid[2] == (dt.datetime(2024, 1, 25), None)
    bob = hist.where("id = 2 and valid_to is null").count()
    assert bob == 0


def _crm(spark, data):
    ext = S.extracts(spark, data).withColumnRenamed("extract_id", "run").withColumnRenamed(
        "extracted_at", "run_time").withColumnRenamed("customer_id", "id")
    return ext


@pytest.mark.parametrize("strategy,hard", [("timestamp", False), ("timestamp", True), ("check", False)])
def test_one_pass_equals_replay_on_crm_extracts(spark, strategy, hard):
    ext = _crm(spark, sf_dir("0.001"))
    attrs = S.ATTRIBUTES
    check = S.WATCHED if strategy == "check" else None
    fast = H.snapshot_history(ext, "id", "run", "run_time", attrs, strategy, check_cols=check, hard_deletes=hard)
    slow = replay(spark, ext, attrs, strategy, hard, check)
    cols = ["scd_id", "id", *attrs, "valid_from", "valid_to"]
    assert as_set(fast, cols) == as_set(slow, cols)


def test_snapshot_laws(spark):
    hist = S.customer_snapshot_hard_deletes(spark, sf_dir("0.01"))
    assert hist.groupBy("customer_id").agg(F.count_if(F.col("valid_to").isNull()).alias("o")).where("o > 1").count() == 0
    a, b = hist.alias("a"), hist.alias("b")
    overlap = a.join(b, (F.col("a.customer_id") == F.col("b.customer_id")) & (F.col("a.scd_id") != F.col("b.scd_id"))
                     & (F.col("a.valid_from") < F.coalesce(F.col("b.valid_to"), F.lit(dt.datetime(9999, 1, 1))))
                     & (F.col("b.valid_from") < F.coalesce(F.col("a.valid_to"), F.lit(dt.datetime(9999, 1, 1)))))
    assert overlap.count() == 0
    assert hist.select("scd_id").distinct().count() == hist.count()


@pytest.mark.parametrize("strategy,hard", [("timestamp", False), ("timestamp", True), ("check", False)])
def test_rerunning_an_extract_changes_nothing(spark, small_extracts, strategy, hard):
    check = ["name", "city"] if strategy == "check" else None
    once = replay(spark, small_extracts, ATTRS, strategy, hard, check)
    hist = None
    for r in sorted(small_extracts.select("run", "run_time").distinct().collect()):
        batch = small_extracts.where(F.col("run") == r["run"]).select("id", *ATTRS)
        for _ in range(2):
            hist = H.snapshot_run(hist, batch, "id", r["run_time"], ATTRS, strategy,
                                  check_cols=check, hard_deletes=hard)
            hist = spark.createDataFrame(hist.collect(), hist.schema)
    cols = ["scd_id", "id", "name", "city", "updated_at", "valid_from", "valid_to"]
    assert as_set(hist, cols) == as_set(once, cols)


def test_point_in_time_join_keeps_every_order(spark):
    data = sf_dir("0.01")
    joined = S.orders_point_in_time_customer(spark, data)
    from sparkmart.plans.shop import Shop

    assert joined.count() == Shop(spark, data).stg_orders().count()
    assert joined.select("order_id").distinct().count() == joined.count()


@st.composite
def random_extracts(draw):
    # Made-up extracts: which customers appear in which run, with what city and change time.
    rows = []
    for run in range(1, draw(st.integers(2, 5)) + 1):
        run_time = dt.datetime(2024, 1, 1) + dt.timedelta(days=7 * run)
        for cid in range(1, 4):
            if draw(st.booleans()):
                city = draw(st.sampled_from(["paris", "lyon", None]))
                updated = dt.datetime(2024, 1, 1) + dt.timedelta(days=draw(st.integers(0, 7 * run)))
                rows.append((run, run_time, cid, "n", city, updated))
    return rows


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=random_extracts(), hard=st.booleans(), strategy=st.sampled_from(["timestamp", "check"]))
def test_one_pass_equals_replay_random(spark, rows, hard, strategy):
    if not rows:
        return
    extracts = spark.createDataFrame(
        rows, "run int, run_time timestamp_ntz, id bigint, name string, city string, updated_at timestamp_ntz")
    check = ["name", "city"] if strategy == "check" else None
    fast = H.snapshot_history(extracts, "id", "run", "run_time", ATTRS, strategy, check_cols=check, hard_deletes=hard)
    slow = replay(spark, extracts, ATTRS, strategy, hard, check)
    cols = ["id", "name", "city", "updated_at", "valid_from", "valid_to"]
    assert as_set(fast, cols) == as_set(slow, cols)
