"""The stored daily job: day-by-day runs against catalog tables equal the backfill,
and rerunning a day changes nothing."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from sparkmart.operators import incremental as inc
from sparkmart.sources.warehouse import Warehouse

T = dt.datetime


@pytest.fixture(scope="module")
def feed(spark):
    # Made-up order feed with versions, a late version, copies and a NULL key.
    rows = [
        (1, "NEW", T(2024, 1, 1, 9), T(2024, 1, 1, 10)),
        (2, "NEW", T(2024, 1, 1, 11), T(2024, 1, 1, 12)),
        (2, "NEW", T(2024, 1, 1, 11), T(2024, 1, 1, 12)),
        (None, "NEW", T(2024, 1, 1, 13), T(2024, 1, 1, 14)),
        (1, "SHP", T(2024, 1, 2, 9), T(2024, 1, 2, 10)),
        (3, "NEW", T(2024, 1, 2, 8), T(2024, 1, 2, 9)),
        (2, "SHP", T(2024, 1, 1, 20), T(2024, 1, 3, 1)),
        (1, "DLV", T(2024, 2, 20, 9), T(2024, 2, 20, 10)),
        (4, "NEW", T(2024, 2, 20, 9), T(2024, 2, 20, 11)),
    ]
    return spark.createDataFrame(rows, "order_id bigint, status string, updated_at timestamp_ntz, _loaded_at timestamp_ntz")


@pytest.fixture()
def wh(spark):
    return Warehouse(spark, location_root=os.path.join(tempfile.mkdtemp(prefix="sparkmart-daily-"), "wh"))


def days(feed):
    return sorted(r[0] for r in feed.select(F.to_date("_loaded_at")).distinct().collect())


def rows(df):
    out = [tuple(r) for r in df.select("order_id", "status", "updated_at", "_loaded_at").collect()]
    return sorted(out, key=lambda r: tuple((v is None, v if v is not None else 0) for v in r))


def run_days(wh, feed, table, strategy, twice=True, **options):
    keyed = feed.where(F.col("order_id").isNotNull()) if strategy != "delete_insert" else feed
    for d in days(feed):
        batch = keyed.where(F.to_date("_loaded_at") == F.lit(d))
        for _ in range(2 if twice else 1):
            inc.run_daily_load(wh, table, batch, strategy, **options)
    return wh.read(table)


def test_daily_merge(spark, wh, feed):
    got = run_days(wh, feed, "t.merge", "merge", keys=["order_id"], ts="updated_at")
    runs = inc.with_run(feed.where("order_id is not null"), "_loaded_at")
    want = inc.backfill_merge(inc.accept_newer_than_max(runs, "updated_at"), ["order_id"], ["updated_at"])
    assert rows(got) == rows(want)


def test_daily_append(spark, wh, feed):
    got = run_days(wh, feed, "t.append", "append", ts="updated_at")
    runs = inc.with_run(feed.where("order_id is not null"), "_loaded_at")
    assert rows(got) == rows(inc.accept_newer_than_max(runs, "updated_at"))


def test_daily_delete_insert(spark, wh, feed):
    # Rows with a NULL key are never deleted, so a rerun would insert them again: one run per day.
    got = run_days(wh, feed, "t.di", "delete_insert", twice=False, keys=["order_id"])
    assert rows(got) == rows(inc.backfill_delete_insert(inc.with_run(feed, "_loaded_at"), ["order_id"]))


def test_daily_insert_overwrite_partitioned(spark, wh, feed):
    dated = feed.withColumn("d", F.to_date("updated_at"))
    wh.ensure_schema("t")
    first = dated.limit(0)
    wh.write(first, "t.io", partition_by=["d"])
    for d in days(dated):
        batch = dated.where(F.to_date("_loaded_at") == F.lit(d))
        for _ in range(2):
            inc.run_daily_load(wh, "t.io", batch, "insert_overwrite", partition_col="d")
    want = inc.backfill_insert_overwrite(inc.with_run(dated, "_loaded_at"), "d")
    assert rows(wh.read("t.io")) == rows(want)


def test_one_day_applied_to_the_stored_orders(spark):
    from conftest import sf_dir
    from sparkmart.plans import loads

    whole = {r.order_id: r.updated_at for r in loads.orders_daily_run(spark, sf_dir("0.001"), dt.date(2024, 6, 14)).collect()}
    result = loads.orders_daily_run(spark, sf_dir("0.001"), dt.date(2024, 6, 15)).collect()
    assert len({r.order_id for r in result}) == len(result)
    changes = {"inserted": set(), "updated": set(), "unchanged": set()}
    for r in result:
        changes[r.change].add(r.order_id)
    assert changes["inserted"] == {r.order_id for r in result} - whole.keys()
    assert changes["updated"] == {r.order_id for r in result if r.order_id in whole and r.updated_at > whole[r.order_id]}
    assert changes["inserted"] and changes["updated"]
