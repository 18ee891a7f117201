"""Refreshed marts and checksum comparison. Orders are the given ones; changed rows are made up for the tests."""

import datetime as dt

from conftest import sf_dir
from pyspark.sql import functions as F

from sparkmart.operators.compare import compare_by_checksum, compare_relations, differing_buckets
from sparkmart.plans import refresh
from sparkmart.plans.loads import LOADS_SCHEMA
from sparkmart.plans.shop import Shop
from sparkmart.sources.warehouse import Warehouse


def rows(df):
    return sorted(map(str, df.collect()))


def test_checksum_comparison_equals_row_join(spark):
    a = spark.createDataFrame([(i, f"v{i % 7}", None if i % 5 else 1.5) for i in range(400)], "k int, v string, x double")
    b = a.where("k <> 3").withColumn("v", F.when(F.col("k") == 9, None).otherwise(F.col("v"))).unionByName(a.limit(1).withColumn("k", F.lit(1000)))
    assert rows(compare_by_checksum(a, b, ["k"], 64)) == rows(compare_relations(a, b, ["k"]))
    assert differing_buckets(a, b, ["k"], 64).count() <= 3
    assert not differing_buckets(a, a.repartition(3), ["k"]).take(1)
    # A pair of equal rows is not the same as none.
    assert differing_buckets(a.unionByName(a.where("k < 2")).unionByName(a.where("k < 2")), a, ["k"]).take(1)


def test_fact_takes_a_day_twice_and_late_orders(spark):
    data = sf_dir("0.001")
    day = dt.date(2024, 12, 31)
    first = refresh.fct_orders_daily_refresh(spark, data, day)
    before = rows(first.drop("change"))
    shop, wh = Shop(spark, data), Warehouse.for_session(spark)
    fact, current = (wh.relation(t, LOADS_SCHEMA) for t in ("fct_orders_refreshed", "orders_state"))
    raw = shop.src("raw_orders")
    batch = raw.where(F.to_date("_loaded_at") == F.lit(day))
    files = set(wh.read(fact).inputFiles())
    refresh.refresh_fact(wh, shop, fact, current, batch, day)
    assert rows(wh.read(fact).select(*refresh.FACT)) == before
    assert set(wh.read(fact).inputFiles()) == files

    # An early order goes to another customer, another one moves to the day before the first: both histories shift.
    orders = wh.read(current).drop("_month").orderBy("ordered_at").limit(40).collect()
    busy = [o for o in orders if o.customer_id is not None]
    moved = spark.createDataFrame([busy[5]], raw.schema).withColumn("customer_id", F.lit(busy[0].customer_id)).unionByName(
        spark.createDataFrame([busy[-1]], raw.schema).withColumn("ordered_at", F.lit(busy[0].ordered_at - dt.timedelta(days=1))))
    moved = moved.withColumn("updated_at", F.lit(dt.datetime(2025, 6, 1)))
    refresh.refresh_fact(wh, shop, fact, current, moved.select(raw.columns), dt.date(2025, 6, 1))
    loaded = raw.where(F.to_date("_loaded_at") <= F.lit(day)).unionByName(moved)
    assert rows(wh.read(fact).select(*refresh.FACT)) == rows(shop.fct_orders(loaded).select(*refresh.FACT))


def test_revenue_of_a_day_changes_nothing_when_taken_again(spark):
    data = sf_dir("0.001")
    day = dt.date(2024, 12, 20)
    first = rows(refresh.daily_product_revenue(spark, data, day))
    wh = Warehouse.for_session(spark)
    revenue, lines = (wh.relation(t, LOADS_SCHEMA) for t in ("daily_product_revenue", "completed_lines"))
    touched = wh.read(wh.relation("orders_touched", LOADS_SCHEMA))
    fresh = wh.read(lines).drop("_month").join(touched, "order_id")
    fresh = wh.read(wh.write(fresh, "fresh_again", "tests"))
    before = rows(wh.read(revenue))
    refresh.refresh_revenue(wh, revenue, lines, fresh, touched, day)
    assert rows(wh.read(revenue)) == before and first
    # Cancelled orders leave the revenue, and days without any other order vanish.
    refresh.refresh_revenue(wh, revenue, lines, fresh.limit(0), wh.read(wh.write(wh.read(lines).select("order_id"), "all_orders", "tests")), day)
    assert wh.read(revenue).count() == 0
