"""Stored marts that one day's loads bring up to date: the order fact and completed revenue per day and product.

Both keep their tables in months of the order date and rewrite only the months that the
day changes. Every step replaces rows by key, so a run that is repeated, also after it
stopped halfway, ends with the same tables. Each job compares its table with a full
rebuild by checksums and raises if they differ.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.operators.compare import differing_buckets
from sparkmart.operators.incremental import merge, rewrite_touched_partitions
from sparkmart.operators.relational import latest_per_key, row_number_within
from sparkmart.plans import marts, staging
from sparkmart.plans.loads import DAILY_RUN_DATE, LOADS_SCHEMA, MONTH, with_month
from sparkmart.plans.shop import Shop
from sparkmart.sources.warehouse import Warehouse

FACT = [f.name for f in marts.FCT_ORDERS_SCHEMA]
NUMBER = "customer_order_number"
FIGURES = ["orders", "quantity", "cents"]


class StoredTableDiffers(ValueError):
    """A stored table is not what a full rebuild gives."""


def _require_same(stored: DataFrame, rebuilt: DataFrame, keys: list[str], what: str) -> None:
    if differing_buckets(stored, rebuilt, keys).take(1):
        raise StoredTableDiffers(f"{what} differs from a full rebuild")


def _loaded(table: DataFrame, before: Column) -> DataFrame:
    return table.where(F.to_date("_loaded_at") < before)


def _of(rows: DataFrame, ids: DataFrame, *keys: str) -> DataFrame:
    """Rows whose ``keys`` occur in ``ids``; NULLs match."""
    wanted = ids.select(*[F.col(k).alias(f"_wanted_{k}") for k in keys]).distinct()
    return rows.join(wanted, [F.col(k).eqNullSafe(F.col(f"_wanted_{k}")) for k in keys], "left_semi")


# -- order fact ------------------------------------------------------------------------
def renumbered(fact: DataFrame, fresh: DataFrame) -> DataFrame:
    """``order_id`` and number of every order that ``fresh`` orders may move, themselves included.

    A customer's orders keep their numbers up to the first order that is new, gone to
    another customer or at another time; from there on they are numbered again, starting
    from the last number before.
    """
    place = ["customer_id", "ordered_at"]
    known = _of(fact, fresh, "order_id").select("order_id", *[F.col(c).alias(f"_old_{c}") for c in place], F.lit(True).alias("_known"))
    both = fresh.select("order_id", *place).join(known, "order_id", "left")
    stays = F.coalesce(F.col("_known"), F.lit(False))
    for c in place:
        stays = stays & F.col(c).eqNullSafe(F.col(f"_old_{c}"))
    moved = both.where(~stays)
    places = moved.select(*place).unionByName(moved.where("_known").select(*[F.col(f"_old_{c}").alias(c) for c in place]))
    since = places.groupBy(F.col("customer_id").alias("_customer")).agg(F.min("ordered_at").alias("_since"))

    def of_moved(orders: DataFrame) -> DataFrame:
        return orders.join(since, F.col("customer_id").eqNullSafe(F.col("_customer")))

    numbers = fact.select("order_id", *place, NUMBER)
    before = of_moved(numbers).where("ordered_at < _since").groupBy(F.col("customer_id").alias("_of")).agg(F.max(NUMBER).alias("_before"))
    others = numbers.drop(NUMBER).join(fresh.select("order_id"), "order_id", "left_anti")
    later = of_moved(others.unionByName(fresh.select("order_id", *place))).where("ordered_at >= _since").drop("_customer", "_since")
    numbered = row_number_within(later, ["customer_id"], "ordered_at", ["order_id"], "_place")
    return numbered.join(before, F.col("customer_id").eqNullSafe(F.col("_of")), "left").select(
        F.col("order_id").alias("_id"), (F.col("_place") + F.coalesce("_before", F.lit(0))).cast("int").alias("_number"))


def refresh_fact(wh: Warehouse, shop: Shop, fact: str, current: str, batch: DataFrame, day: dt.date) -> None:
    """Bring the stored ``fact`` and the ``current`` state of each order up to date with the rows of one day."""
    stored = wh.read(fact)
    states = _of(wh.read(current).drop(MONTH), batch, "order_id").unionByName(batch)
    fresh = wh.read(wh.write(staging.current_orders(states), "orders_of_the_day", LOADS_SCHEMA))
    numbers = wh.read(wh.write(renumbered(stored, fresh), "orders_renumbered", LOADS_SCHEMA))

    keep = _of(stored, fresh, "order_id").select(F.col("order_id").alias("_kept_id"), F.col(NUMBER).alias("_kept"))
    built = shop.fct_orders(fresh).join(numbers, F.col("order_id") == F.col("_id"), "left").join(keep, F.col("order_id") == F.col("_kept_id"), "left")
    built = built.withColumn(NUMBER, F.coalesce("_number", "_kept")).select(*FACT)
    shifted = stored.join(numbers, F.col("order_id") == F.col("_id")).where(F.col(NUMBER) != F.col("_number")).join(
        fresh.select("order_id"), "order_id", "left_anti").withColumn(NUMBER, F.col("_number")).select(*FACT)
    new = built.unionByName(shifted).withColumn("is_first_order", F.col(NUMBER) == 1)

    old = _of(stored, new, "order_id").select(F.col("order_id").alias("_old_id"), F.struct(*FACT).alias("_old"), F.col("inserted_on").alias("_inserted_on"))
    compared = new.join(old, F.col("order_id") == F.col("_old_id"), "left").where(~F.struct(*FACT).eqNullSafe(F.col("_old")))
    today = F.lit(day)
    changes = with_month(compared.select(
        *FACT, F.when(F.col("_old_id").isNull(), today).otherwise(F.col("_inserted_on")).alias("inserted_on"), today.alias("changed_on")), "ordered_at")
    changes = wh.read(wh.write(changes, "fct_orders_changes", LOADS_SCHEMA))
    rewrite_touched_partitions(wh, fact, changes, ["order_id"], MONTH, lambda old, rows: merge(old, rows, ["order_id"]))
    rewrite_touched_partitions(wh, current, with_month(fresh, "ordered_at"), ["order_id"], MONTH, lambda old, rows: merge(old, rows, ["order_id"]))


def fct_orders_daily_refresh(spark: SparkSession, data_dir: str, run_date: dt.date = DAILY_RUN_DATE) -> DataFrame:
    """The order fact after one day's loads, with what the day did to each order."""
    shop, wh, day = Shop(spark, data_dir), Warehouse.for_session(spark), F.lit(run_date)
    raw = shop.src("raw_orders")
    before = with_month(staging.current_orders(_loaded(raw, day)), "ordered_at")
    current = wh.write(before.hint("rebalance", F.col(MONTH)), "orders_state", LOADS_SCHEMA, partition_by=[MONTH])
    built = shop.fct_orders(wh.read(current).drop(MONTH)).select("*", *[F.lit(None).cast("date").alias(c) for c in ("inserted_on", "changed_on")])
    fact = wh.write(with_month(built, "ordered_at").hint("rebalance", F.col(MONTH)), "fct_orders_refreshed", LOADS_SCHEMA, partition_by=[MONTH])
    refresh_fact(wh, shop, fact, current, raw.where(F.to_date("_loaded_at") == day), run_date)

    stored = wh.read(fact)
    _require_same(stored.select(*FACT), shop.fct_orders(_loaded(raw, F.date_add(day, 1))).select(*FACT), ["order_id"], "the order fact")
    change = F.when(F.col("inserted_on") == day, "inserted").when(F.col("changed_on") == day, "updated").otherwise("unchanged")
    return stored.select(*FACT, change.alias("change"))


# -- revenue per day and product -----------------------------------------------------------
def completed_lines(line_changes: DataFrame, raw_orders: DataFrame, statuses: DataFrame) -> DataFrame:
    """Quantity and cents of each product in each completed order, from the current state of lines and orders."""
    lines = latest_per_key(line_changes.drop("_loaded_at"), ["order_id", "line_number"], ["updated_at"]).where("not is_removed")
    orders = marts.with_status_category(staging.stg_orders(raw_orders, ["order_id", "order_date", "status_code"]), statuses)
    completed = orders.where(F.col("status_category") == marts.COMPLETED).select("order_id", "order_date")
    return lines.join(completed, "order_id").groupBy("order_id", "order_date", "product_id").agg(
        F.sum("quantity").alias("quantity"), F.sum(F.col("quantity") * F.col("unit_price_cents")).alias("cents"))


def revenue_of(lines: DataFrame) -> DataFrame:
    return lines.groupBy("order_date", "product_id").agg(F.count("*").alias("orders"), F.sum("quantity").alias("quantity"), F.sum("cents").alias("cents"))


def refresh_revenue(wh: Warehouse, revenue: str, lines: str, fresh: DataFrame, orders: DataFrame, day: dt.date) -> None:
    """Replace the stored lines of ``orders`` (``order_id``) by ``fresh`` ones and bring the revenue of their months up to date."""
    # An order without completed lines is a row without a product, which only removes.
    batch = with_month(orders.select("order_id").distinct().join(fresh, "order_id", "left"), "order_date")
    batch = wh.read(wh.write(batch, "completed_lines_changes", LOADS_SCHEMA))
    held = _of(wh.read(lines), batch, "order_id").select(MONTH)
    months = [r[0] for r in held.unionByName(batch.where("product_id is not null").select(MONTH)).distinct().collect()]
    # The months are noted first: a run that stops after the lines have changed finds them again.
    noted = f"{revenue}_months"
    if wh.exists(noted):
        months = sorted({*months, *[r[0] for r in wh.read(noted).where(F.col("day") == F.lit(day)).collect()]})
    wh.write(wh.spark.createDataFrame([(m, day) for m in months], f"{MONTH} string, day date"), noted)

    def replaced(old: DataFrame, rows: DataFrame) -> DataFrame:
        return old.join(rows.select("order_id").distinct(), "order_id", "left_anti").unionByName(rows.where("product_id is not null"))

    rewrite_touched_partitions(wh, lines, batch, ["order_id"], MONTH, replaced)
    old = wh.read(revenue).where(F.col(MONTH).isin(months))
    now = with_month(revenue_of(wh.read(lines).where(F.col(MONTH).isin(months))), "order_date")
    before = old.select("order_date", "product_id", F.struct(*FIGURES).alias("_figures"), F.col("changed_on").alias("_changed_on"))
    same = F.struct(*FIGURES).eqNullSafe(F.col("_figures"))
    new = now.join(before, ["order_date", "product_id"], "left").withColumn("changed_on", F.when(same, F.col("_changed_on")).otherwise(F.lit(day)))
    new = wh.read(wh.write(new.drop("_figures", "_changed_on"), "revenue_changes", LOADS_SCHEMA))
    for month in set(months) - {r[0] for r in new.select(MONTH).distinct().collect()}:
        wh.drop_partition(revenue, MONTH, month)
    wh.insert_overwrite(new, revenue)


def daily_product_revenue(spark: SparkSession, data_dir: str, run_date: dt.date = DAILY_RUN_DATE) -> DataFrame:
    """Completed revenue per day and product after one day's loads, with the figures that the day changed."""
    shop, wh, day = Shop(spark, data_dir), Warehouse.for_session(spark), F.lit(run_date)
    changes, raw = shop.src("raw_order_line_changes"), shop.src("raw_orders")
    known = with_month(completed_lines(_loaded(changes, day), _loaded(raw, day), shop.statuses()), "order_date")
    lines = wh.write(known.hint("rebalance", F.col(MONTH)), "completed_lines", LOADS_SCHEMA, partition_by=[MONTH])
    built = with_month(revenue_of(wh.read(lines)).withColumn("changed_on", F.lit(None).cast("date")), "order_date")
    revenue = wh.write(built, "daily_product_revenue", LOADS_SCHEMA, partition_by=[MONTH])

    changes, raw = (_loaded(t, F.date_add(day, 1)) for t in (changes, raw))
    touched = changes.select("order_id", "_loaded_at").unionByName(raw.select("order_id", "_loaded_at")).where(F.to_date("_loaded_at") == day)
    touched = wh.read(wh.write(touched.select("order_id").where("order_id is not null").distinct(), "orders_touched", LOADS_SCHEMA))
    fresh = completed_lines(_of(changes, touched, "order_id"), _of(raw, touched, "order_id"), shop.statuses())
    refresh_revenue(wh, revenue, lines, fresh, touched, run_date)

    stored = wh.read(revenue)
    rebuilt = revenue_of(completed_lines(changes, raw, shop.statuses()))
    _require_same(stored.select(*rebuilt.columns), rebuilt, ["order_date", "product_id"], "the product revenue")
    return stored.select("order_date", "product_id", "orders", "quantity", (F.col("cents").cast("decimal(38,0)") / 100).cast("double").alias("revenue"),
                         F.coalesce(F.col("changed_on") == day, F.lit(False)).alias("is_changed"))
