"""Intermediate models: orders enriched with customers and payments, per-customer metrics,
completed orders, and the manual's customer status segmentation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.functions.dates import as_date, days_between, hours_between
from sparkmart.functions.text import clean_code, clean_label
from sparkmart.functions.tiers import flag, tier_by_thresholds
from sparkmart.operators.relational import drop_copies, row_number_within
from sparkmart.plans import marts
from sparkmart.plans.shop import Shop

# Value tiers on all-order totals.
VALUE_TIERS = [("VIP", 1000), ("Regular", 500), ("Occasional", 100)]


def orders_enriched(stg_orders: DataFrame, stg_customers: DataFrame, raw_payments: DataFrame) -> DataFrame:
    """Each order with its customer and each of its payments (no payment: one row).

    Payments repeated under one payment_id are copies and collapse; payments
    of unknown orders never appear.
    """
    customers = stg_customers.select(
        F.col("customer_id").alias("_cid"),
        F.col("full_name").alias("customer_name"),
        F.col("email").alias("customer_email"),
        F.col("created_at").alias("customer_created_at"),
    )
    payments = drop_copies(raw_payments, ["payment_id"]).select(
        F.col("order_id").alias("_poid"),
        "payment_id",
        clean_code("payment_method_code").alias("payment_method_code"),
        "paid_at",
        clean_label("payment_status").alias("payment_status"),
    )
    o = stg_orders.select("order_id", "customer_id", "ordered_at", "order_total", "status_code")
    joined = o.join(customers, o["customer_id"] == customers["_cid"], "left").join(
        payments, o["order_id"] == payments["_poid"], "left"
    )
    return joined.select(
        "order_id", "customer_id", "ordered_at", "order_total", "status_code",
        "customer_name", "customer_email", "customer_created_at",
        "payment_id", "payment_method_code", "paid_at", "payment_status",
        hours_between("ordered_at", "paid_at").alias("hours_to_payment"),
        flag(F.col("ordered_at") == F.col("customer_created_at")).alias("is_first_order"),
    )


def customer_order_metrics(stg_orders: DataFrame) -> DataFrame:
    """Count, total, mean, first, last and lifespan over all of a customer's orders."""
    orders = stg_orders.where(F.col("customer_id").isNotNull())
    metrics = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("order_total_cents").alias("_cents"),
        F.count("order_total_cents").alias("_n"),
        F.min("ordered_at").alias("first_order_at"),
        F.max("ordered_at").alias("last_order_at"),
    )
    return metrics.select(
        "customer_id",
        "order_count",
        (F.col("_cents").cast("decimal(38,0)") / 100).cast("double").alias("total_amount"),
        F.when(F.col("_n") > 0, F.col("_cents").cast("double") / (F.col("_n") * 100)).alias("avg_amount"),
        "first_order_at",
        "last_order_at",
        days_between("first_order_at", "last_order_at").cast("int").alias("lifespan_days"),
    )


def int_orders_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged orders with customer, payments, hours to payment and a sign-up order flag."""
    shop = Shop(spark, data_dir)
    return orders_enriched(shop.stg_orders("order_id", "customer_id", "ordered_at", "order_total", "status_code"), shop.stg_customers(), shop.src("raw_payments"))


def int_customer_order_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer metrics over all staged orders, whatever their status."""
    return customer_order_metrics(Shop(spark, data_dir).stg_orders("customer_id", "order_total_cents", "ordered_at"))


def fct_completed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed orders, numbered within the full history, with revenue net of discount."""
    shop = Shop(spark, data_dir)
    orders = shop.stg_orders("order_id", "customer_id", "status_code", "order_total_cents", "order_total", "discount_cents", "ordered_at")
    numbered = row_number_within(orders, ["customer_id"], "ordered_at", ["order_id"], "customer_order_number")
    completed = marts.with_status_category(numbered, shop.statuses()).where(F.col("status_category") == marts.COMPLETED)
    discount = (F.coalesce(F.col("discount_cents"), F.lit(0)).cast("decimal(38,0)") / 100)
    net = F.when(
        F.col("order_total").isNotNull(),
        F.round(F.col("order_total_cents").cast("decimal(38,0)") / 100 - discount, 2),
    )
    return completed.select(
        "order_id", "customer_id", "ordered_at", "order_total",
        discount.cast("double").alias("discount_amount"),
        net.cast("double").alias("net_amount"),
        "customer_order_number",
    )


def dim_customer_status(spark: SparkSession, data_dir: str, as_of: dt.date = marts.DEFAULT_AS_OF) -> DataFrame:
    """Value tier and activity status per customer from all-order metrics."""
    shop = Shop(spark, data_dir)
    metrics = customer_order_metrics(shop.stg_orders("customer_id", "order_total_cents", "ordered_at")).withColumnRenamed("customer_id", "_mid")
    customers = shop.stg_customers().select("customer_id", "full_name")
    joined = customers.join(metrics, customers["customer_id"] == metrics["_mid"], "left")
    days = F.datediff(as_date(as_of), F.to_date("last_order_at"))
    total = F.col("total_amount")
    return joined.select(
        "customer_id", "full_name", "order_count", "total_amount", "last_order_at",
        days.cast("int").alias("days_since_last_order"),
        tier_by_thresholds(total, VALUE_TIERS, "New").alias("value_tier"),
        F.when(days <= 90, "Active").when(days <= 180, "At Risk").otherwise("Churned").alias("activity_status"),
    )



def order_payment_summary(stg_orders: DataFrame, raw_payments: DataFrame) -> DataFrame:
    """Payment position of each staged order.

    Payments collapse by payment_id (repeats are copies) and are summed per
    order before the join, so an order with many attempts is one row of the
    aggregate. ``net_paid_cents`` is succeeded minus refunded amounts
    (NULL amounts ignored). ``payment_state``: ``refunded`` when something
    was refunded and nothing remains paid, ``paid`` when the net covers the
    amount due, ``partially_paid`` when it covers part, else ``unpaid``.
    """
    payments = drop_copies(raw_payments, ["payment_id"]).withColumn(
        "_status", clean_label("payment_status")
    )
    sums = payments.groupBy(F.col("order_id").alias("_poid")).agg(
        F.count(F.lit(1)).alias("payment_attempts"),
        F.coalesce(F.sum(F.when(F.col("_status") == "succeeded", F.col("amount_cents"))), F.lit(0)).alias("succeeded_cents"),
        F.coalesce(F.sum(F.when(F.col("_status") == "refunded", F.col("amount_cents"))), F.lit(0)).alias("refunded_cents"),
    )
    orders = stg_orders.select(
        "order_id", "customer_id", "status_code",
        (F.col("order_total_cents") - F.coalesce(F.col("discount_cents"), F.lit(0))).alias("amount_due_cents"),
    )
    joined = orders.join(sums, orders["order_id"] == sums["_poid"], "left")
    succeeded = F.coalesce(F.col("succeeded_cents"), F.lit(0))
    refunded = F.coalesce(F.col("refunded_cents"), F.lit(0))
    net = succeeded - refunded
    due = F.col("amount_due_cents")
    state = (
        F.when((refunded > 0) & (net <= 0), "refunded")
        .when((net > 0) & (net >= due), "paid")
        .when(net > 0, "partially_paid")
        .otherwise("unpaid")
    )
    return joined.select(
        "order_id", "customer_id", "status_code", "amount_due_cents",
        F.coalesce(F.col("payment_attempts"), F.lit(0)).cast("bigint").alias("payment_attempts"),
        succeeded.cast("bigint").alias("succeeded_cents"),
        refunded.cast("bigint").alias("refunded_cents"),
        net.cast("bigint").alias("net_paid_cents"),
        state.alias("payment_state"),
    )


def order_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment attempts, paid and refunded amounts and payment state per staged order."""
    shop = Shop(spark, data_dir)
    return order_payment_summary(shop.stg_orders("order_id", "customer_id", "status_code", "order_total_cents", "discount_cents"), shop.src("raw_payments"))
