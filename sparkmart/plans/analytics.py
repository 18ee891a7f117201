"""Analytics jobs over the shop marts and the event stream.

Revenue is summed in integer cents and converted once. Pivots are
conditional aggregates in a single pass; the dynamic pivot collects only its
column names (a bounded set) to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.functions.dates import as_timestamp, date_spine, month_start
from sparkmart.functions.json import flatten_json
from sparkmart.functions.keys import hash_pii, surrogate_key
from sparkmart.functions.text import clean_label, mask_keep_first
from sparkmart.operators.relational import (
    checked_lookup,
    column_values,
    drop_copies,
    pivot_counts,
    pivot_dynamic,
    top_k,
    with_group_total,
)
from sparkmart.plans import marts
from sparkmart.plans.shop import Shop
from sparkmart.sources.warehouse import Warehouse

SPINE_START = dt.date(2022, 1, 1)
SPINE_END = dt.date(2025, 1, 1)
RECENT_AS_OF = dt.datetime(2025, 1, 1)
# Payment categories of the payment-method seed, in column order.
PAYMENT_CATEGORIES = ["Card", "Digital Wallet", "Bank", "Cash", "Voucher", "Credit"]
# Nested event properties flattened to prop_<parent>_<child> columns.
EVENT_PROPERTIES = {
    "page_path": ("page.path", "string"),
    "product_id": ("product.id", "bigint"),
    "product_price": ("product.price", "double"),
    "search_query": ("search.query", "string"),
    "device_os": ("device.os", "string"),
    "utm_source": ("utm.source", "string"),
}


def _amount(cents_sum):
    return (cents_sum.cast("decimal(38,0)") / 100).cast("double")


def completed_orders(shop: Shop, *columns: str) -> DataFrame:
    orders = marts.with_status_category(shop.stg_orders("status_code", *columns), shop.statuses())
    return orders.where(F.col("status_category") == marts.COMPLETED)


def revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly completed revenue, completed orders and distinct buying customers."""
    orders = completed_orders(Shop(spark, data_dir), "customer_id", "order_date", "order_total_cents")
    return orders.groupBy(month_start("order_date").alias("month")).agg(
        _amount(F.sum("order_total_cents")).alias("revenue"),
        F.count(F.lit(1)).alias("completed_orders"),
        F.count_distinct("customer_id").alias("customers"),
    )


def daily_revenue_with_spine(
    spark: SparkSession, data_dir: str, start: dt.date = SPINE_START, end: dt.date = SPINE_END
) -> DataFrame:
    """Completed revenue per day over a gap-free calendar, zero on days without sales."""
    orders = completed_orders(Shop(spark, data_dir), "order_date", "order_total_cents").where(
        (F.col("order_date") >= F.lit(start)) & (F.col("order_date") < F.lit(end))
    )
    daily = orders.groupBy(F.col("order_date").alias("_d")).agg(
        F.sum("order_total_cents").alias("_cents"), F.count(F.lit(1)).alias("_n")
    )
    spine = date_spine(spark, start, end, "day").withColumnRenamed("date_day", "order_date")
    joined = spine.join(daily, spine["order_date"] == daily["_d"], "left")
    return joined.select(
        "order_date",
        F.coalesce(_amount(F.col("_cents")), F.lit(0.0)).alias("revenue"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("completed_orders"),
    )


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each first-order-month cohort that orders again k months later.

    Orders are first reduced to distinct (customer, month) pairs, so a
    customer with many orders weighs no more than one row per month.
    """
    orders = Shop(spark, data_dir).stg_orders("customer_id", "order_date").where(F.col("customer_id").isNotNull())
    active = orders.select("customer_id", month_start("order_date").alias("month")).distinct()
    cohorts = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sized = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    joined = active.join(cohorts, "customer_id")
    months = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    counts = joined.groupBy("cohort_month", months.cast("int").alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    out = counts.join(sized, "cohort_month")
    return out.select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
    )


def payment_category_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per customer by payment category, one zero-filled column per category."""
    shop = Shop(spark, data_dir)
    orders = shop.stg_orders("customer_id", "payment_method_code").where(F.col("customer_id").isNotNull())
    methods = checked_lookup(
        shop.payment_methods().select(F.col("payment_method_code").alias("_pm"), "payment_category")
    )
    tagged = orders.join(methods, orders["payment_method_code"] == methods["_pm"], "left")
    pivoted = pivot_counts(tagged, ["customer_id"], "payment_category", PAYMENT_CATEGORIES)
    totals = tagged.groupBy(F.col("customer_id").alias("_c")).agg(F.count(F.lit(1)).alias("total_orders"))
    names = [c.lower().replace(" ", "_") for c in PAYMENT_CATEGORIES]
    out = pivoted.join(totals, pivoted["customer_id"] == totals["_c"]).drop("_c")
    return out.select("customer_id", *[F.col(n).cast("bigint") for n in names], "total_orders")


def _clean_events(shop: Shop) -> DataFrame:
    events = drop_copies(shop.src("raw_events"), ["event_id"])
    return events.withColumn("event_type", clean_label("event_type"))


def event_type_pivot_dynamic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily event counts with one column per event type found in the data."""
    events = _clean_events(Shop(spark, data_dir)).withColumn("event_date", F.to_date("event_timestamp"))
    return pivot_dynamic(events, ["event_date"], "event_type")


def top_products_by_revenue(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k products with the highest completed revenue (ties by product id)."""
    products = Shop(spark, data_dir).dim_products()
    order = [F.col("total_revenue").desc(), F.col("product_id").asc()]
    ranked = top_k(products, order, k, rank_name="revenue_rank")
    return ranked.select(
        F.col("revenue_rank").cast("int"), "product_id", "product_name", "total_revenue"
    )


def customer_order_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each completed order's share of its customer's completed revenue."""
    shop = Shop(spark, data_dir)
    orders = completed_orders(shop, "order_id", "customer_id", "order_total", "order_total_cents").where(F.col("customer_id").isNotNull())
    with_total = with_group_total(
        orders.select("order_id", "customer_id", "order_total", "order_total_cents"),
        ["customer_id"], "order_total_cents", "_total_cents",
    )
    total = _amount(F.col("_total_cents"))
    share = F.when(
        F.col("order_total").isNotNull() & total.isNotNull() & (F.col("_total_cents") != 0),
        F.col("order_total_cents").cast("double") / F.col("_total_cents").cast("double"),
    )
    return with_total.select(
        "order_id", "customer_id", "order_total", total.alias("customer_total"), share.alias("share")
    )


def product_conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views, add-to-carts and view-to-cart conversion per product from web events."""
    events = _clean_events(Shop(spark, data_dir))
    props = flatten_json("properties", {"product_id": ("product.id", "bigint")})
    tagged = events.select("event_type", props["product_id"].alias("product_id")).where(
        F.col("product_id").isNotNull() & F.col("event_type").isin("product_view", "add_to_cart")
    )
    counts = tagged.groupBy("product_id").agg(
        F.count_if(F.col("event_type") == "product_view").alias("views"),
        F.count_if(F.col("event_type") == "add_to_cart").alias("carts"),
    )
    conversion = F.when(F.col("views") > 0, F.col("carts") / F.col("views"))
    return counts.select("product_id", "views", "carts", conversion.alias("conversion"))


def distinct_column_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct cleaned event types: the values that drive dynamic pivots."""
    events = Shop(spark, data_dir).src("raw_events")
    return column_values(events, clean_label("event_type"), "value")


def filter_recent_events(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = RECENT_AS_OF, days: int = 7
) -> DataFrame:
    """Events of the last ``days`` days up to ``as_of``, copies kept."""
    events = Shop(spark, data_dir).src("raw_events")
    upper = as_timestamp(as_of)
    lower = as_timestamp(as_of - dt.timedelta(days=days))
    return events.where((F.col("event_timestamp") >= lower) & (F.col("event_timestamp") <= upper)).select(
        "event_id", "user_id", "event_type", "event_timestamp"
    )


def mask_customer_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Masked customer view: hashed e-mail, masked names, no other personal column."""
    customers = Shop(spark, data_dir).stg_customers()
    return customers.select(
        "customer_id",
        hash_pii("email").alias("email_hash"),
        mask_keep_first("first_name").alias("first_name_masked"),
        mask_keep_first("last_name").alias("last_name_masked"),
        "country_code",
        "is_active",
    )


def flatten_event_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nested JSON event properties as prefixed parent_child columns, one row per event row."""
    events = Shop(spark, data_dir).src("raw_events")
    cols = flatten_json("properties", EVENT_PROPERTIES, prefix="prop_")
    return events.select("event_id", *[c.alias(n) for n, c in cols.items()])


def order_line_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """A stable 32-character key per distinct (order_id, line_number)."""
    lines = Shop(spark, data_dir).src("raw_order_lines").select("order_id", "line_number").distinct()
    return lines.select(surrogate_key("order_id", "line_number").alias("line_key"), "order_id", "line_number")


def limit_in_dev(df: DataFrame, target: str, default_limit: int = 10_000, dev_row_limit: int | None = None,
                 order_by=None) -> DataFrame:
    """Cap rows only in the ``dev`` target; ``dev_row_limit`` overrides the default.

    ``order_by`` makes the capped sample repeatable. Other targets get every row.
    """
    if target != "dev":
        return df
    n = dev_row_limit if dev_row_limit is not None else default_limit
    ordered = df.orderBy(*order_by) if order_by else df
    return ordered.limit(n)


def limit_in_dev_job(spark: SparkSession, data_dir: str, target: str = "dev") -> DataFrame:
    """Staged orders as built in the development target: capped at 10,000 rows by order id."""
    orders = Shop(spark, data_dir).stg_orders()
    wh = Warehouse(spark, target=target)
    return limit_in_dev(orders, wh.target, order_by=["order_id"])
