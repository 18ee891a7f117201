"""Tables and views for readers of the shop's data: web sessions, board figures, masked marts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.functions.dates import seconds_between
from sparkmart.functions.json import flatten_json
from sparkmart.functions.text import clean_label
from sparkmart.operators.projection import register_sql_macro
from sparkmart.operators.relational import checked_lookup, drop_copies, latest_per_key
from sparkmart.plans.loads import valid_events
from sparkmart.plans.shop import Shop, dim_customers_job, fct_orders_job
from sparkmart.plans.snapshots import customer_current_version
from sparkmart.sources.warehouse import Warehouse

UNKNOWN_REGION = "Unknown"
ALL_REGIONS = "All"

# Masks by policy name, as SQL over a column.
MASKS = {
    # '***' and the domain; '***' alone without an '@'.
    "email_domain": "CASE WHEN instr({0}, '@') > 0 THEN concat('***@', substring_index({0}, '@', -1)) WHEN {0} IS NOT NULL THEN '***' END",
}
# Table, column and policy of every masked column.
MASKING_POLICIES = [
    ("dim_customers", "email", "email_domain"),
    ("fct_orders", "customer_email", "email_domain"),
]


def sessions(events: DataFrame) -> DataFrame:
    """One row per session of valid events: visitor, times, counts by type, landing page and campaign.

    Visitor, landing page and campaign come from the earliest event that has one.
    """
    found = flatten_json("properties", {"landing_page": ("page.path", "string"), "campaign": ("utm.campaign", "string")})
    rows = drop_copies(events.where(valid_events()), ["event_id"]).select(
        "event_id", "session_id", "user_id", "event_timestamp", clean_label("event_type").alias("event_type"),
        *[c.alias(name) for name, c in found.items()])

    def earliest(column: str) -> Column:
        return F.min_by(column, F.when(F.col(column).isNotNull(), F.struct("event_timestamp", "event_id"))).alias(column)

    def events_of(event_type: str) -> Column:
        return F.count_if(F.col("event_type") == event_type)

    grouped = rows.groupBy("session_id").agg(
        earliest("user_id"), F.min("event_timestamp").alias("started_at"), F.max("event_timestamp").alias("ended_at"),
        F.count("*").alias("event_count"), events_of("page_view").alias("page_views"), events_of("product_view").alias("product_views"),
        events_of("add_to_cart").alias("add_to_carts"), events_of("purchase").alias("purchases"), earliest("landing_page"), earliest("campaign"))
    return grouped.select(
        "session_id", "user_id", "started_at", "ended_at", seconds_between("started_at", "ended_at").alias("duration_seconds"),
        "event_count", "page_views", "product_views", "add_to_carts", "purchases", "landing_page", "campaign")


def fct_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the session fact for product analysts and return it."""
    wh = Warehouse.for_session(spark)
    return wh.read(wh.write(sessions(Shop(spark, data_dir).src("raw_events")), "fct_user_sessions", "marts"))


def monthly_figures(orders: DataFrame) -> DataFrame:
    """Orders, customers, revenue and ratios per month and region, and per month over all regions.

    Needs the SQL function ``ratio`` (see :func:`executive_kpi_dashboard`).
    """
    regions = F.array(F.coalesce("customer_region", F.lit(UNKNOWN_REGION)), F.lit(ALL_REGIONS))
    rows = orders.select(
        F.trunc("order_date", "month").alias("month"), F.explode(regions).alias("region"),
        "customer_id", "is_completed", "is_cancelled", "is_first_order", F.col("net_revenue").cast("decimal(20,2)").alias("net_revenue"))
    figures = rows.groupBy("month", "region").agg(
        F.count("*").alias("orders"), F.count_if("is_completed").alias("completed_orders"), F.count_if("is_cancelled").alias("cancelled_orders"),
        F.count_if("is_first_order").alias("first_orders"), F.count_distinct("customer_id").alias("customers"),
        F.coalesce(F.sum("net_revenue").cast("double"), F.lit(0.0)).alias("revenue"))
    return figures.select("*", F.expr("ratio(revenue, completed_orders)").alias("average_order_value"), F.expr("ratio(cancelled_orders, orders)").alias("cancellation_rate"))


def executive_kpi_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monthly board figures per customer region and return them.

    ``ratio(a, b)``, 0 where ``b`` is 0, stays callable in the session's SQL.
    """
    register_sql_macro(spark, "ratio", "a DOUBLE, b DOUBLE", "CASE WHEN b = 0 THEN 0D ELSE a / b END")
    wh = Warehouse.for_session(spark)
    return wh.read(wh.write(monthly_figures(Shop(spark, data_dir).fct_orders()), "executive_kpi_dashboard", "marts"))


def publish_masked(wh: Warehouse, relation: str, schema: str, policies: list[tuple[str, str, str]]) -> str:
    """Publish a table as a view with its listed columns masked; the view always shows the table's current rows."""
    table = relation.split(".")[-1]
    masked = {column: MASKS[policy].format(f"`{column}`") for name, column, policy in policies if name == table}
    columns = ", ".join(f"{masked[c]} AS `{c}`" if c in masked else f"`{c}`" for c in wh.read(relation).columns)
    view = wh.relation(table, schema)
    wh.ensure_schema(view.split(".")[0])
    wh.spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT {columns} FROM {relation}")
    return view


def publish_masked_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer and order marts and publish both as masked views; returns that of the orders."""
    wh = Warehouse.for_session(spark)
    dim_customers_job(spark, data_dir)
    fct_orders_job(spark, data_dir)
    views = [publish_masked(wh, wh.relation(mart, "marts"), "published", MASKING_POLICIES) for mart in ("dim_customers", "fct_orders")]
    return wh.read(views[-1])


def customer_profiles(customers: DataFrame, crm: DataFrame, orders: DataFrame, statuses: DataFrame, events: DataFrame) -> DataFrame:
    """One row per customer of the dimension with loyalty tier, latest order and web visits.

    All sides are aggregated to a row per customer before they are joined.
    """
    latest = latest_per_key(orders.where(F.col("customer_id").isNotNull()), ["customer_id"], ["ordered_at", "order_id"])
    last_orders = latest.join(checked_lookup(statuses.select("status_code", "status_name")), "status_code", "left").select(
        "customer_id", F.col("order_id").alias("last_order_id"), F.col("ordered_at").alias("last_order_at"),
        F.col("order_total").alias("last_order_total"), F.col("status_name").alias("last_order_status"))
    visits = events.where(valid_events() & F.col("user_id").isNotNull()).groupBy(F.col("user_id").alias("customer_id")).agg(
        F.count_distinct("session_id").alias("sessions"), F.max("event_timestamp").alias("last_seen_at"))
    profile = ["customer_id", "full_name", "email", "customer_segment", "engagement_status", "total_orders", "lifetime_value"]
    joined = customers.select(*profile).join(crm.select("customer_id", "city", "loyalty_tier"), "customer_id", "left").join(
        last_orders, "customer_id", "left").join(visits, "customer_id", "left")
    return joined.select(
        *profile[:3], "city", "loyalty_tier", *profile[3:],
        "last_order_id", "last_order_at", "last_order_total", "last_order_status", F.coalesce("sessions", F.lit(0)).alias("sessions"), "last_seen_at")


def customer_360(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customer application's table and return it."""
    shop, wh = Shop(spark, data_dir), Warehouse.for_session(spark)
    profiles = customer_profiles(
        shop.dim_customers(), customer_current_version(spark, data_dir), shop.stg_orders("order_id", "customer_id", "status_code", "order_total", "ordered_at"),
        shop.statuses(), shop.src("raw_events"))
    return wh.read(wh.write(profiles, "customer_360", "marts"))
