"""Core marts: customer and product dimensions and the order fact.

Money is summed in exact integer cents and converted once, so thresholds
(segments, tiers) compare exact values and the doubles on output do not
depend on the order in which tasks add them up.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmart.functions.dates import as_date, days_between, hours_between
from sparkmart.functions.tiers import flag, tier_by_thresholds
from sparkmart.operators.contracts import parse_schema
from sparkmart.operators.relational import checked_lookup, row_number_within

DEFAULT_AS_OF = dt.date(2025, 1, 6)

# Customer segments by lifetime value, engagement cut-offs in days, product tiers.
CUSTOMER_SEGMENTS = [("VIP", 500), ("Regular", 200), ("Occasional", 50), ("New", 0)]
ENGAGEMENT_DAYS = [("Active", 30), ("At Risk", 90), ("Dormant", 180)]
HIGH_VALUE_MIN = 500
PRODUCT_PERFORMANCE = [("Best Seller", 100), ("Popular", 50), ("Regular", 0)]
PRICE_TIERS = [("Premium", 100), ("Mid-Range", 50)]
POPULAR_MIN_ORDERS = 5

DIM_CUSTOMERS_SCHEMA = parse_schema(
    "customer_id bigint, first_name string, last_name string, full_name string, email string, "
    "country_code string, country_name string, country_region string, country_currency string, "
    "is_active boolean, customer_since timestamp_ntz, total_orders bigint, completed_orders bigint, "
    "cancelled_orders bigint, lifetime_value double, average_order_value double, "
    "first_order_at timestamp_ntz, last_order_at timestamp_ntz, customer_lifespan_days int, "
    "customer_segment string, engagement_status string, is_high_value boolean, "
    "is_first_order_same_day boolean"
)

DIM_PRODUCTS_SCHEMA = parse_schema(
    "product_id bigint, product_name string, product_category string, price_cents bigint, "
    "price_amount double, currency_code string, is_available boolean, total_orders bigint, "
    "total_quantity_sold bigint, total_revenue double, avg_order_value double, "
    "unique_customers bigint, first_sold_at timestamp_ntz, last_sold_at timestamp_ntz, "
    "product_performance_tier string, price_tier string, is_popular boolean"
)

FCT_ORDERS_SCHEMA = parse_schema(
    "order_id bigint, customer_id bigint, product_id bigint, customer_name string, "
    "customer_email string, customer_country_code string, customer_country_name string, "
    "customer_region string, product_name string, product_category string, "
    "product_unit_price double, quantity bigint, order_total_cents bigint, order_total double, "
    "status_code string, status_name string, status_category string, is_status_final boolean, "
    "payment_method_code string, payment_method_name string, payment_method_category string, "
    "ordered_at timestamp_ntz, order_date date, shipped_at timestamp_ntz, "
    "delivered_at timestamp_ntz, hours_to_ship bigint, hours_to_deliver bigint, "
    "total_fulfillment_hours bigint, is_shipped boolean, is_delivered boolean, "
    "is_first_order boolean, is_completed boolean, is_cancelled boolean, "
    "customer_order_number int, net_revenue double"
)

COMPLETED = "Completed"
CANCELLED = "Cancelled"


def cents_sum_to_amount(cents: Column) -> Column:
    """Exact decimal amount of a sum of cents."""
    return cents.cast("decimal(38,0)") / F.lit(100)


def with_status_category(orders: DataFrame, statuses: DataFrame) -> DataFrame:
    """Attach ``status_category`` by exact status code (unknown codes get NULL)."""
    lookup = checked_lookup(
        statuses.select(F.col("status_code").alias("_sc"), "status_category")
    )
    return orders.join(lookup, orders["status_code"] == lookup["_sc"], "left").drop("_sc")


def customer_order_metrics(orders: DataFrame) -> DataFrame:
    """Order counts, completed value and first/last order per customer id."""
    completed = F.col("status_category") == COMPLETED
    completed_cents = F.when(completed, F.col("order_total_cents"))
    return orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(completed).alias("completed_orders"),
        F.count_if(F.col("status_category") == CANCELLED).alias("cancelled_orders"),
        F.sum(completed_cents).alias("_value_cents"),
        F.count(completed_cents).alias("_value_n"),
        F.min("ordered_at").alias("first_order_at"),
        F.max("ordered_at").alias("last_order_at"),
    )


def dim_customers(
    stg_customers: DataFrame,
    stg_orders: DataFrame,
    statuses: DataFrame,
    countries: DataFrame,
    as_of: dt.date = DEFAULT_AS_OF,
) -> DataFrame:
    """One row per staged customer: geography, order counts, value, segment, engagement."""
    metrics = customer_order_metrics(with_status_category(stg_orders, statuses))
    country = checked_lookup(
        countries.select(
            F.col("country_code").alias("_cc"),
            F.col("country_name"),
            F.col("region").alias("country_region"),
            F.col("currency_code").alias("country_currency"),
        )
    )
    c = stg_customers.alias("c")
    m = metrics.alias("m")
    joined = c.join(m, F.col("c.customer_id") == F.col("m.customer_id"), "left").join(
        country, F.col("c.country_code") == country["_cc"], "left"
    )
    value = F.coalesce(cents_sum_to_amount(F.col("_value_cents")), F.lit(0).cast("decimal(38,2)"))
    avg_value = F.when(
        F.col("_value_n") > 0, F.col("_value_cents").cast("double") / (F.col("_value_n") * 100)
    )
    d = as_date(as_of)
    last = F.col("last_order_at")
    engagement = F.when(last.isNull(), F.lit("Never Ordered"))
    for label, days in ENGAGEMENT_DAYS:
        engagement = engagement.when(
            last >= F.date_sub(d, days).cast("timestamp_ntz"), F.lit(label)
        )
    engagement = engagement.otherwise(F.lit("Churned"))
    return joined.select(
        F.col("c.customer_id").alias("customer_id"),
        "first_name",
        "last_name",
        "full_name",
        "email",
        F.col("c.country_code").alias("country_code"),
        "country_name",
        "country_region",
        "country_currency",
        "is_active",
        F.col("created_at").alias("customer_since"),
        F.coalesce("total_orders", F.lit(0)).cast("bigint").alias("total_orders"),
        F.coalesce("completed_orders", F.lit(0)).cast("bigint").alias("completed_orders"),
        F.coalesce("cancelled_orders", F.lit(0)).cast("bigint").alias("cancelled_orders"),
        value.cast("double").alias("lifetime_value"),
        avg_value.cast("double").alias("average_order_value"),
        "first_order_at",
        "last_order_at",
        days_between("first_order_at", "last_order_at").cast("int").alias("customer_lifespan_days"),
        tier_by_thresholds(value, CUSTOMER_SEGMENTS, "Prospect", strict_last=("New",)).alias(
            "customer_segment"
        ),
        engagement.alias("engagement_status"),
        (value >= HIGH_VALUE_MIN).alias("is_high_value"),
        flag(F.to_date("created_at") == F.to_date("first_order_at")).alias(
            "is_first_order_same_day"
        ),
    )


def dim_products(stg_products: DataFrame, stg_orders: DataFrame, statuses: DataFrame) -> DataFrame:
    """One row per staged product: sales, distinct buyers, performance and price tiers.

    An order counts for the product on its header line.
    """
    orders = with_status_category(stg_orders, statuses)
    completed_cents = F.when(F.col("status_category") == COMPLETED, F.col("order_total_cents"))
    metrics = orders.groupBy(F.col("product_id").alias("_pid")).agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("quantity").alias("total_quantity_sold"),
        F.sum(completed_cents).alias("_rev_cents"),
        F.count(completed_cents).alias("_rev_n"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.min("ordered_at").alias("first_sold_at"),
        F.max("ordered_at").alias("last_sold_at"),
    )
    joined = stg_products.join(metrics, stg_products["product_id"] == metrics["_pid"], "left")
    revenue = F.coalesce(cents_sum_to_amount(F.col("_rev_cents")), F.lit(0).cast("decimal(38,2)"))
    avg_value = F.when(
        F.col("_rev_n") > 0, F.col("_rev_cents").cast("double") / (F.col("_rev_n") * 100)
    )
    price = F.col("price_cents").cast("decimal(38,0)") / 100
    total_orders = F.coalesce("total_orders", F.lit(0)).cast("bigint")
    return joined.select(
        "product_id",
        "product_name",
        "product_category",
        "price_cents",
        "price_amount",
        "currency_code",
        "is_available",
        total_orders.alias("total_orders"),
        F.coalesce("total_quantity_sold", F.lit(0)).cast("bigint").alias("total_quantity_sold"),
        revenue.cast("double").alias("total_revenue"),
        avg_value.cast("double").alias("avg_order_value"),
        F.coalesce("unique_customers", F.lit(0)).cast("bigint").alias("unique_customers"),
        "first_sold_at",
        "last_sold_at",
        tier_by_thresholds(revenue, PRODUCT_PERFORMANCE, "New/No Sales", strict_last=("Regular",)).alias(
            "product_performance_tier"
        ),
        tier_by_thresholds(price, PRICE_TIERS, "Budget").alias("price_tier"),
        (total_orders >= POPULAR_MIN_ORDERS).alias("is_popular"),
    )


def fct_orders(
    stg_orders: DataFrame,
    stg_customers: DataFrame,
    stg_products: DataFrame,
    statuses: DataFrame,
    payment_methods: DataFrame,
    countries: DataFrame,
) -> DataFrame:
    """One row per staged order with denormalised attributes, fulfilment hours and flags.

    Orders are numbered within their customer's whole history (NULL customer
    ids form one group) by order time, then order id.
    """
    numbered = row_number_within(
        stg_orders, ["customer_id"], "ordered_at", ["order_id"], "customer_order_number"
    )
    customers = stg_customers.select(
        F.col("customer_id").alias("_cid"),
        F.col("full_name").alias("customer_name"),
        F.col("email").alias("customer_email"),
        F.col("country_code").alias("customer_country_code"),
    )
    products = stg_products.select(
        F.col("product_id").alias("_prid"),
        "product_name",
        "product_category",
        F.col("price_amount").alias("product_unit_price"),
    )
    status = checked_lookup(
        statuses.select(
            F.col("status_code").alias("_sc"),
            "status_name",
            "status_category",
            F.col("is_final").alias("is_status_final"),
        )
    )
    payment = checked_lookup(
        payment_methods.select(
            F.col("payment_method_code").alias("_pm"),
            "payment_method_name",
            F.col("payment_category").alias("payment_method_category"),
        )
    )
    country = checked_lookup(
        countries.select(
            F.col("country_code").alias("_cc"),
            F.col("country_name").alias("customer_country_name"),
            F.col("region").alias("customer_region"),
        )
    )
    o = numbered
    joined = (
        o.join(customers, o["customer_id"] == customers["_cid"], "left")
        .join(products, o["product_id"] == products["_prid"], "left")
        .join(status, o["status_code"] == status["_sc"], "left")
        .join(payment, o["payment_method_code"] == payment["_pm"], "left")
        .join(country, F.col("customer_country_code") == country["_cc"], "left")
    )
    completed = flag(F.col("status_category") == COMPLETED)
    return joined.select(
        "order_id",
        "customer_id",
        "product_id",
        "customer_name",
        "customer_email",
        "customer_country_code",
        "customer_country_name",
        "customer_region",
        "product_name",
        "product_category",
        "product_unit_price",
        "quantity",
        "order_total_cents",
        "order_total",
        "status_code",
        "status_name",
        "status_category",
        "is_status_final",
        "payment_method_code",
        "payment_method_name",
        "payment_method_category",
        "ordered_at",
        "order_date",
        "shipped_at",
        "delivered_at",
        hours_between("ordered_at", "shipped_at").alias("hours_to_ship"),
        hours_between("shipped_at", "delivered_at").alias("hours_to_deliver"),
        hours_between("ordered_at", "delivered_at").alias("total_fulfillment_hours"),
        "is_shipped",
        "is_delivered",
        (F.col("customer_order_number") == 1).alias("is_first_order"),
        completed.alias("is_completed"),
        flag(F.col("status_category") == CANCELLED).alias("is_cancelled"),
        "customer_order_number",
        F.when(completed, F.col("order_total")).otherwise(F.lit(0.0)).alias("net_revenue"),
    )


def fct_order_lines(
    raw_order_lines: DataFrame, stg_orders: DataFrame, stg_products: DataFrame, statuses: DataFrame
) -> DataFrame:
    """One row per order line of a staged order, with order and product attributes.

    Lines repeated under one (order_id, line_number) are copies and collapse.
    Amounts are in currency units; ``net_line_revenue`` counts completed
    orders only. A product bought in a large share of lines is a hot key of
    the product join; that join is either a checked broadcast or, for a large
    catalogue, a sort-merge join whose skewed partitions adaptive execution
    splits.
    """
    from sparkmart.functions.keys import surrogate_key
    from sparkmart.functions.numeric import cents_to_amount

    lines = raw_order_lines.dropDuplicates(["order_id", "line_number"])
    orders = with_status_category(stg_orders, statuses).select(
        F.col("order_id").alias("_oid"), "customer_id", "order_date", "status_category"
    )
    products = stg_products.select(F.col("product_id").alias("_pid"), "product_name", "product_category")
    joined = lines.join(orders, lines["order_id"] == orders["_oid"], "inner").join(
        products, lines["product_id"] == products["_pid"], "left"
    )
    completed = flag(F.col("status_category") == COMPLETED)
    line_total = cents_to_amount("line_total_cents")
    return joined.select(
        surrogate_key("order_id", "line_number").alias("line_key"),
        "order_id", "line_number", "product_id", "product_name", "product_category",
        "customer_id", "order_date", "status_category", "quantity",
        cents_to_amount("unit_price_cents").alias("unit_price"),
        line_total.alias("line_total"),
        completed.alias("is_completed"),
        F.when(completed, line_total).otherwise(F.lit(0.0)).alias("net_line_revenue"),
    )
