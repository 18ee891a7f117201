"""Staging models: one cleaned table per raw source.

Staging renames, casts and normalises; it never joins. Each model is a pure
function of its raw DataFrame, so it can be composed lazily into the marts
or written as a table of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmart.functions.dates import to_date
from sparkmart.functions.numeric import cents_to_amount
from sparkmart.functions.text import clean_code, clean_email, join_names, trim_spaces
from sparkmart.operators.contracts import parse_schema
from sparkmart.operators.relational import latest_per_key

STG_CUSTOMERS_SCHEMA = parse_schema(
    "customer_id bigint, first_name string, last_name string, full_name string, email string, "
    "country_code string, is_active boolean, created_at timestamp_ntz"
)

STG_PRODUCTS_SCHEMA = parse_schema(
    "product_id bigint, product_name string, product_category string, price_cents bigint, "
    "price_amount double, currency_code string, is_available boolean"
)

STG_ORDERS_SCHEMA = parse_schema(
    "order_id bigint, customer_id bigint, product_id bigint, quantity bigint, status_code string, "
    "payment_method_code string, order_total_cents bigint, order_total double, "
    "discount_cents bigint, ordered_at timestamp_ntz, order_date date, shipped_at timestamp_ntz, "
    "delivered_at timestamp_ntz, updated_at timestamp_ntz, is_shipped boolean, is_delivered boolean"
)


def stg_customers(raw_customers: DataFrame) -> DataFrame:
    """Trimmed names, full name, normalised e-mail and country; inactive by default.

    Rows without a customer id are dropped; nothing is deduplicated, so a
    repeated e-mail stays visible to the uniqueness checks.
    """
    first = trim_spaces("first_name")
    last = trim_spaces("last_name")
    return raw_customers.where(F.col("customer_id").isNotNull()).select(
        "customer_id",
        first.alias("first_name"),
        last.alias("last_name"),
        join_names(first, last).alias("full_name"),
        clean_email("email").alias("email"),
        clean_code("country_code").alias("country_code"),
        F.coalesce(F.col("is_active"), F.lit(False)).alias("is_active"),
        "created_at",
    )


def stg_products(raw_products: DataFrame) -> DataFrame:
    """Trimmed text, price in currency units, upper-case currency; available by default."""
    return raw_products.where(F.col("product_id").isNotNull()).select(
        "product_id",
        trim_spaces("product_name").alias("product_name"),
        trim_spaces("category").alias("product_category"),
        "price_cents",
        cents_to_amount("price_cents").alias("price_amount"),
        clean_code("currency_code").alias("currency_code"),
        F.coalesce(F.col("is_available"), F.lit(True)).alias("is_available"),
    )


# Staged order columns that are computed, and the raw column each one comes from.
ORDER_COLUMNS_FROM = {
    "order_total": "order_total_cents", "order_date": "ordered_at", "is_shipped": "shipped_at", "is_delivered": "delivered_at",
}


def current_orders(raw_orders: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The order feed reduced to one current row per order id.

    Rows without an order id or order time are dropped; the version with the
    greatest ``updated_at`` wins, re-deliveries collapse. With ``columns``
    only these raw columns are read and shuffled, beside the deciding ones.
    """
    valid = raw_orders.where(F.col("order_id").isNotNull() & F.col("ordered_at").isNotNull())
    if columns is not None:
        valid = valid.select(*dict.fromkeys(["order_id", "updated_at", *columns]))
    return latest_per_key(valid, ["order_id"], ["updated_at"])


def stg_orders(raw_orders: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Current orders with cleaned codes, amounts in units, order date and shipping flags.

    ``columns`` names the staged columns a caller needs (all by default).
    """
    computed = {
        "status_code": clean_code("status_code"),
        "payment_method_code": clean_code("payment_method_code"),
        "order_total": cents_to_amount("order_total_cents"),
        "order_date": to_date("ordered_at"),
        "is_shipped": F.col("shipped_at").isNotNull(),
        "is_delivered": F.col("delivered_at").isNotNull(),
    }
    wanted = list(columns or STG_ORDERS_SCHEMA.names)
    current = current_orders(raw_orders, [ORDER_COLUMNS_FROM.get(c, c) for c in wanted])
    return current.select(*[computed.get(c, F.col(c)).alias(c) for c in wanted])
