"""Data-quality jobs on the shop tables: singular checks, column tests and suites.

Every check job returns its violations (no rows means pass). Suites evaluate
many checks in one job, store the failing rows of each failing check in its
own table and report a failure count and status per check.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.functions.text import clean_code, clean_label
from sparkmart.operators import checks as C
from sparkmart.operators.relational import drop_copies
from sparkmart.plans.shop import Shop
from sparkmart.sources.warehouse import Warehouse

CHECK_AS_OF = dt.datetime(2025, 1, 6)


# -- singular checks -----------------------------------------------------------
def no_orphan_orders(shop: Shop, orders: DataFrame | None = None) -> DataFrame:
    """Staged orders whose customer is missing, including orders without a customer."""
    orders = orders if orders is not None else shop.stg_orders("order_id", "customer_id")
    return C.check_no_orphans(orders, shop.stg_customers(), "customer_id").select(
        "order_id", "customer_id"
    )


def order_totals_match_lines(shop: Shop) -> DataFrame:
    lines = drop_copies(shop.src("raw_order_lines"))
    return C.check_totals_match_lines(
        shop.stg_orders("order_id", "order_total_cents"), lines, "order_id", "order_total_cents", "line_total_cents",
        tolerance=1, lines_total_name="lines_total_cents",
    ).select("order_id", "order_total_cents", F.col("lines_total_cents").cast("bigint"))


def discount_limit(shop: Shop, limit: float = 0.5) -> DataFrame:
    return C.check_discount_limit(shop.stg_orders("order_id", "order_total_cents", "discount_cents"), "discount_cents", "order_total_cents", limit).select(
        "order_id", "order_total_cents", "discount_cents", "discount_ratio"
    )


def ship_before_order(shop: Shop) -> DataFrame:
    return C.check_date_order(shop.stg_orders("order_id", "ordered_at", "shipped_at"), "ordered_at", "shipped_at").select(
        "order_id", "ordered_at", "shipped_at"
    )


def ledger_balance(shop: Shop) -> DataFrame:
    return C.check_ledger_balance(shop.src("journal_entries"))


def valid_email(shop: Shop) -> DataFrame:
    return C.check_valid_email(shop.stg_customers(), "email").select("customer_id", "email")


def events_not_in_future(shop: Shop, as_of=CHECK_AS_OF) -> DataFrame:
    return C.check_not_in_future(shop.src("raw_events"), "event_timestamp", as_of).select(
        "event_id", "event_timestamp"
    )


def email_per_country_unique(shop: Shop) -> DataFrame:
    customers = shop.stg_customers().where(F.col("email").isNotNull())
    return C.check_unique_combination(customers, ["email", "country_code"]).select(
        "email", "country_code", F.col("n").alias("customers")
    )


def delivered_has_date(shop: Shop) -> DataFrame:
    return C.check_conditional_not_null(shop.stg_orders("order_id", "status_code", "delivered_at"), "delivered_at", "status_code", "DLV").select(
        "order_id", "status_code"
    )


def payment_within_tolerance(shop: Shop, tolerance_pct: float = 1.0) -> DataFrame:
    payments = drop_copies(shop.src("raw_payments"), ["payment_id"]).where(
        clean_label("payment_status") == "succeeded"
    )
    orders = shop.stg_orders("order_id", "order_total_cents", "discount_cents").select(
        F.col("order_id").alias("_oid"),
        (F.col("order_total_cents") - F.coalesce(F.col("discount_cents"), F.lit(0))).alias(
            "amount_due_cents"
        ),
    )
    joined = payments.join(orders, payments["order_id"] == orders["_oid"], "inner")
    return C.check_within_tolerance(joined, "amount_cents", "amount_due_cents", tolerance_pct).select(
        "payment_id", "order_id", "amount_cents", "amount_due_cents"
    )


def product_name_length(shop: Shop, min_length: int = 1, max_length: int = 255) -> DataFrame:
    return C.check_string_length(shop.stg_products(), "product_name", min_length, max_length).select(
        "product_id", F.char_length("product_name").cast("int").alias("name_length")
    )


def line_quantity_range(shop: Shop, min_value: int = 1, max_value: int = 100) -> DataFrame:
    return C.check_range(shop.src("raw_order_lines"), "quantity", min_value, max_value).select(
        "order_id", "line_number", "quantity"
    )


def currency_accepted(shop: Shop) -> DataFrame:
    return C.check_accepted_values(shop.stg_products(), "currency_code", C.VALID_CURRENCIES).select(
        "product_id", "currency_code"
    )


def country_code_format(shop: Shop) -> DataFrame:
    return C.check_regex(shop.src("raw_customers"), "country_code", "^[A-Z]{2}$").select(
        "customer_id", "country_code"
    )


def events_recency(shop: Shop, as_of=CHECK_AS_OF, interval=dt.timedelta(days=1)) -> DataFrame:
    return C.check_recency(shop.src("raw_events"), "event_timestamp", as_of, interval).select(
        F.col("max_at").alias("max_event_at")
    )


def row_count(shop: Shop, min_value: int = 1, max_value: int = 1_000_000_000) -> DataFrame:
    return C.check_row_count(shop.src("raw_orders"), min_value, max_value)


def not_empty_string(shop: Shop) -> DataFrame:
    return C.check_not_empty_string(shop.src("raw_products"), "product_name").select(
        "product_id", "product_name"
    )


def line_total_expression(shop: Shop) -> DataFrame:
    return C.check_expression(
        shop.src("raw_order_lines"), "line_total_cents = quantity * unit_price_cents"
    ).select("order_id", "line_number", "line_total_cents")


def column_profile(shop: Shop) -> DataFrame:
    """Not-constant, at-least-one and distinct-count tests, one row per test."""
    orders = shop.src("raw_orders")
    customers = shop.src("raw_customers")
    status_distinct = orders.agg(F.count_distinct(clean_code("status_code")).alias("observed"))
    parts = [
        orders.agg(F.count_distinct("status_code").alias("observed")).select(
            F.lit("orders_status_not_constant").alias("test_name"), "observed",
            (F.col("observed") == 1).alias("failed"),
        ),
        customers.agg(F.count("email").alias("observed")).select(
            F.lit("customers_email_at_least_one").alias("test_name"), "observed",
            (F.col("observed") == 0).alias("failed"),
        ),
        status_distinct.select(
            F.lit("status_distinct_count").alias("test_name"), "observed",
            (F.col("observed") != 9).alias("failed"),
        ),
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("test_name", F.col("observed").cast("bigint"), "failed")


SINGULAR_CHECKS = {
    "check_no_orphan_orders": no_orphan_orders,
    "check_order_totals_match_lines": order_totals_match_lines,
    "check_discount_limit": discount_limit,
    "check_ship_before_order": ship_before_order,
    "check_ledger_balance": ledger_balance,
    "check_valid_email": valid_email,
    "check_events_not_in_future": events_not_in_future,
    "check_email_per_country_unique": email_per_country_unique,
    "check_delivered_has_date": delivered_has_date,
    "check_payment_within_tolerance": payment_within_tolerance,
    "check_product_name_length": product_name_length,
    "check_line_quantity_range": line_quantity_range,
    "check_currency_accepted": currency_accepted,
    "check_country_code_format": country_code_format,
    "check_events_recency": events_recency,
    "check_row_count": row_count,
    "check_not_empty_string": not_empty_string,
    "check_line_total_expression": line_total_expression,
    "check_column_profile": column_profile,
}


def run_check(name: str, spark: SparkSession, data_dir: str) -> DataFrame:
    return SINGULAR_CHECKS[name](Shop(spark, data_dir))


# One job function per check, taking (spark, data_dir).
def check_no_orphan_orders(spark, data_dir): return no_orphan_orders(Shop(spark, data_dir))
def check_order_totals_match_lines(spark, data_dir): return order_totals_match_lines(Shop(spark, data_dir))
def check_discount_limit(spark, data_dir): return discount_limit(Shop(spark, data_dir))
def check_ship_before_order(spark, data_dir): return ship_before_order(Shop(spark, data_dir))
def check_ledger_balance(spark, data_dir): return ledger_balance(Shop(spark, data_dir))
def check_valid_email(spark, data_dir): return valid_email(Shop(spark, data_dir))
def check_events_not_in_future(spark, data_dir): return events_not_in_future(Shop(spark, data_dir))
def check_email_per_country_unique(spark, data_dir): return email_per_country_unique(Shop(spark, data_dir))
def check_delivered_has_date(spark, data_dir): return delivered_has_date(Shop(spark, data_dir))
def check_payment_within_tolerance(spark, data_dir): return payment_within_tolerance(Shop(spark, data_dir))
def check_product_name_length(spark, data_dir): return product_name_length(Shop(spark, data_dir))
def check_line_quantity_range(spark, data_dir): return line_quantity_range(Shop(spark, data_dir))
def check_currency_accepted(spark, data_dir): return currency_accepted(Shop(spark, data_dir))
def check_country_code_format(spark, data_dir): return country_code_format(Shop(spark, data_dir))
def check_events_recency(spark, data_dir): return events_recency(Shop(spark, data_dir))
def check_row_count(spark, data_dir): return row_count(Shop(spark, data_dir))
def check_not_empty_string(spark, data_dir): return not_empty_string(Shop(spark, data_dir))
def check_line_total_expression(spark, data_dir): return line_total_expression(Shop(spark, data_dir))
def check_column_profile(spark, data_dir): return column_profile(Shop(spark, data_dir))


# -- suites ----------------------------------------------------------------------
def shop_check_suite(shop: Shop) -> list[C.Check]:
    """The nightly suite: severity and thresholds per check."""
    # Staged once for all checks of orders.
    orders = shop.stg_orders("order_id", "customer_id", "ordered_at", "shipped_at", "order_total_cents", "discount_cents")
    return [
        C.Check("check_no_orphan_orders", no_orphan_orders(shop, orders), "error", (">", 0), (">", 1000)),
        C.Check("check_ship_before_order", ship_before_order(shop), "warn", (">", 0), None,
                rows=orders, fails=C.out_of_order("ordered_at", "shipped_at")),
        C.Check("check_discount_limit", discount_limit(shop), "warn", (">", 10), None,
                rows=orders, fails=C.over_discounted("discount_cents", "order_total_cents")),
        C.Check("check_valid_email", valid_email(shop), "error", (">", 0), (">", 100)),
        C.Check("check_line_quantity_range", line_quantity_range(shop), "error", (">", 0), (">", 0)),
        C.Check("check_events_not_in_future", events_not_in_future(shop), "warn", (">", 0), None),
    ]


def check_suite_summary(spark: SparkSession, data_dir: str, fail_on_error: bool = False) -> DataFrame:
    """Run the nightly suite; store failing rows per check; report count and status.

    ``fail_on_error=True`` raises after storing when a check ends in error.
    """
    shop = Shop(spark, data_dir)
    wh = Warehouse.for_session(spark)
    summary = C.run_suite(shop_check_suite(shop), wh, "dq_failures", fail_on_error=fail_on_error)
    return summary.select("check_name", "severity", "failures", "status")


def source_tests(shop: Shop) -> list[C.Check]:
    """Declared tests on the raw sources, on raw values, all at warning severity."""
    cu, pr, orr = shop.src("raw_customers"), shop.src("raw_products"), shop.src("raw_orders")
    countries, statuses, methods = shop.countries(), shop.statuses(), shop.payment_methods()
    warn = dict(severity="warn", warn_if=(">", 0), error_if=None)
    return [
        C.unique_check("customers_id_unique", cu, "customer_id", **warn),
        C.not_null_check("customers_id_not_null", cu, "customer_id", **warn),
        C.unique_check("customers_email_unique", cu, "email", **warn),
        C.not_null_check("customers_email_not_null", cu, "email", **warn),
        C.exists_check("customers_country_exists", cu, "country_code", countries, "country_code", **warn),
        C.unique_check("products_id_unique", pr, "product_id", **warn),
        C.not_null_check("products_id_not_null", pr, "product_id", **warn),
        C.unique_check("orders_id_unique", orr, "order_id", **warn),
        C.not_null_check("orders_id_not_null", orr, "order_id", **warn),
        C.exists_check("orders_customer_exists", orr, "customer_id", cu, "customer_id", **warn),
        C.exists_check("orders_product_exists", orr, "product_id", pr, "product_id", **warn),
        C.exists_check("orders_status_accepted", orr, "status_code", statuses, "status_code", **warn),
        C.exists_check("orders_payment_exists", orr, "payment_method_code", methods, "payment_method_code", **warn),
    ]


def test_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the source tests; store failing rows per test; never fail (severity warn)."""
    shop = Shop(spark, data_dir)
    wh = Warehouse.for_session(spark)
    summary = C.run_suite(source_tests(shop), wh, "dq_sources")
    return summary.select(F.col("check_name").alias("test_name"), "failures", "status")


def mart_tests(dim_customers: DataFrame, dim_products: DataFrame, fct_orders: DataFrame) -> list[C.Check]:
    """Declared tests on the marts plus the two singular tests."""
    warn = dict(severity="warn", warn_if=(">", 0), error_if=None)
    segments = ["VIP", "Regular", "Occasional", "New", "Prospect"]
    return [
        C.unique_check("dim_customers_id_unique", dim_customers, "customer_id", model="dim_customers", **warn),
        C.not_null_check("dim_customers_id_not_null", dim_customers, "customer_id", model="dim_customers", **warn),
        C.row_check("dim_customers_segment_accepted", dim_customers, C.not_accepted("customer_segment", segments),
                    model="dim_customers", **warn),
        C.unique_check("dim_products_id_unique", dim_products, "product_id", model="dim_products", **warn),
        C.unique_check("fct_orders_id_unique", fct_orders, "order_id", model="fct_orders", **warn),
        C.not_null_check("fct_orders_id_not_null", fct_orders, "order_id", model="fct_orders", **warn),
        C.exists_check("fct_orders_customer_exists", fct_orders, "customer_id", dim_customers, "customer_id",
                       model="fct_orders", **warn),
        C.Check("no_orphan_orders",
                C.check_no_orphans(fct_orders, dim_customers, "customer_id"),
                model="fct_orders", **warn),
        C.row_check("revenue_not_negative", fct_orders, F.col("net_revenue") < 0, model="fct_orders", **warn),
    ]


def run_mart_tests(wh: Warehouse, dim_customers: str, dim_products: str, fct_orders: str) -> DataFrame:
    checks = mart_tests(wh.read(dim_customers), wh.read(dim_products), wh.read(fct_orders))
    summary = C.run_suite(checks, wh, "dq_marts")
    return summary.select(
        F.col("check_name").alias("test_name"), "model_name", "failures", "status"
    )


def test_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the three marts, then run the declared and singular mart tests."""
    from sparkmart.plans.build import build_marts

    wh = Warehouse.for_session(spark)
    built = build_marts(Shop(spark, data_dir), wh)
    return run_mart_tests(wh, built["dim_customers"], built["dim_products"], built["fct_orders"])

