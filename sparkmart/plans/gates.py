"""What must hold before and after a build: fresh sources and the checks that users wrote."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.functions.dates import as_timestamp
from sparkmart.operators.checks import run_suite
from sparkmart.operators.freshness import Freshness, StaleSource, check_freshness
from sparkmart.operators.text_checks import POSITIVE_VALUE, TextCheck, as_checks
from sparkmart.plans.build import build_core_marts
from sparkmart.plans.shop import Shop
from sparkmart.sources.tables import Sources
from sparkmart.sources.warehouse import Warehouse

SNAPSHOTTED_AT = dt.datetime(2025, 1, 1)
HOUR = dt.timedelta(hours=1)
DAY = dt.timedelta(days=1)

WITHOUT_PAYMENT = """
SELECT o.* FROM {stg_orders} o JOIN {order_status_mapping} s ON s.status_code = o.status_code AND s.status_category = 'Completed'
WHERE NOT EXISTS (SELECT 1 FROM {raw_payments} p WHERE p.order_id = o.order_id AND lower(trim(p.payment_status)) = 'succeeded')
"""
WITHOUT_REFUND = """
SELECT o.* FROM {stg_orders} o WHERE o.status_code = 'RFD'
AND NOT EXISTS (SELECT 1 FROM {raw_payments} p WHERE p.order_id = o.order_id AND lower(trim(p.payment_status)) = 'refunded')
"""


def user_checks() -> list[TextCheck]:
    """The shop's own checks; a further one needs only its text."""
    return [
        TextCheck("line_quantity_positive", POSITIVE_VALUE, {"table": "raw_order_lines", "column": F.col("quantity"), "allow_zero": False}),
        TextCheck("product_price_positive", POSITIVE_VALUE, {"table": "raw_products", "column": F.col("price_cents"), "allow_zero": True}),
        TextCheck("completed_without_payment", WITHOUT_PAYMENT, severity="warn"),
        TextCheck("refunded_without_refund", WITHOUT_REFUND, severity="warn"),
    ]


def user_defined_checks(spark: SparkSession, data_dir: str, further: tuple[TextCheck, ...] = ()) -> DataFrame:
    """Run the users' checks as one suite, each with its violating rows in a table of its own."""
    shop = Shop(spark, data_dir)

    def table(name: str) -> DataFrame:
        return shop.stg_orders("order_id", "status_code") if name == "stg_orders" else shop.src(name)

    summary = run_suite(as_checks(spark, [*user_checks(), *further], table), Warehouse.for_session(spark), "user_checks")
    return summary.select("check_name", "severity", "failures", "status")


def source_freshness_gate(spark: SparkSession, data_dir: str, snapshotted_at: dt.datetime = SNAPSHOTTED_AT) -> DataFrame:
    """Check every loaded source against its own rule, and store the result."""
    rules = {
        "raw_orders": Freshness("_loaded_at", 12 * HOUR, 24 * HOUR),
        "raw_events": Freshness("event_timestamp", HOUR, 6 * HOUR, F.col("event_timestamp") >= as_timestamp(snapshotted_at - 7 * DAY)),
        "raw_payments": Freshness("paid_at", 2 * HOUR, 6 * HOUR, F.lower(F.trim("payment_status")) == "succeeded"),
        "crm_customer_extracts": Freshness("extracted_at", 7 * DAY, 14 * DAY, ~F.col("is_deleted")),
        "journal_entries": Freshness("posted_at", 24 * HOUR, 48 * HOUR, F.col("is_posted")),
    }
    sources, wh = Sources(spark, data_dir), Warehouse.for_session(spark)
    return wh.read(wh.write(check_freshness({name: (sources(name), rule) for name, rule in rules.items()}, snapshotted_at), "source_freshness", "audit"))


def build_if_fresh(spark: SparkSession, data_dir: str, snapshotted_at: dt.datetime = SNAPSHOTTED_AT) -> DataFrame:
    """The nightly build, stopped before its first table if a source is stale."""
    stale = [r.source_name for r in source_freshness_gate(spark, data_dir, snapshotted_at).where("status = 'error'").collect()]
    if stale:
        raise StaleSource("stale sources: " + ", ".join(sorted(stale)))
    return build_core_marts(spark, data_dir)
