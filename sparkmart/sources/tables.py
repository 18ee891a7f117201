"""Source scans: raw shop tables read by logical name with a declared schema.

A source is a raw table owned by another system. It is read, never modified.
Declaring the schema keeps the read free of inference and makes a type drift in
the upstream files fail loudly instead of silently changing the models.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

# Declared column types of the raw shop tables and the three reference tables.
SOURCE_SCHEMAS: dict[str, str] = {
    "raw_customers": (
        "customer_id bigint, first_name string, last_name string, email string, "
        "country_code string, created_at timestamp_ntz, is_active boolean"
    ),
    "raw_products": (
        "product_id bigint, product_name string, category string, price_cents bigint, "
        "currency_code string, is_available boolean"
    ),
    "raw_orders": (
        "order_id bigint, customer_id bigint, product_id bigint, quantity bigint, "
        "status_code string, payment_method_code string, order_total_cents bigint, "
        "discount_cents bigint, ordered_at timestamp_ntz, shipped_at timestamp_ntz, "
        "delivered_at timestamp_ntz, updated_at timestamp_ntz, _loaded_at timestamp_ntz"
    ),
    "raw_order_lines": (
        "order_id bigint, line_number int, product_id bigint, quantity bigint, "
        "unit_price_cents bigint, line_total_cents bigint"
    ),
    "raw_payments": (
        "payment_id string, order_id bigint, payment_method_code string, amount_cents bigint, "
        "paid_at timestamp_ntz, payment_status string"
    ),
    "raw_events": (
        "event_id bigint, user_id bigint, session_id string, event_type string, "
        "event_timestamp timestamp_ntz, properties string, _loaded_at timestamp_ntz"
    ),
    "crm_customer_extracts": (
        "extract_id int, extracted_at timestamp_ntz, customer_id bigint, customer_name string, "
        "email string, city string, country_code string, loyalty_tier string, "
        "is_deleted boolean, updated_at timestamp_ntz"
    ),
    "journal_entries": (
        "entry_id bigint, journal_id bigint, account_code string, entry_type string, "
        "amount decimal(14,2), is_posted boolean, posted_at timestamp_ntz, order_id bigint"
    ),
    "run_log": (
        "run_id string, target_name string, node_name string, phase string, "
        "logged_at timestamp_ntz, status string, rows_affected bigint, models_run int, "
        "models_failed int, tests_passed int, tests_failed int"
    ),
    "raw_order_line_changes": (
        "order_id bigint, line_number int, product_id bigint, quantity bigint, "
        "unit_price_cents bigint, is_removed boolean, updated_at timestamp_ntz, _loaded_at timestamp_ntz"
    ),
    "catalog_price_extracts": (
        "product_id bigint, price_cents bigint, cost_cents bigint, price_updated_at timestamp_ntz, "
        "extracted_at timestamp_ntz"
    ),
    "country_codes": (
        "country_code string, country_name string, region string, currency_code string, "
        "language_code string"
    ),
    "order_status_mapping": (
        "status_code string, status_name string, status_category string, is_final boolean, "
        "display_order int"
    ),
    "payment_methods": (
        "payment_method_code string, payment_method_name string, payment_category string, "
        "is_active boolean"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Location of one source table inside a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read source table ``name`` from ``data_dir`` with its declared schema.

    Unknown names are read with the schema stored in the files.
    """
    reader = spark.read
    schema = SOURCE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


class Sources:
    """The raw tables of one landing folder, addressed by logical name."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __call__(self, name: str) -> DataFrame:
        return source(self.spark, self.data_dir, name)

    def path(self, name: str) -> str:
        return table_path(self.data_dir, name)


def source_tag(path: str) -> str:
    """Short stable tag of a source location; tables and progress that belong to one source are named by it."""
    return hashlib.sha1(path.rstrip("/").encode("utf-8")).hexdigest()[:10]
