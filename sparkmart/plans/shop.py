"""The shop project: models over the raw shop tables, wired to the warehouse.

:class:`Shop` reads the raw tables of one landing folder and builds the
staged models lazily, so a mart composes its staging models into one plan
(ephemeral models) unless a job writes them. The ``*_job`` functions take a
session and a landing folder, run one model end to end (contract, write) and
return the written table read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sparkmart.operators.contracts import enforce_schema
from sparkmart.plans import marts, staging
from sparkmart.sources.seeds import SEED_NAMES, load_seeds
from sparkmart.sources.tables import Sources
from sparkmart.sources.warehouse import Warehouse


class Shop:
    """Raw tables of one landing folder and the models built from them."""

    def __init__(self, spark: SparkSession, data_dir: str, as_of: dt.date = marts.DEFAULT_AS_OF):
        self.spark = spark
        self.src = Sources(spark, data_dir)
        self.as_of = as_of

    # seeds
    def statuses(self) -> DataFrame:
        return self.src("order_status_mapping")

    def payment_methods(self) -> DataFrame:
        return self.src("payment_methods")

    def countries(self) -> DataFrame:
        return self.src("country_codes")

    # staging
    def stg_customers(self) -> DataFrame:
        return staging.stg_customers(self.src("raw_customers"))

    def stg_products(self) -> DataFrame:
        return staging.stg_products(self.src("raw_products"))

    def stg_orders(self, *columns: str, raw_orders: DataFrame | None = None) -> DataFrame:
        """Staged orders; naming the needed ``columns`` keeps the others out of the scan and the shuffle."""
        return staging.stg_orders(raw_orders if raw_orders is not None else self.src("raw_orders"), columns)

    # marts
    def dim_customers(self) -> DataFrame:
        return marts.dim_customers(
            self.stg_customers(), self.stg_orders("order_id", "customer_id", "status_code", "order_total_cents", "ordered_at"),
            self.statuses(), self.countries(), self.as_of
        )

    def dim_products(self) -> DataFrame:
        orders = self.stg_orders("order_id", "customer_id", "product_id", "quantity", "status_code", "order_total_cents", "ordered_at")
        return marts.dim_products(self.stg_products(), orders, self.statuses())

    def fct_orders(self, raw_orders: DataFrame | None = None) -> DataFrame:
        return marts.fct_orders(
            self.stg_orders(raw_orders=raw_orders),
            self.stg_customers(),
            self.stg_products(),
            self.statuses(),
            self.payment_methods(),
            self.countries(),
        )


def publish(
    warehouse: Warehouse, df: DataFrame, name: str, contract: T.StructType, custom_schema: str | None = None
) -> DataFrame:
    """Enforce the model's column contract, write it, and read it back."""
    checked = enforce_schema(df, contract)
    relation = warehouse.write(checked, name, custom_schema)
    return warehouse.read(relation)


def load_seeds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the three reference tables with declared types after validating their codes."""
    shop = Shop(spark, data_dir)
    wh = Warehouse.for_session(spark)
    return load_seeds(wh, {name: shop.src(name) for name in SEED_NAMES}, "seeds")


def stg_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean raw customers into the staging table."""
    shop = Shop(spark, data_dir)
    return publish(Warehouse.for_session(spark), shop.stg_customers(), "stg_customers",
                   staging.STG_CUSTOMERS_SCHEMA, "staging")


def stg_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean raw products into the staging table."""
    shop = Shop(spark, data_dir)
    return publish(Warehouse.for_session(spark), shop.stg_products(), "stg_products",
                   staging.STG_PRODUCTS_SCHEMA, "staging")


def stg_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the order feed: one current row per order."""
    shop = Shop(spark, data_dir)
    return publish(Warehouse.for_session(spark), shop.stg_orders(), "stg_orders",
                   staging.STG_ORDERS_SCHEMA, "staging")


def dim_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension under its 23-column contract."""
    shop = Shop(spark, data_dir)
    return publish(Warehouse.for_session(spark), shop.dim_customers(), "dim_customers",
                   marts.DIM_CUSTOMERS_SCHEMA, "marts")


def dim_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension under its 17-column contract."""
    shop = Shop(spark, data_dir)
    return publish(Warehouse.for_session(spark), shop.dim_products(), "dim_products",
                   marts.DIM_PRODUCTS_SCHEMA, "marts")


def fct_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order fact under its 35-column contract."""
    shop = Shop(spark, data_dir)
    return publish(Warehouse.for_session(spark), shop.fct_orders(), "fct_orders",
                   marts.FCT_ORDERS_SCHEMA, "marts")


def fct_order_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the line-level order fact: one row per line of a staged order."""
    shop = Shop(spark, data_dir)
    orders = shop.stg_orders("order_id", "customer_id", "status_code", "order_date")
    df = marts.fct_order_lines(shop.src("raw_order_lines"), orders, shop.stg_products(), shop.statuses())
    wh = Warehouse.for_session(spark)
    return wh.read(wh.write(df, "fct_order_lines", "marts"))
