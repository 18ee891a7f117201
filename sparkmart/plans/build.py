"""The nightly build: seeds, staging, marts, tests, in dependency order.

Each model is checked against its column contract before it is written, so
a violation stops the build before that model's table changes. Models read
their upstream models from the tables just written, which cuts lineage and
lets every stage run from stored Parquet.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.operators.audit import ModelLog, log_event, new_run_id
from sparkmart.operators.contracts import enforce_schema
from sparkmart.plans import marts, staging
from sparkmart.plans.shop import Shop
from sparkmart.sources.seeds import SEED_NAMES, load_seeds
from sparkmart.sources.warehouse import Warehouse

MODEL_ORDER = ("stg_customers", "stg_products", "stg_orders", "dim_customers", "dim_products", "fct_orders")


def _write(writer: Warehouse | ModelLog, df: DataFrame, name: str, contract, schema: str) -> str:
    return writer.write(enforce_schema(df, contract), name, schema)


def build_marts(shop: Shop, wh: Warehouse, as_of: dt.date | None = None, log: ModelLog | None = None) -> dict[str, str]:
    """Stage the three sources and build the three marts; return their table names. With ``log``, each model is logged."""
    writer = log or wh
    as_of = as_of or shop.as_of
    built = {
        "stg_customers": _write(writer, shop.stg_customers(), "stg_customers", staging.STG_CUSTOMERS_SCHEMA, "staging"),
        "stg_products": _write(writer, shop.stg_products(), "stg_products", staging.STG_PRODUCTS_SCHEMA, "staging"),
        "stg_orders": _write(writer, shop.stg_orders(), "stg_orders", staging.STG_ORDERS_SCHEMA, "staging"),
    }
    customers, products, orders = (wh.read(built[n]) for n in ("stg_customers", "stg_products", "stg_orders"))
    statuses, methods, countries = shop.statuses(), shop.payment_methods(), shop.countries()
    built["dim_customers"] = _write(
        writer, marts.dim_customers(customers, orders, statuses, countries, as_of),
        "dim_customers", marts.DIM_CUSTOMERS_SCHEMA, "marts",
    )
    built["dim_products"] = _write(
        writer, marts.dim_products(products, orders, statuses), "dim_products", marts.DIM_PRODUCTS_SCHEMA, "marts"
    )
    built["fct_orders"] = _write(
        writer, marts.fct_orders(orders, customers, products, statuses, methods, countries),
        "fct_orders", marts.FCT_ORDERS_SCHEMA, "marts",
    )
    return built


def build_core_marts(spark: SparkSession, data_dir: str, as_of: dt.date = marts.DEFAULT_AS_OF) -> DataFrame:
    """Full rebuild: seeds, staging, marts with contracts, mart tests; logged as one run.

    Output: one row per built model with its row count and the number of
    mart tests on it that found failures. A rerun on the same input gives
    the same tables.
    """
    from sparkmart.plans.quality import run_mart_tests

    shop = Shop(spark, data_dir, as_of)
    wh = Warehouse.for_session(spark)
    run_id = new_run_id()
    log_event(wh, run_id, "start")
    log = ModelLog(wh, run_id)
    try:
        load_seeds(wh, {name: shop.src(name) for name in SEED_NAMES}, "seeds")
        seeds_schema = wh.schema_name("seeds")
        shop_seeded = _SeededShop(shop, wh, seeds_schema)
        built = build_marts(shop_seeded, wh, as_of, log)
        tests = run_mart_tests(wh, built["dim_customers"], built["dim_products"], built["fct_orders"])
    except Exception:
        log.close("error")
        raise
    counts = spark.createDataFrame([(name, log.rows[name]) for name in MODEL_ORDER], "model_name string, row_count long")
    failed = tests.where("failures > 0").groupBy("model_name").agg(
        F.count(F.lit(1)).alias("tests_failed")
    )
    summary = counts.join(failed, "model_name", "left").select(
        "model_name", "row_count", F.coalesce("tests_failed", F.lit(0)).cast("bigint").alias("tests_failed")
    )
    relation = wh.write(summary, "build_summary", "audit")
    result = wh.read(relation)
    stats = tests.agg(F.count_if(F.col("failures") > 0).alias("failed"), F.count_if(F.col("failures") == 0).alias("passed")).first()
    log.close("success", models_run=len(MODEL_ORDER), models_failed=0, tests_failed=stats["failed"], tests_passed=stats["passed"])
    return result


class _SeededShop(Shop):
    """A shop whose reference tables come from the loaded seed tables."""

    def __init__(self, shop: Shop, wh: Warehouse, seeds_schema: str):
        super().__init__(shop.spark, shop.src.data_dir, shop.as_of)
        self._wh = wh
        self._schema = seeds_schema

    def statuses(self) -> DataFrame:
        return self._wh.read(f"{self._schema}.order_status_mapping")

    def payment_methods(self) -> DataFrame:
        return self._wh.read(f"{self._schema}.payment_methods")

    def countries(self) -> DataFrame:
        return self._wh.read(f"{self._schema}.country_codes")
