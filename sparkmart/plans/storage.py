"""Storage and maintenance jobs: layouts, publishing, backups, swaps, retention, stats.

Layouts decide how later reads prune: range-clustered files let date range
scans skip files, buckets let joins on the bucket key skip the shuffle, and
partitions let date filters skip folders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.functions.dates import as_timestamp
from sparkmart.operators import maintenance as M
from sparkmart.operators.contracts import Constraint, validate
from sparkmart.operators.compare import check_equality as multiset_difference
from sparkmart.operators.compare import compare_queries as multiset_summary
from sparkmart.operators.compare import compare_by_checksum
from sparkmart.operators.audit import daily_run_history, fold_runs
from sparkmart.plans import marts
from sparkmart.plans.shop import Shop
from sparkmart.sources.tables import Sources
from sparkmart.sources.warehouse import Warehouse

# Descriptions stored with the customer dimension.
DIM_CUSTOMERS_DOCS = {
    "_table": "One row per customer with geography, order history, value segment and engagement.",
    "customer_id": "Customer identifier from the source system.",
    "first_name": "First name, trimmed.",
    "last_name": "Last name, trimmed.",
    "full_name": "First and last name separated by one space.",
    "email": "E-mail address, trimmed and lower-cased.",
    "country_code": "ISO country code, trimmed and upper-cased.",
    "country_name": "Country name from the country seed.",
    "country_region": "Region of the country.",
    "country_currency": "Currency of the country.",
    "is_active": "Account active flag; unknown counts as inactive.",
    "customer_since": "Account creation time.",
    "total_orders": "Number of orders, any status.",
    "completed_orders": "Number of completed orders.",
    "cancelled_orders": "Number of cancelled orders.",
    "lifetime_value": "Sum of completed order totals.",
    "average_order_value": "Mean completed order total.",
    "first_order_at": "Time of the first order.",
    "last_order_at": "Time of the latest order.",
    "customer_lifespan_days": "Calendar days from the first to the latest order.",
    "customer_segment": "Value segment: VIP, Regular, Occasional, New or Prospect.",
    "engagement_status": "Activity by latest order: Active, At Risk, Dormant, Churned or Never Ordered.",
    "is_high_value": "Lifetime value of at least 500.",
    "is_first_order_same_day": "First order placed on the sign-up date.",
}
RAW_TABLES = ["raw_customers", "raw_products", "raw_orders", "raw_order_lines", "raw_payments", "raw_events"]
ORDER_BUCKETS = 64
RETENTION_AS_OF = dt.datetime(2025, 1, 6)
RETENTION_DAYS = 90
RUN_HISTORY_AS_OF = dt.datetime(2025, 1, 1)


def write_orders_clustered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged orders stored range-partitioned by order date and sorted within files."""
    orders = Shop(spark, data_dir).stg_orders()
    wh = Warehouse.for_session(spark)
    relation = M.write_clustered(wh, orders, "stg_orders_clustered", ["order_date"], ["order_date", "order_id"], "storage")
    return wh.read(relation).select("order_id", "order_date", "order_total")


def write_orders_bucketed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged orders stored in 64 buckets by customer id, sorted by customer id.

    Rows are brought together by bucket first, so that a task writes few files; a
    bucket is spread over four tasks, since one customer may hold much of it.
    """
    bucket, part = F.pmod(F.hash("customer_id"), F.lit(ORDER_BUCKETS)), F.pmod(F.hash("order_id"), F.lit(4))
    orders = Shop(spark, data_dir).stg_orders().repartition(bucket, part)
    wh = Warehouse.for_session(spark)
    relation = wh.write(orders, "stg_orders_bucketed", "storage",
                        bucket_by=(ORDER_BUCKETS, ["customer_id"]), sort_by=["customer_id"])
    return wh.read(relation).select("order_id", "customer_id")


def _events_with_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return Sources(spark, data_dir)("raw_events").withColumn("event_date", F.to_date("event_timestamp"))


def write_events_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw events stored with one partition per event date (NULL dates in their own)."""
    wh = Warehouse.for_session(spark)
    relation = M.write_partitioned(wh, _events_with_date(spark, data_dir), "events_by_date", ["event_date"],
                                   "storage", spread_by=["event_id"])
    return wh.read(relation)


def persist_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customer dimension with table and column comments; list them back."""
    shop = Shop(spark, data_dir)
    wh = Warehouse.for_session(spark)
    docs = {k: v for k, v in DIM_CUSTOMERS_DOCS.items() if not k.startswith("_")}
    relation = wh.write(shop.dim_customers(), "dim_customers_documented", "marts",
                        comment=DIM_CUSTOMERS_DOCS["_table"], column_comments=docs)
    return M.describe_columns(spark, relation)


def publish_to_environment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write staged customers where the dev target puts the staging schema; read it back."""
    shop = Shop(spark, data_dir)
    base = Warehouse.for_session(spark)
    dev = Warehouse(spark, target="dev", default_schema="analytics", location_root=base.location_root)
    relation = dev.write(shop.stg_customers(), "stg_customers", "staging")
    reader = Warehouse(spark, target="dev", default_schema="analytics")
    return reader.read(reader.relation("stg_customers", "staging")).select("customer_id", "email")


def backup_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy raw orders to a timestamped backup in the backups schema; read the copy."""
    wh = Warehouse.for_session(spark)
    raw = Sources(spark, data_dir)("raw_orders")
    relation = M.backup(wh, raw, "raw_orders", wh.schema_name(), dt.datetime.now(dt.timezone.utc))
    return wh.read(relation)


def blue_green_swap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order fact under a staging name and swap it with the live table."""
    shop = Shop(spark, data_dir)
    wh = Warehouse.for_session(spark)
    live = wh.relation("fct_orders_live", "marts")
    staging = live + "__next"
    wh.drop(staging)
    wh.write(shop.fct_orders(), staging)
    wh.swap(live, staging)
    return wh.read(live).select("order_id", "net_revenue")


def retention_purge_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store events by date, then purge those older than 90 days; undated events stay."""
    wh = Warehouse.for_session(spark)
    events = _events_with_date(spark, data_dir)
    relation = M.write_partitioned(wh, events, "events_retained", ["event_date"], "storage", spread_by=["event_id"])
    cutoff = RETENTION_AS_OF - dt.timedelta(days=RETENTION_DAYS)
    M.retention_purge(wh, relation, "event_timestamp", cutoff, "event_date")
    return wh.read(relation).drop("event_date")


def table_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, last load time and size on disk per raw table; refreshes statistics."""
    src = Sources(spark, data_dir)
    wh = Warehouse.for_session(spark)
    tables = {name: src(name) for name in RAW_TABLES}
    return M.table_stats(wh, tables, "_loaded_at", "raw")


def contract_enforcement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the customer dimension against its contract and constraints, then write it.

    The report has one row per constraint; any violation or schema mismatch
    blocks the write.
    """
    shop = Shop(spark, data_dir)
    model = shop.dim_customers()
    constraints = [
        Constraint("customer_id_not_null", "not_null", "customer_id"),
        Constraint("customer_id_primary_key", "primary_key", "customer_id"),
        Constraint("email_unique", "unique", "email", ignore_nulls=True),
        Constraint("lifetime_value_non_negative", "check", expression="lifetime_value >= 0"),
        Constraint("country_code_foreign_key", "foreign_key", "country_code",
                   parent=shop.countries(), parent_column="country_code"),
        Constraint("full_name_max_length", "max_length", "full_name", max_length=100),
    ]
    report = validate(model, marts.DIM_CUSTOMERS_SCHEMA, constraints)
    if not any(r["blocking"] for r in report):
        Warehouse.for_session(spark).write(model.select(*marts.DIM_CUSTOMERS_SCHEMA.fieldNames()),
                                           "dim_customers_contracted", "marts")
    return spark.createDataFrame(
        [(r["constraint_name"], r["violations"], r["schema_ok"]) for r in report],
        "constraint_name string, violations bigint, schema_ok boolean",
    )


def run_audit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per run of the build audit log: start, end, status and counts."""
    return fold_runs(Sources(spark, data_dir)("run_log"))


def run_history_daily(spark: SparkSession, data_dir: str, as_of: dt.datetime = RUN_HISTORY_AS_OF) -> DataFrame:
    """Runs, mean minutes, failed runs and failed tests per day over the last 30 days."""
    return daily_run_history(fold_runs(Sources(spark, data_dir)("run_log")), as_of, 30)


def compare_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the order fact against the one built from loads before 2025-01-01, by order id."""
    shop, wh = Shop(spark, data_dir), Warehouse.for_session(spark)
    early = shop.src("raw_orders").where(F.col("_loaded_at") < as_timestamp(dt.datetime(2025, 1, 1)))
    a, b = (wh.read(wh.write(fact, name, "staging")) for fact, name in ((shop.fct_orders(), "fct_orders_all"), (shop.fct_orders(early), "fct_orders_early")))
    return compare_by_checksum(a, b, ["order_id"])


def check_equality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines against their de-duplicated copy: the surplus copies per side."""
    lines = Sources(spark, data_dir)("raw_order_lines")
    cols = ["order_id", "line_number", "line_total_cents"]
    return multiset_difference(lines.select(*cols), lines.dropDuplicates().select(*cols), cols)


def compare_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw events against the stream-ingested table, as multisets of (event_id, user_id, event_timestamp)."""
    from sparkmart.streaming.ingest import events_stream_ingest

    cols = ["event_id", "user_id", "event_timestamp"]
    a = Sources(spark, data_dir)("raw_events").select(*cols)
    b = events_stream_ingest(spark, data_dir).select(*cols)
    return multiset_summary(a, b, cols)



def source_freshness(spark: SparkSession, data_dir: str, snapshotted_at: dt.datetime = RETENTION_AS_OF) -> DataFrame:
    """Freshness of the order feed (warn 12 h, error 24 h) and events (warn 1 h, error 6 h)."""
    from sparkmart.operators.freshness import source_freshness as freshness

    src = Sources(spark, data_dir)
    hours = dt.timedelta(hours=1)
    return freshness(
        {
            "raw_orders": (src("raw_orders"), "_loaded_at", 12 * hours, 24 * hours),
            "raw_events": (src("raw_events"), "_loaded_at", 1 * hours, 6 * hours),
        },
        snapshotted_at,
    )
