"""CRM customer history jobs built from the weekly full extracts.

The extracts are applied in ``extract_id`` order, each at its
``extracted_at``. Rows repeated inside one extract are copies and collapse
first. The type 2 histories are stored as snapshot tables; the type 0, 1
and 3 dimensions and the point-in-time lookups read the same history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmart.operators import history as H
from sparkmart.operators.relational import latest_per_key, point_in_time_join
from sparkmart.operators.versions import apply_extract, history_of_extracts
from sparkmart.plans.shop import Shop
from sparkmart.sources.tables import Sources, source_tag
from sparkmart.sources.warehouse import Warehouse

KEY = "customer_id"
RUN = "extract_id"
RUN_TIME = "extracted_at"
ATTRIBUTES = ["customer_name", "email", "city", "country_code", "loyalty_tier", "is_deleted", "updated_at"]
WATCHED = ["customer_name", "email", "city", "country_code", "loyalty_tier", "is_deleted"]
TIMESTAMP_SNAPSHOT = "crm_customers_snapshot"
SNAPSHOT_COLUMNS = ["scd_id", KEY, *ATTRIBUTES, "valid_from", "valid_to"]
DEFAULT_AS_OF = dt.datetime(2024, 11, 20)


def extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """CRM extract rows, one per customer and extract.

    Repeated rows of one extract are copies; should two differ, the one with
    the latest ``updated_at`` (then the greatest values) is kept, so the
    choice never depends on task order.
    """
    rows = Sources(spark, data_dir)("crm_customer_extracts")
    return latest_per_key(rows, [KEY, RUN], ["updated_at"])


def _newest_extract(spark: SparkSession, data_dir: str):
    """Number and time of the newest extract, or None."""
    runs = Sources(spark, data_dir)("crm_customer_extracts").where(F.col(RUN).isNotNull())
    return runs.groupBy(RUN).agg(F.min(RUN_TIME).alias(RUN_TIME)).orderBy(F.col(RUN).desc()).first()


def _files_state(spark: SparkSession, data_dir: str) -> str:
    """Changes whenever a file of the extracts is added, removed or rewritten. Reads no column of them."""
    files = Sources(spark, data_dir)("crm_customer_extracts").select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    return str(tuple(files.agg(F.count("*"), F.bit_xor(F.xxhash64(*files.columns))).first()))


def _write_snapshot(spark: SparkSession, data_dir: str, name: str, strategy: str, **options) -> DataFrame:
    """Store the history of all extracts but the newest, built in one pass, then apply
    the newest to the stored table, as each weekly run does."""
    wh = Warehouse.for_session(spark)
    state = _files_state(spark, data_dir)
    rows, newest = extracts(spark, data_dir), _newest_extract(spark, data_dir)
    number = newest[RUN] if newest else None
    earlier = rows.where(F.col(RUN) < F.lit(number))
    built = H.snapshot_history(earlier, KEY, RUN, RUN_TIME, ATTRIBUTES, strategy, **options)
    relation = wh.write(built.select(*SNAPSHOT_COLUMNS), f"{name}_{source_tag(data_dir)}", "snapshots")
    if newest:
        extract = rows.where(F.col(RUN) == F.lit(number))
        wh.replace(H.snapshot_run(wh.read(relation), extract, KEY, newest[RUN_TIME], ATTRIBUTES, strategy, **options), relation)
    wh.set_property(relation, "extract_files", state)
    return wh.read(relation)


def customer_snapshot_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type 2 history with the timestamp strategy; absent customers stay open."""
    return _write_snapshot(spark, data_dir, TIMESTAMP_SNAPSHOT, "timestamp")


def customer_snapshot_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type 2 history with the check strategy over the watched CRM columns."""
    return _write_snapshot(spark, data_dir, "crm_customers_snapshot_check", "check", check_cols=WATCHED)


def customer_snapshot_hard_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timestamp history that closes customers missing from an extract and reopens returns."""
    return _write_snapshot(spark, data_dir, "crm_customers_snapshot_hard_deletes", "timestamp", hard_deletes=True)


def stored_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored timestamp snapshot; it is written first where it is missing or the extract files have changed since."""
    wh = Warehouse.for_session(spark)
    relation = wh.relation(f"{TIMESTAMP_SNAPSHOT}_{source_tag(data_dir)}", "snapshots")
    if wh.exists(relation) and wh.property(relation, "extract_files") == _files_state(spark, data_dir):
        return wh.read(relation)
    return customer_snapshot_timestamp(spark, data_dir)


def customer_snapshot_apply_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the newest CRM extract to the stored customer history.

    The stored history covers the extracts before it. The result has every version and
    what the newest extract did to it: ``opened``, ``closed`` or ``unchanged``.
    """
    wh = Warehouse.for_session(spark)
    rows = extracts(spark, data_dir)
    runs = Sources(spark, data_dir)("crm_customer_extracts").groupBy(RUN).agg(F.min(RUN_TIME).alias(RUN_TIME))
    newest = runs.orderBy(F.col(RUN).desc_nulls_last()).first()
    number = newest[RUN] if newest else None
    earlier = F.col(RUN) < F.lit(number)
    stored = wh.write(history_of_extracts(rows.where(earlier), runs.where(earlier), KEY, RUN, RUN_TIME, ATTRIBUTES),
                      "crm_customers_history", "snapshots")
    if newest:
        extract = rows.where(F.col(RUN) == F.lit(number))
        wh.replace(apply_extract(wh.read(stored), extract, KEY, number, newest[RUN_TIME], ATTRIBUTES), stored)
    change = F.when(F.col("opened_by") == F.lit(number), "opened").when(F.col("closed_by") == F.lit(number), "closed").otherwise("unchanged")
    return wh.read(stored).select("scd_id", KEY, "version_number", *ATTRIBUTES, "valid_from", "valid_to", change.alias("change"))


def customer_current_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current CRM state per customer: the open version of the timestamp snapshot."""
    return H.current_versions(stored_history(spark, data_dir)).select(
        KEY, *ATTRIBUTES, "valid_from"
    )


def customer_state_as_of(spark: SparkSession, data_dir: str, t: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """CRM state of every customer at instant ``t`` (end-exclusive versions)."""
    return H.state_as_of(stored_history(spark, data_dir), t).select(
        KEY, *WATCHED, "valid_from", "valid_to"
    )


def customer_version_history(spark: SparkSession, data_dir: str, k: int | None = None) -> DataFrame:
    """All versions of one customer in time order.

    By default the customer with the most versions (ties: smallest id),
    chosen by an aggregate and a one-row top-k, never on the driver.
    """
    hist = stored_history(spark, data_dir)
    if k is None:
        pick = (
            hist.groupBy(KEY).agg(F.count(F.lit(1)).alias("_n"))
            .orderBy(F.col("_n").desc(), F.col(KEY).asc())
            .limit(1)
            .select(F.col(KEY).alias("_k"))
        )
    else:
        pick = spark.range(1).select(F.lit(k).cast("bigint").alias("_k"))
    one = hist.join(F.broadcast(pick), hist[KEY] == pick["_k"], "inner").drop("_k")
    numbered = one.withColumn(
        "version_number", F.row_number().over(Window.partitionBy(KEY).orderBy("valid_from"))
    )
    return numbered.select(
        KEY, F.col("version_number").cast("int"), "customer_name", "email", "city", "loyalty_tier",
        "valid_from", "valid_to",
    )


def customer_scd_type1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest extracted values per customer, with the extract they came from."""
    latest = H.scd_type1(extracts(spark, data_dir), KEY, RUN)
    return latest.select(KEY, *ATTRIBUTES, F.col(RUN).alias("last_extract_id"))


def customer_scd_type0(spark: SparkSession, data_dir: str) -> DataFrame:
    """First extracted values per customer, kept for good."""
    first = H.scd_type0(extracts(spark, data_dir), KEY, RUN)
    return first.select(KEY, *ATTRIBUTES, F.col(RUN).alias("first_extract_id"))


def customer_scd_type3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current and previous city per customer, with the time of the latest change."""
    return H.scd_type3(extracts(spark, data_dir), KEY, RUN, RUN_TIME, "city")


def orders_point_in_time_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each staged order with the CRM customer version valid when it was placed."""
    orders = Shop(spark, data_dir).stg_orders("order_id", KEY, "ordered_at", "order_total")
    versions = stored_history(spark, data_dir).select(
        KEY, "customer_name", "city", "loyalty_tier", "valid_from", "valid_to"
    )
    joined = point_in_time_join(orders, versions, KEY, "ordered_at")
    return joined.select(
        "order_id", KEY, "ordered_at", "order_total", "customer_name", "city", "loyalty_tier",
        F.col("valid_from").alias("version_valid_from"),
    )
