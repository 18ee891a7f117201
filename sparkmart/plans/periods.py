"""Sales by calendar and fiscal period, and customer value by cohort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmart.plans.marts import COMPLETED, with_status_category
from sparkmart.plans.shop import Shop
from sparkmart.sources.warehouse import Warehouse

FISCAL_START_MONTH = 7


def amount(cents: Column) -> Column:
    """Cents, NULL as none, to currency units."""
    return F.coalesce(cents, F.lit(0)).cast("double") / 100


def orders_with_completed_cents(shop: Shop) -> DataFrame:
    orders = with_status_category(shop.stg_orders("customer_id", "order_date", "status_code", "order_total_cents"), shop.statuses())
    return orders.select("customer_id", "order_date", F.when(F.col("status_category") == COMPLETED, F.col("order_total_cents")).alias("cents"))


def calendar_with_sales(orders: DataFrame) -> DataFrame:
    """One row per day of every year with orders: periods, completed revenue and its fiscal year-to-date total."""
    years = orders.agg(F.year(F.min("order_date")).alias("first"), F.year(F.max("order_date")).alias("last")).where("first is not null")
    one = F.lit(1)
    days = years.select(F.explode(F.sequence(F.make_date("first", one, one), F.make_date("last", F.lit(12), F.lit(31)))).alias("calendar_date"))
    sales = orders.groupBy(F.col("order_date").alias("sold_on")).agg(F.sum("cents").alias("cents"))
    day = F.col("calendar_date")
    month = (F.month(day) + 12 - FISCAL_START_MONTH) % 12 + 1
    start = F.add_months(F.trunc(day, "month"), 1 - month)
    dated = days.join(sales, day == F.col("sold_on"), "left").withColumn("fiscal_start", start)
    # At most 366 rows per fiscal year.
    to_date = F.sum("cents").over(Window.partitionBy("fiscal_start").orderBy("calendar_date"))
    return dated.select(
        "calendar_date",
        F.trunc(day, "week").alias("week_start"),
        F.last_day(day).alias("month_end"),
        F.concat(F.lit("FY"), F.year(F.add_months("fiscal_start", 11))).alias("fiscal_year"),
        F.concat(F.lit("Q"), F.ceil(month / 3)).alias("fiscal_quarter"),
        F.concat(F.lit("M"), month).alias("fiscal_month"),
        F.concat(F.lit("W"), F.floor(F.date_diff(day, F.col("fiscal_start")) / 7) + 1).alias("fiscal_week"),
        amount(F.col("cents")).alias("revenue"),
        amount(to_date).alias("fiscal_revenue_to_date"),
    )


def sales_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sales calendar and return it."""
    wh = Warehouse.for_session(spark)
    return wh.read(wh.write(calendar_with_sales(orders_with_completed_cents(Shop(spark, data_dir))), "sales_calendar", "marts"))


def cohort_value(orders: DataFrame) -> DataFrame:
    """Active customers, revenue and value per customer for each first-order month and each month since."""
    monthly = orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id", F.trunc("order_date", "month").alias("month")).agg(F.sum("cents").alias("cents"))
    cohorts = monthly.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    latest = monthly.agg(F.max("month").alias("latest"))
    since = F.months_between("month", "cohort_month").cast("int")
    active = monthly.join(cohorts, "customer_id").groupBy("cohort_month", since.alias("months_since")).agg(
        F.count("*").alias("active_customers"), F.sum("cents").alias("cents"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))
    # One row against the few cohorts.
    months = F.sequence(F.lit(0), F.months_between("latest", "cohort_month").cast("int"))
    grid = sizes.join(F.broadcast(latest)).select("cohort_month", "cohort_size", F.explode(months).alias("months_since"))
    total = F.sum("cents").over(Window.partitionBy("cohort_month").orderBy("months_since"))
    return grid.join(active, ["cohort_month", "months_since"], "left").select(
        "cohort_month", "months_since", "cohort_size", F.coalesce("active_customers", F.lit(0)).alias("active_customers"),
        amount(F.col("cents")).alias("revenue"), amount(total).alias("cumulative_revenue"), (amount(total) / F.col("cohort_size")).alias("lifetime_value"))


def customer_lifetime_value_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime value of every monthly cohort."""
    return cohort_value(orders_with_completed_cents(Shop(spark, data_dir)))
