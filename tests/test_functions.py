"""Column helpers: money, division, dates, calendars, tiers, masking."""

import datetime as dt

from pyspark.sql import functions as F

from sparkmart.functions.dates import date_dimension, date_spine, fiscal_columns, hours_between, month_end, week_start
from sparkmart.functions.numeric import cents_to_amount, safe_divide
from sparkmart.functions.tiers import map_values, tier_by_thresholds
from sparkmart.operators.projection import (
    apply_masking_policies, filtered_metric, partition_key, register_sql_macro, rename_and_cast, select_except,
)


def test_cents_round_half_up(spark):
    df = spark.createDataFrame([(12345,), (-5,), (None,)], "c bigint")
    assert [r[0] for r in df.select(cents_to_amount("c", 1)).collect()] == [123.5, -0.1, None]


def test_safe_divide_cases(spark):
    df = spark.createDataFrame([(100.0, 0.0), (200.0, 4.0), (None, 5.0), (1.0, None)], "n double, d double")
    assert [r[0] for r in df.select(safe_divide("n", "d", None)).collect()] == [None, 50.0, None, None]
    assert [r[0] for r in df.select(safe_divide("n", "d")).collect()] == [0, 50.0, None, 0]


def test_tiers(spark):
    df = spark.createDataFrame([(15,), (7,), (2,), (None,)], "n int")
    tiers = df.select(tier_by_thresholds("n", [("VIP", 10), ("Regular", 5)], "New")).collect()
    assert [r[0] for r in tiers] == ["VIP", "Regular", "New", "New"]
    mapped = df.select(map_values("n", {15: "a", 7: "b"}, "other")).collect()
    assert [r[0] for r in mapped] == ["a", "b", "other", "other"]


def test_fiscal_calendar_sample(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 1),)], "d date")
    r = df.select(*[c.alias(n) for n, c in fiscal_columns("d", 6).items()]).first()
    assert (r["fiscal_year"], r["fiscal_quarter"], r["fiscal_month"], r["fiscal_week"]) == (2024, 3, 7, 27)


def test_spine_and_dimension(spark):
    assert date_spine(spark, "2024-01-01", "2024-03-01").count() == 60
    assert date_spine(spark, "2024-01-01", "2024-03-01", "month").count() == 2
    dim = date_dimension(spark, "2024-01-01", "2024-01-07")
    assert dim.count() == 7
    assert dim.where("is_weekend").count() == 2
    row = spark.createDataFrame([(dt.date(2024, 2, 14),)], "d date").select(week_start("d"), month_end("d")).first()
    assert tuple(row) == (dt.date(2024, 2, 12), dt.date(2024, 2, 29))


def test_hours_across_midnight(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 23, 59), dt.datetime(2024, 1, 2, 0, 1))], "a timestamp_ntz, b timestamp_ntz")
    assert df.select(hours_between("a", "b")).first()[0] == 1


def test_projection_helpers(spark):
    # Made-up contact details for the test.
    df = spark.createDataFrame([("1", "true", "x@mail.com", "0612345678")], "id string, flag string, email string, phone string")
    out = rename_and_cast(df, {"flag": "is_flag"}, {"id": "bigint", "is_flag": "boolean"})
    assert out.dtypes[:2] == [("id", "bigint"), ("is_flag", "boolean")] and out.first()["is_flag"] is True
    assert select_except(df, ["phone"]).columns == ["id", "flag", "email"]
    masked = apply_masking_policies(df, {"email": "email", "phone": "phone"}).first()
    assert masked["email"] == "x***@mail.com" and masked["phone"] == "******5678"
    agg = df.agg(filtered_metric("n", "count", "id", F.col("flag") == "true")).first()
    assert agg["n"] == 1
    register_sql_macro(spark, "cents_to_units", "c BIGINT", "round(c / 100.0, 2)")
    assert float(spark.sql("SELECT cents_to_units(1234) AS v").first()["v"]) == 12.34


def test_partition_key(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 5, 17, 8),)], "t timestamp_ntz")
    got = df.select(partition_key("t"), partition_key("t", "month"), partition_key("t", "year")).first()
    assert tuple(got) == (dt.date(2024, 5, 17), dt.date(2024, 5, 1), dt.date(2024, 1, 1))
