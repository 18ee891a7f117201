"""Hand-written cases for table writes, checks, merges, JSON and periods. All rows are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import sf_dir
from sparkmart.operators import history, maintenance
from sparkmart.operators.checks import Check, check_regex, row_check, run_suite, suite_counts
from sparkmart.operators.incremental import DuplicateKeyError, merge, run_daily_load
from sparkmart.operators.relational import pivot_dynamic
from sparkmart.plans.analytics import customer_cohort_retention
from sparkmart.plans.periods import calendar_with_sales, cohort_value
from sparkmart.sources.warehouse import Warehouse


@pytest.fixture
def wh(spark):
    return Warehouse.for_session(spark)


def test_a_failed_overwrite_leaves_the_old_table(spark, wh):
    relation = wh.write(spark.range(3), "kept_on_failure", "repairs")
    with pytest.raises(Exception):
        wh.write(spark.range(3).select(F.raise_error(F.lit("broken")).alias("id")), "kept_on_failure", "repairs")
    assert wh.read(relation).count() == 3


def test_stored_failures_are_replaced_after_a_pass(spark, wh):
    rows = spark.range(4)
    run_suite([Check("even_only", rows.where("id % 2 = 1"))], wh, "repairs_checks")
    stored = wh.relation("even_only", "repairs_checks")
    assert wh.read(stored).count() == 2
    run_suite([Check("even_only", rows.where("id > 10"))], wh, "repairs_checks")
    assert wh.read(stored).count() == 0


def test_patterns_match_in_full(spark):
    rows = spark.createDataFrame([("FR",), ("FR\n",), ("FRA",), (None,)], "c string")
    assert {r.c for r in check_regex(rows, "c", "^[A-Z]{2}").collect()} == {"FR\n", "FRA"}


def test_two_rows_for_one_key_are_refused(spark):
    target, batch = spark.createDataFrame([(1, "a")], "k int, v string"), spark.createDataFrame([(1, "b"), (1, "c")], "k int, v string")
    with pytest.raises(DuplicateKeyError):
        merge(target, batch, ["k"])
    copies = spark.createDataFrame([(1, "b"), (1, "b")], "k int, v string")
    assert [tuple(r) for r in merge(target, copies, ["k"]).collect()] == [(1, "b")]


def test_an_append_only_adds_files(spark, wh):
    relation = run_daily_load(wh, "repairs.appended", spark.range(3), "append")
    before = set(wh.read(relation).inputFiles())
    run_daily_load(wh, "repairs.appended", spark.range(3, 5), "append")
    assert before < set(wh.read(relation).inputFiles()) and wh.read(relation).count() == 5


def test_purge_within_a_day_without_survivors(spark, wh):
    rows = spark.createDataFrame([(dt.datetime(2024, 5, 1, 8), dt.date(2024, 5, 1)), (dt.datetime(2024, 5, 2, 8), dt.date(2024, 5, 2))], "at timestamp_ntz, day date")
    relation = wh.write(rows, "purged", "repairs", partition_by=["day"])
    maintenance.retention_purge(wh, relation, "at", dt.datetime(2024, 5, 1, 12), "day")
    assert [r.day for r in wh.read(relation).collect()] == [dt.date(2024, 5, 2)]


def test_statistics_of_a_table_of_many_files(spark, wh, tmp_path):
    spark.range(30).repartition(3).write.parquet(str(tmp_path / "many"))
    maintenance.analyse(wh, spark.read.parquet(str(tmp_path / "many")), "many", "repairs_stats")
    described = spark.sql("DESCRIBE EXTENDED repairs_stats.many").where("col_name = 'Statistics'").first()
    assert "30 rows" in described.data_type


def test_dynamic_pivot_takes_every_value(spark):
    pivoted = pivot_dynamic(spark.range(250).select(F.lit(1).alias("g"), F.concat(F.lit("v"), "id").alias("v")), ["g"], "v")
    assert len(pivoted.columns) == 251


def test_sales_calendar(spark):
    orders = spark.createDataFrame([(1, dt.date(2023, 7, 1), 1000), (1, dt.date(2024, 1, 1), 250), (2, dt.date(2024, 7, 1), None)], "customer_id long, order_date date, cents long")
    days = {r.calendar_date: r for r in calendar_with_sales(orders).collect()}
    assert len(days) == 365 + 366
    day = days[dt.date(2024, 1, 1)]
    assert tuple(day)[1:] == (dt.date(2024, 1, 1), dt.date(2024, 1, 31), "FY2024", "Q3", "M7", "W27", 2.5, 12.5)
    assert days[dt.date(2024, 7, 1)].fiscal_year == "FY2025" and days[dt.date(2024, 7, 1)].fiscal_revenue_to_date == 0


def test_cohort_value(spark):
    orders = spark.createDataFrame([(1, dt.date(2024, 1, 5), 1000), (2, dt.date(2024, 1, 9), None), (1, dt.date(2024, 3, 1), 500), (None, dt.date(2024, 5, 1), 900)], "customer_id long, order_date date, cents long")
    rows = [tuple(r) for r in cohort_value(orders).orderBy("months_since").collect()]
    january = dt.date(2024, 1, 1)
    assert rows == [(january, 0, 2, 2, 10.0, 10.0, 5.0), (january, 1, 2, 0, 0.0, 10.0, 5.0), (january, 2, 2, 1, 5.0, 15.0, 7.5)]


@pytest.mark.parametrize("strategy", ["merge", "merge_update_columns", "merge_predicate", "delete_insert"])
def test_a_load_rewrites_only_the_partitions_it_touches(spark, wh, strategy):
    def rows(*values):
        return spark.createDataFrame([(k, v, dt.datetime(2024, 1, d), m) for k, v, d, m in values], "k int, v string, at timestamp_ntz, m string")

    table = f"repairs.parts_{strategy}"
    options = {"keys": ["k"], "partition_col": "m", "update_columns": ["v", "at"], "eligible": F.col("at") >= F.lit(dt.datetime(2024, 1, 2)).cast("timestamp_ntz")}
    first = rows((1, "a", 1, "01"), (2, "a", 2, "02"), (3, "a", 3, "03"), (4, "a", 4, "03"))
    run_daily_load(wh, table, first, strategy, **options)
    untouched = {f for f in wh.read(table).inputFiles() if "m=01" in f}
    # Key 2 leaves its partition empty unless only the other columns are updated; 5 is new.
    run_daily_load(wh, table, rows((2, "b", 9, "04"), (3, "b", 9, "03"), (5, "b", 9, "05")), strategy, **options)
    moved = "02" if strategy == "merge_update_columns" else "04"
    assert {(r.k, r.v, r.m) for r in wh.read(table).collect()} == {(1, "a", "01"), (2, "b", moved), (3, "b", "03"), (4, "a", "03"), (5, "b", "05")}
    assert untouched and untouched <= set(wh.read(table).inputFiles())


def test_order_staging_reads_only_the_needed_columns(spark, capsys):
    customer_cohort_retention(spark, sf_dir("0.001")).explain("formatted")
    schemas = {line for line in capsys.readouterr().out.splitlines() if line.startswith("ReadSchema")}
    assert schemas == {"ReadSchema: struct<order_id:bigint,customer_id:bigint,ordered_at:timestamp_ntz,updated_at:timestamp_ntz>"}


def test_a_change_dated_before_the_return_of_a_customer_never_overlaps(spark):
    def day(n):
        return dt.datetime(2024, 1, n)

    # Missing from the second extract, back unchanged in the third, and in the fourth a change dated before the return.
    extracts = spark.createDataFrame([(1, day(7), 1, "paris", day(1)), (1, day(7), 2, "rome", day(1)), (2, day(14), 2, "rome", day(1)), (3, day(21), 1, "paris", day(1)),
                                      (4, day(28), 1, "lyon", day(10))], "run int, run_time timestamp_ntz, id int, city string, updated_at timestamp_ntz")
    expected = [("paris", day(1), day(14)), ("paris", day(14), day(14)), ("lyon", day(14), None)]
    whole = history.snapshot_history(extracts, "id", "run", "run_time", ["city", "updated_at"], hard_deletes=True)
    stepwise = None
    for run in range(1, 5):
        stepwise = history.snapshot_run(stepwise, extracts.where(F.col("run") == run), "id", day(7 * run), ["city", "updated_at"], hard_deletes=True)
    for result in (whole, stepwise):
        versions = result.where("id = 1").orderBy("updated_at", "valid_from").collect()
        assert sorted([(r.city, r.valid_from, r.valid_to) for r in versions], key=str) == sorted(expected, key=str)
        assert len({r.scd_id for r in versions}) == 3


def test_row_checks_of_one_table_share_a_scan(spark, capsys):
    rows = spark.read.parquet(f"{sf_dir('0.001')}/raw_orders.parquet")
    counts = suite_counts([row_check("no_total", rows, F.col("order_total_cents").isNull()), row_check("no_id", rows, F.col("order_id").isNull())])
    counts.explain("formatted")
    assert capsys.readouterr().out.count("ReadSchema") == 1
    assert {r.check_name: r.failures for r in counts.collect()} == {"no_total": rows.where("order_total_cents is null").count(), "no_id": rows.where("order_id is null").count()}
