"""Checks must fail on planted violations and pass on clean rows."""

import datetime as dt

from pyspark.sql import functions as F

from sparkmart.operators import checks as C
from sparkmart.operators import compare
from sparkmart.operators.contracts import Constraint, ContractViolation, enforce_schema, parse_schema, validate


def test_row_checks_find_planted_rows(spark):
    # Made-up customer rows with deliberate defects.
    df = spark.createDataFrame(
        [(1, "a@b.co", "FR", 5), (2, "bad-email", "fr", -1), (2, None, None, 200), (None, "x@y.z", "ZZ", 0)],
        "id bigint, email string, cc string, qty int",
    )
    assert C.check_unique(df, "id").count() == 1
    assert C.check_unique(df.where("id is null").unionByName(df.where("id is null")), "id").count() == 1
    assert C.check_not_null(df, "id").count() == 1
    assert C.check_valid_email(df, "email").count() == 1
    assert C.check_regex(df, "cc", "^[A-Z]{2}$").count() == 1
    assert C.check_range(df, "qty", 1, 100).count() == 3
    assert C.check_positive_value(df, "qty").count() == 1
    assert C.check_positive_value(df, "qty", allow_zero=False).count() == 2
    assert C.check_accepted_values(df, "cc", ["FR", "ZZ"]).count() == 1
    assert C.check_expression(df, "qty < 100").count() == 1


def test_relationships_and_orphans(spark):
    parents = spark.createDataFrame([(1,), (None,)], "id bigint")
    kids = spark.createDataFrame([(1,), (2,), (None,)], "pid bigint")
    assert C.check_relationships(kids, "pid", parents, "id").count() == 1
    assert C.check_no_orphans(kids, parents, "pid", "id").count() == 2


def test_tolerance_uses_signed_denominator(spark):
    df = spark.createDataFrame([(102, 100), (100, 0), (50, -100), (None, 10), (100, 100)], "a bigint, b bigint")
    assert C.check_within_tolerance(df, "a", "b", 1).count() == 1


def test_recency_and_row_count(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 1, 4),)], "t timestamp_ntz")
    assert C.check_recency(df, "t", dt.datetime(2025, 1, 6), dt.timedelta(days=1)).count() == 1
    assert C.check_recency(df, "t", dt.datetime(2025, 1, 4, 12), dt.timedelta(days=1)).count() == 0
    assert C.check_recency(df.limit(0), "t", dt.datetime(2025, 1, 6), dt.timedelta(days=1)).count() == 1
    assert C.check_row_count(df, 2, 5).count() == 1


def test_ledger_balance(spark):
    df = spark.createDataFrame(
        [(" Debit", 10.0, True), ("credit", 9.0, True), ("credit", 5.0, None), ("other", 1.0, True)],
        "entry_type string, amount double, is_posted boolean",
    )
    out = C.check_ledger_balance(df).collect()
    assert len(out) == 1 and float(out[0]["difference"]) == 1.0


def test_suite_status(spark):
    bad = spark.createDataFrame([(1,), (2,)], "x int")
    checks = [
        C.Check("a", bad, "error", (">", 0), (">", 1)),
        C.Check("b", bad, "error", (">", 0), (">", 5)),
        C.Check("c", bad.limit(0), "warn", (">", 0), None),
    ]
    got = {r["check_name"]: r["status"] for r in C.suite_counts(checks).collect()}
    assert got == {"a": "error", "b": "warn", "c": "pass"}


def test_contract_and_constraints(spark):
    contract = parse_schema("id bigint, name string")
    df = spark.createDataFrame([(1, "x"), (1, None)], "id bigint, name string")
    assert enforce_schema(df.select("name", "id"), contract).columns == ["id", "name"]
    try:
        enforce_schema(df.withColumn("id", F.col("id").cast("int")), contract)
        raise AssertionError("mistyped column accepted")
    except ContractViolation:
        pass
    report = validate(df, contract, [Constraint("pk", "primary_key", "id"), Constraint("nn", "not_null", "name")])
    got = {r["constraint_name"]: r["violations"] for r in report}
    assert got == {"pk": 2, "nn": 1}


def test_compare_operators(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x"), (2, None), (3, "z")], "k bigint, v string")
    b = spark.createDataFrame([(1, "x"), (2, None), (3, "w"), (4, "q")], "k bigint, v string")
    diff = {(r["side"], r["k"], r["n"]) for r in compare.check_equality(a, b, ["k", "v"]).collect()}
    assert diff == {("a", 1, 1), ("a", 3, 1), ("b", 3, 1), ("b", 4, 1)}
    summary = compare.compare_queries(a, b, ["k", "v"]).first()
    assert (summary["in_both"], summary["only_a"], summary["only_b"]) == (2, 2, 2)
    keyed = {r["k"]: r["outcome"] for r in compare.compare_relations(a.dropDuplicates(), b, ["k"]).collect()}
    assert keyed == {1: "same", 2: "same", 3: "changed", 4: "only_b"}


def test_key_checks_scan_each_table_once_and_equal_single_checks(spark):
    from conftest import sf_dir
    from sparkmart.operators import checks as C
    from sparkmart.plans.quality import source_tests
    from sparkmart.plans.shop import Shop

    checks = source_tests(Shop(spark, sf_dir("0.001").replace("sf0.001", "odd")))
    counts = C.suite_counts(checks)
    plan = counts._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 6
    assert {r.check_name: r.failures for r in counts.collect()} == {c.name: c.violations.count() for c in checks}
