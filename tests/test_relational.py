"""Relational operators against brute-force versions on made-up rows."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from sparkmart.functions.dates import hours_between
from sparkmart.functions.keys import surrogate_key
from sparkmart.operators.relational import latest_per_key, point_in_time_join, row_number_within


def test_row_number_within_matches_window(spark):
    rnd = random.Random(7)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(600):
        cust = 1 if rnd.random() < 0.4 else rnd.choice([2, 3, None])  # one hot customer
        t = None if rnd.random() < 0.02 else base + dt.timedelta(minutes=rnd.randrange(0, 60 * 24 * 5, 7))
        rows.append((i, cust, t))
    df = spark.createDataFrame(rows, "id bigint, cust bigint, t timestamp_ntz")
    fast = row_number_within(df, ["cust"], "t", ["id"], "n")
    w = Window.partitionBy("cust").orderBy(F.col("t").asc_nulls_first(), "id")
    slow = df.withColumn("n", F.row_number().over(w))
    assert sorted(map(tuple, fast.select("id", "n").collect())) == sorted(map(tuple, slow.select("id", "n").collect()))


def test_latest_per_key_breaks_ties_deterministically(spark):
    t = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame([(1, "a", t), (1, "b", t), (2, "c", t)], "k bigint, v string, ts timestamp_ntz")
    got = {r["k"]: r["v"] for r in latest_per_key(df, ["k"], ["ts"]).collect()}
    assert got == {1: "b", 2: "c"}


def test_point_in_time_join_keeps_every_fact(spark):
    T = dt.datetime
    facts = spark.createDataFrame([(1, 10, T(2024, 1, 5)), (2, 10, T(2024, 1, 10)), (3, 11, T(2024, 1, 1))],
                                  "fid bigint, k bigint, at timestamp_ntz")
    versions = spark.createDataFrame(
        [(10, "old", T(2024, 1, 1), T(2024, 1, 10)), (10, "new", T(2024, 1, 10), None)],
        "k bigint, attr string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    got = {r["fid"]: r["attr"] for r in point_in_time_join(facts, versions, "k", "at").collect()}
    assert got == {1: "old", 2: "new", 3: None}


def test_hour_boundaries(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 10, 50), dt.datetime(2024, 1, 1, 12, 10))], "a timestamp_ntz, b timestamp_ntz")
    assert df.select(hours_between("a", "b")).first()[0] == 2
    assert df.select(hours_between("b", "a")).first()[0] == -2


def test_surrogate_key_separates_fields_and_nulls(spark):
    df = spark.createDataFrame([("ab", "c"), ("a", "bc"), (None, "c"), ("", "c")], "x string, y string")
    keys = [r[0] for r in df.select(surrogate_key("x", "y")).collect()]
    assert len(set(keys)) == 4 and all(len(k) == 32 for k in keys)
