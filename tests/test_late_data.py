"""As-of joins, the event ledger, stored histories and checks from text, on small made-up rows."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from sparkmart.operators import ledger
from sparkmart.operators.freshness import Freshness, check_freshness
from sparkmart.operators.text_checks import POSITIVE_VALUE, TextCheck, as_checks
from sparkmart.operators.version_store import VersionStore, versions_of_runs
from sparkmart.sources.warehouse import Warehouse

START = dt.datetime(2024, 3, 1)


def hours(n):
    return START + dt.timedelta(hours=n)


EVENTS = "event_id int, event_time timestamp_ntz, load_date date"


def made_up_deliveries():
    rng = random.Random(5)
    events = {i: rng.choice([None, hours(rng.randrange(0, 240))]) if i % 9 == 0 else hours(rng.randrange(0, 240)) for i in range(120)}
    out = []
    for i, time in events.items():
        for _ in range(rng.choice([1, 1, 2])):
            day = (time or START).date() + dt.timedelta(days=rng.choice([0, 0, 0, 1, 2, 4]))
            out.append((i, time, day))
    return out


def test_event_ledger_day_by_day_equals_one_pass(spark):
    wh = Warehouse.for_session(spark)
    rule = {"key": "event_id", "time": "event_time", "valid": F.col("event_time").isNotNull(), "late_days": 1}
    deliveries = made_up_deliveries()
    rows = spark.createDataFrame(deliveries, EVENTS)
    days = sorted({d for _, _, d in deliveries})
    events, runs = ledger.load_history(rows, **rule)
    want, loaded = sorted(map(tuple, runs.collect())), sorted(r.event_id for r in events.collect())
    assert len(loaded) == len(set(loaded)) == sum(r[5] for r in want)

    first = rows.where(F.col("load_date") == F.lit(days[0]))
    events, runs = ledger.load_history(first, **rule)
    events_table = wh.write(events, "late_events", "tests", partition_by=["load_date"])
    runs_table = wh.write(runs, "late_events_ledger", "tests")
    for day in [*days[1:], days[-1], days[3]]:
        ledger.load_day(wh, events_table, runs_table, rows.where(F.col("load_date") == F.lit(day)).drop("load_date"), day, **rule)
    assert sorted(map(tuple, wh.read(runs_table).collect())) == want
    assert sorted(r.event_id for r in wh.read(events_table).collect()) == loaded


def test_version_store_keeps_closed_versions_and_takes_runs_again(spark):
    wh = Warehouse.for_session(spark)
    rng = random.Random(7)
    days = [START.date() + dt.timedelta(days=i) for i in range(6)]
    rows = [(k, line, rng.randrange(100), hours(rng.randrange(2000)), rng.choice(days)) for k in range(8) for line in (1, 2) for _ in range(4)]
    source = spark.createDataFrame(rows, "order_id int, line int, quantity int, updated_at timestamp_ntz, run date")
    keys = ["order_id", "line"]
    want = sorted(str(tuple(r)) for r in versions_of_runs(source, keys, "run", "updated_at").drop("_ended_by").collect())

    store = VersionStore(wh, "lines", keys, "tests")
    store.create(versions_of_runs(source.where(F.col("run") <= F.lit(days[1])), keys, "run", "updated_at"))

    def closed_files():
        return set(wh.read(store.closed).inputFiles())

    for day in days[2:]:
        before = closed_files()
        for _ in range(2):
            store.apply(source.where(F.col("run") == F.lit(day)).drop("run"), day, "updated_at")
        assert before <= closed_files()
    got = sorted(str(tuple(r)) for r in store.history().select("order_id", "line", "quantity", "valid_from", "valid_to").collect())
    assert got == want


def test_text_checks_take_tables_columns_and_values(spark):
    stock = spark.createDataFrame([(1, -1), (2, 0), (3, 5), (4, None)], "id int, units int")
    checks = [
        TextCheck("strict", POSITIVE_VALUE, {"table": "stock", "column": F.col("units"), "allow_zero": False}),
        TextCheck("lenient", POSITIVE_VALUE, {"table": "stock", "column": F.col("units"), "allow_zero": True}),
        TextCheck("one_off", "SELECT id FROM {stock} WHERE id > {most}", {"most": 3}, "warn"),
    ]
    found = {c.name: sorted(r.id for r in c.violations.collect()) for c in as_checks(spark, checks, {"stock": stock}.__getitem__)}
    assert found == {"strict": [1, 2], "lenient": [1], "one_off": [4]}


def test_freshness_limits_and_filters(spark):
    rows = spark.createDataFrame([(hours(0), True), (hours(5), False), (hours(99), True), (None, True)], "t timestamp_ntz, good boolean")
    hour = dt.timedelta(hours=1)
    report = check_freshness({
        "at the limit": (rows, Freshness("t", 5 * hour, 9 * hour)),
        "own filter": (rows, Freshness("t", 5 * hour, 9 * hour, F.col("good"))),
        "warned": (rows, Freshness("t", 4 * hour, 9 * hour)),
        "empty": (rows.where("good is null"), Freshness("t", hour, hour)),
    }, hours(10)).collect()
    assert {r.source_name: (r.rows_checked, r.age_in_seconds, r.status) for r in report} == {
        "at the limit": (2, 18000, "pass"), "own filter": (1, 36000, "error"), "warned": (2, 18000, "warn"), "empty": (0, None, "error")}
