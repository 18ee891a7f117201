"""Stored version histories against a plain replay of the extracts in Python."""

import datetime as dt
import random

from conftest import sf_dir
from sparkmart.operators.versions import apply_extract, history_of_extracts

ATTRIBUTES = ["city", "updated_at"]
SCHEMA = "run int, run_time timestamp_ntz, id bigint, city string, updated_at timestamp_ntz"
DAY = dt.datetime(2024, 1, 1)


def day(n):
    return DAY + dt.timedelta(days=n)


def replayed(rows):
    """Versions as (id, number, city, valid_from, valid_to, opened_by, closed_by)."""
    versions = {}
    for run, time in sorted({(r[0], r[1]) for r in rows}):
        present = {r[2]: r for r in rows if r[0] == run}
        for key in present.keys() | versions.keys():
            own = versions.setdefault(key, [])
            current = own[-1] if own and own[-1]["to"] is None else None
            latest = max([d for v in own for d in (v["from"], v["to"]) if d], default=dt.datetime.min)
            if key not in present:
                if current:
                    current |= {"to": max(time, latest), "closed_by": run}
                continue
            _, _, _, city, updated = present[key]
            if current is None or updated > current["updated"]:
                start = max(updated, latest)
                if current:
                    current |= {"to": start, "closed_by": run}
                own.append({"city": city, "updated": updated, "from": start, "to": None, "opened_by": run, "closed_by": None})
    return {(k, n, v["city"], v["from"], v["to"], v["opened_by"], v["closed_by"]) for k, own in versions.items() for n, v in enumerate(own, 1)}


def found(history):
    rows = history.collect()
    assert len({r.scd_id for r in rows}) == len(rows)
    return {(r.id, r.version_number, r.city, r.valid_from, r.valid_to, r.opened_by, r.closed_by) for r in rows}


def built(spark, rows):
    extracts = spark.createDataFrame(rows, SCHEMA)
    return history_of_extracts(extracts, extracts.select("run", "run_time").distinct(), "id", "run", "run_time", ATTRIBUTES)


def test_a_returning_key_never_overlaps(spark):
    # Made-up extracts: key 1 is missing from the second, returns unchanged, and then has a change dated before its return.
    rows = [(1, day(7), 1, "paris", day(1)), (1, day(7), 2, "rome", day(2)), (2, day(14), 2, "rome", day(2)),
            (3, day(21), 1, "paris", day(1)), (3, day(21), 2, "rome", day(2)), (4, day(28), 1, "lyon", day(10)), (4, day(28), 2, "rome", day(2))]
    assert found(built(spark, rows)) == {
        (1, 1, "paris", day(1), day(14), 1, 2), (1, 2, "paris", day(14), day(14), 3, 4), (1, 3, "lyon", day(14), None, 4, None),
        (2, 1, "rome", day(2), None, 1, None)}


def test_one_pass_and_next_extract_equal_a_replay(spark):
    # Made-up extracts: many keys, each with its own random presence and change times.
    rng = random.Random(3)
    rows = [(run, day(7 * run), key, rng.choice(["paris", "lyon", None]), day(rng.randrange(7 * run + 3)))
            for run in range(1, 7) for key in range(150) if rng.random() < 0.7]
    assert found(built(spark, rows)) == replayed(rows)
    before = built(spark, [r for r in rows if r[0] < 6])
    before = spark.createDataFrame(before.collect(), before.schema)
    extract = spark.createDataFrame([r for r in rows if r[0] == 6], SCHEMA)
    after = apply_extract(before, extract, "id", 6, day(42), ATTRIBUTES)
    assert found(after) == replayed(rows)
    after = spark.createDataFrame(after.collect(), after.schema)
    assert found(apply_extract(after, extract, "id", 6, day(42), ATTRIBUTES)) == replayed(rows)


def test_newest_crm_extract_is_applied_to_the_stored_history(spark):
    from sparkmart.plans import snapshots

    data = sf_dir("0.001")
    rows = [tuple(r) for r in snapshots.extracts(spark, data).select("extract_id", "extracted_at", "customer_id", "city", "updated_at").collect()]
    newest = max(r[0] for r in rows)
    expected = {(*v[:5], "opened" if v[5] == newest else "closed" if v[6] == newest else "unchanged") for v in replayed(rows)}
    result = snapshots.customer_snapshot_apply_extract(spark, data).collect()
    assert {(r.customer_id, r.version_number, r.city, r.valid_from, r.valid_to, r.change) for r in result} == expected
    assert len(result) == len(expected)
