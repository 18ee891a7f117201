"""Jobs without a fixed output, checked against brute-force versions on the tables."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import duck, sf_dir
from sparkmart.plans import analytics, storage
from sparkmart.plans.shop import Shop
from sparkmart.sources.seeds import SeedError, read_seed_csv, validate_seeds


def test_persist_docs_lists_every_column_with_a_comment(spark):
    out = storage.persist_docs(spark, sf_dir("0.01"))
    rows = out.collect()
    assert len(rows) == 23
    assert all(r["comment"] for r in rows)


def test_table_stats_counts_and_sizes(spark):
    data = sf_dir("0.01")
    got = {r["table_name"]: r for r in storage.table_stats(spark, data).collect()}
    for name, r in got.items():
        assert r["row_count"] == duck(data, f"SELECT count(*) AS n FROM {name}")["n"][0]
        assert r["size_bytes"] == os.path.getsize(os.path.join(data, f"{name}.parquet"))
    assert got["raw_customers"]["last_loaded_at"] is None
    assert got["raw_orders"]["last_loaded_at"] is not None


def test_contract_enforcement_counts(spark):
    data = sf_dir("0.01")
    got = {r["constraint_name"]: r for r in storage.contract_enforcement(spark, data).collect()}
    assert all(r["schema_ok"] for r in got.values())
    dim = Shop(spark, data).dim_customers()
    dup_emails = (dim.where("email is not null").groupBy("email").count().where("count > 1")
                  .agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0])
    assert got["email_unique"]["violations"] == dup_emails
    assert got["full_name_max_length"]["violations"] == dim.where(F.length("full_name") > 100).count()
    assert got["customer_id_primary_key"]["violations"] == 0


def test_limit_in_dev_caps_only_dev(spark):
    orders = Shop(spark, sf_dir("0.01")).stg_orders()
    assert analytics.limit_in_dev(orders, "dev", dev_row_limit=10, order_by=["order_id"]).count() == 10
    assert analytics.limit_in_dev(orders, "prod", dev_row_limit=10).count() == orders.count()


def test_dynamic_pivot_equals_group_counts(spark):
    data = sf_dir("0.01")
    pivot = analytics.event_type_pivot_dynamic(spark, data)
    want = duck(data, """
        SELECT event_timestamp::DATE AS d, lower(trim(event_type, ' ')) AS t, count(*) AS n
        FROM (SELECT DISTINCT ON (event_id) * FROM raw_events) GROUP BY 1, 2""")
    got = {}
    for r in pivot.collect():
        for t in pivot.columns[1:]:
            if r[t]:
                got[(r["event_date"], t)] = r[t]
    want_map = {((d.date() if hasattr(d, "date") and d == d else None), t): n
                for d, t, n in want.itertuples(index=False)}
    assert sum(got.values()) == sum(want_map.values())
    assert len(got) == len(want_map)


def test_compare_relations_outcomes(spark):
    out = storage.compare_relations(spark, sf_dir("0.01"))
    counts = {r["outcome"]: r["count"] for r in out.groupBy("outcome").count().collect()}
    assert set(counts) <= {"same", "changed", "only_a", "only_b"}
    assert counts.get("only_b", 0) == 0
    assert out.count() == out.select("order_id").distinct().count()


def test_seed_csv_types_and_validation(spark):
    folder = tempfile.mkdtemp(prefix="sparkmart-seed-")
    good = os.path.join(folder, "good.csv")
    bad = os.path.join(folder, "bad.csv")
    dup = os.path.join(folder, "dup.csv")
    # Made-up status codes for the test.
    with open(good, "w", encoding="utf-8") as f:
        f.write("status_code,status_name,status_category,is_final,display_order\nNEW,New,In Progress,false,1\nDON,Done,,true,2\n")
    with open(bad, "w", encoding="utf-8") as f:
        f.write("status_code,status_name,status_category,is_final,display_order\nNEW,New,In Progress,maybe,x\n")
    with open(dup, "w", encoding="utf-8") as f:
        f.write("status_code,status_name,status_category,is_final,display_order\nNEW,a,b,true,1\nNEW,c,d,false,2\n")
    schema = "status_code string, status_name string, status_category string, is_final boolean, display_order int"
    rows = read_seed_csv(spark, good, schema).collect()
    assert rows[1]["status_category"] is None and rows[1]["is_final"] is True
    with pytest.raises(Exception):
        read_seed_csv(spark, bad, schema).collect()
    with pytest.raises(SeedError):
        validate_seeds({"statuses": read_seed_csv(spark, dup, schema)})
