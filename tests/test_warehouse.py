"""Warehouse writes: schema naming, swaps of partitioned tables, staged replace, comments."""

import os
import tempfile

from pyspark.sql import functions as F

from sparkmart.sources.warehouse import Warehouse, generate_schema_name


def fresh(spark):
    return Warehouse(spark, location_root=os.path.join(tempfile.mkdtemp(prefix="sparkmart-wh-"), "wh"))


def test_schema_names():
    assert generate_schema_name("prod", "analytics", "staging") == "staging"
    assert generate_schema_name("dev", "analytics", "staging") == "analytics_staging"
    assert generate_schema_name("dev", "analytics", None) == "analytics"


def test_swap_partitioned_tables_keeps_both_readable(spark):
    wh = fresh(spark)
    old = spark.range(10).withColumn("p", (F.col("id") % 3).cast("int"))
    new = spark.range(100, 120).withColumn("p", (F.col("id") % 4).cast("int"))
    wh.write(old, "w.live", partition_by=["p"])
    wh.write(new, "w.next", partition_by=["p"])
    wh.swap("w.live", "w.next")
    assert sorted(r[0] for r in wh.read("w.live").select("id").collect()) == list(range(100, 120))
    assert sorted(r[0] for r in wh.read("w.next").select("id").collect()) == list(range(10))
    assert wh.read("w.live").where("p = 3").count() == 5


def test_replace_from_own_state(spark):
    wh = fresh(spark)
    wh.write(spark.range(5), "w.t")
    current = wh.read("w.t")
    wh.replace(current.withColumn("id", F.col("id") * 2), "w.t")
    assert sorted(r[0] for r in wh.read("w.t").collect()) == [0, 2, 4, 6, 8]
    assert not wh.exists("w.t__staging")


def test_insert_overwrite_touches_only_batch_partitions(spark):
    wh = fresh(spark)
    wh.write(spark.range(9).withColumn("p", (F.col("id") % 3).cast("int")), "w.io", partition_by=["p"])
    batch = spark.createDataFrame([(100, 1)], "id bigint, p int")
    wh.insert_overwrite(batch, "w.io")
    got = sorted((r["p"], r["id"]) for r in wh.read("w.io").collect())
    assert got == [(0, 0), (0, 3), (0, 6), (1, 100), (2, 2), (2, 5), (2, 8)]


def test_comments_are_stored(spark):
    wh = fresh(spark)
    wh.write(spark.range(1), "w.c", comment="a table", column_comments={"id": "the key"})
    cols = {c.name: c.description for c in spark.catalog.listColumns("w.c")}
    assert cols["id"] == "the key"
