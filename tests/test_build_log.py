"""Figures taken during writes, model events of a build, and histories that follow corrected files."""

import pytest
from conftest import sf_dir
from pyspark.sql import functions as F

from sparkmart.operators.audit import ModelLog, observed_write
from sparkmart.plans import build, snapshots
from sparkmart.sources.warehouse import Warehouse


def test_observed_write_measures_rows_and_constraints(spark):
    wh = Warehouse.for_session(spark)
    df = spark.range(10).withColumn("v", F.when(F.col("id") > 7, F.col("id")))
    assert observed_write(wh, df, "measured", "tests", missing=F.count_if(F.col("v").isNull()))[1] == {"rows": 10, "missing": 8}
    assert observed_write(wh, df.where("id < 0"), "measured", "tests")[1]["rows"] == 0
    assert observed_write(wh, df.limit(0), "measured", "tests")[1]["rows"] == 0


def test_failed_model_is_logged_as_error(spark):
    wh = Warehouse.for_session(spark)
    log = ModelLog(wh, "run_that_fails")
    with pytest.raises(Exception):
        log.write(spark.range(3).select(F.raise_error(F.lit("made to fail")).alias("x")), "broken", "tests")
    log.close("error")
    events = wh.read(wh.relation("run_log", "audit")).where("run_id = 'run_that_fails'").collect()
    assert sorted((e.node_name or "", e.phase, e.status or "") for e in events) == [("", "end", "error"), ("broken", "end", "error"), ("broken", "start", "")]


def test_history_follows_a_corrected_extract_file(spark, tmp_path):
    rows = spark.read.parquet(f"{sf_dir('0.001')}/crm_customer_extracts.parquet")
    target = str(tmp_path / "crm_customer_extracts.parquet")
    rows.write.parquet(target)
    before = snapshots.customer_current_version(spark, str(tmp_path)).count()
    # The correction keeps the number of the extract.
    rows.withColumn("city", F.lit("Corrected")).write.mode("overwrite").parquet(target)
    spark.catalog.refreshByPath(target)
    now = snapshots.customer_current_version(spark, str(tmp_path))
    assert now.count() == before == now.where("city = 'Corrected'").count()
