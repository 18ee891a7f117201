"""Table maintenance: physical layouts, backups, retention and statistics."""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmart.functions.dates import as_timestamp


def write_clustered(wh, df: DataFrame, name: str, range_by: Sequence[str], sort_by: Sequence[str],
                    custom_schema: str | None = None) -> str:
    """Write files that cover disjoint ranges of ``range_by``, rows sorted inside each file.

    Parquet min/max statistics then let a range filter skip whole files. The number
    of files follows the session's shuffle partitions and their adaptive merging.
    """
    laid_out = df.repartitionByRange(*range_by).sortWithinPartitions(*sort_by)
    return wh.write(laid_out, name, custom_schema)


def write_partitioned(wh, df: DataFrame, name: str, partition_by: Sequence[str],
                      custom_schema: str | None = None, spread_by: Sequence[str] = ()) -> str:
    """Write one folder per partition value.

    Rows are range-partitioned on the partition columns plus ``spread_by``
    first, so each task writes few folders and a hot partition value is
    still split across several tasks (and files).
    """
    laid_out = df.repartitionByRange(*partition_by, *spread_by) if spread_by or partition_by else df
    return wh.write(laid_out, name, custom_schema, partition_by=list(partition_by))


def describe_columns(spark, relation: str) -> DataFrame:
    """Column name, type and comment of a catalog table, as Spark reports them."""
    described = spark.sql(f"DESCRIBE TABLE {relation}")
    return described.where(
        F.col("col_name").isNotNull() & (F.col("col_name") != "") & ~F.col("col_name").startswith("#")
    ).select(F.col("col_name").alias("column_name"), "data_type", "comment").dropDuplicates(["column_name"])


def backup(wh, df: DataFrame, name: str, schema: str, at: dt.datetime) -> str:
    """Copy a table to ``<schema>_backups.<name>_backup_<YYYYMMDDHHMMSS>``."""
    relation = f"{schema}_backups.{name}_backup_{at.strftime('%Y%m%d%H%M%S')}"
    return wh.write(df, relation)


def retention_purge(wh, relation: str, ts_col: str, cutoff: dt.datetime, partition_col: str | None = None) -> None:
    """Delete rows older than ``cutoff``; rows without a time stay.

    For a table partitioned by the date of ``ts_col``, partitions entirely
    before the cutoff are dropped as metadata, and only the partition that
    straddles the cutoff is rewritten. Otherwise the survivors are rewritten
    through a staged replace.
    """
    cut = as_timestamp(cutoff)
    table = wh.read(relation)
    if partition_col is None:
        wh.replace(table.where(F.col(ts_col).isNull() | (F.col(ts_col) >= cut)), relation)
        return
    cut_date = cutoff.date()
    parts = wh.spark.sql(f"SHOW PARTITIONS {relation}")
    prefix = f"{partition_col}="
    old = (
        parts.where(F.col("partition").startswith(prefix))
        .select(F.substring(F.col("partition"), len(prefix) + 1, 64).alias("v"))
        .where(F.col("v") != "__HIVE_DEFAULT_PARTITION__")
        .where(F.to_date("v") < F.lit(cut_date))
    )
    specs = [f"PARTITION ({partition_col} = DATE'{row['v']}')" for row in old.collect()]
    if specs:
        wh.spark.sql(f"ALTER TABLE {relation} DROP IF EXISTS " + ", ".join(specs))
    if cutoff != dt.datetime.combine(cut_date, dt.time()):
        straddling = wh.read(relation).where(
            (F.col(partition_col) == F.lit(cut_date)) & (F.col(ts_col) >= cut)
        )
        if straddling.take(1):
            wh.insert_overwrite(straddling, relation)
        else:
            wh.spark.sql(f"ALTER TABLE {relation} DROP IF EXISTS PARTITION ({partition_col} = DATE'{cut_date}')")


def table_stats(wh, tables: Mapping[str, DataFrame], loaded_at: str = "_loaded_at",
                stats_schema: str | None = None) -> DataFrame:
    """Row count, newest load time and size on disk per table, as one union of aggregates.

    Size is the sum of the distinct files' sizes read from the file metadata
    column. Each table is also registered and analysed so the optimizer has
    fresh row counts and sizes.
    """
    parts = []
    for name, df in tables.items():
        last = F.max(loaded_at) if loaded_at in df.columns else F.lit(None).cast("timestamp_ntz")
        counts = df.agg(F.count(F.lit(1)).alias("row_count"), last.alias("last_loaded_at"))
        files = df.select("_metadata.file_path", "_metadata.file_size").distinct()
        size = files.agg(F.sum("file_size").alias("size_bytes"))
        parts.append(counts.crossJoin(size).select(F.lit(name).alias("table_name"), "row_count",
                                                   "last_loaded_at", F.col("size_bytes").cast("bigint")))
        if stats_schema is not None:
            analyse(wh, df, name, stats_schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def analyse(wh, df: DataFrame, name: str, schema: str) -> None:
    """Register the source's files as an external catalog table and compute its statistics.

    The table points at the files in place; nothing is copied.
    """
    wh.ensure_schema(schema)
    paths = df.inputFiles()
    if not paths:
        return
    folders = os.path.commonprefix([p.rsplit("/", 1)[0] + "/" for p in paths])
    location = paths[0] if len(paths) == 1 else folders.rsplit("/", 1)[0]
    relation = f"{schema}.{name}"
    wh.spark.sql(f"DROP TABLE IF EXISTS {relation}")
    wh.spark.sql(f"CREATE TABLE {relation} USING parquet LOCATION '{location}'")
    wh.spark.sql(f"ANALYZE TABLE {relation} COMPUTE STATISTICS")
