"""Intermediate tables and document splits shared by the corpus operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmart.session import checkpoint_dir


def stored(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Cuts the lineage: later steps survive lost executors without repeating
    the work before this point. The files stay until the folder is cleared.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_lean(df: DataFrame, name: str) -> DataFrame:
    """As `stored`, on less disk: compressed harder, and the shuffle files behind ``df`` are removed at once instead of some time later."""
    conf, setting = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(setting, None)
    conf.set(setting, "true")
    try:
        return stored(df, name, compression="zstd")
    finally:
        conf.unset(setting) if before is None else conf.set(setting, before)


def split_of(doc_id: Column, parts: int) -> Column:
    """Stable split number of a document, 0 to ``parts - 1``: crc32 of its id as text."""
    return F.pmod(F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")), F.lit(parts)).cast("int")


def bounded_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """The ``rows`` rows whose hashed ``key`` is smallest: the same rows in every run."""
    return df.orderBy(F.xxhash64(key), key).limit(rows)
