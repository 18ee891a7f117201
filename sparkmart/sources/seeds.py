"""Seeds: small versioned reference tables loaded with declared types.

A seed is validated before anything is written: its code column (the first
column) must be non-NULL and unique. One aggregate per seed gives the row
count and both checks, so validation is a single scan.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.sources.tables import SOURCE_SCHEMAS

SEED_NAMES = ("country_codes", "order_status_mapping", "payment_methods")


class SeedError(ValueError):
    """A seed failed validation; no seed was written."""


def read_seed_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """UTF-8 CSV with a header and declared types; an empty field is NULL.

    ``FAILFAST`` makes an unparseable value fail the read instead of
    silently becoming NULL.
    """
    return spark.read.csv(path, header=True, schema=schema, mode="FAILFAST", encoding="UTF-8")


def seed_schema(name: str) -> str:
    return SOURCE_SCHEMAS[name]


def seed_profile(df: DataFrame, key: str) -> dict:
    """Row count, non-NULL key count and distinct key count in one aggregate."""
    r = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(key).alias("keys"),
        F.count_distinct(key).alias("distinct_keys"),
    ).first()
    return {"rows": r["rows"], "keys": r["keys"], "distinct_keys": r["distinct_keys"]}


def validate_seeds(seeds: Mapping[str, DataFrame]) -> dict[str, int]:
    """Validate every seed's code column; raise :class:`SeedError` on the first failure.

    The profiles of all seeds are one union of aggregates, evaluated in one
    job. Returns the row count of each seed.
    """
    parts = [
        df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(df.columns[0]).alias("keys"),
            F.count_distinct(df.columns[0]).alias("distinct_keys"),
        ).select(F.lit(name).alias("seed"), "rows", "keys", "distinct_keys")
        for name, df in seeds.items()
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    profiles = {r["seed"]: r for r in union.collect()}
    counts = {}
    for name, df in seeds.items():
        key, p = df.columns[0], profiles[name]
        if p["keys"] != p["rows"]:
            raise SeedError(f"seed {name}: {p['rows'] - p['keys']} NULL values in {key}")
        if p["distinct_keys"] != p["keys"]:
            raise SeedError(f"seed {name}: repeated values in {key}")
        counts[name] = p["rows"]
    return counts


def load_seeds(warehouse, seeds: Mapping[str, DataFrame], custom_schema: str | None = None) -> DataFrame:
    """Validate all seeds, then write each as a replaced table.

    Output: one row per seed with ``seed_name`` and ``row_count``. A failed
    validation raises before any table is written.
    """
    validate_seeds(seeds)
    written = {name: warehouse.write(df, name, custom_schema) for name, df in seeds.items()}
    loaded = [
        warehouse.read(relation).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("seed_name"), "row_count"
        )
        for name, relation in written.items()
    ]
    out = loaded[0]
    for part in loaded[1:]:
        out = out.unionByName(part)
    return out
