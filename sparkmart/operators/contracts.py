"""Schema contracts and constraints, checked before a model is written.

A contract fixes the exact column names and types of a model (column order
is ignored) plus constraints on its rows. Constraint checks run as one
aggregate over the model, so validating a large table costs one scan.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class ContractViolation(Exception):
    """Raised when a model does not meet its contract; nothing is written."""


_SIMPLE_TYPES = {
    "string": T.StringType(),
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "integer": T.IntegerType(),
    "smallint": T.ShortType(),
    "double": T.DoubleType(),
    "float": T.FloatType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "timestamp_ntz": T.TimestampNTZType(),
}
_DECIMAL = re.compile(r"decimal\((\d+),\s*(\d+)\)")


def parse_schema(ddl: str) -> T.StructType:
    """Flat schema from ``"name type, name type"`` text, without a session."""
    fields = []
    for part in re.split(r",(?![^(]*\))", ddl):
        name, type_text = part.strip().split(None, 1)
        type_text = type_text.strip().lower()
        m = _DECIMAL.fullmatch(type_text)
        dtype = T.DecimalType(int(m.group(1)), int(m.group(2))) if m else _SIMPLE_TYPES[type_text]
        fields.append(T.StructField(name, dtype, True))
    return T.StructType(fields)


def schema_differences(df: DataFrame, contract: T.StructType) -> list[str]:
    """Missing, extra and mistyped columns of ``df`` against ``contract``."""
    have = {f.name: f.dataType for f in df.schema.fields}
    want = {f.name: f.dataType for f in contract.fields}
    problems = [f"missing column {n}" for n in want if n not in have]
    problems += [f"extra column {n}" for n in have if n not in want]
    problems += [
        f"column {n} is {have[n].simpleString()}, declared {t.simpleString()}"
        for n, t in want.items()
        if n in have and have[n] != t
    ]
    return problems


def enforce_schema(df: DataFrame, contract: T.StructType) -> DataFrame:
    """Raise on any schema difference; return ``df`` in the declared column order."""
    problems = schema_differences(df, contract)
    if problems:
        raise ContractViolation("; ".join(problems))
    return df.select(*[f.name for f in contract.fields])


def conform(df: DataFrame, contract: T.StructType) -> DataFrame:
    """Select the declared columns in order, casting each to its declared type.

    Casts follow ANSI rules, so a value that cannot be represented raises.
    """
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in contract.fields])


@dataclass
class Constraint:
    """One row constraint.

    kind is ``not_null``, ``unique``, ``primary_key``, ``check``,
    ``foreign_key`` or ``max_length``. ``expression`` is the check predicate
    (a NULL result passes). ``parent`` and ``parent_column`` name the
    referenced table for a foreign key. ``warn_only`` reports without
    blocking the write.
    """

    name: str
    kind: str
    column: str | None = None
    expression: Column | str | None = None
    parent: DataFrame | None = None
    parent_column: str | None = None
    max_length: int | None = None
    ignore_nulls: bool = False
    warn_only: bool = False
    extra: dict = field(default_factory=dict)


def _row_violation(c: Constraint) -> Column | None:
    col = F.col(c.column) if c.column else None
    if c.kind == "not_null":
        return col.isNull()
    if c.kind == "check":
        pred = F.expr(c.expression) if isinstance(c.expression, str) else c.expression
        return F.coalesce(~pred, F.lit(False))
    if c.kind == "max_length":
        return F.coalesce(F.char_length(col) > c.max_length, F.lit(False))
    return None


def constraint_violations(df: DataFrame, constraints: list[Constraint]) -> DataFrame:
    """One row per constraint: ``constraint_name``, ``violations``, ``warn_only``.

    Row-level constraints are fused into a single aggregate over ``df``.
    Uniqueness counts the rows whose value occurs more than once; a foreign
    key counts non-NULL values absent from the parent.
    """
    spark = df.sparkSession
    parts: list[DataFrame] = []
    row_level = [(c, _row_violation(c)) for c in constraints]
    fused = [(c, v) for c, v in row_level if v is not None]
    if fused:
        agg = df.agg(*[F.count_if(v).alias(f"_c{i}") for i, (_, v) in enumerate(fused)])
        stack = ", ".join(f"'{c.name}', _c{i}" for i, (c, _) in enumerate(fused))
        parts.append(
            agg.selectExpr(f"stack({len(fused)}, {stack}) as (constraint_name, violations)")
        )
    for c in constraints:
        if c.kind in ("unique", "primary_key"):
            base = df.where(F.col(c.column).isNotNull()) if c.ignore_nulls else df
            dup = (
                base.groupBy(c.column)
                .agg(F.count(F.lit(1)).alias("n"))
                .where("n > 1")
                .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("violations"))
            )
            parts.append(dup.select(F.lit(c.name).alias("constraint_name"), "violations"))
        elif c.kind == "foreign_key":
            parent = c.parent.select(F.col(c.parent_column).alias("_p")).where("_p is not null")
            orphans = df.where(F.col(c.column).isNotNull()).join(
                parent, F.col(c.column) == F.col("_p"), "left_anti"
            )
            parts.append(
                orphans.agg(F.count(F.lit(1)).alias("violations")).select(
                    F.lit(c.name).alias("constraint_name"), "violations"
                )
            )
    if not parts:
        return spark.createDataFrame([], "constraint_name string, violations bigint, warn_only boolean")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    warn = {c.name: c.warn_only for c in constraints}
    warn_col = F.lit(False)
    for name, w in warn.items():
        if w:
            warn_col = F.when(F.col("constraint_name") == name, F.lit(True)).otherwise(warn_col)
    return out.select("constraint_name", F.col("violations").cast("bigint"), warn_col.alias("warn_only"))


def validate(df: DataFrame, contract: T.StructType | None, constraints: list[Constraint]) -> list[dict]:
    """Check ``df`` against its contract and constraints and return the report.

    Each entry has ``constraint_name``, ``violations``, ``schema_ok`` and
    ``blocking``. The report is a handful of rows, one per constraint.
    """
    schema_ok = contract is None or not schema_differences(df, contract)
    rows = constraint_violations(df, constraints).collect()
    return [
        {
            "constraint_name": r["constraint_name"],
            "violations": int(r["violations"]),
            "schema_ok": schema_ok,
            "blocking": (r["violations"] > 0 and not r["warn_only"]) or not schema_ok,
        }
        for r in rows
    ]
