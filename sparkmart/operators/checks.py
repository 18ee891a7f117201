"""Data-quality checks. Each returns its violations as a DataFrame; no rows means pass.

A NULL predicate is not a violation unless the check says so. Checks are
lazy: a suite unions their counts so that one Spark job evaluates them all.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmart.functions.dates import as_timestamp
from sparkmart.functions.text import is_email_shaped
from sparkmart.operators.relational import anti_join

# Currency and order-status presets of the accepted-values check.
VALID_CURRENCIES = ("EUR", "USD", "GBP", "CHF", "SEK", "DKK", "NOK")
VALID_STATUSES = ("pending", "completed", "cancelled")


def check_unique(df: DataFrame, column: str, ignore_nulls: bool = False) -> DataFrame:
    """Values seen more than once: one row per value with its count ``n``.

    NULL counts as one value (as SQL ``GROUP BY`` does) unless ``ignore_nulls``.
    """
    base = df.where(F.col(column).isNotNull()) if ignore_nulls else df
    return base.groupBy(column).agg(F.count(F.lit(1)).alias("n")).where("n > 1")


def check_unique_combination(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Repeated combinations of ``columns``, with the number of rows holding each."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n")).where("n > 1")


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    return df.where(F.col(column).isNull())


def not_accepted(column: str | Column, values: Sequence) -> Column:
    """A value outside ``values``; NULL passes."""
    c = F.col(column) if isinstance(column, str) else column
    return c.isNotNull() & ~c.isin(list(values))


def check_accepted_values(df: DataFrame, column: str | Column, values: Sequence) -> DataFrame:
    return df.where(not_accepted(column, values))


def check_relationships(df: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Non-NULL keys with no parent row (the parent may be the same table)."""
    return anti_join(df, parent, column, parent_column, keep_null_keys=False)


def check_no_orphans(child: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None) -> DataFrame:
    """Child rows without a parent, NULL keys included."""
    return anti_join(child, parent, key, parent_key, keep_null_keys=True)


def check_positive_value(df: DataFrame, column: str, allow_zero: bool = True) -> DataFrame:
    c = F.col(column)
    return df.where(c < 0) if allow_zero else df.where(c <= 0)


def check_not_in_future(df: DataFrame, column: str, as_of) -> DataFrame:
    return df.where(F.col(column) > as_timestamp(as_of))


def check_valid_email(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL text not shaped like ``%@%.%``."""
    return df.where(F.col(column).isNotNull() & ~is_email_shaped(column))


def check_string_length(df: DataFrame, column: str, min_length: int = 1, max_length: int = 255) -> DataFrame:
    """Non-NULL text whose length (code points) is outside the inclusive bounds."""
    n = F.char_length(F.col(column))
    return df.where(F.col(column).isNotNull() & ~n.between(min_length, max_length))


def check_range(df: DataFrame, column: str, min_value=None, max_value=None, inclusive: bool = True) -> DataFrame:
    """Values outside the bounds; either bound may be omitted. NULL passes."""
    c = F.col(column)
    bad = F.lit(False)
    if min_value is not None:
        bad = bad | ((c < min_value) if inclusive else (c <= min_value))
    if max_value is not None:
        bad = bad | ((c > max_value) if inclusive else (c >= max_value))
    return df.where(F.coalesce(bad, F.lit(False)))


def check_conditional_not_null(df: DataFrame, column: str, condition_column: str, condition_value) -> DataFrame:
    """NULL ``column`` where ``condition_column`` equals ``condition_value``."""
    return df.where((F.col(condition_column) == F.lit(condition_value)) & F.col(column).isNull())


def check_within_tolerance(
    df: DataFrame, column: str | Column, compare_column: str | Column, tolerance_pct: float = 1.0,
    absolute: bool = False,
) -> DataFrame:
    """Rows where ``|a - b| / b * 100 > tolerance_pct``.

    The ratio divides by the signed comparison value, so a zero, negative or
    NULL ``b`` never fails; ``absolute=True`` divides by ``|b|`` instead.
    """
    a = F.col(column) if isinstance(column, str) else column
    b = F.col(compare_column) if isinstance(compare_column, str) else compare_column
    denominator = F.abs(b) if absolute else b
    ratio = F.try_divide(F.abs(a - b).cast("double"), denominator.cast("double")) * 100
    return df.where(F.coalesce((denominator > 0) & (ratio > tolerance_pct), F.lit(False)))


def check_not_empty_string(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL text that is empty once leading and trailing spaces are removed."""
    return df.where(F.trim(F.col(column)) == "")


def check_expression(df: DataFrame, expression: str | Column) -> DataFrame:
    """Rows where the predicate is false (a NULL result passes)."""
    pred = F.expr(expression) if isinstance(expression, str) else expression
    return df.where(~pred)


def check_regex(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Non-NULL text that does not fully match ``pattern``."""
    c = F.col(column)
    return df.where(c.isNotNull() & ~c.rlike(r"\A(?:" + pattern + r")\z"))


def check_recency(df: DataFrame, column: str, as_of, interval: dt.timedelta) -> DataFrame:
    """One row (``max_at``) if the newest time not after ``as_of`` is older than the window.

    An empty table, or one with no time before ``as_of``, fails with NULL.
    """
    ts = as_timestamp(as_of)
    latest = df.where(F.col(column) <= ts).agg(F.max(column).alias("max_at"))
    cutoff = ts - F.make_dt_interval(
        F.lit(interval.days), F.lit(interval.seconds // 3600),
        F.lit((interval.seconds % 3600) // 60), F.lit(interval.seconds % 60 + interval.microseconds / 1e6),
    )
    return latest.where(F.col("max_at").isNull() | (F.col("max_at") < cutoff))


def check_not_constant(df: DataFrame, column: str) -> DataFrame:
    """One row (``observed`` distinct non-NULL values) if the column has exactly one value."""
    return df.agg(F.count_distinct(column).alias("observed")).where("observed = 1")


def check_at_least_one(df: DataFrame, column: str) -> DataFrame:
    """One row (``observed`` non-NULL count) if the column holds no value."""
    return df.agg(F.count(column).alias("observed")).where("observed = 0")


def check_distinct_count(df: DataFrame, column: str | Column, expected: int) -> DataFrame:
    """One row (``observed``) if the distinct non-NULL count differs from ``expected``."""
    c = F.col(column) if isinstance(column, str) else column
    return df.agg(F.count_distinct(c).alias("observed")).where(F.col("observed") != expected)


def check_row_count(df: DataFrame, min_value: int | None = None, max_value: int | None = None) -> DataFrame:
    """One row (``row_count``) if the table's row count is outside the inclusive bounds."""
    n = F.col("row_count")
    bad = F.lit(False)
    if min_value is not None:
        bad = bad | (n < min_value)
    if max_value is not None:
        bad = bad | (n > max_value)
    return df.agg(F.count(F.lit(1)).alias("row_count")).where(bad)


def check_totals_match_lines(
    headers: DataFrame, lines: DataFrame, key: str, header_total: str, line_total: str,
    tolerance: float = 1, lines_total_name: str = "lines_total",
) -> DataFrame:
    """Headers whose total is NULL or differs from the sum of their lines by more than ``tolerance``.

    Headers without lines pass. Line sums are aggregated before the join.
    """
    sums = lines.groupBy(F.col(key).alias("_k")).agg(F.sum(line_total).alias(lines_total_name))
    joined = headers.join(sums, headers[key] == sums["_k"], "inner").drop("_k")
    total = F.col(header_total)
    return joined.where(total.isNull() | (F.abs(total - F.col(lines_total_name)) > tolerance))


def discount_ratio(discount: str, subtotal: str) -> Column:
    return F.col(discount).cast("double") / F.when(F.col(subtotal) != 0, F.col(subtotal)).cast("double")


def over_discounted(discount: str, subtotal: str, limit: float = 0.5) -> Column:
    """A positive discount above ``limit`` of a positive subtotal."""
    return (F.col(discount) > 0) & (F.col(subtotal) > 0) & (discount_ratio(discount, subtotal) > limit)


def check_discount_limit(df: DataFrame, discount: str, subtotal: str, limit: float = 0.5) -> DataFrame:
    """Rows that are :func:`over_discounted`, with ``discount_ratio``."""
    return df.where(over_discounted(discount, subtotal, limit)).withColumn("discount_ratio", discount_ratio(discount, subtotal))


def out_of_order(earlier: str, later: str) -> Column:
    """``later`` comes before ``earlier`` (both set)."""
    return F.col(later) < F.col(earlier)


def check_date_order(df: DataFrame, earlier: str, later: str) -> DataFrame:
    return df.where(out_of_order(earlier, later))


def check_ledger_balance(
    entries: DataFrame, entry_type: str = "entry_type", amount: str = "amount",
    posted: str = "is_posted", tolerance: float = 0.01, by: Sequence[str] = (),
) -> DataFrame:
    """Posted debits and credits more than ``tolerance`` apart (per ``by`` group, or overall).

    Entry types are trimmed and lower-cased; anything but debit or credit is
    ignored, and a NULL posted flag counts as not posted.
    """
    kind = F.lower(F.trim(F.col(entry_type)))
    posted_rows = entries.where(F.col(posted) == F.lit(True))
    decimal_type = "decimal(24,2)"
    sums = posted_rows.groupBy(*by).agg(
        F.coalesce(F.sum(F.when(kind == "debit", F.col(amount))), F.lit(0)).cast(decimal_type).alias("total_debits"),
        F.coalesce(F.sum(F.when(kind == "credit", F.col(amount))), F.lit(0)).cast(decimal_type).alias("total_credits"),
    )
    diff = (F.col("total_debits") - F.col("total_credits")).cast(decimal_type)
    return sums.withColumn("difference", diff).where(F.abs(F.col("difference")) > tolerance)


@dataclass(frozen=True)
class KeyRule:
    """What a column's values must meet: ``unique``, ``not_null``, or ``exists`` in a parent's column."""

    kind: str
    table: DataFrame
    column: str
    parent: DataFrame | None = None
    parent_column: str | None = None


@dataclass
class Check:
    """A named check in a suite.

    ``violations`` is the check's lazy DataFrame. ``warn_if`` and ``error_if``
    are ``(operator, threshold)`` pairs on the failure count, e.g. ``(">", 0)``;
    None disables that level. ``store_as`` names the table that keeps the
    failing rows. Where single rows fail, ``rows`` and the condition ``fails``
    let a suite count all checks of the same rows in one scan; checks with a
    ``key_rule`` are all counted in one shuffle of key values.
    """

    name: str
    violations: DataFrame
    severity: str = "error"
    warn_if: tuple[str, float] | None = (">", 0)
    error_if: tuple[str, float] | None = (">", 0)
    store_as: str | None = None
    model: str | None = None
    rows: DataFrame | None = None
    fails: Column | None = None
    key_rule: KeyRule | None = None


_OPS = {">": "__gt__", ">=": "__ge__", "=": "__eq__", "==": "__eq__", "!=": "__ne__", "<": "__lt__", "<=": "__le__"}


def _holds(n: Column, rule: tuple[str, float] | None) -> Column:
    if rule is None:
        return F.lit(False)
    op, threshold = rule
    return getattr(n, _OPS[op])(F.lit(threshold))


def _labels(c: Check) -> list[Column]:
    return [F.lit(c.name).alias("check_name"), F.lit(c.model).cast("string").alias("model_name"), F.lit(c.severity).alias("severity")]


def row_check(name: str, rows: DataFrame, fails: Column, **settings) -> Check:
    """A check of single rows, failing where ``fails`` is true. Checks of the same ``rows`` are counted in one scan."""
    return Check(name, rows.where(fails), rows=rows, fails=fails, **settings)


def unique_check(name: str, table: DataFrame, column: str, **settings) -> Check:
    """Values that occur more than once; NULL is one value."""
    return Check(name, check_unique(table, column), key_rule=KeyRule("unique", table, column), **settings)


def not_null_check(name: str, table: DataFrame, column: str, **settings) -> Check:
    return Check(name, check_not_null(table, column), key_rule=KeyRule("not_null", table, column), **settings)


def exists_check(name: str, table: DataFrame, column: str, parent: DataFrame, parent_column: str, **settings) -> Check:
    """Rows whose non-NULL value has no parent row."""
    violations = check_relationships(table, column, parent, parent_column)
    return Check(name, violations, key_rule=KeyRule("exists", table, column, parent, parent_column), **settings)


def key_counts(checks: Sequence[Check]) -> DataFrame:
    """Failures of all key checks from one scan of each table and one shuffle.

    Every checked or referenced column is a slot. Slots that are compared share a
    domain, and the values of a domain are counted together, per slot. Values are
    counted before the shuffle, so a frequent one is no burden.
    """
    slots: dict[tuple[int, str], int] = {}
    tables: dict[int, DataFrame] = {}
    domains: list[int] = []

    def slot(table: DataFrame, column: str) -> int:
        tables[id(table)] = table
        if (id(table), column) not in slots:
            slots[id(table), column] = len(domains)
            domains.append(len(domains))
        return slots[id(table), column]

    failures = []
    for rule in (c.key_rule for c in checks):
        own = slot(rule.table, rule.column)
        rows = F.col(f"n{own}")
        if rule.kind == "unique":
            failures.append(F.count_if(rows > 1))
        elif rule.kind == "not_null":
            failures.append(F.sum(F.when(F.col("value").isNull(), rows)))
        else:
            parent = slot(rule.parent, rule.parent_column)
            domains = [domains[own] if d == domains[parent] else d for d in domains]
            failures.append(F.sum(F.when(F.col("value").isNotNull() & (F.col(f"n{parent}") == 0), rows)))

    def values(table: DataFrame) -> DataFrame:
        own = [(column, n) for (t, column), n in slots.items() if t == id(table)]
        return table.select(F.inline(F.array(*[
            F.struct(F.lit(domains[n]).alias("domain"), F.lit(n).alias("slot"), F.col(column).cast("string").alias("value")) for column, n in own])))

    counted = reduce(DataFrame.unionByName, map(values, tables.values())).groupBy("domain", "value").agg(
        *[F.count_if(F.col("slot") == n).alias(f"n{n}") for n in slots.values()])
    # Only the domain of a check counts for it: elsewhere its slot has no rows.
    found = counted.agg(*[F.coalesce(f, F.lit(0)).alias(f"f{i}") for i, f in enumerate(failures)])
    return found.select(F.inline(F.array(*[F.struct(*_labels(c), F.col(f"f{i}").alias("failures")) for i, c in enumerate(checks)])))


def suite_counts(checks: Sequence[Check]) -> DataFrame:
    """Failure count and status per check, evaluated as one union in one job.

    status: ``error`` if the severity is error and ``error_if`` holds, else
    ``warn`` if ``warn_if`` holds, else ``pass``.
    """
    parts, row_checks = [], {}
    key_checks = [c for c in checks if c.key_rule]
    if key_checks:
        parts.append(key_counts(key_checks))
    for c in checks:
        if c.key_rule:
            continue
        if c.rows is None:
            parts.append(c.violations.agg(F.count("*").alias("failures")).select(*_labels(c), "failures"))
        else:
            row_checks.setdefault(id(c.rows), []).append(c)
    for same_rows in row_checks.values():
        counts = same_rows[0].rows.agg(*[F.count_if(c.fails).alias(f"n{i}") for i, c in enumerate(same_rows)])
        parts.append(counts.select(F.inline(F.array(*[
            F.struct(*_labels(c), F.col(f"n{i}").alias("failures")) for i, c in enumerate(same_rows)]))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    status = F.lit("pass")
    by_name = {c.name: c for c in checks}
    error_expr = F.lit(False)
    warn_expr = F.lit(False)
    n = F.col("failures")
    for name, c in by_name.items():
        is_c = F.col("check_name") == name
        if c.severity == "error":
            error_expr = error_expr | (is_c & _holds(n, c.error_if))
        warn_expr = warn_expr | (is_c & _holds(n, c.warn_if))
    status = F.when(error_expr, "error").when(warn_expr, "warn").otherwise("pass")
    return out.withColumn("status", status)


class CheckSuiteFailed(Exception):
    """At least one check of a suite ended with status ``error``."""

    def __init__(self, failed: list[str]):
        super().__init__("checks in error: " + ", ".join(failed))
        self.failed = failed


def run_suite(
    checks: Sequence[Check],
    warehouse=None,
    store_schema: str | None = None,
    fail_on_error: bool = False,
) -> DataFrame:
    """Evaluate a suite, store the failing rows of each failing check, report.

    The summary is written first, then each check whose count is above 0
    gets its violations written to its own table (replaced per run; emptied
    when the check passes again). With
    ``fail_on_error`` a status ``error`` raises :class:`CheckSuiteFailed`
    after everything is stored. Returns the summary table.
    """
    summary = suite_counts(checks)
    if warehouse is None:
        return summary
    relation = warehouse.write(summary, "check_summary", store_schema)
    stored = warehouse.read(relation)
    failing = {r["check_name"]: r["status"] for r in stored.where("failures > 0").collect()}
    for c in checks:
        table = c.store_as or c.name
        if c.name in failing:
            warehouse.write(c.violations, table, store_schema)
        elif warehouse.exists(warehouse.relation(table, store_schema)):
            warehouse.write(c.violations.where(F.lit(False)), table, store_schema)
    errors = [name for name, status in failing.items() if status == "error"]
    if fail_on_error and errors:
        raise CheckSuiteFailed(sorted(errors))
    return stored
