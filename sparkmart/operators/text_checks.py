"""Checks that users write as query text.

The text returns the violating rows. Names in braces are filled in when the check
runs: tables by name, and whatever the check's arguments give. Column names are
passed as columns, everything else as a literal, so a value is never read as SQL.

    reusable = "SELECT * FROM {table} WHERE {column} < 0"
    TextCheck("no_negative_stock", reusable, {"table": "stock", "column": F.col("units")})
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from string import Formatter

from pyspark.sql import DataFrame, SparkSession

from sparkmart.operators.checks import Check

# Values below 0, and 0 unless it is allowed. NULL passes.
POSITIVE_VALUE = "SELECT * FROM {table} WHERE {column} < 0 OR ({column} = 0 AND NOT {allow_zero})"


@dataclass(frozen=True)
class TextCheck:
    """A named check: query text, its arguments, and what a violation means (``error`` or ``warn``)."""

    name: str
    text: str
    arguments: Mapping[str, object] = field(default_factory=dict)
    severity: str = "error"


def as_checks(spark: SparkSession, checks: Sequence[TextCheck], table: Callable[[str], DataFrame]) -> list[Check]:
    """Checks for a suite. ``table`` finds a table by the name in braces or in the argument ``table``.

    Tables are read once per suite, whatever the number of checks that name them.
    """
    known: dict[str, DataFrame] = {}

    def find(name: str) -> DataFrame:
        if name not in known:
            known[name] = table(name)
        return known[name]

    out = []
    for check in checks:
        filled = dict(check.arguments)
        if "table" in filled:
            filled["table"] = find(filled["table"])
        for name in _names(check.text):
            if name not in filled:
                filled[name] = find(name)
        out.append(Check(check.name, spark.sql(check.text, **filled), severity=check.severity))
    return out


def _names(text: str) -> list[str]:
    return list(dict.fromkeys(name for _, name, _, _ in Formatter().parse(text) if name))
