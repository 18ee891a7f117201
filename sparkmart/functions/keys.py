"""Stable hash keys and PII hashing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkmart.functions.text import ColumnOrName, col

NULL_MARKER = "\\N"


def _field(c: Column) -> Column:
    text = c.cast("string")
    # Length-prefixed so ('ab','c') and ('a','bc') differ; NULL has its own marker.
    return F.when(c.isNull(), F.lit(NULL_MARKER)).otherwise(
        F.concat(F.char_length(text).cast("string"), F.lit(":"), text)
    )


def surrogate_key(*columns: ColumnOrName) -> Column:
    """32-character lower-case MD5 hex key over several columns.

    Equal inputs give equal keys on every run, different tuples give different
    digests, and NULL differs from every value including the empty string.
    """
    parts = [_field(col(c)) for c in columns]
    return F.md5(F.concat_ws("|", *parts))


def hash_pii(c: ColumnOrName, algorithm: str = "md5") -> Column:
    """Replace a sensitive value by its digest (MD5 or SHA-256 of the UTF-8 text)."""
    c = col(c)
    if algorithm == "md5":
        return F.md5(c)
    if algorithm == "sha256":
        return F.sha2(c, 256)
    raise ValueError(f"unknown hash algorithm {algorithm!r}")
