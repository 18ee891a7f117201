"""Text helpers: trimming, case, masking and shape tests as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: ColumnOrName) -> Column:
    """Remove leading and trailing U+0020 spaces; tabs and no-break spaces stay."""
    return F.trim(col(c))


def clean_code(c: ColumnOrName) -> Column:
    """Code normalisation: trimmed of spaces, upper-cased. Empty stays empty."""
    return F.upper(F.trim(col(c)))


def clean_label(c: ColumnOrName) -> Column:
    """Label normalisation: trimmed of spaces, lower-cased."""
    return F.lower(F.trim(col(c)))


def clean_email(c: ColumnOrName) -> Column:
    """E-mail normalisation: trimmed, then lower-cased (Unicode, no normalisation)."""
    return F.lower(F.trim(col(c)))


def join_names(first: ColumnOrName, last: ColumnOrName, sep: str = " ") -> Column:
    """Concatenate two names; NULL if either part is NULL."""
    return F.concat(col(first), F.lit(sep), col(last))


def mask_keep_first(c: ColumnOrName, mask: str = "***") -> Column:
    """First character followed by a fixed mask; NULL and '' are kept as they are."""
    c = col(c)
    return F.when(c == "", F.lit("")).otherwise(F.concat(F.substring(c, 1, 1), F.lit(mask)))


def mask_email(c: ColumnOrName) -> Column:
    """Keep the first character and the domain of an e-mail: ``j***@example.com``."""
    c = col(c)
    return F.regexp_replace(c, r"^(.)[^@]*(@.*)$", "$1***$2")


def mask_phone(c: ColumnOrName, keep_last: int = 4) -> Column:
    """Replace every digit but the last ``keep_last`` by ``*``."""
    c = col(c)
    return F.regexp_replace(c, rf"\d(?=(?:\D*\d){{{keep_last}}})", "*")


def is_email_shaped(c: ColumnOrName) -> Column:
    """SQL ``LIKE '%@%.%'``: some text, '@', some text, '.', some text."""
    return col(c).like("%@%.%")


def char_length(c: ColumnOrName) -> Column:
    """Length in Unicode code points."""
    return F.char_length(col(c))
