"""DuckDB SQL that states what each model returns, used to test the Spark jobs.

Each file is named for the model it computes and reads the raw tables as
views under their own names.
"""

from __future__ import annotations

import re
from importlib import resources

_INCLUDE = re.compile(r"\{\{\s*(\w+)\s*(?:\|\s*(\w+)\s*=\s*(\w+)\s*)?\}\}")


def _expand(match: re.Match) -> str:
    text = reference_sql(match.group(1))
    if match.group(2):
        text = re.sub(rf"\b{match.group(2)}\b", match.group(3), text)
    return text


def reference_sql(name: str) -> str:
    """Text of ``<name>.sql`` from this folder.

    ``{{other}}`` inside a file is replaced by the text of ``other.sql``, so a
    mart can use the staging queries as common table expressions;
    ``{{other|table=replacement}}`` also reads ``replacement`` wherever
    ``other`` reads ``table``.
    """
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return _INCLUDE.sub(_expand, text)


def available() -> list[str]:
    return sorted(
        p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )
