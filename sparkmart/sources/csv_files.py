"""Raw tables from CSV files: declared types, all text as it is, and no table changed by a file that does not fit.

Files are UTF-8 with a header line, commas, and quotes doubled inside quoted text.
An empty field is NULL.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

FORMAT = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows of the CSV files at ``path``. A value that does not fit its type, or a line with
    too many or too few fields, fails whatever reads them."""
    return spark.read.schema(schema).options(mode="FAILFAST", multiLine=True, enforceSchema=False, **FORMAT).csv(path)


def load_csv_tables(warehouse, files: Mapping[str, tuple[str, str]], schema: str = "raw") -> dict[str, str]:
    """Load each ``name: (path, columns)`` as a replaced table of ``schema``; returns the table names.

    A table is replaced once its file is read in full, so a failing one stays as it was.
    """
    return {name: warehouse.write(read_csv(warehouse.spark, path, columns), name, schema) for name, (path, columns) in files.items()}
