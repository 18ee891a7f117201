"""sparkmart: warehouse transformations for Spark.

Raw tables are cleaned into staging tables, joined into facts and dimensions,
kept current by incremental loads, historised by slowly changing dimensions and
guarded by data-quality checks, schema contracts and freshness reports. Every
operator is a plain function over DataFrames and Columns, so Catalyst plans it
and the cluster runs it.
"""

__version__ = "0.1.0"
