"""Session-level settings the library reads instead of hard-coding."""

from __future__ import annotations

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and lineage-cutting tables.

    The cluster names it in ``spark.checkpoint.dir``; when the setting is
    missing (a bare local session) a folder under the warehouse is used and
    registered with the SparkContext.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        # Core settings cannot change at run time; register the folder with the context instead.
        path = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def run_stamp(spark: SparkSession) -> str:
    """Identifier of the running application, unique per Spark application."""
    return spark.sparkContext.applicationId.replace("-", "_")
