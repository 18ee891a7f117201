"""Connected components of a table of links, entirely in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmart.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``id``, ``component`` (its smallest id) for every id in ``links`` (columns ``a``, ``b``).

    Each round, every id points to its smallest neighbour, pointers are followed once more,
    and links between merged ids are contracted. Rounds grow with the logarithm of a
    component's width; no step gathers the neighbours of an id.
    """
    edges = stored(links.select("a", "b").where("a <> b").distinct(), "links")
    labels = stored(links.select(F.explode(F.array("a", "b")).alias("id")).distinct().withColumn("component", F.col("id")), "components")
    while edges.take(1):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = stored(both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("id"), F.least("a", "b").alias("to")), "pointers")
        next_ = nearest.select(F.col("id").alias("next_id"), F.col("to").alias("next_to"))
        pointers = stored(nearest.join(next_, F.col("to") == F.col("next_id")).select("id", F.col("next_to").alias("to")), "pointers")
        labels = stored(labels.join(pointers.withColumnRenamed("id", "p"), F.col("component") == F.col("p"), "left").select(
            "id", F.coalesce("to", "component").alias("component")), "components")
        left, right = (pointers.select(F.col("id").alias(f"{x}_id"), F.col("to").alias(f"{x}_to")) for x in "ab")
        edges = stored(edges.join(left, F.col("a") == F.col("a_id")).join(right, F.col("b") == F.col("b_id")).select(
            F.least("a_to", "b_to").alias("a"), F.greatest("a_to", "b_to").alias("b")).where("a <> b").distinct(), "links")
    return labels
