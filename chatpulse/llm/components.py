"""Connected components of a link table, by iterative joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatpulse.config import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``links(a long, b long)``.

    ``component`` is the smallest id reachable.  Each round every id takes the
    smallest label among its own and its neighbours', then the label of that
    label, so long chains halve in length.  Labels are written to the shared
    checkpoint folder after each round.  Ids without links don't appear; an
    empty table gives an empty result.
    """
    spark = links.sparkSession
    both = materialize(spark, links.select("a", "b").union(links.select("b", "a"))
                       .where("a <> b").distinct().toDF("id", "other"), "links")
    labels = materialize(spark, both.groupBy("id").agg(F.least("id", F.min("other")).alias("component")), "labels")
    while True:
        offered = (both.join(labels.withColumnRenamed("id", "other"), "other")
                   .groupBy("id").agg(F.min("component").alias("offer")))
        nearer = labels.join(offered, "id").select(
            "id", F.col("component").alias("old"), F.least("component", "offer").alias("component"))
        roots = labels.select(F.col("id").alias("component"), F.col("component").alias("root"))
        step = materialize(spark, nearer.join(roots, "component").select(
            "id", "old", F.least("component", "root").alias("component")), "labels")
        labels = step.select("id", "component")
        if step.where("old <> component").isEmpty():
            return labels
