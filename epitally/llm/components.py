"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitally.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from every linked id.

    Takes ``a`` and ``b`` (longs) and returns ``id`` and ``component``.  In each turn an id takes
    the smallest label among its neighbours, then the label of that label, which halves the
    remaining distance.  Labels are combined before each shuffle, so an id with very many links
    costs its tasks one row each.  Every turn is stored: a lost executor never repeats earlier turns.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct(), "links")
    labels = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("component"))
                    .withColumnRenamed("a", "id"), "labels")
    while True:
        near = (both.join(labels, F.col("b") == F.col("id")).groupBy("a").agg(F.min("component").alias("near")))
        nearest = (labels.join(near, F.col("id") == F.col("a"))
                   .select("id", F.col("component").alias("old"), F.least("component", "near").alias("label")))
        jump = labels.select(F.col("id").alias("label"), F.col("component").alias("further"))
        turned = stored(nearest.join(jump, "label")
                        .select("id", "old", F.least("label", "further").alias("component")), "labels")
        labels = turned.select("id", "component")
        if turned.where("old != component").isEmpty():
            return labels
