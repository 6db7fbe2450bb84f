"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ratewise.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each node: ``node, component``.

    ``links`` has columns ``a`` and ``b``, read in both directions; links from
    a node to itself only make it appear.  Each round gives a node the
    smallest label among its neighbours and then follows that label one step
    further, so long chains shrink by more than half.  Links stay in tables:
    nothing but one number a round, the count of changed labels, reaches the
    driver.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node"))
                    .agg(F.min(F.least("a", "b")).alias("component")), "labels")
    while True:
        near = (both.join(labels.withColumnRenamed("node", "b"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near")))
        hooked = labels.join(near, "node").select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("new"))
        ahead = labels.select(F.col("node").alias("new"), F.col("component").alias("ahead"))
        moved = stored(hooked.join(ahead, "new").select("node", "old", F.least("new", "ahead").alias("component")),
                       "labels")
        labels = moved.select("node", "component")
        if moved.where("component <> old").isEmpty():
            return labels
