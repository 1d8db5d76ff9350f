"""Connected components of links by label propagation with pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm.store import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of ``links`` (columns a and b).

    In each step a node takes the smallest label among its neighbours and then
    the label of that label.  It ends when no label changes.
    """
    both = links.select(F.col("a").alias("node"), F.col("b").alias("other"))
    both = stored(both.union(both.select("other", "node")).distinct(), "links")
    labels = stored(both.groupBy("node").agg(F.least("node", F.min("other")).alias("component")), "labels")
    while True:
        near = both.join(labels.withColumnRenamed("node", "other"), "other").groupBy("node").agg(F.min("component").alias("near"))
        hooked = stored(
            labels.join(near, "node").select("node", F.col("component").alias("was"), F.least("component", "near").alias("to")), "hooked"
        )
        jump = hooked.select(F.col("node").alias("to"), F.col("to").alias("component"))
        labels = stored(hooked.join(jump, "to").select("node", "component", "was"), "labels")
        if not labels.filter("component != was").take(1):
            return labels.select("node", "component")
