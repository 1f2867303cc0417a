"""Connected components of a large graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``links(a, b)`` to ``(node, label)``: the same label, one of the nodes, per component.

    Each step gives a node the smallest label among its neighbours and then the
    label of that label, so long chains shrink by half each time. Labels are
    written to shared storage after each step. Only links between different
    nodes matter; no links give an empty table.
    """
    edges = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = stored(edges.groupBy(F.col("a").alias("node"))
                    .agg(F.min("b").alias("label"))
                    .select("node", F.least("node", "label").alias("label")), "labels")
    while True:
        near = (edges.join(labels, edges.b == labels.node)
                .groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near")))
        least = labels.join(near, "node").select(
            "node", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        jump = labels.select(F.col("node").alias("label"), F.col("label").alias("next"))
        new = stored(least.join(jump, "label", "left")
                     .select("node", "old", F.least("label", "next").alias("label")), "labels")
        labels = new.select("node", "label")
        if new.where("old <> label").isEmpty():
            return labels
