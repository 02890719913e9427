"""Connected components of a link table, by spreading the least label and jumping along labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.session import written


def starred(links: DataFrame) -> DataFrame:
    """``links(a, b)`` with the same components, where a node's lower neighbours all link to the least of them.

    Turns a group in which everything is linked to everything into one star.
    """
    ordered = links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a != b")
    hub = ordered.withColumn("hub", F.min("a").over(Window.partitionBy("b")))
    return hub.select(F.col("hub").alias("a"), F.when(F.col("a") == F.col("hub"), F.col("b")).otherwise(F.col("a")).alias("b")).union(
        hub.select("hub", "b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links(a, b)``; the component is its least node.

    Each round takes the least label among a node's neighbours, then the label of that label, so
    the reach of a label doubles and long chains end in few rounds.  Labels are written after
    each step; nothing but the number of changes reaches the driver.
    """
    stars = written(starred(links), "links")
    ends = stars.union(stars.select("b", "a"))
    labels = written(ends.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("label")), "labels")
    while True:
        heard = ends.join(labels, ends.b == labels.node).select(F.col("a").alias("node"), "label", F.lit(None).cast("long").alias("before"))
        own = labels.select("node", "label", F.col("label").alias("before"))
        least = written(own.unionByName(heard).groupBy("node").agg(F.min("label").alias("label"), F.max("before").alias("before")), "labels")
        further = least.select(F.col("node").alias("label"), F.col("label").alias("next"))
        jumped = written(least.join(further, "label").select("node", F.col("next").alias("label"), "before"), "labels")
        if jumped.where("label != before").isEmpty():
            return jumped.select("node", F.col("label").alias("component"))
        labels = jumped.select("node", "label")
