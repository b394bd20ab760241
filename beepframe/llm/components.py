"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beepframe.session import checkpointed


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links(a, b)``; component is its smallest reachable node.

    Each round points every node to its smallest neighbour, follows the
    pointers to their ends and joins nodes that end alike, so the links left
    shrink at least by half. Every round is stored, and no node's links need to
    fit one task. Links with a null end are ignored.
    """
    links = links.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a is not null and b is not null")
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    found = nodes.select("node", F.col("node").alias("component"))
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).where("a != b").distinct()
        links = checkpointed(both, "links")
        if links.isEmpty():
            return found
        parents = links.groupBy("a").agg(F.min("b").alias("up")).select("a", F.least("a", "up").alias("up"))
        parents = checkpointed(parents, "parents")
        while True:
            above = parents.select(F.col("a").alias("up"), F.col("up").alias("top"))
            jumped = checkpointed(parents.join(above, "up").select("a", F.col("top").alias("up"), (F.col("top") != F.col("up")).alias("moved")), "parents")
            parents = jumped.drop("moved")
            if jumped.where("moved").isEmpty():
                break
        found = checkpointed(
            found.join(parents.withColumnRenamed("a", "component"), "component", "left").select("node", F.coalesce("up", "component").alias("component")),
            "components",
        )
        links = links.join(parents, "a").select(F.col("up").alias("a"), "b").join(parents.select(F.col("a").alias("b"), F.col("up").alias("to")), "b").select("a", F.col("to").alias("b"))
