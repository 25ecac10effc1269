"""Connected components of a graph held as a DataFrame of links.

Each round maps every node to a neighbour that comes first in a random order,
follows that mapping once more, and goes on with the links between what is
left. A fresh random order per round lets long chains shrink by a constant
factor, so the number of rounds grows with the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sinks.files import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)``; nodes of one component share a root.

    Nodes are bigint. Links may repeat, run either way or join a node to
    itself. A node without links to others is not returned. Every round is
    written to the shared checkpoint folder, so a lost executor costs one round.
    """
    links = materialize(links.where("a <> b").select("a", "b").distinct(), "links")
    steps = []
    while not links.isEmpty():
        order = F.xxhash64("b", F.lit(len(steps)))
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # The node itself competes with its neighbours; one row per node leaves each task.
        first = (both.groupBy("a").agg(F.min(F.struct(order.alias("rank"), "b")).alias("near"))
                 .select("a", F.when(F.col("near.rank") < F.xxhash64("a", F.lit(len(steps))), F.col("near.b"))
                         .otherwise(F.col("a")).alias("b")))
        first = materialize(first, "hooks")
        onward = first.select(F.col("a").alias("b"), F.col("b").alias("root"))
        step = materialize(first.join(onward, "b").select(F.col("a").alias("node"), "root"), "roots")
        steps.append(step)
        left = step.select(F.col("node").alias("a"), F.col("root").alias("root_a"))
        right = step.select(F.col("node").alias("b"), F.col("root").alias("root_b"))
        links = materialize(links.join(left, "a").join(right, "b").where("root_a <> root_b")
                            .select(F.col("root_a").alias("a"), F.col("root_b").alias("b")).distinct(), "links")
    if not steps:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    # A root of one round may have moved on in a later one.
    found = steps[0]
    for step in steps[1:]:
        later = step.select(F.col("node").alias("root"), F.col("root").alias("later"))
        found = found.join(later, "root", "left").select("node", F.coalesce("later", "root").alias("root"))
    return found
