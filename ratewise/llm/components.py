"""Connected components of graphs too large for one machine."""

from __future__ import annotations

import random
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.llm.shared import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the undirected ``links`` (long columns ``a``, ``b``).

    ``component`` is one of the component's own nodes.  Each round merges every node into the
    smallest of its neighbours and itself, in an order that a random mask changes from round to
    round, and keeps the links between merged nodes.  Their number falls by a constant factor per
    round.  A node with very many links costs one partial row per task, and all joins are plain ones
    on stored tables, which Spark may split where a key is hot.
    """
    masks = random.Random(11)
    links = stored(links.select("a", "b").where("a <> b").distinct())
    merged = []
    while not links.isEmpty():
        mask = F.lit(masks.getrandbits(63))
        ends = links.union(links.select("b", "a"))
        smallest = ends.groupBy("a").agg(F.min(F.col("b").bitwiseXOR(mask)).alias("least"))
        target = F.least("least", F.col("a").bitwiseXOR(mask)).bitwiseXOR(mask)
        step = stored(smallest.select(F.col("a").alias("node"), target.alias("component")))
        merged.append(step)
        for end in ("a", "b"):
            moved = step.select(F.col("node").alias(end), F.col("component").alias("to"))
            links = links.join(moved, end).drop(end).withColumnRenamed("to", end)
        links = stored(links.select("a", "b").where("a <> b").distinct())
    if not merged:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return reduce(_follow, reversed(merged))


def _follow(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Replace the components of ``earlier`` by those that they were merged into afterwards."""
    last = later.select(F.col("node").alias("component"), F.col("component").alias("last"))
    return earlier.join(last, "component", "left").select("node", F.coalesce("last", "component").alias("component"))
