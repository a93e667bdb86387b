"""Connected components on Spark, and users linked through shared devices.

Components are found by alternating two steps on the edge list (the large-star and small-star steps
of Kiveris and others, "Connected Components in MapReduce and Beyond", 2014).  The first links every
larger neighbour of a node to the smallest node around it, the second links a node and its smaller
neighbours to the smallest of them.  The edge list never grows, and the rounds needed rise with the
logarithm of the graph's size, also for long chains.  At the end each node points at the smallest node
of its component.

Each round is checkpointed to the shared checkpoint folder, which cuts the lineage and lets a lost
executor recompute from the last round.  The driver only reads one row of totals per round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dexlens.session import checkpoint_root


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("low", "high")).toDF("node", "other")
    smallest = both.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("root"))
    return both.join(smallest, "node").where("other > node").select(F.col("other").alias("high"), F.col("root").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("high").agg(F.min("low").alias("root"))
    lower = edges.join(smallest, "high").where("low != root").select(F.col("low").alias("high"), F.col("root").alias("low"))
    return lower.union(smallest.toDF("high", "low"))


def components(edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """For every linked node but the smallest of its component: (node, root), root being the smallest.

    ``edges`` has two columns of one orderable type; direction, repeats and loops don't matter, and
    edges with a NULL end are left out.
    """
    checkpoint_root(edges.sparkSession)
    a, b = (F.col(f"`{c}`") for c in edges.columns)
    edges = edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"),
                         (a.isNotNull() & b.isNotNull() & (a != b)).alias("link")).where("link").select(
        "high", "low").distinct().checkpoint()

    def totals(e: DataFrame) -> tuple:
        return tuple(e.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first())

    before = totals(edges)
    for _ in range(max_rounds):
        edges = _small_star(_large_star(edges).distinct()).distinct().checkpoint()
        after = totals(edges)
        if after == before:
            return edges.toDF("node", "root")
        before = after
    raise RuntimeError(f"components did not settle within {max_rounds} rounds")


def shared_device_user_groups(devices: DataFrame) -> DataFrame:
    """Per user: the smallest user id of its shared-device component and the component size."""
    pairs = devices.select("device_id", "user_id").distinct()
    first = pairs.groupBy("device_id").agg(F.min("user_id").alias("first_user"))
    roots = components(pairs.join(first, "device_id").select("user_id", "first_user"))
    labels = (pairs.select("user_id").distinct().join(roots.withColumnRenamed("node", "user_id"), "user_id", "left")
              .select("user_id", F.coalesce("root", "user_id").alias("group_id")))
    sizes = labels.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "group_id").select("user_id", "group_id", "group_size")
