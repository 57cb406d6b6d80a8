"""Connected components of a large graph by joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeprof.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) of every linked node.

    ``links`` has two integer columns ``a`` and ``b``; repeats, both directions and
    self links are allowed, nulls are ignored. Each round hangs all neighbours of a
    node on the smallest of them, first the larger ones and then the smaller ones,
    so every component turns into a star after a number of rounds that grows with
    the logarithm of its size. No neighbourhood is ever gathered: a round needs only
    minima, which are combined before the shuffle.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("node"),
                                                F.least("a", "b").alias("low")).distinct(), "links")
    before = None
    while True:
        # Larger neighbours go to the smallest node around, itself included.
        both = edges.union(edges.select("low", "node"))
        least = both.groupBy("node").agg(F.least(F.min("low"), F.col("node")).alias("least"))
        large = (edges.join(least.withColumnRenamed("node", "low"), "low")
                 .select("node", F.col("least").alias("low")))
        # A node's smaller neighbours, and the node, go to the smallest of them.
        floor = large.groupBy("node").agg(F.min("low").alias("least"))
        hung = large.join(floor, "node")
        edges = stored(
            hung.select("node", F.col("least").alias("low"))
            .union(hung.where("low <> least").select(F.col("low").alias("node"),
                                                     F.col("least").alias("low")))
            .distinct(), "links")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "low"))).first()
        if now == before:
            break
        before = now
    stars = edges.select("node", F.col("low").alias("component"))
    return stars.union(edges.select("low", "low").distinct())


def merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups``, a result of ``components``, after more ``links`` between any nodes.

    Links inside of a group are dropped first, and every group counts as one node, so the
    rounds see only what the new links join.
    """
    of_a, of_b = (groups.toDF(name, f"of_{name}") for name in "ab")
    between = (links.toDF("a", "b").join(of_a, "a", "left").join(of_b, "b", "left")
               .select(F.coalesce("of_a", "a").alias("a"), F.coalesce("of_b", "b").alias("b")))
    joined = components(between)
    grown = groups.join(joined.toDF("component", "merged"), "component", "left").select(
        "node", F.coalesce("merged", "component").alias("component"))
    return grown.union(joined.join(groups, "node", "left_anti"))
