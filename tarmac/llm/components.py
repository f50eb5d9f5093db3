"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.store import stored

#: Parts that the links of one node are dealt over in a join; a long has a bit for each.
PARTS = 64


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for the links (``a``, ``b``).

    Nodes are longs. Nodes that are their own component are left out, as are
    links from a node to itself. Alternating star steps: every node hands its
    larger neighbours to the smallest node it knows, then every node hands its
    smaller ones on. Each step is a minimum per node, combined before the shuffle, and a
    join, in which the links of a node are dealt over up to 64 tasks. The number of
    steps grows with the logarithm of the graph's size. Each step is written to the
    shared folder, where a lost executor can't take it along.
    """
    stars = stored(
        links.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).distinct(),
        "links",
    )
    while not _is_done(stars):
        both = stars.union(stars.select("low", "node")).toDF("node", "other")
        large = _with_lowest(both, "other").where(F.col("other") > F.col("node")).select(F.col("other").alias("node"), F.least("lowest", F.col("node")).alias("low"))
        small = _with_lowest(large, "low").where(F.col("low") > F.col("lowest")).select(F.col("low").alias("node"), "lowest")
        lowest = large.groupBy("node").agg(F.min("low").alias("lowest"))
        stars = stored(small.union(lowest).toDF("node", "low").distinct(), "links")
    return stars.select("node", F.col("low").alias("component"))


def _with_lowest(links: DataFrame, end: str) -> DataFrame:
    """``links`` with the ``lowest`` value of ``end`` that their ``node`` has.

    The minimum goes only to those parts of a node's links that hold any, so a node
    with one link gets one row and one with a million gets 64.
    """
    dealt = links.withColumn("part", F.pmod(F.xxhash64(end), F.lit(PARTS)).cast("int"))
    used = F.bit_or(F.expr("shiftleft(1L, part)")).alias("used")
    lowest = dealt.groupBy("node").agg(F.min(end).alias("lowest"), used)
    parts = F.filter(F.sequence(F.lit(0), F.lit(PARTS - 1)), lambda part: F.getbit("used", part) == 1)
    return dealt.join(lowest.select("node", "lowest", F.explode(parts).alias("part")), ["node", "part"]).drop("part")


def _is_done(stars: DataFrame) -> bool:
    """True once every node has one link, to a node that has none below it."""
    nodes = stars.groupBy("node").agg(F.count(F.lit(1)).alias("n"))
    ends = stars.select(F.col("low").alias("node")).distinct()
    return nodes.join(ends.withColumn("end", F.lit(True)), "node", "left").where("n > 1 or end").isEmpty()
