"""Connected components of links between documents, lines or vectors."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokomart.llm.storage import saved


def _fingerprint(edges: DataFrame) -> tuple:
    """Equal for equal sets of distinct edges."""
    return tuple(edges.agg(F.count("*"), F.sum(F.shiftright(F.xxhash64("a", "b"), 24))).first())


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (a, b): the smallest node it reaches.

    Alternates two steps until every node points at its smallest: each node's
    larger neighbours are linked to the smallest of all, then its smaller
    ones.  The number of rounds grows with the logarithm of the longest path.
    Every round is saved, so a lost executor costs one round at most.
    """
    edges = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    before, now = None, _fingerprint(edges)
    while now != before and now[0]:
        both = edges.union(edges.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(smallest, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = saved(small.union(smallest).distinct())
        before, now = now, _fingerprint(edges)
    roots = edges.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


#: Rounds in which each item is compared with one other.
ROUNDS = 4


def join_around_pivots(members: DataFrame, compare: Callable[[DataFrame], DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Find most links between items that share keys without comparing all pairs.

    ``members`` has ``key, item``; ``compare`` returns those of its pairs
    (a, b) that are linked.  In each round an item is compared with one item
    of another component that it shares a key with: the one that meets most
    others over its keys, as an original does among its edited copies.  So
    large groups of copies fall into one component after a round or two.
    Later rounds vary the weights a little, so that an item left over meets
    another one.
    Returns the links so far and ``members`` with each item's ``component``;
    links between items of different components may still be missing.
    """
    links = members.sparkSession.createDataFrame([], "a long, b long")
    sizes = members.groupBy("key").agg(F.count("*").alias("size"))
    weights = members.join(sizes, "key").groupBy("item").agg(F.sum("size").alias("weight"))
    members = saved(members.join(weights, "item").select("key", "item", "weight"))
    labelled = members.withColumn("component", F.col("item"))
    for turn in range(ROUNDS):
        varied = F.col("weight") * (1 - F.pmod(F.xxhash64("item", F.lit(turn)), F.lit(100)) * turn / 1000)
        pivots = labelled.groupBy("key").agg(
            F.max(F.struct(varied.alias("weight"), "item", "component")).alias("pivot"), F.min("component").alias("low"), F.max("component").alias("high")
        )
        pivots = pivots.where("low != high").select("key", "pivot")
        pairs = labelled.join(pivots, "key").where("component != pivot.component")
        pairs = pairs.groupBy("item").agg(F.max("pivot").alias("pivot")).select(F.col("item").alias("a"), F.col("pivot.item").alias("b"))
        new = saved(compare(saved(pairs)))
        if not new.take(1):
            break
        links = links.union(new)
        found = components(links).withColumnRenamed("node", "item")
        labelled = saved(members.join(found, "item", "left").withColumn("component", F.coalesce("component", "item")))
    return links, labelled.drop("weight")
