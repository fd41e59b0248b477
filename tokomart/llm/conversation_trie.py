"""A trie of conversations, to find and measure the openings that they share.

The trie is compacted: a node ends where conversations branch or end, and its
edge holds the turns since the node above.  As in a z-fast trie, every node is
filed under one prefix of itself, the one whose length is divisible by the
largest power of two on its edge.  A conversation finds the place where it
leaves the trie by looking up a few of its own prefixes, as many as its
length has binary digits.  Many conversations are looked up and inserted at
once: from each branch one goes in, and the rest look again from there.

A prefix is known by a 64-bit hash of its turns and their positions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tokomart.llm.storage import saved

#: The name of the node without turns.
ROOT = 0
_NODE = "name long, parent long, top int, depth int, edge array<long>, chars array<long>, key long"
NOBODY = hashlib.sha256(b"").hexdigest()


def conversation_paths(turns: DataFrame) -> DataFrame:
    """``conv_id, path, chars``: for every number of first turns their hash, and their code points from 0 turns on.

    Turns follow in order of ``turn`` (null first), then role and text.  Null roles and texts are empty.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turns = turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), "turn", role.alias("role"), text.alias("text"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    before = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = turns.withColumn("depth", F.row_number().over(order))
    prefix = F.bit_xor(F.xxhash64("depth", "role", "text")).over(before), F.sum(F.length("text").cast("long")).over(before)
    steps = placed.select("conv_id", F.struct("depth", prefix[0].alias("hash"), prefix[1].alias("chars")).alias("step"))
    paths = steps.groupBy("conv_id").agg(F.array_sort(F.collect_list("step")).alias("steps"))
    return paths.select("conv_id", F.col("steps.hash").alias("path"), F.concat(F.array(F.lit(0).cast("long")), "steps.chars").alias("chars"))


def _handle(top: Column, depth: Column) -> Column:
    """Of the numbers above ``top`` and up to ``depth``, the one divisible by the largest power of two."""
    power = F.pow(F.lit(2), F.length(F.bin(top.bitwiseXOR(depth))) - 1).cast("int")
    return depth - depth % power


def _filed(nodes: DataFrame) -> DataFrame:
    """``nodes`` with ``key``, the prefix under which each is found."""
    return nodes.withColumn("key", F.get("edge", _handle(F.col("top"), F.col("depth")) - F.col("top") - 1))


def find_exits(nodes: DataFrame, paths: DataFrame) -> DataFrame:
    """Add where each path leaves the trie: ``stop``, its turns in common with it, and ``inside``, the node whose edge it leaves.

    ``paths`` has ``path`` and ``low``, a depth at which it is known to pass a
    node, 0 if nothing is.  ``inside`` is null for a path that leaves at a node.
    """
    filed = nodes.select("key", F.col("name").alias("found"), F.col("top").alias("found_top"), F.col("depth").alias("found_depth"))
    found, looking = [], paths.withColumn("high", F.size("path"))
    while not found or looking.take(1):
        probe = F.when(F.col("low") < F.col("high"), _handle(F.col("low"), F.col("high")))
        looking = looking.withColumn("probe", probe).withColumn("key", F.get("path", F.col("probe") - 1)).join(filed, "key", "left")
        passed = F.coalesce(F.get("path", F.col("found_depth") - 1) == F.col("found"), F.lit(False))
        # the path leaves inside the edge of a node that it does not pass
        low = F.when(passed, F.col("found_depth")).otherwise(F.coalesce("found_top", "low"))
        high = F.when(passed, F.col("high")).otherwise(F.coalesce("found_top", F.col("probe") - 1, "high"))
        looking = looking.withColumns({"low": low, "high": high}).drop("key", "probe", "found", "found_top", "found_depth").transform(saved)
        found.append(looking.where("low >= high"))
        looking = looking.where("low < high")
    found = reduce(DataFrame.union, found)
    branches = nodes.select(F.get("edge", F.lit(0)).alias("branch"), F.col("name").alias("inside"), "edge")
    found = found.withColumn("branch", F.get("path", F.col("low"))).join(branches, "branch", "left")
    common = F.size(F.array_intersect(F.slice("path", F.col("low") + 1, F.greatest(F.size("edge"), F.lit(0))), "edge"))
    return found.withColumn("stop", F.col("low") + F.when(F.col("inside").isNull(), 0).otherwise(common)).drop("branch", "edge", "low", "high")


def _split(nodes: DataFrame, exits: DataFrame) -> DataFrame:
    """``nodes`` with one more wherever a path leaves inside an edge."""
    cuts = exits.where("inside is not null").groupBy(F.col("inside").alias("name")).agg(F.collect_set("stop").alias("cuts"))
    ends = F.array_sort(F.array_union(F.coalesce("cuts", F.array().cast("array<int>")), F.array("depth")))
    parts = nodes.join(cuts, "name", "left").withColumn("ends", ends).select("*", F.posexplode("ends").alias("i", "to"))
    start = F.when(F.col("i") == 0, 0).otherwise(F.get("ends", F.col("i") - 1) - F.col("top"))
    parts = parts.withColumn("start", start).withColumn("length", F.col("to") - F.col("top") - F.col("start"))
    return parts.select(
        F.get("edge", F.col("start") + F.col("length") - 1).alias("name"),
        F.when(F.col("i") == 0, F.col("parent")).otherwise(F.get("edge", F.col("start") - 1)).alias("parent"),
        (F.col("top") + F.col("start")).alias("top"),
        F.col("to").alias("depth"),
        F.slice("edge", F.col("start") + 1, F.col("length")).alias("edge"),
        F.slice("chars", F.col("start") + 1, F.col("length") + 1).alias("chars"),
    )


def insert_paths(nodes: DataFrame | None, paths: DataFrame) -> DataFrame:
    """The nodes of a trie after inserting ``paths`` (path, chars); None stands for an empty trie.

    A node has its ``name`` (the hash of its turns), its ``parent``'s name and
    ``depth`` (``top``), the hashes of the prefixes on its edge and their code
    points.  Each round inserts one path of every branch that left the trie,
    picked by hash, so the rounds grow with the logarithm of the paths.
    """
    spark = paths.sparkSession
    nodes = spark.createDataFrame([], _NODE) if nodes is None else nodes
    end = F.element_at("path", -1)
    waiting = paths.where(F.size("path") > 0).groupBy(end.alias("end")).agg(F.any_value("path").alias("path"), F.any_value("chars").alias("chars"))
    waiting = waiting.withColumn("low", F.lit(0)).transform(saved)
    while waiting.take(1):
        exits = find_exits(nodes, waiting).withColumn("next", F.get("path", F.col("stop"))).transform(saved)
        leaf = F.min_by(F.struct("end", "path", "chars", "stop"), F.xxhash64("end")).alias("leaf")
        leaves = exits.where("next is not null").groupBy("next").agg(leaf).select("leaf.*")
        size = F.size("path") - F.col("stop")
        leaves = leaves.select(
            F.col("end").alias("name"),
            F.coalesce(F.get("path", F.when(F.col("stop") > 0, F.col("stop") - 1)), F.lit(ROOT).cast("long")).alias("parent"),
            F.col("stop").alias("top"),
            F.size("path").alias("depth"),
            F.slice("path", F.col("stop") + 1, size).alias("edge"),
            F.slice("chars", F.col("stop") + 1, size + 1).alias("chars"),
        )
        nodes = _filed(_split(nodes, exits).unionByName(leaves)).transform(saved)
        placed = nodes.select(F.col("name").alias("end"))
        waiting = exits.where("next is not null").join(placed, "end", "left_anti").select("end", "path", "chars", F.col("stop").alias("low")).transform(saved)
    return nodes


def _ancestors(nodes: DataFrame) -> DataFrame:
    """``name, above`` for every node and each node above it, found over ways that double in length.

    There are at most as many rows as the inserted paths have turns, twice over.
    """
    way = reached = nodes.select("name", F.col("parent").alias("above")).transform(saved)
    while True:
        way = way.where(F.col("above") != ROOT).withColumnRenamed("above", "via")
        if not way.take(1):
            return reached
        onward = [df.select(F.col("name").alias("via"), "above") for df in (reached, way.withColumnRenamed("via", "above"))]
        reached = reached.union(way.join(onward[0], "via").select("name", "above")).transform(saved)
        way = way.join(onward[1], "via").select("name", "above").transform(saved)


def _member_digests(members: DataFrame) -> DataFrame:
    """``name, ends_sha256``: the digest of the ids of the conversations that end at a node.

    Ids pass through in order, so that a node with very many needs no memory.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state = None, None
        for batch in batches:
            names, ids = (c.to_pylist() for c in batch.columns)
            done, start = [], 0
            while start < len(names):
                stop = start + 1
                while stop < len(names) and names[stop] == names[start]:
                    stop += 1
                joined = ",".join(map(str, ids[start:stop])).encode()
                if state is not None and names[start] == now:
                    state.update(b"," + joined)
                else:
                    done += [(now, state.hexdigest())] if state is not None else []
                    now, state = names[start], hashlib.sha256(joined)
                start = stop
            yield _digests(done)
        yield _digests([(now, state.hexdigest())] if state is not None else [])

    ordered = members.select("name", "conv_id").repartition("name").sortWithinPartitions("name", "conv_id")
    return ordered.mapInArrow(digest, "name long, ends_sha256 string")


def _digests(rows: list[tuple[int, str]]) -> pa.RecordBatch:
    return pa.record_batch([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.string())], names=["name", "ends_sha256"])


def shared_openings(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns in ``turns`` (conv_id, turn, role, text).

    Returns ``conv_id`` (the smallest of the conversations that begin so),
    ``depth``, ``parent_conv_id`` (null for depth 0), ``n_convs``,
    ``n_children``, ``n_leaves`` (sequences without a longer one, at or below
    it), ``saved_tokens`` (code points that need no repeated reading there and
    below) and ``ends_sha256`` (digest of the ids of the conversations that end there).

    ``conv_ids`` adds conversations without turns.  Rows with a null
    ``conv_id`` are left out, repeated rows are turns of their own, and other
    columns don't matter.  No conversations give no rows.  The hashes of a
    conversation's prefixes, 16 bytes a turn, have to fit in a task.
    """
    members = conversation_paths(turns)
    if conv_ids is not None:
        known = conv_ids.select(F.col("conv_id").cast("long")).where("conv_id is not null").distinct()
        members = known.join(members, "conv_id", "left")
    members = members.withColumn("name", F.coalesce(F.try_element_at("path", F.lit(-1)), F.lit(ROOT).cast("long"))).transform(saved)
    nodes = insert_paths(None, members)
    above = _ancestors(nodes)
    children = nodes.groupBy(F.col("parent").alias("name")).agg(F.count("*").alias("n_children"))
    own = members.groupBy("name").agg(F.count("*").alias("own"), F.min("conv_id").alias("least"))
    root = turns.sparkSession.createDataFrame([(ROOT,)], "name long")
    names = nodes.select("name").union(root)
    own = names.join(own, "name", "left").join(children, "name", "left").select("name", "own", "least", F.coalesce("n_children", F.lit(0)).alias("n_children")).transform(saved)
    below = above.union(names.select("name", F.col("name").alias("above"))).join(own, "name")
    leaf = F.when(F.col("n_children") == 0, 1).otherwise(0)
    totals = below.groupBy(F.col("above").alias("name")).agg(F.sum("own").alias("n_convs"), F.min("least").alias("conv_id"), F.sum(leaf).alias("n_leaves")).transform(saved)
    length = F.element_at("chars", -1) - F.element_at("chars", 1)
    gained = nodes.join(totals, "name").select("name", ((F.col("n_convs") - 1) * length).alias("gained"))
    gained = above.join(gained, "name").groupBy(F.col("above").alias("name")).agg(F.sum("gained").alias("below"))
    totals = totals.join(own.select("name", "n_children"), "name").join(gained, "name", "left").withColumn("below", F.coalesce("below", F.lit(0)))
    totals = totals.join(_member_digests(members), "name", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NOBODY))).transform(saved)
    # every turn on an edge is a sequence of its own
    parents = totals.select(F.col("name").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    steps = nodes.join(totals, "name").join(parents, "parent").select("*", F.posexplode("edge").alias("i", "_"))
    last, first = F.col("i") == F.size("edge") - 1, F.col("i") == 0
    steps = steps.select(
        "conv_id",
        (F.col("top") + F.col("i") + 1).cast("long").alias("depth"),
        F.when(first, F.col("parent_conv_id")).otherwise(F.col("conv_id")).alias("parent_conv_id"),
        "n_convs",
        F.when(last, F.col("n_children")).otherwise(1).cast("long").alias("n_children"),
        "n_leaves",
        (F.col("below") + (F.col("n_convs") - 1) * (F.element_at("chars", -1) - F.get("chars", F.col("i")))).alias("saved_tokens"),
        F.when(last, F.col("ends_sha256")).otherwise(NOBODY).alias("ends_sha256"),
    )
    zero, nothing = F.lit(0).cast("long"), F.lit(None).cast("long")
    top = totals.where((F.col("name") == ROOT) & (F.col("n_convs") > 0))
    top = top.select("conv_id", zero.alias("depth"), nothing.alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", F.col("below").alias("saved_tokens"), "ends_sha256")
    return top.union(steps)
