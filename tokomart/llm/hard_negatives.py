"""Hard negatives for training embedding models, found exactly in a tree of split points.

Every node of the tree has a few split points; a vector goes down to the
nearest one.  For each two siblings the node keeps how near and how far the
vectors below one lie from the other's split point.  A search wants all
vectors in a window of distances from its anchor: by the triangle inequality
it can leave out every sibling whose range cannot meet that window, seen from
any of the split points.  The vectors of the leaves that are left are
compared exactly.

Scores are inner products.  Vectors get one more component, which makes them
all equally long, so that a higher score is always a smaller distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors on which the tree is fitted: those with the smallest hash.
SAMPLE = 20_000
#: Split points of a node, and the sampled vectors from which on a node is split.
SPLITS = 12
LEAF_SAMPLE = 400
#: Vectors of a leaf, and anchors, that are compared at a time.
BLOCK = 4096
ANCHORS = 256
#: Lowest score of a negative, as a share of its positive's, in percent.
LOWEST_PERCENT = 80


@dataclass
class SplitNode:
    """Split points, the nodes below them (numbers of leaves are negative), and the ranges between siblings."""

    points: np.ndarray
    below: list[int]
    near: np.ndarray = field(init=False)
    far: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        shape = len(self.points), len(self.points)
        self.near, self.far = np.full(shape, np.inf), np.full(shape, -np.inf)


def _distances(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Distances between vectors of length one."""
    return np.sqrt(np.maximum(0, 2 - 2 * vectors @ points.T))


class SplitTree:
    """``length`` is that of the longest vector."""

    def __init__(self, sample: np.ndarray, length: float, leaf: int = LEAF_SAMPLE, splits: int = SPLITS):
        self.length, self.nodes, self.leaves = length, [], 0
        self._grow(self.lifted(sample), leaf, splits)

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        """The vectors on a sphere of radius one, with one more component."""
        vectors = vectors / self.length
        return np.column_stack([vectors, np.sqrt(np.maximum(0, 1 - (vectors**2).sum(axis=1)))])

    def _grow(self, vectors: np.ndarray, leaf: int, splits: int) -> int:
        """Add a node for ``vectors``, with split points that lie far apart among the first of them."""
        points, choice = vectors[:1], vectors[: 3 * splits]
        while len(vectors) > leaf and len(points) < splits:
            away = _distances(choice, points).min(axis=1)
            if away.max() < 1e-6:
                break
            points = np.vstack([points, choice[away.argmax()]])
        if len(points) == 1:
            self.leaves += 1
            return -self.leaves
        number = len(self.nodes)
        self.nodes.append(node := SplitNode(points, []))
        nearest = _distances(vectors, points).argmin(axis=1)
        node.below += [self._grow(vectors[nearest == i], leaf, splits) for i in range(len(points))]
        return number

    def place(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector; widens the ranges on the way."""
        vectors, leaves = self.lifted(vectors), np.ones(len(vectors), dtype=np.int32)
        at = [(0, np.arange(len(vectors)))] if self.nodes else []
        while at:
            number, rows = at.pop()
            node = self.nodes[number]
            away = _distances(vectors[rows], node.points)
            nearest = away.argmin(axis=1)
            for i, below in enumerate(node.below):
                mine = nearest == i
                if not mine.any():
                    continue
                node.near[:, i] = np.minimum(node.near[:, i], away[mine].min(axis=0))
                node.far[:, i] = np.maximum(node.far[:, i], away[mine].max(axis=0))
                if below < 0:
                    leaves[rows[mine]] = -below
                else:
                    at.append((below, rows[mine]))
        return leaves

    def search(self, anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> list[np.ndarray]:
        """For each anchor the leaves that may hold vectors with a score from ``low`` to ``high``."""
        sizes = np.linalg.norm(anchors, axis=1)
        scale = np.where(sizes > 0, sizes, 1.0) * self.length
        # an anchor of length zero has the same score, 0, with every vector
        inner = np.where(sizes > 0, 2 - 2 * high / scale, 0), np.where(sizes > 0, 2 - 2 * low / scale, 4)
        start, end = (np.sqrt(np.clip(d, 0, 4)) for d in inner)
        start, end = start - 1e-6, end + 1e-6
        unit = np.column_stack([anchors / np.where(sizes > 0, sizes, 1.0)[:, None], sizes == 0])
        found = [[np.full(len(anchors), 1), np.arange(len(anchors))]] if not self.nodes else []
        at = [(0, np.arange(len(anchors)))] if self.nodes else []
        while at:
            number, rows = at.pop()
            node = self.nodes[number]
            away = _distances(unit[rows], node.points)
            least = np.maximum(np.maximum(away - end[rows, None], start[rows, None] - away), 0)
            most = away + end[rows, None]
            meets = ((node.near[None] <= most[:, :, None]) & (node.far[None] >= least[:, :, None])).all(axis=1)
            for i, below in enumerate(node.below):
                left = rows[meets[:, i]]
                if len(left) and below < 0:
                    found.append([np.full(len(left), -below), left])
                elif len(left):
                    at.append((below, left))
        leaves, rows = (np.concatenate(parts) for parts in zip(*found)) if found else (np.empty(0, int), np.empty(0, int))
        order = np.argsort(rows, kind="stable")
        return np.split(leaves[order], np.searchsorted(rows[order], np.arange(1, len(anchors))))


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(vectors), dtype=np.float64).reshape(len(vectors), -1)


def usable_vectors(vectors: DataFrame, scale: float) -> DataFrame:
    """``vec_id, label, vector`` of the rows that take part, with components in whole steps of ``1 / scale``."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>"))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & finite)
    sizes = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    rows = rows.where(F.size("embedding") == (sizes[0] if sizes else 0))
    rows = rows.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.*")

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                steps = np.floor(scale * np.stack(batch["embedding"].to_list()))
                yield batch[["vec_id", "label"]].assign(vector=[v.tobytes() for v in steps], length=np.linalg.norm(steps, axis=1))

    return rows.mapInPandas(pack, "vec_id long, label long, vector binary, length double").checkpoint()


def fit_tree(rows: DataFrame, leaf: int = LEAF_SAMPLE) -> SplitTree:
    """A tree fitted on a sample, with the ranges of all ``rows``."""
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vector").toPandas()
    longest = rows.agg(F.max("length")).first()[0] or 1.0
    tree = SplitTree(_matrix(sample["vector"]), longest, leaf)
    shared = rows.sparkSession.sparkContext.broadcast(tree)

    def ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                shared.value.place(_matrix(batch["vector"]))
        for number, node in enumerate(shared.value.nodes):
            i, j = np.indices(node.near.shape)
            yield pd.DataFrame({"node": number, "i": i.ravel(), "j": j.ravel(), "near": node.near.ravel(), "far": node.far.ravel()})

    met = rows.select("vector").mapInPandas(ranges, "node int, i int, j int, near double, far double")
    met = met.groupBy("node", "i", "j").agg(F.min("near").alias("near"), F.max("far").alias("far")).toPandas()
    for number, group in met.groupby("node"):
        tree.nodes[number].near[group["i"], group["j"]] = group["near"]
        tree.nodes[number].far[group["i"], group["j"]] = group["far"]
    return tree


def _best_in_windows(asked: pd.DataFrame, held: pd.DataFrame, same_label: bool, count: int) -> pd.DataFrame:
    """For each window of each anchor its ``count`` best vectors of ``held``."""
    held = held.sort_values("vec_id")
    ids, scores = held["vec_id"].to_numpy(), _matrix(asked["vector"]) @ _matrix(held["vector"]).T
    fits = (asked["label"].to_numpy()[:, None] == held["label"].to_numpy()) == same_label
    fits &= asked["anchor_id"].to_numpy()[:, None] != ids
    out = []
    lows, highs = asked["lows"].to_list(), asked["highs"].to_list()
    for slot in range(max(map(len, lows))):
        # anchors with fewer windows get one that nothing fits
        low, high = (np.array([w[slot] if slot < len(w) else none for w in side])[:, None] for side, none in ((lows, np.inf), (highs, -np.inf)))
        inside = np.where(fits & (scores >= low) & (scores <= high), scores, -np.inf)
        for _ in range(min(count, len(ids))):
            at = inside.argmax(axis=1)  # of equal scores the smallest id
            rows = np.flatnonzero(inside[np.arange(len(at)), at] > -np.inf)
            if not len(rows):
                break
            at = at[rows]
            out.append(pd.DataFrame({"anchor_id": asked["anchor_id"].to_numpy()[rows], "slot": slot, "vec_id": ids[at], "score": inside[rows, at]}))
            inside[rows, at] = -np.inf
    return pd.concat(out) if out else pd.DataFrame({"anchor_id": [], "slot": [], "vec_id": [], "score": []})


def _visit(asking: DataFrame, placed: DataFrame, same_label: bool, count: int) -> DataFrame:
    """The best vectors in the windows of ``asking``, over the ``leaves`` that each row names.

    Both the anchors that meet in a leaf and its vectors are cut into blocks.
    """
    zero, keys = F.lit(0).cast("long"), ["leaf", "i", "j"]
    asking = asking.withColumn("leaf", F.explode("leaves")).drop("leaves")
    sizes = asking.groupBy("leaf").agg(F.ceil(F.count("*") / ANCHORS).alias("asked"))
    sizes = sizes.join(placed.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK).alias("held")), "leaf").checkpoint()
    sizes = F.broadcast(sizes)  # one row per leaf, and the sample bounds the leaves
    asked = asking.join(sizes, "leaf").withColumn("i", F.pmod(F.xxhash64("anchor_id"), "asked")).withColumn("j", F.explode(F.sequence(zero, F.col("held") - 1)))
    held = placed.join(sizes, "leaf").withColumn("j", F.pmod(F.xxhash64("vec_id"), "held")).withColumn("i", F.explode(F.sequence(zero, F.col("asked") - 1)))
    asked = asked.select(*keys, "anchor_id", "label", "vector", "lows", "highs").groupBy(*keys)
    held = held.select(*[F.col(c).alias(c) for c in (*keys, "vec_id", "label", "vector")]).groupBy(*keys)

    def compare(one: pd.DataFrame, two: pd.DataFrame) -> pd.DataFrame:
        if one.empty or two.empty:
            return pd.DataFrame({"anchor_id": [], "slot": [], "vec_id": [], "score": []})
        return _best_in_windows(one, two, same_label, count)

    found = asked.cogroup(held).applyInPandas(compare, "anchor_id long, slot int, vec_id long, score double")
    best = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count).checkpoint()


def hard_negatives(
    vectors: DataFrame, anchors: DataFrame, scale: float = 256, positives: int = 5, negatives: int = 5, leaf: int = LEAF_SAMPLE
) -> DataFrame:
    """For each anchor and each of its best positives, the negatives that score just below the positive.

    ``vectors`` has ``vec_id, embedding, label``; ``anchors`` names some of
    them by ``vec_id``.  Positives are the ``positives`` best other vectors of
    the anchor's label.  Negatives have another label and a score from
    ``LOWEST_PERCENT`` of the positive's up to the positive's; the best
    ``negatives`` are returned, ties by the smaller id, as ``anchor_id,
    positive_id, rank, negative_id, positive_score, negative_score``.

    Components are rounded down to whole steps of ``1 / scale``, so scores are
    whole numbers (exact up to 2**53).  Rows with a null label, null vector, or null or non-finite
    components take no part, nor do those whose length is not the most common
    one.  Of rows with one ``vec_id`` the one with the smallest label, then
    embedding, counts.  An empty table has no negatives.  ``leaf`` is the
    number of sampled vectors from which on a leaf of the tree is split.
    """
    rows = usable_vectors(vectors, scale)
    found = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if not rows.take(1):
        return vectors.sparkSession.createDataFrame([], found)
    tree = vectors.sparkSession.sparkContext.broadcast(fit_tree(rows, leaf))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.drop(columns="length").assign(leaf=tree.value.place(_matrix(batch["vector"])))

    placed = rows.mapInPandas(place, "vec_id long, label long, vector binary, leaf int").checkpoint()
    asking = placed.join(anchors.select(F.col("vec_id").cast("long")).distinct(), "vec_id").withColumnRenamed("vec_id", "anchor_id")
    asked = "anchor_id long, label long, vector binary, lows array<double>, highs array<double>, leaves array<int>"

    def open_leaves(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                # all windows of an anchor, taken as one
                low, high = batch["lows"].map(min).to_numpy(dtype=float), batch["highs"].map(max).to_numpy(dtype=float)
                leaves = tree.value.search(_matrix(batch["vector"]), low, high)
                yield batch[["anchor_id", "label", "vector", "lows", "highs"]].assign(leaves=leaves)

    def best(asking: DataFrame, same_label: bool, count: int) -> DataFrame:
        """What an anchor finds in its own leaf narrows the windows in which the others are searched."""
        home = _visit(asking.withColumn("leaves", F.array("leaf")), placed, same_label, count)
        full = home.where(F.col("rank") == count).groupBy("anchor_id").agg(F.map_from_entries(F.collect_list(F.struct("slot", "score"))).alias("full"))
        lows = F.transform("lows", lambda low, slot: F.greatest(low, F.coalesce(F.try_element_at("full", slot), low)))
        narrowed = asking.join(full, "anchor_id", "left").withColumn("lows", lows)
        searched = narrowed.select("anchor_id", "label", "vector", "lows", "highs").mapInPandas(open_leaves, asked)
        return _visit(searched.checkpoint(), placed, same_label, count)

    lowest, highest = (F.array(F.lit(x)) for x in (float("-inf"), float("inf")))
    near = best(asking.withColumns({"lows": lowest, "highs": highest}), True, positives)
    near = near.select("anchor_id", (F.col("rank") - 1).alias("slot"), F.col("vec_id").alias("positive_id"), F.col("score").cast("long").alias("positive_score"))
    # a negative positive has no window: its lower end lies above its upper end
    windows = near.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("slot", "positive_score"))).alias("w"))
    low = F.transform("w.positive_score", lambda s: F.ceil(s * LOWEST_PERCENT / 100).cast("double"))
    windows = windows.select("anchor_id", low.alias("lows"), F.col("w.positive_score").cast("array<double>").alias("highs"))
    far = best(asking.join(windows, "anchor_id"), False, negatives).join(near, ["anchor_id", "slot"])
    return far.select("anchor_id", "positive_id", F.col("rank").cast("int"), F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").cast("long").alias("negative_score"))
