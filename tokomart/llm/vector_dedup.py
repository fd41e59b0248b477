"""Near-duplicate embeddings through inverted lists and product quantisation.

A vector lies in the list of its nearest centroid, coded as the nearest
entries of small codebooks for each part of its residual.  Every vector then
probes its nearest lists: a table look-up per part gives its distance to each
code, the codes' known errors tell which vectors may be close enough, and
only those are compared by their exact cosine.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokomart.llm.components import components

COSINE = 0.93
#: Vectors on which centroids and codebooks are fitted: those with the smallest hash.
SAMPLE = 20_000
#: Vectors for which a list is meant, and the most lists the sample can fit.
LIST_VECTORS = 250
MOST_LISTS = 1024
PROBES = 12
PARTS = 8
CODES = 64
#: Vectors of a list that one task compares at a time, on either side.
BLOCK = 1500


@dataclass(frozen=True)
class VectorIndex:
    """Centroids of the lists, and a codebook for each stretch of dimensions."""

    centroids: np.ndarray
    stretches: list[np.ndarray]
    codebooks: list[np.ndarray]

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The nearest lists from the nearest on, the codes, and the distance of vector and code."""
        probes = _nearest(vectors, self.centroids, min(PROBES, len(self.centroids)))
        residuals = vectors - self.centroids[probes[:, 0]]
        codes, left = np.empty((len(vectors), len(self.stretches)), dtype=np.uint8), np.zeros(len(vectors))
        for i, (stretch, book) in enumerate(zip(self.stretches, self.codebooks)):
            codes[:, i] = _nearest(residuals[:, stretch], book, 1)[:, 0]
            left += ((residuals[:, stretch] - book[codes[:, i]]) ** 2).sum(axis=1)
        return probes, codes, np.sqrt(left)

    def distances(self, place: int, vectors: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Distances from ``vectors`` to the coded vectors of one list, by look-up."""
        residuals, total = vectors - self.centroids[place], 0.0
        for i, (stretch, book) in enumerate(zip(self.stretches, self.codebooks)):
            table = ((residuals[:, None, stretch] - book[None]) ** 2).sum(axis=2)
            total = total + table[:, codes[:, i]]
        return np.sqrt(total)


def _nearest(vectors: np.ndarray, centres: np.ndarray, count: int) -> np.ndarray:
    away = (centres**2).sum(axis=1) - 2 * vectors @ centres.T
    if count == 1:
        return away.argmin(axis=1)[:, None]
    return np.argsort(away, axis=1, kind="stable")[:, :count]


def _centres(vectors: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """k-means from evenly spread rows; a centre without vectors stays where it was."""
    centres = vectors[np.linspace(0, len(vectors) - 1, count).astype(int)].copy()
    for _ in range(rounds):
        at = _nearest(vectors, centres, 1)[:, 0]
        sizes = np.bincount(at, minlength=count)
        sums = np.zeros_like(centres)
        np.add.at(sums, at, vectors)
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres


def fit_index(sample: np.ndarray, lists: int) -> VectorIndex:
    """Fit on unit vectors, one a row."""
    centroids = _centres(sample, min(lists, len(sample)))
    residuals = sample - centroids[_nearest(sample, centroids, 1)[:, 0]]
    stretches = np.array_split(np.arange(sample.shape[1]), min(PARTS, sample.shape[1]))
    books = [_centres(residuals[:, s], min(CODES, len(sample))) for s in stretches]
    return VectorIndex(centroids, stretches, books)


def _unit(embeddings: pd.Series) -> np.ndarray:
    vectors = np.stack(embeddings.to_list()).astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)  # tiny and huge ones keep their direction
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _comparable(vectors: DataFrame) -> DataFrame:
    """``vec_id, group, label, embedding`` of the vectors that can have links; equal ones share ``group``."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & (F.size("embedding") > 0) & finite & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>"))
    return rows.where(usable).withColumn("group", F.xxhash64("label", "embedding"))


def near_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Link rows of ``vectors`` (vec_id, embedding, label): ``vec_id, n_links, component_id, kept``.

    Two vectors of one label are linked if their cosine is at least
    ``cosine``.  Null labels, and vectors that are null, zero or hold null or
    non-finite values, have no links.  Equal vectors are compared once and
    counted as often as they occur.  Embeddings need one length throughout.
    """
    spark = vectors.sparkSession
    usable = _comparable(vectors)
    groups = usable.groupBy("group").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.any_value("label").alias("label"), F.any_value("embedding").alias("embedding")
    ).checkpoint()
    sample = groups.orderBy(F.xxhash64("group"), "group").limit(SAMPLE).select("embedding").toPandas()
    result = vectors.select(F.col("vec_id").cast("long"))
    if sample.empty:
        return result.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    lists = max(1, min(MOST_LISTS, groups.count() // LIST_VECTORS))
    index = spark.sparkContext.broadcast(fit_index(_unit(sample["embedding"]), lists))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                unit = _unit(rows["embedding"])
                probes, codes, error = index.value.encode(unit)
                data = {"unit": [v.tobytes() for v in unit], "codes": [c.tobytes() for c in codes], "error": error}
                yield rows[["id", "copies", "label"]].assign(probes=list(probes), **data)

    row = "id long, copies long, label long, probes array<int>, unit binary, codes binary, error double"
    placed = groups.select("id", "copies", "label", "embedding").mapInPandas(place, row).checkpoint()
    asking = placed.select("id", "copies", "label", F.col("probes")[0].alias("home"), "unit", F.explode("probes").alias("list"))
    lying = placed.withColumn("list", F.col("probes")[0])
    # a long list is cut into blocks on both sides, and each pair of blocks is a task's work
    sizes = asking.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).alias("asked"))
    sizes = sizes.join(lying.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).alias("held")), "list").checkpoint()
    hashed, zero = F.xxhash64("id"), F.lit(0).cast("long")
    asking = asking.join(sizes, "list").withColumn("i", F.pmod(hashed, "asked")).withColumn("j", F.explode(F.sequence(zero, F.col("held") - 1)))
    lying = lying.join(sizes, "list").withColumn("j", F.pmod(hashed, "held")).withColumn("i", F.explode(F.sequence(zero, F.col("asked") - 1)))
    keys = ["list", "i", "j"]
    asking = asking.select([F.col(c).alias(c) for c in (*keys, "id", "copies", "label", "home", "unit")])
    lying = lying.select([F.col(c).alias(c) for c in (*keys, "id", "copies", "label", "probes", "unit", "codes", "error")])
    reach = math.sqrt(2 - 2 * cosine) + 1e-9

    def compare(key: tuple, asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or held.empty:
            return pd.DataFrame({"id": [], "other": [], "n": []}, dtype="int64")
        one, two = (np.frombuffer(b"".join(side["unit"]), dtype=np.float64).reshape(len(side), -1) for side in (asked, held))
        codes = np.frombuffer(b"".join(held["codes"]), dtype=np.uint8).reshape(len(held), -1)
        near = index.value.distances(key[0], one, codes) <= reach + held["error"].to_numpy()
        ids, others = asked["id"].to_numpy(), held["id"].to_numpy()
        near &= (asked["label"].to_numpy()[:, None] == held["label"].to_numpy()) & (ids[:, None] != others)
        a, b = np.nonzero(near)
        exact = np.concatenate([np.einsum("ij,ij->i", one[a[s : s + 50_000]], two[b[s : s + 50_000]]) for s in range(0, len(a), 50_000)] or [np.empty(0)])
        a, b = a[exact >= cosine], b[exact >= cosine]
        # the other vector finds the link itself if it probes this one's list
        probes = np.stack(held["probes"].to_list())
        unseen = ~(probes[b] == asked["home"].to_numpy()[a, None]).any(axis=1)
        links = np.bincount(a, weights=held["copies"].to_numpy()[b], minlength=len(asked)).astype(np.int64)
        back = np.bincount(b[unseen], weights=asked["copies"].to_numpy()[a[unseen]], minlength=len(held)).astype(np.int64)
        # one link to the smallest reachable id keeps the block's components
        least = pd.Series(np.concatenate([ids, others]), index=np.concatenate([ids, others])).groupby(level=0).min()
        at_a, at_b, values = least.index.get_indexer(ids[a]), least.index.get_indexer(others[b]), least.to_numpy().copy()
        while True:
            before = values.copy()
            np.minimum.at(values, at_a, before[at_b])
            np.minimum.at(values, at_b, values[at_a])
            if (values == before).all():
                break
        nodes = pd.DataFrame({"id": least.index.to_numpy(), "other": values, "n": 0})
        counts = pd.DataFrame({"id": np.concatenate([ids, others]), "other": np.concatenate([ids, others]), "n": np.concatenate([links, back])})
        return pd.concat([nodes[nodes["id"] != nodes["other"]], counts[counts["n"] > 0]])

    found = asking.groupBy(*keys).cogroup(lying.groupBy(*keys)).applyInPandas(compare, "id long, other long, n long").checkpoint()
    counts = found.groupBy("id").agg(F.sum("n").alias("n"))
    linked = components(found.where("id != other").select(F.col("id").alias("a"), F.col("other").alias("b")))
    summary = groups.select("group", "id", "copies").join(counts, "id", "left").join(linked.withColumnRenamed("node", "id"), "id", "left")
    summary = summary.select("group", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    known = usable.select("vec_id", "group").join(summary, "group").select("vec_id", "n_links", "component_id")
    alone = result.join(known.select("vec_id"), "vec_id", "left_anti").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return known.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of similar vectors among all embeddings."""
    return near_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
