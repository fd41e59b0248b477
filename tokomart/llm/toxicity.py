"""Severity grades for toxic texts from an ordinal regression on their words.

A cumulative-link model: one weight for each hashed word, shared by all
grades, and an ordered threshold for each step between grades.  It is fitted
on a bounded sample of labelled texts and then scores every text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokomart.llm.encoding import word_encoder

#: Labelled texts used for fitting: those with the smallest hash of their id.
SAMPLE = 10_000
FEATURES = 1 << 18
#: A word needs to be in so many sampled texts to get a weight.
LEAST_TEXTS = 8
STEPS = 200
RATE = 0.03
MOMENTUM = 0.9
PENALTY = 1e-3
#: From this expected severity on, a text counts as toxic.
REJECT_FROM = 0.5
#: Words whose feature or weight a worker remembers.
REMEMBERED_WORDS = 200_000

_EDGES = bytes(range(33, 48)) + bytes(range(58, 65)) + bytes(range(91, 97)) + bytes(range(123, 127))


#: Words that begin alike share a feature for so many bytes.
BEGINNING = 4


class _Features(dict):
    """The hashed features of a word: itself without outer punctuation, and its beginning.

    With ``weights``, only the features that have one: most words have none, and take little room then.
    """

    def __init__(self, weights: dict[int, float] | None = None) -> None:
        super().__init__()
        word_encoder.cache_clear()  # a worker that encoded texts before still holds their words
        self.weights = weights

    def __missing__(self, word: bytes) -> tuple[int, ...]:
        core = word.strip(_EDGES)
        parts = (core, b"^" + core[:BEGINNING]) if len(core) > BEGINNING else (core,) if core else ()
        found = tuple(zlib.crc32(p) % FEATURES for p in parts)
        if self.weights is not None:
            found = tuple(f for f in found if f in self.weights)
        if len(self) < REMEMBERED_WORDS:
            self[word] = found
        return found

    def of(self, text: str | None) -> set[int]:
        """The distinct features of a whole text, without regard to case."""
        words = set((text or "").lower().encode("utf-8", "replace").split())
        return set(chain.from_iterable(map(self.__getitem__, words)))


@dataclass(frozen=True)
class SeverityModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def severity(self, scores: np.ndarray) -> np.ndarray:
        """The expected grade: the sum of the chances to reach each grade."""
        return (1 / (1 + np.exp(self.thresholds[None, :] - scores[:, None]))).sum(axis=1)


def fit_severity(features: list[np.ndarray], grades: np.ndarray) -> SeverityModel:
    """Fit the weights and the ordered thresholds by gradient steps on the likelihood.

    Only ``grades`` that occur give thresholds; with a single grade the model
    expects that grade's index 0 for every text.
    """
    steps = len(np.unique(grades)) - 1
    grades = np.searchsorted(np.unique(grades), grades)
    if steps < 1:
        return SeverityModel(np.zeros(FEATURES, dtype=np.float32), np.full(1, 50.0))
    found = np.concatenate(features).astype(np.int64)
    rows = np.repeat(np.arange(len(features)), [len(f) for f in features])
    used = np.flatnonzero(np.bincount(found, minlength=FEATURES) >= min(LEAST_TEXTS, len(features) // 4))
    columns = np.full(FEATURES, -1)
    columns[used] = np.arange(len(used))
    columns = columns[found]
    rows, columns = rows[columns >= 0], columns[columns >= 0]
    # each grade weighs the same in all, so that rare ones are learnt too
    importance = (1 / np.bincount(grades))[grades]
    importance /= importance.sum()
    weights, first, gaps = np.zeros(len(used)), 0.0, np.zeros(steps - 1)
    move = np.zeros(len(used) + steps)
    for _ in range(STEPS):
        scores = np.bincount(rows, weights=weights[columns], minlength=len(features))
        thresholds = first + np.concatenate([[0.0], np.cumsum(np.exp(gaps))])
        # P(grade >= j) for j = 0..steps + 1; the likelihood is a difference of two
        above = np.column_stack([np.ones(len(scores)), 1 / (1 + np.exp(thresholds - scores[:, None])), np.zeros(len(scores))])
        at = np.arange(len(scores))
        upper, lower = above[at, grades], above[at, grades + 1]
        chance = np.maximum(upper - lower, 1e-9)
        slope_up, slope_low = upper * (1 - upper) / chance, lower * (1 - lower) / chance
        by_score = importance * (slope_up - slope_low)
        by_threshold = np.zeros(steps + 2)
        np.add.at(by_threshold, grades, -importance * slope_up)
        np.add.at(by_threshold, grades + 1, importance * slope_low)
        by_threshold = by_threshold[1:-1]
        by_gap = np.cumsum(by_threshold[::-1])[::-1][1:] * np.exp(gaps)
        by_weight = np.bincount(columns, weights=by_score[rows], minlength=len(used)) - PENALTY * weights
        gradient = np.concatenate([by_weight, [by_threshold.sum()], by_gap])
        move = MOMENTUM * move + RATE * gradient
        weights += move[: len(used)]
        first += move[len(used)]
        gaps += move[len(used) + 1 :]
    all_weights = np.zeros(FEATURES, dtype=np.float32)
    all_weights[used] = weights
    return SeverityModel(all_weights, first + np.concatenate([[0.0], np.cumsum(np.exp(gaps))]))


def severity_grades(labels: DataFrame) -> DataFrame:
    """Grades from two marks: 0 not toxic, 1 toxic, 2 toxic and of low quality too."""
    worse = F.when(F.col("quality") == 0, 2).otherwise(1)
    return labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).select(
        "doc_id", F.when(F.col("toxic") == 1, worse).otherwise(0).alias("grade")
    )


def train_severity(docs: DataFrame, grades: DataFrame, sample: int = SAMPLE) -> SeverityModel:
    """Fit on at most ``sample`` graded rows of ``docs`` (doc_id, text), chosen by a hash of their id."""
    chosen = grades.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    texts = docs.select(F.col("doc_id"), F.col("text").cast("string"))
    # the sample's size is fixed, so it can go to every task
    sampled = texts.join(F.broadcast(chosen), "doc_id").select("grade", "text")

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = _Features()
        for batch in batches:
            found = [np.array(sorted(features.of(t)), dtype="<i4").tobytes() for t in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.binary())], names=["grade", "features"])

    table = sampled.mapInArrow(featurise, "grade int, features binary").toArrow()
    features = [np.frombuffer(x, dtype="<i4") for x in table.column("features").to_pylist()]
    return fit_severity(features, np.array(table.column("grade").to_pylist(), dtype=np.int64))


def score_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Add ``severity``, the expected grade, and ``toxic`` to every row of ``docs`` (text, ...).

    Null and empty texts have no words and get the grade that this implies.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        used = np.flatnonzero(shared.value.weights)
        weights = dict(zip(used.tolist(), shared.value.weights[used].tolist()))
        features, weight = _Features(weights), weights.__getitem__
        for texts in batches:
            # one text at a time, so that a batch is not held twice
            scores = np.array([sum(map(weight, features.of(t.as_py()))) for t in texts], dtype=np.float64)
            yield pa.array(shared.value.severity(scores))

    severity = F.arrow_udf(score, "double", F.ArrowUDFType.SCALAR_ITER)
    scored = docs.withColumn("severity", severity(F.col("text").cast("string")))
    return scored.withColumn("toxic", F.col("severity") >= REJECT_FROM)


def document_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labelled documents and grade every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    scored = score_severity(docs, train_severity(docs, severity_grades(labels)))
    return scored.select("doc_id", "severity", "toxic")
