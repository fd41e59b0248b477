"""Hard negatives against a comparison of all vectors."""

import numpy as np
import pytest

from tokomart.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, score string"


def all_negatives(rows, anchors):
    """The negatives of ``anchors`` by brute force, for ``rows`` of (id, whole components, label)."""
    out = set()
    for anchor, mine, label in rows:
        if anchor not in anchors:
            continue
        scored = sorted((-int(mine @ v), i, other == label) for i, v, other in rows if i != anchor)
        for positive, one, _ in [s for s in scored if s[2]][:5]:
            fitting = [s for s in scored if not s[2] and 80 * -positive <= 100 * -s[0] <= 100 * -positive]
            out |= {(anchor, one, rank, i, -positive, -s) for rank, (s, i, _) in enumerate(fitting[:5], 1)}
    return out


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(25, 12))
    made = [centres[i % 25] * rng.uniform(0.2, 1.5) + rng.normal(scale=0.3, size=12) for i in range(1500)]
    for i in range(0, 300, 3):  # ties: many equal vectors
        made[i] = made[0]
    made[1] = np.zeros(12)
    return made


@pytest.mark.parametrize("leaf", [40, 5000])
def test_negatives_match_all_pairs(spark, vectors, leaf):
    odd = [(5000, None, 1), (5001, [], 1), (5002, [float("nan")] * 12, 1), (5003, [None] * 12, 1), (5004, [1.0] * 12, None), (5005, [1.0] * 11, 1), (None, [1.0] * 12, 1)]
    rows = [(i, v.tolist(), i * 7 % 4) for i, v in enumerate(vectors)]
    frame = spark.createDataFrame([(*r, "s") for r in rows + odd + rows[:10]], SCHEMA).repartition(3)
    anchors = [*range(0, 60), 5000, 5004]
    found = hard_negatives.hard_negatives(frame, spark.createDataFrame([(a,) for a in anchors], "vec_id long"), leaf=leaf)
    got = [tuple(r) for r in found.collect()]
    expected = all_negatives([(i, np.floor(256 * np.array(v)).astype(int), label) for i, v, label in rows], anchors)
    assert len(got) == len(set(got)) and set(got) == expected


def test_tree_leaves_out_what_is_out_of_reach(vectors):
    rows = np.array(vectors[1:])
    tree = hard_negatives.SplitTree(rows[::3], np.linalg.norm(rows, axis=1).max(), leaf=30)
    leaves = tree.place(rows)
    low, high = np.full(50, 12.0), np.full(50, 14.0)
    opened = tree.search(rows[:50], low, high)
    scores = rows[:50] @ rows.T
    for mine, found in zip(scores, opened):
        assert set(leaves[(mine >= 12) & (mine <= 14)]) <= set(found.tolist())
    assert sum(map(len, opened)) < 50 * tree.leaves * 0.8


def test_no_vectors(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.hard_negatives(empty, empty).collect() == []
