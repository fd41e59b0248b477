"""The conversation trie against all prefixes of small made-up conversations."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tokomart.llm import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def openings(conversations):
    """Every prefix of ``conversations`` (id to list of turns) with its figures, by brute force."""
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    children = {p: [q for q in members if len(q) == len(p) + 1 and q[: len(p)] == p] for p in members}
    leaves, saved = {}, {}
    for p in sorted(members, key=len, reverse=True):
        leaves[p] = sum(leaves[q] for q in children[p]) or 1
        saved[p] = sum(saved[q] for q in children[p]) + (len(p) and (len(members[p]) - 1) * len(p[-1][1]))
    rows = set()
    for p, convs in members.items():
        ends = ",".join(map(str, sorted(c for c in convs if len(conversations[c]) == len(p))))
        parent = min(members[p[:-1]]) if p else None
        rows.add((min(convs), len(p), parent, len(convs), len(children[p]), leaves[p], saved[p], hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.fixture(scope="module")
def conversations():
    """Conversations made up for the test, with copies, prefixes of each other, a long one and odd rows."""
    rng = random.Random(4)
    made = {i: [(rng.choice("ua"), rng.choice("xyz") * rng.randint(1, 2)) for _ in range(rng.randint(1, 7))] for i in range(90)}
    long = [("u", f"turn {i}") for i in range(40)]
    made |= {100 + i: long[:i] for i in range(1, 41, 3)} | {200 + i: long for i in range(5)}
    made |= {300: [("", ""), ("u", "")], 301: [("u", "ab")], 302: [("ua", "b")], 303: long[:20] + [("a", "other")], 304: []}
    return made


@pytest.fixture(scope="module")
def turns(spark, conversations):
    rows = [(c, i or None, r or None, t or None, "d") for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    return spark.createDataFrame([*rows, (None, 1, "u", "no id", "d")], SCHEMA).repartition(4)


def test_every_opening_is_found(spark, turns, conversations):
    ids = spark.createDataFrame([(304,), (1,), (None,)], "conv_id long").union(turns.select("conv_id"))
    rows = [tuple(r) for r in conversation_trie.shared_openings(turns, ids).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == openings(conversations)


def test_later_batches_give_the_same_trie(turns):
    paths = conversation_trie.conversation_paths(turns)
    whole = conversation_trie.insert_paths(None, paths)
    first = conversation_trie.insert_paths(None, paths.where("conv_id % 3 = 0"))
    both = conversation_trie.insert_paths(first, paths.where("conv_id % 3 != 0"))
    assert {tuple(map(str, r)) for r in whole.collect()} == {tuple(map(str, r)) for r in both.collect()}
    # what is in the trie leaves it nowhere
    exits = conversation_trie.find_exits(whole, paths.withColumn("low", F.lit(0)))
    assert exits.where("stop != size(path) or inside is not null").count() == 0


def test_no_conversations(spark):
    assert conversation_trie.shared_openings(spark.createDataFrame([], SCHEMA)).collect() == []
