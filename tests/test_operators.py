"""Skew-safe ordered operators, sketches, baskets and approximate queries
against brute-force versions.  Rows are made up for the test."""

import itertools
import math
import random

import numpy as np
import pandas as pd
from pyspark.sql import Window
from pyspark.sql import functions as F

from tokomart.operators.baskets import baskets, item_sets, pair_counts
from tokomart.operators.lookup import join_small, table_size
from tokomart.operators.ordered import exact_quantiles, ordered_prefix
from tokomart.plans import products, sales
from tokomart.plans.current import read_current


def skewed_rows(n=4000, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = 1 if rnd.random() < 0.4 else rnd.randint(2, 60)  # one hot key holds ~40%
        if rnd.random() < 0.02:
            key = None
        amount = None if rnd.random() < 0.05 else float(rnd.randint(-5, 500))
        rows.append((i, key, rnd.randint(0, 50), amount))
    return rows


def test_ordered_prefix_matches_window(spark):
    df = spark.createDataFrame(skewed_rows(), "id long, k long, t long, x double")
    got = ordered_prefix(df, ["k"], ["t", "id"], ["x"], num_partitions=9)
    w = Window.partitionBy("k").orderBy("t", "id")
    want = df.select(
        "id",
        F.row_number().over(w).alias("seq_w"),
        F.sum(F.coalesce("x", F.lit(0.0))).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cum_w"),
    )
    joined = got.join(want, "id").collect()
    assert len(joined) == df.count()
    assert all(r["seq"] == r["seq_w"] and math.isclose(r["cum_x"], r["cum_w"], abs_tol=1e-6) for r in joined)


def test_exact_quantiles_match_numpy(spark):
    rows = skewed_rows()
    df = spark.createDataFrame(rows, "id long, k long, t long, x double")
    got = {r["k"]: r for r in exact_quantiles(df, ["k"], "x", {"q1": 0.25, "m": 0.5, "q3": 0.75}, 7).collect()}
    pdf = pd.DataFrame(rows, columns=["id", "k", "t", "x"]).dropna(subset=["x"])
    for key, grp in pdf.groupby(pdf["k"].fillna(-1)):
        r = got[None if key == -1 else int(key)]
        assert r["n"] == len(grp)
        for name, p in (("q1", 0.25), ("m", 0.5), ("q3", 0.75)):
            assert math.isclose(r[name], float(np.quantile(grp["x"], p)), abs_tol=1e-9)


def test_heavy_customers_among_many(spark):
    rnd = random.Random(5)
    values = [7] * 3000 + [8] * 900 + [9] * 700 + [rnd.randint(100, 50_000) for _ in range(60_000)]
    rnd.shuffle(values)
    df = spark.createDataFrame([(v,) for v in values], "customer_id long").repartition(6)
    got = {r[0]: r[1] for r in products.heavy_customers(df).collect()}
    assert set(got) == {7, 8, 9}
    assert all(abs(got[v] - values.count(v)) <= 0.001 * len(values) for v in got)


def test_heavy_customers_on_data(spark, small_dir):
    cur = read_current(spark, small_dir, ["transaction_id", "customer_id"]).where(F.col("customer_id").isNotNull())
    truth = {r[0]: r[1] for r in cur.groupBy("customer_id").count().collect()}
    n = sum(truth.values())
    got = {r[0]: r[1] for r in products.heavy_customers(cur).collect()}
    for c, count in truth.items():
        if count >= 0.01 * n:
            assert c in got
        if count < 0.009 * n:
            assert c not in got
    for c, est in got.items():
        assert abs(est - truth[c]) <= 0.001 * n


def test_pairs_and_frequent_sets_brute_force(spark, small_dir):
    cur = read_current(spark, small_dir, ["transaction_id", "customer_id", "transaction_date", "product_id"])
    basket_rows = [set(r["items"]) for r in baskets(cur).collect()]
    pairs = {(r[0], r[1]): r[2] for r in pair_counts(item_sets(baskets(cur))).collect()}
    want = {}
    for items in basket_rows:
        for a, b in itertools.combinations(sorted(items), 2):
            want[(a, b)] = want.get((a, b), 0) + 1
    assert pairs == want
    n = len(basket_rows)
    need = math.ceil(0.01 * n)
    got = {tuple(r["products"]): r["baskets"] for r in products.frequent_sets(cur).collect()}
    catalog = sorted(set().union(*basket_rows))
    expected = {}
    for size in range(1, len(catalog) + 1):
        found = False
        for combo in itertools.combinations(catalog, size):
            c = sum(1 for items in basket_rows if set(combo) <= items)
            if c >= need:
                expected[combo] = c
                found = True
        if not found:
            break
    assert got == expected


def test_approximations_within_promise(spark, small_dir):
    cur = read_current(spark, small_dir, ["transaction_id", "transaction_date", "customer_id", "total_amount", "city"])
    exact = {r[0]: r[1] for r in sales.customers_per_month(cur).collect()}
    approx = {r[0]: r[1] for r in sales.approx_customers_per_month(cur).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[m] - exact[m]) <= 0.05 * exact[m] for m in exact)
    amounts = {}
    for r in cur.where(F.col("total_amount").isNotNull()).select("city", "total_amount").collect():
        amounts.setdefault(r[0], []).append(r[1])
    for r in sales.approx_quantiles(cur).collect():
        values = sorted(amounts[r["city"]])
        n = len(values)
        assert r["purchases"] == n
        for name, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == r[name]]
            assert ranks and min(abs(rank - target) for rank in ranks) <= max(1, 0.01 * n)


def test_ordered_prefix_keeps_large_ids_and_null_keys(spark):
    big = 2**62 + 1  # beyond float64 precision
    rows = [(big, None, 1, 1.0), (big + 2, None, 2, 2.0), (big, 5, 3, 3.0), (big + 2, 5, 4, None), (None, 5, 5, 1.0)]
    df = spark.createDataFrame(rows, "id long, k long, t long, x double")
    got = sorted(map(tuple, ordered_prefix(df, ["k"], ["t"], ["x"], num_partitions=3).collect()), key=lambda r: r[2])
    assert got == [
        (big, None, 1, 1.0, 1, 1.0),
        (big + 2, None, 2, 2.0, 2, 3.0),
        (big, 5, 3, 3.0, 1, 3.0),
        (big + 2, 5, 4, None, 2, 3.0),
        (None, 5, 5, 1.0, 3, 4.0),
    ]


def test_content_of_nested_values_counts_before_a_broadcast(spark):
    small = spark.range(40).select(F.col("id").alias("k"), F.sequence(F.lit(0), F.lit(249_999)).alias("numbers"))
    rows, size = table_size(small)
    assert rows == 40 and size > 80_000_000
    nested = spark.range(10).select(F.array(F.struct(F.lit("x" * 1000).alias("t"))).alias("a"), F.create_map(F.lit("k"), F.lit("y" * 500)).alias("m"), F.lit(b"z" * 300).alias("b"))
    assert table_size(nested)[1] > 18_000
    joined = join_small(spark.range(100).select(F.col("id").alias("k")), small, ["k"])
    assert "broadcast" not in joined._jdf.queryExecution().analyzed().toString().lower()
