"""Same-day baskets and the product combinations in them.

A basket is one customer's distinct products on one day.  Pairs are not
generated per basket: baskets are first counted per distinct product set,
and each distinct set (few, compared with the baskets) emits its pairs
once with the number of baskets as weight.  A basket holds at most the
distinct products bought that day, so sets stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def baskets(cur: DataFrame) -> DataFrame:
    """One row per (customer, day) with the sorted distinct products as ``items``."""
    rows = cur.where(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
    return rows.groupBy("customer_id", "transaction_date").agg(F.array_sort(F.collect_set("product_id")).alias("items"))


def item_sets(basket_df: DataFrame) -> DataFrame:
    """Distinct product sets with the number of baskets holding exactly that set."""
    return basket_df.groupBy("items").agg(F.count(F.lit(1)).alias("weight"))


def pair_counts(sets: DataFrame) -> DataFrame:
    """Unordered product pairs (a < b) with the number of baskets containing both."""
    first = sets.select("weight", "items", F.posexplode("items").alias("_pos", "product_a"))
    later = F.slice("items", F.col("_pos") + 2, F.size("items"))
    pairs = first.select("weight", "product_a", F.explode(later).alias("product_b"))
    return pairs.groupBy("product_a", "product_b").agg(F.sum("weight").alias("baskets"))


def item_counts(sets: DataFrame) -> DataFrame:
    """Baskets containing each product."""
    return sets.select(F.explode("items").alias("product_id"), "weight").groupBy("product_id").agg(
        F.sum("weight").alias("baskets")
    )
