"""Product combinations from same-day baskets, and heavy-hitter customers."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokomart.operators.baskets import baskets, item_counts, item_sets, pair_counts
from tokomart.plans.current import read_current
from tokomart.plans.staging import STAGED_LINES_SQL

BASKET_COLUMNS = ["transaction_id", "customer_id", "transaction_date", "product_id"]


def product_pairs_same_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often two products are bought by one customer on one day."""
    return pair_counts(item_sets(baskets(read_current(spark, data_dir, BASKET_COLUMNS))))


def rules(cur: DataFrame) -> DataFrame:
    """Support, confidence and lift of every product-to-product rule seen together."""
    sets = item_sets(baskets(cur))
    n_baskets = sets.agg(F.sum("weight")).scalar()
    pairs = pair_counts(sets)
    both = pairs.select(
        F.col("product_a").alias("antecedent"), F.col("product_b").alias("consequent"), "baskets"
    ).unionByName(pairs.select(F.col("product_b").alias("antecedent"), F.col("product_a").alias("consequent"), "baskets"))
    items = item_counts(sets)
    ante = items.select(F.col("product_id").alias("antecedent"), F.col("baskets").alias("n_a"))
    cons = items.select(F.col("product_id").alias("consequent"), F.col("baskets").alias("n_b"))
    joined = both.join(ante, "antecedent").join(cons, "consequent")
    confidence = F.col("baskets") / F.col("n_a")
    return joined.select(
        "antecedent",
        "consequent",
        (F.col("baskets") / n_baskets).alias("support"),
        confidence.alias("confidence"),
        (confidence / (F.col("n_b") / n_baskets)).alias("lift"),
    )


def product_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product-to-product rules from same-day baskets."""
    return rules(read_current(spark, data_dir, BASKET_COLUMNS))


def frequent_sets(cur: DataFrame, min_support: float = 0.01) -> DataFrame:
    """All product sets in at least ``ceil(min_support * baskets)`` baskets (parallel FP-Growth)."""
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=1.0).fit(baskets(cur).select("items"))
    found = model.freqItemsets
    return found.select(
        F.array_sort("items").alias("products"), F.size("items").cast("int").alias("size"), F.col("freq").alias("baskets")
    )


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product sets bought together in at least one percent of same-day baskets."""
    return frequent_sets(read_current(spark, data_dir, BASKET_COLUMNS))


def heavy_customers(cur: DataFrame, share: float = 0.01, tracked: int = 10_000) -> DataFrame:
    """Customers holding at least ``share`` of purchases, from a sketch that tracks ``tracked`` of them.

    The sketch's counts are off by less than 4 / ``tracked`` of all purchases.
    Customers within that of the share are reported too, so none is missed.
    """
    margin = 4 / tracked
    most = int(2 / (share - margin))
    found = cur.where(F.col("customer_id").isNotNull()).agg(
        F.count(F.lit(1)).alias("total"), F.expr(f"approx_top_k(customer_id, {most}, {tracked})").alias("top")
    )
    top = found.select("total", F.inline("top"))
    return top.where(F.col("count") >= F.col("total") * (share - margin)).select(
        F.col("item").alias("customer_id"), F.col("count").cast("double").alias("purchases_estimate")
    )


def frequent_customers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate heavy-hitter customers (one percent of current purchases or more)."""
    return heavy_customers(read_current(spark, data_dir, ["transaction_id", "customer_id"]))


# DuckDB statements over a ``purchases`` view.
_BASKETS_SQL = """
, b AS (SELECT customer_id, transaction_date, list_sort(list_distinct(list(product_id))) AS items FROM cur
        WHERE customer_id IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL)
, bi AS (SELECT customer_id, transaction_date, unnest(items) AS p FROM b)
"""

PRODUCT_PAIRS_SAME_DAY_SQL = STAGED_LINES_SQL + _BASKETS_SQL + """
SELECT x.p AS product_a, y.p AS product_b, COUNT(*) AS baskets
FROM bi x JOIN bi y ON x.customer_id = y.customer_id AND x.transaction_date = y.transaction_date AND x.p < y.p
GROUP BY ALL
"""

PRODUCT_ASSOCIATION_RULES_SQL = STAGED_LINES_SQL + _BASKETS_SQL + """
, n AS (SELECT COUNT(*) AS n FROM b)
, one AS (SELECT p, COUNT(*) AS c FROM bi GROUP BY p)
, two AS (SELECT x.p AS a, y.p AS b, COUNT(*) AS c FROM bi x JOIN bi y
          ON x.customer_id = y.customer_id AND x.transaction_date = y.transaction_date AND x.p <> y.p GROUP BY ALL)
SELECT two.a AS antecedent, two.b AS consequent, two.c / n.n AS support, two.c / oa.c AS confidence,
       (two.c / oa.c) / (ob.c / n.n) AS lift
FROM two, n, one oa, one ob WHERE oa.p = two.a AND ob.p = two.b
"""


# Sets grow one product at a time, in ascending order, from sets that are
# already frequent: a superset of an infrequent set cannot be frequent.
FREQUENT_PRODUCT_SETS_SQL = STAGED_LINES_SQL.replace("WITH lines AS", "WITH RECURSIVE lines AS", 1) + """
, b AS (SELECT customer_id, transaction_date, list_sort(list_distinct(list(product_id))) AS items FROM cur
        WHERE customer_id IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL)
, need AS (SELECT CAST(ceil(0.01 * COUNT(*)) AS BIGINT) AS m FROM b)
, singles AS (SELECT p FROM (SELECT unnest(items) AS p FROM b) GROUP BY p)
, sets(products) AS (
    SELECT [p] FROM singles
    UNION ALL
    SELECT list_append(s.products, x.p) FROM sets s JOIN singles x ON x.p > s.products[-1]
    WHERE (SELECT COUNT(*) FROM b WHERE list_has_all(b.items, s.products)) >= (SELECT m FROM need)
)
, counted AS (SELECT products, (SELECT COUNT(*) FROM b WHERE list_has_all(b.items, sets.products)) AS baskets FROM sets)
SELECT products, CAST(len(products) AS INTEGER) AS size, baskets FROM counted WHERE baskets >= (SELECT m FROM need)
"""
