"""A monthly scorecard read from the three published marts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tokomart.functions import NO_COUPON
from tokomart.operators.lookup import attach_key
from tokomart.plans.marts import MART_FACT, publish_mart
from tokomart.plans.staging import STAGED_LINES_SQL, write_staged
from tokomart.session import run_folder
from tokomart.sources.export import read_export
from tokomart.sources.publish import read_published

SLOW = "Lambat"


def _month() -> Column:
    return F.floor(F.col("date_id") / 100).cast("int").alias("month_id")


def scorecard(sales: Mapping[str, DataFrame], payment: Mapping[str, DataFrame], shipping: Mapping[str, DataFrame]) -> DataFrame:
    """One row per month of the date dimension with its sales, coupon, payment and delivery figures.

    Each argument holds the tables of one mart by name.  Every fact is counted
    per month and key first, and the names are looked up for those few
    counts.  The facts only meet as monthly rows, so none multiplies another.
    """
    amounts = sales["fact_sales"].groupBy(_month()).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("total_amount").alias("total_amount"),
        F.count_distinct("customer_id").alias("customers"),
    )

    counts = payment["fact_payment"].groupBy(_month(), "payment_method_id", "coupon_id").agg(F.count(F.lit(1)).alias("n"))
    counts = attach_key(counts, payment["dim_coupon"], F.col("coupon_id"), "coupon_id", "coupon_code")
    counts = attach_key(counts, payment["dim_payment_method"], F.col("payment_method_id"), "payment_method_id", "payment_method")
    used = F.sum(F.when(F.col("coupon_code") != NO_COUPON, F.col("n")).otherwise(0))
    coupons = counts.groupBy("month_id").agg((used / F.sum("n")).alias("coupon_share"))
    best = Window.partitionBy("month_id").orderBy(F.desc("n"), F.asc_nulls_last("payment_method"))
    methods = (
        counts.groupBy("month_id", "payment_method").agg(F.sum("n").alias("n"))
        .withColumn("_place", F.row_number().over(best))
        .where(F.col("_place") == 1)
        .select("month_id", F.col("payment_method").alias("top_payment_method"))
    )

    speeds = shipping["fact_shipping"].groupBy(_month(), "delivery_category_id").agg(F.count(F.lit(1)).alias("n"))
    speeds = attach_key(speeds, shipping["dim_delivery_category"], F.col("delivery_category_id"), "delivery_category_id", "delivery_category")
    slow = F.sum(F.when(F.col("delivery_category") == SLOW, F.col("n")).otherwise(0))
    slow_shares = speeds.groupBy("month_id").agg((slow / F.sum("n")).alias("slow_share"))

    months = sales["dim_date"].select(_month()).distinct()
    for figures in (amounts, coupons, methods, slow_shares):
        months = months.join(figures, "month_id", "left")
    label = F.format_string("%04d-%02d", F.floor(F.col("month_id") / 100).cast("int"), F.col("month_id") % 100)
    return months.select(
        label.alias("year_month"), "lines", "total_amount", "customers", "coupon_share", "top_payment_method", "slow_share"
    )


def monthly_scorecard(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Publishes the three marts and answers the scorecard from them alone."""
    root = root or run_folder(spark, "scorecard")
    staged = write_staged(spark, read_export(spark, data_dir), f"{root}/stage")
    marts = []
    for mart in MART_FACT:
        names = publish_mart(spark, mart, staged, f"{root}/{mart}")
        marts.append({name: read_published(spark, f"{root}/{mart}", name) for name in names})
    return scorecard(*marts)


# DuckDB statement over a ``purchases`` view.
MONTHLY_SCORECARD_SQL = STAGED_LINES_SQL + """
, v AS (SELECT *, strftime(transaction_date, '%Y-%m') AS year_month FROM valid)
, top AS (
  SELECT year_month, payment_method FROM v GROUP BY year_month, payment_method
  QUALIFY row_number() OVER (PARTITION BY year_month ORDER BY COUNT(*) DESC, payment_method ASC NULLS LAST) = 1
)
SELECT v.year_month, COUNT(*) AS lines, SUM(total_amount) AS total_amount, COUNT(DISTINCT customer_id) AS customers,
       AVG(CASE WHEN COALESCE(coupon_code, 'NO_COUPON') <> 'NO_COUPON' THEN 1.0 ELSE 0 END) AS coupon_share,
       ANY_VALUE(top.payment_method) AS top_payment_method,
       AVG(CASE WHEN delivery_time NOT SIMILAR TO '(?s).*[123].*'
                 AND lower(delivery_time) SIMILAR TO '(?s).*(4|5|minggu).*' THEN 1.0 ELSE 0 END) AS slow_share
FROM v JOIN top ON v.year_month = top.year_month GROUP BY v.year_month
"""
