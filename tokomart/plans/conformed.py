"""One clean purchase star: each transaction once, and spelling variants merged into one member."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tokomart.functions import date_key, delivery_category, normalize_variant
from tokomart.operators import dimensions as dims
from tokomart.operators.lookup import attach_key
from tokomart.operators.versions import current_purchases
from tokomart.plans.marts import _CATEGORY_SQL
from tokomart.plans.staging import STAGED_LINES_SQL
from tokomart.session import run_folder
from tokomart.sources.export import read_export
from tokomart.sources.publish import Publisher

#: Key column of each dimension whose members may have several spellings.
MEMBER_KEYS = {
    "city": "city_id",
    "payment_method": "payment_method_id",
    "shipping_method": "shipping_method_id",
    "coupon_code": "coupon_id",
    "delivery_category": "delivery_category_id",
}


def member_spellings(purchases: DataFrame) -> DataFrame:
    """``dimension, value, key, name`` for every spelling in ``purchases``.

    Values that are equal once trimmed and upper-cased are one member; null is
    a member of its own.  A member's key is the smallest line number among its
    purchases, its name the spelling that most of them have (of equally
    frequent ones the smallest).  All dimensions are counted in one pass.
    """
    values = [F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value"), "line_no") for d in MEMBER_KEYS]
    counted = purchases.select(F.inline(F.array(*values))).groupBy("dimension", "value").agg(F.count("*").alias("n"), F.min("line_no").alias("first"))
    member = F.when(F.col("dimension") == "delivery_category", F.col("value")).otherwise(normalize_variant("value"))
    together = Window.partitionBy("dimension", "member")
    name = F.min_by("value", F.struct(-F.col("n"), "value")).over(together).alias("name")
    return counted.withColumn("member", member).select("dimension", "value", F.min("first").over(together).alias("key"), name)


def publish_conformed_mart(spark: SparkSession, purchases: DataFrame, root: str) -> dict[str, DataFrame]:
    """Publish the star of ``purchases`` (current ones, typed) under ``root``, its fact last.

    Readers keep the earlier publish until every table is complete.
    """
    values = {"delivery_category": delivery_category("delivery_time"), "coupon_code": dims.coupon_value()}
    folder = run_folder(spark, "conformed_purchases")
    purchases.withColumns(values).write.parquet(f"{folder}/purchases")
    purchases = spark.read.parquet(f"{folder}/purchases")
    member_spellings(purchases).write.parquet(f"{folder}/spellings")
    spellings = spark.read.parquet(f"{folder}/spellings")
    publisher = Publisher(spark, root)
    tables = {name: publisher.write(name, build(purchases)) for name, build in (("dim_date", dims.dim_date), ("dim_customer", dims.dim_customer), ("dim_product", dims.dim_product))}
    facts = purchases.withColumn("date_id", date_key("transaction_date"))
    for dimension, key in MEMBER_KEYS.items():
        mine = spellings.where(F.col("dimension") == dimension)
        tables[f"dim_{dimension}"] = publisher.write(f"dim_{dimension}", mine.select(F.col("key").alias(key), F.col("name").alias(dimension)).distinct())
        facts = attach_key(facts, mine.withColumnRenamed("key", key), F.col(dimension), "value", key)
    columns = ["transaction_id", "customer_id", "product_id", "date_id", *MEMBER_KEYS.values(), "total_amount", "sales_factor"]
    tables["fact_purchases"] = publisher.write("fact_purchases", facts.select(*columns))
    publisher.commit()
    return tables


def conformed_purchase_mart(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The clean purchase star of the current purchases; returns its fact."""
    purchases = current_purchases(read_export(spark, data_dir))
    return publish_conformed_mart(spark, purchases, root or run_folder(spark, "conformed_mart"))["fact_purchases"]


def _member_sql(value: str) -> str:
    """A value trimmed of all white space and upper-cased."""
    return f"upper(regexp_replace(replace({value}, chr(160), ' '), '^\\s+|\\s+$', '', 'g'))"


CONFORMED_PURCHASE_MART_SQL = STAGED_LINES_SQL + f"""
, named AS (
  SELECT *, {_member_sql('city')} AS m_city, {_member_sql('payment_method')} AS m_pay,
         {_member_sql('shipping_method')} AS m_ship, {_member_sql("COALESCE(coupon_code, 'NO_COUPON')")} AS m_coupon,
         {_CATEGORY_SQL} AS category
  FROM cur
)
SELECT transaction_id, customer_id, product_id,
       CAST(year(transaction_date) * 10000 + month(transaction_date) * 100 + day(transaction_date) AS INTEGER) AS date_id,
       MIN(line_no) OVER (PARTITION BY m_city) AS city_id, MIN(line_no) OVER (PARTITION BY m_pay) AS payment_method_id,
       MIN(line_no) OVER (PARTITION BY m_ship) AS shipping_method_id, MIN(line_no) OVER (PARTITION BY m_coupon) AS coupon_id,
       MIN(line_no) OVER (PARTITION BY category) AS delivery_category_id, total_amount, sales_factor
FROM named
"""
