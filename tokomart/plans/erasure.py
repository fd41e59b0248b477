"""Erasing customers from the record store and the published marts.

An erased customer's rows stay, under customer 0, so no sales figure
changes.  The requests are kept beside the tables, and every later rebuild
from the export applies them again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokomart.operators.dimensions import build_dimensions
from tokomart.operators.lines import valid_lines
from tokomart.operators.lookup import join_small
from tokomart.plans.marts import MART_DIMENSIONS, MART_FACT, build_fact
from tokomart.sources.publish import Publisher, commit_records, latest_version, read_published
from tokomart.sources.retention import Versions

ERASED = 0
MARTS = ("sales_mart", "payment_mart")
CUSTOMER_TABLES = ("purchase_records", "fact_sales", "fact_payment", "dim_customer")


def erase_customers(rows: DataFrame, requests: DataFrame) -> DataFrame:
    """``rows`` with customer 0 in place of every ``customer_id`` of ``requests``; null stays null."""
    asked = requests.select("customer_id").where(F.col("customer_id").isNotNull()).distinct().withColumn("_asked", F.lit(True))
    customer = F.when(F.col("_asked"), F.lit(ERASED).cast("bigint")).otherwise(F.col("customer_id"))
    joined = join_small(rows, asked, ["customer_id"], how="left")
    return joined.select(*[customer.alias(c) if c == "customer_id" else F.col(c) for c in rows.columns])


def _requests_root(versions: Versions) -> str:
    return f"{versions.root}/erasure_requests"


def keep_requests(versions: Versions, requests: DataFrame) -> DataFrame:
    """Adds ``requests`` to those kept beside the tables, and returns all of them."""
    spark, root = versions.spark, _requests_root(versions)
    wanted = requests.select("customer_id")
    if latest_version(spark, root) is not None:
        wanted = wanted.unionByName(read_published(spark, root, "requests"))
    publisher = Publisher(spark, root)
    kept = publisher.write("requests", wanted.where(F.col("customer_id").isNotNull()).distinct())
    publisher.commit()
    return kept


def publish_store(versions: Versions, staged: DataFrame, records: DataFrame) -> dict[str, DataFrame]:
    """Builds the sales and payment stars from staged lines and publishes them with the record store.

    Customers whose erasure was requested earlier are erased before anything is written.
    """
    spark, root = versions.spark, _requests_root(versions)
    valid = valid_lines(staged)
    if latest_version(spark, root) is not None:
        kept = read_published(spark, root, "requests")
        valid, records = erase_customers(valid, kept), erase_customers(records, kept)
    publisher = versions.publisher()
    names = dict.fromkeys(name for mart in MARTS for name in MART_DIMENSIONS[mart])
    tables = {name: publisher.write(name, df) for name, df in build_dimensions(valid, names).items()}
    for mart in MARTS:
        tables[MART_FACT[mart]] = publisher.write(MART_FACT[mart], build_fact(mart, valid, tables))
    tables["purchase_records"] = publisher.write("purchase_records", records)
    publisher.commit()
    return tables


def erase_published(versions: Versions, requests: DataFrame) -> dict[str, DataFrame]:
    """Erases the customers of ``requests`` from every published table, and returns the new tables.

    The tables are replaced together once all are complete.  This run's
    earlier versions, which still hold the customers, are then removed; one
    that a reader has open goes with the next clean-up.  Versions of earlier
    runs are never deleted here and have to be removed in storage.
    """
    spark = versions.spark
    kept = keep_requests(versions, requests)
    version = latest_version(spark, versions.root)
    names = commit_records(spark, versions.root).where(F.col("version") == version).first().tables
    publisher = versions.publisher()
    tables = {}
    for name in names:
        table = spark.read.parquet(f"{versions.root}/v={version}/{name}")
        if "customer_id" in table.columns:
            table = erase_customers(table, kept)
        tables[name] = publisher.write(name, table.distinct() if name == "dim_customer" else table)
    publisher.commit()
    versions.clean_up(keep=1)
    return tables


def customer_figures(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, erased rows, customers and amount of each table that names customers."""
    figures = []
    for name in CUSTOMER_TABLES:
        table = tables[name]
        amount = F.sum("total_amount") if "total_amount" in table.columns else F.lit(None).cast("double")
        figures.append(
            table.agg(
                F.lit(name).alias("table_name"),
                F.count(F.lit(1)).alias("rows"),
                F.count_if(F.col("customer_id") == ERASED).alias("erased_rows"),
                F.count_distinct("customer_id").alias("customers"),
                amount.alias("total_amount"),
            )
        )
    first, *others = figures
    for other in others:
        first = first.unionByName(other)
    return first
