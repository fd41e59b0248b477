"""Loading the reporting record store from the export.

A line is *loadable* when its date is valid and its transaction, customer,
amount, product and factor are present.  ``records_refresh`` replaces the
whole store with every loadable line; ``merge_into_records`` upserts the
newest loadable line of each transaction into an existing store.  Both
write a complete new version before readers are switched to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokomart.functions import parse_date_strict

from tokomart.operators.lines import type_lines
from tokomart.plans.staging import STAGED_LINES_SQL, quarantined, stage_for_run
from tokomart.operators.versions import latest_versions
from tokomart.schema import RECORD_COLUMNS, STAGED_COLUMNS
from tokomart.session import run_folder
from tokomart.sources.export import read_export
from tokomart.sources.publish import Publisher, latest_version, read_published
from tokomart.sources.records import read_records

REQUIRED_FIELDS = ("transaction_id", "customer_id", "total_amount", "product_id", "sales_factor")


def is_loadable():
    cond = F.col("transaction_date").isNotNull()
    for name in REQUIRED_FIELDS:
        cond = cond & F.col(name).isNotNull()
    return cond


def loadable(lines: DataFrame) -> DataFrame:
    return lines.where(is_loadable())


def load_rules():
    """Why a line cannot be loaded: one reason per failing field."""
    rules = [("bad_date", F.col("transaction_date").isNull())]
    reasons = {
        "transaction_id": "missing_transaction",
        "customer_id": "missing_customer",
        "total_amount": "missing_amount",
        "product_id": "missing_product",
        "sales_factor": "missing_factor",
    }
    rules += [(reason, F.col(name).isNull()) for name, reason in reasons.items()]
    return rules


def record_rows(lines: DataFrame) -> DataFrame:
    """Record layout of loadable lines: ``id = line_no``, no coupon as ``''``."""
    return lines.select(
        F.col("line_no").alias("id"),
        *[F.coalesce(F.col(c), F.lit("")).alias(c) if c == "coupon_code" else F.col(c) for c in RECORD_COLUMNS[1:]],
    )


def conform_records(lines: DataFrame) -> DataFrame:
    """Strict record layout: a missing or invalid date or a missing number fails the job.

    Use this where bad input must stop the load instead of being
    quarantined; ``lines`` are typed lines keeping the exported date text
    as ``raw_date``.
    """
    checked = []
    for name in REQUIRED_FIELDS:
        message = F.concat(F.lit(f"missing {name} on line "), F.col("line_no").cast("string"))
        checked.append(F.coalesce(F.col(name), F.raise_error(message)).alias(name))
    strict = lines.select(
        "line_no",
        parse_date_strict("raw_date").alias("transaction_date"),
        *checked,
        *[c for c in lines.columns if c not in REQUIRED_FIELDS and c not in ("line_no", "transaction_date")],
    )
    return record_rows(strict)


def refresh_records(spark: SparkSession, staged: DataFrame, store_root: str) -> DataFrame:
    """Replaces the store with all loadable lines; unloadable lines go to quarantine."""
    publisher = Publisher(spark, store_root)
    publisher.write("quarantine", quarantined(staged, load_rules()))
    records = publisher.write("purchase_records", record_rows(loadable(staged)))
    publisher.commit()
    return records


def records_refresh(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Rebuilds the record store from the export; returns the new store."""
    staged = stage_for_run(spark, read_export(spark, data_dir))
    return refresh_records(spark, staged, store_root or run_folder(spark, "records"))


def merged_records(store: DataFrame, typed: DataFrame) -> DataFrame:
    """The store with each exported transaction replaced by its newest loadable line.

    All stored copies of such a transaction are removed (anti join on
    ``transaction_id``) and one record from the newest loadable line takes
    their place; records of other transactions stay exactly as stored.
    """
    lines = loadable(typed)
    newest = record_rows(latest_versions(lines, STAGED_COLUMNS))
    # the ids need not be distinct here, so their newest lines are not looked up a second time
    kept = store.join(lines.select("transaction_id"), "transaction_id", "left_anti")
    return kept.select(*RECORD_COLUMNS).unionByName(newest.select(*RECORD_COLUMNS))


def merge_records(spark: SparkSession, store: DataFrame, typed: DataFrame, store_root: str) -> DataFrame:
    """Writes the merged store as a new version; readers switch only when it is complete."""
    publisher = Publisher(spark, store_root)
    merged = publisher.write("purchase_records", merged_records(store, typed))
    publisher.commit()
    return merged


def merge_into_records(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Upserts the export into the record store (the stored table, or the newest version under ``store_root``)."""
    root = store_root or run_folder(spark, "records")
    if store_root and latest_version(spark, root) is not None:
        store = read_published(spark, root, "purchase_records")
    else:
        store = read_records(spark, data_dir)
    return merge_records(spark, store, type_lines(read_export(spark, data_dir)), root)


# DuckDB statements over ``purchases`` and ``purchase_records`` views.
_LOADABLE_SQL = """
, loadable AS (
  SELECT * FROM valid WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL AND total_amount IS NOT NULL
    AND product_id IS NOT NULL AND sales_factor IS NOT NULL
)
"""
_RECORD_SELECT = """SELECT line_no AS id, transaction_id, customer_id, transaction_date, total_amount, payment_method,
       shipping_method, delivery_time, COALESCE(coupon_code, '') AS coupon_code, city, product_id, sales_factor"""

RECORDS_REFRESH_SQL = STAGED_LINES_SQL + _LOADABLE_SQL + _RECORD_SELECT + " FROM loadable"

MERGE_INTO_RECORDS_SQL = STAGED_LINES_SQL + _LOADABLE_SQL + """
, newest AS (
  SELECT * FROM loadable
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY export_date DESC, line_no DESC) = 1
)
SELECT * FROM purchase_records WHERE transaction_id NOT IN (SELECT transaction_id FROM newest)
UNION ALL
""" + _RECORD_SELECT + " FROM newest"
