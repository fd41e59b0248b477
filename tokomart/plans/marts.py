"""The three star-schema marts (sales, payment, shipping) and their daily refresh.

Every mart is a full rebuild from the staged export: lines with an invalid
date are quarantined, the dimensions are written first, then the fact,
which looks its keys up in the dimensions as written.  All tables of one
publish are committed together, so readers see either the previous publish
or the complete new one.  ``date_id`` is computed from the date itself
instead of being looked up, which saves a join per fact.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokomart.functions import date_key, delivery_category
from tokomart.operators import dimensions as dims
from tokomart.operators.lines import type_lines, valid_lines
from tokomart.operators.lookup import attach_key
from tokomart.plans.runlog import append_run, read_log, seed_log
from tokomart.plans.staging import STAGED_LINES_SQL, quarantined, write_staged
from tokomart.plans.store import loadable, refresh_records
from tokomart.schema import FACT_PAYMENT_COLUMNS, FACT_SALES_COLUMNS, FACT_SHIPPING_COLUMNS
from tokomart.session import run_folder
from tokomart.sources.export import read_export, read_table
from tokomart.sources.publish import Publisher

# Dimensions of each mart, in the order they are written.
MART_DIMENSIONS = {
    "sales_mart": ("dim_date", "dim_customer", "dim_product", "dim_city"),
    "payment_mart": ("dim_date", "dim_customer", "dim_payment_method", "dim_coupon"),
    "shipping_mart": ("dim_date", "dim_city", "dim_shipping_method", "dim_delivery_category"),
}
MART_FACT = {"sales_mart": "fact_sales", "payment_mart": "fact_payment", "shipping_mart": "fact_shipping"}

DIMENSION_BUILDERS = {
    "dim_date": dims.dim_date,
    "dim_customer": dims.dim_customer,
    "dim_product": dims.dim_product,
    "dim_city": dims.dim_city,
    "dim_payment_method": dims.dim_payment_method,
    "dim_coupon": dims.dim_coupon,
    "dim_shipping_method": dims.dim_shipping_method,
    "dim_delivery_category": dims.dim_delivery_category,
}


def fact_sales(valid: DataFrame, dim_city: DataFrame) -> DataFrame:
    facts = valid.withColumn("date_id", date_key("transaction_date"))
    facts = attach_key(facts, dim_city, F.col("city"), "city", "city_id")
    return facts.select(*FACT_SALES_COLUMNS)


def fact_payment(valid: DataFrame, dim_payment_method: DataFrame, dim_coupon: DataFrame) -> DataFrame:
    facts = valid.withColumn("date_id", date_key("transaction_date"))
    facts = attach_key(facts, dim_payment_method, F.col("payment_method"), "payment_method", "payment_method_id")
    facts = attach_key(facts, dim_coupon, dims.coupon_value(), "coupon_code", "coupon_id")
    return facts.select(*FACT_PAYMENT_COLUMNS)


def fact_shipping(valid: DataFrame, dim_city: DataFrame, dim_ship: DataFrame, dim_category: DataFrame) -> DataFrame:
    facts = valid.withColumn("date_id", date_key("transaction_date"))
    facts = attach_key(facts, dim_city, F.col("city"), "city", "city_id")
    facts = attach_key(facts, dim_ship, F.col("shipping_method"), "shipping_method", "shipping_method_id")
    facts = attach_key(
        facts, dim_category, delivery_category("delivery_time"), "delivery_category", "delivery_category_id"
    )
    return facts.select(*FACT_SHIPPING_COLUMNS)


def build_fact(mart: str, valid: DataFrame, published: dict[str, DataFrame]) -> DataFrame:
    if mart == "sales_mart":
        return fact_sales(valid, published["dim_city"])
    if mart == "payment_mart":
        return fact_payment(valid, published["dim_payment_method"], published["dim_coupon"])
    return fact_shipping(
        valid, published["dim_city"], published["dim_shipping_method"], published["dim_delivery_category"]
    )


def publish_mart(
    spark: SparkSession, mart: str, staged: DataFrame, mart_root: str, publisher: Publisher | None = None
) -> dict[str, DataFrame]:
    """Builds one mart from staged lines and publishes its tables together (through ``publisher``, if given)."""
    publisher = publisher or Publisher(spark, mart_root)
    publisher.write("quarantine", quarantined(staged, _date_rule()))
    valid = valid_lines(staged)
    built = dims.build_dimensions(valid, MART_DIMENSIONS[mart])
    published = {name: publisher.write(name, df) for name, df in built.items()}
    fact_name = MART_FACT[mart]
    published[fact_name] = publisher.write(fact_name, build_fact(mart, valid, published))
    publisher.commit()
    return published


def _date_rule():
    return [("bad_date", F.col("transaction_date").isNull())]


def _mart_query(spark: SparkSession, data_dir: str, mart: str, root: str | None) -> DataFrame:
    root = root or run_folder(spark, mart)
    staged = write_staged(spark, read_export(spark, data_dir), f"{root}/stage")
    return publish_mart(spark, mart, staged, f"{root}/{mart}")[MART_FACT[mart]]


def sales_mart(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Full rebuild of the sales star; returns ``fact_sales`` as published."""
    return _mart_query(spark, data_dir, "sales_mart", root)


def payment_mart(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Full rebuild of the payment star; returns ``fact_payment`` as published."""
    return _mart_query(spark, data_dir, "payment_mart", root)


def shipping_mart(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Full rebuild of the shipping star; returns ``fact_shipping`` as published."""
    return _mart_query(spark, data_dir, "shipping_mart", root)


def _valid(spark: SparkSession, data_dir: str) -> DataFrame:
    # Repeated copies of a line cannot change a distinct value or a first
    # line, so the single dimensions skip the de-duplication shuffle.
    return valid_lines(type_lines(read_export(spark, data_dir)))


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase dates of the valid export lines, with their key and parts."""
    return dims.dim_date(_valid(spark, data_dir))


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers of the valid export lines (null included)."""
    return dims.dim_customer(_valid(spark, data_dir))


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct products of the valid export lines (null included)."""
    return dims.dim_product(_valid(spark, data_dir))


def dim_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities, verbatim, with first-appearance keys."""
    return dims.dim_city(_valid(spark, data_dir))


def dim_payment_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment methods, verbatim, with first-appearance keys."""
    return dims.dim_payment_method(_valid(spark, data_dir))


def dim_coupon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coupon codes (no coupon as ``NO_COUPON``) with first-appearance keys."""
    return dims.dim_coupon(_valid(spark, data_dir))


def dim_shipping_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carriers, verbatim, with first-appearance keys."""
    return dims.dim_shipping_method(_valid(spark, data_dir))


def dim_delivery_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery speed categories with first-appearance keys."""
    return dims.dim_delivery_category(_valid(spark, data_dir))


def refresh_all(
    spark: SparkSession,
    raw: DataFrame,
    root: str,
    log_root: str,
    scheduled_for: dt.date | None = None,
) -> DataFrame:
    """The daily refresh: stage once, share dimensions, publish each job, log each job.

    The staged copy and the shared dimensions are written once under
    ``root``.  Each mart then publishes its fact together with the
    dimensions it uses in one commit record, and the record store is
    replaced, so a failing job publishes nothing and leaves the other jobs'
    tables intact.  Rows are counted before they are published.  Every job
    runs and is logged even when an earlier one failed; the run then raises.
    If staging or the dimensions fail, every job is logged as failed.
    Returns one row per published table with its row count.
    """
    began = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    publisher = Publisher(spark, f"{root}/marts")
    try:
        staged = write_staged(spark, raw, f"{root}/stage")
        through = staged.agg(F.max("export_date")).first()[0]
        valid = valid_lines(staged)
        built = dims.build_dimensions(valid, DIMENSION_BUILDERS)
        shared = {name: publisher.write(name, df) for name, df in built.items()}
        publisher.write("quarantine", quarantined(staged, _date_rule()))
        counts: dict[str, int] = {name: df.count() for name, df in shared.items()}
    except Exception:
        for job in (*MART_FACT, "records_refresh"):
            append_run(spark, log_root, job, "failed", began, None, scheduled_for)
        raise

    def publish_fact(mart: str) -> int:
        rows = publisher.write(MART_FACT[mart], build_fact(mart, valid, shared)).count()
        publisher.commit([*MART_DIMENSIONS[mart], "quarantine", MART_FACT[mart]])
        return rows

    def publish_records() -> int:
        rows = loadable(staged).count()
        refresh_records(spark, staged, f"{root}/records")
        return rows

    jobs = {mart: (fact_name, lambda m=mart: publish_fact(m)) for mart, fact_name in MART_FACT.items()}
    jobs["records_refresh"] = ("purchase_records", publish_records)
    failures = []
    for job, (table, run) in jobs.items():
        started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        try:
            counts[table] = run()
        except Exception as exc:  # the other jobs still run; the failure is logged and raised below
            append_run(spark, log_root, job, "failed", started, None, scheduled_for)
            failures.append((job, exc))
            continue
        append_run(spark, log_root, job, "succeeded", started, through, scheduled_for)
    if failures:
        job, exc = failures[0]
        raise RuntimeError(f"{len(failures)} job(s) failed, first {job}") from exc

    return spark.createDataFrame(sorted(counts.items()), "table_name string, row_count bigint")


def daily_mart_refresh(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Scheduled daily entry point over the export, logging to a copy of the run log."""
    root = root or run_folder(spark, "daily_refresh")
    log_root = f"{root}/load_log"
    if read_log(spark, log_root).isEmpty():
        seed_log(spark, log_root, read_table(spark, data_dir, "load_log"))
    return refresh_all(spark, read_export(spark, data_dir), root, log_root)


# DuckDB statements stating the dimensions and facts over a ``purchases`` view.
def _first_seen_sql(value: str, name: str, key: str) -> str:
    return f"SELECT {value} AS {name}, FIRST(line_no ORDER BY export_date, line_no) AS {key} FROM valid GROUP BY 1"


_CATEGORY_SQL = """CASE WHEN delivery_time IS NULL THEN 'Tidak Diketahui'
  WHEN contains(lower(delivery_time), '1') THEN 'Cepat'
  WHEN contains(lower(delivery_time), '2') OR contains(lower(delivery_time), '3') THEN 'Sedang'
  WHEN contains(lower(delivery_time), '4') OR contains(lower(delivery_time), '5')
    OR contains(lower(delivery_time), 'minggu') THEN 'Lambat'
  ELSE 'Tidak Diketahui' END"""

DIM_DATE_SQL = STAGED_LINES_SQL + """
SELECT DISTINCT transaction_date,
  CAST(year(transaction_date) * 10000 + month(transaction_date) * 100 + day(transaction_date) AS INTEGER) AS date_id,
  CAST(year(transaction_date) AS INTEGER) AS year, CAST(month(transaction_date) AS INTEGER) AS month,
  CAST(day(transaction_date) AS INTEGER) AS day
FROM valid
"""
DIM_CUSTOMER_SQL = STAGED_LINES_SQL + "SELECT DISTINCT customer_id FROM valid"
DIM_PRODUCT_SQL = STAGED_LINES_SQL + "SELECT DISTINCT product_id FROM valid"
DIM_CITY_SQL = STAGED_LINES_SQL + _first_seen_sql("city", "city", "city_id")
DIM_PAYMENT_METHOD_SQL = STAGED_LINES_SQL + _first_seen_sql("payment_method", "payment_method", "payment_method_id")
DIM_SHIPPING_METHOD_SQL = STAGED_LINES_SQL + _first_seen_sql("shipping_method", "shipping_method", "shipping_method_id")
DIM_COUPON_SQL = STAGED_LINES_SQL + _first_seen_sql("COALESCE(coupon_code, 'NO_COUPON')", "coupon_code", "coupon_id")
DIM_DELIVERY_CATEGORY_SQL = STAGED_LINES_SQL + _first_seen_sql(
    _CATEGORY_SQL, "delivery_category", "delivery_category_id"
)

_DIM_CTES = f"""
, d_city AS ({_first_seen_sql("city", "city", "city_id")})
, d_pay AS ({_first_seen_sql("payment_method", "payment_method", "payment_method_id")})
, d_ship AS ({_first_seen_sql("shipping_method", "shipping_method", "shipping_method_id")})
, d_coupon AS ({_first_seen_sql("COALESCE(coupon_code, 'NO_COUPON')", "coupon_code", "coupon_id")})
, d_cat AS ({_first_seen_sql(_CATEGORY_SQL, "delivery_category", "delivery_category_id")})
, f AS (
  SELECT v.*, CAST(year(transaction_date) * 10000 + month(transaction_date) * 100 + day(transaction_date) AS INTEGER)
           AS date_id, {_CATEGORY_SQL} AS delivery_category, COALESCE(coupon_code, 'NO_COUPON') AS coupon_value
  FROM valid v
)
"""

SALES_MART_SQL = STAGED_LINES_SQL + _DIM_CTES + """
SELECT f.transaction_id, f.customer_id, f.product_id, f.date_id, d_city.city_id, f.total_amount, f.payment_method,
       f.shipping_method, f.delivery_time, f.coupon_code, f.sales_factor
FROM f LEFT JOIN d_city ON f.city IS NOT DISTINCT FROM d_city.city
"""

PAYMENT_MART_SQL = STAGED_LINES_SQL + _DIM_CTES + """
SELECT f.transaction_id, f.customer_id, f.date_id, d_pay.payment_method_id, d_coupon.coupon_id, f.total_amount,
       f.sales_factor
FROM f LEFT JOIN d_pay ON f.payment_method IS NOT DISTINCT FROM d_pay.payment_method
       LEFT JOIN d_coupon ON f.coupon_value = d_coupon.coupon_code
"""

SHIPPING_MART_SQL = STAGED_LINES_SQL + _DIM_CTES + """
SELECT f.transaction_id, f.date_id, d_city.city_id, d_ship.shipping_method_id, d_cat.delivery_category_id
FROM f LEFT JOIN d_city ON f.city IS NOT DISTINCT FROM d_city.city
       LEFT JOIN d_ship ON f.shipping_method IS NOT DISTINCT FROM d_ship.shipping_method
       LEFT JOIN d_cat ON f.delivery_category = d_cat.delivery_category
"""


def _count_sql(name: str, statement: str) -> str:
    return f"SELECT '{name}' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM ({statement})"


def _daily_refresh_sql() -> str:
    from tokomart.plans.store import RECORDS_REFRESH_SQL

    parts = {
        "dim_date": DIM_DATE_SQL,
        "dim_customer": DIM_CUSTOMER_SQL,
        "dim_product": DIM_PRODUCT_SQL,
        "dim_city": DIM_CITY_SQL,
        "dim_payment_method": DIM_PAYMENT_METHOD_SQL,
        "dim_coupon": DIM_COUPON_SQL,
        "dim_shipping_method": DIM_SHIPPING_METHOD_SQL,
        "dim_delivery_category": DIM_DELIVERY_CATEGORY_SQL,
        "fact_sales": SALES_MART_SQL,
        "fact_payment": PAYMENT_MART_SQL,
        "fact_shipping": SHIPPING_MART_SQL,
        "purchase_records": RECORDS_REFRESH_SQL,
    }
    return "\nUNION ALL\n".join(_count_sql(name, sql) for name, sql in parts.items())


# Row counts of the tables a daily refresh publishes.
DAILY_MART_REFRESH_SQL = _daily_refresh_sql()
