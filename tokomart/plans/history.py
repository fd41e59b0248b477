"""Earlier states of the purchases: every version of a transaction, and how monthly sales moved."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokomart.operators.history import monthly_restatements, version_intervals
from tokomart.operators.lines import type_lines
from tokomart.plans.staging import STAGED_LINES_SQL
from tokomart.sources.export import read_export


def purchase_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every transaction with the days it was valid.

    The versions valid on a day are the current purchases as the exports up to that day gave them.
    """
    return version_intervals(type_lines(read_export(spark, data_dir)))


def monthly_sales_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's sales as known at the end of every month, and what changed since the month before."""
    export = read_export(spark, data_dir)
    last = export.agg(F.max("export_date")).first()[0]
    needed = type_lines(export.select("transaction_id", "transaction_date", "total_amount", "export_date", "line_no"))
    versions = version_intervals(needed, ("transaction_date", "total_amount"))
    return monthly_restatements(versions, F.lit(last).cast("date"))


_VERSIONS_SQL = STAGED_LINES_SQL + """
, daily AS (
  SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY transaction_id, export_date ORDER BY line_no DESC) = 1
), packed AS (
  SELECT *, [customer_id::VARCHAR, transaction_date::VARCHAR, total_amount::VARCHAR, payment_method, shipping_method,
             delivery_time, coupon_code, city, product_id::VARCHAR, sales_factor::VARCHAR] AS fields
  FROM daily
), versions AS (
  SELECT * FROM packed
  WINDOW w AS (PARTITION BY transaction_id ORDER BY export_date)
  QUALIFY row_number() OVER w = 1 OR fields IS DISTINCT FROM lag(fields) OVER w
)
"""

PURCHASE_VERSION_HISTORY_SQL = _VERSIONS_SQL + """
SELECT transaction_id, CAST(row_number() OVER w AS INTEGER) AS version, export_date AS valid_from,
       CAST(lead(export_date) OVER w - INTERVAL 1 DAY AS DATE) AS valid_to, customer_id, transaction_date, total_amount,
       payment_method, shipping_method, delivery_time, coupon_code, city, product_id, sales_factor
FROM versions WINDOW w AS (PARTITION BY transaction_id ORDER BY export_date)
"""

# The purchases known at each month's end, taken from the lines up to that day.
MONTHLY_SALES_RESTATEMENTS_SQL = STAGED_LINES_SQL + """
, ends AS (
  SELECT last_day(CAST(unnest(generate_series(date_trunc('month', min(export_date)), max(export_date), INTERVAL 1 MONTH)) AS DATE)) AS as_of
  FROM purchases
), known AS (
  SELECT * FROM ends JOIN valid ON export_date <= as_of
  QUALIFY row_number() OVER (PARTITION BY as_of, transaction_id ORDER BY export_date DESC, line_no DESC) = 1
), totals AS (
  SELECT strftime(transaction_date, '%Y-%m') AS year_month, as_of, COUNT(*) AS purchases, SUM(total_amount) AS total_amount
  FROM known GROUP BY 1, 2
)
SELECT t.year_month, t.as_of, t.purchases, t.total_amount, round(t.total_amount - p.total_amount, 2) AS change
FROM totals t LEFT JOIN totals p ON p.year_month = t.year_month AND p.as_of = last_day(t.as_of - INTERVAL 1 MONTH)
"""
