"""Chart reports over the reporting record store.

These read the record store as stored: text is verbatim (case and space
variants are separate groups, and the stored text ``nan`` is an ordinary
value) and every record counts, repeated transactions included.  Report
rows come back sorted by their key, as the charts draw them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokomart.functions import delivery_days, is_blank, record_label, round_half_even
from tokomart.operators.trend import trend_coefficients, with_trend
from tokomart.sources.records import read_records

WITH_COUPON = "Menggunakan Kupon"
WITHOUT_COUPON = "Tidak Menggunakan Kupon"


def monthly_totals(records: DataFrame) -> DataFrame:
    """Unrounded sum of ``total_amount`` per calendar year and month present."""
    d = F.col("transaction_date")
    return (
        records.groupBy(F.year(d).alias("year"), F.month(d).alias("month"))
        .agg(F.sum("total_amount").alias("total_amount"))
        .orderBy("year", "month")
    )


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total sales per month from the record store."""
    return monthly_totals(read_records(spark, data_dir))


def _monthly_with_index(records: DataFrame) -> DataFrame:
    monthly = monthly_totals(records)
    return monthly.withColumn("month_idx", F.col("year") * 12 + F.col("month") - 1)


def monthly_trend(records: DataFrame) -> DataFrame:
    """Observed months with their total and the least-squares fitted total."""
    fitted = with_trend(_monthly_with_index(records), "total_amount", "month_idx")
    label = F.format_string("%04d-%02d", F.col("year"), F.col("month"))
    return fitted.select(label.alias("label"), F.col("total_amount").alias("actual"), F.col("predicted")).orderBy("label")


def monthly_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales with a linear trend, for the sales trend chart."""
    return monthly_trend(read_records(spark, data_dir))


def trend_fit(records: DataFrame) -> DataFrame:
    """Slope per year, intercept at x = 0 and the number of months fitted."""
    return trend_coefficients(_monthly_with_index(records), "total_amount", "month_idx")


def sales_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the monthly sales trend line."""
    return trend_fit(read_records(spark, data_dir))


def city_totals(records: DataFrame) -> DataFrame:
    return records.groupBy("city").agg(F.sum("total_amount").alias("total_amount")).orderBy("city")


def sales_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total sales per stored city value, for the city chart."""
    return city_totals(read_records(spark, data_dir))


def payment_averages(records: DataFrame) -> DataFrame:
    return (
        records.groupBy("payment_method")
        .agg(round_half_even(F.avg("total_amount")).alias("avg_amount"))
        .orderBy("payment_method")
    )


def avg_amount_by_payment_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean purchase amount per payment method, rounded half to even."""
    return payment_averages(read_records(spark, data_dir))


def carrier_day_averages(records: DataFrame) -> DataFrame:
    return (
        records.groupBy("shipping_method")
        .agg(round_half_even(F.avg(delivery_days("delivery_time"))).alias("avg_days"))
        .orderBy("shipping_method")
    )


def avg_delivery_days_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean delivery days per carrier from the free-text estimate."""
    return carrier_day_averages(read_records(spark, data_dir))


def delivery_text_counts(records: DataFrame) -> DataFrame:
    return records.groupBy("delivery_time").agg(F.count(F.lit(1)).alias("jumlah")).orderBy("delivery_time")


def delivery_time_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of records per raw delivery-time text."""
    return delivery_text_counts(read_records(spark, data_dir))


def coupon_counts(records: DataFrame, blank_is_missing: bool = True) -> DataFrame:
    """Two rows: records with a coupon, then records without one.

    A coupon is present when the code is non-null and, with
    ``blank_is_missing``, not empty or white space only.  Both rows always
    appear, also for an empty store.
    """
    code = F.col("coupon_code")
    used = code.isNotNull() & ~is_blank(code) if blank_is_missing else code.isNotNull()
    counts = records.agg(
        F.count_if(used).alias("with_coupon"),
        F.count(F.lit(1)).alias("all_records"),
    )
    return counts.select(
        F.inline(
            F.array(
                F.struct(F.lit(WITH_COUPON).alias("label"), F.col("with_coupon").alias("n")),
                F.struct(F.lit(WITHOUT_COUPON).alias("label"), (F.col("all_records") - F.col("with_coupon")).alias("n")),
            )
        )
    )


def coupon_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of records with and without a coupon."""
    return coupon_counts(read_records(spark, data_dir))


def chart_series(report: DataFrame, label: str, value: str) -> DataFrame:
    """Shapes a report as the ordered (label, value) series a chart draws."""
    return report.select(F.col(label).alias("label"), F.col(value).alias("value")).orderBy("label")


def listing(records: DataFrame) -> DataFrame:
    return records.select(
        "id",
        "city",
        "transaction_date",
        "total_amount",
        record_label("city", "transaction_date", "total_amount").alias("label"),
    ).orderBy("id")


def purchase_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored record with its display label, in insertion (id) order."""
    return listing(read_records(spark, data_dir))



# DuckDB statements that state the same reports over a ``purchase_records`` view.
MONTHLY_SALES_SQL = """
SELECT CAST(year(transaction_date) AS INTEGER) AS year, CAST(month(transaction_date) AS INTEGER) AS month,
       SUM(total_amount) AS total_amount
FROM purchase_records GROUP BY 1, 2 ORDER BY 1, 2
"""

SALES_BY_CITY_SQL = """
SELECT city, SUM(total_amount) AS total_amount FROM purchase_records GROUP BY city ORDER BY city
"""

AVG_AMOUNT_BY_PAYMENT_METHOD_SQL = """
SELECT payment_method, round_even(AVG(total_amount) * 100, 0) / 100 AS avg_amount
FROM purchase_records GROUP BY payment_method ORDER BY payment_method
"""

AVG_DELIVERY_DAYS_BY_CARRIER_SQL = """
SELECT shipping_method,
       round_even(AVG(TRY_CAST(NULLIF(regexp_extract(delivery_time, '([0-9]+)', 1), '') AS DOUBLE)) * 100, 0) / 100
         AS avg_days
FROM purchase_records GROUP BY shipping_method ORDER BY shipping_method
"""

DELIVERY_TIME_DISTRIBUTION_SQL = """
SELECT delivery_time, COUNT(*) AS jumlah FROM purchase_records GROUP BY delivery_time ORDER BY delivery_time
"""

COUPON_USAGE_SQL = """
SELECT 'Menggunakan Kupon' AS label,
       CAST(COUNT(*) FILTER (WHERE coupon_code IS NOT NULL AND NOT regexp_full_match(coupon_code, '\\s*')) AS BIGINT) AS n
FROM purchase_records
UNION ALL
SELECT 'Tidak Menggunakan Kupon',
       CAST(COUNT(*) FILTER (WHERE coupon_code IS NULL OR regexp_full_match(coupon_code, '\\s*')) AS BIGINT)
FROM purchase_records
"""

_MONTHLY_FIT_SQL = """
WITH m AS (
  SELECT year(transaction_date) * 12 + month(transaction_date) - 1 AS idx, SUM(total_amount) AS y
  FROM purchase_records GROUP BY 1
), f AS (
  SELECT COUNT(*) AS n, AVG(y) AS my, AVG(idx) AS mi,
         CASE WHEN COUNT(*) = 1 THEN 0.0 ELSE regr_slope(y, idx) END AS s
  FROM m
)
"""

MONTHLY_SALES_TREND_SQL = _MONTHLY_FIT_SQL + """
SELECT printf('%04d-%02d', idx // 12, idx % 12 + 1) AS label, y AS actual, my + s * (idx - mi) AS predicted
FROM m, f ORDER BY label
"""

SALES_TREND_FIT_SQL = _MONTHLY_FIT_SQL + """
SELECT s * 12 AS slope, my - s * mi AS intercept, n AS months FROM f
"""

PURCHASE_LISTING_SQL = """
SELECT id, city, transaction_date, total_amount,
       city || ' - ' || strftime(transaction_date, '%Y-%m-%d') || ' - Rp' || printf('%.2f', total_amount) AS label
FROM purchase_records ORDER BY id
"""
