"""The data of all charts of the reporting application, refreshed in one run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tokomart.functions import delivery_days, is_blank, round_half_even
from tokomart.operators.trend import with_trend
from tokomart.plans import store_reports
from tokomart.plans.store_reports import WITH_COUPON, WITHOUT_COUPON
from tokomart.session import run_folder
from tokomart.sources.publish import Publisher
from tokomart.sources.records import read_records

AVERAGED = ("avg_payment_chart", "shipping_duration")


def chart_points(records: DataFrame) -> DataFrame:
    """``chart, position, label, value, trend`` of the six charts, from one scan of ``records``.

    Every record adds one measure to one point of each chart; the points are
    then sums or rounded means.  Labels are text as stored.  Only monthly sales
    have a trend.  The two coupon points are there even without records.
    """
    day, one = F.col("transaction_date"), F.lit(1.0)
    coupon = F.when(F.col("coupon_code").isNotNull() & ~is_blank("coupon_code"), WITH_COUPON).otherwise(WITHOUT_COUPON)
    amount = F.col("total_amount")
    measures = {
        "purchase_chart": (F.format_string("%04d-%02d", F.year(day), F.month(day)), amount),
        "sales_by_city": (F.col("city"), amount),
        "avg_payment_chart": (F.col("payment_method"), amount),
        "shipping_duration": (F.col("shipping_method"), delivery_days("delivery_time").cast("double")),
        "delivery_distribution": (F.col("delivery_time"), one),
        "coupon_ratio": (coupon, one),
    }
    entries = [F.struct(F.lit(chart).alias("chart"), label.alias("label"), x.cast("double").alias("x")) for chart, (label, x) in measures.items()]
    none = records.sparkSession.createDataFrame([("coupon_ratio", WITH_COUPON, 0.0), ("coupon_ratio", WITHOUT_COUPON, 0.0)], "chart string, label string, x double")
    points = records.select(F.inline(F.array(*entries))).union(none).groupBy("chart", "label")
    value = F.when(F.col("chart").isin(*AVERAGED), round_half_even("mean")).otherwise(F.col("total")).alias("value")
    points = points.agg(F.sum("x").alias("total"), F.avg("x").alias("mean")).select("chart", "label", value)
    month = F.split("label", "-")
    month = F.when(F.col("chart") == "purchase_chart", F.get(month, F.lit(0)).cast("int") * 12 + F.get(month, F.lit(1)).cast("int") - 1)
    points = with_trend(points.withColumn("month_idx", month), "value", "month_idx", ["chart"])
    place = F.row_number().over(Window.partitionBy("chart").orderBy("label"))
    return points.select("chart", place.alias("position"), "label", "value", F.col("predicted").alias("trend"))


def chart_data_refresh(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Publish the points of all charts as one table, which replaces the earlier one when it is complete."""
    publisher = Publisher(spark, root or run_folder(spark, "chart_data"))
    points = publisher.write("chart_data", chart_points(read_records(spark, data_dir)))
    publisher.commit()
    return points


def _points_sql(chart: str, statement: str, label: str, value: str, trend: str = "NULL") -> str:
    return f"""SELECT '{chart}' AS chart, CAST(row_number() OVER (ORDER BY {label}) AS INTEGER) AS position, {label} AS label,
  CAST({value} AS DOUBLE) AS value, CAST({trend} AS DOUBLE) AS trend FROM ({statement})"""


CHART_DATA_REFRESH_SQL = "\nUNION ALL\n".join(
    [
        _points_sql("purchase_chart", store_reports.MONTHLY_SALES_TREND_SQL, "label", "actual", "predicted"),
        _points_sql("sales_by_city", store_reports.SALES_BY_CITY_SQL, "city", "total_amount"),
        _points_sql("avg_payment_chart", store_reports.AVG_AMOUNT_BY_PAYMENT_METHOD_SQL, "payment_method", "avg_amount"),
        _points_sql("shipping_duration", store_reports.AVG_DELIVERY_DAYS_BY_CARRIER_SQL, "shipping_method", "avg_days"),
        _points_sql("delivery_distribution", store_reports.DELIVERY_TIME_DISTRIBUTION_SQL, "delivery_time", "jumlah"),
        _points_sql("coupon_ratio", store_reports.COUPON_USAGE_SQL, "label", "n"),
    ]
)
