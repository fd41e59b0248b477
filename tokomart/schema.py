"""Column names and table layouts shared by the jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# Text columns of the export; all of them may carry missing-value tokens.
TEXT_COLUMNS = ("payment_method", "shipping_method", "delivery_time", "coupon_code", "city")

# Columns of a staged export line, in published order.
STAGED_COLUMNS = (
    "transaction_id",
    "customer_id",
    "transaction_date",
    "total_amount",
    "payment_method",
    "shipping_method",
    "delivery_time",
    "coupon_code",
    "city",
    "product_id",
    "sales_factor",
    "export_date",
    "line_no",
)

# Source columns profiled and compared field by field.
SOURCE_COLUMNS = STAGED_COLUMNS[:11]

EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("transaction_date", T.StringType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("shipping_method", T.StringType()),
        T.StructField("delivery_time", T.StringType()),
        T.StructField("coupon_code", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("sales_factor", T.DoubleType()),
        T.StructField("export_date", T.DateType()),
        T.StructField("line_no", T.LongType()),
    ]
)

RECORD_COLUMNS = (
    "id",
    "transaction_id",
    "customer_id",
    "transaction_date",
    "total_amount",
    "payment_method",
    "shipping_method",
    "delivery_time",
    "coupon_code",
    "city",
    "product_id",
    "sales_factor",
)

FACT_SALES_COLUMNS = (
    "transaction_id",
    "customer_id",
    "product_id",
    "date_id",
    "city_id",
    "total_amount",
    "payment_method",
    "shipping_method",
    "delivery_time",
    "coupon_code",
    "sales_factor",
)

FACT_PAYMENT_COLUMNS = (
    "transaction_id",
    "customer_id",
    "date_id",
    "payment_method_id",
    "coupon_id",
    "total_amount",
    "sales_factor",
)

FACT_SHIPPING_COLUMNS = (
    "transaction_id",
    "date_id",
    "city_id",
    "shipping_method_id",
    "delivery_category_id",
)
