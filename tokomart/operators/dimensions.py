"""Dimension builders.

Keyed dimensions use *first-appearance* keys: the ``line_no`` of the first
valid line carrying the value in export order.  Such keys do not depend on
how the input is split or ordered in files, and a later export can never
change the key of a value already seen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokomart.functions import NO_COUPON, date_key, delivery_category, fill_missing
from tokomart.session import checkpoint_root


def first_seen_keys(lines: DataFrame, value: Column, name: str, key: str) -> DataFrame:
    """Distinct values of ``value`` with the line number of their first line.

    Null is a value of its own.  The first step aggregates per value and
    export date (a hash aggregation that also combines map-side, so a value
    carried by a third of all lines costs no more than any other); the
    second step picks the earliest export date per value from that small
    result.
    """
    per_day = lines.groupBy(value.alias(name), F.col("export_date")).agg(F.min("line_no").alias("_first"))
    return per_day.groupBy(name).agg(F.min_by("_first", "export_date").alias(key))


def dim_date(lines: DataFrame) -> DataFrame:
    """One row per purchase date present, with its ``YYYYMMDD`` key and parts."""
    d = F.col("transaction_date")
    return (
        lines.select(d)
        .distinct()
        .select(
            d,
            date_key(d).alias("date_id"),
            F.year(d).alias("year"),
            F.month(d).alias("month"),
            F.dayofmonth(d).alias("day"),
        )
    )


def dim_customer(lines: DataFrame) -> DataFrame:
    return lines.select("customer_id").distinct()


def dim_product(lines: DataFrame) -> DataFrame:
    return lines.select("product_id").distinct()


def dim_city(lines: DataFrame) -> DataFrame:
    return first_seen_keys(lines, F.col("city"), "city", "city_id")


def dim_payment_method(lines: DataFrame) -> DataFrame:
    return first_seen_keys(lines, F.col("payment_method"), "payment_method", "payment_method_id")


def dim_shipping_method(lines: DataFrame) -> DataFrame:
    return first_seen_keys(lines, F.col("shipping_method"), "shipping_method", "shipping_method_id")


def coupon_value() -> Column:
    """The coupon dimension's value: the code, or ``NO_COUPON`` when missing."""
    return fill_missing("coupon_code", NO_COUPON)


def dim_coupon(lines: DataFrame) -> DataFrame:
    return first_seen_keys(lines, coupon_value(), "coupon_code", "coupon_id")


def dim_delivery_category(lines: DataFrame) -> DataFrame:
    return first_seen_keys(lines, delivery_category("delivery_time"), "delivery_category", "delivery_category_id")


# Keyed dimensions by name: (builder, value column or expression, key column).
KEYED_DIMENSIONS = {
    "city": (dim_city, lambda: F.col("city"), "city_id"),
    "payment_method": (dim_payment_method, lambda: F.col("payment_method"), "payment_method_id"),
    "shipping_method": (dim_shipping_method, lambda: F.col("shipping_method"), "shipping_method_id"),
    "coupon_code": (dim_coupon, coupon_value, "coupon_id"),
    "delivery_category": (dim_delivery_category, lambda: delivery_category("delivery_time"), "delivery_category_id"),
}


def _dimension_specs():
    """Per dimension: value expression, published value column, its type, key column (or None)."""
    return {
        "dim_date": (F.col("transaction_date"), "transaction_date", "date", None),
        "dim_customer": (F.col("customer_id"), "customer_id", "bigint", None),
        "dim_product": (F.col("product_id"), "product_id", "bigint", None),
        "dim_city": (F.col("city"), "city", "string", "city_id"),
        "dim_payment_method": (F.col("payment_method"), "payment_method", "string", "payment_method_id"),
        "dim_shipping_method": (F.col("shipping_method"), "shipping_method", "string", "shipping_method_id"),
        "dim_coupon": (coupon_value(), "coupon_code", "string", "coupon_id"),
        "dim_delivery_category": (
            delivery_category("delivery_time"),
            "delivery_category",
            "string",
            "delivery_category_id",
        ),
    }


def build_dimensions(lines: DataFrame, names) -> dict[str, DataFrame]:
    """Builds the named dimensions in one pass over ``lines``.

    Every dimension value of a line becomes a ``(dimension, value)`` row of
    one long table, which is aggregated once (keyed dimensions per export
    date first, as in :func:`first_seen_keys`) and checkpointed; each
    dimension is then a filter of that small table.  This reads the lines
    once instead of once per dimension.
    """
    checkpoint_root(lines.sparkSession)
    specs = _dimension_specs()
    names = list(names)
    entries = []
    for name in names:
        value, _, _, key = specs[name]
        entries.append(
            F.struct(
                F.lit(name).alias("dimension"),
                value.cast("string").alias("value"),
                (F.col("export_date") if key else F.lit(None).cast("date")).alias("day"),
                (F.col("line_no") if key else F.lit(None).cast("bigint")).alias("line"),
            )
        )
    long = lines.select(F.inline(F.array(*entries)))
    per_day = long.groupBy("dimension", "value", "day").agg(F.min("line").alias("_first"))
    firsts = per_day.groupBy("dimension", "value").agg(F.min_by("_first", "day").alias("key")).checkpoint(eager=True)
    out = {}
    for name in names:
        _, column, dtype, key = specs[name]
        rows = firsts.where(F.col("dimension") == name)
        if key:
            out[name] = rows.select(F.col("value").alias(column), F.col("key").alias(key))
        elif name == "dim_date":
            d = F.col("value").cast("date")
            out[name] = rows.select(
                d.alias("transaction_date"),
                date_key(d).alias("date_id"),
                F.year(d).alias("year"),
                F.month(d).alias("month"),
                F.dayofmonth(d).alias("day"),
            )
        else:
            out[name] = rows.select(F.col("value").cast(dtype).alias(column))
    return out
