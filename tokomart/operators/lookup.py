"""Dimension lookups: attach a dimension's surrogate key to fact rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest table shipped to every task, in rows and in estimated bytes;
# larger ones are joined by shuffling both sides.
BROADCAST_ROW_LIMIT = 2_000_000
BROADCAST_BYTE_LIMIT = 64 * 1024 * 1024


def _width(value: Column, kind: T.DataType) -> Column:
    """An estimate of the bytes of one value: 8, and the content of text, binary values, arrays, maps and structs."""
    if isinstance(kind, (T.StringType, T.BinaryType)):
        content = F.octet_length(value) + 8
    elif isinstance(kind, T.StructType):
        content = sum((_width(value[f.name], f.dataType) for f in kind.fields), F.lit(8))
    elif isinstance(kind, T.ArrayType):
        if not isinstance(kind.elementType, (T.StringType, T.BinaryType, T.StructType, T.ArrayType, T.MapType)):
            content = 8 * F.size(value) + 16
        else:
            content = F.aggregate(value, F.lit(16).cast("long"), lambda total, x: total + _width(x, kind.elementType).cast("long"))
    elif isinstance(kind, T.MapType):
        content = _width(F.map_keys(value), T.ArrayType(kind.keyType)) + _width(F.map_values(value), T.ArrayType(kind.valueType))
    else:
        return F.lit(8)
    return F.coalesce(content, F.lit(8))


def table_size(df: DataFrame) -> tuple[int, int]:
    """Rows of ``df`` and an estimate of their bytes, with the whole content of nested values."""
    width = sum((_width(df[f"`{f.name}`"], f.dataType).cast("long") for f in df.schema.fields), F.lit(0).cast("long"))
    row = df.agg(F.count(F.lit(1)), F.coalesce(F.sum(width), F.lit(0))).first()
    return int(row[0]), int(row[1])


def fits_broadcast(df: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT, byte_limit: int = BROADCAST_BYTE_LIMIT) -> bool:
    rows, size = table_size(df)
    return rows <= row_limit and size <= byte_limit


def attach_key(
    facts: DataFrame,
    dim: DataFrame,
    value: Column,
    dim_value: str,
    key: str,
    broadcast_row_limit: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Adds ``dim[key]`` to ``facts`` by null-safe equality of ``value`` and ``dim[dim_value]``.

    Null matches null, so a missing value finds its own dimension row and
    no fact row is lost; a value without a dimension row keeps a null key.
    The dimension is broadcast only when its measured size (rows and
    estimated bytes, one small aggregate over a published table) is within
    the limits.
    """
    lookup = dim.select(F.col(dim_value).alias("_lookup_value"), F.col(key).alias(key))
    if fits_broadcast(lookup, broadcast_row_limit):
        lookup = F.broadcast(lookup)
    tagged = facts.withColumn("_fact_value", value)
    joined = tagged.join(lookup, tagged["_fact_value"].eqNullSafe(lookup["_lookup_value"]), "left")
    return joined.drop("_fact_value", "_lookup_value")


def join_small(
    big: DataFrame,
    small: DataFrame,
    keys: list[str],
    how: str = "inner",
    broadcast_row_limit: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Joins a per-group table to row-level data on ``keys``, null matching null.

    The per-group side is broadcast when its measured size is within the limits,
    so a group holding a large share of the rows never meets in one task;
    beyond the limit both sides are shuffled and adaptive execution splits
    skewed partitions.  ``small``'s key columns are dropped from the result.
    """
    renamed = small.withColumnsRenamed({k: f"_small_{k}" for k in keys})
    if fits_broadcast(small, broadcast_row_limit):
        renamed = F.broadcast(renamed)
    cond = None
    for k in keys:
        c = big[k].eqNullSafe(renamed[f"_small_{k}"])
        cond = c if cond is None else cond & c
    return big.join(renamed, cond, how).drop(*[f"_small_{k}" for k in keys])
