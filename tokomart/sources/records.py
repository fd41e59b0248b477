"""The reporting record store: typed purchase records with an insert id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tokomart.schema import RECORD_COLUMNS
from tokomart.sources.export import read_table


def read_records(spark: SparkSession, data_dir: str, name: str = "purchase_records") -> DataFrame:
    """Every stored record, with the record columns in order."""
    return read_table(spark, data_dir, name).select(*RECORD_COLUMNS)
