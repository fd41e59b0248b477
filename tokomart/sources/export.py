"""Reading the raw export and the other input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tokomart.schema import STAGED_COLUMNS


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Reads one Parquet table; a missing table raises ``AnalysisException``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_export(spark: SparkSession, data_dir: str, name: str = "purchases") -> DataFrame:
    """The raw export lines, with the source columns in their documented order."""
    return read_table(spark, data_dir, name).select(*STAGED_COLUMNS)
