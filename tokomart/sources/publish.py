"""Publishing a set of tables so that readers never see a half-written state.

Each run writes its tables into a fresh version folder under the publish
root.  Only when every table is complete does the run write a one-row
commit record naming the version and its tables (``_commits/version=V``);
readers follow the newest commit record.  A run that fails part-way
therefore leaves the previous publish in place, and a re-run writes a new
version instead of overwriting a folder that readers may be using.  Commit
records are written and listed with Spark's own readers and writers, so
the same code works on HDFS, cloud object stores and local disks.
"""

from __future__ import annotations

import time
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tokomart.sources.csv import read_written_csv, write_csv

COMMIT_DIR = "_commits"
COMMIT_SCHEMA = "tables array<string>, version string"


def commit_records(spark: SparkSession, root: str) -> DataFrame | None:
    """All commit records under ``root`` (version, tables), or None before the first."""
    try:
        return spark.read.schema(COMMIT_SCHEMA).json(f"{root}/{COMMIT_DIR}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def committed_versions(spark: SparkSession, root: str, table: str | None = None) -> list[str]:
    """Committed versions under ``root`` (those holding ``table``, if given), oldest first."""
    records = commit_records(spark, root)
    if records is None:
        return []
    if table is not None:
        records = records.where(F.array_contains("tables", table))
    return sorted(r[0] for r in records.select("version").distinct().collect())


def latest_version(spark: SparkSession, root: str, table: str | None = None) -> str | None:
    """The newest committed version under ``root``, or None."""
    versions = committed_versions(spark, root, table)
    return versions[-1] if versions else None


def read_published(spark: SparkSession, root: str, table: str, csv_schema: T.StructType | None = None) -> DataFrame:
    """Reads ``table`` from the newest committed version that holds it; a table published as CSV needs its schema."""
    version = latest_version(spark, root, table)
    if version is None:
        raise FileNotFoundError(f"nothing published under {root}")
    path = f"{root}/v={version}/{table}"
    return spark.read.parquet(path) if csv_schema is None else read_written_csv(spark, path, csv_schema)


class Publisher:
    """Writes tables into one new version and commits them together.

    With ``as_csv`` they are headed CSV files instead of Parquet.
    """

    def __init__(self, spark: SparkSession, root: str, version: str | None = None, as_csv: bool = False):
        self.as_csv = as_csv
        self.spark = spark
        self.root = root.rstrip("/")
        self.version = version or f"{time.time_ns():020d}"
        self.tables: list[str] = []

    @property
    def folder(self) -> str:
        return f"{self.root}/v={self.version}"

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}"

    def write(self, table: str, df: DataFrame, partition_by: Iterable[str] = ()) -> DataFrame:
        """Writes one table of this version and returns it read back from storage."""
        # A version folder belongs to one run; a replay of the same run rewrites it.
        if self.as_csv:
            if partition_by:
                raise ValueError("a table published as CSV is not partitioned")
            write_csv(df, self.path(table))
            self.tables.append(table)
            return read_written_csv(self.spark, self.path(table), df.schema)
        writer = df.write.mode("overwrite")
        cols = list(partition_by)
        if cols:
            writer = writer.partitionBy(*cols)
        writer.parquet(self.path(table))
        self.tables.append(table)
        return self.spark.read.parquet(self.path(table))

    def commit(self, tables: Iterable[str] | None = None) -> str:
        """Makes this version the one readers see, for all its tables or for ``tables`` only."""
        record = self.spark.createDataFrame([(self.tables if tables is None else list(tables),)], "tables array<string>")
        record.coalesce(1).write.mode("overwrite" if tables is None else "append").json(f"{self.root}/{COMMIT_DIR}/version={self.version}")
        return self.version
