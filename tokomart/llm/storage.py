"""Rows that pass through an operator whole, and files in folders all executors share."""

from __future__ import annotations

import re

from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokomart.session import run_folder


def shared_files(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder or file and the path on it.

    Accepts plain paths, Hadoop's ``file:/path`` and full URIs.
    """
    uri = re.sub("^s3[an]://", "s3://", uri)  # Hadoop's names for the same store
    if "://" in uri:
        return fs.FileSystem.from_uri(uri)
    return fs.LocalFileSystem(), uri.removeprefix("file:")


def saved(df: DataFrame) -> DataFrame:
    """``df`` written to a new shared folder and read back.

    Unlike a checkpoint it brings its size, so that small tables are joined
    without a shuffle, and nothing of the plan that made it.
    """
    folder = run_folder(df.sparkSession, "saved")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def with_results(rows: DataFrame, columns: list[str], results: dict[str, Column]) -> DataFrame:
    """The ``columns`` kept in the struct ``row``, with ``results`` in place of those of the same name or after them."""
    kept = [results.get(c, F.col(f"row.`{c}`")).alias(c) for c in columns]
    return rows.select(kept + [value.alias(c) for c, value in results.items() if c not in columns])
