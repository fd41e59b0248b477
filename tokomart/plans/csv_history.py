"""One typed table from years of CSV export files whose columns changed over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokomart.functions import strict_date
from tokomart.functions.text import null_missing
from tokomart.schema import SOURCE_COLUMNS
from tokomart.session import run_folder
from tokomart.sources.csv import NUMERIC_TYPES, read_csv_by_header
from tokomart.sources.publish import Publisher


def import_csv_history(spark: SparkSession, path: str, root: str | None = None) -> DataFrame:
    """Imports the files in the folders ``file_month=YYYY-MM`` under ``path`` and publishes one table.

    Missing text and invalid dates become null; a number that does not parse
    fails the job, and readers keep the earlier table.
    """
    records = read_csv_by_header(spark, path, SOURCE_COLUMNS, "file_month")
    typed = []
    for name in SOURCE_COLUMNS:
        if name == "transaction_date":
            typed.append(strict_date(name).alias(name))
        elif name in NUMERIC_TYPES:
            typed.append(null_missing(name).cast(NUMERIC_TYPES[name]).alias(name))
        else:
            typed.append(null_missing(name).alias(name))
    publisher = Publisher(spark, root or run_folder(spark, "csv_history"))
    table = publisher.write("purchases_history", records.select(F.col("file_month"), F.col("record_no"), *typed))
    publisher.commit()
    return table
