"""Headed CSV exports: reading with file-order positions, and writing.

Exports that arrive as CSV are read as text, missing-value tokens become
null, and numbers are cast by column name.  Text stays verbatim: the
reader trims nothing.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tokomart.functions.text import null_missing
from tokomart.operators.lookup import join_small
from tokomart.session import checkpoint_root, run_folder

# Types of the numeric export columns; every other column stays text.
NUMERIC_TYPES = {
    "transaction_id": T.LongType(),
    "customer_id": T.LongType(),
    "total_amount": T.DoubleType(),
    "product_id": T.LongType(),
    "sales_factor": T.DoubleType(),
    "line_no": T.LongType(),
}
DATE_COLUMNS = ("export_date",)


def read_csv_export(
    spark: SparkSession,
    path: str,
    numeric_types: Mapping[str, T.DataType] = NUMERIC_TYPES,
    with_position: bool = False,
    multi_line: bool = False,
) -> DataFrame:
    """Reads headed CSV files; missing tokens become null, numbers are cast by name.

    A number that does not parse fails the job (ANSI cast) rather than
    becoming null silently.  With ``with_position`` a 1-based ``row_pos``
    numbers the data rows in file order (files in path order).  With
    ``multi_line`` a quoted field may hold line breaks and still belongs to one
    record.  Each file is then read by one task, so a large export should come
    as several files.
    """
    reader = spark.read.option("multiLine", True).option("lineSep", "\n") if multi_line else spark.read
    text = (
        reader.option("header", True)
        .option("escape", '"')
        .option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", None)
        .option("emptyValue", "")
        .csv(path)
    )
    if with_position:
        text = with_row_positions(text)
    cols = []
    for name in text.columns:
        if name == "row_pos":
            cols.append(F.col(name))
            continue
        value = null_missing(name)
        if name in numeric_types:
            value = value.cast(numeric_types[name])
        elif name in DATE_COLUMNS:
            value = value.cast("date")
        cols.append(value.alias(name))
    return text.select(*cols)


def with_row_positions(df: DataFrame) -> DataFrame:
    """Adds ``row_pos``: the 1-based position of each row in file order.

    Rows are tagged on scan with their file and split and a monotonic id,
    which increases along each split.  A small table of per-split counts
    (one row per split) gives each split's offset by a running sum in
    (file, split start) order; it is broadcast back, so no global sort or
    single-task window touches the rows.
    """
    checkpoint_root(df.sparkSession)
    tagged = df.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_id"),
    ).checkpoint(eager=True)
    splits = tagged.groupBy("_file", "_start").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_min_id"))
    before = Window.orderBy("_file", "_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "_file", "_start", "_min_id", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    joined = tagged.join(F.broadcast(offsets), ["_file", "_start"])
    pos = F.col("_offset") + F.col("_id") - F.col("_min_id") + 1
    return joined.select(*df.columns, pos.alias("row_pos"))


#: Stands for a field without any text or quotes while a file is read; no text holds it.
_NOTHING = "\0nothing\0"


def read_csv_by_header(
    spark: SparkSession, path: str, columns: Sequence[str], folder_column: str, max_fields: int = 64
) -> DataFrame:
    """Reads CSV files whose headers differ, matching fields to ``columns`` by name.

    The files lie in folders ``<folder_column>=<value>``.  Every file's first
    record names its fields; a column that it lacks is null.  ``record_no``
    counts the file's other records from 1.  Values are text, and quoted ones
    may hold line breaks, so each file is read by one task.  All files are
    read in one pass, whatever their headers; one with more than
    ``max_fields`` columns fails the job.
    """
    fields = [f"_c{i}" for i in range(max_fields + 1)]
    reader = spark.read.schema(", ".join(f"{name} string" for name in [*fields, folder_column]))
    reader = reader.option("header", False).option("escape", '"').option("multiLine", True).option("lineSep", "\n")
    reader = reader.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    parsed = run_folder(spark, "csv_records")  # Parquet takes no room for the fields that a file lacks
    reader.csv(path).select(
        folder_column, *fields, F.col("_metadata.file_path").alias("_file"), F.monotonically_increasing_id().alias("_id")
    ).write.parquet(parsed)
    schema = ", ".join(f"{name} string" for name in [folder_column, *fields, "_file"]) + ", _id long"
    stored = spark.read.schema(schema).parquet(parsed)
    records = stored.select(folder_column, F.array(*fields).alias("_fields"), "_file", "_id")
    firsts = stored.groupBy("_file").agg(F.min("_id").alias("_first"))
    headers = join_small(records.select("_file", F.col("_id").alias("_first"), F.col("_fields").alias("_names")), firsts, ["_file", "_first"])
    too_many = F.get("_names", F.lit(max_fields)).isNotNull()
    message = F.concat(F.lit(f"more than {max_fields} columns in "), F.col("_file"))
    places = [
        F.when(too_many, F.raise_error(message).cast("int")).otherwise(F.array_position("_names", name).cast("int") - 1).alias(f"_at_{name}")
        for name in columns
    ]
    placed = join_small(records, headers.select("_file", "_first", *places), ["_file"]).where(F.col("_id") > F.col("_first"))
    return placed.select(
        folder_column,
        (F.col("_id") - F.col("_first")).alias("record_no"),
        *[F.get("_fields", F.col(f"_at_{name}")).alias(name) for name in columns],
    )


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite") -> None:
    """Writes a folder of headed CSV files, replacing it unless ``mode`` says otherwise; text is written untrimmed.

    Null is an empty field and empty text a quoted one.  In a table of one
    column null is quoted too, because readers skip blank lines.
    """
    writer = df.write.mode(mode).partitionBy(*partition_by).option("header", True).option("escape", '"').option("lineSep", "\n")
    writer = writer.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    if len(df.columns) == 1:
        writer = writer.option("nullValue", '""')
    writer.csv(path)


def read_written_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads what :func:`write_csv` wrote, with its types, line breaks, and null apart from empty text.

    A value that doesn't fit its type fails the job.
    """
    reader = spark.read.schema(schema).option("header", True).option("escape", '"').option("multiLine", True).option("lineSep", "\n")
    reader = reader.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).option("mode", "FAILFAST")
    one = len(schema) == 1
    return reader.option("nullValue", "" if one else _NOTHING).option("emptyValue", "").csv(path)
