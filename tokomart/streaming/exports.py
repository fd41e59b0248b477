"""Streaming jobs over a folder of export files."""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tokomart.operators.lines import type_lines
from tokomart.operators.versions import latest_versions
from tokomart.schema import EXPORT_SCHEMA, STAGED_COLUMNS
from tokomart.sources.publish import Publisher, latest_version, read_published


def export_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = 64) -> DataFrame:
    """Typed, valid export lines read as a stream from ``source_dir``, copies included.

    Files are taken oldest first; ``files_per_batch`` bounds a micro-batch.
    """
    reader = spark.readStream.schema(EXPORT_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    lines = type_lines(reader.parquet(source_dir))
    return lines.where(F.col("transaction_date").isNotNull())


def uncounted_lines(batch: DataFrame, batch_id: int, root: str) -> DataFrame:
    """The lines of ``batch`` that no earlier batch has counted, each once.

    Counted line numbers are kept in order of their export day, so a copy is
    recognised however late it arrives, and the reader skips what lies outside
    this batch's days.  A batch that runs again ignores and replaces what it
    wrote before.
    """
    spark, counted = batch.sparkSession, f"{root}/counted_lines"
    lines = batch.dropDuplicates(["line_no"])
    try:
        earlier = spark.read.schema("line_no long, export_date date, batch long").parquet(counted)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
    else:
        days = [r[0] for r in batch.select("export_date").distinct().collect()]
        earlier = earlier.where(F.col("export_date").isin(days) & (F.col("batch") < batch_id))
        lines = lines.join(earlier.select("line_no"), "line_no", "left_anti").select(*batch.columns)
    lines = lines.checkpoint()
    numbers = lines.select("line_no", "export_date", F.lit(batch_id).cast("long").alias("batch"))
    numbers = numbers.repartitionByRange("export_date", "line_no").sortWithinPartitions("export_date", "line_no")
    writer = numbers.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("batch").parquet(counted)
    return lines


def _batch_version(batch_id: int) -> str:
    return f"{batch_id:020d}"


def _already_applied(spark: SparkSession, root: str, batch_id: int) -> bool:
    newest = latest_version(spark, root)
    return newest is not None and newest >= _batch_version(batch_id)


def _previous(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    return read_published(spark, root, table) if latest_version(spark, root) is not None else None


def run_stream(stream: DataFrame, handler, checkpoint_dir: str) -> None:
    """Runs ``handler`` over all files available now, then stops."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# --- sales per city -------------------------------------------------------


def city_totals_handler(result_root: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if _already_applied(spark, result_root, batch_id):
            return
        lines = uncounted_lines(batch, batch_id, result_root)
        update = lines.groupBy("city").agg(F.count(F.lit(1)).alias("lines"), F.sum("total_amount").alias("total_amount"))
        previous = _previous(spark, result_root, "sales_by_city")
        if previous is not None:
            update = previous.unionByName(update).groupBy("city").agg(
                F.sum("lines").alias("lines"), F.sum("total_amount").alias("total_amount")
            )
        publisher = Publisher(spark, result_root, version=_batch_version(batch_id))
        publisher.write("sales_by_city", update.coalesce(1))
        publisher.commit()

    return handle


def stream_sales_by_city(spark: SparkSession, source_dir: str, result_root: str, checkpoint_dir: str, files_per_batch: int | None = 64) -> DataFrame:
    """Running purchases and amount per city; returns the table after the last batch."""
    run_stream(export_stream(spark, source_dir, files_per_batch), city_totals_handler(result_root), checkpoint_dir)
    return read_published(spark, result_root, "sales_by_city")


# --- daily sales behind a watermark on the purchase date ------------------


def daily_watermark_handler(result_root: str, delay_days: int = 7):
    """Drops lines older than the watermark of their export file, aggregates the rest.

    The watermark of an export file is the latest purchase date among the
    valid lines of all earlier files, minus ``delay_days``; a line whose
    purchase date is before it is dropped.  The published state keeps the
    latest purchase date of each export day, so the result does not depend on
    how the files of a day are spread over batches.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if _already_applied(spark, result_root, batch_id):
            return
        lines = uncounted_lines(batch, batch_id, result_root)
        state = lines.groupBy("export_date").agg(F.max("transaction_date").alias("latest"))
        previous = _previous(spark, result_root, "state")
        if previous is not None:
            state = previous.unionByName(state).groupBy("export_date").agg(F.max("latest").alias("latest"))
        earlier = Window.orderBy("export_date").rowsBetween(Window.unboundedPreceding, -1)
        watermark = F.date_sub(F.max("latest").over(earlier), delay_days)
        marks = state.select(F.col("export_date").alias("_e"), watermark.alias("_watermark"))  # one row per export day
        tagged = lines.join(F.broadcast(marks), F.col("export_date") == F.col("_e"))
        late = F.coalesce(F.col("transaction_date") < F.col("_watermark"), F.lit(False))
        tagged = tagged.withColumn("_late", late).cache()
        try:
            kept = tagged.where(~F.col("_late")).groupBy("transaction_date").agg(
                F.count(F.lit(1)).alias("lines"), F.sum("total_amount").alias("total_amount")
            )
            dropped = tagged.groupBy("export_date").agg(F.count_if(F.col("_late")).alias("dropped_lines"))
            previous = _previous(spark, result_root, "daily_sales")
            if previous is not None:
                kept = previous.unionByName(kept).groupBy("transaction_date").agg(
                    F.sum("lines").alias("lines"), F.sum("total_amount").alias("total_amount")
                )
            prev_dropped = _previous(spark, result_root, "dropped_late")
            if prev_dropped is not None:
                dropped = prev_dropped.unionByName(dropped).groupBy("export_date").agg(F.sum("dropped_lines").alias("dropped_lines"))
            publisher = Publisher(spark, result_root, version=_batch_version(batch_id))
            publisher.write("daily_sales", kept.coalesce(1))
            publisher.write("dropped_late", dropped.coalesce(1))
            publisher.write("state", state.coalesce(1))
            publisher.commit()
        finally:
            tagged.unpersist()

    return handle


def stream_daily_sales(spark: SparkSession, source_dir: str, result_root: str, checkpoint_dir: str, files_per_batch: int | None = 64) -> DataFrame:
    """Daily sales by purchase date with late lines dropped; returns the final table."""
    run_stream(export_stream(spark, source_dir, files_per_batch), daily_watermark_handler(result_root), checkpoint_dir)
    return read_published(spark, result_root, "daily_sales")


def dropped_late_lines(spark: SparkSession, result_root: str) -> DataFrame:
    """Lines dropped as too late, per export date."""
    return read_published(spark, result_root, "dropped_late")


# --- newest version of every transaction ----------------------------------


def latest_handler(table_root: str, compact_every: int = 1):
    """Upserts each batch by ``transaction_id``.

    Every ``compact_every`` batches the table is written anew: the newest
    line per transaction over the last written table, the deltas since and
    the batch itself.  The other batches write only their own newest lines, as
    partition ``batch=<id>`` of a delta table that readers merge.
    A line replaces a stored row only when it is later in export order,
    which the newest-line rule guarantees in any order of application.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if _already_applied(spark, table_root, batch_id):
            return
        lines = batch.select(*STAGED_COLUMNS)
        publisher = Publisher(spark, table_root, version=_batch_version(batch_id))
        if (batch_id + 1) % compact_every == 0:
            stored = _table_parts(spark, table_root, upto=batch_id - 1)
            publisher.write("current_purchases", latest_versions(reduce(DataFrame.unionByName, stored, lines)))
        else:
            (
                latest_versions(lines).withColumn("batch", F.lit(batch_id))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("batch")
                .parquet(f"{table_root}/deltas")
            )
        publisher.commit()

    return handle


def _table_parts(spark: SparkSession, table_root: str, upto: int | None = None) -> list[DataFrame]:
    """The last written table, if any, and the deltas after it (up to batch ``upto``), if there are any."""
    base_version = latest_version(spark, table_root, "current_purchases")
    base_batch = int(base_version) if base_version is not None else -1
    parts = []
    if base_version is not None:
        parts.append(read_published(spark, table_root, "current_purchases").select(*STAGED_COLUMNS))
    try:
        deltas = spark.read.parquet(f"{table_root}/deltas")
    except AnalysisException:
        return parts
    wanted = F.col("batch") > base_batch
    if upto is not None:
        wanted = wanted & (F.col("batch") <= upto)
    return [*parts, deltas.where(wanted).select(*STAGED_COLUMNS)]


def current_table(spark: SparkSession, table_root: str, upto: int | None = None) -> DataFrame:
    """The upserted table: newest line per transaction over the last written table and later deltas."""
    parts = _table_parts(spark, table_root, upto)
    if not parts:
        return type_lines(spark.createDataFrame([], EXPORT_SCHEMA)).where(F.lit(False))
    if len(parts) == 1 and latest_version(spark, table_root, "current_purchases") is not None:
        return parts[0]  # each transaction is there once already
    return latest_versions(reduce(DataFrame.unionByName, parts))


def stream_latest_purchases(spark: SparkSession, source_dir: str, table_root: str, checkpoint_dir: str, files_per_batch: int | None = 64) -> DataFrame:
    """Streaming upsert of the newest valid line per transaction; returns the final table."""
    run_stream(export_stream(spark, source_dir, files_per_batch), latest_handler(table_root), checkpoint_dir)
    return current_table(spark, table_root)
