"""Resuming the sales mart from the run log instead of rebuilding it.

Layout under the mart root:

* ``dims``       - the four sales dimensions, a committed version per run.
* ``fact_sales`` - facts partitioned by ``export_date``.

A run reads the job's committed mark from the log, processes only export
files after it, adds new dimension values (first-appearance keys of values
first seen in those files, which a full rebuild would give them too, as
earlier files do not hold them), and overwrites exactly the fact partitions
of the processed export dates.  Re-running after a stop therefore rewrites
the same partitions instead of adding rows twice; the log row is appended
last, so an interrupted run is simply repeated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokomart.operators import dimensions as dims
from tokomart.operators.lines import valid_lines
from tokomart.operators.lookup import attach_key
from tokomart.functions import date_key
from tokomart.plans.marts import SALES_MART_SQL
from tokomart.plans.runlog import append_run, job_mark, read_log, seed_log
from tokomart.plans.staging import stage_for_run
from tokomart.schema import FACT_SALES_COLUMNS
from tokomart.session import run_folder
from tokomart.sources.export import read_export, read_table
from tokomart.sources.publish import Publisher, latest_version, read_published

SALES_DIMENSIONS = {
    "dim_date": (dims.dim_date, "transaction_date"),
    "dim_customer": (dims.dim_customer, "customer_id"),
    "dim_product": (dims.dim_product, "product_id"),
    "dim_city": (dims.dim_city, "city"),
}


def published_dimensions(spark: SparkSession, mart_root: str) -> dict[str, DataFrame] | None:
    if latest_version(spark, f"{mart_root}/dims") is None:
        return None
    return {name: read_published(spark, f"{mart_root}/dims", name) for name in SALES_DIMENSIONS}


def append_lines(spark: SparkSession, valid: DataFrame, mart_root: str) -> None:
    """Adds ``valid`` lines to the facts and their new values to the dimensions.

    The dimensions are committed last: after a stop in between, the next run
    still finds them missing and writes the same facts again.
    """
    current = published_dimensions(spark, mart_root)
    publisher = Publisher(spark, f"{mart_root}/dims")
    out = {}
    for name, (build, value) in SALES_DIMENSIONS.items():
        fresh = build(valid)
        if current is not None:
            old = current[name]
            known = old.select(F.col(value).alias("_known"))
            fresh = fresh.join(known, fresh[value].eqNullSafe(known["_known"]), "left_anti")
            fresh = old.unionByName(fresh.select(*old.columns))
        out[name] = publisher.write(name, fresh)
    write_facts(valid, out["dim_city"], mart_root)
    publisher.commit()


def write_facts(valid: DataFrame, dim_city: DataFrame, mart_root: str) -> None:
    """Overwrites the fact partitions of the export dates in ``valid``."""
    facts = attach_key(valid.withColumn("date_id", date_key("transaction_date")), dim_city, F.col("city"), "city", "city_id")
    # Range partitioning keeps tasks balanced (a large export day is split
    # over several tasks) while each task writes only a few day partitions.
    facts = facts.repartitionByRange("export_date", "line_no")
    (
        facts.select(*FACT_SALES_COLUMNS, "export_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("export_date")
        .parquet(f"{mart_root}/fact_sales")
    )


def resume_sales_mart(spark: SparkSession, raw: DataFrame, mart_root: str, log_root: str, job: str = "sales_mart") -> DataFrame:
    """Processes the export files after the job's mark; returns the facts of this run."""
    mark = job_mark(read_log(spark, log_root), job)
    export_date = F.col("export_date")
    if mark is not None and published_dimensions(spark, mart_root) is None:
        # The committed state is missing: restore it from the exports up to the mark.
        done = valid_lines(stage_for_run(spark, raw.where(export_date <= F.lit(mark))))
        append_lines(spark, done, mart_root)
    todo = raw if mark is None else raw.where(export_date > F.lit(mark))
    started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    try:
        staged = stage_for_run(spark, todo)
        through = staged.agg(F.max("export_date")).first()[0] or mark
        if through != mark or mark is None:
            append_lines(spark, valid_lines(staged), mart_root)
    except Exception:
        append_run(spark, log_root, job, "failed", started, None)
        raise
    append_run(spark, log_root, job, "succeeded", started, through)
    facts = spark.read.parquet(f"{mart_root}/fact_sales")
    if mark is not None:
        facts = facts.where(export_date > F.lit(mark))
    return facts.select(*FACT_SALES_COLUMNS)


def sales_mart_incremental(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Resumes the sales mart after the last committed run logged for ``sales_mart``."""
    root = root or run_folder(spark, "sales_mart_incremental")
    log_root = f"{root}/load_log"
    if read_log(spark, log_root).isEmpty():
        seed_log(spark, log_root, read_table(spark, data_dir, "load_log"))
    return resume_sales_mart(spark, read_export(spark, data_dir), f"{root}/sales_mart", log_root)


def published_sales_mart(spark: SparkSession, mart_root: str) -> dict[str, DataFrame]:
    """The tables of an incrementally maintained sales mart."""
    tables = published_dimensions(spark, mart_root) or {}
    tables["fact_sales"] = spark.read.parquet(f"{mart_root}/fact_sales").select(*FACT_SALES_COLUMNS)
    return tables



# DuckDB statement: the facts of the export files after the sales mart's mark.
_MARK_SQL = "(SELECT MAX(committed_through) FROM load_log WHERE job = 'sales_mart' AND status = 'succeeded')"
SALES_MART_INCREMENTAL_SQL = SALES_MART_SQL.rstrip() + f"\nWHERE {_MARK_SQL} IS NULL OR f.export_date > {_MARK_SQL}\n"
