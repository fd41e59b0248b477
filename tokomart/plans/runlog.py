"""The run log of the scheduled jobs.

Each run appends one row: job, scheduled day, start and end time, status and,
for succeeded runs, ``committed_through`` (the last export date processed).
A job's *mark* is the latest ``committed_through`` of its succeeded runs;
failed and running runs never move it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("job", T.StringType()),
        T.StructField("scheduled_for", T.DateType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("finished_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("committed_through", T.DateType()),
    ]
)


def read_log(spark: SparkSession, log_root: str) -> DataFrame:
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(log_root)
    except AnalysisException as error:  # a missing log has no runs yet
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LOG_SCHEMA)


def seed_log(spark: SparkSession, log_root: str, history: DataFrame) -> None:
    """Starts a log at ``log_root`` from earlier runs (e.g. a copy of another log)."""
    history.select(*[F.col(f.name).cast(f.dataType) for f in LOG_SCHEMA.fields]).write.mode("append").parquet(log_root)


def job_mark(log: DataFrame, job: str) -> dt.date | None:
    """The committed mark of ``job``: one small aggregate over the log."""
    row = log.where((F.col("job") == job) & (F.col("status") == "succeeded")).agg(F.max("committed_through")).first()
    return row[0] if row else None


def append_run(
    spark: SparkSession,
    log_root: str,
    job: str,
    status: str,
    started_at: dt.datetime,
    committed_through: dt.date | None,
    scheduled_for: dt.date | None = None,
) -> None:
    """Appends one run row; run ids increase with each appended run."""
    log = read_log(spark, log_root)
    last = log.agg(F.max("run_id")).first()[0]
    run_id = (last or 0) + 1
    finished = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None) if status != "running" else None
    row = [(run_id, job, scheduled_for or started_at.date(), started_at, finished, status, committed_through)]
    spark.createDataFrame(row, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(log_root)
