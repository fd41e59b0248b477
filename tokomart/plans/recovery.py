"""Mending the current purchases: withdrawing faulty exports and repairing dates.

Both jobs work on the transactions they concern, not on the whole history:
the few affected transaction ids prune the export before its lines are
shuffled.  The stored table is then published as a new version together
with the report of what changed, so readers never see one without the other.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tokomart.functions import strict_date
from tokomart.operators.lines import export_order, staged_lines, type_lines, valid_lines
from tokomart.operators.lookup import join_small
from tokomart.operators.versions import latest_versions
from tokomart.plans.current import latest_purchase_version, upsert_current
from tokomart.plans.staging import STAGED_LINES_SQL, quarantined
from tokomart.schema import STAGED_COLUMNS
from tokomart.session import run_folder
from tokomart.sources.export import read_export
from tokomart.sources.publish import Publisher, latest_version, read_published

# The export files withdrawn by default: two weeks of faulty exports.
WITHDRAWN_FROM = dt.date(2025, 4, 7)
WITHDRAWN_TO = dt.date(2025, 4, 20)


def rollback_changes(lines: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """What withdrawing the exports of ``first`` to ``last`` does to each transaction.

    ``lines`` are typed export lines, copies allowed.  One row per transaction
    whose newest valid line is withdrawn: ``restored`` with its newest line
    from the other exports, or ``removed`` with nulls if it has none.
    """
    valid = valid_lines(lines)
    withdrawn = F.col("export_date").between(F.lit(first), F.lit(last))
    concerned = valid.where(withdrawn).select("transaction_id").distinct()
    carried = F.struct(*[F.col(c) for c in STAGED_COLUMNS if c != "transaction_id"])
    versions = join_small(valid, concerned, ["transaction_id"], how="left_semi").groupBy("transaction_id").agg(
        F.max(export_order()).alias("_newest"),
        F.max_by(carried, F.when(~withdrawn, export_order())).alias("_kept"),
    )
    return versions.where(F.col("_newest.export_date").between(F.lit(first), F.lit(last))).select(
        "transaction_id",
        F.when(F.col("_kept").isNull(), "removed").otherwise("restored").alias("action"),
        F.col("_newest.line_no").alias("withdrawn_line"),
        "_kept.*",
    )


def apply_rollback(current: DataFrame, changes: DataFrame) -> DataFrame:
    """``current`` with every changed transaction restored or removed; a second time changes nothing."""
    untouched = current.join(changes.select("transaction_id"), "transaction_id", "left_anti")
    restored = changes.where(F.col("action") == "restored")
    return untouched.select(*STAGED_COLUMNS).unionByName(restored.select(*STAGED_COLUMNS))


def export_rollback(
    spark: SparkSession,
    data_dir: str,
    first: dt.date = WITHDRAWN_FROM,
    last: dt.date = WITHDRAWN_TO,
    table_root: str | None = None,
) -> DataFrame:
    """Takes the exports of ``first`` to ``last`` back out of the stored current purchases.

    The table under ``table_root`` is built from the export if there is none
    yet.  Returns the changes, which are published with the new table.
    """
    root = table_root or run_folder(spark, "rollback")
    if latest_version(spark, root, "current_purchases") is None:
        latest_purchase_version(spark, data_dir, root)
    publisher = Publisher(spark, root)
    changes = publisher.write("rollback", rollback_changes(type_lines(read_export(spark, data_dir)), first, last))
    publisher.write("current_purchases", apply_rollback(read_published(spark, root, "current_purchases"), changes))
    publisher.commit()
    return changes


def repaired_date(text: Column | str) -> Column:
    """The date of text that has a time of day, or the form ``DD/MM/YYYY`` or ``YYYYMMDD``; else null.

    The whole text must have the form and name a real date; nothing is trimmed.
    """
    text = F.col(text) if isinstance(text, str) else text
    with_time = text.rlike(r"^[0-9-]+ ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z")
    return F.coalesce(
        F.when(with_time, strict_date(F.substring_index(text, " ", 1))),
        F.when(text.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"), F.try_to_date(text, "dd/MM/yyyy")),
        F.when(text.rlike(r"^[0-9]{8}\z"), F.try_to_date(text, "yyyyMMdd")),
    )


def with_repaired_dates(lines: DataFrame) -> DataFrame:
    """Typed lines (with ``raw_date``) whose date is read in any known form."""
    return lines.withColumn("transaction_date", F.coalesce("transaction_date", repaired_date("raw_date")))


def repair_outcomes(bad: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per line of ``bad`` with its repaired date and what becomes of it.

    ``bad`` holds quarantined lines (``line_no``, ``transaction_id``,
    ``export_date``, ``raw_date``), ``lines`` all typed lines with
    ``raw_date``.  A repaired line is ``loaded`` if it is the newest line of
    its transaction with a readable date, else ``superseded``.
    """
    bad = bad.withColumn("repaired_date", repaired_date("raw_date"))
    concerned = bad.where(F.col("repaired_date").isNotNull()).select("transaction_id").distinct()
    readable = valid_lines(with_repaired_dates(lines.select("transaction_id", "transaction_date", "raw_date", "export_date", "line_no")))
    newest = (
        join_small(readable, concerned, ["transaction_id"], how="left_semi")
        .groupBy("transaction_id")
        .agg(F.max(export_order()).alias("_newest"))
    )
    outcome = (
        F.when(F.col("repaired_date").isNull(), "unreadable")
        .when(export_order() < F.col("_newest"), "superseded")
        .otherwise("loaded")
    )
    return bad.join(newest, "transaction_id", "left").select(
        "line_no", "transaction_id", "raw_date", "repaired_date", outcome.alias("outcome")
    )


def recover_quarantined(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Loads the repairable lines of the quarantine under ``root`` into the current purchases there.

    ``lines`` are all typed export lines with ``raw_date``, one row per line.
    Lines that are repaired leave the quarantine in the same publish, so a
    second run loads nothing.  Returns the outcome of each quarantined line.
    """
    quarantine = read_published(spark, root, "quarantine")
    publisher = Publisher(spark, root)
    is_bad = F.col("reason") == "bad_date"
    outcomes = publisher.write("recovery", repair_outcomes(quarantine.where(is_bad), lines))
    loaded = outcomes.where(F.col("outcome") == "loaded").select("line_no")
    repaired = join_small(lines.where(F.col("transaction_date").isNull()), loaded, ["line_no"], how="left_semi")
    current = read_published(spark, root, "current_purchases")
    publisher.write("current_purchases", upsert_current(current, with_repaired_dates(repaired)))
    readable = outcomes.where(F.col("outcome") != "unreadable").select("line_no", F.lit("bad_date").alias("reason"))
    publisher.write("quarantine", quarantine.join(readable, ["line_no", "reason"], "left_anti"))
    publisher.commit()
    return outcomes


def quarantine_recovery(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Repairs quarantined export lines whose date has another readable form, and loads them.

    Without stored tables under ``root``, the quarantine and the current
    purchases are first built from the export.
    """
    root = root or run_folder(spark, "recovery")
    lines = staged_lines(read_export(spark, data_dir), keep_raw_date=True)
    if latest_version(spark, root, "quarantine") is None:
        publisher = Publisher(spark, root)
        publisher.write("quarantine", quarantined(lines))
        publisher.write("current_purchases", latest_versions(type_lines(read_export(spark, data_dir))))
        publisher.commit()
    return recover_quarantined(spark, lines, root)


# DuckDB statements over a ``purchases`` view.
EXPORT_ROLLBACK_SQL = STAGED_LINES_SQL + f"""
, kept AS (
  SELECT * FROM valid WHERE export_date NOT BETWEEN DATE '{WITHDRAWN_FROM}' AND DATE '{WITHDRAWN_TO}'
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY export_date DESC, line_no DESC) = 1
)
SELECT cur.transaction_id, CASE WHEN kept.line_no IS NULL THEN 'removed' ELSE 'restored' END AS action,
       cur.line_no AS withdrawn_line, kept.* EXCLUDE (transaction_id, raw_date)
FROM cur LEFT JOIN kept ON cur.transaction_id = kept.transaction_id
WHERE cur.export_date BETWEEN DATE '{WITHDRAWN_FROM}' AND DATE '{WITHDRAWN_TO}'
"""

_REPAIRED_LINES_SQL = r"""
, repaired AS (
  SELECT *, CASE
    WHEN regexp_full_match(raw_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
      THEN CAST(try_strptime(split_part(raw_date, ' ', 1), '%Y-%m-%d') AS DATE)
    WHEN regexp_full_match(raw_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(raw_date, '%d/%m/%Y') AS DATE)
    WHEN regexp_full_match(raw_date, '[0-9]{8}') THEN CAST(try_strptime(raw_date, '%Y%m%d') AS DATE)
    END AS repaired_date
  FROM staged
), newest AS (
  SELECT transaction_id, MAX((export_date, line_no)) AS last_line FROM repaired
  WHERE transaction_date IS NOT NULL OR repaired_date IS NOT NULL GROUP BY 1
)
"""
QUARANTINE_RECOVERY_SQL = STAGED_LINES_SQL + _REPAIRED_LINES_SQL + """
SELECT line_no, transaction_id, raw_date, repaired_date,
       CASE WHEN repaired_date IS NULL THEN 'unreadable' WHEN (export_date, line_no) < last_line THEN 'superseded'
            ELSE 'loaded' END AS outcome
FROM repaired LEFT JOIN newest USING (transaction_id) WHERE transaction_date IS NULL
"""
