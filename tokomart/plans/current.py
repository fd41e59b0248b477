"""Current purchases: the newest valid version of each transaction.

Re-sent transactions replace their earlier lines.  Analytics read the
current purchases; this module builds and maintains that table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tokomart.operators.lines import type_lines
from tokomart.operators.versions import current_purchases, latest_versions
from tokomart.plans.staging import STAGED_LINES_SQL
from tokomart.schema import STAGED_COLUMNS
from tokomart.session import run_folder
from tokomart.sources.export import read_export
from tokomart.sources.publish import Publisher, latest_version, read_published


def read_current(spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Current purchases computed from the export in ``data_dir``, narrowed to ``columns``."""
    needed = list(columns) if columns is not None else None
    return current_purchases(read_export(spark, data_dir), needed)


def upsert_current(current: DataFrame, new_lines: DataFrame) -> DataFrame:
    """Applies typed export lines to a current table keyed by ``transaction_id``.

    A line replaces the stored row only when it comes later in export
    order; the stored rows carry their ``export_date`` and ``line_no``, so
    this is the same newest-line rule applied to the union.
    """
    return latest_versions(current.select(*STAGED_COLUMNS).unionByName(new_lines.select(*STAGED_COLUMNS)))


def latest_purchase_version(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Upserts the export into the current-purchases table and returns the table.

    With an existing table under ``table_root`` the export is applied to
    it; otherwise the table is built from the export alone.
    """
    root = table_root or run_folder(spark, "current_purchases")
    lines = type_lines(read_export(spark, data_dir))
    if table_root and latest_version(spark, root) is not None:
        table = upsert_current(read_published(spark, root, "current_purchases"), lines)
    else:
        table = latest_versions(lines)
    publisher = Publisher(spark, root)
    written = publisher.write("current_purchases", table)
    publisher.commit()
    return written


LATEST_PURCHASE_VERSION_SQL = STAGED_LINES_SQL + "SELECT * EXCLUDE (raw_date) FROM cur"
