"""Current versions of re-sent transactions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokomart.operators.lines import export_order, type_lines
from tokomart.schema import STAGED_COLUMNS


def latest_versions(typed: DataFrame, columns: Sequence[str] | None = None, key: str = "transaction_id") -> DataFrame:
    """Keeps, per ``key``, the valid line that comes last in export order.

    ``typed`` holds typed export rows.  Repeated copies of a line may be
    present: copies are identical, so they cannot change the result and no
    separate de-duplication (with its extra shuffle) is needed.  The work is
    one aggregation on the key.  Keys are nearly unique, so a partial step
    before the shuffle would sort all rows and merge hardly any: the rows are
    shuffled first and sorted once.  ``columns``
    limits the carried columns so that a narrow report reads only what it
    uses; the default carries every staged column.
    """
    wanted = list(columns) if columns is not None else [c for c in STAGED_COLUMNS if c in typed.columns]
    carried = [c for c in wanted if c != key]
    newest = (
        typed.where(F.col("transaction_date").isNotNull())
        .repartition(key)
        .groupBy(key)
        .agg(F.max_by(F.struct(*[F.col(c) for c in carried]), export_order()).alias("_row"))
    )
    return newest.select(F.col(key), *[F.col(f"_row.{c}").alias(c) for c in carried])


def current_purchases(raw: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Current purchases: each transaction's newest valid export line, typed."""
    return latest_versions(type_lines(raw), columns)
