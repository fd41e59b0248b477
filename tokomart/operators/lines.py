"""Export lines: one typed row per line, validity and export order.

A *line* is one ``line_no``; an export file that arrived twice delivers
the same lines again, identical in every column, and such copies count
once.  *Export order* is ``export_date``, then ``line_no``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokomart.functions.dates import strict_date
from tokomart.functions.text import null_missing
from tokomart.schema import STAGED_COLUMNS, TEXT_COLUMNS


def export_order() -> Column:
    """A sortable key for export order: ``(export_date, line_no)``."""
    return F.struct(F.col("export_date"), F.col("line_no"))


def type_lines(raw: DataFrame, keep_raw_date: bool = False) -> DataFrame:
    """Types the source fields of export rows.

    Missing-value tokens become null and other text stays verbatim; the date
    text becomes a date when it is a valid ``YYYY-M-D`` calendar date and
    null otherwise.  With ``keep_raw_date`` the exported text is kept as
    ``raw_date``.
    """
    cols = []
    for name in [c for c in STAGED_COLUMNS if c in raw.columns]:
        if name in TEXT_COLUMNS:
            cols.append(null_missing(name).alias(name))
        elif name == "transaction_date":
            cols.append(strict_date(name).alias(name))
        else:
            cols.append(F.col(name))
    if keep_raw_date and "transaction_date" in raw.columns:
        cols.append(F.col("transaction_date").alias("raw_date"))
    return raw.select(*cols)


def distinct_lines(raw: DataFrame, in_order: bool = False) -> DataFrame:
    """One row per ``line_no``.

    Rows sharing a line number are identical copies, so dropping duplicate
    rows is the same as keeping one row per line number, and it plans as a
    hash aggregation (keeping the first row per line number would need a
    sort-based one, since text values cannot live in a hash buffer).

    Few lines have copies, so a first pass before the shuffle would hold
    nearly every row of an input split in memory and drop hardly any: the
    rows are shuffled by line number first and compared once.  With
    ``in_order`` that one shuffle also puts the lines in export order.
    """
    if in_order:
        return raw.repartitionByRange("export_date", "line_no").distinct().sortWithinPartitions("export_date", "line_no")
    return raw.repartition("line_no").distinct()


def staged_lines(raw: DataFrame, keep_raw_date: bool = False, columns: Sequence[str] | None = None) -> DataFrame:
    """One typed row per export line (the staged export).

    With ``columns``, only those columns (and ``line_no``) are kept before
    the de-duplication, so its shuffle carries only what the caller uses;
    copies of a line are identical, so the projection is still one row per
    line.
    """
    if columns is not None:
        raw = raw.select(*[c for c in STAGED_COLUMNS if c in set(columns) | {"line_no"}])
    return type_lines(distinct_lines(raw), keep_raw_date)


def valid_lines(staged: DataFrame) -> DataFrame:
    """Lines whose date is valid; the others are quarantined by the mart jobs."""
    return staged.where(F.col("transaction_date").isNotNull())
