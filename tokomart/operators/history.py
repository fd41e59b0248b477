"""Versions of re-sent transactions with the days on which each was valid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tokomart.schema import SOURCE_COLUMNS

#: Columns in which a new version differs from the one before it.
VERSION_COLUMNS = SOURCE_COLUMNS[1:]


def version_intervals(typed: DataFrame, columns: tuple[str, ...] = VERSION_COLUMNS) -> DataFrame:
    """``transaction_id, version, valid_from, valid_to`` and ``columns`` of every version.

    ``typed`` holds typed export lines; those without a date don't count.  Of a
    transaction's lines in one export file only the last does.  A version begins
    with a line that differs from the one before it in any of ``columns``; it
    is valid from that line's export date up to the day before the next
    version, and the last one has no ``valid_to``.

    A transaction has one counted line per export day at most, so the window
    over its lines stays small even if it is re-sent every day.
    """
    valid = typed.where(F.col("transaction_date").isNotNull())
    row = F.struct(*[F.col(c) for c in columns])
    daily = valid.groupBy("transaction_id", "export_date").agg(F.max_by(row, "line_no").alias("row"))
    order = Window.partitionBy("transaction_id").orderBy("export_date")
    changed = daily.withColumn("before", F.lag("row").over(order)).where(~F.col("row").eqNullSafe(F.col("before")))
    return changed.select(
        "transaction_id",
        F.row_number().over(order).alias("version"),
        F.col("export_date").alias("valid_from"),
        F.date_sub(F.lead("export_date").over(order), 1).alias("valid_to"),
        *[F.col("row")[c].alias(c) for c in columns],
    )


def valid_on(versions: DataFrame, day: Column) -> DataFrame:
    """The versions that were valid on ``day``: the purchases as known then."""
    return versions.where((F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (F.col("valid_to") >= day)))


def monthly_restatements(versions: DataFrame, last_month: Column) -> DataFrame:
    """Each month's purchases and sales as known at the end of every month since.

    Every version puts its amount into its month when it begins and takes it out when the
    next one begins.  These signed changes are summed per month of purchase and
    month of change, and running sums over that small table give the figures,
    so no earlier state is computed again.  Amounts are summed as decimals:
    what was put in comes out without a rest.

    Returns ``year_month, as_of, purchases, total_amount, change`` up to the
    month of ``last_month``, without months that had no purchase known.
    """
    amount = F.col("total_amount").cast("decimal(30,6)")
    counted = F.col("total_amount").isNotNull().cast("int")

    def changed(since: Column, sign: int) -> Column:
        return F.struct(F.last_day(since).alias("as_of"), F.lit(sign).alias("n"), (sign * counted).alias("amounts"), (sign * amount).alias("amount"))

    put, out = changed(F.col("valid_from"), 1), changed(F.date_add("valid_to", 1), -1)
    month = F.date_format("transaction_date", "yyyy-MM").alias("year_month")
    changes = versions.select(month, F.explode(F.array(put, out)).alias("change")).select("year_month", "change.*").where("as_of is not null")
    changes = changes.groupBy("year_month", "as_of").agg(F.sum("n").alias("n"), F.sum("amounts").alias("amounts"), F.sum("amount").alias("amount"))
    # months without a change repeat the figures of the one before
    by_month = Window.partitionBy("year_month").orderBy("as_of")
    until = F.coalesce(F.add_months(F.lead("as_of").over(by_month), -1), last_month)
    so_far = [F.sum(F.coalesce(c, F.lit(0))).over(by_month).alias(c) for c in ("n", "amounts", "amount")]
    changes = changes.select("year_month", F.trunc("as_of", "month").alias("first"), F.trunc(until, "month").alias("last"), *so_far)
    steps = changes.withColumn("as_of", F.explode(F.sequence("first", "last", F.expr("interval 1 month"))))
    total = F.when(F.col("amounts") > 0, F.col("amount").cast("double"))
    known = steps.where("n > 0").select("year_month", F.last_day("as_of").alias("as_of"), F.col("n").alias("purchases"), total.alias("total_amount"))
    follows = F.lag("as_of").over(by_month) == F.last_day(F.add_months("as_of", -1))
    change = F.when(follows, F.round(F.col("total_amount") - F.lag("total_amount").over(by_month), 2))
    return known.withColumn("change", change)
