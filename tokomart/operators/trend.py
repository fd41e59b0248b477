"""Least-squares trend lines over monthly totals.

The time axis of the trend is ``x = year + (month - 1) / 12`` (currency per
year).  The fit runs on the exact integer month index ``year * 12 + month - 1``
(``= 12 x``) and is rescaled, which gives the same line with less rounding
error; fitted values are computed around the means for the same reason.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _fit_columns(y: str, idx: str, over=None) -> dict:
    def agg(c):
        return c.over(over) if over is not None else c

    n = agg(F.count(F.col(y)))
    slope_idx = F.when(n == 1, F.lit(0.0)).otherwise(agg(F.regr_slope(F.col(y), F.col(idx))))
    return {"n": n, "slope_idx": slope_idx, "mean_y": agg(F.avg(F.col(y))), "mean_idx": agg(F.avg(F.col(idx).cast("double")))}


def trend_coefficients(monthly: DataFrame, y: str, month_idx: str, by: Sequence[str] = ()) -> DataFrame:
    """One row per group: ``slope`` (per year), ``intercept`` (at x = 0) and ``months``.

    With a single month the line is flat through it; an empty input gives a
    row with ``months`` 0 and null coefficients when ``by`` is empty.
    """
    cols = _fit_columns(y, month_idx)
    grouped = monthly.groupBy(*by) if by else monthly.groupBy()
    fit = grouped.agg(
        cols["slope_idx"].alias("_s"), cols["mean_y"].alias("_my"), cols["mean_idx"].alias("_mi"), cols["n"].alias("months")
    )
    return fit.select(
        *by,
        (F.col("_s") * 12.0).alias("slope"),
        (F.col("_my") - F.col("_s") * F.col("_mi")).alias("intercept"),
        F.col("months"),
    )


def with_trend(monthly: DataFrame, y: str, month_idx: str, by: Sequence[str] = ()) -> DataFrame:
    """Adds ``slope`` (per year) and ``predicted`` to each monthly row.

    Uses window aggregates over the small monthly table; nothing is
    collected to the driver.
    """
    w = Window.partitionBy(*by) if by else Window.partitionBy()
    cols = _fit_columns(y, month_idx, over=w)
    out = monthly.withColumns({"_s": cols["slope_idx"], "_my": cols["mean_y"], "_mi": cols["mean_idx"]})
    out = out.withColumns(
        {
            "slope": F.col("_s") * 12.0,
            "predicted": F.col("_my") + F.col("_s") * (F.col(month_idx) - F.col("_mi")),
        }
    )
    return out.drop("_s", "_my", "_mi")

