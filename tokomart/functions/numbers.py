"""Numeric rounding, buckets and display labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: Column | str, places: int = 2) -> Column:
    """Scales by ``10**places`` in double precision, rounds ties to even, scales back.

    ``75.125`` gives ``75.12``; ``F.round`` would give 75.13.
    """
    scale = float(10**places)
    return F.rint(_col(c) * scale) / scale


def magnitude_bucket(c: Column | str) -> Column:
    """Largest power of ten not above the value; 0 for values below 1 (negatives too)."""
    c = _col(c)
    exponent = F.floor(F.log10(c))
    bucket = F.pow(F.lit(10.0), exponent)
    # log10 is inexact near powers of ten: step to the right neighbour.
    bucket = F.when(bucket * 10.0 <= c, bucket * 10.0).when(bucket > c, bucket / 10.0).otherwise(bucket)
    return F.when(c.isNull(), None).when(c < 1.0, F.lit(0.0)).otherwise(bucket)


def record_label(city: Column | str, day: Column | str, amount: Column | str) -> Column:
    """Display text ``<city> - <YYYY-MM-DD> - Rp<amount with two decimals>``."""
    return F.concat(
        _col(city),
        F.lit(" - "),
        F.date_format(_col(day), "yyyy-MM-dd"),
        F.lit(" - Rp"),
        F.format_string("%.2f", _col(amount)),
    )
