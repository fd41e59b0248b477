"""Rules that read the free-text delivery estimate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Delivery speed categories: checked in order against the lower-cased text;
# the first rule whose substring occurs wins.  Cepat = fast, Sedang = medium,
# Lambat = slow, minggu = week.
DELIVERY_RULES = (
    ("1", "Cepat"),
    ("2", "Sedang"),
    ("3", "Sedang"),
    ("4", "Lambat"),
    ("5", "Lambat"),
    ("minggu", "Lambat"),
)
# Category for text no rule matches, and for missing text.
UNKNOWN_CATEGORY = "Tidak Diketahui"


def delivery_category(c: Column | str, rules: Sequence[tuple[str, str]] = DELIVERY_RULES) -> Column:
    """Speed category of a delivery estimate by substring rules.

    The rules are data so that a caller can supply better ones; the default
    keeps the historical behaviour, where ``10 days`` is fast because it
    contains ``1``.
    """
    text = F.lower(F.col(c) if isinstance(c, str) else c)
    expr = None
    for needle, label in rules:
        cond = text.contains(needle)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(UNKNOWN_CATEGORY) if expr is not None else F.lit(UNKNOWN_CATEGORY)


def delivery_days(c: Column | str) -> Column:
    """The first run of ASCII digits as a number of days; null when there is none."""
    digits = F.regexp_extract(F.col(c) if isinstance(c, str) else c, "([0-9]+)", 1)
    return F.when(digits != "", digits.try_cast("double"))
