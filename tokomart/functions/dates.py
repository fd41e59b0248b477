"""Date parsing, keys and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A date text is four digits, '-', one or two digits, '-', one or two digits.
DATE_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
DATE_FORMAT = "yyyy-M-d"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date_lenient(c: Column | str, fmt: str = DATE_FORMAT) -> Column:
    """Parses a date; text that does not parse becomes null."""
    return F.try_to_date(_col(c), fmt)


def strict_date(c: Column | str) -> Column:
    """Parses ``YYYY-M-D`` text naming a real calendar date, else null.

    The whole text must match (no time of day, no other separators), and
    impossible dates such as ``2024-02-30`` are rejected.
    """
    c = _col(c)
    return F.when(c.rlike(DATE_TEXT_PATTERN), F.try_to_date(c, DATE_FORMAT))


def valid_date_text(c: Column | str) -> Column:
    """True when the text is a valid date as defined by :func:`strict_date`."""
    return strict_date(c).isNotNull()


def parse_date_strict(c: Column | str) -> Column:
    """Parses a date and fails the job on missing or invalid text."""
    c = _col(c)
    return F.coalesce(strict_date(c), F.raise_error(F.concat(F.lit("invalid date: "), F.coalesce(c, F.lit("null")))))


def date_key(d: Column | str) -> Column:
    """The integer key ``YYYYMMDD`` of a date."""
    d = _col(d)
    return F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)


def month_label(d: Column | str) -> Column:
    """``YYYY-MM`` with the month zero-padded."""
    return F.date_format(_col(d), "yyyy-MM")


def month_index(d: Column | str) -> Column:
    """Months since year 0: ``year * 12 + month - 1``; consecutive months differ by 1."""
    d = _col(d)
    return F.year(d) * 12 + F.month(d) - 1


def fractional_year(year: Column | str, month: Column | str) -> Column:
    """The trend axis ``year + (month - 1) / 12``."""
    return _col(year).cast("double") + (_col(month).cast("double") - 1.0) / 12.0
