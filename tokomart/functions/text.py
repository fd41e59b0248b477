"""Text cleaning: missing-value tokens, blanks, sentinels and variants."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that the export uses for "no value": the default missing-value tokens
# of the pandas CSV reader that produced the first exports, matched exactly
# (case-sensitive, untrimmed).
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Value that stands for "no coupon" in the coupon dimension.
NO_COUPON = "NO_COUPON"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing_text(c: Column | str) -> Column:
    """True when the text is null or exactly one of the missing-value tokens."""
    c = _col(c)
    return c.isNull() | c.isin(*MISSING_TOKENS)


def null_missing(c: Column | str) -> Column:
    """The text itself, or null when it is missing; other text stays verbatim."""
    c = _col(c)
    return F.when(~c.isin(*MISSING_TOKENS), c)


def fill_missing(c: Column | str, sentinel: str) -> Column:
    """Replaces null with a sentinel value (e.g. ``NO_COUPON``)."""
    return F.coalesce(_col(c), F.lit(sentinel))


def is_blank(c: Column | str) -> Column:
    """True for empty text or text of white space only; null stays null."""
    return _col(c).rlike(r"^[\s\p{Z}]*$")


def normalize_variant(c: Column | str) -> Column:
    """Folds spelling variants: no-break spaces to spaces, trimmed of any
    Unicode white space, upper-cased."""
    spaced = F.regexp_replace(_col(c), "\u00a0", " ")
    edge = r"[\s\p{Z}\x{1c}-\x{1f}\x{85}]+"
    return F.upper(F.regexp_replace(spaced, f"^{edge}|{edge}$", ""))
