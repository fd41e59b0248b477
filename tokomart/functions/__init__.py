"""Column expressions used by the jobs; all of them run inside the JVM."""

from tokomart.functions.dates import (
    date_key,
    fractional_year,
    month_index,
    month_label,
    parse_date_lenient,
    parse_date_strict,
    strict_date,
    valid_date_text,
)
from tokomart.functions.delivery import (
    DELIVERY_RULES,
    UNKNOWN_CATEGORY,
    delivery_category,
    delivery_days,
)
from tokomart.functions.numbers import magnitude_bucket, record_label, round_half_even
from tokomart.functions.text import (
    MISSING_TOKENS,
    NO_COUPON,
    fill_missing,
    is_blank,
    is_missing_text,
    normalize_variant,
    null_missing,
)

__all__ = [
    "DELIVERY_RULES",
    "MISSING_TOKENS",
    "NO_COUPON",
    "UNKNOWN_CATEGORY",
    "date_key",
    "delivery_category",
    "delivery_days",
    "fill_missing",
    "fractional_year",
    "is_blank",
    "is_missing_text",
    "magnitude_bucket",
    "month_index",
    "month_label",
    "normalize_variant",
    "null_missing",
    "parse_date_lenient",
    "parse_date_strict",
    "record_label",
    "round_half_even",
    "strict_date",
    "valid_date_text",
]
