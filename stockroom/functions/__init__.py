"""Column-level building blocks: cleaning, parsing, rounding, header handling."""

from stockroom.functions.headers import (
    MONTH_NAMES,
    clean_header_map,
    header_month,
    is_month_header,
    month_from_label,
    normalize_header,
)
from stockroom.functions.rounding import guarded_ratio, positive_or_zero, round_half_even
from stockroom.functions.text import (
    WHITESPACE,
    clean_key,
    is_blank,
    is_number,
    is_timestamp_text,
    month_start,
    parse_number,
    parse_timestamp,
    strip_ws,
)

__all__ = [
    "MONTH_NAMES",
    "WHITESPACE",
    "clean_header_map",
    "clean_key",
    "guarded_ratio",
    "header_month",
    "is_blank",
    "is_month_header",
    "is_number",
    "is_timestamp_text",
    "month_from_label",
    "month_start",
    "normalize_header",
    "parse_number",
    "parse_timestamp",
    "positive_or_zero",
    "round_half_even",
    "strip_ws",
]
