"""Column expressions (parsing, text normalisation, banding, ratios)."""

from carelake.functions.columns import (
    age_group,
    age_years,
    array_item,
    band,
    clean_text,
    collapse_whitespace,
    days_between,
    is_missing,
    join_parts,
    midpoint,
    normalize_label,
    parse_date,
    parse_leading_date,
    parse_timestamp,
    recode_allowed,
    rounded_ratio,
    split_item,
    strip_dots,
    strip_spaces,
    year_of,
)

__all__ = [
    "age_group", "age_years", "array_item", "band", "clean_text",
    "collapse_whitespace", "days_between", "is_missing", "join_parts",
    "midpoint", "normalize_label", "parse_date", "parse_leading_date",
    "parse_timestamp", "recode_allowed", "rounded_ratio", "split_item",
    "strip_dots", "strip_spaces", "year_of",
]
