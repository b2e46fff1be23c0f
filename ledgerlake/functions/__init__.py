"""Column helpers: money, truncation, exact rounding, ages, labels, dates."""

from ledgerlake.functions.columns import (
    MISSING_TOKENS,
    NA_LABEL,
    age_years,
    date_from_parts,
    day_month_text,
    first_element,
    floor_div,
    line_revenue,
    minus_one_year,
    money,
    na_label,
    null_if_tokens,
    ratio_half_up,
    split_and_index,
    truncate_decimal,
    truncated_mean,
)

__all__ = [
    "MISSING_TOKENS",
    "NA_LABEL",
    "age_years",
    "date_from_parts",
    "day_month_text",
    "first_element",
    "floor_div",
    "line_revenue",
    "minus_one_year",
    "money",
    "na_label",
    "null_if_tokens",
    "ratio_half_up",
    "split_and_index",
    "truncate_decimal",
    "truncated_mean",
]
