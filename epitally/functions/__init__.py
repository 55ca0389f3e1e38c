"""Column expressions shared by the operators: date parsing, month bounds,
cohort predicates and the monthly metric definitions."""

from epitally.functions.dates import (
    DATE_FORMATS,
    NULL_TOKENS,
    month_bounds,
    month_index,
    month_start_from_index,
    null_tokens_to_null,
    parse_date_text,
    validate_month,
    validate_month_range,
)
from epitally.functions.cohorts import exited_in, is_active_at

__all__ = [
    "DATE_FORMATS",
    "NULL_TOKENS",
    "exited_in",
    "is_active_at",
    "month_bounds",
    "month_index",
    "month_start_from_index",
    "null_tokens_to_null",
    "parse_date_text",
    "validate_month",
    "validate_month_range",
]
