"""Column expressions shared by the operators: validity, percentages, calendar."""

from clickweave.functions.expressions import (
    business_day,
    business_hour,
    fixed_decimals,
    fixed_decimals_text,
    is_valid_event,
    percent,
    percent_or_null,
    slice_start,
)

__all__ = [
    "business_day",
    "business_hour",
    "fixed_decimals",
    "fixed_decimals_text",
    "is_valid_event",
    "percent",
    "percent_or_null",
    "slice_start",
]
