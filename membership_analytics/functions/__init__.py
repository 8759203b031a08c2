"""Reusable column expressions and DataFrame helpers."""

from membership_analytics.functions.dates import (
    ZERO_DATE,
    as_of_year_column,
    day_text,
    is_malformed_date,
    usable_date,
    year_number,
    year_text,
)
from membership_analytics.functions.text import BINARY, LCASE_RTRIM, comparison_key, text_differs
from membership_analytics.functions.expand import expand_counts

__all__ = [
    "BINARY",
    "LCASE_RTRIM",
    "ZERO_DATE",
    "as_of_year_column",
    "comparison_key",
    "day_text",
    "expand_counts",
    "is_malformed_date",
    "text_differs",
    "usable_date",
    "year_number",
    "year_text",
]
