"""Column expressions shared by the jobs."""

from shoplens.functions.dates import (
    date_in_range,
    month_start,
    parse_month_first,
    today,
    year_range,
)
from shoplens.functions.tiers import price_tier

__all__ = [
    "date_in_range",
    "month_start",
    "parse_month_first",
    "price_tier",
    "today",
    "year_range",
]
