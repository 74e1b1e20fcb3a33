"""Column functions: conversion, calendar parts, flags and seeded draws."""

from paylake.functions.calendar import (
    day_name,
    day_number,
    event_date,
    hour_of,
    is_weekend,
    is_weekend_day,
)
from paylake.functions.flags import is_finite_positive, is_high_value, is_international
from paylake.functions.money import as_money, exact_sum, rate_of, to_eur

__all__ = [
    "as_money",
    "day_name",
    "day_number",
    "event_date",
    "exact_sum",
    "hour_of",
    "is_finite_positive",
    "is_high_value",
    "is_international",
    "is_weekend",
    "is_weekend_day",
    "rate_of",
    "to_eur",
]
