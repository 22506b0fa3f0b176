"""Column functions: time parsing and parts, number parsing and text matching."""

from tapeline.functions.numbers import nan_to_null, safe_double
from tapeline.functions.times import (
    day_name,
    iso_week,
    parse_utc_instant,
    parse_utc_instant_or_fail,
    utc_date,
    utc_hour,
    utc_hour_start,
    utc_minute,
    utc_month,
    utc_weekday,
)

__all__ = [
    "day_name",
    "iso_week",
    "nan_to_null",
    "parse_utc_instant",
    "parse_utc_instant_or_fail",
    "safe_double",
    "utc_date",
    "utc_hour",
    "utc_hour_start",
    "utc_minute",
    "utc_month",
    "utc_weekday",
]
