"""Scalar Column functions."""

from airq.functions.scalars import (
    above_limit_flag,
    calendar_parts,
    calendar_year,
    calendar_month,
    days_in_month,
    exceedance_flag,
    found_is_lower_bound,
    limit_of,
    nan_to_null,
    normalize_parameter,
    parse_date,
    parse_found_count,
    round_reading,
    season_label,
    strip_unicode,
    utc_date_prefix,
    within_physical_limits,
)

__all__ = [
    "above_limit_flag",
    "calendar_parts",
    "calendar_year",
    "calendar_month",
    "days_in_month",
    "exceedance_flag",
    "found_is_lower_bound",
    "limit_of",
    "nan_to_null",
    "normalize_parameter",
    "parse_date",
    "parse_found_count",
    "round_reading",
    "season_label",
    "strip_unicode",
    "utc_date_prefix",
    "within_physical_limits",
]
