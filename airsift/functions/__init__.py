"""Column expressions: cleaning, rounding, calendar parts, parsing and quantiles."""

from airsift.functions.columns import (
    MONTHS,
    NULL_TOKENS,
    SEASONS,
    WEEKDAYS,
    approx_quantiles,
    finite_or_null,
    minute_text,
    month_name,
    null_token_to_null,
    parse_number,
    rnd,
    season,
    season_order,
    weekday_name,
)

__all__ = [
    "MONTHS",
    "NULL_TOKENS",
    "SEASONS",
    "WEEKDAYS",
    "approx_quantiles",
    "finite_or_null",
    "minute_text",
    "month_name",
    "null_token_to_null",
    "parse_number",
    "rnd",
    "season",
    "season_order",
    "weekday_name",
]
