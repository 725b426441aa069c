"""Column expressions shared by the operators: date rules, lenient parsing, lookups, formatting."""

from candlewick.functions.scalars import (
    SENTIMENT_ORDINALS,
    clean_double,
    closing_date,
    epoch_seconds_date,
    finite_number,
    flatten_struct,
    fmt_fixed,
    fmt_money,
    fmt_whole,
    iso_instant,
    latest_value,
    month_start,
    sentiment_ordinal,
    strict_integer,
    utc_date,
    week_ending_sunday,
)

__all__ = [
    "SENTIMENT_ORDINALS",
    "clean_double",
    "closing_date",
    "epoch_seconds_date",
    "finite_number",
    "flatten_struct",
    "fmt_fixed",
    "fmt_money",
    "fmt_whole",
    "iso_instant",
    "latest_value",
    "month_start",
    "sentiment_ordinal",
    "strict_integer",
    "utc_date",
    "week_ending_sunday",
]
