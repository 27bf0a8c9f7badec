"""Column expressions shared by the operators: calendar parts, durations and text normal forms."""

from encore.functions.calendar import (
    MONTH_NAMES,
    WEEKDAY_NAMES,
    epoch_micros,
    micros_between,
    minutes_between,
    month_name_of,
    weekday_name_of,
)
from encore.functions.text import lyrics_tokens, name_key

__all__ = [
    "MONTH_NAMES",
    "WEEKDAY_NAMES",
    "epoch_micros",
    "micros_between",
    "minutes_between",
    "month_name_of",
    "weekday_name_of",
    "lyrics_tokens",
    "name_key",
]
