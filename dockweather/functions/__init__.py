"""Column expressions: time parsing, date checks and feature flags.

All functions return ``Column`` objects built from Spark's built-in
functions, so they stay inside whole-stage code generation.
"""

from dockweather.functions.flags import (
    decode_element,
    is_precipitation,
    is_weather_type,
    is_weekday,
    mean_of_tenths,
)
from dockweather.functions.times import (
    epoch_seconds,
    parse_date_text,
    ride_date,
    text_day_above_31,
    text_month_above_12,
    unparseable_timestamp,
)

__all__ = [
    "decode_element",
    "epoch_seconds",
    "is_precipitation",
    "is_weather_type",
    "is_weekday",
    "mean_of_tenths",
    "parse_date_text",
    "ride_date",
    "text_day_above_31",
    "text_month_above_12",
    "unparseable_timestamp",
]
