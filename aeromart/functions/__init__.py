"""Column expressions. All run inside the JVM and none depends on the session's time zone."""

from aeromart.functions.columns import all_present, named
from aeromart.functions.geo import great_circle_km, latitude, longitude
from aeromart.functions.json_text import english, json_fields
from aeromart.functions.numbers import (
    mean_of,
    money,
    most_frequent,
    null_if_zero,
    percent,
    quotient_to_hundredths,
    two_decimals_text,
    zero_if_null,
)
from aeromart.functions.times import (
    day_text,
    known_zone_or_utc,
    minutes_between,
    month_start,
    seconds_between,
    whole_seconds_between,
)

__all__ = [
    "all_present",
    "day_text",
    "english",
    "great_circle_km",
    "json_fields",
    "known_zone_or_utc",
    "latitude",
    "longitude",
    "mean_of",
    "minutes_between",
    "money",
    "month_start",
    "most_frequent",
    "named",
    "null_if_zero",
    "percent",
    "quotient_to_hundredths",
    "seconds_between",
    "two_decimals_text",
    "whole_seconds_between",
    "zero_if_null",
]
