"""Column expressions shared by the operators."""

from fleetlake.functions.grid import grid_coordinate
from fleetlake.functions.payload import (
    decode_utf8,
    flatten_payload,
    parse_payload,
    signal_time,
)
from fleetlake.functions.timebuckets import day_range, on_utc_day, utc_date, utc_hour

__all__ = [
    "day_range",
    "decode_utf8",
    "flatten_payload",
    "grid_coordinate",
    "on_utc_day",
    "parse_payload",
    "signal_time",
    "utc_date",
    "utc_hour",
]
