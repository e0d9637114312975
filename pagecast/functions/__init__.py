"""Column expressions shared by the operators."""

from pagecast.functions.times import (
    ISO_8601_PATTERN,
    floor_hour,
    hour_end,
    hour_minute_label,
    parse_event_time,
    report_window,
    utc_date,
)

__all__ = [
    "ISO_8601_PATTERN",
    "floor_hour",
    "hour_end",
    "hour_minute_label",
    "parse_event_time",
    "report_window",
    "utc_date",
]
