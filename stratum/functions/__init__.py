"""Column expressions shared by batch and streaming jobs."""

from stratum.functions.timeparts import (
    duration_seconds,
    parse_utc,
    utc_date,
    utc_day_of_week,
    utc_hour,
    whole_seconds,
)

__all__ = [
    "duration_seconds", "parse_utc", "utc_date", "utc_day_of_week", "utc_hour",
    "whole_seconds",
]
