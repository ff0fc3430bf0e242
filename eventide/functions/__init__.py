"""Column-level helpers: parsing, keys and time arithmetic."""

from eventide.functions.columns import (
    MS_PER_DAY,
    MS_PER_HOUR,
    MS_PER_MINUTE,
    MS_PER_SECOND,
    digit_time,
    event_key,
    finite_number,
    floor_to,
    ms_to_date,
    ms_to_timestamp,
    timestamp_to_ms,
)

__all__ = [
    "MS_PER_DAY",
    "MS_PER_HOUR",
    "MS_PER_MINUTE",
    "MS_PER_SECOND",
    "digit_time",
    "event_key",
    "finite_number",
    "floor_to",
    "ms_to_date",
    "ms_to_timestamp",
    "timestamp_to_ms",
]
