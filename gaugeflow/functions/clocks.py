"""Timestamp arithmetic that is independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, timestamp_micros, unix_micros

# The last second of the year 9999.
MAX_EPOCH_SECONDS = 253_402_300_799


def seconds_to_micros(seconds: float) -> int:
    """Convert seconds to the nearest whole number of microseconds."""
    return round(seconds * 1_000_000)


def event_window_start(size_s: int, epoch_col: str = "ts") -> Column:
    """Return the start of the epoch-aligned window containing a time in epoch seconds."""
    return expr(f"try_subtract(`{epoch_col}`, pmod(`{epoch_col}`, {size_s:d}))")


def timestamp_window_start(size_s: float, timestamp_col: str = "arrived_at") -> Column:
    """Return the start of the epoch-aligned window containing a timestamp."""
    micros = f"unix_micros(`{timestamp_col}`)"
    return expr(
        f"timestamp_micros({micros} - pmod({micros}, {seconds_to_micros(size_s)}))"
    )


def add_seconds(timestamp: Column | str, seconds: float) -> Column:
    """Add a fixed number of seconds to a timestamp."""
    return timestamp_micros(unix_micros(timestamp) + seconds_to_micros(seconds))
