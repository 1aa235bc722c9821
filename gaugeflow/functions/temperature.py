"""Temperature classification expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import isnan, when

# Upper limits of the low and middle bands, in degrees Celsius.
LOW_LIMIT = 10.0
HIGH_LIMIT = 30.0

HIGH_WARNING = "high warning"


def is_above(temperature: Column, limit: float = HIGH_LIMIT) -> Column:
    """Check if a temperature exceeds ``limit``. Excludes NaN, which Spark sorts above any number."""
    return (temperature > limit) & ~isnan(temperature)


def band(
    temperature: Column, low: float = LOW_LIMIT, high: float = HIGH_LIMIT
) -> Column:
    """Classify a temperature as ``high``, ``mid`` or ``low``. Upper bounds are inclusive."""
    return (
        when(is_above(temperature, high), "high")
        .when(is_above(temperature, low), "mid")
        .when(temperature.isNotNull(), "low")
    )


def route(temperature: Column, limit: float = HIGH_LIMIT) -> Column:
    """Return ``high`` above the limit, ``missing`` for null, and ``low`` otherwise."""
    return (
        when(temperature.isNull(), "missing")
        .when(is_above(temperature, limit), "high")
        .otherwise("low")
    )


def classify_temperature(temperature: Column, limit: float = HIGH_LIMIT) -> Column:
    """Return ``low`` at or below the limit, ``high`` above it or for NaN, and null for null."""
    return when(temperature <= limit, "low").when(temperature.isNotNull(), "high")
