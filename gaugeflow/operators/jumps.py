"""Alerts for large changes between a sensor's consecutive temperatures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col

from gaugeflow.functions.numbers import is_finite
from gaugeflow.operators.routing import union_feeds
from gaugeflow.plans.folds import previous
from gaugeflow.plans.scan import Scanner, running
from gaugeflow.schemas import ARRIVAL_ORDER, BY_SENSOR, EVENT_ORDER

# Minimum change that counts as a jump, in degrees.
JUMP_THRESHOLD = 10.0


def _is_jump(previous_col: str, current_col: str, threshold: float) -> Column:
    return (F.abs(col(current_col) - col(previous_col)) >= threshold).eqNullSafe(True)


def jumps(
    readings: DataFrame,
    threshold: float = JUMP_THRESHOLD,
    *,
    place: Sequence[str] = ARRIVAL_ORDER,
    scan: Scanner = running,
) -> DataFrame:
    """Return readings at least ``threshold`` degrees from their sensor's previous arrival.

    ``place`` lists the columns that identify the reading in each alert.
    """
    lag_df = scan(
        readings, BY_SENSOR, ARRIVAL_ORDER, previous_temperature=previous("temperature")
    )
    return lag_df.filter(
        _is_jump("previous_temperature", "temperature", threshold)
    ).select(*place, "sensor_id", "previous_temperature", "temperature")


def to_initial_state(temperatures: DataFrame) -> DataFrame:
    """Convert one stored temperature per sensor to the initial state for ``jumps_with_origin``."""
    return temperatures.filter(is_finite(col("temperature"))).selectExpr(
        "sensor_id", "temperature AS previous_temperature", "true AS from_store"
    )


def jumps_with_origin(
    readings: DataFrame, threshold: float = JUMP_THRESHOLD, *, scan: Scanner
) -> DataFrame:
    """Detect jumps using a scan initialized from ``to_initial_state``.

    ``from_store`` flags alerts whose previous temperature came from the initial state.
    """
    folds = {
        "previous_temperature": previous("temperature"),
        "from_store": previous("false"),
    }
    lag_df = scan(readings, BY_SENSOR, ARRIVAL_ORDER, **folds)
    return lag_df.filter(
        _is_jump("previous_temperature", "temperature", threshold)
    ).select("seq", "sensor_id", "previous_temperature", "temperature", "from_store")


def jumps_in_either_order(
    readings: DataFrame, threshold: float = JUMP_THRESHOLD
) -> DataFrame:
    """Detect jumps in both arrival order and event-time order.

    Comparing the two reveals missed and spurious alerts caused by out-of-order data.
    """
    df = readings.select("seq", "sensor_id", "ts", "temperature")
    orderings = {"by_arrival": ARRIVAL_ORDER, "by_event_time": EVENT_ORDER}
    is_jump = _is_jump("earlier", "temperature", threshold)
    jumps_by_order = {
        flag: running(df, BY_SENSOR, order_by, earlier=previous("temperature")).filter(
            is_jump
        )
        for flag, order_by in orderings.items()
    }
    flag_cols = (bool_or(col("flag") == flag).alias(flag) for flag in orderings)
    return union_feeds(jumps_by_order, tag="flag").groupBy(*df.columns).agg(*flag_cols)


def detect_window_jumps(
    minima: DataFrame, threshold: float = JUMP_THRESHOLD, *, scan: Scanner = running
) -> DataFrame:
    """Detect ``min_temperature`` jumps from a sensor's previous window, regardless of its age."""
    lag_df = scan(
        minima, BY_SENSOR, ["window_start"], previous_min=previous("min_temperature")
    )
    return lag_df.filter(_is_jump("previous_min", "min_temperature", threshold)).select(
        "sensor_id", "window_start", "previous_min", "min_temperature"
    )
