"""A watermark that advances with every row and is shared by all sensors.

Spark's built-in watermark advances between micro-batches and silently drops late rows. This one is
a column: it depends only on arrival order, and late rows are kept so they can be counted or routed
to a side output.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    greatest,
    lit,
    try_add,
    try_subtract,
)

from gaugeflow.functions.clocks import MAX_EPOCH_SECONDS, event_window_start
from gaugeflow.plans.folds import maximum
from gaugeflow.plans.scan import running
from gaugeflow.schemas import ARRIVAL_ORDER
from gaugeflow.session import MAX_WATERMARK_STEPS, get_setting

_MAX_STEPS_PER_BIN = 64


@dataclass(frozen=True)
class WindowPolicy:
    """Event-time window size, watermark delay and allowed lateness, in seconds."""

    size_s: int = 15
    delay_s: int = 3
    lateness_s: int = 60

    def __post_init__(self) -> None:
        if self.size_s < 1 or self.delay_s < 0 or self.lateness_s < 0:
            raise ValueError(
                f"the size must be positive and the others not negative: {self}"
            )


def with_high_water_mark(readings: DataFrame, start: int | None = None) -> DataFrame:
    """Add ``high_water``: the maximum of ``start`` and the ``ts`` of all earlier arrivals.

    This is a step function of ``seq`` with at most one step per second of event time. A small
    step table is broadcast-joined to avoid shuffling the readings. Longer histories fall back to
    the general ordered scan.
    """
    df = _broadcast_join_high_water(readings)
    if df is None:
        df = running(readings, [], ARRIVAL_ORDER, high_water=maximum("ts").before())
    if start is None:
        return df
    return df.withColumn("high_water", greatest("high_water", lit(start)))


def _broadcast_join_high_water(readings: DataFrame) -> DataFrame | None:
    """Join ``high_water`` from a broadcast step table; None if it is empty, too large or skewed."""
    spark = readings.sparkSession
    max_steps = get_setting(spark, MAX_WATERMARK_STEPS)
    per_second = readings.groupBy("ts").agg(
        expr("min(seq) AS first"), expr("max(seq) AS last")
    )
    seq_ranges = per_second.limit(max_steps + 1).toArrow().sort_by("first")
    if not 0 < len(seq_ranges) <= max_steps:
        return None

    ts, first_seq, last_seq = (column.to_numpy() for column in seq_ranges.columns)
    is_step = ts == np.maximum.accumulate(ts)
    step_starts = first_seq[is_step]
    step_ends = np.append(step_starts[1:], last_seq.max())
    # Bins about as wide as a step turn the range join into a hash join.
    shift = (
        (int(step_ends[-1]) - int(step_starts[0])) // (2 * len(step_starts))
    ).bit_length()
    if (
        np.unique(step_starts >> shift, return_counts=True)[1].max()
        > _MAX_STEPS_PER_BIN
    ):
        return None

    steps = spark.createDataFrame(
        pa.table(
            {"_after": step_starts, "_until": step_ends, "high_water": ts[is_step]}
        )
    ).selectExpr(
        "*", f"explode(sequence(_after >> {shift}, _until >> {shift})) AS _bin"
    )
    join_condition = expr(f"seq >> {shift} = _bin AND seq > _after AND seq <= _until")
    return readings.join(broadcast(steps), join_condition, "left").drop(
        "_bin", "_after", "_until"
    )


def with_lateness(
    readings: DataFrame, policy: WindowPolicy = WindowPolicy(), start: int | None = None
) -> DataFrame:
    """Add ``window_start``, ``watermark`` and ``lateness``.

    Lateness is based on the window end, not the row's timestamp: a row is ``late`` once the
    watermark reaches the window end, ``too_late`` once it reaches the window end plus the allowed
    lateness, and ``on_time`` otherwise.
    """
    return _classify_lateness(with_high_water_mark(readings, start), policy)


def _classify_lateness(df: DataFrame, policy: WindowPolicy) -> DataFrame:
    return df.select(
        *df.drop("high_water").columns,
        event_window_start(policy.size_s).alias("window_start"),
        expr(f"try_subtract(high_water, {policy.delay_s}) AS watermark"),
    ).selectExpr(
        "*",
        f"""CASE
        WHEN watermark >= try_add(window_start, {policy.size_s + policy.lateness_s}) THEN 'too_late'
        WHEN watermark >= try_add(window_start, {policy.size_s}) THEN 'late'
        ELSE 'on_time' END AS lateness""",
    )


def with_lateness_only(
    readings: DataFrame, policy: WindowPolicy = WindowPolicy(), start: int | None = None
) -> DataFrame:
    """Like ``with_lateness``, but omit ``watermark`` to avoid a shuffle on much longer histories.

    The classification only changes when the watermark reaches a window end, with or without the
    allowed lateness, so the step table needs no entries between those boundaries.
    """
    grid_s = math.gcd(policy.size_s, policy.lateness_s)
    grid_offset = f"pmod(pmod(ts, {grid_s}) - {policy.delay_s}, {grid_s})"
    rounded = readings.withColumns(
        {
            "_exact": col("ts"),
            "ts": expr(f"coalesce(try_subtract(ts, {grid_offset}), ts)"),
        }
    )
    df = (
        with_high_water_mark(rounded, start)
        .withColumn("ts", col("_exact"))
        .drop("_exact")
    )
    return _classify_lateness(df, policy).drop("watermark")


def out_of_order(readings: DataFrame, size_s: int = 15) -> DataFrame:
    """Return readings that arrived out of event-time order, and whether their window had closed."""
    out_of_order_rows = with_high_water_mark(readings).filter("ts < high_water")
    is_closed = col("high_water") >= try_add(event_window_start(size_s), lit(size_s))
    return out_of_order_rows.select(
        "seq",
        "sensor_id",
        try_subtract("high_water", "ts").alias("behind"),
        is_closed.eqNullSafe(True).alias("window_closed"),
    )


def event_time_table(readings: DataFrame, delay_s: int = 2) -> DataFrame:
    """Return readings with ``event_time`` and ``watermark`` as timestamps.

    Rows with a ``ts`` outside the years 1970 to 9999, such as one in milliseconds, are dropped:
    they would advance the watermark past every valid reading. A streaming DataFrame gets Spark's
    built-in watermark instead of the column, for use in window aggregations.
    """
    valid = readings.filter(col("ts").between(0, MAX_EPOCH_SECONDS))
    columns = "seq", "sensor_id", "timestamp_seconds(ts) AS event_time", "temperature"
    if readings.isStreaming:
        return valid.selectExpr(*columns).withWatermark(
            "event_time", f"{delay_s} seconds"
        )
    watermark = f"timestamp_seconds(high_water - {delay_s:d}) AS watermark"
    return with_high_water_mark(valid).selectExpr(*columns, watermark)
