"""Tumbling window aggregations. Windows are half-open and aligned to the epoch.

Each ``merge_`` function aggregates to one row per window and accepts its own output as input, so
it can also merge partial results from separate micro-batches.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    expr,
    inline,
    lit,
    min_by,
    struct,
)

from gaugeflow.functions.clocks import timestamp_window_start, event_window_start
from gaugeflow.functions.temperature import HIGH_LIMIT, LOW_LIMIT, band
from gaugeflow.plans.folds import total
from gaugeflow.plans.scan import running
from gaugeflow.storage import materialize

SENSOR_WINDOW = ("sensor_id", "window_start")


def _assign_arrival_windows(
    readings: DataFrame, size_s: float, *value_exprs: str
) -> DataFrame:
    windowed = readings.withColumn("window_start", timestamp_window_start(size_s))
    return windowed.selectExpr(*SENSOR_WINDOW, *value_exprs)


def window_counts(
    readings: DataFrame, size_s: float = 15, previous: DataFrame | None = None
) -> DataFrame:
    """Count readings per sensor and ``arrived_at`` window, merging any ``previous`` results."""
    parts = _assign_arrival_windows(readings, size_s, "1L AS n")
    return merge_counts(parts if previous is None else parts.unionByName(previous))


def merge_counts(parts: DataFrame) -> DataFrame:
    """Sum the partial counts in ``n`` per sensor and window."""
    return parts.groupBy(*SENSOR_WINDOW).agg(F.sum("n").alias("n"))


def window_sums(readings: DataFrame, size_s: float = 15) -> DataFrame:
    """Return the temperature sum and first arrival per sensor and ``arrived_at`` window."""
    value_exprs = "seq AS first_seq", "ts AS first_ts", "temperature AS sum_temperature"
    return merge_sums(_assign_arrival_windows(readings, size_s, *value_exprs))


def merge_sums(parts: DataFrame) -> DataFrame:
    """Sum ``sum_temperature`` per sensor and window, keeping the first arrival."""
    return parts.groupBy(*SENSOR_WINDOW).agg(
        F.min("first_seq").alias("first_seq"),
        min_by("first_ts", "first_seq").alias("first_ts"),
        F.sum("sum_temperature").alias("sum_temperature"),
    )


def window_minima(
    readings: DataFrame, size_s: float = 15, previous: DataFrame | None = None
) -> DataFrame:
    """Return the minimum temperature per sensor and ``arrived_at`` window.

    Any ``previous`` results are merged in.
    """
    parts = _assign_arrival_windows(readings, size_s, "temperature AS min_temperature")
    if previous is not None:
        parts = parts.unionByName(previous)
    return parts.groupBy(*SENSOR_WINDOW).agg(
        F.min("min_temperature").alias("min_temperature")
    )


def merge_coldest(windowed: DataFrame) -> DataFrame:
    """Keep the coldest reading per sensor and window, breaking ties by earliest arrival."""
    coldest = F.min(struct("temperature", "seq", "ts")).alias("coldest")
    per_window = windowed.groupBy(*SENSOR_WINDOW).agg(coldest)
    return per_window.select(
        *SENSOR_WINDOW, "coldest.seq", "coldest.ts", "coldest.temperature"
    )


def window_rollup(
    readings: DataFrame, sizes_s: Sequence[int] = (15, 60, 3600)
) -> DataFrame:
    """Compute per-sensor statistics for several event-time window sizes.

    Readings are pre-aggregated once at the GCD of the sizes, then rolled up to each size.
    """
    partials = readings.groupBy(
        "sensor_id", event_window_start(math.gcd(*sizes_s)).alias("ts")
    ).agg(
        expr("count(*) AS n"),
        expr("sum(temperature) AS added"),
        expr("min(temperature) AS low"),
        expr("max(temperature) AS high"),
    )
    windows = [
        struct(
            lit(size).alias("size_s"), event_window_start(size).alias("window_start")
        )
        for size in sizes_s
    ]
    return (
        partials.select("*", inline(array(*windows)))
        .groupBy("size_s", *SENSOR_WINDOW)
        .agg(
            expr("sum(n) AS n"),
            expr("sum(added) / sum(n) AS avg_temp"),
            expr("min(low) AS min_temperature"),
            expr("max(high) AS max_temperature"),
        )
    )


def fleet_hottest(
    readings: DataFrame, size_s: int = 15, limit: float = HIGH_LIMIT
) -> DataFrame:
    """Return the hottest reading and the number of sensors above ``limit`` per event-time window.

    Pre-aggregating by sensor spreads a skewed window across tasks and avoids a distinct count.
    """
    per_sensor = readings.groupBy(
        "sensor_id", event_window_start(size_s).alias("window_start")
    ).agg(
        expr("count(*) AS n"),
        expr("max(struct(temperature, ~seq AS seniority)) AS peak"),
    )
    per_window = per_sensor.groupBy("window_start").agg(
        expr("sum(n) AS n"),
        count_if(col("peak.temperature") > limit).alias("n_hot_sensors"),
        expr("max(struct(peak.temperature, peak.seniority, sensor_id)) AS top"),
    )
    return per_window.selectExpr(
        "window_start",
        "n",
        "n_hot_sensors",
        "~top.seniority AS seq",
        "top.sensor_id",
        "top.temperature",
    )


def band_census(
    readings: DataFrame, low: float = LOW_LIMIT, high: float = HIGH_LIMIT
) -> DataFrame:
    """Count the sensors in each temperature band at the end of each ``arrived_at`` minute.

    A band transition contributes +1 to the new band and -1 to the old one. The counts are running
    totals of these deltas, so idle sensors need no processing.
    """
    latest_bands = readings.groupBy(
        "sensor_id", timestamp_window_start(60).alias("minute_start")
    ).agg(
        band(expr("max_by(temperature, struct(arrived_at, seq))"), low, high).alias(
            "entered"
        )
    )
    # Skew is bounded here: each sensor has at most one row per minute after the aggregation.
    transitions = latest_bands.selectExpr(
        "*",
        "lag(entered) OVER (PARTITION BY sensor_id ORDER BY minute_start) AS vacated",
    )
    bands = ("low", "mid", "high")
    deltas = transitions.groupBy("minute_start").agg(
        *(
            expr(
                f"count_if(entered = '{name}') - count_if(vacated = '{name}') AS n_{name}"
            )
            for name in bands
        )
    )
    totals = {f"n_{name}": total(f"n_{name}") for name in bands}
    return running(materialize(deltas, "band-changes"), [], ["minute_start"], **totals)
