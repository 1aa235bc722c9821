"""Timers represented as rows. Each function returns all firings, treating its input as complete."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from gaugeflow.functions.clocks import (
    timestamp_window_start,
    seconds_to_micros,
    add_seconds,
)
from gaugeflow.plans.folds import lowest, previous
from gaugeflow.plans.scan import running
from gaugeflow.schemas import BY_SENSOR
from gaugeflow.storage import materialize


def arrival_timers(readings: DataFrame, after_s: float = 5) -> DataFrame:
    """Create one timer per reading, ``after_s`` past its arrival time truncated to milliseconds."""
    fired_at = add_seconds(timestamp_window_start(0.001), after_s).alias("fired_at")
    return readings.select("sensor_id", fired_at, expr("1L AS n"))


def deduplicate_timers(timers: DataFrame) -> DataFrame:
    """Deduplicate timers by sensor and firing time; ``n`` counts the readings that set each one."""
    return timers.groupBy("sensor_id", "fired_at").agg(F.sum("n").alias("n"))


def detect_silences(
    feed: DataFrame, timeout_s: float = 10, pending: DataFrame | None = None
) -> DataFrame:
    """Return the times at which a sensor has been inactive for more than ``timeout_s``.

    Any row with a sensor id counts as a heartbeat. ``pending`` holds earlier timers that were not
    yet due, which a row of this feed may still cancel.
    """
    timers = feed.filter("sensor_id IS NOT NULL").select(
        "sensor_id", add_seconds("arrived_at", timeout_s).alias("fired_at"), "seq"
    )
    if pending is not None:
        timers = timers.union(pending)
    # Bitwise NOT reverses the sort order, so ``previous`` returns the next timer, like ``lead``.
    inverted = timers.selectExpr(
        "sensor_id", "~unix_micros(fired_at) AS until", "~seq AS rank"
    )
    with_next = running(
        inverted, BY_SENSOR, ["until", "rank"], following=previous("until")
    )
    fired = with_next.filter(
        f"following IS NULL OR until - following > {seconds_to_micros(timeout_s)}"
    )
    return fired.selectExpr(
        "sensor_id", "timestamp_micros(~until) fired_at", "~rank AS last_seq"
    )


def event_timers(readings: DataFrame, after_s: int = 10, delay_s: int = 3) -> DataFrame:
    """Return timers ``after_s`` past each event time, with the arrival whose watermark fires them.

    That arrival is the first whose ``ts`` is at least the timer's time plus the watermark delay,
    or the one that sets the timer if it comes later. The former depends only on the timestamp, so
    it is computed once per distinct second. ``fired_seq`` is null if the watermark never reaches
    the timer.
    """
    per_second = materialize(
        readings.groupBy("ts").agg(F.min("seq").alias("seq")), "event-seconds"
    )
    # Scan in descending time so each probe row aggregates arrivals at or after its target second.
    stacked = per_second.selectExpr(
        "ts",
        f"""stack(2, ~ts, 0, seq, ~try_add(ts, {after_s + delay_s:d}), 1, bigint(NULL))
            AS (backwards, is_question, seq)""",
    ).filter("backwards IS NOT NULL")
    scanned = running(
        stacked, [], ["backwards", "is_question"], reached_seq=lowest("seq")
    )

    timers = readings.groupBy("sensor_id", "ts").agg(F.min("seq").alias("set_seq"))
    firing_lookup = scanned.filter("is_question = 1").select("ts", "reached_seq")
    return timers.join(firing_lookup, "ts", "left").selectExpr(
        "sensor_id",
        f"try_add(ts, {after_s:d}) AS fire_ts",
        "set_seq",
        "if(reached_seq < set_seq, set_seq, reached_seq) AS fired_seq",
    )
