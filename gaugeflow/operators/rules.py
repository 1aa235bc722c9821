"""Built-in rules for ``user_rules``, ``record_reduce`` and ``keyed_logic``."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, try_add, when

from gaugeflow.functions.clocks import add_seconds
from gaugeflow.functions.temperature import HIGH_LIMIT
from gaugeflow.operators.keyed_logic import KeyedLogic, TimerLogic
from gaugeflow.operators.quantiles import rank_distinct_values
from gaugeflow.operators.user_rules import Accumulator, PartialFold
from gaugeflow.operators.windows import SENSOR_WINDOW
from gaugeflow.plans.folds import earliest, maximum, previous, row_count
from gaugeflow.plans.scan import running
from gaugeflow.schemas import EVENT_ORDER


def count_and_mean() -> Accumulator:
    """Build an accumulator for the total count, and the count and mean of finite values."""

    def merge(left: tuple, right: tuple) -> tuple:
        return tuple(a + b for a, b in zip(left, right))

    def add(acc: tuple, values: np.ndarray) -> tuple:
        finite = values[np.isfinite(values)]
        return merge(acc, (len(values), len(finite), float(finite.sum())))

    def finish(acc: tuple) -> tuple:
        n, n_values, total = acc
        return n, n_values, total / n_values if n_values else None

    schema = "n bigint, n_values bigint, avg_temp double"
    return Accumulator(lambda: (0, 0, 0.0), add, merge, finish, schema)


def range_and_variance() -> Accumulator:
    """Build an accumulator for the count, range (max - min) and population variance."""

    def merge(left: tuple, right: tuple) -> tuple:
        n, mean, m2, low, high = left
        right_n, right_mean, right_m2, right_low, right_high = right
        weight = right_n / max(n + right_n, 1)
        delta = right_mean - mean
        m2 += right_m2 + n * weight * delta * delta
        return (
            n + right_n,
            mean + weight * delta,
            m2,
            min(low, right_low),
            max(high, right_high),
        )

    def add(acc: tuple, values: np.ndarray) -> tuple:
        # Count windows are short, and plain Python is faster than numpy on small inputs.
        values = values.tolist()
        mean = sum(values) / len(values)
        m2 = sum((value - mean) * (value - mean) for value in values)
        return merge(acc, (len(values), mean, m2, min(values), max(values)))

    def finish(acc: tuple) -> tuple:
        n, _, m2, low, high = acc
        return n, high - low, m2 / n

    schema = "n int, temp_range double, temp_variance double"
    return Accumulator(
        lambda: (0, 0.0, 0.0, math.inf, -math.inf), add, merge, finish, schema
    )


def greatest_value_at_latest_time(held: dict, new: dict) -> dict:
    """Return ``new``, taking ``value`` and ``props`` from ``held`` unless its value is greater."""
    return (
        new
        if new["value"] > held["value"]
        else new | {k: held[k] for k in ("value", "props")}
    )


@dataclass(frozen=True)
class Smoothing:
    """Exponential smoothing with ``weight`` as the smoothing factor."""

    weight: float = 0.1

    def step(self, level: float, value: float) -> float:
        """Return the smoothed level updated with ``value``."""
        return (1 - self.weight) * level + self.weight * value

    def splice(self, level: float, partial: PartialFold) -> float:
        """Merge a partial fold, correcting the decayed bias from seeding with its first value."""
        return partial.value + (1 - self.weight) ** partial.n * (level - partial.first)


def median_and_step(windowed: DataFrame) -> DataFrame:
    """Return each window's count, median temperature and max change between consecutive rows."""

    def half_value_at(rank: str) -> str:
        return f"max(temperature / 2) FILTER (WHERE {rank} BETWEEN first_rank AND last_rank)"

    medians = (
        rank_distinct_values(windowed, SENSOR_WINDOW, "temperature")
        .groupBy(*SENSOR_WINDOW, "n")
        .agg(
            expr(
                f"{half_value_at('(n + 1) div 2')} + {half_value_at('n div 2 + 1')} AS median"
            )
        )
    )
    max_steps = (
        running(windowed, SENSOR_WINDOW, EVENT_ORDER, neighbour=previous("temperature"))
        .groupBy(*SENSOR_WINDOW)
        .agg(expr("max(abs(temperature - neighbour)) AS max_step"))
    )
    return medians.join(max_steps, list(SENSOR_WINDOW))


def hot_episodes(threshold: float = HIGH_LIMIT, timeout_s: float = 60) -> KeyedLogic:
    """Track episodes above ``threshold``. Each ends as ``cooled``, or as ``silent`` on timeout."""

    def build_output(reason: str) -> Mapping[str, Column]:
        columns = {
            "start_seq": col("start_seq"),
            "ended_at": col("now"),
            "reason": lit(reason),
        }
        return columns | {"n": col("n"), "peak": col("peak")}

    return KeyedLogic(
        on_row=when(
            col("temperature") > threshold, add_seconds("arrived_at", timeout_s)
        ),
        state={
            "start_seq": earliest("seq"),
            "n": row_count(),
            "peak": maximum("temperature"),
        },
        on_timer=build_output("silent"),
        on_cancel=build_output("cooled"),
    )


def watchdog_timers(event_s: int = 10, processing_s: float = 5) -> TimerLogic:
    """Reset event- and processing-time timers on each reading; late rows go to a side output."""

    def on_row(readings: DataFrame) -> DataFrame:
        is_late = (col("ts") < col("watermark")).eqNullSafe(True)
        return readings.withColumns(
            {
                "is_aside": is_late,
                "deletes_timers": ~is_late,
                "event_timer": when(~is_late, try_add("ts", lit(event_s))),
                "processing_timer": when(
                    ~is_late, add_seconds("arrived_at", processing_s)
                ),
            }
        )

    def on_timer(timers: DataFrame) -> DataFrame:
        return timers.selectExpr(
            "clock AS kind", "seq", "sensor_id", "fired_seq", "watermark"
        )

    return TimerLogic(on_row, on_timer)
