"""One-step-ahead temperature forecast, a better alert baseline than the previous value.

The previous value is noisy, and a poor predictor after a spike or fault code. A single linear
model shared by all sensors predicts the change from the previous value, using the last few values
and the sensor's long-run mean.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from gaugeflow.functions.numbers import is_finite
from gaugeflow.operators.quantiles import exact_integer_quantile
from gaugeflow.plans.folds import last_n, row_count, total
from gaugeflow.plans.scan import running
from gaugeflow.schemas import ARRIVAL_ORDER, BY_SENSOR
from gaugeflow.storage import materialize

_HISTORY_LENGTH = 5
# A value more than this many degrees from the recent median is treated as a spike.
_SPIKE_THRESHOLD = 5
# Terms are clamped to this magnitude so that one extreme value cannot dominate a sum.
_MAX_ABS_DEGREES = 250

_FEATURES = {
    "leave_spike": "if(spiked, usual - previous_temperature, 0)",
    "leave_repeated_spike": "if(spiked AND older = previous_temperature, usual - older, 0)",
    "towards_median": "if(spiked, 0, usual - previous_temperature)",
    "last_step": "if(restless, 0, previous_temperature - older)",
    "towards_norm": "if(restless, norm - previous_temperature, 0)",
}


def forecast_features(readings: DataFrame) -> DataFrame:
    """Build model features from earlier values only, skipping each sensor's first reading."""
    columns = "seq", "sensor_id", "temperature"
    history_df = running(
        readings.select(*columns),
        BY_SENSOR,
        ARRIVAL_ORDER,
        history=last_n("temperature", _HISTORY_LENGTH).before(),
        n=row_count().before(),
        # Sum whole tenths of a degree so that the result does not depend on summation order.
        tenths=total(f"10 * {_clamp_degrees('temperature')}").before(),
    )
    return (
        history_df.filter("n > 0")
        .selectExpr("*", "sort_array(history) AS ranked")
        .selectExpr(
            *columns,
            "element_at(history, -1) AS previous_temperature",
            "history[greatest(size(history) - 2, 0)] AS older",
            "ranked[int(size(ranked) / 2)] AS usual",
            "tenths / (10 * n) AS norm",
            f"element_at(ranked, -1) - ranked[0] > {_SPIKE_THRESHOLD} AS restless",
        )
        .selectExpr(
            "*", f"abs(previous_temperature - usual) > {_SPIKE_THRESHOLD} AS spiked"
        )
        .selectExpr(
            *columns,
            "previous_temperature",
            *(f"{sql} {name}" for name, sql in _FEATURES.items()),
        )
    )


def fit_forecast(features: DataFrame) -> list[float]:
    """Fit a ridge regression for the next change, aggregating the normal equations in Spark."""
    terms = [
        _clamp_degrees(term)
        for term in (*_FEATURES, "temperature - previous_temperature")
    ]
    pairs = list(combinations_with_replacement(range(len(terms)), 2))
    sums_df = features.selectExpr(
        *(f"coalesce(sum({terms[i]} * {terms[j]}), 0)" for i, j in pairs)
    )
    moments = np.zeros((len(terms), len(terms)))
    for (i, j), product_sum in zip(pairs, sums_df.first()):
        moments[i, j] = moments[j, i] = product_sum
    weights = np.linalg.solve(
        moments[:-1, :-1] + np.eye(len(_FEATURES)), moments[:-1, -1]
    )
    # Round for reproducibility: the last digits depend on task completion order.
    return weights.round(4).tolist()


def predict(features: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Replace the features with ``predicted``, falling back to the previous value on overflow."""
    delta = sum(
        col(name) * weight for name, weight in zip(_FEATURES, weights, strict=True)
    )
    previous = col("previous_temperature")
    predicted = when(is_finite(previous + delta), previous + delta).otherwise(previous)
    return features.withColumn("predicted", predicted).drop(*_FEATURES)


def holdout_forecast(readings: DataFrame, training_percent: int = 80) -> DataFrame:
    """Train on the earliest ``training_percent`` of arrivals and predict the rest."""
    split_seq = exact_integer_quantile(readings, "seq", training_percent, 100)
    is_training = lit(False) if split_seq is None else col("seq") <= split_seq
    features = materialize(forecast_features(readings), "forecast-features")
    return predict(
        features.filter(~is_training), fit_forecast(features.filter(is_training))
    )


def _clamp_degrees(expr: str) -> str:
    return f"greatest(least({expr}, {_MAX_ABS_DEGREES}), -{_MAX_ABS_DEGREES})"
