"""Per-sensor baseline mean and standard deviation, computed by iterative sigma clipping."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from gaugeflow.plans.groups import SortedBatch, map_sorted, align_batches_to_groups
from gaugeflow.plans.slices import Slices
from gaugeflow.schemas import BY_SENSOR
from gaugeflow.sources.literal import from_rows
from gaugeflow.storage import materialize

BASELINE_SCHEMA = (
    "sensor_id string, n bigint, n_left bigint, rounds int, mean double, stddev double"
)

# Prevents floating-point error from flagging a constant sensor's values as outliers.
_TOLERANCE = 1e-6


def clipped_baselines(readings: DataFrame, deviations: float = 3.0) -> DataFrame:
    """Compute each sensor's mean and standard deviation after iteratively removing outliers.

    An outlier is more than ``deviations`` standard deviations from the mean. ``rounds`` counts the
    iterations that removed at least one. Readings are pre-aggregated to a count per distinct value,
    after which nearly every sensor fits in a single task. The remaining large sensors need one
    distributed aggregation per iteration.
    """
    if deviations < 1:
        raise ValueError(
            "with fewer than one deviation, all of a sensor's values could be removed"
        )
    distinct_df = readings.groupBy("sensor_id", "temperature").agg(
        expr("count(*) AS copies")
    )
    counts_df = materialize(distinct_df, "temperature-counts")
    slices = Slices.plan(counts_df, BY_SENSOR, ["temperature"])
    small_baselines_df = map_sorted(
        counts_df.filter(~slices.is_split),
        BY_SENSOR,
        ["temperature"],
        lambda batches: (
            _clip_in_task(b, deviations) for b in align_batches_to_groups(batches)
        ),
        BASELINE_SCHEMA,
    )
    if not slices.cuts:
        return small_baselines_df
    large_df = materialize(
        counts_df.filter(slices.is_split).hint("rebalance"), "large-sensors"
    )
    return small_baselines_df.unionByName(_clip_distributed(large_df, deviations))


def _clip_in_task(batch: SortedBatch, deviations: float) -> pa.RecordBatch:
    """Run vectorized sigma clipping on all sensors in a batch, masking outliers with weight 0."""
    sensor_idx = np.cumsum(batch.opens) - 1
    values = batch.array("temperature")
    weights = batch.array("copies").copy()
    n = np.bincount(sensor_idx, weights).astype(np.int64)
    rounds = np.zeros(len(n), dtype=np.int32)
    while True:
        n_left = np.bincount(sensor_idx, weights)
        mean = np.bincount(sensor_idx, weights * values) / n_left
        distance = np.where(weights > 0, np.abs(values - mean[sensor_idx]), 0)
        stddev = np.sqrt(np.bincount(sensor_idx, weights * distance**2) / n_left)
        is_outlier = distance > deviations * stddev[sensor_idx] + _TOLERANCE
        if not is_outlier.any():
            break
        weights[is_outlier] = 0
        rounds[np.unique(sensor_idx[is_outlier])] += 1
    return pa.record_batch(
        {
            "sensor_id": batch.rows["sensor_id"].filter(batch.opens),
            "n": n,
            "n_left": n_left.astype(np.int64),
            "rounds": rounds,
            "mean": mean,
            "stddev": stddev,
        }
    )


def _clip_distributed(counts_df: DataFrame, deviations: float) -> DataFrame:
    """Sigma-clip the sensors that were split into slices. ``Slices.plan`` caps their number.

    A sensor's remaining values always form a range, so each iteration only narrows its bounds.
    """
    spark = counts_df.sparkSession
    row_counts = dict(counts_df.groupBy("sensor_id").sum("copies").collect())
    bounds = dict.fromkeys(row_counts, (-math.inf, math.inf))
    baselines, rounds = [], 0
    while bounds:
        bounds_df = from_rows(
            spark,
            [(sensor_id, *interval) for sensor_id, interval in bounds.items()],
            "sensor_id string, low double, high double",
        )
        inliers_df = counts_df.join(broadcast(bounds_df), "sensor_id")
        inliers_df = inliers_df.filter("temperature BETWEEN low AND high")
        means_df = inliers_df.groupBy("sensor_id").agg(
            expr("sum(copies * temperature) / sum(copies) AS mean")
        )
        stats_df = (
            inliers_df.join(broadcast(means_df), "sensor_id")
            .groupBy("sensor_id", "mean")
            .agg(
                expr("sqrt(sum(copies * pow(temperature - mean, 2)) / sum(copies))"),
                F.sum("copies"),
                F.min("temperature"),
                F.max("temperature"),
            )
        )
        for sensor_id, mean, stddev, n_left, min_value, max_value in stats_df.collect():
            margin = deviations * stddev + _TOLERANCE
            if min_value < mean - margin or max_value > mean + margin:
                bounds[sensor_id] = max(min_value, mean - margin), min(
                    max_value, mean + margin
                )
            else:
                baselines.append(
                    (sensor_id, row_counts[sensor_id], n_left, rounds, mean, stddev)
                )
                del bounds[sensor_id]
        rounds += 1
    return from_rows(spark, baselines, BASELINE_SCHEMA)
