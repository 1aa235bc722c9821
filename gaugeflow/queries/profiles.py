"""Statistical profiling queries: quantiles, baselines, sensor clustering and forecasting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.operators.bands import learn_bands
from gaugeflow.operators.baselines import clipped_baselines
from gaugeflow.operators.forecast import holdout_forecast
from gaugeflow.operators.quantiles import delay_quantiles, temperature_quantiles
from gaugeflow.queries import inputs
from gaugeflow.queries.inputs import COMPLETE_SQL, arrival_window_sql

APPROX_DELAY_QUANTILES_SQL = f"""
SELECT hour_start, pct, len(delays) AS n, delays[(pct * len(delays) + 99) // 100] AS delay_s
FROM (
    SELECT *, unnest([50, 90, 95, 99]) AS pct
    FROM (SELECT {arrival_window_sql(3600)} AS hour_start,
              list_sort(list(floor(epoch(arrived_at))::BIGINT - ts)) AS delays
          FROM readings WHERE ts IS NOT NULL GROUP BY 1))
"""


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly percentiles of arrival delay."""
    return delay_quantiles(inputs.table(spark, data_dir, "readings"))


def approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th temperature percentiles for each sensor."""
    return temperature_quantiles(inputs.read_complete_readings(spark, data_dir))


CLIPPED_BASELINE_SQL = f"""
WITH RECURSIVE passes AS (
    SELECT sensor_id, count(*) AS n, 0 AS rounds, list(temperature) AS kept
    FROM {COMPLETE_SQL} GROUP BY sensor_id
    UNION ALL
    SELECT sensor_id, n, rounds + 1, within
    FROM (SELECT *, [value FOR value IN kept IF abs(value - mean) <= reach] AS within
          FROM (SELECT *, list_avg(kept) AS mean, 3 * list_stddev_pop(kept) + 1e-6 AS reach
                FROM passes))
    WHERE len(within) < len(kept))
SELECT sensor_id, n, len(kept) AS n_left, rounds, list_avg(kept) AS mean,
    list_stddev_pop(kept) AS stddev
FROM passes QUALIFY rounds = max(rounds) OVER (PARTITION BY sensor_id)
"""


def clipped_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's mean and standard deviation after iterative 3-sigma clipping."""
    return clipped_baselines(inputs.read_complete_readings(spark, data_dir))


def learned_sensor_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sensors into three bands by mean temperature."""
    return learn_bands(inputs.read_complete_readings(spark, data_dir))


def temperature_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the last 20% of readings with a model trained on the first 80%."""
    return holdout_forecast(inputs.read_complete_readings(spark, data_dir))
