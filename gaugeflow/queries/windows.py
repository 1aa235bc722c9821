"""Tumbling window and session window queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.jobs import windows as jobs
from gaugeflow.operators import windows
from gaugeflow.operators.sessions import sessions
from gaugeflow.queries import inputs
from gaugeflow.queries.inputs import COMPLETE_SQL, arrival_window_sql, floor_sql

TUMBLING_COUNT_SQL = f"""
SELECT sensor_id, {arrival_window_sql(15)} AS window_start, count(*) AS n
FROM {COMPLETE_SQL} GROUP BY 1, 2
"""


def tumbling_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed readings per sensor and 15-second arrival-time window."""
    return inputs.replay_feed(spark, data_dir, "seq").run(jobs.count_windows)


TUMBLING_SUM_SQL = f"""
SELECT sensor_id, {arrival_window_sql(15)} AS window_start, arg_min(ts, seq) AS first_ts,
    sum(temperature) AS sum_temperature
FROM {COMPLETE_SQL} GROUP BY 1, 2
"""


def tumbling_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum temperatures per sensor and 15-second arrival-time window."""
    return inputs.replay_feed(spark, data_dir, "seq").run(jobs.sum_windows)


TUMBLING_FULL_WINDOW_SQL = f"""
SELECT sensor_id, epoch_ms(window_start) + 15000 AS window_end_ms, n FROM ({TUMBLING_COUNT_SQL})
"""


def tumbling_full_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit the end time and row count of each 15-second window once, when it closes."""
    return inputs.replay_feed(spark, data_dir, "arrived_at").run(jobs.close_windows)


def live_clock_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and sum per sensor and 15-second processing-time (wall-clock) window."""
    return inputs.run_in_place(spark, data_dir, "readings", jobs.watch_windows)


def approx_active_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct sensors in each minute of the stream."""
    return inputs.run_in_place(spark, data_dir, "readings", jobs.count_active_sensors)


WINDOW_ROLLUP_SQL = f"""
SELECT size_s, sensor_id, {floor_sql("ts", "size_s")} AS window_start, count(*) AS n,
    avg(temperature) AS avg_temp, min(temperature) AS min_temperature,
    max(temperature) AS max_temperature
FROM (SELECT *, unnest([15, 60, 3600]) AS size_s FROM {COMPLETE_SQL}) GROUP BY 1, 2, 3
"""


def window_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate readings per sensor over 15-second, one-minute and one-hour event-time windows."""
    return windows.window_rollup(inputs.read_complete_readings(spark, data_dir))


FLEET_WINDOW_MAX_BY_SQL = f"""
SELECT window_start, count(*) AS n,
    count(DISTINCT sensor_id) FILTER (temperature > 30) AS n_hot_sensors,
    first(seq ORDER BY temperature DESC, seq) AS seq,
    first(sensor_id ORDER BY temperature DESC, seq) AS sensor_id, max(temperature) AS temperature
FROM {COMPLETE_SQL} GROUP BY window_start
"""


def fleet_window_max_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall hottest reading and hot sensor count per 15-second event-time window."""
    return windows.fleet_hottest(inputs.read_complete_readings(spark, data_dir))


BAND_CENSUS_SQL = f"""
WITH standing AS (
    SELECT temperature, {arrival_window_sql(60)} AS since,
        lead({arrival_window_sql(60)}) OVER (PARTITION BY sensor_id ORDER BY arrived_at, seq) AS ended
    FROM {COMPLETE_SQL})
SELECT minute_start, count(*) FILTER (temperature <= 10) AS n_low,
    count(*) FILTER (temperature > 10 AND temperature <= 30) AS n_mid,
    count(*) FILTER (temperature > 30) AS n_high
FROM (SELECT DISTINCT since AS minute_start FROM standing)
JOIN standing ON since <= minute_start AND minute_start < coalesce(ended, 'infinity')
GROUP BY minute_start
"""


def band_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sensors per temperature band and minute, based on each sensor's latest reading."""
    return windows.band_census(inputs.read_complete_readings(spark, data_dir))


SESSION_TABLE_MERGE_SQL = f"""
SELECT sensor_id, min(ts) AS session_start, max(ts) + 60 AS session_end, count(*) AS n,
    min(temperature) AS min_temperature, max(temperature) AS max_temperature
FROM (
    SELECT *, count(*) FILTER (gap > 60) OVER (PARTITION BY sensor_id ORDER BY ts) AS number
    FROM (SELECT *, ts - lag(ts) OVER (PARTITION BY sensor_id ORDER BY ts) AS gap
          FROM {COMPLETE_SQL}))
GROUP BY sensor_id, number
"""


def session_table_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the out-of-order stream and return the final session table."""
    return inputs.replay_readings(spark, data_dir).run(jobs.keep_sessions)


SESSION_COUNT_SQL = f"""
SELECT sensor_id, session_start, session_end, n FROM ({SESSION_TABLE_MERGE_SQL})
"""


def session_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings per sensor and event-time session, using a one-minute gap."""
    sessions_df = sessions(inputs.read_complete_readings(spark, data_dir), gap_s=60)
    return sessions_df.select("sensor_id", "session_start", "session_end", "n")
