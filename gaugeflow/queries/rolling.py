"""Queries that compute running aggregates for each input row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.jobs import rolling as jobs
from gaugeflow.operators import rolling
from gaugeflow.queries import inputs
from gaugeflow.queries.inputs import BY_ARRIVAL_SQL, COMPLETE_SQL, PARSED_SQL, csv_sql
from gaugeflow.streaming.replay import TableReplay

ROLLING_MAX_SQL = f"""
SELECT seq, sensor_id, first_value(ts) OVER so_far AS first_ts,
    max(temperature) OVER so_far AS max_temperature
FROM {PARSED_SQL} WINDOW so_far AS {BY_ARRIVAL_SQL}
"""


def rolling_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sensor's first timestamp and running max temperature for each parsed line."""
    return rolling.rolling_max(inputs.read_parsed_lines(spark, data_dir))


ROLLING_REDUCE_SQL = f"""
SELECT seq, sensor_id, ts, max(temperature) OVER {BY_ARRIVAL_SQL} AS max_temperature
FROM {PARSED_SQL}
"""


def rolling_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each streamed line's timestamp with its sensor's running max temperature."""
    return inputs.replay_lines(spark, data_dir).run(jobs.track_maximum)


ROLLING_MAX_BY_SQL = f"""
SELECT seq, sensor_id, -best.negated AS best_seq, best.ts, best.temperature
FROM (SELECT seq, sensor_id,
        max(struct_pack(temperature, negated := -seq, ts)) OVER {BY_ARRIVAL_SQL} AS best
      FROM {COMPLETE_SQL})
"""


def rolling_max_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit the sensor's hottest reading so far for each streamed reading."""
    return inputs.replay_readings(spark, data_dir).run(jobs.track_hottest)


ROLLING_MIN_BY_SQL = f"""
SELECT seq, sensor_id, coldest.temperature AS min_temperature, first_ts,
    coldest.seq AS coldest_seq, coldest.ts AS coldest_ts
FROM (SELECT seq, sensor_id, first_value(ts) OVER so_far AS first_ts,
        min(struct_pack(temperature, seq, ts)) OVER so_far AS coldest
      FROM {COMPLETE_SQL} WINDOW so_far AS {BY_ARRIVAL_SQL})
"""


def rolling_min_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sensor's running min temperature and the reading that set it, for each row."""
    return rolling.coldest_so_far(inputs.read_complete_readings(spark, data_dir))


ROLLING_EXTREMES_STREAM_SQL = f"""
SELECT seq, sensor_id, first_ts, max_temperature, coldest.temperature AS min_temperature,
    coldest.seq AS coldest_seq, coldest.ts AS coldest_ts
FROM (SELECT seq, sensor_id, first_value(ts) OVER so_far AS first_ts,
        max(temperature) OVER so_far AS max_temperature,
        min(struct_pack(temperature, seq, ts)) OVER so_far AS coldest
      FROM {PARSED_SQL} WINDOW so_far AS {BY_ARRIVAL_SQL})
"""


def rolling_extremes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit the sensor's running max, running min and coldest reading for each streamed line."""
    return inputs.replay_lines(spark, data_dir).run(jobs.track_extremes)


RUNNING_RECORD_COUNT_SQL = (
    "SELECT seq, row_number() OVER (ORDER BY seq) AS n FROM readings"
)


def running_record_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a global row number to each streamed record in arrival order."""
    return inputs.replay_readings(spark, data_dir).run(jobs.number_records)


KEYED_RUNNING_COUNT_SQL = f"""
SELECT seq, sensor_id, row_number() OVER {BY_ARRIVAL_SQL} AS n
FROM readings WHERE sensor_id IS NOT NULL
"""


def keyed_running_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a per-sensor row number to each streamed record in arrival order."""
    return inputs.replay_readings(spark, data_dir).run(jobs.number_per_sensor)


KEYED_HISTORY_SQL = f"""
SELECT seq, sensor_id, temperature, coalesce(list(temperature) OVER earlier, []) AS history
FROM {COMPLETE_SQL}
WINDOW earlier AS (PARTITION BY sensor_id ORDER BY seq ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
"""


def keyed_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the sensor's previous ten temperatures to each streamed reading."""
    return inputs.replay_readings(spark, data_dir).run(jobs.attach_history, length=10)


COUNT_WINDOW_AVG_SQL = f"""
SELECT seq, sensor_id, (count(*) OVER last_ten)::INT AS n,
    avg(temperature) OVER last_ten AS avg_temp
FROM {COMPLETE_SQL}
WINDOW last_ten AS (PARTITION BY sensor_id ORDER BY seq ROWS 9 PRECEDING)
QUALIFY row_number() OVER {BY_ARRIVAL_SQL} % 2 = 0
"""


def count_window_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each sensor's mean temperature over a sliding count window (size 10, slide 2)."""
    return inputs.replay_readings(spark, data_dir).run(
        jobs.average_recent, size=10, slide=2
    )


RETRACT_CHANGELOG_SQL = f"""
WITH additions AS (
    SELECT seq, sensor_id, count(*) OVER so_far AS cnt, avg(temperature) OVER so_far AS avg_temp,
        lead(seq) OVER so_far AS next_seq
    FROM {csv_sql("sensor_lines")} WINDOW so_far AS {BY_ARRIVAL_SQL})
SELECT seq, true AS is_add, sensor_id, cnt, avg_temp FROM additions
UNION ALL
SELECT next_seq, false, sensor_id, cnt, avg_temp FROM additions WHERE next_seq IS NOT NULL
"""


def retract_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an add/retract changelog of the running count and mean temperature per sensor."""
    return inputs.replay_lines(spark, data_dir).run(jobs.publish_changelog)


MAP_STATE_CLEAR_SQL = """
WITH numbered AS MATERIALIZED (
    SELECT *, event_type = 'error' AS clears,
        row_number() OVER (ORDER BY event_id, event_type, value) AS place
    FROM events
    WHERE user_id IS NOT NULL AND event_type IS NOT NULL AND (clears OR NOT isnan(value))),
dated AS (
    SELECT *,
        count(*) FILTER (clears) OVER (PARTITION BY user_id ORDER BY place) - clears::INT AS era
    FROM numbered)
SELECT event_id, user_id, event_type,
    lag(value) OVER (PARTITION BY user_id, era, event_type ORDER BY place) AS previous_value,
    (count(DISTINCT event_type) OVER (in_era ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW))::INT
        AS size_before,
    CASE WHEN clears THEN 0 ELSE count(DISTINCT event_type) OVER in_era END::INT AS size_after
FROM dated WINDOW in_era AS (PARTITION BY user_id, era ORDER BY place)
"""


def map_state_clear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log each streamed event's lookup in per-user map state; error events clear the state."""
    replay = TableReplay(inputs.table(spark, data_dir, "events"), "event_id")
    return replay.run(jobs.log_map_accesses, clearing_type="error")
