"""Watermark and late-data queries: 15s windows, 3s watermark delay, 60s allowed lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.jobs import lateness as jobs
from gaugeflow.operators import lateness, watermarks
from gaugeflow.queries import inputs
from gaugeflow.queries.inputs import COMPLETE_SQL, PARSED_SQL
from gaugeflow.sources.files import register_view

_HIGH_WATER_SQL = (
    "max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
)

CLASSIFIED_SQL = f"""(
    SELECT *, high_water - 3 AS watermark,
        CASE WHEN watermark >= window_start + 75 THEN 'too_late'
            WHEN watermark >= window_start + 15 THEN 'late' ELSE 'on_time' END AS lateness
    FROM (SELECT *, {_HIGH_WATER_SQL} AS high_water FROM {COMPLETE_SQL}))"""

WATERMARK_BOUNDED_SQL = f"""
SELECT seq, sensor_id, window_start, watermark, lateness FROM {CLASSIFIED_SQL}
"""


def watermark_bounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watermark and lateness category for each reading."""
    classified_df = watermarks.with_lateness(
        inputs.read_complete_readings(spark, data_dir)
    )
    return classified_df.select(
        "seq", "sensor_id", "window_start", "watermark", "lateness"
    )


WATERMARK_ASCENDING_SQL = f"""
SELECT seq, sensor_id, high_water - ts AS behind, high_water >= window_start + 15 AS window_closed
FROM {CLASSIFIED_SQL} WHERE ts < high_water
"""


def watermark_ascending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings that arrived out of event-time order."""
    return watermarks.out_of_order(inputs.read_complete_readings(spark, data_dir))


ROWTIME_ATTRIBUTE_SQL = f"""
SELECT seq, sensor_id, make_timestamp(ts * 1000000) AS event_time, temperature,
    make_timestamp(({_HIGH_WATER_SQL} - 2) * 1000000) AS watermark
FROM {PARSED_SQL} WHERE ts BETWEEN 0 AND 253402300799
"""


def rowtime_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the parsed lines as a view with event time and a two-second watermark delay."""
    event_time_df = watermarks.event_time_table(
        inputs.read_parsed_lines(spark, data_dir), delay_s=2
    )
    return register_view("timed_readings", event_time_df)


LATENESS_REPORT_SQL = f"""
SELECT sensor_id, count(*) FILTER (lateness = 'on_time') AS n_on_time,
    count(*) FILTER (lateness = 'late') AS n_late,
    count(*) FILTER (lateness = 'too_late') AS n_too_late,
    greatest(max(watermark - ts), 0) AS max_behind
FROM {CLASSIFIED_SQL} GROUP BY sensor_id
"""


def lateness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time, late and too-late readings per sensor."""
    return lateness.lateness_by_sensor(inputs.read_complete_readings(spark, data_dir))


WATERMARK_DELAY_TUNING_SQL = f"""
SELECT delay_s, lateness_s, count(seq) FILTER (overdue IS NULL OR overdue < delay_s) AS n_on_time,
    count(seq) FILTER (overdue >= delay_s AND overdue < delay_s + lateness_s) AS n_late,
    count(seq) FILTER (overdue >= delay_s + lateness_s) AS n_too_late
FROM (SELECT *, unnest([0, 60, 300]) AS lateness_s FROM unnest([0, 2, 3, 10, 30]) delays(delay_s))
LEFT JOIN (SELECT seq, high_water - window_start - 15 AS overdue FROM {CLASSIFIED_SQL}) ON true
GROUP BY delay_s, lateness_s
"""


def watermark_delay_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings per lateness category for 15 pairs of watermark delay and allowed lateness."""
    return lateness.lateness_by_setting(inputs.read_complete_readings(spark, data_dir))


ALLOWED_LATENESS_SQL = f"""
SELECT sensor_id, window_start, firing, CASE WHEN lateness = 'late' THEN seq END AS late_seq,
    coldest.ts, coldest.temperature
FROM (
    SELECT *, count(*) FILTER (lateness = 'late') OVER so_far AS firing,
        min(struct_pack(temperature, seq, ts)) OVER so_far AS coldest
    FROM {CLASSIFIED_SQL} WHERE lateness <> 'too_late'
    WINDOW so_far AS (PARTITION BY sensor_id, window_start ORDER BY seq))
QUALIFY seq = max(seq) OVER (PARTITION BY sensor_id, window_start, firing)
"""


def allowed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coldest reading at each window firing, including updates for late data."""
    return lateness.window_firings(inputs.read_complete_readings(spark, data_dir))


ALLOWED_LATENESS_STREAM_SQL = ALLOWED_LATENESS_SQL


def allowed_lateness_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ``allowed_lateness`` firings, evicting window state after the allowed lateness."""
    return inputs.replay_readings(spark, data_dir).run(jobs.publish_firings)


EVENT_WINDOW_MIN_BY_SQL = f"""
SELECT sensor_id, window_start, seq, ts, temperature
FROM {CLASSIFIED_SQL} WHERE lateness <> 'too_late'
QUALIFY row_number() OVER (PARTITION BY sensor_id, window_start ORDER BY temperature, seq) = 1
"""


def event_window_min_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coldest reading stored per sensor and window once the stream completes."""
    replay = inputs.replay_readings(spark, data_dir)
    return replay.run(jobs.coldest_per_window, side_output=f"{replay.folder}/too_late")


LATE_SIDE_OUTPUT_SQL = f"""
SELECT seq, sensor_id, ts, temperature FROM {CLASSIFIED_SQL} WHERE lateness = 'too_late'
"""


def late_side_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streamed readings that arrived after their window's allowed lateness expired."""
    return inputs.replay_readings(spark, data_dir).run(jobs.capture_too_late)


LATE_RECONCILE_SQL = f"""
SELECT sensor_id, window_start, count(*) FILTER (lateness <> 'too_late') AS n_accepted,
    count(*) FILTER (lateness = 'too_late') AS n_recovered,
    sum(temperature) FILTER (lateness <> 'too_late') AS sum_before, sum(temperature) AS sum_after
FROM {CLASSIFIED_SQL} GROUP BY sensor_id, window_start
"""


def late_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge too-late readings from the side output into the stored window sums."""
    output_dir = inputs.new_output_path(spark)
    sums_path = f"{output_dir}/sums"
    too_late_path = f"{output_dir}/too_late"
    jobs.store_window_sums(
        spark, inputs.get_table_path(data_dir, "readings"), sums_path, too_late_path
    )
    return jobs.reconcile_window_sums(spark, sums_path, too_late_path)
