"""Queries for jump alerts, the merged alert feed and the end-to-end monitoring pipeline."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, rtrim, url_decode

from gaugeflow.jobs import alerts
from gaugeflow.jobs.monitor import monitor_sensors
from gaugeflow.operators.jumps import jumps_in_either_order
from gaugeflow.queries import inputs
from gaugeflow.queries.inputs import (
    BY_ARRIVAL_SQL,
    COMPLETE_SQL,
    PARSED_SQL,
    arrival_window_sql,
    parsed_sql,
)
from gaugeflow.queries.lateness import CLASSIFIED_SQL
from gaugeflow.sources.numbered import FILE_ORDERS, TextFile
from gaugeflow.streaming.replay import FileReplay

JUMP_ALERT_SQL = f"""
SELECT seq, sensor_id, lag(temperature) OVER {BY_ARRIVAL_SQL} AS previous_temperature, temperature
FROM {COMPLETE_SQL} QUALIFY abs(temperature - previous_temperature) >= 10
"""


def jump_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streamed readings that differ from the sensor's previous one by 10 degrees or more."""
    return inputs.replay_readings(spark, data_dir).run(alerts.alert_on_jumps)


_FILE_LINES_SQL = """(
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY seq) AS line_no,
        regexp_extract(file_name, '(?s)-(.*)', 1) AS suffix
    FROM sensor_lines)"""

TEXT_FOLDER_ALERTS_SQL = f"""
SELECT file_name, line_no, sensor_id,
    lag(temperature) OVER (PARTITION BY sensor_id ORDER BY suffix, file_name, line_no)
        AS previous_temperature,
    temperature
FROM {parsed_sql(_FILE_LINES_SQL)} QUALIFY abs(temperature - previous_temperature) >= 10
"""


def text_folder_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect jumps in the raw gateway text files, ordered by the timestamp in each file name."""
    suffix_sort_key = FILE_ORDERS["suffix"]
    replay = FileReplay(inputs.table(spark, data_dir, "sensor_lines"), suffix_sort_key)

    def decoded_sort_key(file: TextFile):
        return suffix_sort_key(file._replace(name=unquote(file.name.removesuffix("%"))))

    jumps = replay.run(alerts.alert_on_text_jumps, file_order=decoded_sort_key)
    return jumps.withColumn("file_name", url_decode(rtrim("file_name", lit("%"))))


JUMP_ALERT_WARM_START_SQL = f"""
SELECT seq, sensor_id, coalesce(earlier, stored) AS previous_temperature, temperature,
    earlier IS NULL AS from_store
FROM (SELECT *, lag(temperature) OVER {BY_ARRIVAL_SQL} AS earlier FROM {COMPLETE_SQL})
LEFT JOIN (SELECT sensor_id, temperature AS stored FROM sensor_temp WHERE isfinite(temperature))
    USING (sensor_id)
WHERE abs(temperature - previous_temperature) >= 10
"""


def jump_alert_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return jump alerts with the job's state initialized from the stored latest temperatures."""
    stored_path = inputs.get_table_path(data_dir, "sensor_temp")
    return inputs.replay_readings(spark, data_dir).run(
        alerts.alert_on_jumps_warm, stored=stored_path
    )


JUMP_ALERT_BACKFILL_SQL = f"""
SELECT seq, sensor_id, ts, temperature,
    coalesce(abs(temperature - lag(temperature) OVER arrivals) >= 10, false) AS by_arrival,
    coalesce(abs(temperature - lag(temperature) OVER moments) >= 10, false) AS by_event_time
FROM {COMPLETE_SQL}
WINDOW arrivals AS {BY_ARRIVAL_SQL}, moments AS (PARTITION BY sensor_id ORDER BY ts, seq)
QUALIFY by_arrival OR by_event_time
"""


def jump_alert_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings flagged as jumps in arrival order, event-time order or both."""
    return jumps_in_either_order(inputs.read_complete_readings(spark, data_dir))


WINDOW_JUMP_ALERT_SQL = f"""
SELECT sensor_id, window_start,
    lag(min_temperature) OVER (PARTITION BY sensor_id ORDER BY window_start) AS previous_min,
    min_temperature
FROM (SELECT sensor_id, {arrival_window_sql(15)} AS window_start, min(temperature) AS min_temperature
      FROM {COMPLETE_SQL} GROUP BY 1, 2)
QUALIFY abs(min_temperature - previous_min) >= 10
"""


def window_jump_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return windows whose minimum differs from the previous window's by 10 degrees or more."""
    return inputs.replay_feed(spark, data_dir, "arrived_at").run(
        alerts.alert_on_window_jumps
    )


ALERT_FEED_SQL = f"""
SELECT seq, 'high warning' AS kind, sensor_id, temperature
FROM {COMPLETE_SQL} WHERE temperature > 30
UNION ALL BY NAME
SELECT *, 'jump' AS kind FROM ({JUMP_ALERT_SQL})
UNION ALL BY NAME
SELECT seq, lateness AS kind, sensor_id, temperature, watermark
FROM {CLASSIFIED_SQL} WHERE lateness = 'too_late'
"""


def alert_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single feed of alerts for high temperatures, jumps and too-late readings."""
    return inputs.replay_readings(spark, data_dir).run(alerts.merge_alerts)


SENSOR_MONITOR_SQL = f"""
SELECT sensor_id, count(*) FILTER (temperature > 30) AS n_high,
    count(*) FILTER (temperature <= 30) AS n_low,
    count(*) FILTER (abs(temperature - earlier) >= 10) AS n_jumps,
    max(seq) AS last_seq, arg_max(temperature, seq) AS last_temperature
FROM (SELECT *, lag(temperature) OVER {BY_ARRIVAL_SQL} AS earlier FROM {PARSED_SQL})
GROUP BY sensor_id
"""


def sensor_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a per-sensor summary of all monitoring pipeline outputs."""
    return inputs.replay_lines(spark, data_dir).run(monitor_sensors)
