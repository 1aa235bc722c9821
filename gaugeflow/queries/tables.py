"""Queries over text and CSV files registered as tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.jobs import tables
from gaugeflow.queries import inputs
from gaugeflow.queries.inputs import PARSED_SQL, csv_sql

VIEW_FILTER_SQL = f"""
SELECT unnest(['result', 'sql']) AS label, sensor_id, temperature
FROM {PARSED_SQL} WHERE sensor_id = 'sensor_1'
"""


def view_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select ``sensor_1`` temperatures from a view using both the DataFrame API and SQL."""
    staging_dir = inputs.stage_text_files(inputs.sensor_lines(spark, data_dir))
    return tables.select_sensor(spark, staging_dir, sensor_id="sensor_1")


CSV_TABLE_STATS_SQL = f"""
SELECT sensor_id, count(*) AS cnt, avg(temperature) AS avg_temp
FROM {csv_sql("sensor_lines")} GROUP BY sensor_id
"""


def csv_table_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and mean temperature per sensor from a streaming CSV table."""
    replay = inputs.replay_lines(spark, data_dir, as_text=True)
    return replay.run(tables.keep_csv_stats, sensor_id="sensor_6")


CSV_SINK_SQL = f"""
SELECT sensor_id, temperature FROM {csv_sql("sensor_lines")} WHERE sensor_id = 'sensor_6'
"""


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``sensor_6`` temperatures to a CSV sink and return the written rows."""
    replay = inputs.replay_lines(spark, data_dir, as_text=True)
    return replay.run(tables.export_sensor_csv, sensor_id="sensor_6")
