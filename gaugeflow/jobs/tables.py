"""Jobs that register files as views and query them with the DataFrame API or SQL."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.operators import aggregates
from gaugeflow.operators.parsing import prefilter_by_sensor, parse_lines
from gaugeflow.operators.routing import union_feeds
from gaugeflow.schemas import BY_SENSOR, MEASUREMENT, SENSOR_TEMPERATURE
from gaugeflow.sinks.files import csv_table_writer
from gaugeflow.sinks.tables import UpsertTable
from gaugeflow.sources.files import (
    Source,
    register_view,
    stream_csv,
    stream_lines,
    read_csv,
    read_lines,
)
from gaugeflow.streaming.job import StreamJob, to_files, to_sink


def select_sensor(
    spark: SparkSession, source: Source, sensor_id: str, view: str = "sensor"
) -> DataFrame:
    """Register parsed text files as a view and query one sensor's temperatures.

    Rows labelled ``result`` come from the DataFrame API and rows labelled ``sql`` from SQL.
    """
    readings = register_view(view, parse_lines(read_lines(spark, source)))
    results_by_label = {
        "result": aggregates.get_sensor_temperatures(readings, sensor_id),
        "sql": aggregates.get_sensor_temperatures_sql(spark, view, sensor_id),
    }
    return union_feeds(results_by_label, tag="label")


def keep_csv_stats(
    spark: SparkSession,
    source: Source,
    output: str,
    checkpoint: str,
    sensor_id: str,
    table: str = "csv_readings",
    by_sql: bool = False,
) -> StreamJob:
    """Register a CSV stream as a view and maintain the count and mean temperature per sensor.

    Upserts the statistics into ``output/stats`` and appends the temperatures for ``sensor_id``
    to ``output/watched``.
    """
    readings = register_view(table, stream_csv(spark, source, MEASUREMENT))
    if by_sql:
        stats = aggregates.compute_sensor_stats_sql(spark, table)
    else:
        stats = aggregates.compute_sensor_stats(readings)
    schema = "sensor_id string, cnt bigint, avg_temp double"
    stats_sink = UpsertTable(spark, f"{output}/stats", schema, BY_SENSOR)
    stats_job = to_sink(stats, stats_sink, checkpoint, mode="update")

    sensor_job = to_files(
        _read_sensor_stream(spark, source, sensor_id), f"{output}/watched", checkpoint
    )
    return replace(stats_job, writers=[*stats_job.writers, *sensor_job.writers])


def export_sensor_csv(
    spark: SparkSession, source: Source, output: str, checkpoint: str, sensor_id: str
) -> StreamJob:
    """Filter a CSV stream to one sensor and append its ID and temperature to a CSV table."""
    writer = csv_table_writer(
        _read_sensor_stream(spark, source, sensor_id), output, SENSOR_TEMPERATURE
    )
    return StreamJob(
        spark, [writer], checkpoint, lambda: read_csv(spark, output, SENSOR_TEMPERATURE)
    )


def _read_sensor_stream(
    spark: SparkSession, source: Source, sensor_id: str
) -> DataFrame:
    lines = prefilter_by_sensor(stream_lines(spark, source), sensor_id)
    return aggregates.get_sensor_temperatures(
        stream_csv(spark, lines, MEASUREMENT), sensor_id
    )
