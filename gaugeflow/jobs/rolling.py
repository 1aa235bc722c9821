"""Streaming jobs that compute running aggregates for each input row."""

from __future__ import annotations

from functools import partial

from pyspark.sql import SparkSession

from gaugeflow.operators import rolling
from gaugeflow.operators.maps import compute_map_accesses
from gaugeflow.operators.parsing import parse_csv
from gaugeflow.schemas import EVENT, FEED, READING_COLUMNS, SENSOR_LINE
from gaugeflow.sinks.tables import AppendTable
from gaugeflow.sources.files import (
    Source,
    stream_parsed_readings,
    stream_readings,
    stream_rows,
)
from gaugeflow.streaming.batch import MicroBatch
from gaugeflow.streaming.job import StreamJob, foreach_batch, process_in_order


def number_records(
    spark: SparkSession, source: Source, output: str, checkpoint: str
) -> StreamJob:
    """Assign each record a global row number in arrival order, starting at 1."""
    stream = stream_rows(spark, source, FEED).select("seq")
    sink = AppendTable(spark, output, "seq bigint, n bigint")
    return process_in_order(stream, rolling.record_numbers, sink, checkpoint)


def number_per_sensor(
    spark: SparkSession, source: Source, output: str, checkpoint: str
) -> StreamJob:
    """Assign each record a per-sensor row number in arrival order, starting at 1."""
    stream = stream_rows(spark, source, FEED).select("seq", "sensor_id")
    sink = AppendTable(spark, output, "seq bigint, sensor_id string, n bigint")
    return process_in_order(stream, rolling.sensor_record_numbers, sink, checkpoint)


def track_maximum(
    spark: SparkSession, source: Source, output: str, checkpoint: str
) -> StreamJob:
    """For each sensor line, emit its timestamp and the sensor's running maximum temperature."""
    schema = "seq bigint, sensor_id string, ts bigint, max_temperature double"
    sink = AppendTable(spark, output, schema)
    stream = stream_parsed_readings(spark, source)
    return process_in_order(
        stream, rolling.max_with_latest_time, sink, checkpoint, cache=True
    )


def track_extremes(
    spark: SparkSession, source: Source, output: str, checkpoint: str
) -> StreamJob:
    """For each sensor line, emit the sensor's running maximum, minimum and coldest reading."""
    schema = (
        "seq bigint, sensor_id string, first_ts bigint, max_temperature double, "
        "min_temperature double, coldest_seq bigint, coldest_ts bigint"
    )
    sink = AppendTable(spark, output, schema)
    stream = stream_parsed_readings(spark, source)
    return process_in_order(
        stream, rolling.rolling_extremes, sink, checkpoint, cache=True
    )


def track_hottest(
    spark: SparkSession, source: Source, output: str, checkpoint: str
) -> StreamJob:
    """For each reading, emit the sensor's highest-temperature reading so far."""
    schema = (
        "seq bigint, sensor_id string, best_seq bigint, ts bigint, temperature double"
    )
    stream = stream_readings(spark, source, *READING_COLUMNS)
    return process_in_order(
        stream, rolling.hottest_so_far, AppendTable(spark, output, schema), checkpoint
    )


def attach_history(
    spark: SparkSession, source: Source, output: str, checkpoint: str, length: int = 10
) -> StreamJob:
    """Add an array of the sensor's recent temperatures to each reading."""
    schema = "seq bigint, sensor_id string, temperature double, history array<double>"
    stream = stream_readings(spark, source, "seq", "sensor_id", "temperature")
    operator = partial(rolling.with_history, length=length)
    return process_in_order(
        stream, operator, AppendTable(spark, output, schema), checkpoint
    )


def average_recent(
    spark: SparkSession,
    source: Source,
    output: str,
    checkpoint: str,
    size: int = 10,
    slide: int = 2,
) -> StreamJob:
    """Emit each sensor's mean temperature over its last ``size`` rows, every ``slide`` rows."""
    schema = "seq bigint, sensor_id string, n int, avg_temp double"
    stream = stream_readings(spark, source, "seq", "sensor_id", "temperature")
    operator = partial(rolling.count_window_means, size=size, slide=slide)
    return process_in_order(
        stream, operator, AppendTable(spark, output, schema), checkpoint
    )


def publish_changelog(
    spark: SparkSession, source: Source, output: str, checkpoint: str
) -> StreamJob:
    """Parse CSV lines and emit a changelog of the running count and mean per sensor."""
    schema = "seq bigint, is_add boolean, sensor_id string, cnt bigint, avg_temp double"
    sink = AppendTable(spark, output, schema)
    stream = parse_csv(
        stream_rows(spark, source, SENSOR_LINE).select("seq", "line")
    ).drop("ts")
    return process_in_order(
        stream, rolling.stats_changelog, sink, checkpoint, cache=True
    )


def log_map_accesses(
    spark: SparkSession,
    source: Source,
    output: str,
    checkpoint: str,
    clearing_type: str = "error",
) -> StreamJob:
    """Log the previous value and map sizes as each event updates or clears its user's map state."""
    schema = (
        "event_id bigint, user_id bigint, event_type string, previous_value double, "
        "size_before int, size_after int"
    )
    sink = AppendTable(spark, output, schema)

    def process_batch(batch: MicroBatch) -> None:
        accesses = compute_map_accesses(
            batch.rows, clearing_type, scans=batch.scan, share=batch.share
        )
        batch.write(sink, accesses)

    return foreach_batch(
        stream_rows(spark, source, EVENT), process_batch, checkpoint, sink.read
    )
