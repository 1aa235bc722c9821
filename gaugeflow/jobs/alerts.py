"""Jobs for temperature jump alerts and the merged alert feed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from gaugeflow.functions.clocks import add_seconds
from gaugeflow.functions.temperature import HIGH_LIMIT, HIGH_WARNING, is_above
from gaugeflow.jobs.lateness import TOO_LATE_FILTER, get_previous_max_event_time
from gaugeflow.operators import jumps
from gaugeflow.operators.jumps import JUMP_THRESHOLD
from gaugeflow.operators.parsing import parse_lines
from gaugeflow.operators.routing import union_feeds
from gaugeflow.operators.watermarks import WindowPolicy, with_lateness
from gaugeflow.operators.windows import window_minima
from gaugeflow.schemas import READING_COLUMNS, SENSOR_TEMPERATURE
from gaugeflow.sinks.tables import AppendTable
from gaugeflow.sources.files import Source, stream_readings, read_rows
from gaugeflow.sources.numbered import FileOrder, stream_text_files, number_lines
from gaugeflow.streaming.batch import MicroBatch
from gaugeflow.streaming.clock import ArrivalClock
from gaugeflow.streaming.job import StreamJob, foreach_batch, process_in_order

JUMP_SCHEMA = (
    "seq bigint, sensor_id string, previous_temperature double, temperature double"
)

_COMMON_COLUMNS = ("seq", "sensor_id", "temperature")


def alert_on_jumps(
    spark: SparkSession,
    source: Source,
    output: str,
    checkpoint: str,
    threshold: float = JUMP_THRESHOLD,
) -> StreamJob:
    """Alert when a sensor's consecutive temperatures differ by at least ``threshold``."""
    stream = stream_readings(spark, source, *_COMMON_COLUMNS)
    operator = partial(jumps.jumps, threshold=threshold)
    return process_in_order(
        stream, operator, AppendTable(spark, output, JUMP_SCHEMA), checkpoint
    )


def alert_on_text_jumps(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    threshold: float = JUMP_THRESHOLD,
    file_order: str | FileOrder = "modified",
) -> StreamJob:
    """Alert on jumps in a directory of raw text files, ordered by batch, file and line.

    ``file_order`` sorts the files within a batch: by "modified", "name" or "suffix".
    """
    schema = JUMP_SCHEMA.replace("seq bigint", "file_name string, line_no bigint")
    alerts = AppendTable(spark, output, schema)

    def process_batch(batch: MicroBatch) -> None:
        lines = number_lines(batch.rows, batch.id, file_order)
        readings = batch.share(parse_lines(lines).drop("ts"))
        id_cols = ["file_name", "line_no"]
        batch.write(
            alerts,
            jumps.jumps(
                readings, threshold, place=id_cols, scan=batch.scan("previous")
            ),
        )

    return foreach_batch(
        stream_text_files(spark, source), process_batch, checkpoint, alerts.read
    )


def alert_on_jumps_warm(
    spark: SparkSession,
    source: Source,
    output: str,
    checkpoint: str,
    stored: Source,
    threshold: float = JUMP_THRESHOLD,
) -> StreamJob:
    """Alert on jumps, bootstrapping state from a temperature table on the first run only."""
    return process_in_order(
        stream_readings(spark, source, *_COMMON_COLUMNS),
        partial(jumps.jumps_with_origin, threshold=threshold),
        AppendTable(spark, output, f"{JUMP_SCHEMA}, from_store boolean"),
        checkpoint,
        initial=lambda: jumps.to_initial_state(
            read_rows(spark, stored, SENSOR_TEMPERATURE)
        ),
    )


def alert_on_window_jumps(
    spark: SparkSession,
    source: Source,
    output: str,
    checkpoint: str,
    size_s: int = 15,
    threshold: float = JUMP_THRESHOLD,
) -> StreamJob:
    """Alert when a sensor's minimum jumps between windows. Requires ``arrived_at`` order."""
    key_schema = "sensor_id string, window_start timestamp"
    alerts = AppendTable(
        spark, output, f"{key_schema}, previous_min double, min_temperature double"
    )

    def process_batch(batch: MicroBatch) -> None:
        clock = ArrivalClock(batch)
        open_windows = batch.held("open", f"{key_schema}, min_temperature double")
        minima = batch.share(window_minima(clock.rows, size_s, open_windows))
        is_closed = clock.has_reached(add_seconds("window_start", size_s))
        batch.hold("open", minima.filter(~is_closed))
        scan = batch.scan("previous")
        batch.write(
            alerts,
            jumps.detect_window_jumps(minima.filter(is_closed), threshold, scan=scan),
        )

    stream = stream_readings(spark, source, "sensor_id", "arrived_at", "temperature")
    return foreach_batch(
        stream, process_batch, checkpoint, alerts.read, holds_back=True
    )


def merge_alerts(
    spark: SparkSession,
    source: Source,
    output: str,
    checkpoint: str,
    limit: float = HIGH_LIMIT,
    threshold: float = JUMP_THRESHOLD,
    size_s: int = 15,
    delay_s: int = 3,
    lateness_s: int = 60,
) -> StreamJob:
    """Append the alerts for high temperatures, jumps and too-late readings to one feed."""
    policy = WindowPolicy(size_s, delay_s, lateness_s)
    schema = (
        "seq bigint, kind string, sensor_id string, temperature double, "
        "previous_temperature double, watermark bigint"
    )
    sink = AppendTable(spark, output, schema)

    def process_batch(batch: MicroBatch) -> None:
        classified = with_lateness(
            batch.rows, policy, get_previous_max_event_time(batch)
        )
        alerts_by_kind = {
            HIGH_WARNING: batch.rows.filter(is_above(col("temperature"), limit)).select(
                *_COMMON_COLUMNS
            ),
            "jump": jumps.jumps(batch.rows, threshold, scan=batch.scan("previous")),
            "too_late": classified.filter(TOO_LATE_FILTER).select(
                *_COMMON_COLUMNS, "watermark"
            ),
        }
        batch.write(sink, union_feeds(alerts_by_kind, tag="kind"))

    return foreach_batch(
        stream_readings(spark, source, *READING_COLUMNS),
        process_batch,
        checkpoint,
        sink.read,
    )
