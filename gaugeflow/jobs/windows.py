"""Jobs that aggregate readings by ``arrived_at`` window or event-time session."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, unix_millis, window

from gaugeflow.functions.clocks import add_seconds
from gaugeflow.operators import windows
from gaugeflow.operators.aggregates import estimate_active_sensors
from gaugeflow.operators.sessions import (
    SESSION,
    SESSION_KEY,
    merge_sessions,
    build_partial_sessions,
    within_reach,
)
from gaugeflow.operators.windows import SENSOR_WINDOW
from gaugeflow.schemas import FEED, READING_COLUMNS
from gaugeflow.sinks.tables import AppendTable, UpsertTable
from gaugeflow.sources.files import Source, stream_readings, stream_rows
from gaugeflow.streaming.batch import MicroBatch
from gaugeflow.streaming.clock import ArrivalClock, with_batch_timestamp
from gaugeflow.streaming.job import StreamJob, foreach_batch, to_sink

_WINDOW_KEY_SCHEMA = "sensor_id string, window_start timestamp"


def count_windows(
    spark: SparkSession, source: Source, output: str, checkpoint: str, size_s: int = 15
) -> StreamJob:
    """Count readings per sensor and window, allowing out-of-order input.

    A watermark would drop late rows, and without one the state would grow unbounded. The job is
    therefore stateless: each batch writes partial counts, which the table sums.
    """
    sink = UpsertTable(
        spark,
        output,
        f"{_WINDOW_KEY_SCHEMA}, n bigint",
        SENSOR_WINDOW,
        windows.merge_counts,
    )

    def process_batch(batch: MicroBatch) -> None:
        batch.write(sink, windows.window_counts(batch.rows, size_s))

    stream = stream_readings(spark, source, "sensor_id", "arrived_at")
    return foreach_batch(stream, process_batch, checkpoint, sink.read)


def sum_windows(
    spark: SparkSession, source: Source, output: str, checkpoint: str, size_s: int = 15
) -> StreamJob:
    """Sum temperatures per window, handling out-of-order input as ``count_windows`` does."""
    schema = f"{_WINDOW_KEY_SCHEMA}, first_seq bigint, first_ts bigint, sum_temperature double"
    sink = UpsertTable(spark, output, schema, SENSOR_WINDOW, windows.merge_sums)

    def process_batch(batch: MicroBatch) -> None:
        batch.write(sink, windows.window_sums(batch.rows, size_s))

    stream = stream_readings(spark, source, *READING_COLUMNS, "arrived_at")
    return foreach_batch(
        stream, process_batch, checkpoint, lambda: sink.read().drop("first_seq")
    )


def close_windows(
    spark: SparkSession, source: Source, output: str, checkpoint: str, size_s: int = 15
) -> StreamJob:
    """Append each window's row count once, when the clock reaches the window's end.

    Input must be ordered by ``arrived_at``. Unlike a watermarked Spark aggregation, this drops no
    rows and flushes open windows at end of input.
    """
    sink = AppendTable(
        spark, output, "sensor_id string, window_end_ms bigint, n bigint"
    )

    def process_batch(batch: MicroBatch) -> None:
        clock = ArrivalClock(batch)
        open_windows = batch.held("open", f"{_WINDOW_KEY_SCHEMA}, n bigint")
        counts = windows.window_counts(clock.rows, size_s, open_windows)
        window_end = add_seconds("window_start", size_s)
        batch.hold("open", counts.filter(~clock.has_reached(window_end)))
        closed_windows = counts.filter(clock.has_reached(window_end))
        batch.write(
            sink, closed_windows.withColumn("window_end_ms", unix_millis(window_end))
        )

    stream = stream_readings(spark, source, "sensor_id", "arrived_at")
    return foreach_batch(stream, process_batch, checkpoint, sink.read, holds_back=True)


def watch_windows(
    spark: SparkSession, source: Source, output: str, checkpoint: str, size_s: int = 15
) -> StreamJob:
    """Upsert the reading count and temperature sum per wall-clock window as readings arrive."""
    schema = f"{_WINDOW_KEY_SCHEMA}, n bigint, sum_temperature double"
    totals = (
        with_batch_timestamp(stream_readings(spark, source, "sensor_id", "temperature"))
        .withWatermark("arrived_at", "1 minute")
        .groupBy("sensor_id", window("arrived_at", f"{size_s} seconds"))
        .agg(count("*").alias("n"), F.sum("temperature").alias("sum_temperature"))
        .withColumn("window_start", col("window.start"))
    )
    return to_sink(
        totals, UpsertTable(spark, output, schema, SENSOR_WINDOW), checkpoint, "update"
    )


def count_active_sensors(
    spark: SparkSession, source: Source, output: str, checkpoint: str
) -> StreamJob:
    """Maintain approximate distinct sensor counts by minute. State is one sketch per minute."""
    schema = "minute_start timestamp, n bigint, n_sensors bigint"
    sink = UpsertTable(spark, output, schema, ["minute_start"])
    return to_sink(
        estimate_active_sensors(stream_rows(spark, source, FEED)),
        sink,
        checkpoint,
        "update",
    )


def keep_sessions(
    spark: SparkSession, source: Source, output: str, checkpoint: str, gap_s: int = 60
) -> StreamJob:
    """Maintain a table of event-time sessions that arbitrarily late readings can extend or merge.

    A stored session that is merged into one with an earlier start is marked ``superseded``. Each
    batch reads only the sessions that its readings could affect.
    """
    schema = f"{SESSION}, superseded boolean"
    sink = UpsertTable(spark, output, schema, SESSION_KEY, sorted_by_key=True)

    def drop_superseded(df: DataFrame) -> DataFrame:
        return df.filter("NOT superseded").drop("superseded")

    def process_batch(batch: MicroBatch) -> None:
        partials = batch.share(build_partial_sessions(batch.rows, gap_s))
        candidates = sink.read(
            batch.id,
            partials.select("sensor_id"),
            partial(within_reach, cells=partials),
        )
        existing = batch.share(drop_superseded(candidates))
        merged = merge_sessions(partials.unionByName(existing), gap_s)
        previous = existing.selectExpr(
            *SESSION_KEY, "n AS n_before", "session_end AS end_before"
        )
        changed = merged.join(previous, list(SESSION_KEY), "full").filter(
            "n IS DISTINCT FROM n_before"
        )
        # Tombstones keep session_end so that any lookup matching an older version also finds them.
        tombstone_columns = {
            "superseded": isnull("n"),
            "session_end": coalesce("session_end", "end_before"),
        }
        batch.write(sink, changed.withColumns(tombstone_columns))

    stream = stream_readings(spark, source, "sensor_id", "ts", "temperature")
    return foreach_batch(
        stream, process_batch, checkpoint, lambda: drop_superseded(sink.read())
    )
