"""Event-time window jobs with late-data updates and a side output for too-late readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, try_add, when

from gaugeflow.operators import lateness
from gaugeflow.operators.parsing import filter_complete_readings
from gaugeflow.operators.watermarks import WindowPolicy, with_lateness_only
from gaugeflow.operators.windows import SENSOR_WINDOW, merge_coldest
from gaugeflow.schemas import READING, READING_COLUMNS, schema_to_ddl
from gaugeflow.sinks.tables import AppendTable, UpsertTable
from gaugeflow.sources.files import Source, stream_readings, read_rows
from gaugeflow.streaming.batch import MicroBatch
from gaugeflow.streaming.job import StreamJob, foreach_batch

TOO_LATE_FILTER = "lateness = 'too_late'"


def get_previous_max_event_time(batch: MicroBatch) -> int | None:
    """Return the maximum event time of previous batches, used to carry the watermark forward."""
    return batch.marks("high_water", ordered_by="seq", ts=col("ts"))["ts"].before


def coldest_per_window(
    spark: SparkSession,
    source: Source,
    output: str,
    checkpoint: str,
    side_output: str,
    size_s: int = 15,
    delay_s: int = 3,
    lateness_s: int = 60,
) -> StreamJob:
    """Upsert the coldest reading per sensor and event-time window.

    An accepted late reading updates the result if it is colder; too-late ones go to ``side_output``.
    """
    policy = WindowPolicy(size_s, delay_s, lateness_s)
    schema = "sensor_id string, window_start bigint, seq bigint, ts bigint, temperature double"
    results = UpsertTable(spark, output, schema, SENSOR_WINDOW, merge_coldest)
    too_late_table = AppendTable(spark, side_output, READING)

    def process_batch(batch: MicroBatch) -> None:
        classified = batch.share(
            with_lateness_only(batch.rows, policy, get_previous_max_event_time(batch))
        )
        batch.write(results, merge_coldest(classified.filter(f"NOT {TOO_LATE_FILTER}")))
        batch.write(too_late_table, classified.filter(TOO_LATE_FILTER))

    stream = stream_readings(spark, source, *READING_COLUMNS)
    return foreach_batch(stream, process_batch, checkpoint, results.read)


def publish_firings(
    spark: SparkSession,
    source: Source,
    output: str,
    checkpoint: str,
    size_s: int = 15,
    delay_s: int = 3,
    lateness_s: int = 60,
) -> StreamJob:
    """Append a window's coldest reading when it closes, and again after each late reading.

    Window state is evicted once the allowed lateness has passed.
    """
    policy = WindowPolicy(size_s, delay_s, lateness_s)
    firings = AppendTable(spark, output, lateness.FIRING_SCHEMA)

    def is_window_closed(max_ts: int | None, grace_s: int = 0) -> Column:
        close_ts = try_add("window_start", lit(size_s + grace_s + delay_s))
        return (close_ts <= max_ts).eqNullSafe(True)

    def process_batch(batch: MicroBatch) -> None:
        high_water_marks = batch.marks("high_water", ordered_by="seq", ts=col("ts"))
        (prev_max_ts, max_ts, _), prev_max_seq = (
            high_water_marks["ts"],
            high_water_marks["seq"].before,
        )

        accepted = lateness.filter_accepted_rows(
            with_lateness_only(batch.rows, policy, prev_max_ts)
        )
        window_state = batch.held("windows", schema_to_ddl(accepted))
        updates = batch.share(
            lateness.window_updates(accepted.unionByName(window_state))
        )
        batch.hold("windows", updates.filter(~is_window_closed(max_ts, lateness_s)))

        closes_now = (is_window_closed(max_ts) | batch.is_last) & ~is_window_closed(
            prev_max_ts
        )
        is_new = when(isnull("late_seq"), closes_now).otherwise(
            ~(col("late_seq") <= prev_max_seq).eqNullSafe(True)
        )
        batch.write(firings, lateness.fire_windows(updates).filter(is_new))

    stream = stream_readings(spark, source, *READING_COLUMNS)
    return foreach_batch(
        stream, process_batch, checkpoint, firings.read, holds_back=True
    )


def capture_too_late(
    spark: SparkSession,
    source: Source,
    output: str,
    checkpoint: str,
    size_s: int = 15,
    delay_s: int = 3,
    lateness_s: int = 60,
) -> StreamJob:
    """Append readings that exceed their window's allowed lateness to the output, unchanged."""
    policy = WindowPolicy(size_s, delay_s, lateness_s)
    too_late_table = AppendTable(spark, output, READING)

    def process_batch(batch: MicroBatch) -> None:
        classified = with_lateness_only(
            batch.rows, policy, get_previous_max_event_time(batch)
        )
        batch.write(too_late_table, classified.filter(TOO_LATE_FILTER))

    stream = stream_readings(spark, source, *READING_COLUMNS)
    return foreach_batch(stream, process_batch, checkpoint, too_late_table.read)


def store_window_sums(
    spark: SparkSession,
    source: Source,
    output: str,
    side_output: str,
    size_s: int = 15,
    delay_s: int = 3,
    lateness_s: int = 60,
) -> DataFrame:
    """Store the window sums of accepted readings and write too-late ones to ``side_output``.

    The watermark is specific to one feed, so both output locations must be unused.
    """
    sums = _get_window_sums_table(spark, output)
    too_late_table = AppendTable(spark, side_output, READING)
    if not sums.is_new() or too_late_table.batch_ids():
        raise FileExistsError(
            f"{output} or {side_output} already holds the results of a feed"
        )
    readings = filter_complete_readings(read_rows(spark, source, READING))
    classified = with_lateness_only(readings, WindowPolicy(size_s, delay_s, lateness_s))
    sums.seed(lateness.sum_accepted_windows(classified))
    too_late_table.write(classified.filter(TOO_LATE_FILTER), 0)
    return sums.read()


def reconcile_window_sums(
    spark: SparkSession, output: str, side_output: str, size_s: int = 15
) -> DataFrame:
    """Backfill the stored sums with the too-late readings in ``side_output``. Idempotent."""
    sums = _get_window_sums_table(spark, output)
    too_late = AppendTable(spark, side_output, READING).read()
    sums.write(
        lateness.backfill_windows(sums.read(), too_late, size_s), sums.next_batch_id()
    )
    return sums.read()


def _get_window_sums_table(spark: SparkSession, path: str) -> UpsertTable:
    schema = (
        "sensor_id string, window_start bigint, n_accepted bigint, n_recovered bigint, "
        "sum_before double, sum_after double"
    )
    return UpsertTable(spark, path, schema, SENSOR_WINDOW)
