"""Jobs that apply a user-defined fold, accumulator or window function to a stream.

See ``operators.user_rules`` for the interfaces.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.functions import lit, unix_seconds

from gaugeflow.functions.clocks import (
    timestamp_window_start,
    event_window_start,
    add_seconds,
)
from gaugeflow.operators.record_reduce import (
    ReduceFunction,
    get_state_records,
    reduce_records,
    get_reduced_rows,
)
from gaugeflow.operators.user_rules import (
    Accumulator,
    PartialFold,
    WindowFunction,
    accumulate_count_windows,
    apply_to_windows,
    fold_temperatures,
    merge_accumulators,
    partial_accumulators,
)
from gaugeflow.operators.windows import SENSOR_WINDOW
from gaugeflow.schemas import BY_SENSOR, FEED, READING_COLUMNS, schema_to_ddl
from gaugeflow.sinks.tables import AppendTable, UpsertTable
from gaugeflow.sources.files import Source, stream_readings, stream_rows
from gaugeflow.sources.literal import empty_dataframe
from gaugeflow.streaming.batch import MicroBatch
from gaugeflow.streaming.clock import ArrivalClock
from gaugeflow.streaming.job import StreamJob, foreach_batch, process_in_order


def keep_folded(
    spark: SparkSession,
    source: Source,
    output: str,
    checkpoint: str,
    rule: Callable[[float, float], float],
    splice: Callable[[float, PartialFold], float] | None = None,
    associative: bool = False,
) -> StreamJob:
    """Fold each sensor's temperatures with ``rule`` in arrival order and upsert the result."""
    schema = "sensor_id string, last_ts bigint, value double"
    sink = UpsertTable(spark, output, schema, BY_SENSOR, sorted_by_key=True)

    def process_batch(batch: MicroBatch) -> None:
        batch.marks("order", ordered_by="seq")
        # The first value seeds the fold, so prepend the previous result as a synthetic reading.
        previous_results = sink.read(
            before=batch.id, matching=batch.rows.select("sensor_id")
        )
        seed_rows = previous_results.select(lit(-(2**63)), "*").toDF(*READING_COLUMNS)
        readings = batch.rows.unionByName(seed_rows)
        batch.write(sink, fold_temperatures(readings, rule, splice, associative))

    stream = stream_readings(spark, source, *READING_COLUMNS)
    return foreach_batch(stream, process_batch, checkpoint, sink.read)


def reduce_stream(
    spark: SparkSession,
    source: Source,
    output: str,
    checkpoint: str,
    schema: str,
    keys: Sequence[str],
    order: Sequence[str],
    rule: ReduceFunction,
    associative: bool,
) -> StreamJob:
    """Reduce records of any ``schema`` by key, appending the running result after each record."""
    sink = AppendTable(spark, output, schema)

    def process_batch(batch: MicroBatch) -> None:
        batch.marks("order", ordered_by=order[0])
        batch_keys = batch.rows.select(*keys)
        state = batch.state(
            "records", f"{schema_to_ddl(batch_keys)}, record struct<{schema}>", keys
        )
        previous_state = state.read(before=batch.id, matching=batch_keys)
        reduced = reduce_records(
            batch.rows, keys, order, rule, associative=associative, held=previous_state
        )
        batch.write(sink, get_reduced_rows(batch.share(reduced)))
        batch.write(state, get_state_records(reduced))

    stream = stream_rows(spark, source, schema).select(*sink.columns)
    return foreach_batch(stream, process_batch, checkpoint, sink.read)


def accumulate_recent(
    spark: SparkSession,
    source: Source,
    output: str,
    checkpoint: str,
    accumulator: Accumulator,
    size: int = 10,
    slide: int = 2,
) -> StreamJob:
    """Append an aggregate of each sensor's last ``size`` readings, every ``slide`` readings."""
    sink = AppendTable(
        spark, output, f"seq bigint, sensor_id string, {accumulator.schema}"
    )
    stream = stream_readings(spark, source, "seq", "sensor_id", "temperature")
    operator = partial(
        accumulate_count_windows, accumulator=accumulator, size=size, slide=slide
    )
    return process_in_order(stream, operator, sink, checkpoint)


def accumulate_windows(
    spark: SparkSession,
    source: Source,
    output: str,
    checkpoint: str,
    accumulator: Accumulator,
    size_s: int = 15,
) -> StreamJob:
    """Aggregate temperatures per event-time window with a user-defined accumulator.

    The output stores accumulators rather than results, so arbitrarily late data can be merged in.
    """
    merge = partial(merge_accumulators, keys=SENSOR_WINDOW, accumulator=accumulator)
    schema = "sensor_id string, window_start bigint, accumulator binary"
    sink = UpsertTable(spark, output, schema, SENSOR_WINDOW, merge)

    def process_batch(batch: MicroBatch) -> None:
        windowed = batch.rows.withColumn("window_start", event_window_start(size_s))
        partials = partial_accumulators(
            windowed, SENSOR_WINDOW, "temperature", accumulator
        )
        batch.write(sink, merge(partials))

    stream = stream_readings(spark, source, "sensor_id", "ts", "temperature")
    return foreach_batch(
        stream, process_batch, checkpoint, lambda: merge(sink.parts(), finish=True)
    )


def summarise_windows(
    spark: SparkSession,
    source: Source,
    output: str,
    checkpoint: str,
    rule: WindowFunction,
    size_s: int = 15,
) -> StreamJob:
    """Apply ``rule`` to each ``arrived_at`` window when it closes.

    Input must be ordered by ``arrived_at``. ``window_start`` is in epoch seconds. Rows in open
    windows are buffered in the checkpoint.
    """
    sink = AppendTable(
        spark,
        output,
        schema_to_ddl(apply_to_windows(empty_dataframe(spark, FEED), rule)),
    )

    def process_batch(batch: MicroBatch) -> None:
        clock = ArrivalClock(batch)
        window_start = timestamp_window_start(size_s)
        readings = clock.rows.unionByName(batch.held("open", FEED))
        is_closed = clock.has_reached(add_seconds(window_start, size_s))
        batch.hold("open", readings.filter(~is_closed))
        batch.write(
            sink,
            apply_to_windows(
                readings.filter(is_closed), rule, unix_seconds(window_start)
            ),
        )

    stream = stream_readings(spark, source, *READING_COLUMNS, "arrived_at")
    return foreach_batch(stream, process_batch, checkpoint, sink.read, holds_back=True)
