"""Timer jobs that use ``arrived_at`` as their clock. Input should be ordered by that column.

A timer fires once the clock passes its deadline. Pending timers are checkpointed with the batch
and fire in a later batch or at end of input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    isnull,
    timestamp_micros,
    when,
)

from gaugeflow.functions.clocks import seconds_to_micros
from gaugeflow.functions.text import utf16_length
from gaugeflow.operators import keyed_logic
from gaugeflow.operators.parsing import filter_complete_readings
from gaugeflow.operators.rises import FIRED, IDLE, PENDING, TRACE, detect_rises
from gaugeflow.operators.timers import (
    arrival_timers,
    deduplicate_timers,
    detect_silences,
)
from gaugeflow.plans.slices import is_sampled
from gaugeflow.schemas import (
    BY_SENSOR,
    PROCESSING_TIME_ORDER,
    FEED,
    READING_COLUMNS,
    schema_to_ddl,
)
from gaugeflow.sinks.tables import AppendTable
from gaugeflow.sources.files import Source, stream_readings, stream_rows
from gaugeflow.sources.literal import empty_dataframe
from gaugeflow.streaming.batch import MicroBatch
from gaugeflow.streaming.clock import ArrivalClock, with_batch_timestamp, with_heartbeat
from gaugeflow.streaming.job import StreamJob, foreach_batch

TOO_LATE_SCHEMA = f"{FEED}, watermark bigint"

_FIRING_SCHEMA = "sensor_id string, fired_at timestamp"


def _fire_due_timers(
    batch: MicroBatch, clock: ArrivalClock, timers: DataFrame, sink: AppendTable
) -> None:
    is_due = clock.has_passed(col("fired_at"))
    batch.write(sink, timers.filter(is_due))
    batch.hold("pending", timers.filter(~is_due))


def time_readings(
    spark: SparkSession,
    source: Source,
    output: str,
    checkpoint: str,
    after_s: float = 5,
) -> StreamJob:
    """For each reading, write its sensor ID length and set a timer ``after_s`` seconds later.

    Lengths are written to ``output/id_lengths``. Fired timers are written to ``output/timers``
    and are the job's result.
    """
    length_sink = AppendTable(
        spark, f"{output}/id_lengths", "seq bigint, id_length int"
    )
    timer_sink = AppendTable(spark, f"{output}/timers", f"{_FIRING_SCHEMA}, n bigint")

    def process_batch(batch: MicroBatch) -> None:
        batch.write(
            length_sink,
            batch.rows.withColumn("id_length", utf16_length(col("sensor_id"))),
        )
        clock = ArrivalClock(batch)
        timers = arrival_timers(clock.rows, after_s).union(
            batch.held("pending", timer_sink.schema)
        )
        _fire_due_timers(batch, clock, deduplicate_timers(timers), timer_sink)

    stream = stream_readings(spark, source, "sensor_id", *PROCESSING_TIME_ORDER)
    return foreach_batch(
        stream, process_batch, checkpoint, timer_sink.read, holds_back=True
    )


def alert_on_silence(
    spark: SparkSession,
    source: Source,
    output: str,
    checkpoint: str,
    patience_s: float = 10,
) -> StreamJob:
    """Alert when a sensor is inactive for more than ``patience_s`` seconds."""
    sink = AppendTable(spark, output, f"{_FIRING_SCHEMA}, last_seq bigint")

    def process_batch(batch: MicroBatch) -> None:
        clock = ArrivalClock(batch)
        timers = detect_silences(
            clock.rows, patience_s, pending=batch.held("pending", sink.schema)
        )
        _fire_due_timers(batch, clock, batch.share(timers), sink)

    stream = stream_rows(spark, source, FEED).select(
        "sensor_id", *PROCESSING_TIME_ORDER
    )
    return foreach_batch(stream, process_batch, checkpoint, sink.read, holds_back=True)


def _summarize_batch(df: DataFrame) -> DataFrame:
    """Summarize a batch in a single pass for the clock, state lookup and slicing.

    Returns the sampled rows, plus the minimum and maximum ``arrived_at`` of each sensor's
    unsampled rows with a null ``seq``.
    """
    sampled_seq = when(is_sampled(df, BY_SENSOR, PROCESSING_TIME_ORDER), col("seq"))
    time_bounds = array_distinct(array(F.min("arrived_at"), F.max("arrived_at")))
    time_ranges = df.groupBy("sensor_id", sampled_seq.alias("seq")).agg(
        time_bounds.alias("ends")
    )
    return time_ranges.select("sensor_id", "seq", explode("ends").alias("arrived_at"))


def alert_on_rises(
    spark: SparkSession,
    source: Source,
    output: str,
    checkpoint: str,
    interval_s: float = 10,
    baseline: float = 0.0,
) -> StreamJob:
    """Alert when a temperature rises and then does not fall for ``interval_s`` seconds.

    A sensor's first reading counts as a rise if it is above ``baseline``.
    """
    sink = AppendTable(spark, output, f"{_FIRING_SCHEMA}, temperature double")
    interval_us = seconds_to_micros(interval_s)

    def process_batch(batch: MicroBatch) -> None:
        clock = ArrivalClock(
            batch, None if batch.is_last else batch.share(_summarize_batch(batch.rows))
        )
        position_exprs = "sensor_id", "unix_micros(arrived_at) AS at", "seq"
        readings = filter_complete_readings(clock.rows).selectExpr(
            *position_exprs, "temperature"
        )
        summary = clock.outline.filter("sensor_id IS NOT NULL").selectExpr(
            *position_exprs
        )
        state = batch.state("sensors", TRACE, BY_SENSOR)
        # Include sensors with a pending timer even if they have no rows in this batch.
        lookup_keys = summary.select("sensor_id").union(
            batch.held("waiting", "sensor_id string")
        )
        previous_state = state.read(before=batch.id, matching=lookup_keys)
        sample = summary.filter("seq IS NOT NULL")
        rise_states = batch.share(
            detect_rises(readings, interval_us, baseline, previous_state, sample)
        )

        status = col("status")
        deadline = timestamp_micros(col("at") + interval_us)
        is_due = (status != IDLE) & clock.has_passed(deadline)
        batch.write_first(
            sink, rise_states.filter(is_due).withColumn("fired_at", deadline)
        )
        new_state = rise_states.filter(status != FIRED)
        new_state = new_state.withColumn("status", when(is_due, IDLE).otherwise(status))
        batch.write(state, new_state)
        batch.hold("waiting", new_state.filter(status == PENDING).select("sensor_id"))

    stream = stream_rows(spark, source, FEED)
    return foreach_batch(stream, process_batch, checkpoint, sink.read, holds_back=True)


def alert_on_rises_live(
    spark: SparkSession,
    source: Source,
    output: str,
    checkpoint: str,
    interval_s: float = 10,
) -> StreamJob:
    """Alert on sustained rises using wall-clock time, even while the source is idle."""
    stream = with_batch_timestamp(with_heartbeat(stream_rows(spark, source, FEED)))
    return alert_on_rises(spark, stream, output, checkpoint, interval_s)


def run_keyed_logic(
    spark: SparkSession,
    source: Source,
    output: str,
    checkpoint: str,
    logic: keyed_logic.KeyedLogic,
) -> StreamJob:
    """Run user-defined row and timer callbacks per sensor and append their output."""
    stream = stream_readings(spark, source, *READING_COLUMNS, "arrived_at")
    states = keyed_logic.readings_to_states(stream, logic)
    sink = AppendTable(
        spark, output, schema_to_ddl(keyed_logic.emit_output_rows(states, logic))
    )

    def process_batch(batch: MicroBatch) -> None:
        clock = ArrivalClock(batch)
        pending = batch.held("pending", schema_to_ddl(states))
        new_states = batch.share(
            keyed_logic.fold_states(clock.rows, logic, pending, batch.share)
        )
        is_complete = isnull("timer") | clock.has_passed(col("timer"))
        batch.write(
            sink, keyed_logic.emit_output_rows(new_states.filter(is_complete), logic)
        )
        batch.hold("pending", new_states.filter(~is_complete))

    return foreach_batch(stream, process_batch, checkpoint, sink.read, holds_back=True)


def run_timer_logic(
    spark: SparkSession,
    source: Source,
    output: str,
    checkpoint: str,
    side_output: str,
    logic: keyed_logic.TimerLogic,
) -> StreamJob:
    """Run user-defined event-time and processing-time timer logic in arrival order.

    Timer results are appended to ``output``, and rows flagged ``is_aside`` to ``side_output``.
    """
    empty_timers = empty_dataframe(
        spark, f"{keyed_logic.TIMER_SCHEMA}, fired_seq bigint, watermark bigint"
    )
    sink = AppendTable(spark, output, schema_to_ddl(logic.on_timer(empty_timers)))
    side_sink = AppendTable(spark, side_output, TOO_LATE_SCHEMA)

    def process_batch(batch: MicroBatch) -> None:
        pending = batch.held("timers", keyed_logic.TIMER_SCHEMA)
        if batch.is_last:
            batch.write(sink, logic.on_timer(empty_timers.unionByName(pending, True)))
            return
        scan = batch.scan("clocks", cache_rows=True)
        processed = logic.on_row(
            keyed_logic.with_clocks(batch.rows, logic.delay_s, scan=scan)
        )
        timers = batch.share(
            keyed_logic.resolve_timers(processed, pending, logic.delay_s, batch.share)
        )
        batch.write_first(sink, logic.on_timer(timers.filter("fired_seq IS NOT NULL")))
        batch.write(side_sink, processed.filter("is_aside"))
        batch.hold(
            "timers", timers.filter("fired_seq IS NULL").select(*pending.columns)
        )

    stream = stream_readings(spark, source, *READING_COLUMNS, "arrived_at")
    return foreach_batch(stream, process_batch, checkpoint, sink.read, holds_back=True)
