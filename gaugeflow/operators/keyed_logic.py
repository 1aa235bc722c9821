"""User-defined per-sensor stateful processing with timers, written as column expressions.

Timers are stored as values on the rows that set them rather than in a queue. Whether a timer fires
depends on the sensor's next row and on the clock. Both are computed with sliced scans, so the logic
runs in the JVM and hot keys are distributed across the cluster automatically.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, isnull, struct, when

from gaugeflow.plans.folds import Fold, maximum, latest, lowest, previous
from gaugeflow.plans.scan import Scanner, running
from gaugeflow.schemas import ARRIVAL_ORDER, BY_SENSOR, PROCESSING_TIME_ORDER

EVENT, PROCESSING = "event", "processing"
TIMER_SCHEMA = "sensor_id string, seq bigint, clock string, time bigint"

_CLOCKS = (EVENT, PROCESSING)

Materializer = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class KeyedLogic:
    """Per-sensor state, retained while a processing-time (``arrived_at``) timer is pending.

    ``on_row`` is the timestamp to which a reading resets its sensor's timer; null cancels the
    timer. ``state`` is aggregated over the readings that set the timer, and expires when the timer
    fires or is cancelled. ``on_timer`` or ``on_cancel`` then computes the output columns from
    ``sensor_id``, the state and ``now``. A reading that arrives exactly at a timer's timestamp is
    processed before the timer.
    """

    on_row: Column
    state: Mapping[str, Fold]
    on_timer: Mapping[str, Column]
    on_cancel: Mapping[str, Column]


def process_keyed(readings: DataFrame, logic: KeyedLogic) -> DataFrame:
    """Apply ``logic`` to a whole table, firing all pending timers at the end of input."""
    return emit_output_rows(fold_states(readings, logic), logic)


def readings_to_states(readings: DataFrame, logic: KeyedLogic) -> DataFrame:
    """Convert each reading to a state row with its ordering columns, ``timer`` and fold inputs."""
    timer = logic.on_row.cast("timestamp")
    state_cols = (
        when(timer.isNotNull(), expr(f.value)).alias(name)
        for name, f in logic.state.items()
    )
    return readings.select(
        "sensor_id", *PROCESSING_TIME_ORDER, timer.alias("timer"), *state_cols
    )


def fold_states(
    readings: DataFrame,
    logic: KeyedLogic,
    pending_df: DataFrame | None = None,
    materialize: Materializer = lambda df: df,
) -> DataFrame:
    """Aggregate readings into one row per session, which is the lifetime of one state.

    Each row has the ordering columns and ``timer`` of the session's last reading. ``pending_df``
    holds earlier results whose timer had not fired yet.
    """
    input_df = readings_to_states(readings, logic)
    if pending_df is not None:
        input_df = input_df.unionByName(pending_df)
    lag_df = running(
        input_df, BY_SENSOR, PROCESSING_TIME_ORDER, _earlier=previous("struct(timer)")
    )
    continues_session = expr("_earlier.timer >= arrived_at")
    flagged_df = lag_df.withColumn("_continues", continues_session).drop("_earlier")
    active_df = materialize(flagged_df.filter("_continues OR timer IS NOT NULL"))
    sessions_df = running(
        active_df,
        BY_SENSOR,
        PROCESSING_TIME_ORDER,
        _life=latest("if(_continues, NULL, seq)"),
    )

    sort_key = f"struct({', '.join(PROCESSING_TIME_ORDER)})"
    state_aggs = (
        expr(fold.grouped.format(x=f"`{name}`", position=sort_key)).alias(name)
        for name, fold in logic.state.items()
    )
    last_reading = F.max(struct(*PROCESSING_TIME_ORDER, "timer")).alias("_last")
    states_df = sessions_df.groupBy("sensor_id", "_life").agg(last_reading, *state_aggs)
    return states_df.select("sensor_id", "_last.*", *logic.state)


def emit_output_rows(df: DataFrame, logic: KeyedLogic) -> DataFrame:
    """Build the output rows for ``fold_states`` results whose timer has fired or was cancelled."""
    output_cols = (
        when(isnull("timer"), logic.on_cancel[name]).otherwise(on_timer_col).alias(name)
        for name, on_timer_col in logic.on_timer.items()
    )
    return df.withColumn("now", coalesce("timer", "arrived_at")).select(
        "sensor_id", *output_cols
    )


@dataclass(frozen=True)
class TimerLogic:
    """Event-time and processing-time timers, on global clocks that advance in arrival order.

    ``on_row`` receives the readings with the ``watermark`` and ``processing_time`` in effect when
    each arrives. It adds four columns: ``event_timer`` (epoch seconds) and ``processing_timer``
    (a timestamp), the timers to set, or null; ``deletes_timers``, which first deletes the sensor's
    pending timers; and ``is_aside``, which routes the row to the side output. It must be
    deterministic, because each output recomputes the columns it needs.

    ``on_timer`` converts fired timers to output rows. Its input has the ``TIMER_SCHEMA`` columns,
    where ``seq`` identifies the row that set the timer and ``clock`` is ``EVENT`` or
    ``PROCESSING``, plus the ``fired_seq`` and ``watermark`` after which the timer fired. The last
    two are null for timers fired by the end of input.
    """

    on_row: Callable[[DataFrame], DataFrame]
    on_timer: Callable[[DataFrame], DataFrame]
    delay_s: int = 3


def with_clocks(
    readings: DataFrame, delay_s: int, *, scan: Scanner = running
) -> DataFrame:
    """Add ``watermark`` and ``processing_time`` columns computed from all earlier arrivals."""
    clock_folds = {
        "watermark": maximum(f"try_subtract(ts, {delay_s:d})").before(),
        "processing_time": maximum("arrived_at").before(),
    }
    return scan(readings, [], ARRIVAL_ORDER, **clock_folds)


def resolve_timers(
    df: DataFrame,
    pending_df: DataFrame,
    delay_s: int,
    materialize: Materializer = lambda df: df,
) -> DataFrame:
    """Determine when pending and new timers fire, dropping those deleted before they are due.

    ``df`` is the output of ``on_row``. ``fired_seq`` is null for timers that are still pending.
    """
    next_watermark = f"greatest(watermark, try_subtract(ts, {delay_s:d}))"
    clocks_df = df.selectExpr(
        "sensor_id",
        "seq",
        f"bigint(event_timer) AS {EVENT}_sets",
        f"{next_watermark} AS {EVENT}_after",
        f"({next_watermark} > watermark) IS NOT FALSE AS {EVENT}_moves",
        f"unix_micros(processing_timer) AS {PROCESSING}_sets",
        f"unix_micros(greatest(processing_time, arrived_at)) AS {PROCESSING}_after",
        f"(processing_time IS NULL OR arrived_at > processing_time) AS {PROCESSING}_moves",
        f"""if(deletes_timers, struct(watermark {EVENT}, unix_micros(processing_time) {PROCESSING}),
               NULL) AS deleted""",
    )
    events_df = materialize(
        _build_timer_and_clock_events(_apply_timer_deletions(clocks_df, pending_df))
    )

    # In descending time order, a timer follows the rows that advanced its clock to or past its
    # due time. The watermark is monotonic, so the earliest of those rows has the minimum
    # watermark, or null if none was set yet.
    scanned_df = running(
        events_df,
        ["clock"],
        ["backwards", "is_timer", "seq"],
        first_seq=lowest("if(is_timer = 0, seq, NULL)"),
        first_watermark=lowest("if(is_timer = 0, watermark, NULL)"),
        is_unset=maximum("is_timer = 0 AND watermark IS NULL"),
    )
    return scanned_df.filter("is_timer = 1").selectExpr(
        "sensor_id",
        "seq",
        "clock",
        "~backwards AS time",
        "if(is_reached, seq, first_seq) AS fired_seq",
        "CASE WHEN is_reached THEN watermark WHEN NOT is_unset THEN first_watermark END watermark",
    )


def _apply_timer_deletions(df: DataFrame, pending_df: DataFrame) -> DataFrame:
    """Combine rows and pending timers per clock, nulling ``sets`` if deleted before it is due."""
    pending_exprs = (
        f"if(clock = '{clock}', time, NULL) AS {clock}_sets" for clock in _CLOCKS
    )
    restored_df = pending_df.selectExpr("sensor_id", "seq", *pending_exprs)
    combined_df = df.unionByName(restored_df, allowMissingColumns=True)
    reversed_df = combined_df.withColumn("backwards", expr("~seq")).drop("seq")
    next_deletion_df = running(
        reversed_df, BY_SENSOR, ["backwards"], deleted=previous("deleted")
    )
    timer_cols = {
        f"{clock}_sets": expr(
            f"if(deleted IS NULL OR {clock}_sets <= deleted.{clock}, {clock}_sets, NULL)"
        )
        for clock in _CLOCKS
    }
    updated_df = next_deletion_df.withColumns({"seq": expr("~backwards"), **timer_cols})
    return _explode_by_clock(updated_df, "sets", "after", "moves")


def _explode_by_clock(df: DataFrame, *names: str) -> DataFrame:
    """Unpivot the ``<clock>_<name>`` columns into one row per ``clock``."""
    exprs = (
        ", ".join([f"'{clock}'", *(f"{clock}_{name}" for name in names)])
        for clock in _CLOCKS
    )
    stack_expr = (
        f"stack({len(_CLOCKS)}, {', '.join(exprs)}) AS (clock, {', '.join(names)})"
    )
    return df.selectExpr("sensor_id", "seq", f"{EVENT}_after AS watermark", stack_expr)


def _build_timer_and_clock_events(per_clock_df: DataFrame) -> DataFrame:
    """Build one event for each timer registration and each clock advance.

    ``is_reached`` is true if the clock is at or past the event's time after the event's own row.
    """
    advance_expr = "if(moves AND seq IS NOT NULL, after, NULL)"
    events_df = per_clock_df.filter("sets IS NOT NULL OR moves").selectExpr(
        "*", f"posexplode(array({advance_expr}, sets)) AS (is_timer, time)"
    )
    return events_df.filter("time IS NOT NULL").selectExpr(
        "if(is_timer = 1, sensor_id, NULL) AS sensor_id",
        "seq",
        "clock",
        "~time AS backwards",
        "is_timer",
        "time <= after AS is_reached",
        "if(time <= after, watermark, NULL) AS watermark",
    )
