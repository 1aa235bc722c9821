"""Detect sustained rises: a temperature increase with no decrease for a given interval.

A rise sets a deadline unless one is pending, a fall cancels it, and an equal value does nothing.
Rows exactly at a deadline are applied before it fires. Each deadline depends on the previous one,
which a window expression cannot express, so sorted rows are processed with numpy, one Arrow batch
at a time.

A skewed sensor is still processed in parallel. Each of its slices is first summarised as a small
transition table from "deadline pending on entry" to "deadline pending on exit". Applying these
tables in order gives the initial state of every slice.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gaugeflow.plans.groups import (
    SortedBatch,
    iter_groups,
    map_sorted,
    map_sorted_to_rows,
)
from gaugeflow.plans.slices import SLICE, Slices
from gaugeflow.schemas import BY_SENSOR

TRACE = "sensor_id string, at bigint, seq bigint, temperature double, status int"
IDLE, PENDING, FIRED = 0, 1, 2

_ORDER = ("at", "seq")
_SLICE_KEY = ("sensor_id", SLICE)
_BATCHES_PER_SUMMARY = 100
_SUMMARY = (
    f"{TRACE}, {SLICE} int, last_at bigint, last_seq bigint, last_temperature double, "
    "has_fall boolean, entry_at array<bigint>, exit_at array<bigint>, exit_seq array<bigint>"
)


def sustained_rises(
    readings: DataFrame, interval_s: int = 10, baseline: float = 0.0
) -> DataFrame:
    """Return all event-time alerts for stored history. Deadlines pending at end of input fire."""
    points = readings.selectExpr("sensor_id", "ts AS at", "seq", "temperature")
    alerts = detect_rises(points, interval_s, baseline).filter(col("status") != IDLE)
    return alerts.selectExpr(
        "sensor_id",
        f"try_add(at, {interval_s:d}) AS fire_ts",
        "seq AS start_seq",
        "temperature",
    )


def detect_rises(
    points: DataFrame,
    interval: int,
    baseline: float = 0.0,
    state: DataFrame | None = None,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Detect sustained rises per sensor. The time column ``at`` uses the unit of ``interval``.

    The result has a FIRED row per alert, and one IDLE or PENDING row per sensor, which a later call
    accepts as ``state``. ``at`` and ``seq`` identify the rise that set the deadline, and
    ``temperature`` is the sensor's latest. A sensor's first point is compared with ``baseline``.

    If the points matching ``is_sampled`` are already available, pass them as ``sample`` to avoid
    an extra scan.
    """
    slices = Slices.plan(points if sample is None else sample, BY_SENSOR, _ORDER)
    df = points.selectExpr("sensor_id", *_ORDER, "temperature", "int(NULL) AS status")
    df = slices.label(df if state is None else df.unionByName(state))
    if slices.cuts:
        summaries = map_sorted_to_rows(
            df.filter(slices.is_split),
            _SLICE_KEY,
            _ORDER,
            lambda parts: (
                _summarise_chunk(chunk, interval) for chunk in _iter_chunks(parts)
            ),
            _SUMMARY,
        )
        initial_states = map_sorted_to_rows(
            summaries,
            BY_SENSOR,
            _ORDER,
            lambda parts: (
                row
                for group in iter_groups(parts)
                for row in _propagate_slice_states(group, interval, baseline)
            ),
            f"{TRACE}, {SLICE} int",
        )
        df = df.unionByName(initial_states)
    return map_sorted(
        df,
        _SLICE_KEY,
        _ORDER,
        lambda parts: _detect_in_batches(parts, interval, baseline),
        TRACE,
    )


def _detect_in_batches(
    parts: Iterator[SortedBatch], interval: int, baseline: float
) -> Iterator[pa.RecordBatch]:
    """Detect rises batch by batch, prepending each batch's final state to the next batch."""

    def select_output(results: pa.RecordBatch) -> pa.RecordBatch:
        # Skip the final state of a split slice: it is already the first row of the next slice.
        mask = (results["status"].to_numpy() == FIRED) | (
            results[SLICE].to_numpy() == 0
        )
        return results.filter(mask).drop_columns(SLICE)

    carryover = None
    for batch, is_start in parts:
        if carryover is not None:
            batch = pa.concat_batches([carryover, batch])
            is_start = np.append(True, is_start)
        results, last_indexes = _trace(SortedBatch(batch, is_start), interval, baseline)
        is_carryover = last_indexes == len(batch) - 1
        carryover = results.filter(is_carryover)
        yield select_output(results.filter(~is_carryover))
    if carryover is not None:
        yield select_output(carryover)


def _trace(
    part: SortedBatch, interval: int, baseline: float
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return a batch's alerts and final states, with the index of the last input row of each.

    A PENDING state row is treated as the rise that set its deadline.
    """
    temperature = part.array("temperature")
    status = part.array("status")
    is_start = part.opens
    prev_temperature = np.where(is_start, baseline, np.roll(temperature, 1))
    is_point = (status != IDLE) & (status != PENDING)
    rises = np.flatnonzero(
        np.where(is_point, temperature > prev_temperature, status == PENDING)
    )
    falls = np.append(
        np.flatnonzero(is_point & (temperature < prev_temperature)), len(is_start)
    )

    overdue = _first_overdue(part.array("at"), interval, is_start)[rises]
    next_fall = falls[np.searchsorted(falls, rises)]
    triggers = _follow_pointers(np.searchsorted(rises, np.minimum(overdue, next_fall)))
    triggers = triggers[next_fall[triggers] >= overdue[triggers]]
    first, last = rises[triggers], overdue[triggers] - 1

    is_end = np.append(is_start[1:], True)
    idle = np.setdiff1d(np.flatnonzero(is_end), last)
    new_status = np.append(
        np.where(is_end[last], PENDING, FIRED), np.full(len(idle), IDLE)
    )
    first, last = np.append(first, idle), np.append(last, idle)
    columns = {name: part.rows[name].take(first) for name in part.rows.schema.names}
    columns |= {"temperature": temperature[last], "status": new_status.astype(np.int32)}
    return pa.record_batch(columns, part.rows.schema), last


def _iter_chunks(parts: Iterator[SortedBatch]) -> Iterator[pa.Table]:
    """Yield each slice as consecutive chunks of bounded size."""
    for batches in iter_groups(parts):
        while chunk := list(islice(batches, _BATCHES_PER_SUMMARY)):
            yield pa.Table.from_batches(chunk)


def _summarise_chunk(chunk: pa.Table, interval: int) -> tuple:
    """Return a chunk's first and last rows, and the exit deadline for each possible entry one."""
    at, seq, temperature = (chunk[name].to_numpy() for name in (*_ORDER, "temperature"))
    falls = np.flatnonzero(temperature[1:] < temperature[:-1]) + 1
    rises = np.flatnonzero(temperature[1:] > temperature[:-1]) + 1
    # Only rises after the last fall affect the exit state, and only the first per timestamp.
    rises = rises[rises > falls.max(initial=0)]
    rises = rises[np.unique(at[rises], return_index=True)[1]]

    next_rise = _first_overdue(at[rises], interval)
    final_rise = np.where(next_rise < len(rises), next_rise, np.arange(len(rises)))
    for _ in range(len(rises).bit_length()):
        final_rise = final_rise[final_rise]
    # A deadline pending on entry expires within one interval of the slice's start.
    num_entries = np.count_nonzero(at[rises] <= int(at[0]) + interval) + 1
    exits = rises[final_rise[:num_entries]]
    return (
        *chunk.slice(0, 1).to_pylist()[0].values(),
        *(at[-1], seq[-1], temperature[-1]),
        len(falls) > 0,
        *(at[rises[:num_entries]], at[exits], seq[exits]),
    )


def _propagate_slice_states(
    summaries: Iterator[pa.RecordBatch], interval: int, baseline: float
) -> Iterator[tuple]:
    """Yield the initial states of a sensor's slices; its final state is assigned to slice 0."""
    trigger = None
    temperature = baseline
    state = None
    current_slice = None
    for chunk in (row for batch in summaries for row in batch.to_pylist()):
        if state and chunk[SLICE] != current_slice:
            yield *state, chunk[SLICE]
        current_slice = chunk[SLICE]

        first_position = chunk["at"], chunk["seq"]
        if trigger and (
            chunk["temperature"] < temperature or chunk["at"] > trigger[0] + interval
        ):
            trigger = None
        if chunk["status"] is not None:
            trigger = first_position if chunk["status"] == PENDING else None
        elif chunk["temperature"] > temperature:
            trigger = trigger or first_position

        if chunk["has_fall"]:
            trigger = None
        entry_index = (
            bisect_right(chunk["entry_at"], trigger[0] + interval) if trigger else 0
        )
        if entry_index < len(chunk["entry_at"]):
            trigger = chunk["exit_at"][entry_index], chunk["exit_seq"][entry_index]
        if trigger and chunk["last_at"] > trigger[0] + interval:
            trigger = None

        temperature = chunk["last_temperature"]
        position = trigger or (chunk["last_at"], chunk["last_seq"])
        state = chunk["sensor_id"], *position, temperature, PENDING if trigger else IDLE
    yield *state, 0


def _first_overdue(
    at: np.ndarray, interval: int, is_start: np.ndarray | None = None
) -> np.ndarray:
    """For each row, find the index of the first row over ``interval`` later or in a later group."""
    # Unsigned differences of sorted times cannot overflow, and capping them keeps the sum small.
    deltas = np.minimum(np.diff(at, prepend=at[:1]).view(np.uint64), interval + 1)
    if is_start is not None:
        deltas[is_start] = interval + 1
    elapsed = np.cumsum(deltas)
    return np.searchsorted(elapsed, elapsed + interval, side="right")


def _follow_pointers(following: np.ndarray) -> np.ndarray:
    """Return the indexes reachable from 0 through ``following``, using pointer doubling."""
    end = len(following)
    visited = np.array([0])
    jumps = np.append(following, end)
    while visited[-1] < end:
        visited = np.append(visited, jumps[visited])
        jumps = jumps[jumps]
    return visited[visited < end]
