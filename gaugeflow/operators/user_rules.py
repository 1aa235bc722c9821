"""Extension points for user-defined rules.

Per-record rules are functions of columns, so they stay in the JVM when written with built-in
functions; Spark UDFs are also accepted. Multi-row rules receive a DataFrame or numpy arrays.
``operators.rules`` has an example of each.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import reduce
from itertools import chain
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, inline, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gaugeflow.functions.clocks import event_window_start
from gaugeflow.operators.rolling import count_windows
from gaugeflow.operators.windows import SENSOR_WINDOW
from gaugeflow.plans.groups import (
    SortedBatch,
    as_list,
    to_arrow_batches,
    iter_groups,
    map_sorted_to_rows,
    iter_values_by_key,
    align_batches_to_groups,
)
from gaugeflow.plans.scan import Scanner, running
from gaugeflow.plans.slices import SLICE, Slices
from gaugeflow.schemas import ARRIVAL_ORDER, BY_SENSOR, EVENT_ORDER

WindowFunction = Callable[[DataFrame], DataFrame]

_ACCUMULATOR_SCHEMA = "accumulator binary"
_PARTIAL_FOLD_SCHEMA = (
    "sensor_id string, seq bigint, last_ts bigint, value double, first double, n bigint"
)


def map_records(
    df: DataFrame, **rules: tuple[Callable[[Column], Column], str]
) -> DataFrame:
    """Add a column for each ``name=(rule, input column)``. A null input gives null."""
    return df.withColumns(
        {
            name: when(col(input_col).isNotNull(), rule(col(input_col)))
            for name, (rule, input_col) in rules.items()
        }
    )


def flat_map(
    df: DataFrame, input_col: str, rule: Callable[[Column], Column], schema: str
) -> DataFrame:
    """Replace a column by exploding the array of ``schema`` structs that ``rule`` returns."""
    structs = rule(col("_source")).cast(f"array<struct<{schema}>>")
    renamed = df.withColumnRenamed(input_col, "_source")
    return renamed.select("*", inline(structs)).drop("_source")


def map_with_resource(
    df: DataFrame,
    open_resource: Callable[[int], AbstractContextManager],
    rule: Callable[[Any, pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Map batches with a resource that each task opens once, by partition id, and always closes."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with open_resource(TaskContext.get().partitionId()) as resource:
            for batch in batches:
                yield rule(resource, batch)

    return df.mapInArrow(map_partition, schema)


@dataclass(frozen=True)
class Accumulator:
    """A mergeable aggregate. ``add`` takes an array of values, in which null numbers are NaN.

    ``finish`` turns the accumulator, any picklable value, into a tuple of the given ``schema``.
    """

    create: Callable[[], Any]
    add: Callable[[Any, np.ndarray], Any]
    merge: Callable[[Any, Any], Any]
    finish: Callable[[Any], tuple]
    schema: str


def accumulate(
    df: DataFrame, keys: Sequence[str], value_col: str, accumulator: Accumulator
) -> DataFrame:
    """Aggregate ``value_col`` per key. Only one accumulator per key and task is shuffled."""
    partials = partial_accumulators(df, keys, value_col, accumulator)
    return merge_accumulators(partials, keys, accumulator, finish=True)


def partial_accumulators(
    df: DataFrame, keys: Sequence[str], value_col: str, accumulator: Accumulator
) -> DataFrame:
    """Compute map-side partial aggregates per key, pickled in the ``accumulator`` column."""

    def aggregate_partition(parts: Iterator[SortedBatch]) -> Iterator[tuple]:
        for key, arrays in iter_values_by_key(parts, keys, value_col):
            yield *key, pickle.dumps(
                reduce(accumulator.add, arrays, accumulator.create())
            )

    schema = _build_schema(df, keys, _ACCUMULATOR_SCHEMA)
    return map_sorted_to_rows(
        df.select(*keys, value_col),
        keys,
        [],
        aggregate_partition,
        schema,
        shuffle=False,
    )


def merge_accumulators(
    partials: DataFrame,
    keys: Sequence[str],
    accumulator: Accumulator,
    finish: bool = False,
) -> DataFrame:
    """Merge partials into one pickled accumulator per key, or its final result if ``finish``."""

    def merge(parts: Iterator[SortedBatch]) -> Iterator[tuple]:
        for key, arrays in iter_values_by_key(parts, keys, "accumulator"):
            merged = reduce(
                accumulator.merge, map(pickle.loads, chain.from_iterable(arrays))
            )
            yield *key, *(
                accumulator.finish(merged) if finish else [pickle.dumps(merged)]
            )

    schema = _build_schema(
        partials, keys, accumulator.schema if finish else _ACCUMULATOR_SCHEMA
    )
    return map_sorted_to_rows(partials, keys, [], merge, schema)


def accumulate_count_windows(
    readings: DataFrame,
    accumulator: Accumulator,
    size: int,
    slide: int,
    *,
    scan: Scanner = running,
) -> DataFrame:
    """Aggregate a sensor's last ``size`` temperatures every ``slide`` readings.

    The scan collects each window's values across slices and batches, so each accumulator is built
    in one step and never has to be merged or stored.
    """
    windows = count_windows(readings, size, slide, scan=scan)
    schema = _build_schema(windows, ["seq", "sensor_id"], accumulator.schema)
    arrow_schema = to_arrow_schema(schema)

    def aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            arrays = batch["members"].to_numpy(zero_copy_only=False)
            for *key, values in zip(
                as_list(batch["seq"]), as_list(batch["sensor_id"]), arrays
            ):
                yield *key, *accumulator.finish(
                    accumulator.add(accumulator.create(), values)
                )

    return windows.mapInArrow(
        lambda batches: to_arrow_batches(aggregate(batches), arrow_schema), schema
    )


class PartialFold(NamedTuple):
    """The result of folding one slice independently, with its first value and value count."""

    value: float
    first: float
    n: int


def fold_temperatures(
    readings: DataFrame,
    step: Callable[[float, float], float],
    splice: Callable[[float, PartialFold], float] | None = None,
    associative: bool = False,
) -> DataFrame:
    """Fold each sensor's temperatures in arrival order, starting from the first.

    Returns ``sensor_id``, ``last_ts`` and ``value``. A skewed sensor is folded in parallel if the
    rule is ``associative``, or if ``splice`` defines how to merge a slice's partial fold into the
    running result. Otherwise a single task processes its values, a batch at a time, with a
    warning.
    """
    if associative and splice is None:

        def splice(acc: float, partial: PartialFold) -> float:
            return step(acc, partial.value)

    def fold_slices(parts: Iterator[SortedBatch]) -> Iterator[tuple]:
        for batches in iter_groups(parts):
            acc = None
            for batch in batches:
                values = as_list(batch["temperature"])
                if acc is None:
                    acc = PartialFold(values[0], values[0], 1)
                    values = values[1:]
                acc = PartialFold(
                    reduce(step, values, acc.value), acc.first, acc.n + len(values)
                )
            yield *(
                batch[name][-1].as_py() for name in ("sensor_id", "seq", "ts")
            ), *acc

    def merge_partials(parts: Iterator[SortedBatch]) -> Iterator[tuple]:
        for batches in iter_groups(parts):
            rows = [row for batch in batches for row in batch.to_pylist()]
            first, *rest = (
                PartialFold(*(row[name] for name in PartialFold._fields))
                for row in rows
            )
            yield rows[-1]["sensor_id"], rows[-1]["last_ts"], reduce(
                splice, rest, first.value
            )

    df = readings.select("sensor_id", "seq", "ts", "temperature")
    slices = Slices.plan(df, BY_SENSOR, ARRIVAL_ORDER).if_allowed(splice is not None)
    partials = map_sorted_to_rows(
        slices.label(df),
        ["sensor_id", SLICE],
        ARRIVAL_ORDER,
        fold_slices,
        _PARTIAL_FOLD_SCHEMA,
    )
    result = partials.select("sensor_id", "last_ts", "value")
    if not slices.cuts:
        return result
    return map_sorted_to_rows(
        partials, BY_SENSOR, ARRIVAL_ORDER, merge_partials, result.schema
    )


def apply_to_windows(
    readings: DataFrame, rule: WindowFunction, window_start: Column | None = None
) -> DataFrame:
    """Assign readings to windows and apply ``rule`` to the resulting DataFrame.

    The rule gets a DataFrame of ``sensor_id``, ``window_start``, ``ts``, ``seq`` and
    ``temperature`` and groups it by the first two. Because Spark executes it, the rule scales to
    windows of any size. Windows are 15 seconds of event time unless ``window_start`` gives another
    integer for each row.
    """
    start = event_window_start(15) if window_start is None else window_start
    return rule(
        readings.select(
            "sensor_id", start.alias("window_start"), *EVENT_ORDER, "temperature"
        )
    )


def make_array_window_function(
    rule: Callable[[str, int, Mapping[str, np.ndarray]], tuple], schema: str
) -> WindowFunction:
    """Build a window function that calls ``rule(sensor_id, window_start, columns)`` per window.

    ``columns`` holds ``ts``, ``seq`` and ``temperature`` in event order. Use this only if each
    window fits in a task's memory; a stuck clock can put a sensor's whole history in one window.
    """
    column_names = (*EVENT_ORDER, "temperature")

    def map_partition(parts: Iterator[SortedBatch]) -> Iterator[tuple]:
        for part in align_batches_to_groups(parts):
            columns = {name: part.array(name) for name in column_names}
            first_rows = part.rows.filter(part.opens)
            window_keys = zip(*(as_list(first_rows[name]) for name in SENSOR_WINDOW))
            for key, (start, stop) in zip(window_keys, part.spans()):
                window_columns = {
                    name: values[start:stop] for name, values in columns.items()
                }
                yield *key, *rule(*key, window_columns)

    def apply_rule(df: DataFrame) -> DataFrame:
        output_schema = _build_schema(df, SENSOR_WINDOW, schema)
        return map_sorted_to_rows(
            df, SENSOR_WINDOW, EVENT_ORDER, map_partition, output_schema
        )

    return apply_rule


def _build_schema(df: DataFrame, keys: Sequence[str], value_ddl: str) -> StructType:
    return StructType(
        [*(df.schema[key] for key in keys), *StructType.fromDDL(value_ddl)]
    )
