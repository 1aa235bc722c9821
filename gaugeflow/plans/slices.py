"""Mitigate skew by range-partitioning each hot key's rows into consecutive slices.

A window partitioned by ``key`` sends all rows of a key to one task. Salting would distribute them
but lose their order, so hot keys are split into ranges of their order columns instead, and work is
grouped by key and slice. All other keys stay unsplit, in slice 0.

Slice boundaries come from a sample and affect only load balance, never results. They are literals
in the query plan, so a retried task assigns the same slice IDs as the original attempt.
"""

from __future__ import annotations

import json
import logging
import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import groupby, takewhile
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, when

from gaugeflow.session import MIN_SLICE_ROWS, get_setting, get_shuffle_partitions

SLICE = "_slice"

# Slices are hash-partitioned across tasks, so many small ones are needed to balance the load.
_SLICES_PER_TASK = 16
_MIN_SLICES_PER_TASK = 4
_SAMPLES_PER_SLICE = 20
_MAX_SLICES = 50_000

_SAMPLE_HASH_SQL = "shiftrightunsigned(xxhash64({}), 1)"

_log = logging.getLogger(__name__)


def quote_columns(names: Iterable[str]) -> list[str]:
    """Quote column names with backticks for use in SQL."""
    return [f"`{name}`" for name in names]


def _axis_sql(df: DataFrame, name: str) -> tuple[str, str]:
    """Return an order-preserving numeric SQL expression for a column, and its SQL type."""
    dtype = df.schema[name].dataType.typeName()
    if dtype == "timestamp":
        return f"unix_micros(`{name}`)", "bigint"
    if dtype in ("byte", "short", "integer", "long"):
        return f"bigint(`{name}`)", "bigint"
    if dtype == "double":
        return f"`{name}`", "double"
    raise TypeError(
        f"cannot order by {name}: it is {dtype}, not a number or a timestamp"
    )


def _build_axes(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> list[tuple[str, str]]:
    dtypes = dict(df.dtypes)
    order_cols = [
        order_cols[0],
        *takewhile(lambda name: dtypes[name] != "string", order_cols[1:]),
    ]
    key_hash = f"xxhash64({', '.join(quote_columns(keys))})" if keys else "0L"
    return [(key_hash, "bigint"), *(_axis_sql(df, name) for name in order_cols)]


def _sample_stride(spark: SparkSession) -> int:
    return max(1, get_setting(spark, MIN_SLICE_ROWS) // _SAMPLES_PER_SLICE)


def is_sampled(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]) -> Column:
    """Return a predicate for the rows that ``Slices.plan`` samples.

    Planning on these rows alone produces the same boundaries.
    """
    point_sql = ", ".join(sql for sql, _ in _build_axes(df, keys, order_cols))
    return expr(
        f"{_SAMPLE_HASH_SQL.format(point_sql)} % {_sample_stride(df.sparkSession)} = 0"
    )


@dataclass(frozen=True)
class Slices:
    """Slice boundaries for the hot keys of a DataFrame.

    Each row maps to a point whose ``axes`` are its key hash followed by its order columns.
    ``cuts`` holds the sorted, inclusive upper bounds of the slices. ``tasks`` is set if the input
    needs more tasks than the session's shuffle partition count.
    """

    axes: Sequence[tuple[str, str]] = ()
    cuts: Sequence[Sequence[float]] = ()
    tasks: int | None = None

    @classmethod
    def plan(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_cols: Sequence[str],
        rows_per_task: int = 0,
    ) -> Slices:
        """Detect hot keys and choose their slice boundaries in one sampling pass.

        Boundaries use the ``order_cols`` before the first string column. These columns must be
        non-null, and rows that tie on them stay in the same slice.

        If ``rows_per_task`` is set, the task count is chosen so that each gets at most roughly that
        many rows. If that far exceeds the shuffle partition count, a second pass picks finer slices.
        """
        spark = df.sparkSession
        axes = _build_axes(df, keys, order_cols)
        min_rows = get_setting(spark, MIN_SLICE_ROWS)
        num_partitions = get_shuffle_partitions(spark)
        max_slices = min(_SLICES_PER_TASK * num_partitions, _MAX_SLICES)

        points = df.selectExpr(*(sql for sql, _ in axes))
        stride = _sample_stride(spark)
        sample = _weighted_sample(points, stride, size=max_slices * _SAMPLES_PER_SLICE)
        estimated_rows = sum(point[-1] for point in sample)
        num_tasks = (
            min(math.ceil(estimated_rows / rows_per_task), _MAX_SLICES)
            if rows_per_task
            else num_partitions
        )
        if max_slices < min(_MIN_SLICES_PER_TASK * num_tasks, _MAX_SLICES):
            max_slices = min(_SLICES_PER_TASK * num_tasks, _MAX_SLICES)
            sample = _weighted_sample(
                points, stride, size=max_slices * _SAMPLES_PER_SLICE
            )
        rows_per_slice = max(min_rows, estimated_rows / max_slices)

        bounds = []
        for _, key_samples in groupby(sorted(sample), key=itemgetter(0)):
            slice_weight = 0
            for *point, weight in key_samples:
                slice_weight += weight
                if slice_weight >= rows_per_slice:
                    bounds.append(point)
                    slice_weight = 0
        return cls(axes, bounds, num_tasks if num_tasks > num_partitions else None)

    def if_allowed(self, is_splittable: bool) -> Slices:
        """Return this plan, or warn and disable splitting if the caller's rule needs whole keys."""
        if is_splittable or not self.cuts:
            return self
        num_hot_keys = len({bound[0] for bound in self.cuts})
        _log.warning(
            "%d busy keys each pass through one task, as the rule cannot be split",
            num_hot_keys,
        )
        return Slices()

    @property
    def is_split(self) -> Column:
        """A predicate matching rows whose key is split into slices."""
        hashes = ", ".join(
            f"{key_hash}L" for key_hash in sorted({bound[0] for bound in self.cuts})
        )
        return expr(f"{self.axes[0][0]} IN ({hashes})" if hashes else "false")

    def label(self, df: DataFrame) -> DataFrame:
        """Add the slice ID column: 0 for unsplit keys, increasing positive IDs for split keys."""
        if not self.cuts:
            return df.withColumn(SLICE, lit(0))
        names = [f"c{index}" for index in range(len(self.axes))]
        fields = ", ".join(
            f"{name}: {dtype}" for name, (_, dtype) in zip(names, self.axes)
        )
        point_sql = f"CAST(struct({', '.join(sql for sql, _ in self.axes)}) AS struct<{fields}>)"
        bounds_json = json.dumps([dict(zip(names, bound)) for bound in self.cuts])
        bounds_sql = f"from_json('{bounds_json}', 'array<struct<{fields}>>')"
        steps = ", ".join(
            str(1 << bit) for bit in reversed(range(len(self.cuts).bit_length()))
        )
        # Binary search for the number of boundaries before the row. zip_with is only used to bind
        # its inputs to names.
        bound_index = expr(
            f"""zip_with(array({point_sql}), array({bounds_sql}), (_point, _cuts) -> aggregate(
                array({steps}), 0,
                (_n, _step) -> _n + if(get(_cuts, _n + _step - 1) < _point, _step, 0)
            ))[0]"""
        )
        return df.withColumn(SLICE, when(self.is_split, bound_index + 1).otherwise(0))

    def spread(self, sliced_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Repartition by key and slice into ``tasks`` partitions, replacing a window's shuffle."""
        # Spark prunes a constant slice ID from the window's partition keys, so partitioning by it
        # here would cause a second shuffle.
        partition_cols = [*keys, SLICE] if self.cuts else keys
        if not self.tasks or not partition_cols:
            return sliced_df
        return sliced_df.repartition(self.tasks, *quote_columns(partition_cols))


def _weighted_sample(points: DataFrame, stride: int, size: int) -> list[tuple]:
    """Sample up to ``size`` rows, appending to each the estimated number of rows it represents.

    About one in ``stride`` rows is hashed into one of ``size`` buckets, and each bucket keeps one
    row. This bounds the sample size without counting the input first.
    """
    names = [f"c{index}" for index in range(len(points.columns))]
    buckets = (
        points.toDF(*names)
        .selectExpr("*", f"{_SAMPLE_HASH_SQL.format('*')} AS draw")
        .filter(f"draw % {stride} = 0")
        .groupBy(expr(f"(draw div {stride}) % {size}"))
        .agg(
            *(expr(f"min_by({name}, draw)") for name in names),
            expr(f"count(1) * {stride}"),
        )
    )
    return [tuple(bucket[1:]) for bucket in buckets.collect()]
