"""Process sorted groups in Python as Arrow batches.

``applyInPandas`` has a fixed per-group overhead, which dominates with millions of small groups.
Here Spark shuffles and sorts, and a single call receives many groups along with their boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_OUTPUT_ROWS = 10_000


class SortedBatch(NamedTuple):
    """Rows sorted by group and order columns, with a mask marking the first row of each group."""

    rows: pa.RecordBatch
    opens: np.ndarray

    def array(self, name: str) -> np.ndarray:
        """Return the named column as a NumPy array."""
        return self.rows[name].to_numpy(zero_copy_only=False)

    def spans(self) -> Iterator[tuple[int, int]]:
        """Return the (start, stop) offsets of each group within this batch."""
        return pairwise(
            [0, *(np.flatnonzero(self.opens[1:]) + 1).tolist(), len(self.opens)]
        )


def map_sorted(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    func: Callable[[Iterator[SortedBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
    shuffle: bool = True,
) -> DataFrame:
    """Apply ``func`` once per partition to its sorted groups. A group may span several batches.

    With ``shuffle=False``, each task sees only its local rows of a group, for partial aggregation.
    """
    partitioned_df = df.repartition(*group_cols) if shuffle else df
    sorted_df = partitioned_df.sortWithinPartitions(*group_cols, *order_cols)
    return sorted_df.mapInArrow(
        lambda batches: func(_mark_group_starts(batches, group_cols)), schema
    )


def map_sorted_to_rows(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    func: Callable[[Iterator[SortedBatch]], Iterable[tuple]],
    schema: StructType | str,
    shuffle: bool = True,
) -> DataFrame:
    """Apply ``map_sorted`` with a function that yields plain tuples."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )
    return map_sorted(
        df,
        group_cols,
        order_cols,
        lambda batches: to_arrow_batches(func(batches), arrow_schema),
        schema,
        shuffle,
    )


def align_batches_to_groups(batches: Iterator[SortedBatch]) -> Iterator[SortedBatch]:
    """Rebatch rows so that no group spans batches. Each group must fit in memory."""
    pending: list[SortedBatch] = []
    for rows, start_mask in batches:
        if start_mask.any():
            last_start = int(np.flatnonzero(start_mask)[-1])
            if pending or last_start:
                yield _concat_batches(
                    [*pending, SortedBatch(rows[:last_start], start_mask[:last_start])]
                )
            pending = []
            rows = rows[last_start:]
            start_mask = start_mask[last_start:]
        pending.append(SortedBatch(rows, start_mask))
    if pending:
        yield _concat_batches(pending)


def iter_groups(batches: Iterator[SortedBatch]) -> Iterator[Iterator[pa.RecordBatch]]:
    """Yield each group as a lazy iterator of batches, so memory is independent of group size."""

    def iter_chunks() -> Iterator[tuple[int, pa.RecordBatch]]:
        group_id = 0
        for batch in batches:
            for start, stop in batch.spans():
                group_id += bool(batch.opens[start])
                yield group_id, batch.rows[start:stop]

    for _, chunks in groupby(iter_chunks(), key=itemgetter(0)):
        yield map(itemgetter(1), chunks)


def iter_values_by_key(
    batches: Iterator[SortedBatch], keys: Sequence[str], value_col: str
) -> Iterator[tuple[tuple, Iterator[np.ndarray]]]:
    """Yield each key with ``value_col`` as NumPy arrays.

    This is faster than ``iter_groups`` for very small groups.
    """

    def iter_chunks() -> Iterator[tuple[tuple, np.ndarray]]:
        for batch in batches:
            spans, values = list(batch.spans()), batch.array(value_col)
            key_rows = batch.rows.select(keys).take([start for start, _ in spans])
            for key, (start, stop) in zip(zip(*map(as_list, key_rows.columns)), spans):
                yield key, values[start:stop]

    for key, chunks in groupby(iter_chunks(), key=itemgetter(0)):
        yield key, map(itemgetter(1), chunks)


def as_list(column: pa.Array) -> list:
    """Convert a column to a Python list, using the much faster NumPy path when it is lossless."""
    is_numeric = pa.types.is_integer(column.type) or pa.types.is_floating(column.type)
    return (
        column.to_numpy().tolist()
        if is_numeric and not column.null_count
        else column.to_pylist()
    )


def to_arrow_batches(
    records: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Convert tuples to Arrow batches of bounded size."""
    record_iter = iter(records)
    while chunk := list(islice(record_iter, _OUTPUT_ROWS)):
        yield pa.RecordBatch.from_struct_array(pa.array(chunk, pa.struct(schema)))


def _concat_batches(batches: list[SortedBatch]) -> SortedBatch:
    record_batches, start_masks = zip(*batches)
    return SortedBatch(pa.concat_batches(record_batches), np.concatenate(start_masks))


def _flatten_fields(column: pa.Array) -> list[pa.Array]:
    if not pa.types.is_struct(column.type):
        return [column]
    return [field for child in column.flatten() for field in _flatten_fields(child)]


def _mark_group_starts(
    batches: Iterator[pa.RecordBatch], group_cols: Sequence[str]
) -> Iterator[SortedBatch]:
    last_key = None
    for batch in filter(len, batches):
        key_columns = [
            field for name in group_cols for field in _flatten_fields(batch[name])
        ]
        start_mask = np.zeros(len(batch), dtype=bool)
        start_mask[0] = [column[0].as_py() for column in key_columns] != last_key
        for column in key_columns:
            current, previous = column[1:], column[:-1]
            null_mismatch = pc.xor(current.is_null(), previous.is_null())
            key_changed = pc.coalesce(pc.not_equal(current, previous), null_mismatch)
            start_mask[1:] |= key_changed.to_numpy(zero_copy_only=False)
        last_key = [column[-1].as_py() for column in key_columns]
        yield SortedBatch(batch, start_mask)
