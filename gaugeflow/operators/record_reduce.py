"""Keyed running reduce over records of any schema, using a user-defined function."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import accumulate, chain, pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import StructType

from gaugeflow.plans.groups import SortedBatch, iter_groups, map_sorted_to_rows
from gaugeflow.plans.slices import SLICE, Slices

Record = dict
ReduceFunction = Callable[[Record, Record], Record]


def reduce_records(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    reduce_fn: ReduceFunction,
    *,
    associative: bool,
    held: DataFrame | None = None,
) -> DataFrame:
    """Reduce each key's rows in order, for use with ``get_reduced_rows`` and ``get_state_records``.

    A key's first row initializes its accumulator, unless ``held`` has state from an earlier call.
    Each later row updates it with ``reduce_fn(acc, row)``, which receives dicts and must not mutate
    them. If the function is ``associative``, a hot key can be split across multiple tasks.
    """
    slice_keys = ["key", SLICE]
    sort_cols = ["is_row", "position"]
    slices = Slices.plan(df, keys, order_by).if_allowed(associative)
    input_df = slices.label(df).select(
        struct(*keys).alias("key"),
        SLICE,
        lit(True).alias("is_row"),
        struct(*order_by).alias("position"),
        struct(*df.columns).alias("record"),
    )
    if held is not None:
        # A split key has no rows in slice 0, so state placed there precedes all of its slices.
        restored_df = held.select(
            struct(*keys).alias("key"), lit(0).alias(SLICE), "record"
        )
        input_df = input_df.unionByName(restored_df, allowMissingColumns=True)
    slice_schema = input_df.select(*slice_keys, "record").schema.toNullable()

    def reduce_slices(sorted_batches: Iterator[SortedBatch]) -> Iterator[tuple]:
        for first_row, records in _iter_groups(sorted_batches):
            yield first_row["key"], first_row[SLICE], reduce(reduce_fn, records)

    def compute_prefixes(sorted_batches: Iterator[SortedBatch]) -> Iterator[tuple]:
        for batches in iter_groups(sorted_batches):
            partials = [row for batch in batches for row in batch.to_pylist()]
            for row, acc in zip(
                partials[1:], accumulate((p["record"] for p in partials), reduce_fn)
            ):
                yield row["key"], row[SLICE], acc

    def scan_slices(sorted_batches: Iterator[SortedBatch]) -> Iterator[tuple]:
        for first_row, records in _iter_groups(sorted_batches):
            accumulated = accumulate(records, reduce_fn)
            if not first_row["is_row"]:
                next(accumulated)
            for record, next_record in pairwise(chain(accumulated, [None])):
                yield first_row["key"], first_row[SLICE], record, next_record is None

    if slices.cuts:
        skewed_df = (
            input_df.select("*", "key.*")
            .filter(slices.is_split)
            .select(*input_df.columns)
        )
        partials_df = map_sorted_to_rows(
            skewed_df, slice_keys, sort_cols, reduce_slices, slice_schema
        )
        prefixes_df = map_sorted_to_rows(
            partials_df, ["key"], [SLICE], compute_prefixes, slice_schema
        )
        input_df = input_df.unionByName(prefixes_df, allowMissingColumns=True)
    output_schema = StructType(
        [*slice_schema, *StructType.fromDDL("ends_slice boolean")]
    )
    return map_sorted_to_rows(
        input_df, slice_keys, sort_cols, scan_slices, output_schema
    )


def get_reduced_rows(reduced_df: DataFrame) -> DataFrame:
    """Return the accumulated record after each input row from the output of ``reduce_records``."""
    return reduced_df.select("record.*")


def get_state_records(reduced_df: DataFrame) -> DataFrame:
    """Return each key and its final ``record`` from the output of ``reduce_records``."""
    last_record = max_by("record", SLICE).alias("record")
    return (
        reduced_df.filter("ends_slice")
        .groupBy("key")
        .agg(last_record)
        .select("key.*", "record")
    )


def _iter_groups(
    sorted_batches: Iterator[SortedBatch],
) -> Iterator[tuple[dict, Iterator[Record]]]:
    """Yield each group's first row and an iterator that loads its records one batch at a time."""
    for batches in iter_groups(sorted_batches):
        first_batch = next(batches)
        records = (
            batch["record"].to_pylist() for batch in chain([first_batch], batches)
        )
        yield first_batch[:1].to_pylist()[0], chain.from_iterable(records)
