"""Utilities for processing text in Spark tasks as bounded-size Arrow arrays and flat NumPy buffers.

A list of variable-length items is stored as flat values and ``offsets``: item ``i`` spans
``offsets[i]`` to ``offsets[i + 1]``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from gaugeflow.llm.expressions import doc_id, sanitize_text, with_struct_fields
from gaugeflow.session import defaults_applied

# Intermediate arrays use tens of bytes per byte of text, so Spark batches are sliced to this size.
SLICE_BYTES = 2**20


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager:
    """Temporarily limit Arrow batches to ``SLICE_BYTES``, unless the session already sets a limit.

    The executor and its Python worker hold several off-heap copies of each batch.
    """
    return defaults_applied(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(SLICE_BYTES)}
    )


def with_computed_columns(
    df: DataFrame,
    compute: Callable[..., Sequence],
    fields: str,
    text: Column,
    *others: Column,
) -> DataFrame:
    """Add the columns in ``fields`` by calling ``compute(texts, *others)`` on each slice of rows.

    They are computed once even if filters follow, so a task needs only one Python worker for them.
    """
    schema = StructType.fromDDL(fields)
    arrow_fields = list(to_arrow_type(schema))

    def compute_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in _slices(
                *(batch if isinstance(batch, tuple) else [batch])
            ):
                yield to_struct_array(compute(*batch_slice), arrow_fields)

    return with_struct_fields(df, arrow_udf(compute_batches, schema)(text, *others))


def flat_map_documents(
    docs: DataFrame, compute: Callable[[pa.Array], Sequence], fields: str
) -> DataFrame:
    """Map each document to zero or more rows with ``doc_id`` and ``fields``.

    ``compute(texts)`` returns the source text index of each output row, followed by the columns.
    """
    schema = StructType.fromDDL(f"doc_id long, {fields}")
    arrow_fields = list(to_arrow_type(schema))

    def explode(batches):
        for texts, ids in iter_text_slices(batches):
            parent_indices, *columns = compute(texts)
            columns = [ids.take(pa.array(parent_indices, pa.int64())), *columns]
            yield pa.RecordBatch.from_struct_array(
                to_struct_array(columns, arrow_fields)
            )

    return docs.select(sanitize_text().alias("text"), doc_id()).mapInArrow(
        explode, schema
    )


def iter_text_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[list[pa.Array]]:
    """Yield each batch's columns in bounded-size slices. The first column must be the text."""
    for batch in batches:
        yield from _slices(*batch.columns)


def _slices(texts: pa.Array, *others: pa.Array) -> Iterator[list[pa.Array]]:
    byte_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    slice_starts = np.flatnonzero(np.diff(byte_offsets // SLICE_BYTES, prepend=-1))
    for start, end in pairwise([*slice_starts, len(texts)]):
        yield [column[start:end] for column in (texts, *others)]


def to_struct_array(columns: Sequence, fields: Sequence[pa.Field]) -> pa.StructArray:
    """Build a struct array with the given fields from Arrow arrays, NumPy arrays or lists."""
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, fields, strict=True)
    ]
    return pa.StructArray.from_arrays(arrays, fields=fields)


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert item lengths to cumulative offsets, starting at 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the item that each flat value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into a flat array of positions and per-range offsets."""
    offsets = lengths_to_offsets(ends - starts)
    return (
        np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts),
        offsets,
    )


def flatten_bytes(items: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array, which must not contain nulls."""
    items = items.cast(pa.large_binary())
    _, offsets, data = items.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(items) + 1, 8 * items.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap flat values and their offsets in a binary array without copying the values."""
    byte_offsets = offsets.astype(np.int64) * values.itemsize
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts into words and return the vocabulary, indices into it and per-text offsets."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    encoded = words.dictionary_encode()
    offsets = lengths_to_offsets(is_nonempty)[word_lists.offsets.to_numpy()]
    return encoded.dictionary, encoded.indices.to_numpy()[is_nonempty], offsets


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def chain_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise into order-sensitive pair hashes."""
    # The multipliers come from the SplitMix64 generator.
    mixed = first * np.uint64(0x9E3779B97F4A7C15) + second
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(27))
