"""Pack tokenized documents into training sequences using hierarchical best-fit bin packing.

Each task packs its own chunks with best-fit decreasing and closes the nearly full bins, so almost
no tokens are shuffled. Underfull bins from adjacent partitions are then repacked as items at each
level of a merge tree. The merge shuffles only bin ids and sizes, and the number of bins per group
is bounded.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from heapq import heappop, heappush
from tempfile import SpooledTemporaryFile
from typing import IO

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    lit,
    shiftright,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from gaugeflow.llm import batches
from gaugeflow.llm.expressions import doc_id, sanitize_text
from gaugeflow.llm.tables import Workspace
from gaugeflow.llm.tokens import distribute_encoder
from gaugeflow.storage import materialize

# Low bits of a bin id that hold its index within the partition. The high bits hold the partition id.
_BIN_BITS = 36
# A task buffers its chunks until all lengths are known, spilling to local disk above this size.
_BUFFER_BYTES = 16 * 2**20
_PLACE_FIELDS = "bin long, offset long, fill long, is_open boolean"


@dataclass(frozen=True)
class PackingConfig:
    """Sequence capacity and merge tree settings."""

    capacity: int = 4096
    nearly_full: float = 0.999
    """Fill ratio at which a bin is closed."""
    fan_in: int = 16
    """Number of groups merged into one at each level of the tree."""
    max_open: int = 4096
    """Maximum bins left open per packing pass. The emptiest stay open and the rest are closed."""

    def __post_init__(self) -> None:
        if self.capacity < 1 or self.fan_in < 2:
            raise ValueError("capacity must be at least 1 and fan_in at least 2")


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    end_id: int,
    bins: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Tokenize each text, append ``end_id``, split it only if it exceeds the capacity, and pack it.

    Returns one row per chunk with ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token
    offset in the document), ``length``, ``ids``, ``sequence_id`` and ``offset``. A null or empty
    text produces one chunk containing the end id. Rows are chunked independently, even if their ids
    are null or duplicated. Other columns are ignored.
    """
    get_encoder = distribute_encoder(docs.sparkSession, tokenizer_path)
    row_type = StructType.fromDDL(
        "doc_id long, piece int, start long, length long, ids binary"
    )
    fields = list(to_arrow_type(row_type))

    def tokenize_and_chunk(text_batches):
        for texts, doc_ids in batches.iter_text_slices(text_batches):
            ids, offsets = get_encoder().encode(*batches.flatten_bytes(texts))
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            chunk_offsets = batches.lengths_to_offsets(
                -(-np.diff(offsets) // bins.capacity)
            )
            doc_indices = batches.offsets_to_parent_indices(chunk_offsets)
            chunk_indices = np.arange(len(doc_indices)) - chunk_offsets[doc_indices]
            starts = chunk_indices * bins.capacity
            boundaries = np.append(offsets[doc_indices] + starts, len(ids))
            lengths = np.diff(boundaries)
            chunk_tokens = batches.to_binary_array(ids, boundaries)
            rows = batches.to_struct_array(
                [
                    doc_ids.take(doc_indices),
                    chunk_indices,
                    starts,
                    lengths,
                    chunk_tokens,
                ],
                fields,
            )
            yield pa.record_batch([lengths, rows], names=["size", "row"])

    return _pack_partitions(
        docs.select(sanitize_text().alias("text"), doc_id()),
        tokenize_and_chunk,
        row_type,
        bins,
    )


def pack(chunks: DataFrame, bins: PackingConfig = PackingConfig()) -> DataFrame:
    """Pack rows by ``length``, adding a ``sequence_id`` and a contiguous, zero-based ``offset``.

    Every row is assigned exactly once, including duplicates. A null length is treated as 0, and a
    length that is negative or exceeds the capacity raises an error. Chunks of equal length are
    packed in the order their task reads them. Sequence ids are arbitrary, but the result is
    materialized, so they are stable across reads.
    """
    chunks = chunks.drop("sequence_id", "offset")
    sized_df = chunks.select(
        coalesce(col("length").cast("long"), lit(0)).alias("size"),
        struct("*").alias("row"),
    )
    return _pack_partitions(sized_df, iter, sized_df.schema["row"].dataType, bins)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, ``doc_ids`` and ``lengths`` in offset order."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "length", "doc_id", "ids"))
    )
    concatenated_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
        )
    )


def best_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack items into bins and return each item's bin and offset, and each bin's fill level."""
    if len(sizes) and not 0 <= sizes.min() <= sizes.max() <= capacity:
        raise ValueError(f"lengths must be between 0 and {capacity}")
    bin_indices, offsets = np.empty((2, len(sizes)), np.int64)
    fills: list[int] = []
    # Index bins by residual capacity, so the sorted list's length is bounded by the capacity.
    residuals: list[int] = []
    bins_by_residual: dict[int, list[int]] = defaultdict(list)
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        best_fit_index = bisect_left(residuals, size)
        if best_fit_index < len(residuals):
            bin_index = heappop(bins_by_residual[residuals[best_fit_index]])
            if not bins_by_residual[residuals[best_fit_index]]:
                del residuals[best_fit_index]
        else:
            bin_index = len(fills)
            fills.append(0)
        bin_indices[item], offsets[item] = bin_index, fills[bin_index]
        fills[bin_index] += size
        residual = capacity - fills[bin_index]
        if not bins_by_residual[residual]:
            insort(residuals, residual)
        heappush(bins_by_residual[residual], bin_index)
    return bin_indices, offsets, np.array(fills, np.int64)


def _pack_partitions(
    source_df: DataFrame, chunk_fn: Callable, row_type: StructType, bins: PackingConfig
) -> DataFrame:
    """Pack the (``size``, ``row``) batches that ``chunk_fn`` produces from each partition."""

    def pack_partition(source_batches):
        base_bin_id = TaskContext.get().partitionId() << _BIN_BITS
        names = ["row", "bin", "offset", "fill", "is_open"]
        with SpooledTemporaryFile(_BUFFER_BYTES) as spill_file:
            sizes, batch_metadata = _spill_batches(chunk_fn(source_batches), spill_file)
            bin_indices, offsets, fills = best_fit_decreasing(sizes, bins.capacity)
            bin_columns = (
                base_bin_id + bin_indices,
                offsets,
                fills[bin_indices],
                _select_open_bins(fills, bins)[bin_indices],
            )
            spill_file.seek(0)
            for num_bytes, batch_schema in batch_metadata:
                rows = pa.ipc.read_record_batch(
                    spill_file.read(num_bytes), batch_schema
                )["row"]
                yield pa.record_batch(
                    [rows, *(column[: len(rows)] for column in bin_columns)], names
                )
                bin_columns = [column[len(rows) :] for column in bin_columns]

    schema = StructType(
        [StructField("row", row_type), *StructType.fromDDL(_PLACE_FIELDS)]
    )
    with batches.limit_arrow_batch_size(source_df.sparkSession):
        packed_df = materialize(source_df.mapInArrow(pack_partition, schema), "pieces")
    open_df = packed_df.where("is_open")
    remapped_df = open_df.join(
        _merge_underfull_bins(open_df.select("bin", "fill").distinct(), bins), "bin"
    )
    closed_df = packed_df.where("NOT is_open").select(
        "row", col("bin").alias("sequence_id"), "offset"
    )
    merged_df = remapped_df.select("row", "target", col("offset") + col("shift"))
    return closed_df.union(merged_df).select("row.*", "sequence_id", "offset")


def _spill_batches(
    chunk_batches: Iterable[pa.RecordBatch], spill_file: IO[bytes]
) -> tuple[np.ndarray, list[tuple[int, pa.Schema]]]:
    """Write batches to a file. Return all chunk sizes, and each batch's byte length and schema."""
    sizes = [np.empty(0, np.int64)]
    batch_metadata = []
    for batch in chunk_batches:
        # Copy, because a view would keep the whole batch in memory.
        sizes.append(batch["size"].to_numpy().copy())
        batch_metadata.append((spill_file.write(batch.serialize()), batch.schema))
    return np.concatenate(sizes), batch_metadata


def _select_open_bins(fills: np.ndarray, bins: PackingConfig) -> np.ndarray:
    is_open = fills < bins.nearly_full * bins.capacity
    is_open[np.argsort(fills, kind="stable")[bins.max_open :]] = False
    return is_open


def _merge_underfull_bins(underfull_df: DataFrame, bins: PackingConfig) -> DataFrame:
    """Map each underfull ``bin`` to its final ``target`` bin and its offset (``shift``) in it."""

    def merge_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("bin")
        bin_ids = group["bin"].to_numpy()
        bin_indices, offsets, fills = best_fit_decreasing(
            group["fill"].to_numpy(), bins.capacity
        )
        parent_ids = bin_ids[np.unique(bin_indices, return_index=True)[1]]
        columns = (
            parent_ids[bin_indices],
            bin_ids,
            offsets,
            fills[bin_indices],
            _select_open_bins(fills, bins)[bin_indices],
        )
        return pa.table(
            list(columns), names=["parent", "bin", "offset", "fill", "is_open"]
        )

    with Workspace(underfull_df.sparkSession, "bins") as workspace:
        open_bins = workspace.store(underfull_df)
        bin_mapping = open_bins.select(
            "bin", col("bin").alias("target"), lit(0).alias("shift")
        )
        partition_id = shiftright("bin", _BIN_BITS)
        max_partition_id = open_bins.agg(F.max(partition_id)).first()[0] or 0
        partitions_per_group = 1
        while partitions_per_group <= max(max_partition_id, 1):
            partitions_per_group *= bins.fan_in
            groups = open_bins.withColumn(
                "group", floor(partition_id / partitions_per_group)
            ).groupBy("group")
            merged_df = workspace.store(
                groups.applyInArrow(merge_group, f"parent long, {_PLACE_FIELDS}")
            )
            parent_mapping = merged_df.select(
                col("bin").alias("target"), "parent", "offset"
            )
            bin_mapping = bin_mapping.join(parent_mapping, "target", "left").select(
                "bin",
                coalesce("parent", "target").alias("target"),
                (col("shift") + coalesce("offset", lit(0))).alias("shift"),
            )
            open_bins = merged_df.where("is_open AND bin = parent").select(
                "bin", "fill"
            )
        return materialize(bin_mapping, "bin-moves")
