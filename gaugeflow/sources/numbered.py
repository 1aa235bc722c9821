"""Assign sequence numbers to the lines of text files for order-dependent jobs.

Lines are ordered by micro-batch, file and position in the file. Each task numbers its own file
splits, and a lookup table with one row per split supplies the offsets, so no lines are shuffled.
The checkpoint records the files in each batch, so a replay produces the same numbers.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping
from typing import Any, NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, monotonically_increasing_id

from gaugeflow.sources.files import stream_lines
from gaugeflow.sources.literal import from_rows

# Each batch's sequence numbers start at batch_id * _LINES_PER_BATCH.
_LINES_PER_BATCH = 1 << 40
_SPLIT = ["path", "start"]


class TextFile(NamedTuple):
    """File metadata used to build sort keys."""

    name: str
    modified_ms: int


FileOrder = Callable[[TextFile], Any]

FILE_ORDERS: Mapping[str, FileOrder] = {
    "modified": lambda file: (file.modified_ms, file.name),
    "name": lambda file: file.name,
    # For <sender>-<timestamp> file names, such as gateway7-20251130-2215.txt.
    "suffix": lambda file: (file.name.partition("-")[2], file.name),
}


def stream_text_files(spark: SparkSession, directory: str) -> DataFrame:
    """Stream text files under a directory, with the file metadata that ``number_lines`` needs."""
    return stream_lines(spark, directory).selectExpr(
        "line",
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS start",
        "unix_millis(_metadata.file_modification_time) AS modified_ms",
    )


def number_lines(
    df: DataFrame, batch_id: int, file_order: str | FileOrder
) -> DataFrame:
    """Return ``seq``, ``file_name``, 1-based ``line_no`` and ``line`` for a batch of text files."""
    sort_key = FILE_ORDERS[file_order] if isinstance(file_order, str) else file_order
    # A task reads each split sequentially, so these IDs are consecutive within a split.
    indexed_df = df.withColumn("row", monotonically_increasing_id())
    splits = (
        indexed_df.groupBy(*_SPLIT, "modified_ms")
        .agg(F.min("row"), count("*"))
        .collect()
    )

    def basename(path: str) -> str:
        return unquote(path.rpartition("/")[2])

    splits.sort(
        key=lambda s: (
            sort_key(TextFile(basename(s.path), s.modified_ms)),
            s.path,
            s.start,
        )
    )
    offsets = []
    lines_per_file = Counter()
    seq = batch_id * _LINES_PER_BATCH
    for path, start, _, first_row_id, line_count in splits:
        line_offset = lines_per_file[path] + 1 - first_row_id
        offsets.append((path, start, basename(path), seq - first_row_id, line_offset))
        lines_per_file[path] += line_count
        seq += line_count
    if seq > (batch_id + 1) * _LINES_PER_BATCH:
        raise OverflowError(
            "the batch has too many lines to number; set a bound on its bytes"
        )

    schema = "path string, start bigint, file_name string, seq_shift bigint, line_shift bigint"
    # Safe to broadcast: no larger than the list of splits that Spark used to plan this batch.
    joined_df = indexed_df.join(
        broadcast(from_rows(df.sparkSession, offsets, schema)), _SPLIT
    )
    return joined_df.selectExpr(
        "row + seq_shift seq", "file_name", "row + line_shift line_no", "line"
    )
