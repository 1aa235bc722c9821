"""A replayable, parallel streaming source backed by a user-defined reader."""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from pathlib import PurePosixPath
from typing import Any, Protocol

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gaugeflow.storage import make_dir, resolve_path_on_worker


class Reader(Protocol):
    """Interface for an input that is divided into disjoint splits."""

    def shares(self) -> Sequence[Any]:
        """Return picklable identifiers for the available splits. The list must be append-only."""

    def read(self, split: Any, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
        """Read the rows of one split. Runs on an executor and must be deterministic."""


def stream_from_reader(
    spark: SparkSession,
    reader: Reader,
    schema: str,
    offsets_dir: str,
    splits_per_batch: int,
) -> DataFrame:
    """Stream a reader's splits, one task per split. The offset is the number of splits read.

    After a restart, Spark asks a Python source for its latest offset before telling it where it
    stopped. To keep offsets from moving backwards, the source records each offset it reports as
    an empty marker file in ``offsets_dir``, which should be stored next to the query's checkpoint.
    """
    make_dir(spark, offsets_dir)
    source_name = f"gaugeflow_{uuid.uuid4().hex}"

    class SplitDataSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return source_name

        def streamReader(self, schema: StructType) -> DataSourceStreamReader:
            return _SplitStreamReader(
                reader, to_arrow_schema(schema), offsets_dir, splits_per_batch
            )

    spark.dataSource.register(SplitDataSource)
    return spark.readStream.format(source_name).schema(schema).load()


def offset_to_split_count(offset: str | None) -> int:
    """Return the number of splits represented by a logged ``stream_from_reader`` offset."""
    return json.loads(offset)["shares"] if offset else 0


@dataclass
class _SplitStreamReader(DataSourceStreamReader):
    reader: Reader
    schema: pa.Schema
    bookmarks: str
    shares_per_batch: int

    def initialOffset(self) -> dict:
        return {"shares": 0}

    def latestOffset(self) -> dict:
        filesystem, offsets_dir = resolve_path_on_worker(self.bookmarks)
        markers = filesystem.get_file_info(arrow_fs.FileSelector(offsets_dir))
        last_offset = max((int(marker.base_name) for marker in markers), default=0)
        next_offset = min(
            last_offset + self.shares_per_batch, len(self.reader.shares())
        )
        if next_offset < last_offset:
            raise ValueError(
                f"the reader had {last_offset} shares and now has {next_offset}"
            )
        if next_offset > last_offset:
            filesystem.open_output_stream(f"{offsets_dir}/{next_offset}").close()
        return {"shares": next_offset}

    def partitions(self, start: dict, end: dict) -> Sequence[InputPartition]:
        return list(
            map(InputPartition, self.reader.shares()[start["shares"] : end["shares"]])
        )

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        return self.reader.read(partition.value, self.schema)


@dataclass(frozen=True)
class ParquetArchive:
    """A ``Reader`` for Parquet files in path order. Each split is a row range within one file."""

    path: str
    share_bytes: int = 128 << 20

    def files(self) -> list[arrow_fs.FileInfo]:
        """List the data files at or under the path, recursively."""
        filesystem, root = resolve_path_on_worker(self.path)
        if (root_info := filesystem.get_file_info(root)).is_file:
            return [root_info]
        entries = filesystem.get_file_info(arrow_fs.FileSelector(root, recursive=True))
        data_files = (
            file for file in entries if file.is_file and not _is_hidden(file.path, root)
        )
        return sorted(data_files, key=lambda file: file.path)

    def shares(self) -> list[tuple[str, int, int]]:
        splits = []
        for file in self.files():
            num_splits = math.ceil(file.size / self.share_bytes)
            splits += [
                (file.path, split_index, num_splits)
                for split_index in range(num_splits)
            ]
        return splits

    def read(
        self, split: tuple[str, int, int], schema: pa.Schema
    ) -> Iterator[pa.RecordBatch]:
        path, split_index, num_splits = split
        with pq.ParquetFile(
            path, filesystem=resolve_path_on_worker(self.path)[0]
        ) as file:
            start, stop = (
                file.metadata.num_rows * i // num_splits
                for i in (split_index, split_index + 1)
            )
            group_end = 0
            for row_group in range(file.num_row_groups):
                offset, group_end = (
                    group_end,
                    group_end + file.metadata.row_group(row_group).num_rows,
                )
                if group_end <= start or offset >= stop:
                    continue
                for batch in file.iter_batches(
                    row_groups=[row_group], columns=schema.names
                ):
                    batch_slice = batch[max(start - offset, 0) : max(stop - offset, 0)]
                    offset += len(batch)
                    if len(batch_slice):
                        yield batch_slice.select(schema.names).cast(schema)


def _is_hidden(path: str, root: str) -> bool:
    return any(part[0] in "_." for part in PurePosixPath(path).relative_to(root).parts)
