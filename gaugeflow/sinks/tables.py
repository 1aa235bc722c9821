"""Append and upsert tables in plain Parquet, for jobs that write inside ``foreachBatch``.

Each batch is written to a hidden staging directory and then renamed to ``batch=<id>``. Replays
are idempotent: nothing is written if that directory exists. Files are never modified or deleted.
Like a checkpoint, a table belongs to one job and needs a file system with atomic renames.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, max_by
from pyspark.sql.types import StructType

from gaugeflow import storage
from gaugeflow.session import MIN_LOOKUP_BYTES, get_setting
from gaugeflow.sinks import Sink
from gaugeflow.sources.literal import empty_dataframe

_BATCH = "batch"
_SEED_ID = -1
_MERGE_FANOUT = 16

# Parquet skips pages using min/max statistics, so small sorted pages keep key lookups cheap.
# Each task's file spans the full key range, though, so a Bloom filter skips files with no match.
_LOOKUP_LAYOUT = {
    "parquet.page.row.count.limit": "2000",
    "parquet.block.size": str(16 << 20),
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.bloom.filter.enabled#{key}": "true",
    "parquet.bloom.filter.candidates.number#{key}": "8",
}
_MAX_LOOKUP_KEYS = 256


@dataclass(frozen=True)
class AppendTable(Sink):
    """An append-only table that can also be read as ordinary partitioned Parquet."""

    spark: SparkSession
    path: str
    schema: str
    write_options: Mapping[str, str] = field(default_factory=dict)

    @cached_property
    def columns(self) -> list[str]:
        """The column names in the table schema."""
        return StructType.fromDDL(self.schema).names

    def folder(self, batch_id: int) -> str:
        """Return the directory path for a batch."""
        return f"{self.path}/{_BATCH}={batch_id}"

    def has(self, batch_id: int) -> bool:
        """Return whether a batch has been committed."""
        return storage.exists(self.spark, self.folder(batch_id))

    def batch_ids(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        name_parts = (
            name.partition("=") for name in storage.list_dir(self.spark, self.path)
        )
        return sorted(
            int(batch_id) for prefix, _, batch_id in name_parts if prefix == _BATCH
        )

    def write(self, df: DataFrame, batch_id: int) -> None:
        query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        writer_marker = f"_written-by-{query_id or 'batch-job'}"
        if not self.has(batch_id):
            staging_dir = f"{self.path}/_staged-{uuid.uuid4().hex}"
            df.select(*self.columns).write.save(
                staging_dir, "parquet", **self.write_options
            )
            storage.touch(self.spark, f"{staging_dir}/{writer_marker}")
            storage.publish(self.spark, staging_dir, self.folder(batch_id))
        elif storage.exists(self.spark, f"{self.folder(batch_id)}/{writer_marker}"):
            # Evaluate the replayed batch anyway, or a stateful query will not commit its state.
            df.write.format("noop").mode("append").save()
        else:
            raise FileExistsError(
                f"{self.path} was written by a job with another checkpoint"
            )

    def read(self) -> DataFrame:
        return self.read_batches(self.batch_ids()).drop(_BATCH)

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, including the ``batch`` partition column."""
        schema = f"{self.schema}, {_BATCH} bigint"
        if not batch_ids:
            return empty_dataframe(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*map(self.folder, batch_ids)).select(
            *self.columns, _BATCH
        )


@dataclass(frozen=True)
class UpsertTable(Sink):
    """A merge-on-read table with one row per key. Each batch writes only the keys it changes.

    Reads return the latest row for each key, or reduce all its rows with ``merge`` if provided.
    To keep reads fast, every 16th batch compacts the previous 15, every 256th the previous 255,
    and so on, so each row is rewritten only a few times.

    Set ``sorted_by_key`` on tables used for key lookups: a batch with few keys then reads only
    the Parquet pages that contain them.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    merge: Callable[[DataFrame], DataFrame] | None = None
    sorted_by_key: bool = False

    @cached_property
    def _batches(self) -> AppendTable:
        write_options = {}
        if self.sorted_by_key and self.keys:
            write_options = {
                name.format(key=self.keys[0]): v for name, v in _LOOKUP_LAYOUT.items()
            }
        return AppendTable(self.spark, self.path, self.schema, write_options)

    def is_new(self) -> bool:
        """Return whether the table has no committed batches."""
        return not self._batches.batch_ids()

    def seed(self, df: DataFrame) -> None:
        """Write the table's initial rows. Do nothing if it has already been written to."""
        if self.is_new():
            self.write(df, _SEED_ID)

    def next_batch_id(self) -> int:
        """Return the next batch ID, for a batch job to write its changes under."""
        return max(self._batches.batch_ids(), default=_SEED_ID) + 1

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a batch, which must have at most one row per key."""
        if _first_covered_batch_id(batch_id) < batch_id:
            ids_to_compact = [
                n
                for n in self._current(batch_id)
                if n >= _first_covered_batch_id(batch_id)
            ]
            updates_df = df.select(*self._batches.columns, lit(batch_id).alias(_BATCH))
            df = self._reduce(
                updates_df.unionByName(self._batches.read_batches(ids_to_compact))
            )
        if self.sorted_by_key and self.keys:
            df = df.sortWithinPartitions(*self.keys)
        self._batches.write(df, batch_id)

    def read(
        self,
        before: int | None = None,
        matching: DataFrame | None = None,
        version_filter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Read the latest snapshot, or the snapshot preceding batch ``before``.

        ``matching`` has a subset of the key columns and limits the result to those key values.
        ``version_filter`` filters stored row versions before they are merged. If it keeps a
        version, it must also keep all later versions of the same key.
        """
        active_ids = self._current(before)
        df = self._batches.read_batches(active_ids)
        if active_ids and matching is not None and matching.columns:
            if (
                self.sorted_by_key
                and self.keys[0] in matching.columns
                and _is_large(df)
            ):
                df = df.filter(_build_pushdown_filter(matching, self.keys[0]))
            lookup_keys_df = matching.distinct().toDF(
                *(f"_{key}" for key in matching.columns)
            )
            join_conditions = [
                expr(f"`{key}` <=> `_{key}`") for key in matching.columns
            ]
            df = df.join(lookup_keys_df, join_conditions, "left_semi")
        if active_ids and version_filter:
            df = version_filter(df)
        return self._reduce(df) if len(active_ids) > 1 else df.drop(_BATCH)

    def parts(self) -> DataFrame:
        """Return the rows without applying ``merge``, for callers that aggregate them anyway."""
        return self._batches.read_batches(self._current(None)).drop(_BATCH)

    def superseded(self) -> list[str]:
        """List batch directories no longer needed by reads or replays, for a retention job."""
        older_ids = self._batches.batch_ids()[:-1]
        required_ids = (
            set(self._current(before=older_ids[-1] + 1)) if older_ids else set()
        )
        return [
            self._batches.folder(batch_id)
            for batch_id in older_ids
            if batch_id not in required_ids
        ]

    def _current(self, before: int | None) -> list[int]:
        """Return the minimal list of batch IDs covering all writes prior to batch ``before``."""
        active_ids = []
        batch_id = (self.next_batch_id() if before is None else before) - 1
        while batch_id >= _SEED_ID:
            if self._batches.has(batch_id):
                active_ids.append(batch_id)
                batch_id = _first_covered_batch_id(batch_id)
            batch_id -= 1
        return active_ids

    def _reduce(self, df: DataFrame) -> DataFrame:
        columns = self._batches.columns
        if self.merge:
            return self.merge(df.drop(_BATCH)).select(*columns)
        latest_values = [
            max_by(name, _BATCH).alias(name)
            for name in columns
            if name not in self.keys
        ]
        return df.groupBy(*self.keys).agg(*latest_values).select(*columns)


def _is_large(stored: DataFrame) -> bool:
    """Return whether the files are large enough to justify scanning the batch for pushdown keys."""
    size_bytes = stored._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return size_bytes >= get_setting(stored.sparkSession, MIN_LOOKUP_BYTES)


def _build_pushdown_filter(matching: DataFrame, name: str) -> Column:
    """Build a Parquet pushdown predicate covering all values of column ``name`` in ``matching``."""
    key = col(name)
    values = (
        matching.select(name)
        .distinct()
        .limit(_MAX_LOOKUP_KEYS + 1)
        .toArrow()[0]
        .to_pylist()
    )
    if len(values) > _MAX_LOOKUP_KEYS:
        bounds = matching.agg(F.min(name), F.max(name)).toArrow()
        return key.between(bounds[0][0].as_py(), bounds[1][0].as_py()) | key.isNull()
    # Parquet would reduce an IN list to a min/max range, but checks each equality in an OR tree.
    predicates = [key.eqNullSafe(value) for value in values] or [lit(False)]
    while len(predicates) > 1:
        predicates = [*predicates[2:], predicates[0] | predicates[1]]
    return predicates[0]


def _first_covered_batch_id(batch_id: int) -> int:
    span = 1
    while batch_id >= 0 and (batch_id + 1) % (span * _MERGE_FANOUT) == 0:
        span *= _MERGE_FANOUT
    return batch_id + 1 - span
