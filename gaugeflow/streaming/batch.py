"""Micro-batch context that manages a job's output writes and cross-batch state.

Spark's stateful operators send all rows for a key to a single task, unordered. Order-dependent jobs
therefore run their batch plan on each micro-batch and persist state for the next batch in small
tables under the checkpoint directory. A batch only reads state written by earlier batches, so
replaying it after a failure is deterministic. A row that sorts before one from an earlier batch can
no longer be merged into the state, and fails the job.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    format_string,
    lit,
    max_by,
    raise_error,
    struct,
    when,
)

from gaugeflow import storage
from gaugeflow.plans.folds import Fold, maximum
from gaugeflow.plans.scan import Scan, Scanner
from gaugeflow.schemas import schema_to_ddl
from gaugeflow.session import inherit_job_group
from gaugeflow.sinks import Sink
from gaugeflow.sinks.tables import AppendTable, UpsertTable

_HIGH_WATER_MARK = "_reached"
_OUT_OF_ORDER_MESSAGE = "input out of order: {} %s came in a later batch than %s"


class HighWaterMark(NamedTuple):
    """The running maximum before and after this batch, and the batch minimum. Each may be None."""

    before: int | None
    after: int | None
    least: int | None


class MicroBatch:
    """Context passed to a job's batch handler. ``is_last`` marks the extra end-of-input batch."""

    def __init__(
        self, df: DataFrame, batch_id: int, checkpoint: str, is_last: bool = False
    ):
        self.rows = df
        self.id = batch_id
        self.is_last = is_last
        self.spark = df.sparkSession
        self._checkpoint = checkpoint
        self._writes: list[tuple[Sink, DataFrame]] = []
        self._shared: list[DataFrame] = []

    def __enter__(self) -> MicroBatch:
        return self

    def __exit__(self, exc_type, *_) -> None:
        try:
            if exc_type is None and self._writes:
                self._write_all()
        finally:
            for df in reversed(self._shared):
                df.unpersist()

    def write(self, sink: Sink, df: DataFrame) -> None:
        """Queue a write. Queued writes run concurrently after the batch handler returns."""
        self._writes.append((sink, df))

    def write_first(self, sink: Sink, df: DataFrame) -> None:
        """Write immediately, populating any caches that ``df`` reads before queued writes run.

        Concurrent writes on a cold cache would each compute it, on different executors.
        """
        sink.write(df, self.id)

    def share(self, df: DataFrame) -> DataFrame:
        """Cache a DataFrame used by multiple outputs until the end of this batch."""
        self._shared.append(df.persist())
        return df

    def held(self, name: str, schema: str) -> DataFrame:
        """Return the rows that the previous batch buffered with ``hold``."""
        table = self._held_table(name, schema)
        return table.read_batches([self.id - 1] if self.id else []).select(
            *table.columns
        )

    def hold(self, name: str, df: DataFrame) -> None:
        """Buffer rows for the next batch only. If used, this must be called in every batch."""
        if not self.is_last:
            self.write(self._held_table(name, schema_to_ddl(df)), df)

    def marks(
        self,
        name: str,
        ordered_by: str | None = None,
        outline: DataFrame | None = None,
        **exprs: Column,
    ) -> dict[str, HighWaterMark]:
        """Update the high-water marks of integer ``exprs`` in one pass. Call this in every batch.

        The ``ordered_by`` column is tracked too, and the batch fails if its minimum is below the
        previous mark. If given, ``outline`` is a summary DataFrame that is read instead of the full
        batch; it must have the same minimum and maximum values.
        """
        table = self._held_table(name, schema="")
        if ordered_by:
            exprs = {ordered_by: col(ordered_by), **exprs}
        previous = dict.fromkeys(exprs)
        if self.id:
            previous = json.loads(
                storage.read_text(self.spark, table.folder(self.id - 1))
            )
        if self.is_last:
            return {
                key: HighWaterMark(mark, mark, None) for key, mark in previous.items()
            }

        df = self.rows if outline is None else outline
        bounds = df.agg(
            *(array(F.min(expr), F.max(expr)) for expr in exprs.values())
        ).first()
        marks = {
            key: HighWaterMark(
                previous[key], max({previous[key], high} - {None}, default=None), low
            )
            for key, (low, high) in zip(exprs, bounds)
        }
        if (
            (order := marks.get(ordered_by))
            and None not in order
            and order.least < order.before
        ):
            raise ValueError(
                _OUT_OF_ORDER_MESSAGE.format(ordered_by) % (order.least, order.before)
            )
        if not table.has(self.id):
            staging_path = f"{table.path}/_staged-{uuid.uuid4().hex}"
            storage.write_text(
                self.spark,
                staging_path,
                json.dumps({k: m.after for k, m in marks.items()}),
            )
            storage.publish(self.spark, staging_path, table.folder(self.id))
        return marks

    def state(
        self,
        name: str,
        schema: str,
        keys: Sequence[str],
        merge: Callable[[DataFrame], DataFrame] | None = None,
    ) -> UpsertTable:
        """Return a keyed state table that persists for the lifetime of the job."""
        path = f"{self._checkpoint}/keyed/{name}"
        return UpsertTable(self.spark, path, schema, keys, merge, sorted_by_key=True)

    def scan(
        self,
        name: str,
        initial: Callable[[], DataFrame] | None = None,
        epoch: str | None = None,
        cache_rows: bool = False,
    ) -> Scanner:
        """Return a scanner that continues running aggregates across batches.

        If given, ``initial()`` seeds the state in the first batch. ``epoch`` names a non-decreasing
        key column, so state is only retained for its highest value. With ``cache_rows``, the result
        can be read multiple times without calling ``share``.
        """

        def scanner(
            df: DataFrame, keys: Sequence[str], order: Sequence[str], /, **folds: Fold
        ):
            folds[_HIGH_WATER_MARK] = maximum(f"`{order[0]}`")
            scan = Scan(df, keys, order, folds, self.share, cache_rows)
            state_keys = [key for key in keys if key != epoch]
            state = self.state(name, scan.key_schema(), state_keys)
            if initial is not None and self.id == 0:
                order_type = df.schema[order[0]].dataType
                state.seed(
                    initial().withColumn(_HIGH_WATER_MARK, lit(None).cast(order_type))
                )
            prev_state_df = None
            if initial is not None or self.id > 0:
                prev_state_df = state.read(
                    before=self.id, matching=scan.keys().select(*state_keys)
                )
                if scan.keeps_rows:
                    prev_state_df = self.share(prev_state_df)
            new_state_df = scan.per_key(prev_state_df)
            if epoch:
                latest = max_by(struct(*new_state_df.columns), epoch).alias("newest")
                new_state_df = (
                    new_state_df.groupBy(*state_keys).agg(latest).select("newest.*")
                )
            write = self.write_first if cache_rows or scan.keeps_rows else self.write
            write(state, new_state_df)

            message = format_string(
                _OUT_OF_ORDER_MESSAGE.format(order[0]), order[0], _HIGH_WATER_MARK
            )
            order_check = when(
                col(order[0]) < col(_HIGH_WATER_MARK), raise_error(message)
            )
            return (
                scan.per_row(prev_state_df)
                .filter(order_check.otherwise(True))
                .drop(_HIGH_WATER_MARK)
            )

        return scanner

    def _held_table(self, name: str, schema: str) -> AppendTable:
        return AppendTable(self.spark, f"{self._checkpoint}/held/{name}", schema)

    def _write_all(self) -> None:
        with ThreadPoolExecutor(len(self._writes)) as pool:
            futures = [
                pool.submit(inherit_job_group(self.spark, sink.write), df, self.id)
                for sink, df in self._writes
            ]
        for future in futures:
            future.result()


def find_obsolete_state_paths(spark: SparkSession, checkpoint: str) -> list[str]:
    """Return the state paths that a job will not read again, for a retention job to delete."""
    paths = []
    for name in storage.list_dir(spark, f"{checkpoint}/held"):
        table = AppendTable(spark, f"{checkpoint}/held/{name}", schema="")
        paths += map(table.folder, table.batch_ids()[:-2])
    for name in storage.list_dir(spark, f"{checkpoint}/keyed"):
        paths += UpsertTable(
            spark, f"{checkpoint}/keyed/{name}", schema="", keys=()
        ).superseded()
    return paths
