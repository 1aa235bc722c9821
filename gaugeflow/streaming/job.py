"""Streaming job lifecycle and builders for common job types."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gaugeflow import storage
from gaugeflow.schemas import schema_to_ddl
from gaugeflow.session import defaults_applied, is_local
from gaugeflow.sinks import Sink
from gaugeflow.sources.literal import empty_dataframe
from gaugeflow.streaming.batch import MicroBatch

_DEFAULTS = {
    # Avoid writing one file per shuffle partition for a small cached batch.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Keep aggregation state on disk instead of the heap, upload only the changelog on commit, and
    # skip the extra lookup per write that is needed to track the number of keys.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# On local disk, the default checkpoint file manager spawns several shell commands per file.
_LOCAL_DISK_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    )
}


class SourceProgress(NamedTuple):
    """The committed and latest available offsets of a job's source."""

    committed: int
    available: int


@dataclass(frozen=True)
class StreamJob:
    """A set of streaming queries that can be started, and restarted from their checkpoint.

    ``result`` reads the job's main output. ``flush`` emits any buffered open windows or pending
    timers at the end of input. ``progress`` is needed for sources where Spark's ``availableNow``
    trigger only processes a single batch.
    """

    spark: SparkSession
    writers: Sequence[DataStreamWriter]
    checkpoint: str
    result: Callable[[], DataFrame]
    flush: Callable[[], None] | None = None
    progress: Callable[[], SourceProgress] = lambda: SourceProgress(0, 0)

    def start(self, every: str = "0 seconds") -> list[StreamingQuery]:
        """Start the queries with the given trigger interval. They run until stopped."""
        return self._start(processingTime=every)

    def catch_up(self) -> None:
        """Process all currently available input, then stop. The job can be resumed later."""
        target_offset = self.progress().available
        self._run_available()
        while self.progress().committed < target_offset:
            self._run_available()

    def end_input(self) -> None:
        """Signal end of input to a stopped job. It cannot be restarted afterwards."""
        pending_log = f"offsets/{_next_batch_id(self.spark, self.checkpoint)}"
        if storage.exists(
            self.spark, f"{_query_checkpoint_dir(self.checkpoint)}/{pending_log}"
        ):
            raise RuntimeError(
                "the job stopped in the middle of a batch; let it catch up first"
            )
        if (progress := self.progress()).committed < progress.available:
            raise RuntimeError(
                "the job has not read all of its input; let it catch up first"
            )
        if self.flush:
            with self._defaults():
                self.flush()
        storage.touch(self.spark, self._ended)

    @property
    def _ended(self) -> str:
        return f"{self.checkpoint}/ended"

    def _defaults(self) -> AbstractContextManager:
        defaults = dict(_DEFAULTS)
        if is_local(self.spark):
            # State partitions are never coalesced, and the default of 200 is too many locally.
            defaults["spark.sql.shuffle.partitions"] = (
                self.spark.sparkContext.defaultParallelism
            )
            if storage.is_on_local_disk(self.spark, self.checkpoint):
                defaults |= _LOCAL_DISK_DEFAULTS
        return defaults_applied(self.spark, defaults)

    def _run_available(self) -> None:
        queries = self._start(availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def _start(self, **trigger_options) -> list[StreamingQuery]:
        if storage.exists(self.spark, self._ended):
            raise RuntimeError(
                f"the input of the job at {self.checkpoint} has been ended"
            )
        with self._defaults():
            writers = (writer.trigger(**trigger_options) for writer in self.writers)
            return [
                writer.start(
                    checkpointLocation=_query_checkpoint_dir(
                        self.checkpoint, query_index
                    )
                )
                for query_index, writer in enumerate(writers)
            ]


def to_files(
    stream: DataFrame, output: str, checkpoint: str, partition_by: Sequence[str] = ()
) -> StreamJob:
    """Append a stream to Parquet files using Spark's built-in exactly-once file sink."""
    spark = stream.sparkSession
    writer = stream.writeStream.format("parquet").option("path", output)
    if partition_by:
        writer = writer.partitionBy(*partition_by)

    def read_result() -> DataFrame:
        return spark.read.schema(stream.schema).parquet(output).select(*stream.columns)

    return StreamJob(spark, [writer], checkpoint, read_result)


def to_sink(
    stream: DataFrame, sink: Sink, checkpoint: str, mode: str = "append"
) -> StreamJob:
    """Write each batch to a sink. In ``update`` mode, only changed aggregate rows are written."""
    writer = stream.writeStream.outputMode(mode).foreachBatch(sink.write)
    return StreamJob(stream.sparkSession, [writer], checkpoint, sink.read)


def foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[MicroBatch], None],
    checkpoint: str,
    read_result: Callable[[], DataFrame],
    *,
    mode: str = "append",
    holds_back: bool = False,
) -> StreamJob:
    """Call ``process_batch`` for each micro-batch.

    Set ``holds_back`` if the handler buffers rows; it then gets a final empty batch to flush them.
    """
    spark = stream.sparkSession

    def run_batch(df: DataFrame, batch_id: int, is_last: bool = False) -> None:
        with MicroBatch(df, batch_id, checkpoint, is_last) as batch:
            process_batch(batch)

    def flush() -> None:
        run_batch(
            empty_dataframe(spark, schema_to_ddl(stream)),
            _next_batch_id(spark, checkpoint),
            is_last=True,
        )

    writer = stream.writeStream.outputMode(mode).foreachBatch(run_batch)
    return StreamJob(
        spark, [writer], checkpoint, read_result, flush if holds_back else None
    )


def process_in_order(
    stream: DataFrame,
    operator: Callable[..., DataFrame],
    sink: Sink,
    checkpoint: str,
    *,
    initial: Callable[[], DataFrame] | None = None,
    cache: bool = False,
) -> StreamJob:
    """Apply an operator that accepts a ``scan`` argument to a stream, writing its output to a sink.

    A scan reads each batch more than once. Re-reading Parquet is as fast as reading from a cache,
    but set ``cache`` if the stream parses text.
    """

    def process_batch(batch: MicroBatch) -> None:
        df = batch.share(batch.rows) if cache else batch.rows
        batch.write(sink, operator(df, scan=batch.scan("folds", initial)))

    return foreach_batch(stream, process_batch, checkpoint, sink.read)


def get_committed_offset(spark: SparkSession, checkpoint: str) -> str | None:
    """Return a single-source job's last committed offset from Spark's offset log, or None."""
    num_batches = _next_batch_id(spark, checkpoint)
    log_path = f"{_query_checkpoint_dir(checkpoint)}/offsets/{num_batches - 1}"
    return storage.read_text(spark, log_path).splitlines()[-1] if num_batches else None


def _next_batch_id(spark: SparkSession, checkpoint: str) -> int:
    """Return the last committed batch ID plus one, or 0 if no batch has been committed."""
    commits = storage.list_dir(spark, f"{_query_checkpoint_dir(checkpoint)}/commits")
    return max(map(int, filter(str.isdigit, commits)), default=-1) + 1


def _query_checkpoint_dir(checkpoint: str, query_index: int = 0) -> str:
    return f"{checkpoint}/query-{query_index}"
