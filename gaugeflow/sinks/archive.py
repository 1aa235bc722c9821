"""A history table in plain Parquet, partitioned by event hour, that any tool can read.

Files are staged in hidden directories under the table and renamed into their partitions. Files
replaced by compaction are kept under ``_retired`` for a retention job. A reader that lists a
partition during compaction may miss rows, so compact only while the table is not in use.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from gaugeflow import storage
from gaugeflow.functions.clocks import MAX_EPOCH_SECONDS, event_window_start
from gaugeflow.schemas import FEED
from gaugeflow.session import defaults_applied, inherit_job_group
from gaugeflow.sinks import Sink
from gaugeflow.sinks.journal import Journal
from gaugeflow.sinks.tables import AppendTable

_HOUR = "hour_start"
_SCHEMA = f"{FEED}, {_HOUR} bigint"
# A batch touches few hourly partitions, so each task keeps one writer open per partition to avoid
# a sort. A task that exceeds this limit falls back to sorting its remaining rows.
_WRITE_CONF_DEFAULTS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}


@dataclass(frozen=True)
class HourlyArchive(Sink):
    """Feed archive partitioned by ``hour_start`` (null if ``ts`` is null or outside 1970-9999)."""

    spark: SparkSession
    path: str

    def write(self, df: DataFrame, batch_id: int) -> None:
        # The emptied batch directory remains as a commit marker, which makes replays idempotent.
        staging_table = AppendTable(
            self.spark, f"{self.path}/_landed", _SCHEMA, {"partitionBy": _HOUR}
        )
        with defaults_applied(df.sparkSession, _WRITE_CONF_DEFAULTS):
            staging_table.write(_with_hour(df), batch_id)
        for source, target in self._moves_into_table(staging_table.folder(batch_id)):
            storage.make_dir(self.spark, target.rpartition("/")[0])
            storage.publish(self.spark, source, target)

    def read(self) -> DataFrame:
        return self.spark.read.schema(_SCHEMA).parquet(
            storage.make_dir(self.spark, self.path)
        )

    def merge_small_files(self, target_bytes: int) -> None:
        """Compact the files in each partition that are smaller than half the target size.

        Each output file is written by a single task from whole input files. There is no shuffle
        or sort, so a large partition needs more tasks but no more memory per task.
        """
        journal = Journal(self.spark, f"{self.path}/_merges")
        journal.finish()
        groups = [
            (partition, file_names, journal.fresh_path())
            for partition in _list_partitions(self.spark, self.path)
            for file_names in self._small_file_groups(partition, target_bytes)
        ]
        if not groups:
            return

        with ThreadPoolExecutor(self.spark.sparkContext.defaultParallelism) as pool:
            futures = [
                pool.submit(inherit_job_group(self.spark, self._copy), *group)
                for group in groups
            ]
        for future in futures:
            future.result()

        moves = []
        for partition, file_names, staging_dir in groups:
            sources = [f"{partition}/{name}" for name in file_names]
            moves += [
                (f"{self.path}/{name}", f"{self.path}/_retired/{name}")
                for name in sources
            ]
            moves += self._moves_into_table(staging_dir)
        journal.rename_all(moves)

    def _small_file_groups(self, partition: str, target_bytes: int) -> list[list[str]]:
        """Bin a partition's small files into groups of two or more, aiming for the target size."""
        sizes = storage.get_file_sizes(self.spark, f"{self.path}/{partition}")
        small_files = sorted(
            (name for name in sizes if 2 * sizes[name] < target_bytes), key=sizes.get
        )
        num_groups = math.ceil(sum(map(sizes.get, small_files)) / target_bytes)
        groups = (small_files[i::num_groups] for i in range(num_groups))
        return [file_names for file_names in groups if len(file_names) > 1]

    def _copy(self, partition: str, file_names: list[str], staging_dir: str) -> None:
        """Rewrite the given files from a partition as a single staged file."""
        paths = (f"{self.path}/{partition}/{name}" for name in file_names)
        df = self.spark.read.schema(FEED).parquet(*paths)
        df.coalesce(1).write.parquet(f"{staging_dir}/{partition}")

    def _moves_into_table(self, staging_dir: str) -> Iterator[tuple[str, str]]:
        for partition in _list_partitions(self.spark, staging_dir):
            for name in storage.get_file_sizes(
                self.spark, f"{staging_dir}/{partition}"
            ):
                target = f"{self.path}/{partition}/part-{uuid.uuid4().hex}.parquet"
                yield f"{staging_dir}/{partition}/{name}", target


def _list_partitions(spark: SparkSession, path: str) -> list[str]:
    return [name for name in storage.list_dir(spark, path) if "=" in name]


def _with_hour(df: DataFrame) -> DataFrame:
    return df.withColumn(
        _HOUR, when(col("ts").between(0, MAX_EPOCH_SECONDS), event_window_start(3600))
    )
