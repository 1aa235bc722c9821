"""Replay historical data through a streaming job, for testing or to backfill its outputs."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property
from itertools import pairwise
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from gaugeflow import storage
from gaugeflow.session import REPLAY_DELIVERIES, inherit_job_group, get_setting
from gaugeflow.sources.numbered import FileOrder, TextFile
from gaugeflow.streaming.job import StreamJob

_MIN_FILE_ROWS = 10_000


class TableReplay:
    """Replay a table's rows, unchanged, as a sequence of file deliveries to ``inbox``.

    Each delivery covers one range of the ``order`` column. ``output`` and ``checkpoint`` are new
    paths for the job to use, inside a temp directory.
    """

    def __init__(
        self,
        df: DataFrame,
        order: str,
        deliveries: int | None = None,
        as_text: bool = False,
    ) -> None:
        self._spark = df.sparkSession
        self._rows = df
        self._order = order
        self._as_text = as_text
        self._deliveries = deliveries or get_setting(self._spark, REPLAY_DELIVERIES)
        self.folder = storage.create_temp_dir(self._spark, "replay")
        self.inbox = storage.make_dir(self._spark, f"{self.folder}/inbox")
        self.output = f"{self.folder}/output"
        self.checkpoint = f"{self.folder}/checkpoint"

    def deliver(self) -> Iterator[int]:
        """Publish one delivery to ``inbox`` per iteration and yield its 1-based ID."""
        # Stage upcoming deliveries in the background while the job processes the current one.
        with ThreadPoolExecutor(1) as pool:
            futures = [
                pool.submit(
                    inherit_job_group(self._spark, self._stage), delivery_id, predicate
                )
                for delivery_id, predicate in enumerate(self._ranges(), 1)
            ]
            for delivery_id, future in enumerate(futures, 1):
                storage.publish(
                    self._spark, future.result(), f"{self.inbox}/{delivery_id}"
                )
                yield delivery_id

    def run(self, build_job: Callable[..., StreamJob], **kwargs) -> DataFrame:
        """Build a job using this replay's paths and run it with ``play``."""
        return self.play(
            build_job(self._spark, self.inbox, self.output, self.checkpoint, **kwargs)
        )

    def play(self, job: StreamJob) -> DataFrame:
        """Start and stop the job once per delivery, signal end of input, and return its result."""
        for _ in self.deliver():
            job.catch_up()
        job.end_input()
        return job.result()

    @cached_property
    def _extent(self) -> Row:
        order_col = col(self._order).cast("bigint")
        return self._rows.agg(
            F.min(order_col).alias("low"),
            F.max(order_col).alias("high"),
            count("*").alias("n"),
        ).first()

    def _ranges(self) -> list[Column]:
        """Return predicates that split the order column into equal-width ranges."""
        low = self._extent.low or 0
        high = self._extent.high or 0
        order_type = self._rows.schema[self._order].dataType
        bound_checks = [
            col(self._order)
            >= lit(low + (high - low) * i // self._deliveries).cast(order_type)
            for i in range(1, self._deliveries)
        ]
        return [
            start & ~end
            for start, end in pairwise([lit(True), *bound_checks, lit(False)])
        ]

    def _stage(self, delivery_id: int, predicate: Column) -> str:
        staging_dir = f"{self.folder}/staged-{delivery_id}"
        num_files = self._deliveries * self._spark.sparkContext.defaultParallelism
        self._rows.filter(predicate).select(
            "line" if self._as_text else "*"
        ).write.save(
            staging_dir,
            format="text" if self._as_text else "parquet",
            maxRecordsPerFile=max(_MIN_FILE_ROWS, self._extent.n // num_files),
        )
        return staging_dir


class FileReplay(TableReplay):
    """Replay stored sensor lines as their original text files, delivered in ``file_order``.

    Each file contains only its own lines, sorted by ``seq``. Names are percent-encoded as needed.
    """

    def __init__(
        self, lines_df: DataFrame, file_order: FileOrder, deliveries: int | None = None
    ):
        super().__init__(lines_df, "seq", deliveries)
        self._file_order = file_order

    def deliver(self) -> Iterator[int]:
        staging_dir = f"{self.folder}/staged"
        encoded_df = self._rows.selectExpr(
            "concat('x', hex(file_name)) AS name", "seq", "line"
        )
        sorted_df = (
            encoded_df.repartition("name")
            .sortWithinPartitions("name", "seq")
            .drop("seq")
        )
        sorted_df.write.partitionBy("name").option("maxRecordsPerFile", 0).text(
            staging_dir
        )
        partition_dirs = {
            TextFile(
                bytes.fromhex(entry.removeprefix("name=x")).decode(), 0
            ): f"{staging_dir}/{entry}"
            for entry in storage.list_dir(self._spark, staging_dir)
            if entry.startswith("name=")
        }
        files = sorted(partition_dirs, key=self._file_order)
        boundaries = [
            len(files) * i // self._deliveries for i in range(self._deliveries + 1)
        ]
        for delivery_id, (start, end) in enumerate(pairwise(boundaries), 1):
            delivery_dir = storage.make_dir(self._spark, f"{staging_dir}-{delivery_id}")
            for file in files[start:end]:
                (part_file,) = storage.get_file_sizes(self._spark, partition_dirs[file])
                target = f"{delivery_dir}/{_encode_file_name(file.name)}"
                storage.publish(
                    self._spark, f"{partition_dirs[file]}/{part_file}", target
                )
            storage.publish(self._spark, delivery_dir, f"{self.inbox}/{delivery_id}")
            yield delivery_id


def _encode_file_name(name: str) -> str:
    """Percent-encode a file name so Spark does not treat it as hidden. Empty names become ``%``."""
    encoded = quote(name, safe="") or "%"
    return f"%{ord(encoded[0]):X}{encoded[1:]}" if encoded[0] in "._" else encoded
