"""Streaming source for text lines from a network socket."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def stream_socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Stream ``line`` and ``arrived_at`` from a server that is already listening.

    Uses a single partition to preserve the order of lines on the connection. Sockets are not
    replayable; use ``jobs.ingest.collect_socket`` to persist the lines to a directory for replay.
    """
    reader = spark.readStream.format("socket")
    lines_df = reader.options(
        host=host, port=port, includeTimestamp=True, numPartitions=1
    ).load()
    return lines_df.toDF("line", "arrived_at")
