"""Micro-batch sinks. After a failure, Spark replays the batch, so a sink may receive it twice."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame


class Sink(Protocol):
    """Interface for writing micro-batches identified by batch ID."""

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch."""

    def read(self) -> DataFrame:
        """Return the sink's contents, if Spark can read them back."""
        raise NotImplementedError(f"{type(self).__name__} cannot be read back")
