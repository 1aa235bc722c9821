"""Clocks for jobs with timers, based on the recorded ``arrived_at`` or on processing time."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    current_timestamp,
    greatest,
    lit,
    timestamp_micros,
    unix_micros,
)

from gaugeflow.plans.slices import quote_columns
from gaugeflow.schemas import schema_to_ddl
from gaugeflow.session import CLOCK_TOLERANCE_MS, get_setting
from gaugeflow.streaming.batch import MicroBatch

_log = logging.getLogger(__name__)


class ArrivalClock:
    """Watermark on ``arrived_at`` as of the end of a batch. Create one in every batch.

    ``now`` is the watermark in epoch microseconds, or None until the first row arrives. It lags the
    latest timestamp by a tolerance. ``rows`` contains the rows up to the watermark; newer rows are
    buffered for a later batch. A collector's clock can therefore jump back by up to the tolerance
    without making the result depend on batch boundaries.

    Late rows beyond the tolerance are logged and their timestamps are clamped to the previous
    batch's watermark, so no row is dropped, reopens a window or precedes a timer that has already
    fired. At the end of input, all timers are due and all windows are complete.

    A job may pass an ``outline``: a summary of the batch with fewer rows and columns that includes
    its earliest and latest timestamps. The clock reads it instead of the full batch, and the
    ``outline`` attribute is the corresponding summary of ``rows``.
    """

    def __init__(self, batch: MicroBatch, outline: DataFrame | None = None) -> None:
        tolerance_us = 1000 * get_setting(batch.spark, CLOCK_TOLERANCE_MS)
        arrival_us = unix_micros("arrived_at")
        outline = batch.rows if outline is None else outline
        mark = batch.marks("clock", outline=outline, now=arrival_us - tolerance_us)[
            "now"
        ]
        self.rows = batch.rows
        self.now = mark.after
        self._is_last = batch.is_last

        if (
            None not in (mark.least, mark.before)
            and mark.least + tolerance_us < mark.before
        ):
            num_late = self.rows.filter(arrival_us < mark.before).count()
            _log.warning(
                "batch %d: %d rows lie further back than the tolerance",
                batch.id,
                num_late,
            )
            clamped_ts = timestamp_micros(greatest(arrival_us, lit(mark.before)))
            self.rows = self.rows.withColumn("arrived_at", clamped_ts)
            outline = self.rows.select(*quote_columns(outline.columns))
        buffered_df = batch.held("ahead", schema_to_ddl(batch.rows))
        self.rows = self.rows.unionByName(buffered_df)
        is_due = self.has_reached(col("arrived_at"))
        batch.hold("ahead", self.rows.filter(~is_due))
        self.rows = self.rows.filter(is_due)
        self.outline = outline.union(
            buffered_df.select(*quote_columns(outline.columns))
        ).filter(is_due)

    def has_passed(self, timestamp: Column) -> Column:
        """Check if a timer at ``timestamp`` is due: no more rows can arrive at or before it."""
        return self._is_ahead(unix_micros(timestamp))

    def has_reached(self, timestamp: Column) -> Column:
        """Check if a window ending at ``timestamp`` is complete: no earlier rows can arrive."""
        return self._is_ahead(unix_micros(timestamp) - 1)

    def _is_ahead(self, timestamp_us: Column) -> Column:
        if self._is_last or self.now is None:
            return lit(self._is_last)
        return timestamp_us < self.now


def with_batch_timestamp(stream: DataFrame, column: str = "arrived_at") -> DataFrame:
    """Set a column to the micro-batch timestamp, which stays the same if the batch is replayed."""
    return stream.withColumn(column, current_timestamp())


def with_heartbeat(stream: DataFrame) -> DataFrame:
    """Add an all-null row on every trigger so that batches keep running while the feed is idle."""
    reader = stream.sparkSession.readStream.format("rate-micro-batch")
    heartbeat_df = reader.options(rowsPerBatch=1, numPartitions=1).load().select()
    return stream.unionByName(heartbeat_df, allowMissingColumns=True)
