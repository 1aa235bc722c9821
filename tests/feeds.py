"""Helpers for building small test inputs and running jobs on them."""

from __future__ import annotations

import io
import re
from collections.abc import Callable, Iterable
from contextlib import redirect_stdout
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.schemas import FEED
from gaugeflow.sources.literal import from_rows
from gaugeflow.streaming.job import StreamJob

MICROS_PER_SECOND = 1_000_000


def readings(
    spark: SparkSession, measurements: Iterable[tuple], first_seq: int = 1
) -> DataFrame:
    """Build a feed from ``(sensor_id, ts, temperature)`` tuples.

    Sequence numbers follow the input order, and each row's arrival time equals its ``ts``.
    """
    rows = [
        (seq, sensor_id, ts, temperature, ts * MICROS_PER_SECOND)
        for seq, (sensor_id, ts, temperature) in enumerate(measurements, first_seq)
    ]
    return from_rows(spark, rows, FEED)


def make_stream_paths(base_dir: Path) -> tuple[str, str, str]:
    """Create an empty input directory and return the input, output and checkpoint paths."""
    (base_dir / "inbox").mkdir(parents=True)
    return (
        str(base_dir / "inbox"),
        str(base_dir / "output"),
        str(base_dir / "checkpoint"),
    )


def deliver(df: DataFrame, input_dir: str) -> None:
    """Append a DataFrame to the input directory as a single Parquet file."""
    df.coalesce(1).write.mode("append").parquet(input_dir)


def count_input_rows(job: StreamJob) -> int:
    """Process all available input and return the number of source rows read, including rescans."""
    (query,) = job.start()
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return sum(progress.numInputRows for progress in query.recentProgress)


def run_and_count_passes(
    base_dir: Path,
    batches: list[DataFrame],
    job_factory: Callable[..., StreamJob],
    **job_kwargs,
) -> tuple[DataFrame, list[float]]:
    """Run a job over the batches and return its result and the number of scans of each batch."""
    input_dir, *other_paths = make_stream_paths(base_dir)
    job = job_factory(batches[0].sparkSession, input_dir, *other_paths, **job_kwargs)
    passes = []
    for batch_df in batches:
        deliver(batch_df, input_dir)
        passes.append(count_input_rows(job) / max(batch_df.count(), 1))
    job.end_input()
    return job.result(), passes


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string, with expression IDs removed."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return re.sub(r"#\d+L?", "", buffer.getvalue())
