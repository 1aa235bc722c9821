"""Historical data maintenance: feed archival, compaction and quarantine replay."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, struct

from gaugeflow.jobs.ingest import QUARANTINE_SCHEMA
from gaugeflow.operators.parsing import validate_lines
from gaugeflow.schemas import FEED, READING
from gaugeflow.sinks.archive import HourlyArchive
from gaugeflow.sinks.journal import Journal
from gaugeflow.sinks.tables import AppendTable
from gaugeflow.sources.files import Source, stream_rows
from gaugeflow.storage import materialize
from gaugeflow.streaming.job import StreamJob, to_sink

TARGET_FILE_BYTES = 256 << 20


def archive_feed(
    spark: SparkSession,
    source: Source,
    output: str,
    checkpoint: str,
    target_bytes: int = TARGET_FILE_BYTES,
) -> StreamJob:
    """Write every row of a feed, unchanged, to a table partitioned by event hour.

    Small files are compacted at end of input, or by ``merge_archive`` while the job is stopped.
    """
    job = to_sink(
        stream_rows(spark, source, FEED), HourlyArchive(spark, output), checkpoint
    )
    return replace(job, flush=lambda: merge_archive(spark, output, target_bytes))


def merge_archive(
    spark: SparkSession, output: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact the small files in each hourly partition of an archive. Idempotent."""
    archive = HourlyArchive(spark, output)
    archive.merge_small_files(target_bytes)
    return archive.read()


def replay_quarantine(
    spark: SparkSession,
    output: str,
    quarantine: str,
    repair: Callable[[Column], Column],
) -> DataFrame:
    """Move quarantined lines that parse after ``repair`` into the ``ingest_lines`` output table.

    Run this while that job is stopped and caught up. Lines that still fail remain unchanged, and
    the old quarantine files are retained in its ``_replays`` directory. Replays use negative batch
    IDs to avoid collisions with streaming batches. The result lists each line of both tables once.
    """
    table = AppendTable(spark, output, READING)
    quarantine_table = AppendTable(spark, quarantine, QUARANTINE_SCHEMA)
    journal = Journal(spark, f"{quarantine}/_replays")
    journal.finish()

    batch_ids = quarantine_table.batch_ids()
    rejected = quarantine_table.read_batches(batch_ids)
    lines = rejected.select(
        "seq", repair(col("line")).alias("line"), struct("*").alias("stored")
    )
    validated = materialize(validate_lines(lines).drop("line"), "repaired")
    recovered = validated.filter("status = 'ok'").select(*table.columns)
    if not recovered.isEmpty():
        replay_id = min([0, *table.batch_ids(), *batch_ids]) - 1
        valid_path = Journal(spark, f"{output}/_replays").fresh_path()
        invalid_path = journal.fresh_path()
        recovered.write.parquet(valid_path)
        validated.filter("status != 'ok'").select("stored.*").drop(
            "batch"
        ).write.parquet(invalid_path)
        backup_moves = [
            (quarantine_table.folder(batch_id), journal.fresh_path())
            for batch_id in batch_ids
        ]
        journal.rename_all(
            [
                (valid_path, table.folder(replay_id)),
                (invalid_path, quarantine_table.folder(replay_id)),
                *backup_moves,
            ]
        )

    status = expr("if(batch < 0, 'recovered', 'ok') AS status")
    readings = table.read_batches(table.batch_ids()).select(
        "seq", status, *table.columns[1:]
    )
    remaining = quarantine_table.read().withColumn("status", lit("quarantined"))
    return readings.unionByName(remaining, allowMissingColumns=True)
