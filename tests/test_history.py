"""Tests for text directory replay, the hourly archive and quarantine reprocessing."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import translate

from gaugeflow import storage
from gaugeflow.jobs.history import replay_quarantine
from gaugeflow.jobs.ingest import collect_text_files, ingest_lines
from gaugeflow.queries.alerts import TEXT_FOLDER_ALERTS_SQL, text_folder_alerts
from gaugeflow.schemas import SENSOR_LINE
from gaugeflow.sinks.archive import HourlyArchive
from gaugeflow.sinks.tables import AppendTable
from gaugeflow.sources.literal import from_rows
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.feeds import deliver, make_stream_paths, readings


def crash_at_rename(monkeypatch, fail_on_call, action):
    """Run `action`, injecting an OSError at rename number `fail_on_call` (1-based)."""
    original_publish, calls = storage.publish, []

    def publish_or_crash(*args):
        calls.append(args)
        if len(calls) == fail_on_call:
            raise OSError("made-up crash")
        original_publish(*args)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up crash"):
        patch.setattr(storage, "publish", publish_or_crash)
        action()


def test_replays_files_with_edge_case_names(spark, tmp_path):
    names = ["", "_hidden-2", ".dot-1", "a/b:c-é", "50%-z", "plus+ -1"]
    lines = [(seq, name, f"s,1,{seq * seq * 10}") for seq, name in enumerate(names * 2)]
    deliver(from_rows(spark, lines, SENSOR_LINE), f"{tmp_path}/sensor_lines.parquet")
    assert_matches_sql(
        text_folder_alerts(spark, str(tmp_path)), TEXT_FOLDER_ALERTS_SQL, tmp_path
    )


def test_archive_writes_and_compaction_are_idempotent_after_crashes(
    spark, tmp_path, monkeypatch
):
    archive = HourlyArchive(spark, str(tmp_path))
    timestamps = [0, 3599, 3600, -1]
    for batch_id in range(2):
        batch = readings(
            spark, [("a", ts, 1.0) for ts in timestamps], first_seq=4 * batch_id
        )
        crash_at_rename(monkeypatch, 3, lambda: archive.write(batch, batch_id))
        archive.write(batch, batch_id)
    crash_at_rename(monkeypatch, 4, lambda: archive.merge_small_files(1 << 20))
    archive.merge_small_files(1 << 20)
    files = sorted(tmp_path.glob("hour_start=*/*.parquet"))
    archive.write(batch, 1)
    archive.merge_small_files(1 << 20)
    assert len(files) == 3 and files == sorted(tmp_path.glob("hour_start=*/*.parquet"))
    stored_df = spark.read.parquet(str(tmp_path)).select("seq", "hour_start")
    assert_same_rows(stored_df, enumerate([0, 0, 3600, None] * 2))


def test_compacts_large_partition_from_whole_files_without_shuffle(spark, tmp_path):
    archive = HourlyArchive(spark, str(tmp_path))
    for batch_id in range(9):
        batch = readings(
            spark, [("a", ts, ts / 7) for ts in range(500)], first_seq=500 * batch_id
        )
        archive.write(batch.coalesce(1), batch_id)
    expected = collect_rows(archive.read())
    target_bytes = (
        sum(file.stat().st_size for file in tmp_path.glob("hour_start=0/*.parquet"))
        // 3
        + 1
    )

    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", "merge")
    try:
        archive.merge_small_files(target_bytes)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)

    assert_same_rows(archive.read(), expected)
    file_batches = (
        archive.read().selectExpr("input_file_name() AS file", "seq div 500").distinct()
    )
    assert_same_rows(file_batches.groupBy("file").count().select("count"), [(3,)] * 3)
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("merge"))
    assert {len(job.stageIds) for job in jobs} == {1}


@pytest.mark.parametrize("hours", [5, 40])
def test_archive_uses_concurrent_writers_for_few_or_many_partitions(
    spark, tmp_path, monkeypatch, hours
):
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_write = AppendTable.write
    writer_limits = []

    def record_limit_and_write(table, df, batch_id):
        writer_limits.append(int(df.sparkSession.conf.get(config_key)))
        original_write(table, df, batch_id)

    monkeypatch.setattr(AppendTable, "write", record_limit_and_write)
    hour_starts = [n % hours * 3600 for n in range(200)]
    archive = HourlyArchive(spark, str(tmp_path))
    archive.write(
        readings(spark, [("a", start + 7, 1.0) for start in hour_starts]).coalesce(1), 0
    )
    assert_same_rows(
        archive.read().select("seq", "hour_start"), enumerate(hour_starts, 1)
    )
    assert 5 < writer_limits[0] < 40 and spark.conf.get(config_key, None) is None


def test_quarantine_replay_is_idempotent_after_crash(spark, tmp_path, monkeypatch):
    source, output, checkpoint = make_stream_paths(tmp_path)
    quarantine = f"{tmp_path}/quarantine"
    # The malformed lines are synthetic test data.
    lines = [(1, "f", '"a;",1,2'), (2, "f", "b;1;2"), (3, "f", "c;x;2")]
    deliver(from_rows(spark, lines, SENSOR_LINE), source)
    ingest_lines(spark, source, output, checkpoint, quarantine).catch_up()

    def replay():
        return replay_quarantine(
            spark, output, quarantine, lambda line: translate(line, ";", ",")
        )

    crash_at_rename(monkeypatch, 3, replay)
    expected = [
        (1, "ok", '"a;"', None),
        (2, "recovered", "b", None),
        (3, "quarantined", None, "c;x;2"),
    ]
    for _ in range(2):
        assert_same_rows(replay().drop("ts", "temperature"), expected)
    assert [spark.read.parquet(path).count() for path in (output, quarantine)] == [2, 1]
