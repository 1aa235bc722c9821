"""Test that jobs match an uninterrupted run when every batch fails once after a partial write."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException

from gaugeflow import storage
from gaugeflow.jobs.alerts import alert_on_jumps_warm, merge_alerts
from gaugeflow.jobs.windows import count_windows
from gaugeflow.operators.rolling import apply_changelog
from gaugeflow.queries import alerts, ingest, rolling, timers, topics, windows, words
from gaugeflow.schemas import SENSOR_TEMPERATURE
from gaugeflow.session import REPLAY_DELIVERIES
from gaugeflow.sinks import tables
from gaugeflow.sources.literal import from_rows
from gaugeflow.streaming.batch import find_obsolete_state_paths
from gaugeflow.streaming.job import StreamJob
from tests.compare import assert_matches_sql, assert_same_rows
from tests.feeds import deliver, make_stream_paths, readings


@pytest.fixture
def crashes(monkeypatch, configure):
    """Fail each batch once after it writes one of its tables, then restart the job."""
    failed_batches = {}
    retried_batch_ids = set()
    running_jobs = []
    original_write = tables.AppendTable.write
    original_catch_up = StreamJob.catch_up

    def write_or_crash(table, df, batch_id):
        if not running_jobs or batch_id in retried_batch_ids:
            return original_write(table, df, batch_id)
        if failed_batches.setdefault(batch_id, table.path) == table.path:
            original_write(table, df, batch_id)
        raise OSError("made-up crash")

    def catch_up_with_restarts(job):
        running_jobs.append(job)
        while running_jobs:
            try:
                original_catch_up(job)
                running_jobs.clear()
            except StreamingQueryException as exc:
                assert "made-up crash" in str(exc)
                retried_batch_ids.update(failed_batches)

    monkeypatch.setattr(tables.AppendTable, "write", write_or_crash)
    monkeypatch.setattr(StreamJob, "catch_up", catch_up_with_restarts)
    monkeypatch.setattr(tables, "_MERGE_FANOUT", 2)
    configure(REPLAY_DELIVERIES, 3)
    yield
    assert len(failed_batches) >= 3


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (alerts.sensor_monitor, alerts.SENSOR_MONITOR_SQL),
        (ingest.drop_resent_readings, ingest.DROP_RESENT_READINGS_SQL),
        (timers.sustained_rise_alert, timers.SUSTAINED_RISE_ALERT_SQL),
        (timers.keyed_timer_domains, timers.KEYED_TIMER_DOMAINS_SQL),
        (alerts.text_folder_alerts, alerts.TEXT_FOLDER_ALERTS_SQL),
        (topics.topic_latest_upsert, topics.TOPIC_LATEST_UPSERT_SQL),
        (topics.topic_stats_upsert, topics.TOPIC_STATS_UPSERT_SQL),
        (windows.tumbling_full_window, windows.TUMBLING_FULL_WINDOW_SQL),
        (words.word_totals_upsert, words.WORD_TOTALS_UPSERT_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql_after_crashes(
    spark, data_dir, crashes, query, sql
):
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


def test_changelog_materializes_one_row_per_sensor_after_crashes(
    spark, data_dir, crashes
):
    changelog = rolling.retract_changelog(spark, data_dir)
    materialized_ids = apply_changelog(changelog).select("sensor_id")
    assert_same_rows(materialized_ids, changelog.select("sensor_id").distinct())


def test_stored_temperatures_seed_state_on_first_start_only(spark, tmp_path):
    input_dir, *job_paths = make_stream_paths(tmp_path)
    for seq, (sensor, temperature) in enumerate([("a", 0.0), ("b", 99.0), ("a", 99.0)]):
        deliver(
            readings(spark, [(sensor, 0, 20.0 + 10 * seq)], first_seq=seq), input_dir
        )
        stored_df = from_rows(
            spark, [("a", temperature), ("b", temperature)], SENSOR_TEMPERATURE
        )
        job = alert_on_jumps_warm(spark, input_dir, *job_paths, stored=stored_df)
        job.catch_up()
    expected = [
        (0, "a", 0.0, 20.0, True),
        (1, "b", 0.0, 30.0, True),
        (2, "a", 20.0, 40.0, False),
    ]
    assert_same_rows(job.result(), expected)


def test_state_is_obsolete_when_no_longer_needed_for_replay(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "_MERGE_FANOUT", 2)
    input_dir, output, checkpoint = make_stream_paths(tmp_path)
    for seq in range(3):
        deliver(readings(spark, [("a", 0, 1.0)], first_seq=seq), input_dir)
        merge_alerts(spark, input_dir, output, checkpoint).catch_up()
    assert find_obsolete_state_paths(spark, checkpoint) == [
        f"{checkpoint}/held/high_water/batch=0",
        f"{checkpoint}/keyed/previous/batch=0",
    ]


def test_temp_dir_is_created_under_session_checkpoint_dir(spark):
    temp_dir = Path(urlparse(storage.create_temp_dir(spark, "test")).path)
    assert temp_dir.is_dir() and temp_dir.parent == Path(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_new_checkpoint_cannot_reuse_existing_output(spark, tmp_path):
    input_dir, output, checkpoint = make_stream_paths(tmp_path)
    deliver(readings(spark, [("a", 0, 1.0)]), input_dir)
    count_windows(spark, input_dir, output, checkpoint).catch_up()
    conflicting_job = count_windows(spark, input_dir, output, f"{checkpoint}-new")
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        conflicting_job.catch_up()
    with pytest.raises(RuntimeError, match="middle of a batch"):
        conflicting_job.end_input()
