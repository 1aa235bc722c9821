"""Out-of-order input is either processed or rejected with an error, never silently dropped."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException

from gaugeflow.jobs import topics
from gaugeflow.jobs.alerts import alert_on_jumps
from gaugeflow.jobs.ingest import drop_resent
from gaugeflow.jobs.lateness import capture_too_late, store_window_sums
from gaugeflow.jobs.windows import close_windows
from gaugeflow.queries import inputs
from gaugeflow.queries.topics import MESSAGE_ETL_SQL
from tests.compare import assert_matches_sql, assert_same_rows
from tests.feeds import deliver, make_stream_paths, readings


def test_messages_are_published_once_regardless_of_file_order(
    spark, data_dir, tmp_path
):
    source, *other_paths = make_stream_paths(tmp_path)
    job = topics.publish_records(
        spark, source, *other_paths, topic="sensor", output_topic="sinktest"
    )
    messages = inputs.table(spark, data_dir, "sensor_messages")
    for predicate in ("msg_offset % 2 = 1", "msg_offset % 2 = 0 OR msg_offset % 3 = 0"):
        deliver(messages.filter(predicate), source)
        job.catch_up()
    assert_matches_sql(job.result(), MESSAGE_ETL_SQL, data_dir)


def test_deduplication_keeps_first_arrival_regardless_of_seq(spark, tmp_path):
    source, *other_paths = make_stream_paths(tmp_path)
    job = drop_resent(spark, source, *other_paths)
    for first_seq, sensors in [(100, "a"), (1, "bca")]:
        deliver(
            readings(spark, [(sensor, 0, 1.0) for sensor in sensors], first_seq), source
        )
        job.catch_up()
    assert_same_rows(
        job.result().select("seq", "sensor_id"), [(100, "a"), (1, "b"), (2, "c")]
    )


@pytest.mark.parametrize("build", [alert_on_jumps, capture_too_late])
def test_order_dependent_job_raises_on_out_of_order_batch(spark, tmp_path, build):
    source, *other_paths = make_stream_paths(tmp_path)
    job = build(spark, source, *other_paths)
    deliver(readings(spark, [("a", 0, 1.0)], first_seq=100), source)
    job.catch_up()
    deliver(readings(spark, [("a", 0, 1.0)], first_seq=7), source)
    with pytest.raises(
        StreamingQueryException, match="seq 7 came in a later batch than 100"
    ):
        job.catch_up()


@pytest.mark.parametrize("batches", [[[15, 14, 16, 14]], [[15], [14], [16], [14]]])
def test_out_of_order_events_within_watermark_delay_produce_same_windows(
    spark, tmp_path, batches
):
    source, *other_paths = make_stream_paths(tmp_path)
    job = close_windows(spark, source, *other_paths)
    for timestamps in batches:
        deliver(readings(spark, [("a", ts, 1.0) for ts in timestamps]), source)
        job.catch_up()
    job.end_input()
    assert_same_rows(job.result(), [("a", 15_000, 2), ("a", 30_000, 2)])


def test_store_window_sums_rejects_existing_output(spark, tmp_path):
    _, output, side_output = make_stream_paths(tmp_path)
    store_window_sums(spark, readings(spark, [("a", 0, 1.0)]), output, side_output)
    with pytest.raises(FileExistsError):
        store_window_sums(spark, readings(spark, [("b", 0, 1.0)]), output, side_output)
