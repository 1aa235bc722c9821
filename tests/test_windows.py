"""Tests for streaming windows, sessions and timers."""

from __future__ import annotations

import math
import time

import pytest

from gaugeflow.jobs.timers import alert_on_silence, time_readings
from gaugeflow.jobs.windows import close_windows, count_windows, keep_sessions
from gaugeflow.operators.sessions import SESSION, merge_sessions, sessions
from gaugeflow.queries.ingest import proctime_attribute
from gaugeflow.queries.windows import live_clock_windows
from gaugeflow.sources.literal import from_rows
from gaugeflow.session import CLOCK_TOLERANCE_MS
from tests.compare import assert_same_rows, collect_rows
from tests.feeds import MICROS_PER_SECOND, deliver, make_stream_paths, readings

# A multiple of the block size used when merging sessions.
BLOCK_BOUNDARY = 2**30


@pytest.fixture
def strict_clock(configure):
    """Set the clock tolerance to zero so that jobs do not wait for late rows."""
    configure(CLOCK_TOLERANCE_MS, 0)


def collect_results_per_batch(spark, job, input_path, *batches):
    """Process each batch in turn and return the job's sorted result after each one."""
    results = []
    for batch_index, measurements in enumerate(batches):
        deliver(readings(spark, measurements, first_seq=100 * batch_index), input_path)
        job.catch_up()
        results.append(sorted(collect_rows(job.result())))
    return results


def test_sessions_merge_at_exact_gap_and_across_blocks(spark):
    timestamps = [
        -61,
        -1,
        59,
        120,
        BLOCK_BOUNDARY - 30,
        BLOCK_BOUNDARY + 30,
        BLOCK_BOUNDARY + 91,
    ]
    sessions_df = sessions(readings(spark, [("a", ts, 1.0) for ts in timestamps]))
    assert_same_rows(
        sessions_df.select("session_start", "session_end", "n"),
        [
            (-61, 119, 3),
            (120, 180, 1),
            (BLOCK_BOUNDARY - 30, BLOCK_BOUNDARY + 90, 2),
            (BLOCK_BOUNDARY + 91, BLOCK_BOUNDARY + 151, 1),
        ],
    )


def test_multi_block_session_merges_with_contained_session(spark):
    partial_sessions = [
        ("a", 0, BLOCK_BOUNDARY, 9, 1.0, 2.0),
        ("a", 500_000_000, 500_000_060, 1, 0.0, 0.0),
    ]
    merged_df = merge_sessions(from_rows(spark, partial_sessions, SESSION))
    assert_same_rows(merged_df, [("a", 0, BLOCK_BOUNDARY, 10, 0.0, 2.0)])


def test_late_reading_merges_stored_sessions(spark, tmp_path):
    input_path, *other_paths = make_stream_paths(tmp_path)
    job = keep_sessions(spark, input_path, *other_paths)
    separate, merged, extended = collect_results_per_batch(
        spark,
        job,
        input_path,
        [("a", 0, 1.0), ("a", 120, 3.0)],
        [("a", 60, 9.0)],
        [("a", -5, 0.0)],
    )
    assert separate == [("a", 0, 60, 1, 1.0, 1.0), ("a", 120, 180, 1, 3.0, 3.0)]
    assert merged == [("a", 0, 180, 3, 1.0, 9.0)]
    assert extended == [("a", -5, 180, 4, 0.0, 9.0)]


def test_window_counts_include_rows_after_large_backward_clock_jump(spark, tmp_path):
    input_path, *other_paths = make_stream_paths(tmp_path)
    job = count_windows(spark, input_path, *other_paths)
    _, counts = collect_results_per_batch(
        spark, job, input_path, [("a", 0, 1.0), ("a", 9000, 1.0)], [("a", 14, 1.0)]
    )
    assert counts == [("a", 0, 2), ("a", 9000 * MICROS_PER_SECOND, 1)]


def test_window_is_emitted_once_when_complete(spark, tmp_path, strict_clock):
    input_path, *other_paths = make_stream_paths(tmp_path)
    job = close_windows(spark, input_path, *other_paths)
    first_result, second_result = collect_results_per_batch(
        spark, job, input_path, [("a", 14, 1.0)], [("a", 14, 1.0), ("b", 15, 1.0)]
    )
    assert (first_result, second_result) == ([], [("a", 15_000, 2)])
    job.end_input()
    job.end_input()
    assert_same_rows(job.result(), [("a", 15_000, 2), ("b", 30_000, 1)])
    with pytest.raises(RuntimeError, match="has been ended"):
        job.catch_up()


def test_row_at_deadline_cancels_timer_from_previous_batch(
    spark, tmp_path, strict_clock
):
    input_path, *other_paths = make_stream_paths(tmp_path)
    job = alert_on_silence(spark, input_path, *other_paths)
    first_result, second_result = collect_results_per_batch(
        spark,
        job,
        input_path,
        [("a", 0, 1.0), ("b", 10, 1.0)],
        [("a", 10, None), (None, 21, 1.0)],
    )
    assert (first_result, second_result) == (
        [],
        [("a", 20 * MICROS_PER_SECOND, 100), ("b", 20 * MICROS_PER_SECOND, 1)],
    )


def test_timer_clock_is_monotonic(spark, tmp_path, strict_clock, caplog):
    input_path, output_path, checkpoint_path = make_stream_paths(tmp_path)
    job = time_readings(spark, input_path, output_path, checkpoint_path)
    collect_results_per_batch(
        spark,
        job,
        input_path,
        [("a", 0, 1.0), ("\U0001f321", 20, 1.0)],
        [("a", 0, 1.0)],
    )
    job.end_input()
    expected = [
        ("a", 5 * MICROS_PER_SECOND, 1),
        ("a", 25 * MICROS_PER_SECOND, 1),
        ("\U0001f321", 25 * MICROS_PER_SECOND, 1),
    ]
    assert_same_rows(job.result(), expected)
    assert "1 rows lie further back than the tolerance" in caplog.text
    lengths_df = spark.read.parquet(f"{output_path}/id_lengths").drop("batch")
    assert_same_rows(lengths_df, [(0, 1), (1, 2), (100, 1)])


EDGE_CASE_READINGS = [
    ("a", 0, 1.5),
    ("a", 0, 1.5),
    ("", 1, -2.0),
    (None, 2, 1.0),
    ("a", 3, math.nan),
]


def test_live_windows_align_to_wall_clock(spark, tmp_path):
    deliver(readings(spark, EDGE_CASE_READINGS), f"{tmp_path}/readings.parquet")
    started_at = time.time()
    totals_df = live_clock_windows(spark, str(tmp_path))
    assert_same_rows(totals_df.drop("window_start"), [("a", 2, 3.0), ("", 1, -2.0)])
    for (window_start,) in collect_rows(totals_df.select("window_start")):
        assert window_start % (15 * MICROS_PER_SECOND) == 0
        assert started_at - 15 <= window_start / MICROS_PER_SECOND <= time.time()


def test_processing_time_is_between_run_start_and_end(spark, tmp_path):
    input_df = readings(spark, EDGE_CASE_READINGS)
    deliver(input_df, f"{tmp_path}/readings.parquet")
    started_at = time.time()
    timestamped_df = proctime_attribute(spark, str(tmp_path))
    assert_same_rows(timestamped_df.drop("pt"), input_df.drop("arrived_at"))
    assert all(
        started_at <= pt / MICROS_PER_SECOND <= time.time()
        for (pt,) in collect_rows(timestamped_df.select("pt"))
    )
