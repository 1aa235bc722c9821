"""Test that jobs over recent sensor readings bound task size and cache only per-slice summaries."""

from __future__ import annotations

from collections import defaultdict
from statistics import fmean, pvariance

import pytest
from pyspark.sql.functions import input_file_name

from gaugeflow.jobs.rolling import attach_history, average_recent
from gaugeflow.jobs.user_rules import accumulate_recent
from gaugeflow.operators.rules import range_and_variance
from gaugeflow.schemas import FEED as SCHEMA
from gaugeflow.session import TASK_ROWS
from gaugeflow.sources.literal import from_rows
from gaugeflow.streaming.batch import MicroBatch
from tests.compare import assert_same_rows
from tests.feeds import deliver, make_stream_paths, run_and_count_passes, readings

BATCH_ROWS = 601
READINGS = [
    ("rare" if n % 300 == 7 else "busy" if n % 5 else "calm", n, float(n * n % 37))
    for n in range(2 * BATCH_ROWS)
]


@pytest.fixture
def play(spark, tmp_path, monkeypatch):
    """Provide a job runner that restarts once and returns the result and max cached row count."""
    original_share = MicroBatch.share
    cached_counts = []

    def share_and_count(batch, df):
        cached_counts.append(original_share(batch, df).count())
        return df

    def run_job(job_factory, **job_kwargs):
        input_dir, *job_paths = make_stream_paths(tmp_path)
        job = job_factory(spark, input_dir, *job_paths, **job_kwargs)
        for start in range(0, len(READINGS), BATCH_ROWS):
            deliver(
                readings(spark, READINGS[start : start + BATCH_ROWS], first_seq=start),
                input_dir,
            )
            job.catch_up()
        return job.result(), max(cached_counts)

    monkeypatch.setattr(MicroBatch, "share", share_and_count)
    return run_job


def get_sensor_histories():
    """Yield (seq, sensor, temperature history) per reading, including the current value."""
    histories = defaultdict(list)
    for seq, (sensor, _, temperature) in enumerate(READINGS):
        histories[sensor].append(temperature)
        yield seq, sensor, list(histories[sensor])


def windows():
    return [
        (seq, sensor, history[-10:])
        for seq, sensor, history in get_sensor_histories()
        if len(history) % 2 == 0
    ]


def max_task_output_fraction(result):
    """Return the largest fraction of output rows written by a single task."""
    rows_per_file = [n for _, n in result.groupBy(input_file_name()).count().collect()]
    return max(rows_per_file) / sum(rows_per_file)


def test_average_recent_caches_only_summaries(play):
    result, max_cached_rows = play(average_recent, size=10, slide=2)
    assert_same_rows(
        result, [(*key, len(values), fmean(values)) for *key, values in windows()]
    )
    assert max_cached_rows < BATCH_ROWS / 5


def test_accumulate_recent_caches_only_summaries(play):
    result, max_cached_rows = play(
        accumulate_recent, accumulator=range_and_variance(), size=10, slide=2
    )
    expected = [(*key, len(v), max(v) - min(v), pvariance(v)) for *key, v in windows()]
    assert_same_rows(result, expected)
    assert max_cached_rows < BATCH_ROWS / 5


def test_attach_history_caches_only_summaries(play):
    result, max_cached_rows = play(attach_history, length=10)
    assert_same_rows(
        result,
        [
            (*key, history[-1], history[-11:-1])
            for *key, history in get_sensor_histories()
        ],
    )
    assert max_cached_rows < BATCH_ROWS / 5


def test_average_recent_splits_large_batch_into_small_tasks(play, configure):
    configure(TASK_ROWS, 30)
    result, _ = play(average_recent, size=10, slide=2)
    assert_same_rows(
        result, [(*key, len(values), fmean(values)) for *key, values in windows()]
    )
    assert max_task_output_fraction(result) < 3 * 30 / len(READINGS)


def test_accumulate_recent_splits_large_batch_into_small_tasks(play, configure):
    configure(TASK_ROWS, 30)
    result, _ = play(
        accumulate_recent, accumulator=range_and_variance(), size=10, slide=2
    )
    expected = [(*key, len(v), max(v) - min(v), pvariance(v)) for *key, v in windows()]
    assert_same_rows(result, expected)
    assert max_task_output_fraction(result) < 3 * 30 / len(READINGS)


def test_attach_history_splits_large_batch_into_small_tasks(play, configure):
    configure(TASK_ROWS, 30)
    result, _ = play(attach_history, length=10)
    assert_same_rows(
        result,
        [
            (*key, history[-1], history[-11:-1])
            for *key, history in get_sensor_histories()
        ],
    )
    assert max_task_output_fraction(result) < 3 * 30 / len(READINGS)


def test_counts_and_last_values_are_computed_in_one_pass(spark, tmp_path):
    batches = [
        readings(spark, READINGS[n : n + BATCH_ROWS], first_seq=n)
        for n in (0, BATCH_ROWS)
    ]
    result, passes = run_and_count_passes(
        tmp_path, batches, accumulate_recent, accumulator=range_and_variance()
    )
    expected = [(*key, len(v), max(v) - min(v), pvariance(v)) for *key, v in windows()]
    assert_same_rows(result, expected)
    assert passes == [3, 3]


def test_windows_skip_invalid_rows_and_empty_batches_but_count_duplicates(
    spark, tmp_path
):
    invalid_rows = [(3, None, 0, 9.0, 0), (4, "", None, 9.0, 0), (5, "", 0, None, 0)]
    batches = [
        [(1, "", 0, 1.0, 0)] * 2 + [(2, "", 0, 3.0, 0)],
        [],
        invalid_rows,
        [(6, "", 0, 8.0, 0)],
    ]
    batch_dfs = [from_rows(spark, rows, SCHEMA) for rows in batches]
    result, _ = run_and_count_passes(
        tmp_path, batch_dfs, accumulate_recent, accumulator=range_and_variance(), size=4
    )
    assert_same_rows(
        result, [(1, "", 2, 0.0, 0.0), (6, "", 4, 7.0, pvariance([1, 1, 3, 8]))]
    )
