"""Tests for watermarks, late data handling and reconciliation."""

from __future__ import annotations

import random
from itertools import accumulate

import pytest
from pyspark.sql.functions import window

from gaugeflow.jobs.lateness import (
    coldest_per_window,
    publish_firings,
    reconcile_window_sums,
    store_window_sums,
)
from gaugeflow.operators.lateness import lateness_by_setting, window_firings
from gaugeflow.operators.watermarks import (
    WindowPolicy,
    event_time_table,
    with_high_water_mark,
    with_lateness,
    with_lateness_only,
)
from gaugeflow.schemas import FEED
from gaugeflow.session import MAX_WATERMARK_STEPS
from gaugeflow.sources.files import stream_rows
from gaugeflow.sources.literal import from_rows
from gaugeflow.streaming.job import to_files
from gaugeflow.streaming.replay import TableReplay
from tests.compare import assert_same_rows, collect_rows
from tests.feeds import deliver, make_stream_paths, get_physical_plan, readings

# Window [0, 15) closes once a reading with ts=18 arrives; its allowed lateness expires at ts=78.
TRACE = [
    ("a", 4, 9.0),
    ("b", 17, 1.0),
    ("a", 14, 8.0),
    ("b", 18, 1.0),
    ("a", 3, 8.0),
    ("b", 77, 1.0),
    ("a", 2, 7.0),
    ("c", 0, 5.0),
    ("b", 78, 1.0),
    ("a", 1, 6.0),
    ("d", -1, 2.0),
]


def test_lateness_is_based_on_window_end_with_inclusive_thresholds(spark):
    lateness_by_seq = dict(
        collect_rows(with_lateness(readings(spark, TRACE)).select("seq", "lateness"))
    )
    expected = ["on_time", "on_time", "late", "late", "too_late", "too_late"]
    assert [lateness_by_seq[seq] for seq in (1, 3, 5, 7, 10, 11)] == expected


@pytest.mark.parametrize("streamed", [False, True])
def test_each_late_row_refires_its_window(spark, streamed):
    df = readings(spark, TRACE)
    firings = (
        TableReplay(df, "seq", 5).run(publish_firings)
        if streamed
        else window_firings(df)
    )
    assert_same_rows(
        firings.filter("sensor_id != 'b'"),
        [
            ("a", 0, 0, None, 14, 8.0),
            ("a", 0, 1, 5, 14, 8.0),
            ("a", 0, 2, 7, 2, 7.0),
            ("c", 0, 1, 8, 0, 5.0),
        ],
    )


@pytest.mark.parametrize(
    ("most_steps", "last_seq", "shuffles_rows"),
    [(1000, 3000, False), (10, 3000, True), (1000, 2**63 - 1, True)],
    ids=["small staircase", "long staircase", "crowded staircase"],
)
def test_high_water_mark_matches_running_max_in_both_plans(
    spark, configure, most_steps, last_seq, shuffles_rows
):
    configure(MAX_WATERMARK_STEPS, most_steps)
    rng = random.Random(6)
    seqs = [*sorted(rng.sample(range(-3000, 3000), 499)), last_seq]
    timestamps = [step + rng.randint(-20, 3) for step in range(500)]
    result = with_high_water_mark(
        from_rows(spark, zip(seqs, timestamps), "seq bigint, ts bigint")
    )
    assert_same_rows(
        result, zip(seqs, timestamps, [None, *accumulate(timestamps, max)])
    )
    assert ("Exchange hashpartitioning" in get_physical_plan(result)) == shuffles_rows


def test_coarse_watermark_gives_same_lateness_without_shuffle(spark, configure):
    configure(MAX_WATERMARK_STEPS, 150)
    df = readings(spark, [("a", n - n * n % 41 - 200, 1.0) for n in range(600)])
    policy = WindowPolicy(size_s=15, delay_s=3, lateness_s=10)
    coarse_df = with_lateness_only(df, policy)
    exact_df = with_lateness(df, policy)
    assert (
        "Window" in get_physical_plan(coarse_df),
        "Window" in get_physical_plan(exact_df),
    ) == (False, True)
    assert_same_rows(coarse_df, exact_df.drop("watermark"))


def test_stream_upserts_windows_and_routes_too_late_rows_to_side_output(
    spark, tmp_path
):
    replay = TableReplay(readings(spark, TRACE), "seq", deliveries=4)
    stored_df = replay.run(coldest_per_window, side_output=str(tmp_path))
    assert_same_rows(
        stored_df.filter("sensor_id != 'b'"), [("a", 0, 7, 2, 7.0), ("c", 0, 8, 0, 5.0)]
    )
    too_late_df = spark.read.parquet(str(tmp_path)).drop("batch")
    assert_same_rows(too_late_df, [(10, "a", 1, 6.0), (11, "d", -1, 2.0)])


def test_reconciliation_is_idempotent(spark, tmp_path):
    output = str(tmp_path / "sums")
    side_output = str(tmp_path / "aside")
    store_window_sums(spark, readings(spark, TRACE), output, side_output)
    expected = [
        ("a", 0, 4, 1, 32.0, 38.0),
        ("c", 0, 1, 0, 5.0, 5.0),
        ("d", -15, 0, 1, None, 2.0),
    ]
    for _ in range(2):
        reconciled_df = reconcile_window_sums(spark, output, side_output)
        assert_same_rows(reconciled_df.filter("sensor_id != 'b'"), expected)
    assert spark.read.parquet(f"{output}/batch=1").isEmpty()


def test_streaming_event_time_table_closes_windows_on_watermark(spark, tmp_path):
    source, output, checkpoint = make_stream_paths(tmp_path)
    deliver(
        readings(
            spark, [("a", 1, 1.0), ("a", 31, 1.0), ("a", 16, 1.0), ("a", -1, 1.0)]
        ),
        source,
    )
    watermarked_df = event_time_table(stream_rows(spark, source, FEED), delay_s=2)
    job = to_files(
        watermarked_df.groupBy(window("event_time", "15 seconds")).count(),
        output,
        checkpoint,
    )
    job.catch_up()
    assert_same_rows(job.result().select("window.start", "count"), [(0, 1)])


def test_reports_every_setting_for_empty_input(spark):
    report = lateness_by_setting(
        readings(spark, []), delays_s=[0, 3], allowances_s=[60]
    )
    assert_same_rows(report, [(0, 60, 0, 0, 0), (3, 60, 0, 0, 0)])


def test_window_policy_requires_positive_size():
    with pytest.raises(ValueError, match="size must be positive"):
        WindowPolicy(size_s=0)
