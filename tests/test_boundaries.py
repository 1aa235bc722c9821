"""Hand-computed boundary cases for windows, temperature bands, offsets and map state."""

from __future__ import annotations

import logging

from gaugeflow.jobs.alerts import alert_on_window_jumps
from gaugeflow.jobs.rolling import log_map_accesses
from gaugeflow.jobs.tables import keep_csv_stats
from gaugeflow.operators.timers import event_timers
from gaugeflow.operators.windows import band_census, fleet_hottest, window_rollup
from gaugeflow.queries.lateness import rowtime_attribute
from gaugeflow.schemas import EVENT, GROUP_OFFSET, MESSAGE
from gaugeflow.sources.literal import from_rows
from gaugeflow.sources.topics import compute_consumer_lag
from gaugeflow.streaming.replay import TableReplay
from tests.compare import assert_same_rows
from tests.feeds import MICROS_PER_SECOND, make_stream_paths, readings


def test_event_timer_fires_when_watermark_equals_its_timestamp(spark):
    df = readings(
        spark,
        [("a", 0, 1.0), ("b", 12, 1.0), ("b", 13, 1.0), ("c", 0, 1.0), ("a", 0, 2.0)],
    )
    expected = [
        ("a", 10, 1, 3),
        ("b", 22, 2, None),
        ("b", 23, 3, None),
        ("c", 10, 4, 4),
    ]
    assert_same_rows(event_timers(df), expected)


def test_window_jump_alert_fires_at_exact_threshold_and_across_gaps(spark):
    df = readings(
        spark,
        [
            ("a", 0, 5.0),
            ("a", 14, 0.0),
            ("a", 15, 10.0),
            ("a", 30, 19.5),
            ("a", 300, 9.5),
        ],
    )
    alerts = TableReplay(df, "arrived_at").run(alert_on_window_jumps)
    assert_same_rows(
        alerts,
        [
            ("a", 15 * MICROS_PER_SECOND, 0.0, 10.0),
            ("a", 300 * MICROS_PER_SECOND, 19.5, 9.5),
        ],
    )


def test_rollup_windows_are_half_open_including_before_epoch(spark):
    df = readings(
        spark, [("a", -1, 9.0), ("a", 14, 1.0), ("a", 15, 2.0), ("a", 15, 6.0)]
    )
    expected_15s = [(15, -15, 1, 9.0), (15, 0, 1, 1.0), (15, 15, 2, 4.0)]
    rollup_df = window_rollup(df, (15, 60)).select(
        "size_s", "window_start", "n", "avg_temp"
    )
    assert_same_rows(rollup_df, [*expected_15s, (60, -60, 1, 9.0), (60, 0, 3, 3.0)])


def test_hottest_reading_breaks_ties_by_arrival_and_hot_threshold_is_exclusive(spark):
    df = readings(
        spark, [("c", 0, 30.0), ("a", 14, 31.0), ("b", 1, 31.0), ("b", 2, 31.0)]
    )
    assert_same_rows(fleet_hottest(df), [(0, 4, 2, 2, "a", 31.0)])


def test_idle_sensor_keeps_its_band_and_upper_bounds_are_inclusive(spark):
    df = readings(
        spark, [("a", 0, 99.0), ("a", 59, 10.0), ("b", 59, 30.0), ("b", 60, 30.5)]
    )
    assert_same_rows(band_census(df), [(0, 1, 1, 0), (60 * MICROS_PER_SECOND, 1, 0, 1)])


def test_consumer_lag_counts_distinct_messages_at_or_after_offset(spark):
    offset_times = [(4, 10), (5, 30), (5, 30), (9, 20)]
    messages = from_rows(
        spark,
        [(offset, "t", 0, sent_at, None, None) for offset, sent_at in offset_times],
        MESSAGE,
    )
    offsets = [("at", "t", 0, 5), ("past", "t", 0, 10), ("unset", "t", 0, None)]
    lag = compute_consumer_lag(messages, from_rows(spark, offsets, GROUP_OFFSET)).drop(
        "topic", "shard"
    )
    assert_same_rows(lag, [("at", 2, 20), ("past", 0, None), ("unset", 0, None)])


def test_declared_table_logs_its_schema(spark, tmp_path, caplog):
    with caplog.at_level(logging.INFO, "gaugeflow"):
        keep_csv_stats(
            spark, *make_stream_paths(tmp_path), sensor_id="a", table="reported"
        )
    assert "table reported has schema" in caplog.text
    assert all(
        field in caplog.text
        for field in ("sensor_id: string", "ts: long", "temperature: double")
    )


def test_event_time_table_logs_its_schema(spark, data_dir, caplog):
    with caplog.at_level(logging.INFO, "gaugeflow"):
        rowtime_attribute(spark, data_dir)
    assert (
        "event_time: timestamp" in caplog.text and "watermark: timestamp" in caplog.text
    )


def test_cleared_map_entries_are_not_restored_after_restart(spark):
    steps = [
        ((1, 7, "a", 1.0), (None, 0, 1)),
        ((1, 7, "a", 1.0), (1.0, 1, 1)),
        ((2, 7, "b", 2.0), (None, 1, 2)),
        ((3, 8, "a", 9.0), (None, 0, 1)),
        ((4, 7, "error", None), (None, 2, 0)),
        ((4, 7, "error", None), (None, 0, 0)),
        ((5, 7, "b", 3.0), (None, 0, 1)),
        ((8, 7, "a", 4.0), (None, 1, 2)),
        ((9, 7, "b", 5.0), (3.0, 2, 2)),
        ((10, 8, "a", 0.0), (9.0, 1, 1)),
    ]
    skipped = [(6, 7, "c", None), (6, 7, "c", float("nan")), (6, None, "error", 1.0)]
    events = from_rows(spark, [*(event for event, _ in steps), *skipped], EVENT)
    result = TableReplay(events, "event_id", 3).run(log_map_accesses)
    assert_same_rows(result, [(*event[:3], *expected) for event, expected in steps])
