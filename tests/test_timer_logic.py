"""Event-time and processing-time timers match a row-by-row reference and scan each batch twice."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import expr

from gaugeflow.jobs.timers import TOO_LATE_SCHEMA, run_timer_logic
from gaugeflow.operators.keyed_logic import TimerLogic
from gaugeflow.operators.rules import watchdog_timers
from gaugeflow.schemas import FEED
from gaugeflow.sinks.tables import AppendTable
from gaugeflow.sources.literal import from_rows
from tests.compare import assert_same_rows
from tests.feeds import MICROS_PER_SECOND, run_and_count_passes

MIN_LONG = -(2**63)


@pytest.fixture
def play(spark, tmp_path):
    """Run timer logic over batches of rows and return fired timers, late rows and scan counts."""
    late_table = AppendTable(spark, f"{tmp_path}/late", TOO_LATE_SCHEMA)

    def run(logic, *batches):
        batch_dfs = [from_rows(spark, rows, FEED) for rows in batches]
        fired_df, scan_counts = run_and_count_passes(
            tmp_path,
            batch_dfs,
            run_timer_logic,
            side_output=late_table.path,
            logic=logic,
        )
        return fired_df, late_table.read().select("seq", "watermark"), scan_counts

    return run


def generate_jittered_rows(num_rows):
    rng = random.Random(16)
    jitter = ((seq, rng.randint(-6, 6), rng.randint(-7, 1)) for seq in range(num_rows))
    return [
        (
            seq,
            rng.choice("aaaabcdef"),
            seq + event_jitter,
            1.0,
            (seq + arrival_jitter) * MICROS_PER_SECOND,
        )
        for seq, event_jitter, arrival_jitter in jitter
    ]


def reference_timers(rows, deletes=lambda seq: True):
    fired, late, pending, clocks = (
        [],
        [],
        [],
        {"event": MIN_LONG, "processing": MIN_LONG},
    )
    for seq, sensor, ts, _, arrived_at in rows:
        if ts < clocks["event"]:
            late.append((seq, clocks["event"]))
        else:
            pending = [
                timer for timer in pending if timer[2] != sensor or not deletes(seq)
            ]
            pending.append(("event", seq, sensor, ts + 10))
            pending.append(
                ("processing", seq, sensor, arrived_at + 5 * MICROS_PER_SECOND)
            )
        clocks["event"] = max(clocks["event"], ts - 3)
        clocks["processing"] = max(clocks["processing"], arrived_at)
        due = [timer for timer in pending if timer[3] <= clocks[timer[0]]]
        fired += [(*timer[:3], seq, clocks["event"]) for timer in due]
        pending = [timer for timer in pending if timer not in due]
    return fired + [(*timer[:3], None, None) for timer in pending], late


def test_batch_is_scanned_once_for_splitting_and_once_for_processing(play):
    rows = generate_jittered_rows(120)
    fired_df, late_df, scan_counts = play(watchdog_timers(), rows[:60], rows[60:])
    for actual_df, expected in zip((fired_df, late_df), reference_timers(rows)):
        assert_same_rows(actual_df, expected)
    assert scan_counts == [2, 2]


def test_timers_accumulate_until_a_row_deletes_them(play):
    def on_row(readings_df):
        delete_condition = expr("deletes_timers AND seq % 7 = 0")
        return (
            watchdog_timers()
            .on_row(readings_df)
            .withColumn("deletes_timers", delete_condition)
        )

    rows = generate_jittered_rows(120)
    fired_df, _, _ = play(
        TimerLogic(on_row, watchdog_timers().on_timer), rows[:60], rows[60:]
    )
    assert_same_rows(
        fired_df, reference_timers(rows, deletes=lambda seq: seq % 7 == 0)[0]
    )


def test_ignores_invalid_rows_and_empty_batches_but_processes_duplicates(play):
    valid_rows = [
        (1, "", 0, 1.0, 0),
        (5, "b", 20, 1.0, 9 * MICROS_PER_SECOND),
        (6, "", 2, 1.0, 9 * MICROS_PER_SECOND),
    ]
    invalid_rows = [
        (2, None, 99, 1.0, 99 * MICROS_PER_SECOND),
        (3, "", None, 1.0, 0),
        (4, "", 99, None, 0),
    ]
    fired_df, late_df, _ = play(
        watchdog_timers(), valid_rows[:1], [], invalid_rows, valid_rows[1:] * 2
    )
    for actual_df, expected in zip(
        (fired_df, late_df), reference_timers(sorted(valid_rows + valid_rows[1:]))
    ):
        assert_same_rows(actual_df, expected)


def test_timer_can_fire_before_first_watermark(play):
    rows = [
        (1, "a", MIN_LONG, 1.0, 0),
        (2, "b", MIN_LONG, 1.0, 6 * MICROS_PER_SECOND),
        (3, "b", 3, 1.0, 7 * MICROS_PER_SECOND),
    ]
    fired_df, _, _ = play(watchdog_timers(), rows)
    expected = [("processing", 1, "a", 2, None), ("event", 1, "a", 3, 0)]
    assert_same_rows(fired_df.filter("seq = 1"), expected)
