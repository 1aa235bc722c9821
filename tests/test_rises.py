"""Test sustained rise detection against a row-by-row reference implementation."""

from __future__ import annotations

import random
import time
from itertools import groupby

import pytest

from gaugeflow.jobs.timers import alert_on_rises, alert_on_rises_live
from gaugeflow.operators import rises
from gaugeflow.operators.rises import sustained_rises
from gaugeflow.queries.timers import live_clock_rise_alert
from gaugeflow.schemas import FEED
from gaugeflow.session import MIN_LOOKUP_BYTES, MIN_SLICE_ROWS
from gaugeflow.sources.literal import from_rows
from gaugeflow.streaming.replay import TableReplay
from tests.compare import assert_same_rows, collect_rows
from tests.feeds import (
    MICROS_PER_SECOND,
    deliver,
    make_stream_paths,
    run_and_count_passes,
    readings,
)


def reference_rises(measurements, interval=10):
    numbered = enumerate(measurements, 1)
    rows = sorted((sensor, ts, seq, value) for seq, (sensor, ts, value) in numbered)
    for sensor, history in groupby(rows, key=lambda row: row[0]):
        last_value, pending_timer = 0.0, None
        for _, ts, seq, value in history:
            if pending_timer and ts > pending_timer[0]:
                yield sensor, *pending_timer, last_value
                pending_timer = None
            if value > last_value and not pending_timer:
                pending_timer = ts + interval, seq
            elif value < last_value:
                pending_timer = None
            last_value = value
        if pending_timer:
            yield sensor, *pending_timer, last_value


def generate_sensor_readings(seed):
    """Generate series that never, rarely or often drop, with dense, sparse or fixed timestamps."""
    rng = random.Random(seed)
    measurements = []
    for drop_weight in (0, 0.02, 0.5):
        for rise_weight in (0.05, 1):
            for time_steps in ([0], [0, 0, 0, 1], [0, 1, 2, 5], [1, 10, 11, 30]):
                ts = rng.randint(-50, 50)
                value = rng.choice([-2.0, 0.0, 1.0])
                for _ in range(rng.choice([1, 150, 150])):
                    measurements.append(
                        (f"{drop_weight}/{rise_weight}/{time_steps}", ts, value)
                    )
                    ts += rng.choice(time_steps)
                    value += rng.choices([-1, 0, 1], [drop_weight, 1, rise_weight])[0]
    return measurements


@pytest.mark.parametrize("min_slice_rows", [1, 7, 40, 10_000])
def test_batch_matches_reference_for_any_slice_size(spark, configure, min_slice_rows):
    configure(MIN_SLICE_ROWS, min_slice_rows)
    configure("spark.sql.adaptive.coalescePartitions.initialPartitionNum", 1000)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 64)
    measurements = generate_sensor_readings(min_slice_rows)
    assert_same_rows(
        sustained_rises(readings(spark, measurements)), reference_rises(measurements)
    )


@pytest.mark.parametrize("min_slice_rows", [200, 10**9])
def test_long_history_is_processed_one_arrow_batch_at_a_time(
    spark, configure, monkeypatch, min_slice_rows
):
    configure(MIN_SLICE_ROWS, min_slice_rows)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 16)
    original_trace = rises._trace

    def bounded_trace(chunk, *args):
        if len(chunk.rows) > 17:
            raise MemoryError("more than a batch and its carried state")
        return original_trace(chunk, *args)

    monkeypatch.setattr(rises, "_trace", bounded_trace)
    monkeypatch.setattr(rises, "_BATCHES_PER_SUMMARY", 2)
    measurements = [("a", n // 3, float(n % 700)) for n in range(2000)]
    assert_same_rows(
        sustained_rises(readings(spark, measurements)), reference_rises(measurements)
    )


def test_stream_matches_reference_across_restarts(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.initialPartitionNum", 16)
    measurements = generate_sensor_readings(5)
    alerts = TableReplay(readings(spark, measurements), "arrived_at", deliveries=4).run(
        alert_on_rises
    )
    expected = [
        (sensor, ts * MICROS_PER_SECOND, value)
        for sensor, ts, _, value in reference_rises(measurements)
    ]
    assert_same_rows(alerts, expected)


def test_clock_state_lookup_and_slicing_share_one_pass(spark, configure, tmp_path):
    configure(MIN_SLICE_ROWS, 100)
    configure(MIN_LOOKUP_BYTES, 0)
    rows = [
        ("busy" if n % 4 else f"calm {n % 50}", n // 5, float(n % 170))
        for n in range(1200)
    ]
    batches = [readings(spark, rows[n : n + 600], first_seq=n) for n in (0, 600)]
    alerts, passes = run_and_count_passes(tmp_path, batches, alert_on_rises)
    expected = [
        (sensor, ts * MICROS_PER_SECOND, value)
        for sensor, ts, _, value in reference_rises(rows)
    ]
    assert_same_rows(alerts, expected)
    # The other passes buffer the latest rows, summarise the hot key's slices, and detect rises.
    assert passes == [4, 4]


def test_handles_invalid_duplicate_and_late_rows_and_empty_batches(
    spark, configure, tmp_path
):
    configure(MIN_SLICE_ROWS, 10_000)
    rise_row = (1, "", 0, 1.0, 0)
    late_row = (4, "", 0, 2.0, MICROS_PER_SECOND)
    invalid_rows = [
        (2, "", 0, None, 5 * MICROS_PER_SECOND),
        (3, None, 0, 0.0, 30 * MICROS_PER_SECOND),
    ]
    batches = [
        from_rows(spark, rows, FEED)
        for rows in ([rise_row, rise_row], [], invalid_rows, [late_row])
    ]
    alerts, _ = run_and_count_passes(tmp_path, batches, alert_on_rises)
    # The row with a null sensor ID advances the clock, so the late row counts as arriving at 28s.
    assert_same_rows(
        alerts, [("", 10 * MICROS_PER_SECOND, 1.0), ("", 38 * MICROS_PER_SECOND, 2.0)]
    )


def test_temperature_drop_exactly_at_deadline_cancels_timer(spark):
    rising = [("a", 207 + 10 * step, 36.0 + step) for step in range(5)]
    alerts = sustained_rises(readings(spark, [*rising, ("a", 247, 25.0)]))
    assert_same_rows(alerts, [("a", 217, 1, 37.0), ("a", 237, 3, 39.0)])


STREAM_READINGS = [
    ("up", 0, 1.0),
    ("up", 0, 2.0),
    ("down", 0, 2.0),
    ("down", 0, 1.0),
    ("cold", 0, -1.0),
]


def test_processing_time_timer_fires_while_source_is_idle(spark, tmp_path):
    input_dir, output, checkpoint = make_stream_paths(tmp_path)
    deliver(readings(spark, STREAM_READINGS), input_dir)
    job = alert_on_rises_live(spark, input_dir, output, checkpoint, interval_s=1)
    start_time = time.time()
    (query,) = job.start()
    try:
        while (
            query.isActive and job.result().isEmpty() and time.time() < start_time + 120
        ):
            time.sleep(0.5)
    finally:
        query.stop()
    ((sensor, fired_at, temperature),) = collect_rows(job.result())
    assert (sensor, temperature) == ("up", 2.0)
    assert start_time + 1 <= fired_at / MICROS_PER_SECOND <= time.time()


def test_live_query_alerts_on_sensors_still_rising_at_end_of_input(spark, tmp_path):
    df = readings(spark, [*STREAM_READINGS, (None, 0, 5.0), ("up", 0, None)])
    deliver(df, f"{tmp_path}/readings.parquet")
    alerts = live_clock_rise_alert(spark, str(tmp_path))
    assert_same_rows(alerts.drop("fired_at"), [("up", 2.0)])
