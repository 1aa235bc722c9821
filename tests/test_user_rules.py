"""Tests for the extension points using custom, user-defined rules."""

from __future__ import annotations

import math
import random
from contextlib import contextmanager
from functools import reduce
from itertools import accumulate

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import expr, lit, pandas_udf, udf, unix_seconds

from gaugeflow.jobs.timers import run_keyed_logic, run_timer_logic
from gaugeflow.jobs.user_rules import accumulate_recent, reduce_stream
from gaugeflow.operators import rules, user_rules
from gaugeflow.operators.keyed_logic import KeyedLogic, process_keyed
from gaugeflow.plans.folds import latest, row_count
from gaugeflow.queries.user_rules import partition_map
from gaugeflow.schemas import FEED
from gaugeflow.sources.literal import from_rows, from_values
from gaugeflow.streaming.replay import TableReplay
from tests.compare import assert_same_rows, collect_rows
from tests.feeds import MICROS_PER_SECOND, deliver, readings


@pytest.fixture(autouse=True)
def small_arrow_batches(configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)


def test_record_rules_accept_python_udfs(spark):
    names_df = from_values(spark, ["ab", "", None], "string")
    upper_udf = pandas_udf(lambda texts: texts.str.upper(), "string")
    mapped_df = user_rules.map_records(names_df, loud=(upper_udf, "value"))
    assert_same_rows(mapped_df, [(1, "ab", "AB"), (2, "", ""), (3, None, None)])

    schema = "pos int, letter string"
    letters_udf = udf(
        lambda text: list(enumerate(text or "")), f"array<struct<{schema}>>"
    )
    expanded_df = user_rules.flat_map(names_df, "value", letters_udf, schema)
    assert_same_rows(expanded_df, [(1, 0, "a"), (1, 1, "b")])


@pytest.mark.parametrize("fails", [False, True])
def test_resource_is_opened_and_closed_once_per_task(spark, tmp_path, fails):
    @contextmanager
    def open_task_log(partition_id):
        with open(tmp_path / str(partition_id), "a") as file:
            file.write("(")
            try:
                yield file
            finally:
                file.write(")")

    def rule(file, batch):
        file.write("b")
        if fails:
            raise ValueError("the rule broke")
        return batch

    mapped_df = user_rules.map_with_resource(
        spark.range(0, 28, 1, 1 if fails else 2), open_task_log, rule, "id bigint"
    )
    if fails:
        with pytest.raises(PythonException, match="the rule broke"):
            mapped_df.collect()
    else:
        assert len(mapped_df.collect()) == 28
    task_logs = {path.name: path.read_text() for path in tmp_path.iterdir()}
    assert task_logs == ({"0": "(b)"} if fails else {"0": "(bb)", "1": "(bb)"})


def test_rows_are_tagged_with_their_task(spark, tmp_path):
    for lines in (["a,1,2", "unreadable", ",1,2"], ["b,1,2"]):
        lines_df = from_values(spark, lines, "string").toDF("seq", "line")
        deliver(lines_df, f"{tmp_path}/sensor_lines.parquet")
    tasks = {
        sensor: task
        for _, sensor, task in collect_rows(partition_map(spark, str(tmp_path)))
    }
    assert tasks.keys() == {"a", "", "b"}
    assert tasks["a"] == tasks[""] and {tasks["a"], tasks["b"]} == {0, 1}


def test_accumulators_merge_across_tasks(spark):
    distinct_count = user_rules.Accumulator(
        create=set,
        add=lambda seen, values: seen | set(values),
        merge=set.union,
        finish=lambda seen: (len(seen),),
        schema="n bigint",
    )
    input_df = spark.range(0, 300, 1, 5).selectExpr(
        "nullif(id % 3, 2) AS key", "id % 30 AS value"
    )
    totals_df = user_rules.accumulate(input_df, ["key"], "value", distinct_count)
    assert_same_rows(totals_df, [(0, 10), (1, 10), (None, 10)])


@pytest.mark.parametrize("spliced", [False, True])
def test_fold_matches_reference_with_and_without_splitting(spark, spliced):
    rng = random.Random(12)
    smoothing = rules.Smoothing(weight=0.01)
    values = [rng.uniform(-50, 50) for _ in range(200)]
    input_df = readings(
        spark, [*(("a", -n, value) for n, value in enumerate(values)), ("b", 5, 1.0)]
    )
    splice = smoothing.splice if spliced else None
    folded_df = user_rules.fold_temperatures(input_df, smoothing.step, splice)
    assert_same_rows(
        folded_df, [("a", -199, reduce(smoothing.step, values)), ("b", 5, 1.0)]
    )


def test_fold_warns_only_when_not_associative(spark, caplog):
    input_df = readings(spark, [("a", 0, float(n % 17)) for n in range(100)])
    for associative in (True, False):
        folded_df = user_rules.fold_temperatures(input_df, max, associative=associative)
        assert_same_rows(folded_df, [("a", 0, 16.0)])
        assert ("cannot be split" in caplog.text) != associative


def test_array_window_rule_matches_native_spark_rule(spark):
    rng = random.Random(13)
    tied_ts_rows = [
        (sensor, rng.randint(0, 2), float(rng.randint(0, 99))) for sensor in "aab" * 67
    ]
    input_df = readings(
        spark, [*tied_ts_rows, ("a", -1, 1.0), ("c", 15, 1.0), ("c", 16, 4.0)]
    )

    def compute_median_and_max_step(_sensor_id, _window_start, rows):
        values = rows["temperature"]
        return (
            len(values),
            np.median(values),
            max(np.abs(np.diff(values)), default=None),
        )

    array_rule = user_rules.make_array_window_function(
        compute_median_and_max_step, "n bigint, median double, max_step double"
    )
    assert_same_rows(
        user_rules.apply_to_windows(input_df, rules.median_and_step),
        user_rules.apply_to_windows(input_df, array_rule),
    )


def test_window_rules_handle_small_and_large_windows(spark):
    input_df = spark.range(101_000).selectExpr(
        "id AS seq",
        "if(id < 1000, 'small', 'large') AS sensor_id",
        "0L AS ts",
        "0D AS temperature",
    )
    array_rule = user_rules.make_array_window_function(
        lambda _, __, rows: (len(rows["seq"]),), "n bigint"
    )
    for rule in (
        array_rule,
        lambda df: df.groupBy("sensor_id", "window_start").count(),
    ):
        counts_df = user_rules.apply_to_windows(input_df, rule)
        assert_same_rows(counts_df, [("small", 0, 1000), ("large", 0, 100_000)])


def test_keyed_logic_supports_per_row_timer_delays(spark):
    def build_output_columns(reason):
        return {
            "reason": lit(reason),
            "at": unix_seconds("now"),
            "seen": expr("n * last"),
        }

    # Use the temperature as the timer delay in seconds; zero cancels the timer.
    logic = KeyedLogic(
        on_row=expr("timestamp_seconds(ts + nullif(temperature, 0))"),
        state={"n": row_count(), "last": latest("temperature")},
        on_timer=build_output_columns("fired"),
        on_cancel=build_output_columns("cancelled"),
    )
    input_df = readings(
        spark,
        [
            ("a", 0, 10.0),
            ("a", 10, 2.0),
            ("a", 13, 9.0),
            ("a", 22, 0.0),
            ("b", 35, 1.0),
        ],
    )
    expected = [
        ("a", "fired", 12, 4.0),
        ("a", "cancelled", 22, 9.0),
        ("b", "fired", 36, 1.0),
    ]
    assert_same_rows(
        TableReplay(input_df, "arrived_at", 3).run(run_keyed_logic, logic=logic),
        expected,
    )


def test_hot_episodes_match_reference_when_sensors_rarely_or_never_cool(spark):
    rng = random.Random(14)
    measurements = []
    expected = []
    for sensor, cool_probability, pause_weight in [
        ("always", 0, 0),
        ("cooling", 0.03, 0),
        ("pausing", 0, 0.2),
    ]:
        ts, episode = 0, None
        for _ in range(300):
            gap = rng.choices([0, 60, 61], [5, 1, pause_weight])[0]
            ts = ts + gap
            temperature = (
                30.0 if rng.random() < cool_probability else rng.uniform(31, 60)
            )
            measurements.append((sensor, ts, temperature))
            episode = episode if gap <= 60 else None
            if temperature > 30:
                if not episode:
                    expected.append(
                        episode := [sensor, len(measurements), 0, "", 0, 0.0]
                    )
                episode[2:] = (
                    (ts + 60) * MICROS_PER_SECOND,
                    "silent",
                    episode[4] + 1,
                    max(episode[5], temperature),
                )
            elif episode:
                episode[2:4], episode = (ts * MICROS_PER_SECOND, "cooled"), None
    input_df = readings(spark, measurements)
    logic = rules.hot_episodes()
    assert_same_rows(process_keyed(input_df, logic), expected)
    assert_same_rows(
        TableReplay(input_df, "arrived_at", 3).run(run_keyed_logic, logic=logic),
        expected,
    )


def test_event_and_processing_time_timers_match_reference(spark):
    rng, rows, expected, pending = random.Random(15), [], [], {}
    clocks = {"event": -math.inf, "processing": -math.inf}
    for seq in range(200):
        sensor = rng.choice("aaaabcdef")
        ts = seq + rng.randint(-6, 6)
        arrival_ts = seq + rng.randint(-7, 1)
        rows.append((seq, sensor, ts, 1.0, arrival_ts * MICROS_PER_SECOND))
        if ts >= clocks["event"]:
            pending |= {
                (sensor, "event"): (seq, ts + 10),
                (sensor, "processing"): (seq, arrival_ts + 5),
            }
        clocks = {
            "event": max(clocks["event"], ts - 3),
            "processing": max(clocks["processing"], arrival_ts),
        }
        for (key, clock), (set_seq, deadline) in list(pending.items()):
            if deadline <= clocks[clock]:
                expected.append((clock, set_seq, key, seq, clocks["event"]))
                del pending[key, clock]
    expected += [
        (clock, seq, key, None, None) for (key, clock), (seq, _) in pending.items()
    ]
    replay = TableReplay(from_rows(spark, rows, FEED), "seq", 3)
    fired_df = replay.run(
        run_timer_logic,
        side_output=f"{replay.folder}/late",
        logic=rules.watchdog_timers(),
    )
    assert_same_rows(fired_df, expected)


@pytest.mark.parametrize("associative", [True, False])
def test_streaming_record_reduce_matches_reference(spark, associative):
    def rule(acc, record):
        combined = acc["trail"] + record["trail"]
        return record | {"trail": combined if associative else combined[::-1]}

    schema = "place bigint, team string, trail array<int>"
    rows = [
        {"place": n, "team": ["x", "x", "x", None][n % 4], "trail": [n]}
        for n in range(60)
    ]
    replay = TableReplay(from_rows(spark, rows, schema), "place", 3)
    job_options = {"schema": schema, "keys": ["team"], "order": ["place"]}
    reduced_df = replay.run(
        reduce_stream, **job_options, rule=rule, associative=associative
    )
    groups = ([row for row in rows if row["team"] == team] for team in ("x", None))
    assert_same_rows(
        reduced_df,
        [record.values() for group in groups for record in accumulate(group, rule)],
    )


def test_count_windows_accumulate_across_restarts(spark):
    values = [float(n * n % 11) for n in range(40)]
    replay = TableReplay(
        readings(spark, [("a", 0, value) for value in values]), "seq", 3
    )
    actual_df = replay.run(
        accumulate_recent, accumulator=rules.range_and_variance(), size=5, slide=3
    )
    windows = {end: values[max(end - 5, 0) : end] for end in range(3, 41, 3)}
    assert_same_rows(
        actual_df,
        [(end, "a", len(w), np.ptp(w), np.var(w)) for end, w in windows.items()],
    )


def test_variance_accumulator_merges_partial_aggregates():
    accumulator = rules.range_and_variance()
    values = np.array([1.0, 5.0, 2.0, 9.0, 4.0])
    merged = accumulator.merge(
        *(
            accumulator.add(accumulator.create(), part)
            for part in (values[:2], values[2:])
        )
    )
    assert accumulator.finish(merged) == pytest.approx((5, 8.0, values.var()))


def test_invalid_values_are_counted_but_excluded_from_mean(spark):
    input_df = readings(
        spark, [("a", 0, 1.0), ("a", 0, math.inf), ("a", 0, 2.0), ("b", 0, None)]
    )
    totals_df = user_rules.accumulate(
        input_df, ["sensor_id"], "temperature", rules.count_and_mean()
    )
    assert_same_rows(totals_df, [("a", 3, 2, 1.5), ("b", 1, 0, None)])
