"""Test that ordered scans match a sequential reference regardless of how hot keys are sliced."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from gaugeflow.operators.rolling import (
    apply_changelog,
    count_window_means,
    stats_changelog,
)
from gaugeflow.plans import folds
from gaugeflow.plans.scan import Scan, running
from gaugeflow.plans.slices import SLICE, Slices, is_sampled
from gaugeflow.queries import inputs
from gaugeflow.session import MIN_SLICE_ROWS, TASK_ROWS
from gaugeflow.sources.literal import from_rows
from tests.compare import assert_same_rows, collect_rows
from tests.feeds import get_physical_plan, readings

SCHEMA = "key string, tick bigint, seq bigint, value double"

FOLDS = {
    "n": folds.row_count(),
    "high": folds.maximum("value"),
    "low": folds.lowest("value").before(),
    "first": folds.earliest("value"),
    "last": folds.previous("value"),
    "tail": folds.last_n("seq", 4).before(),
}


def generate_skewed_rows(n=300):
    rng = random.Random(3)
    keys = ["busy", None, "", "rare", "Rare"]
    return [
        (
            rng.choices(keys, [10, 6, 1, 0.2, 0.2])[0],
            rng.randint(-5, 5),
            seq * 2**54,
            rng.choice([None, -0.5, 1.0, rng.uniform(-9, 9)]),
        )
        for seq in range(-n // 2, n // 2)
    ]


def reference_scan(rows):
    histories = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[1:3]):
        history = histories[row[0]]
        preceding_values = [value for *_, value in history if value is not None]
        inclusive_values = (
            preceding_values if row[3] is None else [*preceding_values, row[3]]
        )
        yield (
            *row,
            len(history) + 1,
            max(inclusive_values, default=None),
            min(preceding_values, default=None),
            inclusive_values[0] if inclusive_values else None,
            preceding_values[-1] if preceding_values else None,
            [seq for _, _, seq, _ in history[-4:]],
        )
        history.append(row)


@pytest.mark.parametrize("min_slice_rows", [3, 10_000])
@pytest.mark.parametrize("extra", [{}, {"added": folds.ordered_sum("value")}])
def test_running_values_match_reference(spark, configure, min_slice_rows, extra):
    configure(MIN_SLICE_ROWS, min_slice_rows)
    rows = generate_skewed_rows()
    result = running(
        from_rows(spark, rows, SCHEMA), ["key"], ["tick", "seq"], **FOLDS, **extra
    )
    assert_same_rows(result.drop("added"), reference_scan(rows))


def test_scan_resumes_from_previous_per_key_aggregates(spark):
    rows = generate_skewed_rows()
    df = from_rows(spark, rows, SCHEMA)
    first, second = (
        Scan(df.filter(predicate), ["key"], ["tick", "seq"], FOLDS)
        for predicate in ("tick < 0", "tick >= 0")
    )
    assert_same_rows(
        first.per_row().union(second.per_row(first.per_key())), reference_scan(rows)
    )


def test_only_hot_key_is_split_into_small_slices(spark):
    df = spark.range(60_000).selectExpr(
        "if(id % 3 = 0, -1, id % 1000) AS key", "0 AS stuck_clock", "id * id AS seq"
    )
    sliced_df = Slices.plan(df, ["key"], ["stuck_clock", "seq"]).label(df)
    max_slice_rows = (
        sliced_df.groupBy("key", SLICE).count().agg(F.max("count")).first()[0]
    )
    assert max_slice_rows < 60_000 / 8
    assert collect_rows(sliced_df.filter(col(SLICE) > 0).select("key").distinct()) == [
        (-1,)
    ]


def test_sample_yields_same_slice_boundaries_as_full_input(spark, configure):
    configure(MIN_SLICE_ROWS, 500)
    df = spark.range(10_000).selectExpr("id % 2 AS key", "timestamp_seconds(id) AS at")
    sample_df = df.filter(is_sampled(df, ["key"], ["at"]))
    slices = Slices.plan(df, ["key"], ["at"])
    assert slices.cuts and Slices.plan(sample_df, ["key"], ["at"]) == slices
    assert sample_df.count() < 1_000


def test_scan_without_hot_keys_shuffles_once_and_prunes_columns(
    spark, configure, data_dir
):
    configure(MIN_SLICE_ROWS, 100_000)
    plan = get_physical_plan(
        count_window_means(inputs.read_complete_readings(spark, data_dir))
    )
    assert plan.count("Exchange") == 1
    assert "arrived_at" not in plan
    assert "PushedFilters: [IsNotNull" in plan


@pytest.mark.parametrize("extra", [{}, {"added": folds.ordered_sum("value")}])
def test_running_values_match_reference_when_repartitioned(spark, configure, extra):
    configure(TASK_ROWS, 15)
    rows = generate_skewed_rows()
    result = running(
        from_rows(spark, rows, SCHEMA), ["key"], ["tick", "seq"], **FOLDS, **extra
    )
    assert_same_rows(result.drop("added"), reference_scan(rows))


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_partition_size_stays_bounded_as_input_grows(spark, configure, keys):
    configure("spark.sql.shuffle.partitions", 1)
    configure(TASK_ROWS, 200)
    for row_count in (1_000, 12_000):
        df = spark.range(row_count).selectExpr("id div 2 AS key", "id AS seq")
        numbered_df = running(df, keys, ["seq"], n=folds.row_count())
        partition_sizes = (
            numbered_df.groupBy(spark_partition_id()).agg(count("n")).collect()
        )
        assert sum(n for _, n in partition_sizes) == row_count
        assert max(n for _, n in partition_sizes) < 500


def test_repartitioning_adds_no_extra_shuffle(spark, configure):
    configure(TASK_ROWS, 200)
    df = spark.range(2_000).selectExpr("id div 2 AS key", "id AS seq")
    plan = get_physical_plan(running(df, ["key"], ["seq"], n=folds.row_count()))
    assert plan.count("Exchange") == 1
    assert "REPARTITION_BY_NUM" in plan


def test_scan_rejects_string_order_column(spark):
    with pytest.raises(TypeError, match="cannot order by key"):
        running(
            from_rows(spark, generate_skewed_rows(), SCHEMA),
            [],
            ["key"],
            n=folds.row_count(),
        )


def test_count_windows_respect_size_and_slide(spark):
    df = readings(
        spark, [("a", 0, float(value)) for value in range(1, 8)] + [("b", 0, 1.0)]
    )
    means = count_window_means(df, size=4, slide=3)
    assert_same_rows(means, [(3, "a", 3, 2.0), (6, "a", 4, 4.5)])


def test_retractions_cancel_additions_exactly(spark):
    rng = random.Random(4)
    values = [rng.uniform(-1, 1) * 10 ** rng.randint(-3, 6) for _ in range(400)]
    changelog = stats_changelog(readings(spark, [("a", 0, value) for value in values]))
    assert_same_rows(apply_changelog(changelog), [("a", 400, sum(values) / 400)])
