"""Test estimates and fitted models against brute-force results and held-out rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from gaugeflow.operators.bands import learn_bands
from gaugeflow.operators.baselines import clipped_baselines
from gaugeflow.operators.forecast import holdout_forecast
from gaugeflow.operators.quantiles import exact_integer_quantile
from gaugeflow.operators.words import frequent_words
from gaugeflow.queries import profiles
from gaugeflow.queries.windows import approx_active_sensors
from gaugeflow.session import MIN_SLICE_ROWS
from gaugeflow.sources.literal import from_values
from tests.compare import assert_same_rows, collect_rows
from tests.feeds import MICROS_PER_SECOND, deliver, readings

INVALID_READINGS = [
    (None, 0, 1.0),
    ("a", 0, None),
    ("a", 0, math.nan),
    ("a", 0, -math.inf),
]


def test_approx_active_sensors_is_within_five_percent(spark, tmp_path):
    bulk_rows = [(f"s{i % 20_000}", 0, 1.0) for i in range(30_000)]
    similar_id_rows = [(sensor, 60, None) for sensor in ("", " ", "a", "A", "a", None)]
    deliver(
        readings(spark, bulk_rows + similar_id_rows), f"{tmp_path}/readings.parquet"
    )
    (_, n, estimate), second_window = sorted(
        collect_rows(approx_active_sensors(spark, str(tmp_path)))
    )
    assert (n, estimate) == (30_000, pytest.approx(20_000, rel=0.05))
    assert second_window == (60 * MICROS_PER_SECOND, 5, 4)


def test_temperature_quantiles_are_within_rank_error(spark, tmp_path):
    rng = random.Random(7)
    samples = [rng.expovariate(0.1) for _ in range(20_000)]
    by_sensor = {"a": samples, "": [3.0], "A": [1.0] * 9 + [85.0]}
    measurements = [
        (sensor, 0, value) for sensor, values in by_sensor.items() for value in values
    ]
    deliver(
        readings(spark, measurements + INVALID_READINGS), f"{tmp_path}/readings.parquet"
    )
    result = collect_rows(profiles.approx_temperature_quantiles(spark, str(tmp_path)))
    assert {sensor: n for sensor, n, *_ in result} == {
        key: len(values) for key, values in by_sensor.items()
    }
    for sensor, n, *estimates in result:
        values = np.array(by_sensor[sensor])
        for probability, estimate in zip((0.05, 0.5, 0.95), estimates):
            assert estimate in values
            assert (values < estimate).sum() <= (probability + 0.01) * n + 1
            assert (values <= estimate).sum() >= (probability - 0.01) * n - 1


def test_frequent_words_meet_error_bounds_when_vocabulary_exceeds_sketch_size(spark):
    rng = np.random.default_rng(8)
    texts = [" ".join(f"w{rank}" for rank in rng.zipf(1.1, 2000)) for _ in range(150)]
    texts += ["", None, "Tab\tbed  " * 400 + "\r\n" + "e\u0301\n" * 500]
    exact_counts = Counter(
        word for text in filter(None, texts) for word in re.findall("[^ \r\n]+", text)
    )
    assert len(exact_counts) > 65_536
    estimates = dict(
        collect_rows(
            frequent_words(from_values(spark, texts, "string").toDF("id", "text"))
        )
    )
    token_count = exact_counts.total()
    assert {word for word, n in exact_counts.items() if n >= token_count / 1000} <= set(
        estimates
    )
    for word, n in estimates.items():
        assert exact_counts[word] >= token_count / 2000
        assert abs(n - exact_counts[word]) <= token_count / 10_000


def test_frequent_words_is_empty_for_blank_corpus(spark):
    assert frequent_words(
        from_values(spark, [" ", None], "string").toDF("id", "text")
    ).isEmpty()


@pytest.mark.parametrize("min_slice_rows", [3, 10_000], ids=["by passes", "in a task"])
def test_clipping_iterates_until_convergence(spark, configure, min_slice_rows):
    configure(MIN_SLICE_ROWS, min_slice_rows)
    inliers = [20 + step / 10 for step in range(40)]
    measurements = [("a", 0, value) for value in [*inliers, 85.0, -1000.0, 1e6]]
    measurements += [("stuck", 0, 0.1)] * 30 + [("single", 0, 5.0)]
    assert_same_rows(
        clipped_baselines(readings(spark, measurements)),
        [
            ("a", 43, 40, 3, float(np.mean(inliers)), float(np.std(inliers))),
            ("stuck", 30, 30, 0, 0.1, 0.0),
            ("single", 1, 1, 0, 5.0, 0.0),
        ],
    )


def least_squared_error(values):
    sorted_values = np.sort(values)
    return min(
        sum(
            len(cluster) * cluster.var()
            for cluster in np.split(sorted_values, boundaries)
        )
        for boundaries in combinations(
            range(1, len(sorted_values)), min(2, len(sorted_values) - 1)
        )
    )


@pytest.mark.parametrize(
    "means",
    [
        [4.0],
        [1.0, 1.0, 2.0],
        [0.0] * 50 + [1e-4, 1e9],
        np.random.default_rng(9)
        .normal([-18, 4, 22, 22, 55], 3, (20, 5))
        .ravel()
        .tolist(),
        [*np.random.default_rng(10).uniform(0, 40, 80).tolist(), 1e12],
    ],
    ids=["one value", "two values", "lopsided", "clusters", "outlier"],
)
def test_learned_bands_are_near_optimal(spark, means):
    df = readings(spark, [(f"s{i}", 0, mean) for i, mean in enumerate(means)] * 2)
    _, points, bands, assigned_centroids = map(
        np.array, zip(*collect_rows(learn_bands(df)))
    )
    centroids = np.unique(assigned_centroids)
    assert sorted(points) == pytest.approx(sorted(means))
    assert len(centroids) == min(3, len(set(means)))
    assert (centroids[bands] == assigned_centroids).all()
    assert [points[assigned_centroids == c].mean() for c in centroids] == pytest.approx(
        centroids, abs=0.05
    )
    assert (
        abs(points - assigned_centroids) == abs(points[:, None] - centroids).min(axis=1)
    ).all()
    assert ((points - assigned_centroids) ** 2).sum() <= 1.05 * least_squared_error(
        means
    )


def test_forecast_beats_previous_value_baseline_on_holdout(spark, tables_root):
    predictions = profiles.temperature_forecast(
        spark, str(tables_root / "sf0.01")
    ).toPandas()
    mse = ((predictions.predicted - predictions.temperature) ** 2).mean()
    assert len(predictions) >= 5000
    assert (
        mse < ((predictions.previous_temperature - predictions.temperature) ** 2).mean()
    )


def test_forecast_does_not_leak_current_or_future_temperatures(spark):
    rng = random.Random(11)
    history = [
        (rng.choice("ab"), 0, rng.choice([20.0, 20.5, 21.0, 85.0])) for _ in range(96)
    ]

    def run_forecast(last_values):
        tail = [("new", 0, 1.0), *(("a", 0, value) for value in last_values)]
        return sorted(collect_rows(holdout_forecast(readings(spark, history + tail))))

    baseline = run_forecast([20.0, 20.0, 20.0])
    extreme = run_forecast([1e308, -1e308, 0.0])
    assert [row[0] for row in baseline] == [*range(81, 97), 98, 99, 100]
    assert [row[-1] for row in baseline[:-2]] == [row[-1] for row in extreme[:-2]]
    assert all(math.isfinite(row[-1]) for row in extreme)


@pytest.mark.parametrize("n", [1, 5, 20_000])
def test_exact_integer_quantile_handles_extreme_skew(spark, n):
    values = [-(2**63), *range(0, 3 * n, 3), 2**63 - 1][:n]
    expected = values[4 * n // 5 - 1] if n > 1 else None
    assert (
        exact_integer_quantile(from_values(spark, values, "bigint"), "value", 4, 5)
        == expected
    )
