"""Cluster sensors into three bands by mean temperature instead of using fixed thresholds."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, get, lit, size, width_bucket

from gaugeflow.storage import materialize

_EQUAL_WIDTH_BINS = 512
_QUANTILE_BINS = 64
_CONVERGENCE_TOLERANCE = 0.01


def learn_bands(readings: DataFrame) -> DataFrame:
    """Return each sensor's ``avg_temp``, its nearest ``band`` and that band's ``centre``.

    Uses k-means with k = 3. Random initialization can converge to a poor local optimum, so centres
    are initialized from the best split of a small histogram of the means, then refined on all sensors.
    """
    means = materialize(
        readings.groupBy("sensor_id").agg(avg("temperature").alias("avg_temp")),
        "sensor-means",
    )
    centres = _find_optimal_centres(_build_histogram(means))
    while True:
        assigned = _assign_nearest_band(means, centres)
        new_centres = sorted(
            mean for _, mean in assigned.groupBy("band").avg("avg_temp").collect()
        )
        if len(new_centres) == len(centres) and np.allclose(
            new_centres, centres, 1e-12, _CONVERGENCE_TOLERANCE, True
        ):
            return assigned
        centres = new_centres


def _build_histogram(means: DataFrame) -> list[tuple[float, int]]:
    """Return the mean and count of each bin.

    Equal-width bins isolate outliers, while quantile bins subdivide dense regions.
    """
    probabilities = np.linspace(0, 1, _QUANTILE_BINS + 1).tolist()
    distinct_means = means.select("avg_temp").distinct()
    edges = distinct_means.agg(
        expr(f"percentile_approx(avg_temp, array{tuple(probabilities)})")
    ).first()[0]
    if not edges:
        return []
    mean = col("avg_temp")
    bins = means.groupBy(
        width_bucket(mean, lit(edges[0]), lit(edges[-1]), _EQUAL_WIDTH_BINS),
        size(F.filter(lit(np.array(edges)), lambda edge: edge <= mean)),
    )
    return sorted(row[-2:] for row in bins.agg(avg(mean), count("*")).collect())


def _find_optimal_centres(histogram: Sequence[tuple[float, int]]) -> list[float]:
    """Return the centres of the three contiguous bin ranges that minimize the squared error."""
    if len(histogram) <= 3:
        return [mean for mean, _ in histogram]
    means, sizes = np.array(histogram).T
    cum_counts = np.cumsum(sizes)
    cum_sums = np.cumsum(sizes * (means - np.average(means, weights=sizes)))
    split1, split2 = np.triu_indices(len(means) - 1, 1)
    explained_variation = (
        cum_sums[split1] ** 2 / cum_counts[split1]
        + (cum_sums[split2] - cum_sums[split1]) ** 2
        / (cum_counts[split2] - cum_counts[split1])
        + (cum_sums[-1] - cum_sums[split2]) ** 2 / (cum_counts[-1] - cum_counts[split2])
    )
    best_index = np.argmax(explained_variation)
    bin_ranges = pairwise(
        [0, split1[best_index] + 1, split2[best_index] + 1, len(means)]
    )
    return [float(np.average(means[a:b], weights=sizes[a:b])) for a, b in bin_ranges]


def _assign_nearest_band(means: DataFrame, centres: Sequence[float]) -> DataFrame:
    mean = col("avg_temp")
    closer_to_upper = (
        F.abs(mean - high) < F.abs(mean - low) for low, high in pairwise(centres)
    )
    band = sum((is_closer.cast("int") for is_closer in closer_to_upper), lit(0))
    centre = get(lit(np.array(centres, dtype=float)), band)
    return means.select("*", band.alias("band"), centre.alias("centre"))
