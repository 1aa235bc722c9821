"""Quantiles and ranks computed without moving all of a group's values to a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    percentile_approx,
    shiftright,
)

from gaugeflow.functions.clocks import timestamp_window_start
from gaugeflow.plans.folds import total
from gaugeflow.plans.scan import Scan
from gaugeflow.storage import materialize

_BIN_BITS = 12


def rank_distinct_values(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return each key's distinct values with ``first_rank`` and ``last_rank`` among ``n`` rows."""
    counts_df = materialize(
        df.groupBy(*keys, column).agg(expr("count(*) AS copies")), "ranks"
    )
    # Pass each key's row count as initial state, as a join would shuffle a hot key to one task.
    totals_df = counts_df.groupBy(*keys).agg(
        expr("0L AS last_rank"), expr("sum(copies) AS n")
    )
    scan = Scan(
        counts_df, keys, [column], {"last_rank": total("copies"), "n": total("0")}
    )
    return scan.per_row(start=totals_df).selectExpr(
        *keys, column, "last_rank - copies + 1 AS first_rank", "last_rank", "n"
    )


def exact_integer_quantile(
    df: DataFrame, column: str, numerator: int, denominator: int
) -> int | None:
    """Return the value at 1-based rank ``floor(n * numerator / denominator)``, or None for rank 0.

    Each pass builds a histogram of up to a few thousand bins and narrows the search to the bin
    containing that rank.
    """
    aggs = count(column), F.min(column), F.max(column)
    n, low, high = df.agg(*aggs).first()
    rank = n * numerator // denominator
    if rank == 0:
        return None
    while low < high:
        shift = (
            0 if n <= 1 << _BIN_BITS else max(0, (high - low).bit_length() - _BIN_BITS)
        )
        bins = df.filter(col(column).between(low, high)).groupBy(
            shiftright(column, shift)
        )
        for _, n, low, high in sorted(bins.agg(*aggs).collect()):
            if rank <= n:
                break
            rank -= n
    return low


def delay_quantiles(
    feed: DataFrame, percents: Sequence[int] = (50, 90, 95, 99)
) -> DataFrame:
    """Compute percentiles of the delay from event time to arrival, per arrival hour.

    Delays are whole seconds with low cardinality, so exact counts are as compact as a sketch
    and preserve the extreme delays caused by faulty clocks.
    """
    delays_df = feed.filter("ts IS NOT NULL").select(
        timestamp_window_start(3600).alias("hour_start"),
        expr(
            f"coalesce(try_subtract(unix_seconds(arrived_at), ts), {2**63 - 1}) AS delay_s"
        ),
    )
    return (
        rank_distinct_values(delays_df, ["hour_start"], "delay_s")
        .withColumn("pct", explode(lit(list(percents))))
        .filter("greatest((pct * n + 99) div 100, 1) BETWEEN first_rank AND last_rank")
        .select("hour_start", "pct", "n", "delay_s")
    )


def temperature_quantiles(readings: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate each sensor's 5th, 50th and 95th percentiles, with rank error ``1 / accuracy``."""
    percentiles = percentile_approx("temperature", [0.05, 0.5, 0.95], accuracy)
    return (
        readings.groupBy("sensor_id")
        .agg(count("*").alias("n"), percentiles.alias("p"))
        .selectExpr("sensor_id", "n", "p[0] AS p05", "p[1] AS p50", "p[2] AS p95")
    )
