"""Running aggregates that emit a result for every reading, in arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gaugeflow.plans.folds import (
    earliest,
    maximum,
    lowest,
    ordered_sum,
    last_n,
    row_count,
)
from gaugeflow.plans.scan import Scanner, running
from gaugeflow.schemas import ARRIVAL_ORDER, BY_SENSOR


def record_numbers(rows: DataFrame, *, scan: Scanner = running) -> DataFrame:
    """Assign a global row number ``n``, starting at 1."""
    return scan(rows.select("seq"), [], ARRIVAL_ORDER, n=row_count())


def sensor_record_numbers(readings: DataFrame, *, scan: Scanner = running) -> DataFrame:
    """Assign a 1-based row number ``n`` per sensor. Invalid readings count if they have an id."""
    keyed = readings.filter("sensor_id IS NOT NULL").select("seq", "sensor_id")
    return scan(keyed, BY_SENSOR, ARRIVAL_ORDER, n=row_count())


def rolling_max(readings: DataFrame, *, scan: Scanner = running) -> DataFrame:
    """Return the running maximum temperature with the timestamp of the sensor's first reading."""
    aggs = {"first_ts": earliest("ts"), "max_temperature": maximum("temperature")}
    return scan(readings, BY_SENSOR, ARRIVAL_ORDER, **aggs).select(
        "seq", "sensor_id", *aggs
    )


def max_with_latest_time(readings: DataFrame, *, scan: Scanner = running) -> DataFrame:
    """Return the running maximum temperature with the timestamp of the current reading."""
    aggregated = scan(
        readings, BY_SENSOR, ARRIVAL_ORDER, max_temperature=maximum("temperature")
    )
    return aggregated.select("seq", "sensor_id", "ts", "max_temperature")


def running_count_and_max(readings: DataFrame, *, scan: Scanner = running) -> DataFrame:
    """Return the running count and maximum temperature per sensor."""
    aggs = {"n": row_count(), "max_temperature": maximum("temperature")}
    return scan(readings, BY_SENSOR, ARRIVAL_ORDER, **aggs).select(
        "seq", "sensor_id", *aggs
    )


def hottest_so_far(readings: DataFrame, *, scan: Scanner = running) -> DataFrame:
    """Return the full reading with the running maximum temperature; ties go to the earliest."""
    max_reading = maximum("struct(temperature, ~seq AS seniority, ts)")
    return scan(readings, BY_SENSOR, ARRIVAL_ORDER, best=max_reading).selectExpr(
        "seq", "sensor_id", "~best.seniority AS best_seq", "best.ts", "best.temperature"
    )


def coldest_so_far(readings: DataFrame, *, scan: Scanner = running) -> DataFrame:
    """Return the running minimum temperature and the earliest reading with that value."""
    aggs = {
        "first_ts": earliest("ts"),
        "coldest": lowest("struct(temperature, seq, ts)"),
    }
    return scan(readings, BY_SENSOR, ARRIVAL_ORDER, **aggs).selectExpr(
        "seq",
        "sensor_id",
        "coldest.temperature AS min_temperature",
        "first_ts",
        "coldest.seq AS coldest_seq",
        "coldest.ts AS coldest_ts",
    )


def rolling_extremes(readings: DataFrame, *, scan: Scanner = running) -> DataFrame:
    """Compute ``rolling_max`` and ``coldest_so_far`` in one pass."""
    aggs = {
        "first_ts": earliest("ts"),
        "max_temperature": maximum("temperature"),
        "coldest": lowest("struct(temperature, seq, ts)"),
    }
    return scan(readings, BY_SENSOR, ARRIVAL_ORDER, **aggs).selectExpr(
        "seq",
        "sensor_id",
        "first_ts",
        "max_temperature",
        "coldest.temperature AS min_temperature",
        "coldest.seq AS coldest_seq",
        "coldest.ts AS coldest_ts",
    )


def with_history(
    readings: DataFrame, length: int = 10, *, scan: Scanner = running
) -> DataFrame:
    """Add the sensor's previous ``length`` temperatures to each reading, oldest first."""
    df = readings.select("seq", "sensor_id", "temperature")
    return scan(
        df, BY_SENSOR, ARRIVAL_ORDER, history=last_n("temperature", length).before()
    )


def count_windows(
    readings: DataFrame, size: int, slide: int, *, scan: Scanner = running
) -> DataFrame:
    """Emit a sensor's last ``size`` temperatures as ``members`` every ``slide`` readings."""
    if slide < 1:
        raise ValueError(f"slide must be at least 1, not {slide}")
    aggs = {"number": row_count(), "members": last_n("temperature", size)}
    windows = scan(readings, BY_SENSOR, ARRIVAL_ORDER, **aggs).filter(
        f"number % {slide:d} = 0"
    )
    return windows.select("seq", "sensor_id", "members")


def count_window_means(
    readings: DataFrame, size: int = 10, slide: int = 2, *, scan: Scanner = running
) -> DataFrame:
    """Emit the mean of a sensor's last ``size`` temperatures every ``slide`` readings."""
    return count_windows(readings, size, slide, scan=scan).selectExpr(
        "seq",
        "sensor_id",
        "size(members) AS n",
        "aggregate(members, 0D, (added, member) -> added + member) / size(members) AS avg_temp",
    )


def stats_changelog(readings: DataFrame, *, scan: Scanner = running) -> DataFrame:
    """Return the running count and mean per sensor as a changelog of retractions and additions.

    Each reading retracts its sensor's last addition, if there is one, and adds the new values.
    A retraction repeats that addition bit for bit, so a consumer can match it by value.
    """
    aggregated = scan(
        readings,
        BY_SENSOR,
        ARRIVAL_ORDER,
        n=row_count(),
        old_sum=ordered_sum("temperature").before(),
        new_sum=ordered_sum("temperature"),
    )
    changes_expr = (
        "stack(2, false, n - 1, try_divide(old_sum, n - 1), true, n, new_sum / n)"
    )
    return (
        aggregated.selectExpr(
            "seq", "sensor_id", f"{changes_expr} AS (is_add, cnt, avg_temp)"
        )
        .filter("cnt > 0")
        .select("seq", "is_add", "sensor_id", "cnt", "avg_temp")
    )


def apply_changelog(changelog: DataFrame) -> DataFrame:
    """Return a changelog's current snapshot: the rows added more often than retracted."""
    value_cols = [name for name in changelog.columns if name not in ("seq", "is_add")]
    signed = changelog.selectExpr("*", "if(is_add, 1, -1) AS _sign")
    return (
        signed.groupBy(*value_cols)
        .sum("_sign")
        .filter("`sum(_sign)` > 0")
        .select(*value_cols)
    )
