"""Late data in event-time windows, and reports for tuning watermark delay and allowed lateness."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gaugeflow.functions.clocks import event_window_start
from gaugeflow.operators.watermarks import (
    WindowPolicy,
    with_high_water_mark,
    with_lateness,
    with_lateness_only,
)
from gaugeflow.operators.windows import SENSOR_WINDOW
from gaugeflow.plans.folds import lowest, total
from gaugeflow.plans.scan import running
from gaugeflow.schemas import ARRIVAL_ORDER
from gaugeflow.storage import materialize

FIRING_SCHEMA = (
    "sensor_id string, window_start bigint, firing bigint, late_seq bigint, ts bigint, "
    "temperature double"
)


def window_firings(
    readings: DataFrame, policy: WindowPolicy = WindowPolicy()
) -> DataFrame:
    """Return the minimum-temperature reading for every firing of each window.

    Firing 0 covers a window's on-time rows. Each late row triggers a new firing that includes it.
    """
    updates_df = window_updates(
        filter_accepted_rows(with_lateness_only(readings, policy))
    )
    return fire_windows(materialize(updates_df, "window-updates"))


def filter_accepted_rows(classified_df: DataFrame) -> DataFrame:
    """Drop too-late rows and set ``late_seq`` on the accepted late rows."""
    return classified_df.filter("lateness != 'too_late'").selectExpr(
        *SENSOR_WINDOW,
        "if(lateness = 'late', seq, NULL) AS late_seq",
        "temperature",
        "seq",
        "ts",
    )


def window_updates(accepted_df: DataFrame) -> DataFrame:
    """Reduce each window's on-time rows to the coldest, keeping late rows as separate updates."""
    grouped = accepted_df.groupBy(*SENSOR_WINDOW, "late_seq")
    coldest_df = grouped.agg(expr("min(struct(temperature, seq, ts)) AS coldest"))
    return coldest_df.select(*SENSOR_WINDOW, "late_seq", "coldest.*")


def fire_windows(updates_df: DataFrame) -> DataFrame:
    """Emit one firing per update. The watermark is monotonic, so the on-time update comes first."""
    fired_df = running(
        updates_df,
        SENSOR_WINDOW,
        ARRIVAL_ORDER,
        firing=total("late_seq IS NOT NULL"),
        coldest=lowest("struct(temperature, seq, ts)"),
    )
    return fired_df.select(
        *SENSOR_WINDOW, "firing", "late_seq", "coldest.ts", "coldest.temperature"
    )


def lateness_by_sensor(
    readings: DataFrame, policy: WindowPolicy = WindowPolicy()
) -> DataFrame:
    """Return per-sensor counts by lateness class and the maximum seconds behind the watermark."""
    return (
        with_lateness(readings, policy)
        .groupBy("sensor_id")
        .agg(
            *(
                expr(f"count_if(lateness = '{name}') AS n_{name}")
                for name in ("on_time", "late", "too_late")
            ),
            expr("greatest(max(try_subtract(watermark, ts)), 0L) AS max_behind"),
        )
    )


def lateness_by_setting(
    readings: DataFrame,
    delays_s: Sequence[int] = (0, 2, 3, 10, 30),
    allowances_s: Sequence[int] = (0, 60, 300),
    size_s: int = 15,
) -> DataFrame:
    """Count rows by lateness class for every (delay, allowed lateness) pair in a single pass."""
    settings = list(product(delays_s, allowances_s))
    margins = sorted({*delays_s, *(delay + allowance for delay, allowance in settings)})
    df = with_high_water_mark(readings).withColumn(
        "window_start", event_window_start(size_s)
    )
    counts_df = df.selectExpr(
        "count(*) AS n",
        *(
            f"count_if(high_water >= try_add(window_start, {size_s + margin})) AS past_{margin:d}"
            for margin in margins
        ),
    )
    setting_structs = [
        f"""struct({delay} AS delay_s, {allowance} AS lateness_s,
                   n - past_{delay} AS n_on_time,
                   past_{delay} - past_{delay + allowance} AS n_late,
                   past_{delay + allowance} AS n_too_late)"""
        for delay, allowance in settings
    ]
    return counts_df.selectExpr(f"inline(array({', '.join(setting_structs)}))")


def sum_accepted_windows(classified_df: DataFrame) -> DataFrame:
    """Sum each window without its too-late rows, in the schema ``backfill_windows`` expects."""
    return (
        classified_df.filter("lateness != 'too_late'")
        .groupBy(*SENSOR_WINDOW)
        .agg(
            expr("count(*) AS n_accepted"),
            expr("0L AS n_recovered"),
            expr("sum(temperature) AS sum_before"),
            expr("sum(temperature) AS sum_after"),
        )
    )


def backfill_windows(
    stored_df: DataFrame, too_late_df: DataFrame, size_s: int = 15
) -> DataFrame:
    """Return the window sums to upsert so that ``stored_df`` includes all too-late rows.

    Recovered rows are counted separately from accepted rows, which makes the backfill idempotent:
    windows that are already up to date are skipped.
    """
    recovered_df = too_late_df.groupBy(
        "sensor_id", event_window_start(size_s).alias("window_start")
    ).agg(expr("count(*) AS n_aside"), expr("sum(temperature) AS sum_aside"))
    return (
        recovered_df.join(stored_df, list(SENSOR_WINDOW), "left")
        .filter("n_recovered IS DISTINCT FROM n_aside")
        .selectExpr(
            *SENSOR_WINDOW,
            "coalesce(n_accepted, 0) AS n_accepted",
            "n_aside AS n_recovered",
            "sum_before",
            "coalesce(sum_before, 0) + sum_aside AS sum_after",
        )
    )
