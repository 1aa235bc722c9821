"""Reports and backfills over a stored feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.operators import lateness, quantiles, rolling, watermarks, windows
from gaugeflow.operators.bands import learn_bands
from gaugeflow.operators.baselines import clipped_baselines
from gaugeflow.operators.forecast import holdout_forecast
from gaugeflow.operators.jumps import jumps_in_either_order
from gaugeflow.operators.parsing import filter_complete_readings
from gaugeflow.operators.rises import sustained_rises
from gaugeflow.operators.sessions import sessions
from gaugeflow.operators.timers import event_timers
from gaugeflow.schemas import FEED
from gaugeflow.sources.files import Source, read_rows

_COMPLETE_READING_REPORTS = {
    "rolling-max": rolling.rolling_max,
    "rolling-min": rolling.coldest_so_far,
    "rollup": windows.window_rollup,
    "fleet-hottest": windows.fleet_hottest,
    "band-census": windows.band_census,
    "sessions": sessions,
    "watermarks": watermarks.with_lateness,
    "out-of-order": watermarks.out_of_order,
    "window-firings": lateness.window_firings,
    "lateness-by-sensor": lateness.lateness_by_sensor,
    "lateness-by-setting": lateness.lateness_by_setting,
    "event-timers": event_timers,
    "jumps": jumps_in_either_order,
    "rises": sustained_rises,
    "temperature-quantiles": quantiles.temperature_quantiles,
    "baselines": clipped_baselines,
    "learned-bands": learn_bands,
    "forecast": holdout_forecast,
}
_ALL_ROW_REPORTS = {"delay-quantiles": quantiles.delay_quantiles}

REPORTS = (*_COMPLETE_READING_REPORTS, *_ALL_ROW_REPORTS)


def report(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Compute the named report over stored readings, using its default settings."""
    if name not in REPORTS:
        raise ValueError(
            f"there is no report {name!r}; choose one of {', '.join(REPORTS)}"
        )
    feed = read_rows(spark, source, FEED)
    if name in _ALL_ROW_REPORTS:
        return _ALL_ROW_REPORTS[name](feed)
    return _COMPLETE_READING_REPORTS[name](filter_complete_readings(feed))
