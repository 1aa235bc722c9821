"""Per-key aggregations. On a stream these run as Spark's built-in stateful aggregations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    max_by,
    min_by,
    struct,
    xxhash64,
)

from gaugeflow.functions.clocks import timestamp_window_start

SENSOR_STATS_SQL = """
SELECT sensor_id, count(*) AS cnt, avg(temperature) AS avg_temp
FROM IDENTIFIER(:table)
GROUP BY sensor_id
"""

SENSOR_TEMPERATURES_SQL = """
SELECT sensor_id, temperature FROM IDENTIFIER(:table) WHERE sensor_id = :sensor_id
"""


def compute_sensor_stats(readings: DataFrame) -> DataFrame:
    """Compute the reading count and mean temperature per sensor."""
    return readings.groupBy("sensor_id").agg(
        count("*").alias("cnt"), avg("temperature").alias("avg_temp")
    )


def compute_sensor_stats_sql(spark: SparkSession, table_name: str) -> DataFrame:
    """Run the SQL equivalent of ``compute_sensor_stats`` on a named table or view."""
    return spark.sql(SENSOR_STATS_SQL, args={"table": table_name})


def get_sensor_temperatures(readings: DataFrame, sensor_id: str) -> DataFrame:
    """Return the sensor id and temperature of each reading from the given sensor."""
    return readings.filter(col("sensor_id") == sensor_id).select(
        "sensor_id", "temperature"
    )


def get_sensor_temperatures_sql(
    spark: SparkSession, table_name: str, sensor_id: str
) -> DataFrame:
    """Run the SQL equivalent of ``get_sensor_temperatures`` on a named table or view."""
    return spark.sql(
        SENSOR_TEMPERATURES_SQL, args={"table": table_name, "sensor_id": sensor_id}
    )


def get_latest_temperatures(readings: DataFrame) -> DataFrame:
    """Return each sensor's latest temperature by arrival order, regardless of event time."""
    return readings.groupBy("sensor_id").agg(
        F.max("seq").alias("seq"), max_by("temperature", "seq").alias("temperature")
    )


def deduplicate_measurements(readings: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Deduplicate readings by sensor id, timestamp and temperature, keeping the first to arrive.

    ``extra_aggs`` are additional aggregates computed over each group of duplicates.
    """
    # Grouping normalizes -0.0 to 0.0, so the temperature is taken from the original row.
    grouped = readings.groupBy("sensor_id", "ts", col("temperature").alias("_value"))
    deduplicated = grouped.agg(
        F.min("seq").alias("seq"),
        min_by("temperature", "seq").alias("temperature"),
        *extra_aggs,
    )
    return deduplicated.drop("_value")


def get_latest_entries(events: DataFrame) -> DataFrame:
    """Return the latest value for each user and event type.

    The highest ``event_id`` wins, with ties broken by the greatest value. Each entry is a separate
    row, so a user with many event types is spread across partitions and causes no skew.
    """
    valid_events = events.dropna(subset=["user_id", "event_type", "value"])
    latest = valid_events.groupBy("user_id", "event_type").agg(
        F.max(struct("event_id", "value")).alias("winner")
    )
    return latest.select("user_id", "event_type", "winner.*")


def estimate_active_sensors(feed: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Count rows and estimate distinct sensors per minute. The default HLL error is about 0.8%."""
    # Hash the id first, because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("sensor_id"), sketch_bits)
    return (
        feed.filter("sensor_id IS NOT NULL")
        .groupBy(timestamp_window_start(60).alias("minute_start"))
        .agg(count("*").alias("n"), hll_sketch_estimate(sketch).alias("n_sensors"))
    )
