"""SparkSession helpers and library configuration."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MIN_SLICE_ROWS = "spark.gaugeflow.minSliceRows"
TASK_ROWS = "spark.gaugeflow.taskRows"
MAX_WATERMARK_STEPS = "spark.gaugeflow.maxWatermarkSteps"
REPLAY_DELIVERIES = "spark.gaugeflow.replayDeliveries"
MAX_BATCH_BYTES = "spark.gaugeflow.maxBatchBytes"
MAX_BATCH_MESSAGES = "spark.gaugeflow.maxBatchMessages"
CLOCK_TOLERANCE_MS = "spark.gaugeflow.clockToleranceMs"
MIN_LOOKUP_BYTES = "spark.gaugeflow.minLookupBytes"

_DEFAULTS = {
    MIN_SLICE_ROWS: 32_768,
    TASK_ROWS: 500_000,
    MAX_WATERMARK_STEPS: 200_000,
    REPLAY_DELIVERIES: 2,
    MAX_BATCH_BYTES: 0,
    MAX_BATCH_MESSAGES: 1_000_000_000,
    CLOCK_TOLERANCE_MS: 2_000,
    MIN_LOOKUP_BYTES: 4 << 20,
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, spark-submit provides it."""
    builder = (
        SparkSession.builder.appName("gaugeflow")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        # Recording a call site for every column slows down the planning of each micro-batch.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(map=dict(conf or {}))
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_setting(spark: SparkSession, key: str) -> int:
    """Return a gaugeflow config value, or its default if unset."""
    return int(spark.conf.get(key, str(_DEFAULTS[key])))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, preferring AQE's initial partition count if set."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def inherit_job_group(spark: SparkSession, func: Callable) -> Callable:
    """Wrap a thread target to inherit this thread's job group, so both are cancelled together."""
    return inheritable_thread_target(spark)(func)


@contextmanager
def defaults_applied(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for config keys that the user has not set."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
