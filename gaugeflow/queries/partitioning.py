"""Queries for key-based, random, round-robin and global partitioning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.jobs.routing import gather_counts, spread_lines
from gaugeflow.queries import inputs
from gaugeflow.queries.inputs import PARSED_SQL


def _partition_lines(spark: SparkSession, data_dir: str, by: str) -> DataFrame:
    source_path = inputs.get_table_path(data_dir, "sensor_lines")
    return spread_lines(spark, source_path, inputs.new_output_path(spark), by, slots=4)


def partition_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribute the parsed lines across four partitions, keyed by sensor ID."""
    return _partition_lines(spark, data_dir, by="sensor")


def partition_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribute the raw lines randomly across four partitions."""
    return _partition_lines(spark, data_dir, by="chance")


def partition_rebalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribute the raw lines round-robin across four partitions."""
    return _partition_lines(spark, data_dir, by="turn")


PARTITION_GLOBAL_SQL = (
    f"SELECT sensor_id, count(*) AS n FROM {PARSED_SQL} GROUP BY sensor_id"
)


def partition_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings per sensor and write the result to a single file."""
    source_path = inputs.get_table_path(data_dir, "sensor_lines")
    return gather_counts(spark, source_path, inputs.new_output_path(spark))
