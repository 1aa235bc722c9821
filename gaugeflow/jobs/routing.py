"""Jobs that route rows from one input to multiple outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from gaugeflow.functions.temperature import HIGH_LIMIT, LOW_LIMIT, route
from gaugeflow.operators.parsing import parse_lines
from gaugeflow.operators.partitioning import (
    assign_slots_randomly,
    assign_slots_by_key,
    assign_slots_round_robin,
)
from gaugeflow.operators.routing import line_branches, with_band, with_status
from gaugeflow.schemas import FEED, MEASUREMENT_COLUMNS, SENSOR_LINE
from gaugeflow.sinks.files import write_partitioned, write_single_file
from gaugeflow.sources.files import Source, stream_rows, read_rows
from gaugeflow.streaming.job import StreamJob, to_files


def fan_out_lines(
    spark: SparkSession, source: Source, output: str, prefix: str
) -> DataFrame:
    """Write line lengths, fields and prefixed lines to separate partitions in a single scan."""
    branches = line_branches(read_rows(spark, source, SENSOR_LINE), prefix)
    return write_partitioned(branches, output, by="branch")


def split_bands(
    spark: SparkSession,
    source: Source,
    output: str,
    low: float = LOW_LIMIT,
    high: float = HIGH_LIMIT,
) -> DataFrame:
    """Partition sensor lines by temperature band and return the union of all bands.

    Writes three datasets under ``output``: ``bands`` (partitioned by band), ``status`` (warning
    and normal status records) and ``all`` (the union of the bands).
    """
    readings = parse_lines(read_rows(spark, source, SENSOR_LINE).select("seq", "line"))
    bands = write_partitioned(
        with_band(readings, low, high), f"{output}/bands", by="band"
    )
    merged = with_status(bands)
    merged.select("sensor_id", "warning_temperature", "status").write.parquet(
        f"{output}/status"
    )
    merged.write.parquet(f"{output}/all")
    return spark.read.schema(merged.schema).parquet(f"{output}/all")


def route_readings(
    spark: SparkSession,
    source: Source,
    output: str,
    checkpoint: str,
    limit: float = HIGH_LIMIT,
) -> StreamJob:
    """Write readings partitioned by route: ``high``, ``low`` or ``missing``."""
    routed = stream_rows(spark, source, FEED).select(
        "seq", route(col("temperature"), limit).alias("route"), *MEASUREMENT_COLUMNS
    )
    return to_files(routed, output, checkpoint, partition_by=["route"])


def spread_lines(
    spark: SparkSession,
    source: Source,
    output: str,
    by: str,
    slots: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Assign rows to slots and write them partitioned by slot.

    ``by`` selects the strategy: ``sensor`` assigns parsed readings by key, ``chance`` assigns raw
    lines randomly, and ``turn`` assigns raw lines round-robin.
    """
    lines = read_rows(spark, source, SENSOR_LINE).select("seq", "line")
    if by == "sensor":
        assigned = assign_slots_by_key(parse_lines(lines), "sensor_id", slots)
    elif by == "chance":
        assigned = assign_slots_randomly(lines, slots, seed)
    elif by == "turn":
        assigned = assign_slots_round_robin(lines, slots)
    else:
        raise ValueError(f"lines can be spread by sensor, chance or turn, not by {by}")
    return write_partitioned(assigned, output, by="slot")


def gather_counts(spark: SparkSession, source: Source, output: str) -> DataFrame:
    """Count the parseable lines per sensor and write the counts to a single file."""
    readings = parse_lines(read_rows(spark, source, SENSOR_LINE))
    return write_single_file(
        readings.groupBy("sensor_id").agg(count("*").alias("n")), output
    )
