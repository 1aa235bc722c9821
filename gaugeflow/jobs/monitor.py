"""End-to-end monitoring of raw lines in a single job with five mutually consistent outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from gaugeflow.functions.temperature import HIGH_LIMIT, is_above
from gaugeflow.jobs.alerts import JUMP_SCHEMA
from gaugeflow.jobs.ingest import QUARANTINE_SCHEMA
from gaugeflow.operators.aggregates import get_latest_temperatures
from gaugeflow.operators.jumps import JUMP_THRESHOLD, jumps
from gaugeflow.operators.parsing import (
    get_valid_readings,
    validate_lines,
    get_rejected_lines,
)
from gaugeflow.operators.routing import union_feeds
from gaugeflow.schemas import BY_SENSOR, READING, SENSOR_LINE, SENSOR_TEMPERATURE
from gaugeflow.sinks.tables import AppendTable, UpsertTable
from gaugeflow.sources.files import Source, stream_rows
from gaugeflow.streaming.batch import MicroBatch
from gaugeflow.streaming.job import StreamJob, foreach_batch


class MonitorOutputs:
    """Output tables of ``monitor_sensors``, stored under a common base path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.quarantine = AppendTable(spark, f"{path}/quarantine", QUARANTINE_SCHEMA)
        self.high = AppendTable(spark, f"{path}/high", READING)
        self.low = AppendTable(spark, f"{path}/low", READING)
        self.jumps = AppendTable(spark, f"{path}/jumps", JUMP_SCHEMA)
        self.latest = UpsertTable(
            spark, f"{path}/latest", f"{SENSOR_TEMPERATURE}, seq bigint", BY_SENSOR
        )

    def summary(self) -> DataFrame:
        """Return each sensor's high, low and jump counts and its latest reading."""
        tables = {"high": self.high, "low": self.low, "jumps": self.jumps}
        feeds = {
            name: table.read().select("sensor_id") for name, table in tables.items()
        }
        return (
            union_feeds({**feeds, "latest": self.latest.read()}, tag="output")
            .groupBy("sensor_id")
            .agg(
                *(expr(f"count_if(output = '{name}') AS n_{name}") for name in tables),
                F.max("seq").alias("last_seq"),
                F.max("temperature").alias("last_temperature"),
            )
        )


def monitor_sensors(
    spark: SparkSession,
    source: Source,
    output: str,
    checkpoint: str,
    limit: float = HIGH_LIMIT,
    threshold: float = JUMP_THRESHOLD,
) -> StreamJob:
    """Parse, quarantine, route, alert on jumps and upsert each sensor's latest temperature."""
    outputs = MonitorOutputs(spark, output)

    def process_batch(batch: MicroBatch) -> None:
        validated = batch.share(batch.rows)
        readings = get_valid_readings(validated)
        is_high = is_above(col("temperature"), limit)
        batch.write(outputs.quarantine, get_rejected_lines(validated))
        batch.write(outputs.high, readings.filter(is_high))
        batch.write(outputs.low, readings.filter(~is_high))
        batch.write(
            outputs.jumps, jumps(readings, threshold, scan=batch.scan("previous"))
        )
        batch.write(outputs.latest, get_latest_temperatures(readings))

    stream = validate_lines(
        stream_rows(spark, source, SENSOR_LINE).select("seq", "line")
    )
    return foreach_batch(stream, process_batch, checkpoint, outputs.summary)
