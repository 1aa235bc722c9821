"""Queries for ingesting, validating and cleaning raw input."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.jobs import ingest
from gaugeflow.queries import inputs
from gaugeflow.queries.inputs import COMPLETE_SQL, checked_sql
from gaugeflow.schemas import READING
from gaugeflow.sources.custom import ParquetArchive

PARSE_READINGS_SQL = f"""
SELECT seq, status,
    CASE WHEN status = 'ok' THEN sensor_id END AS sensor_id,
    CASE WHEN status = 'ok' THEN ts END AS ts,
    CASE WHEN status = 'ok' THEN temperature END AS temperature
FROM (
    SELECT *, CASE WHEN len(string_split(rtrim(line, ','), ',')) < 3 THEN 'short'
        WHEN ts IS NULL THEN 'bad_ts'
        WHEN temperature IS NULL THEN 'bad_temperature' ELSE 'ok' END AS status
    FROM {checked_sql("sensor_lines")})
"""


def parse_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw lines into typed readings, with a quarantine reason for each invalid line."""
    replay = inputs.replay_lines(spark, data_dir)
    return replay.run(ingest.ingest_lines, quarantine=f"{replay.folder}/quarantine")


STRICT_FILE_LOAD_SQL = f"""
SELECT file_name, count(*) AS n_lines, count(*) FILTER (bad) AS n_bad,
    min(seq) FILTER (bad) AS first_bad_seq, arg_min(line, seq) FILTER (bad) AS first_bad_line,
    NOT bool_or(bad) AS loaded
FROM (SELECT *, ts IS NULL OR temperature IS NULL AS bad FROM {checked_sql("sensor_lines")})
GROUP BY file_name
"""


def strict_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only fully valid files and report each file's status and first malformed line."""
    output_dir = inputs.new_output_path(spark)
    source_path = inputs.get_table_path(data_dir, "sensor_lines")
    return ingest.load_strictly(
        spark, source_path, f"{output_dir}/readings", f"{output_dir}/report"
    )


TEXT_FILE_STREAM_SQL = "SELECT 'sensor data' AS label, line FROM sensor_lines"


def text_file_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream text files as they arrive in a directory, emitting each line once with a label."""
    replay = inputs.replay_lines(spark, data_dir, as_text=True)
    return replay.run(ingest.label_lines, label="sensor data")


CUSTOM_SOURCE_SQL = "SELECT seq, sensor_id, ts, temperature FROM readings"


def custom_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load readings from a custom source, with one input split per core in each batch."""
    archive = ParquetArchive(inputs.get_table_path(data_dir, "readings"))
    # Use smaller splits for small tables so the job still runs two batches with a restart between.
    num_cores = spark.sparkContext.defaultParallelism
    bytes_per_core = sum(file.size for file in archive.files()) // num_cores
    archive = replace(
        archive, share_bytes=min(archive.share_bytes, bytes_per_core // 2 + 1)
    )
    job_dir = inputs.new_output_path(spark)
    job = ingest.copy_from_reader(
        spark,
        archive,
        READING,
        f"{job_dir}/rows",
        f"{job_dir}/checkpoint",
        shares_per_batch=num_cores,
    )
    job.catch_up()
    return job.result()


def proctime_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a processing-time timestamp to each reading."""
    return inputs.run_in_place(spark, data_dir, "readings", ingest.stamp_readings)


DROP_RESENT_READINGS_SQL = f"""
SELECT seq, sensor_id, ts, temperature FROM {COMPLETE_SQL}
QUALIFY seq = min(seq) OVER (PARTITION BY sensor_id, ts, temperature)
"""


def drop_resent_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings, keeping the first arrival of each measurement."""
    return inputs.replay_readings(spark, data_dir).run(ingest.drop_resent)
