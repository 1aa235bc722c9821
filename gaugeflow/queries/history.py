"""Queries for the hourly archive and for reprocessing quarantined lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import translate

from gaugeflow.jobs import history, ingest
from gaugeflow.queries import inputs
from gaugeflow.queries.inputs import PARSED_SQL, parsed_sql
from gaugeflow.streaming.replay import TableReplay

HISTORY_ARCHIVE_SQL = """
SELECT seq, sensor_id, ts, temperature, make_timestamp(epoch_us(arrived_at)) AS arrived_at,
    CASE WHEN ts BETWEEN 0 AND 253402300799 THEN ts // 3600 * 3600 END AS hour_start
FROM readings
"""


def history_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive after a full replay, compacting its files mid-stream and at the end."""
    replay = TableReplay(inputs.table(spark, data_dir, "readings"), "seq", deliveries=3)
    job = history.archive_feed(spark, replay.inbox, replay.output, replay.checkpoint)
    for delivery in replay.deliver():
        job.catch_up()
        if delivery == 2:
            history.merge_archive(spark, replay.output)
    job.end_input()
    return job.result()


QUARANTINE_REPLAY_SQL = f"""
WITH sound AS {PARSED_SQL},
repaired AS (
    SELECT seq, replace(replace(line, ';', ','), '"', '') AS line
    FROM sensor_lines ANTI JOIN sound USING (seq)),
typed AS (
    SELECT seq, 'ok' AS status, sensor_id, ts, temperature FROM sound
    UNION ALL SELECT seq, 'recovered', sensor_id, ts, temperature FROM {parsed_sql("repaired")})
SELECT *, NULL::VARCHAR AS line FROM typed
UNION ALL SELECT seq, 'quarantined', NULL, NULL, NULL, line
FROM sensor_lines ANTI JOIN typed USING (seq)
"""


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's final status after fixing semicolons and quotes in quarantined lines."""
    output_dir = inputs.new_output_path(spark)
    readings_path = f"{output_dir}/readings"
    quarantine_path = f"{output_dir}/quarantine"
    source_path = inputs.get_table_path(data_dir, "sensor_lines")
    ingest.ingest_lines(
        spark, source_path, readings_path, f"{output_dir}/checkpoint", quarantine_path
    ).catch_up()
    return history.replay_quarantine(
        spark, readings_path, quarantine_path, lambda line: translate(line, ';"', ",")
    )
