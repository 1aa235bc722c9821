"""Example queries for each user-defined function extension point."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, try_multiply

from gaugeflow.functions.temperature import is_above
from gaugeflow.functions.text import utf16_length
from gaugeflow.jobs import user_rules as jobs
from gaugeflow.operators import rules, user_rules
from gaugeflow.operators.words import word_records
from gaugeflow.queries import inputs
from gaugeflow.queries.inputs import BY_ARRIVAL_SQL, COMPLETE_SQL, arrival_window_sql
from gaugeflow.queries.words import TOKENS_SQL
from gaugeflow.schemas import FULL_EVENT
from gaugeflow.sources.files import stream_rows, read_rows
from gaugeflow.streaming.replay import TableReplay

_log = logging.getLogger(__name__)

UDF_SCALAR_SQL = r"""
SELECT seq,
    length(regexp_replace(sensor_id, '[\x{10000}-\x{10FFFF}]', '..', 'g'))::INT AS id_length,
    temperature > 30 AND NOT isnan(temperature) AS is_high,
    TRY_CAST(ts::HUGEINT * 1000 AS BIGINT) AS event_ms
FROM readings
"""


def udf_scalar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a map function, a predicate and a timestamp extractor to each reading."""
    record_rules = {
        "id_length": (utf16_length, "sensor_id"),
        "is_high": (is_above, "temperature"),
        "event_ms": (lambda ts: try_multiply(ts, lit(1000)), "ts"),
    }
    mapped_df = user_rules.map_records(
        inputs.table(spark, data_dir, "readings"), **record_rules
    )
    return mapped_df.select("seq", *record_rules)


UDTF_FLAT_MAP_SQL = f"SELECT seq, pos, word, 1 AS n FROM {TOKENS_SQL}"


def udtf_flat_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each line into one row per word."""
    lines_df = inputs.table(spark, data_dir, "text_lines").select("seq", "line")
    return user_rules.flat_map(
        lines_df, "line", word_records, "pos int, word string, n int"
    )


@contextmanager
def _logged_task(index: int) -> Iterator[pa.Scalar]:
    _log.info("task %d opens", index)
    try:
        yield pa.scalar(index, pa.int32())
    finally:
        _log.info("task %d closes", index)


def partition_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each parsed line with its task index, supplied by a per-task resource."""
    return user_rules.map_with_resource(
        inputs.read_parsed_lines(spark, data_dir).select("seq", "sensor_id"),
        _logged_task,
        lambda task_index, batch: batch.append_column(
            "task_index", pa.repeat(task_index, len(batch))
        ),
        "seq bigint, sensor_id string, task_index int",
    )


UDF_REDUCE_SQL = f"""
SELECT sensor_id, arg_max(ts, seq) AS last_ts,
    list_reduce(list(temperature ORDER BY seq), lambda level, next: 0.9 * level + 0.1 * next)
        AS smoothed
FROM {COMPLETE_SQL} GROUP BY sensor_id
"""


def udf_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exponentially smoothed temperature for each sensor."""
    smoothing = rules.Smoothing(weight=0.1)
    readings_df = inputs.read_complete_readings(spark, data_dir)
    smoothed_df = user_rules.fold_temperatures(
        readings_df, smoothing.step, smoothing.splice
    )
    return smoothed_df.withColumnRenamed("value", "smoothed")


UDF_REDUCE_STREAM_SQL = UDF_REDUCE_SQL


def udf_reduce_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stream and return the final table of smoothed temperatures."""
    smoothing = rules.Smoothing(weight=0.1)
    replay = inputs.replay_readings(spark, data_dir)
    smoothed_df = replay.run(
        jobs.keep_folded, rule=smoothing.step, splice=smoothing.splice
    )
    return smoothed_df.withColumnRenamed("value", "smoothed")


UDAF_ACCUMULATOR_SQL = """
SELECT sensor_id, count(*) AS n, count(*) FILTER (isfinite(temperature)) AS n_values,
    avg(temperature) FILTER (isfinite(temperature)) AS avg_temp
FROM readings WHERE sensor_id IS NOT NULL GROUP BY sensor_id
"""


def udaf_accumulator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count and the mean of finite temperatures for each sensor."""
    readings_df = inputs.table(spark, data_dir, "readings").filter(
        "sensor_id IS NOT NULL"
    )
    return user_rules.accumulate(
        readings_df, ["sensor_id"], "temperature", rules.count_and_mean()
    )


UDAF_WINDOW_STREAM_SQL = f"""
SELECT sensor_id, window_start, count(*) AS n, count(*) AS n_values, avg(temperature) AS avg_temp
FROM {COMPLETE_SQL} GROUP BY sensor_id, window_start
"""


def udaf_window_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and mean per sensor and 15-second window with a streaming accumulator."""
    replay = inputs.replay_readings(spark, data_dir)
    return replay.run(jobs.accumulate_windows, accumulator=rules.count_and_mean())


def _median_and_step_sql(windowed_sql: str) -> str:
    return f"""
    SELECT sensor_id, window_start, count(*) AS n, median(temperature) AS median,
        max(step) AS max_step
    FROM (SELECT *, abs(temperature - lag(temperature)
              OVER (PARTITION BY sensor_id, window_start ORDER BY ts, seq)) AS step
          FROM {windowed_sql})
    GROUP BY sensor_id, window_start"""


UDF_WINDOW_APPLY_SQL = _median_and_step_sql(COMPLETE_SQL)


def udf_window_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and largest consecutive change per sensor and 15-second window."""
    readings_df = inputs.read_complete_readings(spark, data_dir)
    return user_rules.apply_to_windows(readings_df, rules.median_and_step)


UDF_WINDOW_APPLY_STREAM_SQL = _median_and_step_sql(
    f"""(SELECT * REPLACE (epoch({arrival_window_sql(15)})::BIGINT AS window_start)
         FROM {COMPLETE_SQL})"""
)


def udf_window_apply_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit the median and largest consecutive change as each 15-second arrival window closes."""
    replay = inputs.replay_feed(spark, data_dir, "arrived_at")
    return replay.run(jobs.summarise_windows, rule=rules.median_and_step)


UDAF_COUNT_WINDOW_SQL = f"""
SELECT seq, sensor_id, len(members)::INT AS n, list_max(members) - list_min(members) AS temp_range,
    list_var_pop(members) AS temp_variance
FROM (
    SELECT *, list(temperature) OVER (PARTITION BY sensor_id ORDER BY seq ROWS 9 PRECEDING) members
    FROM {COMPLETE_SQL} QUALIFY row_number() OVER {BY_ARRIVAL_SQL} % 2 = 0)
"""


def udaf_count_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream each sensor's range and variance over a count window of size 10 and slide 2."""
    replay = inputs.replay_readings(spark, data_dir)
    accumulator = rules.range_and_variance()
    return replay.run(jobs.accumulate_recent, accumulator=accumulator, size=10, slide=2)


UDF_RECORD_REDUCE_SQL = """
WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY event_id, value, props NULLS FIRST) AS place
    FROM events WHERE user_id IS NOT NULL AND event_type IS NOT NULL AND NOT isnan(value))
SELECT user_id, event_type, event_id, ts, best.value, best.props
FROM (SELECT *, max(struct_pack(value, seniority := -place, props))
        OVER (PARTITION BY user_id, event_type ORDER BY place) AS best FROM numbered)
"""


def udf_record_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each event's timestamp with the running maximum value for its user and event type."""
    replay = TableReplay(
        read_rows(spark, inputs.get_table_path(data_dir, "events"), FULL_EVENT),
        "event_id",
    )
    keys = ["user_id", "event_type"]
    job = jobs.reduce_stream(
        spark,
        stream_rows(spark, replay.inbox, FULL_EVENT).dropna(subset=[*keys, "value"]),
        replay.output,
        replay.checkpoint,
        FULL_EVENT,
        keys,
        order=["event_id", "value", "props"],
        rule=rules.greatest_value_at_latest_time,
        associative=True,
    )
    return replay.play(job)
