"""Input table helpers and SQL fragments shared across queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gaugeflow import schemas
from gaugeflow.operators.parsing import filter_complete_readings, parse_lines
from gaugeflow.sinks.files import write_lines
from gaugeflow.sources.files import read_rows
from gaugeflow.storage import create_temp_dir
from gaugeflow.streaming.job import StreamJob
from gaugeflow.streaming.replay import TableReplay

TABLES = {
    "readings": schemas.FEED,
    "sensor_lines": schemas.SENSOR_LINE,
    "sensor_messages": schemas.MESSAGE,
    "topic_offsets": schemas.GROUP_OFFSET,
    "text_lines": schemas.TEXT_LINE,
    "sensor_temp": schemas.SENSOR_TEMPERATURE,
    "sensor_cache": schemas.CACHE_ENTRY,
    "events": schemas.EVENT,
    "documents": schemas.DOCUMENT,
}


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the Parquet path of a table."""
    return f"{data_dir}/{table_name}.parquet"


def table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return read_rows(spark, get_table_path(data_dir, table_name), TABLES[table_name])


def read_complete_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load readings that have a sensor ID, a timestamp and a finite temperature."""
    return filter_complete_readings(table(spark, data_dir, "readings"))


def sensor_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``seq`` and ``line`` columns of the raw sensor lines."""
    return table(spark, data_dir, "sensor_lines").select("seq", "line")


def read_parsed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw sensor lines and parse them into readings."""
    return parse_lines(sensor_lines(spark, data_dir))


def replay_feed(spark: SparkSession, data_dir: str, order_col: str) -> TableReplay:
    """Create a streaming replay of the readings, ordered by ``order_col``."""
    return TableReplay(table(spark, data_dir, "readings"), order_col)


def replay_readings(spark: SparkSession, data_dir: str) -> TableReplay:
    """Create a replay of the readings in arrival order, for jobs that don't use ``arrived_at``."""
    return TableReplay(table(spark, data_dir, "readings").drop("arrived_at"), "seq")


def replay_lines(
    spark: SparkSession, data_dir: str, as_text: bool = False
) -> TableReplay:
    """Create a streaming replay of the raw sensor lines."""
    return TableReplay(sensor_lines(spark, data_dir), "seq", as_text=as_text)


def run_in_place(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    build_job: Callable[..., StreamJob],
) -> DataFrame:
    """Run an order-independent streaming job directly on a table's source files."""
    job_dir = new_output_path(spark)
    job = build_job(
        spark,
        get_table_path(data_dir, table_name),
        f"{job_dir}/rows",
        f"{job_dir}/checkpoint",
    )
    job.catch_up()
    return job.result()


def stage_text_files(lines_df: DataFrame) -> str:
    """Write the lines as text files to a staging directory and return its path."""
    path = new_output_path(lines_df.sparkSession)
    write_lines(lines_df, path)
    return path


def new_output_path(spark: SparkSession) -> str:
    """Return a unique output path under the session's working directory."""
    return f"{create_temp_dir(spark, 'query')}/output"


def floor_sql(expr: str, step: int | str) -> str:
    """Build SQL that rounds ``expr`` down to a multiple of ``step``."""
    return f"({expr} - ({expr} % {step} + {step}) % {step})"


def arrival_window_sql(size_s: int) -> str:
    """Build SQL for the start of the tumbling window that contains ``arrived_at``."""
    return f"make_timestamp({floor_sql('epoch_us(arrived_at)', size_s * 1_000_000)})"


def _typed_sql(split_sql: str) -> str:
    return rf"""(
    SELECT * EXCLUDE (fields, number), fields[1] AS sensor_id,
        CASE WHEN regexp_full_match(fields[2], '[+-]?[0-9]+')
            THEN TRY_CAST(fields[2] AS BIGINT) END AS ts,
        CASE WHEN regexp_full_match(number, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND isfinite(TRY_CAST(number AS DOUBLE))
            THEN TRY_CAST(number AS DOUBLE) END AS temperature
    FROM (SELECT *, regexp_replace(fields[3], '^[\x00- ]+|[\x00- ]+$', '', 'g') AS number
          FROM ({split_sql})))"""


def checked_sql(relation: str) -> str:
    """Build SQL that parses each line into three typed fields, with null for invalid values."""
    return _typed_sql(f"SELECT *, string_split(line, ',') AS fields FROM {relation}")


def parsed_sql(relation: str) -> str:
    """Build SQL that parses sensor lines and drops malformed ones."""
    return f"(FROM {checked_sql(relation)} WHERE ts IS NOT NULL AND temperature IS NOT NULL)"


def csv_sql(relation: str) -> str:
    """Build SQL that parses lines as CSV and keeps only valid records."""
    field_pattern = '("(?:[^"]|"")*"|[^",]*),'
    split_sql = f"""
        SELECT *, [CASE WHEN raw LIKE '"%' THEN replace(raw[2:-2], '""', '"') ELSE raw END
                   FOR raw IN regexp_extract_all(line || ',', '{field_pattern}', 1)] AS fields
        FROM {relation} WHERE regexp_full_match(line || ',', '({field_pattern}){{3}}')"""
    return f"""(FROM {_typed_sql(split_sql)}
                WHERE sensor_id <> '' AND ts IS NOT NULL AND temperature IS NOT NULL)"""


COMPLETE_SQL = f"""(
    SELECT *, {floor_sql("ts", 15)} AS window_start FROM readings
    WHERE sensor_id IS NOT NULL AND ts IS NOT NULL AND isfinite(temperature))"""

PARSED_SQL = parsed_sql("sensor_lines")

BY_ARRIVAL_SQL = "(PARTITION BY sensor_id ORDER BY seq)"

TEMPERATURE_TEXT_SQL = r"""
    CASE WHEN temperature = 0 OR (abs(temperature) >= 0.001 AND abs(temperature) < 1e7)
        THEN temperature::VARCHAR
        ELSE regexp_replace(
            [text FOR text IN [printf('%.' || n || 'E', temperature) FOR n IN range(1, 17)]
             IF TRY_CAST(text AS DOUBLE) = temperature][1],
            'E\+?(-?)0*', 'E\1') END"""
