"""Queries that split, route and union streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col

from gaugeflow.functions.temperature import classify_temperature
from gaugeflow.jobs import routing
from gaugeflow.operators.parsing import parse_lines
from gaugeflow.operators.routing import union_feeds, select_labels
from gaugeflow.queries import inputs
from gaugeflow.queries.inputs import COMPLETE_SQL, PARSED_SQL, parsed_sql
from gaugeflow.queries.topics import SENSOR_TOPIC_SQL
from gaugeflow.schemas import MEASUREMENT_COLUMNS
from gaugeflow.sources.topics import decode_lines, deduplicate_messages, read_topic

LINE_FANOUT_SQL = r"""
SELECT 'length' AS branch, seq, 0 AS pos, NULL::VARCHAR AS value,
    length(regexp_replace(line, '[\x{10000}-\x{10FFFF}]', '..', 'g'))::INT AS length
FROM sensor_lines
UNION ALL
SELECT 'field', seq, (generate_subscripts(fields, 1) - 1)::INT, unnest(fields), NULL
FROM (SELECT seq, string_split(rtrim(line, ','), ',') AS fields
      FROM sensor_lines WHERE NOT regexp_full_match(line, ',+'))
UNION ALL
SELECT 'prefix', seq, 0, line, NULL FROM sensor_lines WHERE starts_with(line, 'sensor_1')
"""


def line_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out raw lines into line lengths, exploded fields and lines starting with ``sensor_1``."""
    source_path = inputs.get_table_path(data_dir, "sensor_lines")
    return routing.fan_out_lines(
        spark, source_path, inputs.new_output_path(spark), prefix="sensor_1"
    )


BAND_SPLIT_MERGE_SQL = f"""
SELECT seq, sensor_id, ts, temperature,
    CASE WHEN temperature > 30 THEN 'high' WHEN temperature > 10 THEN 'mid' ELSE 'low' END AS band,
    CASE WHEN temperature > 30 THEN 'high warning' ELSE 'normal' END AS status,
    CASE WHEN temperature > 30 THEN temperature END AS warning_temperature
FROM {PARSED_SQL}
"""


def band_split_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split readings into three temperature bands, then union them with a status per reading."""
    source_path = inputs.get_table_path(data_dir, "sensor_lines")
    return routing.split_bands(spark, source_path, inputs.new_output_path(spark))


SIDE_OUTPUT_SPLIT_SQL = """
SELECT seq,
    CASE WHEN temperature IS NULL THEN 'missing'
        WHEN temperature > 30 AND NOT isnan(temperature) THEN 'high' ELSE 'low' END AS route,
    sensor_id, ts, temperature
FROM readings
"""


def side_output_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route readings to separate outputs and return each reading with its route."""
    return inputs.replay_readings(spark, data_dir).run(routing.route_readings)


LABEL_SELECT_SQL = """
SELECT unnest([label, 'all']) AS selection, seq, label, sensor_id, temperature
FROM (SELECT *, CASE WHEN temperature <= 30 THEN 'low' ELSE 'high' END AS label
      FROM readings WHERE temperature IS NOT NULL)
"""


def label_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label readings by temperature and return the ``high``, ``low`` and ``all`` selections."""
    labelled_df = inputs.table(spark, data_dir, "readings").select(
        "seq",
        classify_temperature(col("temperature")).alias("label"),
        "sensor_id",
        "temperature",
    )
    selections = {"high": ["high"], "low": ["low"], "all": ["high", "low"]}
    return select_labels(labelled_df, array("label"), selections)


UNION_ALL_SQL = f"""
SELECT 'live' AS source, sensor_id, ts, temperature FROM {COMPLETE_SQL}
UNION ALL SELECT 'file', sensor_id, ts, temperature FROM {PARSED_SQL}
UNION ALL SELECT 'topic', sensor_id, ts, temperature FROM {parsed_sql(SENSOR_TOPIC_SQL)}
"""


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union measurements from the live feed, text files and topic, keeping duplicates."""
    broker_path = inputs.get_table_path(data_dir, "sensor_messages")
    source_dfs = {
        "live": inputs.read_complete_readings(spark, data_dir),
        "file": inputs.read_parsed_lines(spark, data_dir),
        "topic": parse_lines(
            deduplicate_messages(
                decode_lines(read_topic(spark, broker_path, "sensor")), broker_path
            )
        ),
    }
    return union_feeds(source_dfs, tag="source").select("source", *MEASUREMENT_COLUMNS)
