"""Queries that consume from and publish to topics, using directories to simulate a broker."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.jobs import topics
from gaugeflow.queries import inputs
from gaugeflow.queries.inputs import TEMPERATURE_TEXT_SQL, csv_sql, parsed_sql
from gaugeflow.sources.topics import compute_consumer_lag
from gaugeflow.streaming.job import StreamJob
from gaugeflow.streaming.replay import TableReplay

# Match hex-encoded UTF-8: an ASCII run, the longest valid multibyte prefix, or any other byte.
_UTF8_CONTINUATION = "[89AB]."
_UTF8_SEQUENCE_PATTERN = (
    f"(?:[0-7].)+|(?:C[2-9A-F]|D.){_UTF8_CONTINUATION}|(?:E0[AB].|ED[89].|E[1-9ABCEF]{_UTF8_CONTINUATION})(?:{_UTF8_CONTINUATION})?"
    f"|(?:F0[9AB].|F48.|F[1-3]{_UTF8_CONTINUATION})(?:{_UTF8_CONTINUATION}){{0,2}}|.."
)

SENSOR_TOPIC_SQL = f"""(
    SELECT shard, msg_offset, sent_at, array_to_string(
        [CASE WHEN encode(decode(unhex(piece), 'replace')) = unhex(piece)
            THEN decode(unhex(piece), 'replace') ELSE chr(65533) END
         FOR piece IN regexp_extract_all(hex(payload), '{_UTF8_SEQUENCE_PATTERN}')], '') AS line
    FROM (SELECT DISTINCT * FROM sensor_messages WHERE topic = 'sensor'))"""


def _replay_messages(spark: SparkSession, data_dir: str) -> TableReplay:
    return TableReplay(inputs.table(spark, data_dir, "sensor_messages"), "msg_offset")


def _run_for_group(
    spark: SparkSession,
    data_dir: str,
    build_job: Callable[..., StreamJob],
    **job_kwargs,
) -> DataFrame:
    """Replay topic ``sensor`` through a job that consumes it as a member of ``consumer-group``."""
    replay = _replay_messages(spark, data_dir)
    consumer_config = {
        "topic": "sensor",
        "group": "consumer-group",
        "offsets": inputs.get_table_path(data_dir, "topic_offsets"),
    }
    # Resolve each shard's latest offset from its full history, not from the first replayed batch.
    history_path = inputs.get_table_path(data_dir, "sensor_messages")
    topics.join_consumer_group(spark, history_path, replay.output, **consumer_config)
    return replay.run(build_job, **consumer_config, **job_kwargs)


_UNREAD_SQL = f"""(
    SELECT shard, msg_offset, sent_at, line FROM {SENSOR_TOPIC_SQL} JOIN topic_offsets USING (shard)
    WHERE group_name = 'consumer-group' AND topic = 'sensor' AND msg_offset >= next_offset)"""

TOPIC_CONSUME_SQL = f"SELECT shard, msg_offset, line FROM {_UNREAD_SQL}"


def topic_consume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume topic ``sensor`` as text, starting at the committed offsets of ``consumer-group``."""
    return _run_for_group(spark, data_dir, topics.consume_topic)


TOPIC_LATEST_UPSERT_SQL = f"""
WITH heads AS (
    FROM {parsed_sql(_UNREAD_SQL)}
    QUALIFY msg_offset = max(msg_offset) OVER (PARTITION BY sensor_id, shard)),
winners AS (
    SELECT sensor_id, temperature, shard, msg_offset FROM heads
    QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY sent_at DESC, shard DESC) = 1)
FROM winners
UNION ALL SELECT *, NULL, NULL FROM sensor_temp ANTI JOIN winners USING (sensor_id)
"""


def topic_latest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the consumer group's unread messages into a table seeded from ``sensor_temp``."""
    seed_path = inputs.get_table_path(data_dir, "sensor_temp")
    return _run_for_group(spark, data_dir, topics.upsert_from_topic, stored=seed_path)


TOPIC_CONSUMER_LAG_SQL = """
SELECT group_name, o.topic, o.shard, count(DISTINCT msg_offset) AS pending,
    make_timestamp(min(epoch_us(sent_at))) AS oldest_sent_at
FROM topic_offsets o LEFT JOIN sensor_messages m
    ON m.topic = o.topic AND m.shard = o.shard AND msg_offset >= next_offset
GROUP BY 1, 2, 3
"""


def topic_consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute consumer lag, in messages, for each group, topic and shard."""
    messages_df = inputs.table(spark, data_dir, "sensor_messages")
    return compute_consumer_lag(
        messages_df, inputs.table(spark, data_dir, "topic_offsets")
    )


MESSAGE_ETL_SQL = f"""
SELECT 'sinktest' AS topic, 'SensorReading(id=' || sensor_id || ', timestamp=' || ts
    || ', temperature=' || {TEMPERATURE_TEXT_SQL} || ')' AS value
FROM {parsed_sql(SENSOR_TOPIC_SQL)}
"""


def message_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish readings from topic ``sensor`` to ``sinktest`` as ``SensorReading(...)`` strings."""
    replay = _replay_messages(spark, data_dir)
    return replay.run(topics.publish_records, topic="sensor", output_topic="sinktest")


MESSAGE_CSV_FILTER_SQL = f"""
SELECT 'sinktest' AS topic, sensor_id || ',' || {TEMPERATURE_TEXT_SQL} AS value
FROM {csv_sql(SENSOR_TOPIC_SQL)} WHERE sensor_id = 'sensor_6'
"""


def message_csv_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish ``sensor_6`` temperatures to ``sinktest`` as CSV."""
    return _replay_messages(spark, data_dir).run(
        topics.publish_sensor_csv,
        topic="sensor",
        output_topic="sinktest",
        sensor_id="sensor_6",
    )


TOPIC_STATS_UPSERT_SQL = f"""
SELECT sensor_id, count(*) AS cnt, avg(temperature) AS avg_temp
FROM {csv_sql(SENSOR_TOPIC_SQL)} GROUP BY sensor_id
"""


def topic_stats_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the full topic and return the upserted count and mean temperature per sensor."""
    return _replay_messages(spark, data_dir).run(
        topics.keep_topic_stats, topic="sensor"
    )
