"""Jobs that consume a message topic. ``source`` identifies a broker; see ``sources.topics``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct

from gaugeflow.functions.numbers import decimal_text
from gaugeflow.functions.records import format_csv_record, format_reading
from gaugeflow.operators.aggregates import compute_sensor_stats
from gaugeflow.operators.parsing import prefilter_by_sensor, parse_csv, parse_lines
from gaugeflow.schemas import (
    BY_SENSOR,
    GROUP_OFFSET,
    MEASUREMENT,
    SENSOR_TEMPERATURE,
    schema_to_ddl,
)
from gaugeflow.sinks.tables import AppendTable, UpsertTable
from gaugeflow.sinks.topics import create_publisher
from gaugeflow.sources import topics
from gaugeflow.sources.files import Source, read_rows
from gaugeflow.streaming.batch import MicroBatch
from gaugeflow.streaming.job import StreamJob, foreach_batch, to_sink


def join_consumer_group(
    spark: SparkSession,
    source: str,
    output: str,
    topic: str,
    group: str,
    offsets: Source,
) -> UpsertTable:
    """Return the offset table at ``output/positions``, seeding it from ``offsets`` on first use."""
    offset_table = UpsertTable(
        spark, f"{output}/positions", GROUP_OFFSET, ["group_name", "topic", "shard"]
    )
    if offset_table.is_new():
        committed_offsets = read_rows(spark, offsets, GROUP_OFFSET)
        start_table = _get_start_offsets_table(spark, output)
        start_table.write(
            topics.get_starting_offsets(source, committed_offsets, topic, group), 0
        )
        offset_table.seed(_with_group_and_topic(start_table.read(), topic, group))
    return offset_table


def consume_topic(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    topic: str,
    group: str,
    offsets: Source,
    shards: int = 0,
) -> StreamJob:
    """Consume a topic as text, resuming from the consumer group's committed ``offsets``.

    Writes lines to ``output/lines`` and commits new offsets to ``output/positions``. On Kafka,
    set ``shards`` to the partition count if the highest-numbered ones have no committed offset.
    """
    sink = AppendTable(
        spark, f"{output}/lines", "shard bigint, msg_offset bigint, line string"
    )
    offset_table = join_consumer_group(spark, source, output, topic, group, offsets)

    def process_batch(batch: MicroBatch) -> None:
        sink.write(batch.rows, batch.id)
        _commit_offsets(
            batch, offset_table, sink.read_batches([batch.id]), topic, group
        )

    stream = topics.decode_lines(
        _read_group_stream(spark, source, output, topic, shards)
    )
    return foreach_batch(
        topics.deduplicate_messages(stream, source),
        process_batch,
        checkpoint,
        sink.read,
    )


def upsert_from_topic(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    topic: str,
    group: str,
    offsets: Source,
    stored: Source,
    shards: int = 0,
) -> StreamJob:
    """Consume sensor lines for a consumer group and upsert each sensor's latest temperature.

    ``output/latest`` is seeded from ``stored``. A sensor's latest message is chosen by offset
    within each shard, then by ``sent_at`` across shards, with ties going to the highest shard.
    Taking the maximum tolerates redelivered and out-of-order messages without deduplication state.
    """
    schema = f"{SENSOR_TEMPERATURE}, shard bigint, msg_offset bigint"
    sink = UpsertTable(spark, f"{output}/latest", schema, BY_SENSOR)
    null_message_id = dict.fromkeys(topics.MESSAGE_ID_COLUMNS, lit(None).cast("bigint"))
    sink.seed(read_rows(spark, stored, SENSOR_TEMPERATURE).withColumns(null_message_id))
    offset_table = join_consumer_group(spark, source, output, topic, group, offsets)

    def get_latest_records(df: DataFrame, keys: list[str], *order_by: str) -> DataFrame:
        latest_record = max_by(struct(*df.columns), struct(*order_by))
        return df.groupBy(*keys).agg(latest_record.alias("last")).select("last.*")

    def process_batch(batch: MicroBatch) -> None:
        state_keys = ["sensor_id", "shard"]
        readings = parse_lines(topics.decode_lines(batch.rows, "sent_at")).drop("ts")
        updates = batch.share(get_latest_records(readings, state_keys, "msg_offset"))
        state = batch.state("shards", schema_to_ddl(updates), state_keys)
        previous_state = state.read(
            before=batch.id, matching=updates.select("sensor_id")
        )
        latest_per_shard = batch.share(
            get_latest_records(
                updates.unionByName(previous_state), state_keys, "msg_offset"
            )
        )
        batch.write(state, latest_per_shard)
        batch.write(
            sink,
            get_latest_records(latest_per_shard, ["sensor_id"], "sent_at", "shard"),
        )
        _commit_offsets(batch, offset_table, batch.rows, topic, group)

    stream = _read_group_stream(spark, source, output, topic, shards).drop(
        "topic", "msg_key"
    )
    return foreach_batch(stream, process_batch, checkpoint, sink.read)


def publish_records(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    topic: str,
    output_topic: str,
) -> StreamJob:
    """Parse sensor lines from a topic and publish each reading as a formatted text record."""
    readings = parse_lines(
        topics.deduplicate_messages(_read_topic_lines(spark, source, topic), source)
    )
    return _publish(readings, format_reading(), output, output_topic, checkpoint)


def publish_sensor_csv(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    topic: str,
    output_topic: str,
    sensor_id: str,
) -> StreamJob:
    """Filter a CSV topic to one sensor and publish its ID and temperature as CSV messages."""
    readings = sensor_messages(
        _read_topic_lines(spark, source, topic), source, sensor_id
    )
    record = format_csv_record(col("sensor_id"), decimal_text(col("temperature")))
    return _publish(readings, record, output, output_topic, checkpoint)


def sensor_messages(lines: DataFrame, broker: str, sensor_id: str) -> DataFrame:
    """Parse CSV messages and return one sensor's deduplicated readings.

    Filters before deduplicating so that other sensors' rows are not shuffled.
    """
    readings = parse_csv(prefilter_by_sensor(lines, sensor_id), MEASUREMENT)
    return topics.deduplicate_messages(
        readings.filter(col("sensor_id") == sensor_id), broker
    )


def keep_topic_stats(
    spark: SparkSession, source: str, output: str, checkpoint: str, topic: str
) -> StreamJob:
    """Maintain a table of the count and mean temperature per sensor from a CSV topic."""
    sink = UpsertTable(
        spark, output, "sensor_id string, cnt bigint, avg_temp double", BY_SENSOR
    )
    readings = parse_csv(
        topics.deduplicate_messages(_read_topic_lines(spark, source, topic), source),
        MEASUREMENT,
    )
    return to_sink(compute_sensor_stats(readings), sink, checkpoint, mode="update")


def _read_topic_lines(spark: SparkSession, broker: str, topic: str) -> DataFrame:
    return topics.decode_lines(topics.follow_topic(spark, broker, topic))


def _publish(
    df: DataFrame, value: Column, broker: str, topic: str, checkpoint: str
) -> StreamJob:
    messages = df.select(lit(topic).alias("topic"), value.alias("value"))
    return to_sink(
        messages, create_publisher(df.sparkSession, broker, topic), checkpoint
    )


def _get_start_offsets_table(spark: SparkSession, output: str) -> AppendTable:
    """Return the write-once table of the consumer group's starting offsets, one row per shard."""
    return AppendTable(spark, f"{output}/start", "shard bigint, next_offset bigint")


def _read_group_stream(
    spark: SparkSession, broker: str, output: str, topic: str, shards: int
) -> DataFrame:
    start_offsets = dict(_get_start_offsets_table(spark, output).read().collect())
    return topics.follow_topic(spark, broker, topic, start_offsets, shards)


def _commit_offsets(
    batch: MicroBatch,
    offset_table: UpsertTable,
    messages: DataFrame,
    topic: str,
    group: str,
) -> None:
    previous_offsets = offset_table.read(before=batch.id).select("shard", "next_offset")
    batch.write(
        offset_table,
        _with_group_and_topic(
            topics.advance_offsets(messages, previous_offsets), topic, group
        ),
    )


def _with_group_and_topic(df: DataFrame, topic: str, group: str) -> DataFrame:
    return df.withColumns({"group_name": lit(group), "topic": lit(topic)})
