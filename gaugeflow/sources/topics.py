"""Read message topics and track consumer offsets.

A broker is either ``kafka://host:port[,host:port]`` or a path to Parquet files with the ``MESSAGE``
schema. Files may arrive out of order and may contain duplicate messages.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from gaugeflow.functions.text import decode_utf8
from gaugeflow.schemas import MESSAGE
from gaugeflow.session import MAX_BATCH_MESSAGES, get_setting
from gaugeflow.sources.files import stream_rows, read_rows

KAFKA = "kafka://"
MESSAGE_ID_COLUMNS = ("shard", "msg_offset")

# Sentinel that Spark's Kafka connector interprets as "latest" (after the last message).
_LATEST_OFFSET = -1


def kafka_options(broker: str) -> dict[str, str]:
    """Return the connection options for Spark's Kafka connector."""
    return {"kafka.bootstrap.servers": broker.removeprefix(KAFKA)}


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka connector to the ``MESSAGE`` schema."""
    return kafka_df.selectExpr(
        "offset AS msg_offset",
        "topic",
        "bigint(partition) AS shard",
        "timestamp AS sent_at",
        "key AS msg_key",
        "value AS payload",
    )


def subscription_options(
    broker: str,
    topic: str,
    start_offsets: Mapping[int, int] | None = None,
    num_shards: int = 0,
) -> dict[str, str]:
    """Build options to read a Kafka topic from the beginning or from per-shard ``start_offsets``.

    Shards (Kafka partitions) missing from ``start_offsets`` start at the latest offset. The
    connector requires an entry for every shard, so pass ``num_shards`` if the highest-numbered
    shards have no offset.
    """
    offsets = "earliest" if start_offsets is None else "latest"
    if start_offsets:
        shards = range(max(num_shards, max(start_offsets) + 1))
        offsets = json.dumps(
            {
                topic: {
                    shard: start_offsets.get(shard, _LATEST_OFFSET) for shard in shards
                }
            }
        )
    return {**kafka_options(broker), "subscribe": topic, "startingOffsets": offsets}


def read_topic(spark: SparkSession, broker: str, topic: str) -> DataFrame:
    """Read all messages currently in a topic as a batch DataFrame."""
    if broker.startswith(KAFKA):
        return from_kafka(
            spark.read.load(format="kafka", **subscription_options(broker, topic))
        )
    return read_rows(spark, broker, MESSAGE).filter(col("topic") == topic)


def follow_topic(
    spark: SparkSession,
    broker: str,
    topic: str,
    start_offsets: Mapping[int, int] | None = None,
    num_shards: int = 0,
) -> DataFrame:
    """Stream a topic from the beginning or from per-shard ``start_offsets``."""
    if broker.startswith(KAFKA):
        options = subscription_options(broker, topic, start_offsets, num_shards)
        options["maxOffsetsPerTrigger"] = str(get_setting(spark, MAX_BATCH_MESSAGES))
        return from_kafka(spark.readStream.load(format="kafka", **options))
    messages_df = stream_rows(spark, broker, MESSAGE).filter(col("topic") == topic)
    if not start_offsets:
        return messages_df
    offsets = ", ".join(
        f"{shard:d}L, {offset:d}L" for shard, offset in start_offsets.items()
    )
    return messages_df.filter(
        f"(msg_offset < try_element_at(map({offsets}), shard)) IS NOT TRUE"
    )


def advance_offsets(
    messages_df: DataFrame, offsets_df: DataFrame | None = None
) -> DataFrame:
    """Return each shard's next offset after the messages, or its existing offset if higher."""
    new_offsets_df = messages_df.selectExpr("shard", "msg_offset + 1 AS next_offset")
    candidates_df = (
        new_offsets_df if offsets_df is None else new_offsets_df.unionByName(offsets_df)
    )
    return candidates_df.groupBy("shard").agg(F.max("next_offset").alias("next_offset"))


def get_starting_offsets(
    broker: str, offsets_df: DataFrame, topic: str, group: str
) -> DataFrame:
    """Return the offsets at which a consumer group resumes.

    Shards without a saved offset start at the latest offset. Kafka resolves those offsets when the
    stream starts, so they are only included for file-based brokers.
    """
    saved_df = offsets_df.filter((col("topic") == topic) & (col("group_name") == group))
    saved_df = saved_df.select("shard", "next_offset").dropna()
    if broker.startswith(KAFKA):
        return saved_df
    latest_df = advance_offsets(read_topic(offsets_df.sparkSession, broker, topic))
    return saved_df.unionByName(latest_df.join(saved_df, "shard", "left_anti"))


def decode_lines(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the message ID columns, ``extra_cols``, and the UTF-8 decoded payload as ``line``."""
    return df.select(
        *MESSAGE_ID_COLUMNS, *extra_cols, decode_utf8(col("payload")).alias("line")
    )


def deduplicate_messages(df: DataFrame, broker: str) -> DataFrame:
    """Drop redelivered messages by ID. Filter before calling this to reduce the shuffle.

    Kafka input is returned unchanged because Spark reads each offset once. For file-based brokers,
    previously seen IDs are kept in the state store.
    """
    return (
        df if broker.startswith(KAFKA) else df.dropDuplicates(list(MESSAGE_ID_COLUMNS))
    )


def compute_consumer_lag(messages_df: DataFrame, offsets_df: DataFrame) -> DataFrame:
    """Return the count and oldest send time of unread messages per consumer group and shard.

    Offsets can have gaps, so this counts messages instead of subtracting offsets.
    """
    group_keys = ["group_name", "topic", "shard"]
    unread_df = (
        messages_df.select("topic", "shard", "msg_offset", "sent_at")
        .distinct()
        .join(offsets_df, ["topic", "shard"])
        .filter("msg_offset >= next_offset")
        .select(*group_keys, "msg_offset", "sent_at")
    )
    return (
        unread_df.unionByName(offsets_df.select(*group_keys), allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(
            count("msg_offset").alias("pending"),
            F.min("sent_at").alias("oldest_sent_at"),
        )
    )
