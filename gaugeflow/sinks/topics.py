"""Sinks that publish rows of ``topic`` and ``value`` as unkeyed messages."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.sinks import Sink
from gaugeflow.sinks.tables import AppendTable
from gaugeflow.sources.topics import KAFKA, kafka_options


@dataclass(frozen=True)
class KafkaPublisher(Sink):
    """Kafka sink with at-least-once delivery: a replayed batch is published again."""

    broker: str

    def write(self, df: DataFrame, batch_id: int) -> None:
        writer = df.select("topic", "value").write.format("kafka")
        writer.options(**kafka_options(self.broker)).save()


def create_publisher(spark: SparkSession, broker: str, topic: str) -> Sink:
    """Create a Kafka sink for ``kafka://`` brokers, or else an exactly-once file sink per topic."""
    if broker.startswith(KAFKA):
        return KafkaPublisher(broker)
    return AppendTable(spark, f"{broker}/{topic}", "topic string, value string")
