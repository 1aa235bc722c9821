"""Explicit input schemas. Schema inference is never used.

``seq`` is a unique arrival sequence number and may have gaps. ``ts`` is the event time in epoch
seconds from the sensor's clock, and ``arrived_at`` is the arrival time from the collector's clock.
"""

from pyspark.sql import DataFrame

MEASUREMENT = "sensor_id string, ts bigint, temperature double"
READING = f"seq bigint, {MEASUREMENT}"
FEED = f"{READING}, arrived_at timestamp"

SENSOR_LINE = "seq bigint, file_name string, line string"
TEXT_LINE = "seq bigint, arrived_at timestamp, line string"
DOCUMENT = "doc_id bigint, text string"
EVENT = "event_id bigint, user_id bigint, event_type string, value double"
FULL_EVENT = "user_id bigint, event_type string, event_id bigint, ts timestamp, value double, props string"

MESSAGE = (
    "msg_offset bigint, topic string, shard bigint, sent_at timestamp, "
    "msg_key binary, payload binary"
)
GROUP_OFFSET = "group_name string, topic string, shard bigint, next_offset bigint"

SENSOR_TEMPERATURE = "sensor_id string, temperature double"
CACHE_ENTRY = "sensor_id string, temperature_text string"

MEASUREMENT_COLUMNS = ("sensor_id", "ts", "temperature")
READING_COLUMNS = ("seq", *MEASUREMENT_COLUMNS)

BY_SENSOR = ("sensor_id",)
ARRIVAL_ORDER = ("seq",)
PROCESSING_TIME_ORDER = ("arrived_at", "seq")
EVENT_ORDER = ("ts", "seq")


def schema_to_ddl(df: DataFrame) -> str:
    """Return a DataFrame's schema as a DDL string with all fields nullable."""
    return df.schema.toNullable().toDDL()
