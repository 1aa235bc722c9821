"""Record serialization: CSV parsing and formatting, and formats for downstream consumers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    concat,
    format_string,
    lit,
    regexp_extract,
    replace,
    split,
    struct,
    to_csv,
    to_json,
    when,
)

from gaugeflow.functions.numbers import decimal_text

# Make Spark's CSV writer escape quotes by doubling them and preserve surrounding whitespace.
CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Matches one CSV field: fully quoted with "" as an escaped quote, or without quotes and commas.
_CSV_FIELD_PATTERN = r'(?:"([^"]*+(?:""[^"]*+)*+)"|([^",]*+))'

# Format string for a reading published as a text record.
_RECORD_FORMAT = "SensorReading(id=%s, timestamp=%s, temperature=%s)"


def parse_csv_fields(line: Column, num_fields: int) -> Column:
    """Parse a CSV record into an array; null unless it has exactly ``num_fields`` valid fields."""
    pattern = r"\A" + ",".join([_CSV_FIELD_PATTERN] * num_fields) + r"\z"

    def extract_field(index: int) -> Column:
        quoted = regexp_extract(line, pattern, 2 * index + 1)
        unquoted = regexp_extract(line, pattern, 2 * index + 2)
        return concat(replace(quoted, lit('""'), lit('"')), unquoted)

    extracted = array(*map(extract_field, range(num_fields)))
    fields = when(line.contains('"'), extracted).otherwise(split(line, ","))
    return when(line.rlike(pattern), fields)


def format_csv_record(*fields: Column) -> Column:
    """Format string fields as one CSV record, quoting only where needed."""
    return to_csv(struct(*fields), CSV_OPTIONS)


def format_reading() -> Column:
    """Format a reading's ``sensor_id``, ``ts`` and ``temperature`` as a text record."""
    return format_string(
        _RECORD_FORMAT, "sensor_id", "ts", decimal_text(col("temperature"))
    )


def to_search_document() -> Column:
    """Serialize a reading as a JSON document with string fields ``id``, ``temp`` and ``ts``."""
    return to_json(
        struct(
            col("sensor_id").alias("id"),
            decimal_text(col("temperature")).alias("temp"),
            col("ts").cast("string").alias("ts"),
        )
    )
