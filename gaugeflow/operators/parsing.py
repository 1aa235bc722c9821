"""Parse raw lines into typed readings. All functions support batch and streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    expr,
    get,
    inline,
    make_valid_utf8,
    size,
    struct,
    substring_index,
    when,
)
from pyspark.sql.types import StructType

from gaugeflow.functions.numbers import is_finite, parse_decimal, parse_integer
from gaugeflow.functions.records import parse_csv_fields
from gaugeflow.functions.text import split_tokens
from gaugeflow.schemas import MEASUREMENT, MEASUREMENT_COLUMNS

_STATUS_SQL = """CASE
    WHEN _width < 3 THEN 'short'
    WHEN ts IS NULL THEN 'bad_ts'
    WHEN temperature IS NULL THEN 'bad_temperature'
    ELSE 'ok' END"""

_CSV_PARSERS = {
    "string": lambda field: when(field != "", field),
    "bigint": parse_integer,
    "double": parse_decimal,
}


def filter_complete_readings(readings: DataFrame) -> DataFrame:
    """Keep the readings that have a sensor ID, a timestamp and a finite temperature."""
    non_null_df = readings.filter("sensor_id IS NOT NULL AND ts IS NOT NULL")
    return non_null_df.filter(is_finite(col("temperature")))


def prefilter_by_sensor(lines: DataFrame, sensor_id: str) -> DataFrame:
    """Keep lines that may match ``sensor_id``, quoted or not, as a cheap filter before parsing."""
    return lines.filter(col("line").contains(max(sensor_id.split('"'), key=len)))


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add ``status`` and the parsed measurement columns, which are null unless it is ``ok``.

    The format is unquoted ``sensor_id,ts,temperature``; extra fields are ignored. The error
    statuses are ``short``, ``bad_ts`` and ``bad_temperature``.
    """
    fields = col("_fields")
    parsed_df = _with_columns_evaluated_once(
        lines.withColumn("_fields", split_tokens(col("line"), ",")),
        size(fields).alias("_width"),
        get(fields, 0).alias("sensor_id"),
        parse_integer(get(fields, 1)).alias("ts"),
        parse_decimal(get(fields, 2)).alias("temperature"),
    ).withColumn("status", expr(_STATUS_SQL))
    columns = [
        expr(f"if(status = 'ok', {name}, NULL) AS {name}")
        for name in MEASUREMENT_COLUMNS
    ]
    return parsed_df.select(*lines.columns, "status", *columns)


def get_valid_readings(validated_df: DataFrame) -> DataFrame:
    """Return the valid readings from the output of ``validate_lines``."""
    return validated_df.filter("status = 'ok'").drop("line", "status")


def get_rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the raw lines that failed validation, with the reason in ``status``."""
    return validated_df.filter("status != 'ok'").drop(*MEASUREMENT_COLUMNS)


def parse_lines(lines: DataFrame, *, strict: bool = False) -> DataFrame:
    """Replace ``line`` with its measurement columns.

    Malformed lines are dropped, or fail the job if ``strict`` is set.
    """
    df = validate_lines(lines)
    if strict:
        error_expr = (
            "raise_error(format_string('unreadable line (%s): %s', status, line))"
        )
        df = df.withColumn("status", expr(f"if(status = 'ok', status, {error_expr})"))
    else:
        # Derive sensor_id from the raw line so that filters on it are pushed down below parsing.
        first_field = substring_index("line", ",", 1)
        df = df.withColumn("sensor_id", make_valid_utf8(first_field))
    return get_valid_readings(df)


def parse_csv(lines: DataFrame, schema: str = MEASUREMENT) -> DataFrame:
    """Replace ``line`` with the columns of ``schema``, dropping invalid records.

    This is stricter than Spark's CSV reader, which repairs stray quotes and parses ``NaN`` or
    ``1.5d`` as numbers. A record must have exactly the declared fields, each non-empty and
    correctly formatted for its type.
    """
    struct_type = StructType.fromDDL(schema)
    columns = []
    for index, field in enumerate(struct_type):
        dtype = field.dataType.simpleString()
        if dtype not in _CSV_PARSERS:
            raise TypeError(
                f"{field.name} is {dtype}; CSV columns may be {', '.join(_CSV_PARSERS)}"
            )
        columns.append(_CSV_PARSERS[dtype](get("_fields", index)).alias(field.name))
    fields_df = lines.withColumn(
        "_fields", parse_csv_fields(col("line"), len(struct_type))
    )
    return (
        _with_columns_evaluated_once(fields_df, *columns)
        .drop("line", "_fields")
        .dropna(subset=struct_type.names)
    )


def _with_columns_evaluated_once(df: DataFrame, *columns: Column) -> DataFrame:
    """Add columns through a single-row generator so that downstream filters do not recompute them."""
    return df.select("*", inline(array(struct(*columns))))
