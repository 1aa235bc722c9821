"""Batch and streaming readers for directories of Parquet, text and CSV files."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.operators.parsing import filter_complete_readings, parse_csv, parse_lines
from gaugeflow.schemas import FEED, MEASUREMENT, SENSOR_LINE
from gaugeflow.session import MAX_BATCH_BYTES, get_setting

# A job's input: a path, or a DataFrame that the caller loaded with custom reader options.
Source = str | DataFrame

_log = logging.getLogger(__name__)


def read_rows(spark: SparkSession, source: Source, schema: str) -> DataFrame:
    """Read the Parquet files under a path recursively."""
    if isinstance(source, DataFrame):
        return source
    return spark.read.schema(schema).parquet(source, recursiveFileLookup=True)


def stream_rows(
    spark: SparkSession, source: Source, schema: str, **options: str
) -> DataFrame:
    """Stream the Parquet files under a path recursively.

    ``options`` are passed to Spark's file source. If the batch size is limited, the oldest files
    are read first.
    """
    if isinstance(source, DataFrame):
        return source
    reader = spark.readStream.schema(schema).options(
        **_with_batch_size_limit(spark, options)
    )
    return reader.parquet(source, recursiveFileLookup=True)


def stream_readings(spark: SparkSession, source: Source, *columns: str) -> DataFrame:
    """Stream the complete readings from a feed.

    Spark cannot prune columns through ``foreachBatch``, so the job selects the ones it needs here.
    """
    return filter_complete_readings(stream_rows(spark, source, FEED)).select(*columns)


def stream_parsed_readings(spark: SparkSession, source: Source) -> DataFrame:
    """Stream a table of raw sensor lines and parse them into readings."""
    return parse_lines(stream_rows(spark, source, SENSOR_LINE).select("seq", "line"))


def read_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Read the UTF-8 text files under a path recursively into a single ``line`` column."""
    if isinstance(source, DataFrame):
        return source
    return spark.read.text(source, recursiveFileLookup=True).toDF("line")


def stream_lines(spark: SparkSession, source: Source, **options: str) -> DataFrame:
    """Streaming version of ``read_lines``."""
    if isinstance(source, DataFrame):
        return source
    reader = spark.readStream.options(**_with_batch_size_limit(spark, options))
    return reader.text(source, recursiveFileLookup=True).toDF("line")


def read_csv(
    spark: SparkSession, source: Source, schema: str = MEASUREMENT
) -> DataFrame:
    """Read the valid records from headerless CSV files using the given schema."""
    return parse_csv(read_lines(spark, source), schema)


def stream_csv(
    spark: SparkSession, source: Source, schema: str = MEASUREMENT
) -> DataFrame:
    """Streaming version of ``read_csv``."""
    return parse_csv(stream_lines(spark, source), schema)


def register_view(name: str, df: DataFrame) -> DataFrame:
    """Register a batch or streaming DataFrame as a temp view, log its schema, return the view."""
    df.createOrReplaceTempView(name)
    _log.info("table %s has schema %s", name, df.schema.treeString())
    return df.sparkSession.table(name)


def _with_batch_size_limit(
    spark: SparkSession, options: dict[str, str]
) -> dict[str, str]:
    """Add the session's byte limit per micro-batch, unless the caller has already set a limit."""
    max_bytes = get_setting(spark, MAX_BATCH_BYTES)
    if not max_bytes or "maxFilesPerTrigger" in options:
        return options
    return {"maxBytesPerTrigger": str(max_bytes), **options}
