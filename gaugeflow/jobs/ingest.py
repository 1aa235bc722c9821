"""Ingestion jobs that collect, validate, label and deduplicate raw input."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, monotonically_increasing_id

from gaugeflow.operators.aggregates import deduplicate_measurements
from gaugeflow.operators.parsing import (
    get_valid_readings,
    validate_lines,
    parse_lines,
    get_rejected_lines,
)
from gaugeflow.schemas import FEED, READING, READING_COLUMNS, SENSOR_LINE, TEXT_LINE
from gaugeflow.sinks.files import ConsoleSink
from gaugeflow.sinks.tables import AppendTable
from gaugeflow.sources.custom import Reader, stream_from_reader, offset_to_split_count
from gaugeflow.sources.files import (
    Source,
    stream_lines,
    stream_readings,
    stream_rows,
    read_rows,
)
from gaugeflow.sources.numbered import FileOrder, stream_text_files, number_lines
from gaugeflow.sources.sockets import stream_socket_lines
from gaugeflow.storage import make_dir
from gaugeflow.streaming.batch import MicroBatch
from gaugeflow.streaming.clock import with_batch_timestamp
from gaugeflow.streaming.job import (
    SourceProgress,
    StreamJob,
    get_committed_offset,
    foreach_batch,
    to_files,
    to_sink,
)

QUARANTINE_SCHEMA = "seq bigint, line string, status string"

_LINES_PER_BATCH = 1 << 33


def ingest_lines(
    spark: SparkSession, source: Source, output: str, checkpoint: str, quarantine: str
) -> StreamJob:
    """Parse raw lines into a typed table and quarantine malformed ones with a rejection reason.

    The result lists every line once, with its status.
    """
    table = AppendTable(spark, output, READING)
    quarantine_table = AppendTable(spark, quarantine, QUARANTINE_SCHEMA)

    def process_batch(batch: MicroBatch) -> None:
        validated = batch.share(validate_lines(batch.rows))
        batch.write(table, get_valid_readings(validated))
        batch.write(quarantine_table, get_rejected_lines(validated))

    def read_result() -> DataFrame:
        readings = table.read().withColumn("status", lit("ok"))
        return (
            quarantine_table.read()
            .drop("line")
            .unionByName(readings, allowMissingColumns=True)
        )

    lines = stream_rows(spark, source, SENSOR_LINE).select("seq", "line")
    return foreach_batch(lines, process_batch, checkpoint, read_result)


def load_strictly(
    spark: SparkSession, source: Source, output: str, report: str
) -> DataFrame:
    """Load only files with no malformed lines, and write a validation report for all files."""
    lines = read_rows(spark, source, SENSOR_LINE)
    file_stats = (
        validate_lines(lines)
        .groupBy("file_name")
        .agg(
            expr("count(*) AS n_lines"),
            expr("count_if(status != 'ok') AS n_bad"),
            expr("min(seq) FILTER (WHERE status != 'ok') AS first_bad_seq"),
            expr("min_by(line, seq) FILTER (WHERE status != 'ok') AS first_bad_line"),
        )
        .withColumn("loaded", col("n_bad") == 0)
    )
    file_stats.write.parquet(report)
    report_df = spark.read.schema(file_stats.schema).parquet(report)
    valid_lines = lines.join(report_df.filter("NOT loaded"), "file_name", "left_anti")
    parse_lines(valid_lines.select(*lines.columns), strict=True).write.parquet(output)
    return report_df


def label_lines(
    spark: SparkSession, source: Source, output: str, checkpoint: str, label: str
) -> StreamJob:
    """Stream a directory of text files and write each line once, with a label."""
    labelled = stream_lines(spark, source).select(lit(label).alias("label"), "line")
    return to_files(labelled, output, checkpoint)


def print_lines(
    spark: SparkSession, source: Source, checkpoint: str, label: str = ""
) -> StreamJob:
    """Stream a directory of text files and print the first lines of each batch for monitoring."""
    return to_sink(stream_lines(spark, source), ConsoleSink(label), checkpoint)


def collect_text_files(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    file_order: str | FileOrder = "modified",
) -> StreamJob:
    """Store text file lines with arrival sequence numbers, for jobs that read sensor lines.

    ``file_order`` sorts the files within a batch: by "modified", "name" or "suffix".
    """
    table = AppendTable(
        spark, make_dir(spark, output), f"{SENSOR_LINE}, line_no bigint"
    )

    def process_batch(batch: MicroBatch) -> None:
        batch.write(table, number_lines(batch.rows, batch.id, file_order))

    return foreach_batch(
        stream_text_files(spark, source), process_batch, checkpoint, table.read
    )


def collect_socket(
    spark: SparkSession, host: str, port: int, output: str, checkpoint: str
) -> StreamJob:
    """Store lines from a socket so that downstream jobs can stream and replay them."""
    return collect_lines(stream_socket_lines(spark, host, port), output, checkpoint)


def collect_lines(lines: DataFrame, output: str, checkpoint: str) -> StreamJob:
    """Add arrival sequence numbers to the ``line`` and ``arrived_at`` rows of one connection.

    All lines are written to ``output/lines``; valid ones are also parsed into ``output/readings``.
    """
    spark = lines.sparkSession
    # Create the directories up front so that consumers can start before the first line arrives.
    raw_table = AppendTable(spark, make_dir(spark, f"{output}/lines"), TEXT_LINE)
    parsed_table = AppendTable(spark, make_dir(spark, f"{output}/readings"), FEED)

    def process_batch(batch: MicroBatch) -> None:
        seq = monotonically_increasing_id() + batch.id * _LINES_PER_BATCH
        raw_table.write(batch.rows.coalesce(1).withColumn("seq", seq), batch.id)
        batch.write(parsed_table, parse_lines(raw_table.read_batches([batch.id])))

    return foreach_batch(lines, process_batch, checkpoint, raw_table.read)


def copy_from_reader(
    spark: SparkSession,
    reader: Reader,
    schema: str,
    output: str,
    checkpoint: str,
    shares_per_batch: int = 1024,
) -> StreamJob:
    """Stream rows from a custom reader into Parquet files."""

    def get_progress() -> SourceProgress:
        return SourceProgress(
            offset_to_split_count(get_committed_offset(spark, checkpoint)),
            len(reader.shares()),
        )

    if shares_per_batch < 1:
        raise ValueError(f"shares_per_batch must be at least 1, not {shares_per_batch}")
    stream = stream_from_reader(
        spark, reader, schema, f"{checkpoint}/bookmarks", shares_per_batch
    )
    return replace(to_files(stream, output, checkpoint), progress=get_progress)


def stamp_readings(
    spark: SparkSession, source: Source, output: str, checkpoint: str
) -> StreamJob:
    """Add a processing-time column, ``pt``, to each reading."""
    readings = stream_rows(spark, source, FEED).select(*READING_COLUMNS)
    return to_files(with_batch_timestamp(readings, "pt"), output, checkpoint)


def drop_resent(
    spark: SparkSession, source: Source, output: str, checkpoint: str
) -> StreamJob:
    """Deduplicate measurements, keeping the first arrival no matter how late duplicates arrive.

    ``dropDuplicates`` would keep an arbitrary row among the duplicates within a batch.
    """
    table = AppendTable(spark, output, READING)

    def process_batch(batch: MicroBatch) -> None:
        batch.write(table, batch.rows.filter("is_new"))

    # A duplicate makes the aggregation re-emit its measurement, but with a later batch timestamp.
    readings = with_batch_timestamp(
        stream_readings(spark, source, *READING_COLUMNS), "batch_time"
    )
    stream = deduplicate_measurements(
        readings, expr("min(batch_time) = max(batch_time) AS is_new")
    )
    return foreach_batch(stream, process_batch, checkpoint, table.read, mode="update")
