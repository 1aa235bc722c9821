"""Batch and streaming word count jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.operators import words
from gaugeflow.schemas import TEXT_LINE, schema_to_ddl
from gaugeflow.sinks.tables import AppendTable, UpsertTable
from gaugeflow.sources.files import Source, stream_rows, read_lines
from gaugeflow.streaming.batch import MicroBatch
from gaugeflow.streaming.job import StreamJob, foreach_batch, process_in_order, to_sink


def count_words(spark: SparkSession, source: Source) -> DataFrame:
    """Count the occurrences of each word in a directory of text files."""
    return words.word_counts(read_lines(spark, source))


def count_words_live(
    spark: SparkSession, source: Source, output: str, checkpoint: str
) -> StreamJob:
    """Emit each word's running count at every occurrence."""
    sink = AppendTable(spark, output, "seq bigint, pos int, word string, n bigint")
    stream = words.tokenize(stream_rows(spark, source, TEXT_LINE).select("seq", "line"))
    return process_in_order(
        stream, words.running_word_counts, sink, checkpoint, cache=True
    )


def keep_word_totals(
    spark: SparkSession, source: Source, output: str, checkpoint: str
) -> StreamJob:
    """Maintain a table of word totals, upserting only the counts that change in each batch."""
    sink = UpsertTable(
        spark, output, "word string, n bigint, last_seq bigint", ["word"]
    )
    stream = words.word_totals(stream_rows(spark, source, TEXT_LINE))
    return to_sink(stream, sink, checkpoint, mode="update")


def rank_words(
    spark: SparkSession,
    source: Source,
    output: str,
    checkpoint: str,
    size_s: int = 15,
    places: int = 10,
) -> StreamJob:
    """Rank the top ``places`` words by frequency in each ``arrived_at`` window.

    Late data is never dropped, so any word's rank can still rise. All counts are kept in the
    checkpoint, and each batch upserts new rankings for the windows it affects.
    """
    keys = ["window_start", "word"]
    schema = "window_start timestamp, place int, word string, n bigint"
    sink = UpsertTable(spark, output, schema, ["window_start", "place"])

    def merge_counts(partial_counts: DataFrame) -> DataFrame:
        return partial_counts.groupBy(*keys).agg(F.sum("n").alias("n"))

    def process_batch(batch: MicroBatch) -> None:
        batch_counts = batch.share(words.window_word_counts(batch.rows, size_s))
        state = batch.state("counts", schema_to_ddl(batch_counts), keys, merge_counts)
        previous_counts = state.read(
            before=batch.id, matching=batch_counts.select("window_start")
        )
        batch.write(state, batch_counts)
        batch.write(
            sink,
            words.top_words(
                merge_counts(batch_counts.unionByName(previous_counts)), places
            ),
        )

    stream = stream_rows(spark, source, TEXT_LINE).select("arrived_at", "line")
    return foreach_batch(stream, process_batch, checkpoint, sink.read)
