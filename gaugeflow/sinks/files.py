"""Writers for text, CSV and Parquet files, and a console sink."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from gaugeflow.functions.records import CSV_OPTIONS
from gaugeflow.sinks import Sink


def write_lines(lines_df: DataFrame, path: str) -> None:
    """Write the ``line`` column to UTF-8 text files."""
    lines_df.select("line").write.text(path)


def write_partitioned(df: DataFrame, path: str, by: str) -> DataFrame:
    """Write Parquet partitioned on column ``by`` in one pass, and read it back."""
    df.write.partitionBy(by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_single_file(df: DataFrame, path: str) -> DataFrame:
    """Write a small DataFrame as a single Parquet file, and read it back.

    Avoids ``coalesce(1)``, which would also collapse the upstream computation into one task.
    """
    df.repartition(1).write.option("maxRecordsPerFile", 0).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def csv_table_writer(stream_df: DataFrame, path: str, schema: str) -> DataStreamWriter:
    """Build a writer that appends to headerless CSV, mapping columns to ``schema`` by position.

    File sinks are append-only, so Spark refuses to start this writer on an updating aggregate.
    """
    target_schema = StructType.fromDDL(schema)
    aligned_df = stream_df.toDF(*target_schema.names).to(target_schema)
    return (
        aligned_df.writeStream.outputMode("append")
        .format("csv")
        .options(path=path, **CSV_OPTIONS)
    )


@dataclass(frozen=True)
class ConsoleSink(Sink):
    """Prints the first rows of each batch with an optional label, for monitoring a job."""

    label: str = ""
    rows_shown: int = 20

    def write(self, df: DataFrame, batch_id: int) -> None:
        display_df = (
            df.select(lit(self.label).alias("label"), "*") if self.label else df
        )
        # show() stops early, but a stateful query must materialize the entire batch.
        display_df.persist().count()
        try:
            display_df.show(self.rows_shown, truncate=False)
        finally:
            display_df.unpersist()
