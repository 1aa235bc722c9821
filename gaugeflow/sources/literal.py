"""Create DataFrames from small in-memory collections."""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gaugeflow.schemas import MEASUREMENT


def from_rows(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame with the rows embedded in its plan, so reads need no Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = pa.array(list(rows), pa.struct(to_arrow_schema(spark_schema)))
    return spark.createDataFrame(pa.Table.from_struct_array(records), spark_schema)


def from_records(
    spark: SparkSession, records: Iterable[tuple], schema: str = MEASUREMENT
) -> DataFrame:
    """Create a DataFrame from records, adding each one's 1-based position as ``seq``."""
    numbered_records = ((seq, *record) for seq, record in enumerate(records, 1))
    return from_rows(spark, numbered_records, f"seq bigint, {schema}")


def from_values(spark: SparkSession, values: Iterable, data_type: str) -> DataFrame:
    """Create a DataFrame of ``seq`` (1-based position) and ``value`` (SQL type ``data_type``)."""
    return from_records(spark, ((value,) for value in values), f"value {data_type}")


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.sql(
        f"SELECT absent.* FROM (SELECT CAST(NULL AS struct<{schema}>) absent) LIMIT 0"
    )
