"""Intermediate tables on shared storage, and joins that minimize shuffling of document text.

Skewed joins in this package run between materialized tables, with no aggregate directly below
them in the plan. That plan shape lets adaptive query execution split a hot key across many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    getbit,
    lit,
    pmod,
    shiftright,
    xxhash64,
)
from pyspark.sql.types import StringType

from gaugeflow.llm.expressions import temp_column_name
from gaugeflow.storage import create_temp_dir

MAX_BROADCAST_BYTES = "spark.gaugeflow.maxBroadcastBytes"
ID_BYTES = 8

_DEFAULT_BROADCAST_BYTES = 32 * 2**20
# Each bitmap slot stores its index and a 64-bit word.
_SLOT_BYTES = 16


class Workspace:
    """A temporary directory for tables that survive executor loss, deleted on context exit."""

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self._folder = create_temp_dir(spark, purpose)
        self._tables = 0

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *_) -> None:
        temp_dir = getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(self._folder)
        temp_dir.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
            temp_dir, True
        )

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet and read it back, truncating its lineage."""
        self._tables += 1
        path = f"{self._folder}/{self._tables}"
        # The columns are mostly hashes, which do not benefit from dictionary encoding.
        df.write.option("parquet.enable.dictionary", "false").parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, row_bytes: Column | int) -> DataFrame:
    """Add a broadcast hint to a materialized table if it is small; otherwise its joins shuffle."""
    return broadcast(df) if is_small(df, row_bytes) else df


def is_small(df: DataFrame, row_bytes: Column | int) -> bool:
    """Return whether a materialized table's measured size is within the broadcast threshold."""
    return (df.agg(F.sum(lit(row_bytes))).first()[0] or 0) <= _get_broadcast_threshold(
        df
    )


def join_on_doc_id(
    docs: DataFrame, lookup: DataFrame, row_bytes: Column | int
) -> DataFrame:
    """Inner join documents with a materialized lookup table on ``doc_id``."""
    if is_small(lookup, row_bytes):
        return docs.join(broadcast(lookup), "doc_id")
    candidates, _ = split_by_bloom_filter(docs, lookup)
    return candidates.join(lookup, "doc_id")


def anti_join_on_doc_id(docs: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is null or absent from a materialized lookup table."""
    join_key = temp_column_name()
    ids = lookup.select(col("doc_id").alias(join_key))
    join_condition = col("doc_id") == col(join_key)
    if is_small(ids, ID_BYTES):
        return docs.join(broadcast(ids), join_condition, "left_anti")
    candidates, unmatched = split_by_bloom_filter(docs, lookup)
    return unmatched.union(candidates.join(ids, join_condition, "left_anti"))


def join_annotation(
    docs: DataFrame, annotations: DataFrame, output_col: str, on: str = "doc_id"
) -> DataFrame:
    """Left join a materialized table on the key ``on``, adding its ``note`` as ``output_col``."""
    join_key = temp_column_name()
    candidates, unmatched = split_by_bloom_filter(docs, annotations, on)
    annotations = annotations.select(
        col(on).alias(join_key), col("note").alias(output_col)
    )
    annotated = candidates.join(annotations, col(on) == col(join_key), "left").drop(
        join_key
    )
    return unmatched.withColumn(output_col, lit(None)).union(annotated)


def split_by_bloom_filter(
    docs: DataFrame, lookup: DataFrame, on: str = "doc_id"
) -> tuple[DataFrame, DataFrame]:
    """Split documents into possible matches and definite non-matches on the join key ``on``.

    The materialized lookup table's keys (integers or strings) are hashed into a bitmap that fits
    the broadcast threshold at any cardinality, so no text is shuffled. Each block of 64 consecutive
    integers shares one word. A fuller bitmap yields more false positives, which add work to a join
    but never change its result.
    """
    num_slots = _get_broadcast_threshold(lookup) // _SLOT_BYTES
    if num_slots < 1:
        return docs, docs.limit(0)
    is_string_key = isinstance(lookup.schema[on].dataType, StringType)
    numeric_key = (
        xxhash64(col(on).cast("string")) if is_string_key else col(on).cast("long")
    )
    block_hash = xxhash64(shiftright(numeric_key, 6))
    slot_index = pmod(block_hash, lit(num_slots))
    bit_index = (
        numeric_key.bitwiseXOR(shiftright(block_hash, 58)).bitwiseAND(63).cast("int")
    )

    slot_col = temp_column_name()
    word_col = temp_column_name()
    bit_mask = call_function("shiftleft", lit(1).cast("long"), bit_index)
    bitmap = lookup.groupBy(slot_index.alias(slot_col)).agg(
        bit_or(bit_mask).alias(word_col)
    )
    is_set = (slot_index == col(slot_col)) & (getbit(word_col, bit_index) == 1)
    bitmap = broadcast(bitmap)
    return docs.join(bitmap, is_set, "left_semi"), docs.join(
        bitmap, is_set, "left_anti"
    )


def _get_broadcast_threshold(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(MAX_BROADCAST_BYTES, str(_DEFAULT_BROADCAST_BYTES))
    )
