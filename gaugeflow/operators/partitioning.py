"""Assign rows to a fixed number of parallel outputs.

A slot is a column, not a Spark partition: every task writes its own share of every slot, so the
number of slots does not limit a job's parallelism.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from gaugeflow.plans.folds import row_count
from gaugeflow.plans.scan import running


def assign_slots_by_key(df: DataFrame, key: Column | str, slots: int) -> DataFrame:
    """Assign ``slot`` by hashing ``key``, so equal keys get the same slot in every run."""
    return _with_slot(df, xxhash64(key), slots)


def assign_slots_randomly(
    df: DataFrame, slots: int, seed: int = 0, id_col: str = "seq"
) -> DataFrame:
    """Assign ``slot`` uniformly by hashing the seed and unique ID, so retries are deterministic."""
    return _with_slot(df, xxhash64(lit(seed), id_col), slots)


def assign_slots_round_robin(
    df: DataFrame, slots: int, id_col: str = "seq"
) -> DataFrame:
    """Assign ``slot`` round-robin in unique ID order. Slot sizes differ by at most one row."""
    return _with_slot(
        running(df, [], [id_col], slot=row_count()), col("slot") - 1, slots
    )


def _with_slot(df: DataFrame, value: Column, slots: int) -> DataFrame:
    if slots < 1:
        raise ValueError(f"slots must be at least 1, not {slots}")
    return df.withColumn("slot", pmod(value, lit(slots)).cast("int"))
