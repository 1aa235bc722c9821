"""Column expressions shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    size,
    transform,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(col_name: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 with replacement characters."""
    return coalesce(make_valid_utf8(col(col_name).cast("string")), lit(""))


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to a 64-bit integer."""
    return col("doc_id").cast("long").alias("doc_id")


def extract_words(text: Column) -> Column:
    """Split text into non-empty words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def hash_ngrams(items: Column, ngram_size: int) -> Column:
    """Return a 64-bit hash of each n-gram in ``items``. Bind ``items`` with ``let`` first."""
    first_items = F.slice(items, 1, greatest(size(items) - (ngram_size - 1), lit(0)))
    # Inside a lambda, slice() would copy the whole array for every window.
    return transform(
        first_items,
        lambda first, start: xxhash64(
            first, *(items[start + i] for i in range(1, ngram_size))
        ),
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body``.

    A named column does not guarantee this: the optimizer may inline its expression into the lambda
    of an array function, which then re-evaluates it for every element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def flatten_struct(df: DataFrame, col_name: str) -> DataFrame:
    """Flatten a struct column into top-level columns, overwriting any with the same names."""
    fields = df.schema[col_name].dataType.names
    return df.withColumns({field: col(col_name)[field] for field in fields}).drop(
        col_name
    )


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add the fields of an expensive struct as columns, evaluated once even if filters follow."""
    temp_col = temp_column_name()
    return flatten_struct(
        df.withColumn(temp_col, explode(array(struct_expr))), temp_col
    )
