"""Split, route and union feeds, for both batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    col,
    concat,
    explode,
    inline,
    lit,
    struct,
    transform,
    when,
)

from gaugeflow.functions.temperature import HIGH_LIMIT, HIGH_WARNING, LOW_LIMIT, band
from gaugeflow.functions.text import split_tokens, utf16_length


def line_branches(lines: DataFrame, prefix: str) -> DataFrame:
    """Fan out each line to three outputs in one pass, tagged by ``branch``.

    ``length`` gives its length in UTF-16 code units, ``field`` each comma-separated field with its
    position, and ``prefix`` the whole line if it starts with ``prefix``.
    """

    def make_row(branch: str, pos=0, value=None, length=None) -> Column:
        fields = struct(lit(branch), lit(pos), lit(value), lit(length))
        return fields.cast(
            "struct<branch: string, pos: int, value: string, length: int>"
        )

    line = col("line")
    branch_rows = concat(
        array(make_row("length", length=utf16_length(line))),
        transform(
            split_tokens(line, ","), lambda field, pos: make_row("field", pos, field)
        ),
        when(line.startswith(prefix), array(make_row("prefix", value=line))).otherwise(
            array()
        ),
    )
    return lines.select("seq", inline(branch_rows)).select(
        "branch", "seq", "pos", "value", "length"
    )


def with_band(
    readings: DataFrame, low: float = LOW_LIMIT, high: float = HIGH_LIMIT
) -> DataFrame:
    """Add each reading's ``band``: ``high``, ``mid`` or ``low``."""
    return readings.withColumn("band", band(col("temperature"), low, high))


def with_status(banded: DataFrame) -> DataFrame:
    """Add ``status`` and ``warning_temperature``, which is null outside the high band."""
    is_high = col("band") == "high"
    return banded.select(
        "*",
        when(is_high, HIGH_WARNING).otherwise("normal").alias("status"),
        when(is_high, col("temperature")).alias("warning_temperature"),
    )


def select_labels(
    df: DataFrame, labels: Column, selections: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Emit each row once per ``selection`` that matches any of its labels, in one pass."""
    match_exprs = [
        when(arrays_overlap(labels, lit(list(selected_labels))), name)
        for name, selected_labels in selections.items()
    ]
    exploded = df.select(explode(array(*match_exprs)).alias("selection"), "*")
    return exploded.filter("selection IS NOT NULL")


def union_feeds(feeds: Mapping[str, DataFrame], tag: str) -> DataFrame:
    """Union feeds, tagging rows with the feed name. Keeps duplicates; missing columns are null."""
    tagged = [df.select(lit(name).alias(tag), "*") for name, df in feeds.items()]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged)
