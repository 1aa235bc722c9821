"""Word count operators. Case, punctuation and Unicode form are not normalized."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    lit,
    posexplode,
    row_number,
    struct,
    transform,
)

from gaugeflow.functions.clocks import timestamp_window_start
from gaugeflow.functions.text import split_tokens
from gaugeflow.plans.folds import row_count
from gaugeflow.plans.scan import Scanner, running

_SKETCH_MERGERS = 1024


def word_records(line: Column) -> Column:
    """Split a line into an array of (position, word, 1) structs."""
    return transform(
        split_tokens(line, " "), lambda word, pos: struct(pos, word, lit(1))
    )


def tokenize(lines: DataFrame) -> DataFrame:
    """Explode ``line`` into one row per space-separated token, with ``pos`` and ``word``."""
    tokens = posexplode(split_tokens(col("line"), " ")).alias("pos", "word")
    return lines.select("*", tokens).drop("line")


def word_counts(lines: DataFrame) -> DataFrame:
    """Count the occurrences of each word."""
    return tokenize(lines).groupBy("word").agg(count("*").alias("n"))


def word_totals(lines: DataFrame) -> DataFrame:
    """Return each word's count and the ``seq`` of the last line that contains it."""
    by_word = tokenize(lines).groupBy("word")
    return by_word.agg(count("*").alias("n"), F.max("seq").alias("last_seq"))


def running_word_counts(tokens: DataFrame, *, scan: Scanner = running) -> DataFrame:
    """Compute a running count per word for each row of ``tokenize`` output."""
    return scan(
        tokens.select("seq", "pos", "word"), ["word"], ["seq", "pos"], n=row_count()
    )


def window_word_counts(lines: DataFrame, size_s: int = 15) -> DataFrame:
    """Count the occurrences of each non-empty word per ``arrived_at`` window."""
    words = tokenize(
        lines.select(timestamp_window_start(size_s).alias("window_start"), "line")
    )
    return (
        words.filter("word != ''")
        .groupBy("window_start", "word")
        .agg(count("*").alias("n"))
    )


def top_words(counts: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` most frequent words per window, breaking ties in ascending byte order.

    Spark applies the limit in every task before the shuffle, so no task sorts a whole window.
    """
    rank_window = Window.partitionBy("window_start").orderBy(desc("n"), "word")
    ranked = counts.select(
        "window_start", row_number().over(rank_window).alias("place"), "word", "n"
    )
    return ranked.filter(col("place") <= top_n)


def frequent_words(
    documents: DataFrame, support: float = 0.001, error: float = 0.0001
) -> DataFrame:
    """Return approximate counts for all words with a relative frequency of at least ``support``.

    Each count is accurate to within ``error`` times the number of tokens, so false positives with
    a frequency as low as ``support - 2 * error`` are possible. Tasks shuffle fixed-size sketches
    instead of full vocabularies, and a two-stage merge avoids a single-task bottleneck.
    """
    if not 0 < error < support / 2:
        raise ValueError("error must be positive and below half the share")
    # A frequent-items sketch tracking k items has an error below 3 / k of its input size.
    max_items_tracked = math.ceil(3 / error)
    k = math.ceil(1 / (support - 2 * error))
    words = documents.selectExpr(
        f"spark_partition_id() % {_SKETCH_MERGERS} AS merger",
        r"explode(split(replace(replace(text, '\n', ' '), '\r', ' '), ' ')) AS word",
    ).filter("word != ''")
    sketches = words.groupBy("merger").agg(
        expr(f"approx_top_k_accumulate(word, {max_items_tracked}) AS sketch"),
        expr("count(*) AS tokens"),
    )
    # Combining zero sketches fails, so group by a constant: empty input then has no groups.
    merged = sketches.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        expr("sum(tokens) tokens"),
    )
    top_k = merged.selectExpr("tokens", f"inline(approx_top_k_estimate(sketch, {k}))")
    frequent = top_k.filter(col("count") >= col("tokens") * (support - error))
    return frequent.selectExpr("item AS word", "count AS n")
