"""Tests that texts are sent to Python workers once, in small batches, to limit executor memory."""

from __future__ import annotations

import pyarrow.compute as pc
from pyspark.sql.functions import col, format_string, repeat

import corpus_pipeline
from gaugeflow.llm import batches
from gaugeflow.llm.near_duplicates import find_near_duplicates
from gaugeflow.llm.queries import training_pieces
from gaugeflow.llm.repeated_spans import remove_repeated_spans
from tests.compare import assert_same_rows
from tests.llm.plain import documents


def test_filter_on_computed_columns_evaluates_udf_once(spark):
    rows_processed = spark.sparkContext.accumulator(0)

    def compute_lengths(texts):
        rows_processed.add(len(texts))
        return [pc.utf8_length(texts)]

    docs = documents(spark, [(1, "a"), (2, "bb"), (3, "ccc")])
    rows = (
        batches.with_computed_columns(docs, compute_lengths, "n long", col("text"))
        .filter("n > 1")
        .collect()
    )
    assert sorted(map(tuple, rows)) == [(2, "bb", 2), (3, "ccc", 3)]
    assert rows_processed.value == 3


def test_dropping_emptied_documents_does_not_duplicate_udf_in_plan(spark):
    rows = [(1, "One text."), (2, "Another text.")]
    result_df = corpus_pipeline.cut_repeated_passages(spark, documents(spark, rows), "")
    assert (
        result_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )
    assert_same_rows(result_df, rows)


def test_corpus_operators_receive_size_bounded_batches(
    spark, monkeypatch, word_tokenizer
):
    original_slices = batches._slices
    max_bytes = 2 * batches.SLICE_BYTES
    within_limit, over_limit = (spark.sparkContext.accumulator(0) for _ in range(2))

    def slices_spy(texts, *args):
        (over_limit if texts.nbytes > max_bytes else within_limit).add(len(texts))
        return original_slices(texts, *args)

    monkeypatch.setattr(batches, "_slices", slices_spy)
    text_col = repeat(format_string("%040d ", "id"), 20).alias("text")
    docs = spark.range(4000, numPartitions=1).select(
        col("id").alias("doc_id"), text_col
    )
    for passes, operator in enumerate(
        (find_near_duplicates, remove_repeated_spans, training_pieces), 1
    ):
        operator(docs)
        assert (within_limit.value, over_limit.value) == (4000 * passes, 0)
