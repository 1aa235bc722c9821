"""Joins on doc_id return the same rows at any broadcast threshold and shuffle few documents."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import expr

from gaugeflow.llm import tables
from tests.compare import assert_same_rows

IDS = [*range(-70, 200), 3, 4, None, 2**63 - 1, -(2**63), 5 << 33]
LOOKUP_IDS = [*range(-69, 300, 3), -(2**63), 5 << 33]


@pytest.mark.parametrize("bound", [-1, 16, 64, 2**20])
def test_join_results_are_independent_of_broadcast_threshold(spark, configure, bound):
    configure(tables.MAX_BROADCAST_BYTES, bound)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    docs = spark.createDataFrame([("mine", i) for i in IDS], "text string, doc_id long")
    notes = spark.createDataFrame(
        [(i, str(i)) for i in [*LOOKUP_IDS, None]], "doc_id long, note string"
    )

    expected = [("mine", i, str(i) if i in LOOKUP_IDS else None) for i in IDS]
    assert_same_rows(tables.join_annotation(docs, notes, "found"), expected)
    assert_same_rows(
        tables.join_on_doc_id(docs, notes, 8), [(i, t, n) for t, i, n in expected if n]
    )
    assert_same_rows(
        tables.anti_join_on_doc_id(docs, notes),
        [(t, i) for t, i, n in expected if not n],
    )


@pytest.mark.parametrize("numbering", ["id", "id * 4096", "xxhash64(id)"])
def test_bloom_filter_excludes_most_documents_when_ids_exceed_broadcast_threshold(
    spark, configure, numbering
):
    configure(tables.MAX_BROADCAST_BYTES, 10_000 * tables.ID_BYTES // 4)
    docs = spark.range(100_000).withColumn("doc_id", expr(numbering))
    candidates_df, unmatched_df = tables.split_by_bloom_filter(
        docs, docs.filter("id % 10 = 0")
    )
    assert unmatched_df.filter("id % 10 = 0").isEmpty()
    assert 100_000 - candidates_df.count() == unmatched_df.count() > 75_000
