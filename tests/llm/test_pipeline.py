"""Tests that each corpus pipeline stage processes the output of the previous stage."""

from __future__ import annotations

import numpy as np
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from gaugeflow.storage import materialize
from tests.compare import assert_same_rows
from tests.llm.plain import documents, generate_prose

CLEAN, OWN, OTHER = (generate_prose(seed, 20) for seed in range(3))
PASSAGE = generate_prose(3, 6)
# The credential and the spam text are synthetic test data.
SECRET_TEMPLATE = 'Set token = "{}" first.'
ROWS = [
    (1, f"{CLEAN}\n{PASSAGE}"),
    (1, f"{CLEAN}\n{PASSAGE}"),
    (2, f"Home | News | Sport | Mail\n{CLEAN} Changed.\n{PASSAGE}"),
    (3, f"{OWN} {PASSAGE}"),
    (4, f"{OTHER} {SECRET_TEMPLATE.format('0123456789abcdef' * 2)}"),
    (5, PASSAGE),
    (6, "BUY!!! " * 40),
    (7, None),
    (8, ""),
    (None, OWN),
]


def test_each_stage_produces_expected_output(spark, word_tokenizer):
    extra_columns = {
        "n_chars": lit(None).cast("long"),
        "kept": lit("mine"),
        "row": lit(1),
    }
    docs = input_df = documents(spark, ROWS).withColumns(extra_columns)
    doc_ids_by_stage = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, ""), name)
        assert docs.dtypes == input_df.dtypes
        doc_ids_by_stage.append(sorted(row.doc_id or 0 for row in docs.collect()))
    assert doc_ids_by_stage == [
        [0, 1, 1, 2, 3, 4, 5],
        [0, 1, 3, 4, 5],
        [0, 1, 3, 4],
        [0, 1, 3, 4],
    ]
    expected = {
        1: ROWS[0][1],
        3: OWN,
        4: f"{OTHER} {SECRET_TEMPLATE.format('[SECRET]')}",
        None: OWN,
    }
    assert_same_rows(
        docs,
        [(doc_id, text, len(text), "mine", 1) for doc_id, text in expected.items()],
    )

    tokenizer = Tokenizer.from_file(word_tokenizer)
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, "").collect()
    assert {row.doc_id: np.frombuffer(row.ids, "<u4").tolist() for row in pieces} == {
        doc_id: [*tokenizer.encode(text).ids, 1] for doc_id, text in expected.items()
    }


def test_returns_no_rows_when_all_documents_are_filtered_out(
    spark, tmp_path, word_tokenizer
):
    documents(spark, [None, "Too short."]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
