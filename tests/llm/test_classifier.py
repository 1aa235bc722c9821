"""Tests for the quality classifier, evaluated on held-out rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from gaugeflow.llm import queries
from gaugeflow.llm.classifier import (
    dual_coordinate_descent,
    score_quality,
    train_quality_model,
)
from tests.llm.plain import documents, generate_prose, generate_words

LABELS_SCHEMA = "doc_id long, label int"


def made_up_text(number: int) -> str:
    """Generate prose for even numbers and one of three kinds of low-quality text for odd ones."""
    words = generate_words(number, 40)
    low_quality_texts = [
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join(words[:1] * 40),
    ]
    return (
        low_quality_texts[number // 2 % 3] if number % 2 else generate_prose(number, 4)
    )


def test_dual_coordinate_descent_maximizes_margin():
    points = [(np.array([0]), np.array([x])) for x in (-3.0, -0.5, 0.5, 2.0)]
    weights, bias = dual_coordinate_descent(
        points, np.array([-1, -1, 1, 1]), 100, tolerance=1e-6, max_sweeps=500
    )
    assert (weights[0], bias) == pytest.approx((2, 0), abs=1e-4)


def test_scores_unseen_and_edge_case_rows(spark, no_broadcasts):
    edge_cases = [
        (None, made_up_text(0)),
        (500, None),
        (501, ""),
        (2, made_up_text(2)),
        (502, generate_prose(9, 9000)),
    ]
    docs = documents(spark, [*map(made_up_text, range(300)), *edge_cases])
    docs = docs.withColumns({"label": lit("clash"), "score": lit("clash")})
    labels = [(n, 1 - n % 2) for n in range(200)] + [
        (0, 1),
        (4, 0),
        (6, None),
        (None, 1),
        (999, 0),
        (500, 0),
    ]
    model = train_quality_model(
        docs, spark.createDataFrame(labels, LABELS_SCHEMA), max_fit_rows=150
    )
    rows = score_quality(docs, model).collect()
    assert len(rows) == 305 and all(0 <= row.score <= 1 for row in rows)
    predictions = {row.doc_id: row.predicted for row in rows}
    assert [predictions[n] for n in (*range(200, 300), None)] == [1, 0] * 50 + [1]
    assert len({row.score for row in rows if not row.text}) == 1


@pytest.mark.parametrize(
    ("texts", "labels", "score"), [([], [], 0.5), (["a", "b"], [(0, 1), (1, 1)], 0.75)]
)
def test_falls_back_to_prior_when_a_class_is_missing(spark, texts, labels, score):
    model = train_quality_model(
        documents(spark, texts), spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    assert score_quality(
        documents(spark, ["any text"]), model
    ).first().score == pytest.approx(score)


def test_query_is_accurate_on_held_out_labels(spark, corpus_dir):
    scores_df = queries.quality_scores(spark, corpus_dir).filter("held_out")
    rows = scores_df.join(
        queries.table(spark, corpus_dir, "labels"), "doc_id"
    ).collect()
    for label in (0, 1):
        assert (
            np.mean([row.predicted == label for row in rows if row.quality == label])
            >= 0.9
        )
