"""Tests for line-level quality rules and text statistics. The low-quality lines are synthetic."""

from __future__ import annotations

import random
import re

from pyspark.sql.functions import avg, expr, lit

from gaugeflow.llm import queries
from gaugeflow.llm.quality_rules import apply_quality_rules
from tests.compare import assert_matches_sql
from tests.feeds import get_physical_plan
from tests.llm.plain import documents, generate_prose

PROSE = generate_prose(1, 12)
MORE = generate_prose(2, 12)
STATS_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def test_removes_failing_lines_and_rejects_documents_that_lose_too_much_text(spark):
    invalid_line = "x" * len(PROSE)
    cases = [
        (f"{PROSE}\n\n  \nYes.\nYes.\n{MORE} untidy end\n", None, [], True),
        (
            f"Home | News | Sport | Contact.\n{PROSE}\nRead more.",
            PROSE,
            ["navigation"],
            True,
        ),
        (
            f"{PROSE}\nWe use cookies.\nBUY!!! NOW!!! $$$",
            PROSE,
            ["boilerplate", "punctuation"],
            True,
        ),
        (f"{PROSE} See our privacy policy.", None, [], True),
        (
            f"A line that comes twice here.\n{PROSE}\nA line that comes twice here.",
            f"A line that comes twice here.\n{PROSE}",
            ["repeated"],
            True,
        ),
        (f"{PROSE}\n{invalid_line}", PROSE, ["punctuation"], True),
        (f"{PROSE}\n{invalid_line}x", PROSE, ["punctuation"], False),
        (generate_prose(3, 1, 20), None, [], True),
        (generate_prose(3, 1, 19), None, [], False),
        ("", "", [], False),
        (None, "", [], False),
    ]
    rows = (
        apply_quality_rules(documents(spark, [case[0] for case in cases]))
        .orderBy("doc_id")
        .collect()
    )
    for row, (text, clean_text, failed_rules, should_keep) in zip(
        rows, cases, strict=True
    ):
        assert (row.clean_text, row.line_faults, row.kept) == (
            text if clean_text is None else clean_text,
            failed_rules,
            should_keep,
        )


def test_edge_case_text_statistics_match_reference_sql(spark, tmp_path):
    rng = random.Random(9)
    fragments = [
        "a ",
        "a ",
        "a ",
        "a ",
        "b\n",
        "\n",
        " \n",
        "😀#\x0b",
        "<é>\xa0",
        "\r\n",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(150)]
    texts += [
        None,
        "",
        "a " * 8,
        "a " * 9,
        "word\n" * 30_000,
        generate_prose(4, 3000) * 2,
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    stats_df = queries.quality_verdicts(spark, str(tmp_path)).select(*STATS_COLUMNS)
    assert_matches_sql(stats_df, queries.TEXT_STATISTICS_SQL, tmp_path)


def test_custom_rules_handle_edge_case_ids_and_column_name_collisions(spark):
    docs = documents(
        spark, [(None, f"{PROSE}\nP.S."), (1, PROSE), (1, PROSE)]
    ).withColumn("kept", lit("clash"))
    result_df = apply_quality_rules(
        docs, line_rules={"postscript": lambda line: line.startswith("P.S.")}
    )
    assert [(row.clean_text, row.kept) for row in result_df.collect()] == [
        (PROSE, True)
    ] * 3
    assert apply_quality_rules(documents(spark, [])).collect() == []


def test_query_matches_labels_and_reference_sql(spark, corpus_dir):
    result_df = queries.quality_verdicts(spark, corpus_dir)
    assert_matches_sql(
        result_df.select(*STATS_COLUMNS), queries.TEXT_STATISTICS_SQL, corpus_dir
    )
    labeled_df = result_df.filter("n_words >= 20").join(
        queries.table(spark, corpus_dir, "labels"), "doc_id"
    )
    assert labeled_df.agg(avg(expr("int(kept = (quality = 1))"))).first()[0] > 0.98


def test_filter_on_kept_column_does_not_reevaluate_rules(spark, corpus_dir):
    plan = get_physical_plan(
        apply_quality_rules(queries.texts(spark, corpus_dir)).filter("kept")
    )
    assert plan.count("split(") == 1 and not re.search("Exchange|Python|Arrow", plan)
