"""Tests that near-duplicate groups match a brute-force pairwise comparison."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import lit

from gaugeflow.llm import near_duplicates, queries
from gaugeflow.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.plain import documents, generate_words, find_near_duplicate_groups

TRIGRAM_SIMILARITY = SimilarityConfig(shingle_words=3, threshold=0.85)


def apply_random_edits(words, rng, num_edits, choices=1000):
    words = list(words)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"w{rng.randrange(choices)}"
    return words


def test_groups_match_brute_force_across_cluster_shapes(spark, no_broadcasts):
    rng = random.Random(3)
    base = generate_words(1, 150)
    chain = [generate_words(2, 120)]
    shared_prefix = generate_words(3, 30)
    for _ in range(40):
        chain.append(apply_random_edits(chain[-1], rng, 2))
    long_doc = generate_words(4, 30_000)
    word_lists = [
        *(
            apply_random_edits(base, rng, rng.randint(1, 6), choices=3)[
                : rng.randint(125, 150)
            ]
            for _ in range(120)
        ),
        *chain,
        *(shared_prefix + generate_words(seed, seed % 7) for seed in range(100, 140)),
        *(generate_words(5, count) for count in (102, 87, 74)),
        *(generate_words(6, count) for count in (102, 86)),
        *[base] * 50,
        long_doc,
        apply_random_edits(long_doc, rng, 500),
    ]
    texts = [
        *map(" ".join, word_lists),
        "A b",
        "a\tB ",
        "a",
        "É",
        "é",
        None,
        None,
        "",
        " \n",
    ]
    rng.shuffle(texts)
    docs = documents(spark, texts).withColumns(
        {"size": lit("x"), "component_id": lit(-1)}
    )
    expected = find_near_duplicate_groups(dict(enumerate(texts)), 3, 85)
    assert_same_rows(find_near_duplicates(docs, TRIGRAM_SIMILARITY), expected)


def test_large_near_duplicate_group_requires_few_comparisons(spark, monkeypatch):
    pair_counts = []
    original_verified = near_duplicates._verified

    def verified_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verified(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_verified", verified_spy)
    rng = random.Random(4)
    base = generate_words(7, 150)
    texts = [" ".join(apply_random_edits(base, rng, i % 8)) for i in range(400)]
    assert_same_rows(
        find_near_duplicates(documents(spark, texts)),
        find_near_duplicate_groups(dict(enumerate(texts)), 5, 80),
    )
    assert sum(pair_counts) < 3 * len(texts)


def test_handles_null_and_duplicate_ids(spark):
    rows = [(1, "a"), (1, "a"), (2, "b"), (3, "a"), (3, "b"), (None, "a"), (4, None)]
    assert_same_rows(
        drop_near_duplicates(documents(spark, rows)), [(1, "a"), (None, "a"), (4, None)]
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_sketch_overlap_is_derived_from_false_negative_probability():
    assert TRIGRAM_SIMILARITY.sketch_overlap == 37
    assert SimilarityConfig(threshold=1).sketch_overlap == 64
    with pytest.raises(ValueError, match="too small"):
        SimilarityConfig(threshold=0.1, sketch_size=16)


def test_query_matches_reference_sql(spark, corpus_dir):
    groups_df = queries.near_duplicate_groups(spark, corpus_dir)
    assert_matches_sql(groups_df, queries.NEAR_DUPLICATE_GROUPS_SQL, corpus_dir)
