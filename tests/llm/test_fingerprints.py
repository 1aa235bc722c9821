"""Tests that Order MinHash matches its definition and detects edits a bag of words would miss."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from gaugeflow.llm.fingerprints import (
    fingerprint_to_hex,
    fingerprint_similarity,
    with_fingerprint,
)
from tests.feeds import get_physical_plan
from tests.llm.plain import documents, generate_words

WORDS = generate_words(1, 2000)


def compute_similarity_to_first(spark, texts, **kwargs):
    pairs_df = documents(spark, texts).withColumn("first", lit(texts[0]))
    fingerprints_df = with_fingerprint(
        with_fingerprint(pairs_df, **kwargs), text="first", output="own", **kwargs
    )
    return [
        row[0]
        for row in fingerprints_df.select(
            fingerprint_similarity("fingerprint", "own")
        ).collect()
    ]


def test_each_slot_hashes_lowest_ranked_kmers_in_text_order(spark):
    words = random.Random(11).choices("abcd", k=60)
    occurrences, kmer_rows = Counter(), []
    for position, kmer in enumerate(zip(words, words[1:])):
        occurrences[kmer] += 1
        kmer_rows.append((position, *kmer, occurrences[kmer]))
    kmers = (
        spark.createDataFrame(kmer_rows, "place int, a string, b string, n int")
        .selectExpr(
            "place",
            "xxhash64(a, b) AS kmer",
            "hash(bigint(hash(xxhash64(a, b))), n) AS rank",
        )
        .collect()
    )
    slot_rows = []
    for slot in range(16):
        min_kmers = sorted(
            kmers, key=lambda row: (row.rank - (slot * 2**28 - 2**31) - 1) % 2**32
        )[:3]
        slot_rows.append((slot, [row.kmer for row in sorted(min_kmers)]))
    expected_df = spark.createDataFrame(
        slot_rows, "slot int, kmers array<long>"
    ).select(F.hash("slot", "kmers"))
    actual = with_fingerprint(
        documents(spark, [" ".join(words)]), tuple_length=3, slots=16
    ).first()
    assert actual.fingerprint == [row[0] for row in expected_df.collect()]


def test_similarity_decreases_with_more_edits(spark):
    variants = [
        [w if n % step else "x" + w for n, w in enumerate(WORDS)]
        for step in (50, 10, 4, 1)
    ]
    self_similarity, *similarities = compute_similarity_to_first(
        spark, [" ".join(words) for words in (WORDS, *variants)], slots=256
    )
    assert self_similarity == 1 and similarities == sorted(
        set(similarities), reverse=True
    )
    assert similarities[0] > 0.7 and similarities[-1] == 0


def test_similarity_is_sensitive_to_order_and_repetition(spark):
    texts = [WORDS, WORDS[1000:] + WORDS[:1000], WORDS * 3]
    _, swapped, repeated = compute_similarity_to_first(
        spark, list(map(" ".join, texts)), slots=256
    )
    assert 0.35 < swapped < 0.65 and repeated < 0.35


def test_character_kmers_handle_text_without_spaces(spark):
    text = "".join(WORDS[:100])
    assert (
        compute_similarity_to_first(
            spark, [text, text + "!"], unit="character", kmer_length=5
        )[1]
        > 0.9
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    texts = [
        (None, None),
        (1, ""),
        (1, " \n"),
        (2, "one"),
        (2, "one"),
        (3, "two"),
        (4, "la " * 100_000),
    ]
    docs = documents(spark, texts).withColumn("fingerprint", lit("clash"))
    hex_df = with_fingerprint(docs).select(fingerprint_to_hex("fingerprint"))
    fingerprints = [row[0] for row in hex_df.collect()]
    assert all(re.fullmatch("[0-9A-F]{512}", value) for value in fingerprints)
    assert [fingerprints.index(value) for value in fingerprints] == [
        0,
        0,
        0,
        3,
        3,
        5,
        6,
    ]
    assert not re.search("Exchange|Python|Arrow", get_physical_plan(hex_df))
    assert with_fingerprint(documents(spark, [])).collect() == []
