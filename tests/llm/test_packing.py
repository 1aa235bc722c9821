"""Tests that sequence packing preserves all tokens, leaves no gaps and wastes little capacity."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when
from tokenizers import Tokenizer

from gaugeflow.llm import queries
from gaugeflow.llm.packing import (
    PackingConfig,
    assemble_sequences,
    best_fit_decreasing,
    pack,
    pack_documents,
)
from tests.llm.plain import documents, generate_prose


def get_fill_levels(rows, capacity):
    fill_levels = Counter()
    for row in sorted(rows, key=lambda row: (row.offset, row.length or 0)):
        assert row.offset == fill_levels[row.sequence_id]
        fill_levels[row.sequence_id] += row.length or 0
    assert max(fill_levels.values()) <= capacity
    return fill_levels


def test_best_fit_assigns_items_to_tightest_bin():
    bin_ids, offsets, fill_levels = best_fit_decreasing(np.array([1, 7, 4, 4, 3]), 10)
    assert (bin_ids.tolist(), offsets.tolist(), fill_levels.tolist()) == (
        [1, 0, 1, 1, 0],
        [8, 0, 0, 4, 7],
        [10, 9],
    )
    with pytest.raises(ValueError, match="between 0 and 10"):
        best_fit_decreasing(np.array([11]), 10)


def test_packed_sequences_preserve_all_document_tokens(spark, word_tokenizer):
    rows = [
        (0, generate_prose(1, 3000)),
        (1, None),
        (2, ""),
        (3, "a " * 63),
        (4, "a " * 64),
    ]
    rows += [(5, "Twice."), (5, "Twice."), (None, "No id.")]
    docs = documents(spark, rows).withColumn("length", lit("clash"))
    packed_df = pack_documents(
        docs, word_tokenizer, end_id=1, bins=PackingConfig(capacity=64)
    )
    pieces = packed_df.collect()
    get_fill_levels(pieces, 64)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(packed_df).collect()
    }
    actual = Counter(
        (p.doc_id, p.piece, p.start, *sequences[p.sequence_id][p.offset :][: p.length])
        for p in pieces
    )
    tokenizer = Tokenizer.from_file(word_tokenizer)
    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update(
            (doc_id, i // 64, i, *ids[i : i + 64]) for i in range(0, len(ids), 64)
        )
    assert actual == expected


def test_merges_underfilled_bins_hierarchically_across_partitions(spark):
    rng = random.Random(5)
    lengths = [rng.randint(1, 12) for _ in range(60)] + [None, 0]
    pieces_df = spark.createDataFrame(
        enumerate(lengths), "bin long, length long"
    ).repartition(20)
    rows = pack(
        pieces_df.withColumn("offset", lit("clash")),
        PackingConfig(capacity=200, fan_in=3),
    ).collect()
    assert sorted(row.bin for row in rows) == list(range(len(lengths)))
    assert len(get_fill_levels(rows, 200)) <= sum(filter(None, lengths)) // 200 + 2


@pytest.mark.parametrize(("early", "late"), [(2100, 1996), (1996, 2100)])
def test_packs_pieces_from_both_ends_of_large_partition_together(spark, early, late):
    length = when(col("id") < 100_000, early).otherwise(late)
    pieces_df = spark.range(0, 200_000, 1, 1).withColumns(
        {"length": length, "pad": lit("x" * 100)}
    )
    rows = pack(pieces_df).drop("pad").collect()
    assert sorted(row.id for row in rows) == list(range(200_000))
    assert len(get_fill_levels(rows, 4096)) == 100_000


def test_bins_beyond_max_open_retain_their_pieces(spark):
    pieces_df = spark.range(0, 40, 1, 4).withColumn("length", lit(6))
    assert (
        len(
            get_fill_levels(
                pack(pieces_df, PackingConfig(capacity=10, max_open=2)).collect(), 10
            )
        )
        == 40
    )


def test_empty_input_returns_no_sequences(spark, word_tokenizer):
    assert (
        pack_documents(documents(spark, []), word_tokenizer, end_id=1).collect() == []
    )


def test_query_produces_near_optimal_sequence_count(spark, corpus_dir, word_tokenizer):
    rows = queries.packed_pieces(spark, corpus_dir).collect()
    fill_levels = get_fill_levels(rows, 4096)
    assert len(fill_levels) <= math.ceil(sum(fill_levels.values()) / 4096) + 1
    texts = dict(queries.texts(spark, corpus_dir).collect())
    tokenizer = Tokenizer.from_file(word_tokenizer)
    encodings = tokenizer.encode_batch_fast(
        list(texts.values()), add_special_tokens=False
    )
    ids = {
        doc_id: np.array([*encoding.ids, 1], "<u4")
        for doc_id, encoding in zip(texts, encodings)
    }
    assert sum(fill_levels.values()) == sum(map(len, ids.values()))
    assert all(
        zlib.crc32(ids[row.doc_id][row.start :][:4096]) == row.ids_crc32 for row in rows
    )
