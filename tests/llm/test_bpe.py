"""Tests that chunked BPE encoding matches the tokenizer's IDs and decodes to the original text."""

from __future__ import annotations

import hashlib
import random
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from gaugeflow.llm import bpe, queries
from gaugeflow.llm.batches import flatten_bytes
from gaugeflow.llm.tokens import WordCache, WordEncoder
from tests.llm.plain import documents, generate_prose

# Text fragments chosen to exercise tokenizer edge cases.
TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x00\x85\xa0\u2003\u3000,.!'#éΣİß中😀",
    "  ",
    "'ll",
    "e\u0301",
    "the",
    "The",
    "12",
]
TEXT_FRAGMENTS += ["<|endoftext|>", " internationalization", "<|startoftext|>"]


def generate_edge_case_texts(count: int, length: int) -> list[str]:
    rng = random.Random(7)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(length)))
        for _ in range(count)
    ]


def pack_token_ids(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("which", ["byte_tokenizer", "word_tokenizer"])
def test_word_encoder_matches_tokenizer(request, which):
    encoder = WordEncoder(
        Path(request.getfixturevalue(which)).read_text(encoding="utf-8")
    )
    texts = generate_edge_case_texts(2000, 12)
    ids, offsets = encoder.encode(*flatten_bytes(pa.array(texts)))
    for text, (start, end) in zip(texts, pairwise(offsets)):
        assert (
            ids[start:end].tolist()
            == encoder.tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_encoding_with_reused_chunks_matches_tokenizer(
    spark, byte_tokenizer, no_broadcasts
):
    passage = generate_prose(1, 40)
    affixes = generate_edge_case_texts(30, 400)
    rows = list(enumerate(affixes[n] + passage + affixes[n - 1] for n in range(30)))
    rows += [
        (30, None),
        (31, ""),
        (32, generate_prose(2, 4000).replace(" ", "")),
        (33, " " * 5000 + "a" * 5000),
    ]
    rows += [(None, passage), rows[0], (1, "Another text under a used id.")]
    docs = documents(spark, rows).withColumns({"ids": lit("clash"), "key": lit(1)})
    encoded_df = bpe.encode(docs, byte_tokenizer, chunk_bytes=48)
    actual = bpe.decode(encoded_df, byte_tokenizer).collect()
    tokenizer = Tokenizer.from_file(byte_tokenizer)
    assert len(actual) == len(rows)
    for row in actual:
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids
        assert (row.ids, row.n_tokens, row.decoded) == (
            pack_token_ids(ids),
            len(ids),
            row.text or "",
        )
        if row.doc_id is not None and passage in (row.text or ""):
            assert row.n_reused_bytes > 0.8 * len(passage)


def test_decoding_arbitrary_ids_matches_tokenizer(spark, byte_tokenizer):
    rng = random.Random(8)
    tokenizer = Tokenizer.from_file(byte_tokenizer)
    id_lists = [
        [
            rng.choice([rng.randrange(256), rng.randrange(50257), 50256, 60000])
            for _ in range(9)
        ]
        for _ in range(200)
    ]
    ids_df = spark.createDataFrame(
        [*((pack_token_ids(ids),) for ids in id_lists), (None,)], "ids binary"
    )
    decoded = [row.decoded for row in bpe.decode(ids_df, byte_tokenizer).collect()]
    assert decoded == [
        *(tokenizer.decode(ids, skip_special_tokens=False) for ids in id_lists),
        "",
    ]


def test_encode_accepts_empty_input_and_rejects_lossy_tokenizer(
    spark, byte_tokenizer, word_tokenizer
):
    assert bpe.encode(documents(spark, []), byte_tokenizer).collect() == []
    with pytest.raises(ValueError, match="lossless"):
        bpe.encode(documents(spark, []), word_tokenizer)


def test_round_trip_query_returns_expected_hashes(spark, corpus_dir, byte_tokenizer):
    texts = dict(queries.texts(spark, corpus_dir).collect())
    encodings = Tokenizer.from_file(byte_tokenizer).encode_batch_fast(
        list(texts.values()), add_special_tokens=False
    )
    expected = {
        (
            doc_id,
            len(encoding.ids),
            hashlib.sha256(pack_token_ids(encoding.ids)).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for (doc_id, text), encoding in zip(texts.items(), encodings)
    }
    assert {
        row[:4] for row in queries.bpe_round_trip(spark, corpus_dir).collect()
    } == expected


@pytest.mark.parametrize("slots, largest_id", [(1, 255), (7, 50_000), (4096, 200_000)])
def test_cache_returns_correct_ids_despite_collisions(slots, largest_id):
    def encode(word: bytes) -> bytes:
        return np.array([largest_id - byte for byte in word.strip()], "<u4").tobytes()

    rng = random.Random(5)
    cache = WordCache(largest_id, slots)
    vocabulary = [
        char * length
        for char in (b"\0", b"a", b" ")
        for length in (*range(30), 256, 300)
    ]
    vocabulary += [
        b" " * length + char for char in (b"a", b"b") for length in range(20, 27)
    ]
    for count in [0, 1, *[60] * 20]:
        words = rng.choices(vocabulary, k=count)
        actual = cache.ids_of(pa.array(words, pa.large_binary()), encode)
        assert actual.to_pylist() == list(map(encode, words))


def test_cache_hit_skips_encoding():
    cache = WordCache(255)
    words = pa.array([b"one", b" two"], pa.large_binary())
    initial_ids = cache.ids_of(words, lambda word: len(word).to_bytes(4, "little"))
    assert cache.ids_of(words, lambda word: pytest.fail("encoded again")) == initial_ids
