"""Span deduplication removes repeats and preserves first occurrences and all other text."""

from __future__ import annotations

import random

from pyspark.sql.functions import lit

from gaugeflow.llm import queries
from gaugeflow.llm.repeated_spans import SpanSize, remove_repeated_spans
from tests.compare import assert_same_rows
from tests.llm.plain import documents, generate_prose, generate_words

PASSAGE = generate_prose(1, 6)
A, B, C, D = (generate_prose(seed, 2) for seed in range(2, 6))


def run_span_removal(spark, texts, size=SpanSize()):
    return (
        remove_repeated_spans(documents(spark, texts), size).orderBy("doc_id").collect()
    )


def test_three_sentence_spans_match_brute_force(spark, no_broadcasts):
    rng = random.Random(6)
    pool = [generate_prose(seed, 1, 4) for seed in range(7)]
    corpus = [rng.choices(pool, k=rng.randint(0, 12)) for _ in range(60)]
    seen, expected = set(), []
    for sentences in corpus:
        removed = set()
        for start in range(len(sentences) - 2):
            span = tuple(sentences[start : start + 3])
            removed.update(range(start, start + 3) if span in seen else ())
            seen.add(span)
        expected.append(
            " ".join(s for index, s in enumerate(sentences) if index not in removed)
        )
    rows = run_span_removal(
        spark, map(" ".join, corpus), SpanSize(sentences=3, min_words=1, ample_words=99)
    )
    assert [row.text for row in rows] == expected


def test_removes_whole_passages_regardless_of_sentence_structure(spark):
    run_on = generate_prose(7, 1, 55)
    uneven = f"Oh. {generate_prose(8, 1, 50)} Yes. No."
    filler = generate_prose(9, 8000)
    cases = [
        (f"{PASSAGE} {run_on} {uneven}", f"{PASSAGE} {run_on} {uneven}"),
        (f"{A}\n{PASSAGE.replace(' ', '  ')} {B}", f"{A}\n{B}"),
        (f"{C} {run_on} {D}", f"{C} {D}"),
        (f"{uneven} {filler}", filler),
        (PASSAGE, ""),
        (f"{generate_prose(10, 4)}\n" * 3, generate_prose(10, 4)),
        *[(" Yes. No. Yes.\n", " Yes. No. Yes.\n")] * 2,
        (None, None),
        ("", ""),
    ]
    rows = run_span_removal(spark, [text for text, _ in cases])
    assert [row.text for row in rows] == [text for _, text in cases]
    assert [tuple(span) for span in rows[2].removed_spans] == [
        (len(C) + 1, len(C) + 1 + len(run_on))
    ]
    assert rows[2].n_removed_chars == len(run_on) + 1


def test_detects_embedded_passages_regardless_of_sentence_boundaries(spark):
    def embed_passage(seed, passage):
        return f"{generate_prose(seed, 1, 3 + seed % 7)[:-1]} {passage} {generate_prose(-seed, 1)}"

    passages = [
        f"{generate_prose(n, 1, n)} {generate_prose(99 + n, 1, 51 - n)}"
        for n in range(1, 51)
    ]
    texts = [embed_passage(1000 + n, passage) for n, passage in enumerate(passages * 2)]
    rows = run_span_removal(spark, texts)
    assert [row.text for row in rows[:50]] == texts[:50]
    for row, text, passage in zip(rows[50:], texts[50:], passages):
        (span,) = row.removed_spans
        assert text[span.start : span.end] in passage
        assert len(text.split()) - len(row.text.split()) >= 25


def test_detects_repeats_of_at_least_fifty_words_at_any_offset(spark):
    rng = random.Random(11)
    originals = []
    duplicates = []
    for seed in range(0, 900, 3):
        period_prob = rng.choice([0, 0.02, 0.05, 0.1, 0.4])
        words = [
            word + "." * (rng.random() < period_prob)
            for word in generate_words(seed, 300)
        ]
        start = rng.randrange(100)
        passage = words[start : start + rng.choice([50, 51, 72, 200])]
        prefix, suffix = (generate_words(seed + n, rng.randrange(40)) for n in (1, 2))
        originals.append(" ".join(words))
        duplicates.append((prefix, passage, suffix))
    rows = run_span_removal(
        spark, [*originals, *(" ".join(sum(parts, [])) for parts in duplicates)]
    )
    assert [row.text for row in rows[: len(originals)]] == originals
    for row, (prefix, passage, suffix) in zip(rows[len(originals) :], duplicates):
        remaining = row.text.split()
        assert len(row.removed_spans) == 1
        assert (
            remaining[: len(prefix)] == prefix
            and remaining[len(remaining) - len(suffix) :] == suffix
        )
        assert len(remaining) - len(prefix) - len(suffix) <= min(
            len(passage) - 20, 2 * 30
        )


def test_offsets_count_code_points_in_scripts_without_spaces(spark):
    passage = "一二三。四五😀六！七八九？"
    rows = run_span_removal(
        spark, [passage, f"甲乙。{passage}丙丁。"], SpanSize(min_words=1)
    )
    assert [tuple(span) for span in rows[1].removed_spans] == [(3, 3 + len(passage))]


def test_removes_passages_without_spaces_at_default_span_size(spark):
    rng = random.Random(12)

    def generate_han_text(num_sentences, length):
        # Synthetic sentences of random Han characters.
        sentences = (
            rng.choices(range(0x4E00, 0x9FA5), k=length) for _ in range(num_sentences)
        )
        return "".join(
            "".join(map(chr, code_points)) + "。" for code_points in sentences
        )

    passages = [
        *(generate_han_text(count, 15) for count in range(3, 20)),
        generate_han_text(1, 60),
    ]
    contexts = [(generate_han_text(1, 9), generate_han_text(1, 9)) for _ in passages]
    duplicates = [
        prefix + passage + suffix
        for passage, (prefix, suffix) in zip(passages, contexts)
    ]
    short_text = generate_han_text(3, 4)
    clause = generate_han_text(1, 100)[:-1]
    embedded = [
        generate_han_text(1, length)[:-1] + clause + generate_han_text(1, 30)
        for length in (7, 20)
    ]
    rows = run_span_removal(
        spark, [*passages, short_text, short_text, *duplicates, *embedded]
    )
    assert sum(row.n_removed_chars > 0 for row in rows) == len(duplicates) + 1
    assert [row.text for row in rows[:-2]] == [
        *passages,
        short_text,
        short_text,
        *map(" ".join, contexts),
    ]
    (span,) = rows[-1].removed_spans
    assert embedded[1][span.start : span.end] in clause


def test_handles_null_ids_duplicate_ids_and_column_name_collisions(spark):
    docs = documents(
        spark, [(1, PASSAGE), (1, PASSAGE), (2, PASSAGE), (2, A), (None, PASSAGE)]
    )
    docs = docs.withColumns({"key": lit(7), "removed_spans": lit("clash")})
    result = remove_repeated_spans(docs).select("doc_id", "text", "key")
    expected = [(1, PASSAGE), (1, PASSAGE), (2, ""), (2, A), (None, PASSAGE)]
    assert_same_rows(result, [(*row, 7) for row in expected])


def test_empty_input_returns_no_rows(spark):
    assert run_span_removal(spark, []) == []


def test_query_empties_later_duplicates_of_long_documents(spark, corpus_dir):
    deduplicated = {
        row.doc_id: row.text
        for row in queries.deduplicated_texts(spark, corpus_dir).collect()
    }
    seen, duplicates = set(), []
    for doc_id, text in sorted(queries.texts(spark, corpus_dir).collect()):
        duplicates += (
            [deduplicated[doc_id]] if text in seen and len(text.split()) > 50 else []
        )
        seen.add(text)
    assert duplicates and not any(duplicates)
