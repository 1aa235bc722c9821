"""Deduplicate passages across a corpus using sliding spans of sentences.

Every short run of consecutive sentences is hashed. Only hashes and ids are shuffled to find the
first document containing each span. Documents that contain a later occurrence are then rewritten.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import lru_cache
from itertools import accumulate, chain, pairwise

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, lit, when

from gaugeflow.llm import batches
from gaugeflow.llm.expressions import sanitize_text, temp_column_name
from gaugeflow.llm.tables import Workspace, join_annotation
from gaugeflow.storage import materialize

_REMOVAL_FIELDS = (
    "removed_spans array<struct<start long, end long>>, n_removed_chars long"
)

# A sentence ends at a line break or at terminal punctuation followed by whitespace.
_CLOSING_PUNCTUATION_PATTERN = r"""["'”’»)\]]*"""
_SENTENCE_PATTERN = re.compile(
    rf"(?=\S)(?:[^.!?。！？\n]+|[.!?](?!{_CLOSING_PUNCTUATION_PATTERN}(?:\s|$)))*(?:[.!?。！？]{_CLOSING_PUNCTUATION_PATTERN})?"
)
# Approximate characters per word for scripts written without spaces: first Han and kana, then
# Thai, Lao, Tibetan, Myanmar and Khmer.
_UNSPACED_SCRIPTS = {
    "\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U000323af": 2,
    "\u0e00-\u109f\u1780-\u17ff": 5,
}
_UNSPACED_PATTERN = re.compile(f"[{''.join(_UNSPACED_SCRIPTS)}]")
# A unit is a word, or a single character of an unspaced script.
_UNIT_PATTERN = re.compile(rf"[^\s{''.join(_UNSPACED_SCRIPTS)}]+|\S")


@dataclass(frozen=True)
class SpanSize:
    """Minimum span sizes for treating a match as a duplicate rather than a coincidence.

    A sentence run qualifies with at least ``sentences`` sentences and ``min_words`` words, which
    excludes "Yes. No. Yes." A run of ``ample_words`` words qualifies regardless of sentence count.

    A passage embedded in a sentence matches only part of that sentence. Where sentences are long
    enough for runs to miss it, windows of ``ample_words`` words are also used as spans. Any passage
    of twice that length then contains a span shared by all its copies, wherever they start and end,
    provided their line breaks match.

    In scripts without spaces, runs and windows also qualify by character count: one word equals two
    characters in Chinese and Japanese, and five in Thai and similar scripts.
    """

    sentences: int = 3
    min_words: int = 20
    ample_words: int = 25

    def __post_init__(self) -> None:
        if min(self.sentences, self.min_words, self.ample_words) < 1:
            raise ValueError("all sizes must be at least 1")

    def runs(self, boundaries: list[int]) -> set[tuple[int, int]]:
        """Return the shortest qualifying run starting at, and ending at, each sentence boundary.

        ``boundaries`` holds the word offset of each sentence, followed by the total word count.
        Runs are returned as word ranges.
        """
        ranges = set()
        for index, offset in enumerate(boundaries):
            end = max(
                index + self.sentences, bisect_left(boundaries, offset + self.min_words)
            )
            end = min(end, bisect_left(boundaries, offset + self.ample_words))
            if end < len(boundaries):
                ranges.add((offset, boundaries[end]))
            start = min(
                index - self.sentences,
                bisect_right(boundaries, offset - self.min_words) - 1,
            )
            start = max(start, bisect_right(boundaries, offset - self.ample_words) - 1)
            if start >= 0:
                ranges.add((boundaries[start], offset))
        return ranges

    def windows(
        self, words: list[str], boundaries: list[int], runs: set[tuple[int, int]]
    ) -> set[tuple[int, int]]:
        """Return a window for each passage of ``2 * ample_words`` words with no run strictly inside.

        The window starts at the first sentence that begins in the passage's first half, falling
        back to the word with the minimum hash in that half. Both choices depend only on the
        passage, so all copies select the same window.
        """
        length, window_starts = self.ample_words, []
        min_end_by_start = dict(sorted(runs, reverse=True))
        for sentence_start, sentence_end in pairwise(boundaries):
            if sentence_end - sentence_start >= length:
                window_starts += (
                    sentence_start + i
                    for i in _iter_minimizers(
                        words[sentence_start:sentence_end], length
                    )
                )
            earliest_start = max(sentence_start, sentence_end - length + 1)
            if (
                min_end_by_start.get(sentence_end, len(words))
                >= earliest_start + 2 * length
            ):
                window_starts.append(sentence_end)
        return {
            (start, start + length)
            for start in window_starts
            if start + length <= len(words)
        }

    def ranges(self, sentences: list[list[str]]) -> set[tuple[int, int]]:
        """Return all runs and windows, given the words of each sentence."""
        boundaries = [0, *accumulate(map(len, sentences))]
        runs = self.runs(boundaries)
        return runs | self.windows(
            list(chain.from_iterable(sentences)), boundaries, runs
        )


def remove_repeated_spans(docs: DataFrame, size: SpanSize = SpanSize()) -> DataFrame:
    """Remove duplicate spans from ``text``, keeping the first occurrence of each.

    Spans are compared by their words, ignoring whitespace. The first occurrence is the earliest in
    the document with the smallest ``doc_id``. Adds ``removed_spans`` (``start`` and exclusive
    ``end`` in code points of the original text) and ``n_removed_chars``.

    All rows are returned, and fully duplicated documents get an empty text. Texts without
    duplicates, including nulls, are unchanged. Rows with a null id are excluded from matching and
    pass through unchanged. Rows that share an id are not deduplicated against each other.
    """

    def compute_span_keys(texts: pa.Array):
        doc_indices, keys, is_repeated = [], [], []
        for doc_index, text in enumerate(texts.to_pylist()):
            counts = Counter(key for key, _, _ in _iter_spans(text, size))
            doc_indices += [doc_index] * len(counts)
            keys += counts
            is_repeated += [count > 1 for count in counts.values()]
        return doc_indices, keys, is_repeated

    def deduplicate_batch(texts: pa.Array, duplicate_keys: pa.Array):
        new_texts = []
        removed_spans = []
        n_removed_chars = []
        for text, keys in zip(texts.to_pylist(), duplicate_keys.to_pylist()):
            ranges = [] if keys is None else _find_duplicate_ranges(text, size, keys)
            new_texts.append(_remove_ranges(text, ranges) if ranges else None)
            removed_spans.append(ranges)
            n_removed_chars.append(len(text) - len(new_texts[-1]) if ranges else 0)
        return new_texts, removed_spans, n_removed_chars

    spark = docs.sparkSession
    with Workspace(
        spark, "repeated-spans"
    ) as workspace, batches.limit_arrow_batch_size(spark):
        docs_with_id = docs.filter(col("doc_id").isNotNull())
        spans = workspace.store(
            batches.flat_map_documents(
                docs_with_id, compute_span_keys, "key binary, recurs boolean"
            )
        )
        span_stats = spans.groupBy("key").agg(
            F.min("doc_id").alias("first"), F.count("*").alias("n")
        )
        duplicates = spans.join(
            workspace.store(span_stats.filter("n > 1")), "key"
        ).filter("doc_id > first")
        # A document with only intra-document duplicates gets an annotation with no keys.
        annotated_df = duplicates.select("doc_id", "key").union(
            spans.filter("recurs").select("doc_id", lit(None))
        )
        keys_by_doc = annotated_df.groupBy("doc_id").agg(
            collect_set("key").alias("note")
        )
        keys_by_doc = materialize(keys_by_doc, "span-notes")

    keys_col = temp_column_name()
    new_text_col = temp_column_name()
    output_schema = f"{new_text_col} string, {_REMOVAL_FIELDS}"
    input_text = when(col(keys_col).isNotNull(), sanitize_text()).otherwise("")
    annotated_df = join_annotation(docs, keys_by_doc, keys_col)
    result_df = batches.with_computed_columns(
        annotated_df, deduplicate_batch, output_schema, input_text, col(keys_col)
    )
    return result_df.withColumn("text", coalesce(new_text_col, "text")).drop(
        keys_col, new_text_col
    )


def _iter_spans(text: str, size: SpanSize) -> Iterator[tuple[bytes, int, int]]:
    """Yield each span's hash key and unit range, in text order."""
    sentences = _SENTENCE_PATTERN.findall(text)
    sentence_units = [sentence.split() for sentence in sentences]
    units, ranges = list(chain.from_iterable(sentence_units)), size.ranges(
        sentence_units
    )
    if _UNSPACED_PATTERN.search(text):
        unit_offsets = [
            0,
            *accumulate(len(_UNIT_PATTERN.findall(word)) for word in units),
        ]
        ranges = {(unit_offsets[start], unit_offsets[end]) for start, end in ranges}
        sentence_units = list(map(_UNIT_PATTERN.findall, sentences))
        units = list(chain.from_iterable(sentence_units))
        ranges.update(_iter_character_ranges(sentence_units, size))
    for start, end in sorted(ranges):
        yield xxhash.xxh3_128_digest(" ".join(units[start:end]).encode()), start, end


def _iter_character_ranges(
    sentences: list[list[str]], size: SpanSize
) -> Iterator[tuple[int, int]]:
    """Yield the runs and windows that contain an unspaced script, with sizes scaled for it."""
    for script, chars_per_word in _UNSPACED_SCRIPTS.items():
        matches = map(re.compile(f"[{script}]").match, chain.from_iterable(sentences))
        prefix_sums = [0, *accumulate(map(bool, matches))]
        if prefix_sums[-1]:
            min_units = chars_per_word * size.min_words
            ample_units = chars_per_word * size.ample_words
            ranges = replace(size, min_words=min_units, ample_words=ample_units).ranges(
                sentences
            )
            yield from (
                (start, end)
                for start, end in ranges
                if prefix_sums[start] < prefix_sums[end]
            )


def _iter_minimizers(words: list[str], length: int) -> Iterator[int]:
    """Yield the distinct indices of the leftmost minimum-hash word in each ``length``-word window."""
    hashes = [xxhash.xxh32_intdigest(word.encode()) for word in words]
    min_index = -1
    for first, last in enumerate(range(length - 1, len(hashes))):
        if min_index < first or hashes[last] < hashes[min_index]:
            min_index = min(range(first, last + 1), key=hashes.__getitem__)
            yield min_index


def _find_duplicate_ranges(
    text: str, size: SpanSize, duplicate_keys: Iterable[bytes]
) -> list[tuple[int, int]]:
    """Return merged code point ranges of spans seen in other documents or earlier in this one."""
    seen, merged_ranges = set(duplicate_keys), []
    for key, start, end in _iter_spans(text, size):
        if key not in seen:
            seen.add(key)
        elif merged_ranges and start <= merged_ranges[-1][1]:
            merged_ranges[-1] = (merged_ranges[-1][0], max(merged_ranges[-1][1], end))
        else:
            merged_ranges.append((start, end))
    return _to_code_point_ranges(text, merged_ranges)


def _to_code_point_ranges(
    text: str, unit_ranges: list[tuple[int, int]]
) -> list[tuple[int, int]]:
    """Convert sorted unit ranges to code point ranges in the text."""
    sentences = list(_SENTENCE_PATTERN.finditer(text))
    split_units = _UNIT_PATTERN.findall if _UNSPACED_PATTERN.search(text) else str.split
    boundaries = [
        0,
        *accumulate(len(split_units(sentence[0])) for sentence in sentences),
    ]

    @lru_cache(1)
    def get_unit_spans(sentence_index: int) -> list[tuple[int, int]]:
        return [
            unit.span()
            for unit in _UNIT_PATTERN.finditer(text, *sentences[sentence_index].span())
        ]

    def locate_unit(unit_index: int) -> tuple[int, int]:
        sentence_index = bisect_right(boundaries, unit_index) - 1
        return get_unit_spans(sentence_index)[unit_index - boundaries[sentence_index]]

    return [
        (locate_unit(start)[0], locate_unit(end - 1)[1]) for start, end in unit_ranges
    ]


def _remove_ranges(text: str, ranges: list[tuple[int, int]]) -> str:
    """Remove the ranges, joining the rest with a newline if the gap contained one, else a space."""
    parts, prev_end = [], 0
    starts = [0, *(end for _, end in ranges)]
    ends = [*(start for start, _ in ranges), len(text)]
    for start, end in zip(starts, ends):
        segment = text[start:end].lstrip()
        if segment:
            start = end - len(segment)
            if parts:
                parts.append("\n" if "\n" in text[prev_end:start] else " ")
            parts.append(segment.rstrip())
            prev_end = start + len(parts[-1])
    return "".join(parts)
