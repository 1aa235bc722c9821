"""Line-level quality filtering: remove non-prose lines, then reject documents that lose too much.

All metrics are computed per row with array expressions, so no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from gaugeflow.llm.expressions import (
    WORD_PATTERN,
    let,
    sanitize_text,
    hash_ngrams,
    with_struct_fields,
    extract_words,
)

LineRule = Callable[[Column], Column]

REPEAT_WINDOW_WORDS = 8

_SYMBOL_PATTERN = "[#*$%&|<>]"
_SENTENCE_END_PATTERN = r"""[.!?…]["'”’»)\]]*+(?:\s|$)|[。！？।؟]"""
_NOISE_PATTERN = "[#*$%&<>{}~^!?]"
_MENU_SEPARATOR_PATTERN = r"[|»›•·>](?=\s)"
# Link and button labels, and phrases from legal and technical notices.
_MENU_LABEL_PATTERN = (
    r"(?i)^\W*+(?:home|menu|log ?in|sign (?:in|up)|register|search|share|print|next|previous"
    r"|read more|back to top|skip to (?:main )?content|contact us|about us)\W*+$"
)
_NOTICE_PATTERN = (
    r"all rights reserved|privacy policy|cookie policy|terms of (?:use|service)|uses? cookies"
    r"|enable javascript|subscribe to our|lorem ipsum"
)
# Longer lines are treated as paragraphs that only mention a notice phrase.
_MAX_NOTICE_CHARS = 200
# Shorter lines, such as "Yes.", repeat in ordinary prose and are not deduplicated.
_MIN_REPEATED_LINE_CHARS = 24


def bad_punctuation(line: Column) -> Column:
    """Flag lines with no sentence terminator, or whose symbol count exceeds both 2 and 10% of the line."""
    is_noisy = regexp_count(line, lit(_NOISE_PATTERN)) > greatest(
        length(line) / 10, lit(2)
    )
    return ~line.rlike(_SENTENCE_END_PATTERN) | is_noisy


def navigation(line: Column) -> Column:
    """Flag lines that consist of short delimited entries or a single menu label."""
    separator_count = regexp_count(line, lit(_MENU_SEPARATOR_PATTERN))
    return (separator_count > greatest(length(line) / 30, lit(1))) | line.rlike(
        _MENU_LABEL_PATTERN
    )


def boilerplate(line: Column) -> Column:
    """Flag lines that are short legal or technical notices."""
    return (length(line) <= _MAX_NOTICE_CHARS) & line.rlike(f"(?i){_NOTICE_PATTERN}")


LINE_RULES: Mapping[str, LineRule] = {
    "navigation": navigation,
    "boilerplate": boilerplate,
    "punctuation": bad_punctuation,
}


def apply_quality_rules(
    docs: DataFrame,
    *,
    line_rules: Mapping[str, LineRule] = LINE_RULES,
    max_lost_share: float = 0.5,
    min_words: int = 20,
    max_repeat_percent: int = 30,
) -> DataFrame:
    """Add cleaned text, quality metrics and pass/fail flags to each document.

    A line is removed if it matches any of ``line_rules``, or if it duplicates an earlier line and
    meets a minimum length. Lines without words are retained, so clean text is returned unchanged.

    - ``clean_text``; ``line_faults``, the names of the rules that removed lines; ``lost_share``,
      the fraction of line characters removed.
    - Computed on the original text: ``n_words``; ``word_chars``; ``n_symbols``; ``n_dup_lines``,
      the number of lines that contain a word and duplicate an earlier line; ``n_repeat_words``,
      the number of words covered by 8-grams that occur more than once.
    - ``base_failed``: too few words, or too many of them in repeated 8-grams.
    - ``kept``: not ``base_failed``, and ``lost_share`` is at most ``max_lost_share``.

    Null text is treated as empty and rejected. Rows are evaluated independently, so ids may be null
    or duplicated. Runtime is O(n log n) in the text length.
    """

    def compute_metrics(text: Column) -> Column:
        return struct(
            let(extract_words(text), _compute_word_statistics).alias("words"),
            let(_evaluate_line_rules(text, line_rules), _compute_line_statistics).alias(
                "lines"
            ),
            regexp_count(text, lit(_SYMBOL_PATTERN)).cast("long").alias("n_symbols"),
        )

    def apply_thresholds(metrics: Column) -> Column:
        word_stats = metrics["words"]
        line_stats = metrics["lines"]
        base_failed = (word_stats["n_words"] < min_words) | (
            100 * word_stats["n_repeat_words"]
            > max_repeat_percent * word_stats["n_words"]
        )
        return struct(
            word_stats["n_words"].alias("n_words"),
            word_stats["word_chars"].alias("word_chars"),
            metrics["n_symbols"].alias("n_symbols"),
            line_stats["n_dup_lines"].alias("n_dup_lines"),
            word_stats["n_repeat_words"].alias("n_repeat_words"),
            base_failed.alias("base_failed"),
            (~base_failed & (line_stats["lost_share"] <= max_lost_share)).alias("kept"),
            *(
                line_stats[name].alias(name)
                for name in ("lost_share", "line_faults", "clean_text")
            ),
        )

    return with_struct_fields(
        docs, let(let(sanitize_text(), compute_metrics), apply_thresholds)
    )


def _total(numbers: Column) -> Column:
    return aggregate(numbers, lit(0).cast("long"), lambda acc, x: acc + x)


def _sort_with_positions(items: Column) -> Column:
    """Return (``item``, ``place``) structs sorted by value, then by original position."""
    return sort_array(
        transform(
            items,
            lambda item, position: struct(item.alias("item"), position.alias("place")),
        )
    )


def _equals_entry(entries: Column, entry: Column, index: Column) -> Column:
    return get(entries, index)["item"].eqNullSafe(entry["item"])


def _compute_word_statistics(words: Column) -> Column:
    return struct(
        size(words).cast("long").alias("n_words"),
        length(concat_ws("", words)).cast("long").alias("word_chars"),
        let(hash_ngrams(words, REPEAT_WINDOW_WORDS), _count_repeated_words).alias(
            "n_repeat_words"
        ),
    )


def _count_repeated_words(windows: Column) -> Column:
    def find_repeated_starts(entries: Column) -> Column:
        repeated = F.filter(
            entries,
            lambda entry, i: (
                _equals_entry(entries, entry, i - 1)
                | _equals_entry(entries, entry, i + 1)
            ),
        )
        return sort_array(repeated["place"])

    def count_covered_words(starts: Column) -> Column:
        width = lit(REPEAT_WINDOW_WORDS)
        return _total(
            transform(starts, lambda start, i: least(get(starts, i + 1) - start, width))
        )

    has_repeats = size(array_distinct(windows)) < size(windows)
    starts = let(_sort_with_positions(windows), find_repeated_starts)
    return when(has_repeats, let(starts, count_covered_words)).otherwise(0)


def _evaluate_line_rules(text: Column, rules: Mapping[str, LineRule]) -> Column:
    """Return ``place``, ``line``, ``is_copy`` and ``fault`` (null if retained) per line, in order."""

    def evaluate_line(entry: Column, is_duplicate: Column) -> Column:
        line = entry["item"]
        has_word = line.rlike(WORD_PATTERN)
        violation = when(~has_word, lit(None).cast("string"))
        for name, rule in rules.items():
            violation = violation.when(rule(line), name)
        violation = violation.when(
            is_duplicate & (length(line) >= _MIN_REPEATED_LINE_CHARS), "repeated"
        )
        return struct(
            entry["place"].alias("place"),
            line.alias("line"),
            (is_duplicate & has_word).alias("is_copy"),
            violation.alias("fault"),
        )

    def evaluate_lines(entries: Column) -> Column:
        return transform(
            entries,
            lambda entry, i: evaluate_line(entry, _equals_entry(entries, entry, i - 1)),
        )

    return sort_array(let(_sort_with_positions(split(text, "\n")), evaluate_lines))


def _compute_line_statistics(lines: Column) -> Column:
    def count_chars(entries: Column) -> Column:
        return _total(transform(entries, lambda entry: length(entry["line"])))

    valid_lines = F.filter(lines, lambda entry: entry["fault"].isNull())
    rejected_lines = F.filter(lines, lambda entry: entry["fault"].isNotNull())
    return struct(
        size(F.filter(lines, lambda entry: entry["is_copy"]))
        .cast("long")
        .alias("n_dup_lines"),
        (count_chars(rejected_lines) / greatest(count_chars(lines), lit(1))).alias(
            "lost_share"
        ),
        array_distinct(rejected_lines["fault"]).alias("line_faults"),
        array_join(valid_lines["line"], "\n").alias("clean_text"),
    )
