"""Word count queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.jobs import words
from gaugeflow.operators.words import frequent_words
from gaugeflow.queries import inputs
from gaugeflow.queries.inputs import arrival_window_sql
from gaugeflow.streaming.replay import TableReplay

TOKENS_SQL = """(
    SELECT seq, arrived_at, (generate_subscripts(words, 1) - 1)::INT AS pos, unnest(words) AS word
    FROM (SELECT *, string_split(rtrim(line, ' '), ' ') AS words
          FROM text_lines WHERE NOT regexp_full_match(line, ' +')))"""

WORD_COUNT_SQL = f"SELECT word, count(*) AS n FROM {TOKENS_SQL} GROUP BY word"


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word in a directory of text files."""
    input_dir = inputs.stage_text_files(inputs.table(spark, data_dir, "text_lines"))
    return words.count_words(spark, input_dir)


RUNNING_WORD_COUNT_SQL = f"""
SELECT seq, pos, word, row_number() OVER (PARTITION BY word ORDER BY seq, pos) AS n
FROM {TOKENS_SQL}
"""


def running_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a word's running count each time it occurs in the stream."""
    return TableReplay(inputs.table(spark, data_dir, "text_lines"), "seq").run(
        words.count_words_live
    )


WORD_TOTALS_UPSERT_SQL = f"""
SELECT word, count(*) AS n, max(seq) AS last_seq FROM {TOKENS_SQL} GROUP BY word
"""


def word_totals_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stream and return the final table of word totals."""
    return TableReplay(inputs.table(spark, data_dir, "text_lines"), "seq").run(
        words.keep_word_totals
    )


TOP_WORDS_PER_WINDOW_SQL = f"""
SELECT window_start,
    row_number() OVER (PARTITION BY window_start ORDER BY n DESC, word)::INT AS place, word, n
FROM (SELECT {arrival_window_sql(15)} AS window_start, word, count(*) AS n
      FROM {TOKENS_SQL} WHERE word <> '' GROUP BY ALL)
QUALIFY place <= 10
"""


def top_words_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent words in each 15-second window of the stream."""
    return TableReplay(inputs.table(spark, data_dir, "text_lines"), "seq").run(
        words.rank_words
    )


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate counts for words that make up at least 0.1% of the documents."""
    return frequent_words(inputs.table(spark, data_dir, "documents"))
