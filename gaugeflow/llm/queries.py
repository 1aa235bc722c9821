"""Queries that run the corpus operators with production settings, plus reference SQL.

Each query takes (spark, data_dir) and reads its tables from that directory. Long outputs are reduced
to digests so that runs are easy to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2

from gaugeflow.llm import bpe
from gaugeflow.llm.classifier import score_quality, train_quality_model
from gaugeflow.llm.extraction import extract_main_text, infer_wrappers
from gaugeflow.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from gaugeflow.llm.packing import pack_documents
from gaugeflow.llm.quality_rules import apply_quality_rules
from gaugeflow.llm.repeated_spans import remove_repeated_spans
from gaugeflow.llm.tokens import get_tokenizer_path
from gaugeflow.llm.url_filter import (
    ALLOW,
    BLOCK,
    extract_alias_links,
    filter_urls,
    create_rule_table,
)

PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
BYTE_TOKENIZER = "byte_bpe_50k.json"

_REPARTITION_BYTES_RANGE = range(2 << 20, 256 << 20)

URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of a Parquet table in ``data_dir``.

    A single small file would be read by one task, so it is repartitioned to use all cores.
    """
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    size_bytes = df._jdf.queryExecution().analyzed().stats().sizeInBytes()
    if size_bytes in _REPARTITION_BYTES_RANGE and len(df.inputFiles()) == 1:
        return df.repartition(spark.sparkContext.defaultParallelism, df.columns[0])
    return df


def texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``doc_id`` and ``text`` for all documents."""
    return table(spark, data_dir, "documents").select("doc_id", "text")


def training_pieces(docs: DataFrame) -> DataFrame:
    """Pack documents into 4,096-token sequences and add an ``ids_crc32`` checksum to each chunk."""
    packed_df = pack_documents(
        docs, get_tokenizer_path(PACKING_TOKENIZER), end_id=END_OF_DOCUMENT
    )
    checksum = crc32("ids").alias("ids_crc32")
    return packed_df.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingles have a Jaccard similarity of at least 0.85."""
    return find_near_duplicates(
        texts(spark, data_dir), SimilarityConfig(shingle_words=3, threshold=0.85)
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed 4,096-token sequences."""
    return training_pieces(texts(spark, data_dir)).drop("ids")


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = table(spark, data_dir, "pages")
    return extract_main_text(pages, infer_wrappers(pages)).select(
        "page_id", "url", "text", "n_chars"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality model trained without the 20% ``held_out`` split."""
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    docs = texts(spark, data_dir)
    train_labels = table(spark, data_dir, "labels").filter(~is_held_out)
    model = train_quality_model(
        docs, train_labels.select("doc_id", col("quality").alias("label"))
    )
    scored_df = score_quality(docs, model)
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages from each document and report the removed ranges."""
    return remove_repeated_spans(texts(spark, data_dir))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's token ids and decoded text."""
    encoded_df = bpe.encode(
        texts(spark, data_dir), get_tokenizer_path(BYTE_TOKENIZER), with_decoded=True
    )
    return encoded_df.select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "n_reused_bytes",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, line rule violations and pass/fail flags."""
    return apply_quality_rules(texts(spark, data_dir)).drop("text", "clean_text")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page is allowed, based on the URL rules and the pages' declared aliases."""
    pages = table(spark, data_dir, "pages")
    evaluated_df = filter_urls(
        pages, create_rule_table(spark, URL_RULES), extract_alias_links(pages)
    )
    return evaluated_df.select(
        "page_id", "host", "path", "rule", "verdict", "blocked_alias"
    )


_LOWER_SQL = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS_SQL = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"

NEAR_DUPLICATE_GROUPS_SQL = f"""
    WITH RECURSIVE
    split AS (
        SELECT doc_id, {_WORDS_SQL.format(_LOWER_SQL.format("text"))} AS words FROM documents),
    shingles AS (
        SELECT DISTINCT doc_id, unnest([array_to_string(words[i:i + 2], ' ')
                                        FOR i IN range(1, greatest(len(words) - 1, 2))]) AS shingle
        FROM split WHERE len(words) > 0),
    sizes AS (SELECT doc_id, count(*) AS n_shingles FROM shingles GROUP BY ALL),
    overlapping AS (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
    links AS (
        SELECT one, other
        FROM overlapping JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
        WHERE 100 * shared >= 85 * (a.n_shingles + b.n_shingles - shared)),
    reached(doc_id, node) AS (
        SELECT doc_id, doc_id FROM documents
        UNION SELECT doc_id, other FROM reached JOIN links ON one = node)
    SELECT doc_id, coalesce(n_shingles, 0) AS n_shingles, min(node) AS component_id,
        doc_id = min(node) AS kept
    FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles"""

# Reference SQL for the quality_verdicts columns that do not depend on the line rules.
TEXT_STATISTICS_SQL = f"""
    WITH split AS (
        SELECT doc_id, coalesce(text, '') AS text, {_WORDS_SQL.format("text")} AS words,
            [line FOR line IN string_split(coalesce(text, ''), chr(10))
             IF len({_WORDS_SQL.format("line")}) > 0] AS lines
        FROM documents),
    placed AS (
        SELECT doc_id, generate_subscripts(words, 1) AS start, unnest(words) AS word FROM split),
    windows AS (
        SELECT doc_id, start,
            [{", ".join(f"lead(word, {n}) OVER in_text" for n in range(8))}] AS run
        FROM placed WINDOW in_text AS (PARTITION BY doc_id ORDER BY start)),
    covered AS (
        SELECT doc_id, unnest(range(start, start + 8)) AS place
        FROM (FROM windows WHERE run[8] IS NOT NULL
              QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1)),
    repeats AS (SELECT doc_id, count(DISTINCT place) AS n FROM covered GROUP BY ALL)
    SELECT doc_id, len(words) AS n_words,
        coalesce(list_sum([length(word) FOR word IN words]), 0)::BIGINT AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n, 0) AS n_repeat_words,
        n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
    FROM split LEFT JOIN repeats USING (doc_id)"""

# Reference SQL for the url_verdicts columns that do not depend on aliases.
URL_RULES_SQL = f"""
    WITH rules(verdict, domain, prefix) AS (VALUES {", ".join(map(repr, URL_RULES))}),
    parts AS (
        SELECT page_id,
            {_LOWER_SQL.format("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
            regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages)
    SELECT page_id, host, path, max_by(domain || prefix, length(domain || prefix)) AS rule
    FROM parts LEFT JOIN rules
        ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
    GROUP BY ALL"""
