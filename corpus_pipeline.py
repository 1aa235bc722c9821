"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but
the last preserve the input columns, updating ``text`` and ``n_chars``. Rows with null text are
dropped in the first stage; see the operators' docstrings for other edge cases.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables> <output>
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from gaugeflow.llm.near_duplicates import drop_near_duplicates
from gaugeflow.llm.packing import assemble_sequences
from gaugeflow.llm.quality_rules import apply_quality_rules
from gaugeflow.llm.queries import table, training_pieces
from gaugeflow.llm.repeated_spans import remove_repeated_spans
from gaugeflow.llm.secret_scan import labelled_samples, scan_secrets, train_secret_model
from gaugeflow.session import build_session
from gaugeflow.storage import materialize


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove non-prose lines and drop documents that are null, empty or fail the quality rules."""
    return _unwrap_with_text(
        apply_quality_rules(_wrap_rows(docs)).filter("kept"), "clean_text"
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest id per near-duplicate group."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen spans, dropping a document only if the removal empties it."""
    deduplicated = remove_repeated_spans(_wrap_rows(docs))
    return _unwrap_with_text(
        deduplicated.filter("n_removed_chars = 0 OR text != ''"), "text"
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact detected secrets. No rows are dropped, and null text stays null."""
    model = train_secret_model(labelled_samples(docs))
    return _unwrap_with_text(scan_secrets(_wrap_rows(docs), model), "redacted")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids`` and position in a sequence."""
    return training_pieces(docs)


STAGES = [
    ("quality_rules", keep_prose),
    ("near_duplicates", keep_one_of_each),
    ("substring_dedup", cut_repeated_passages),
    ("secret_scans", mask_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline and write one row per training sequence."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="an unused location for the sequences")
    args = parser.parse_args()
    assemble_sequences(run(build_session(), args.tables)).write.parquet(args.output)


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Copy each row into a struct so that operator output cannot overwrite the input columns."""
    return docs.select("doc_id", "text", struct("*").alias("row"))


def _unwrap_with_text(wrapped: DataFrame, text_col: str) -> DataFrame:
    """Restore the wrapped rows, updating ``text`` (and any ``n_chars``) from ``text_col``."""
    row = col("row").withField("text", col(text_col))
    if "n_chars" in wrapped.schema["row"].dataType.names:
        row = row.withField("n_chars", length(text_col).cast("long"))
    return wrapped.select(row.alias("row")).select("row.*")


if __name__ == "__main__":
    main()
