"""Pipeline steps from raw documents to token ids. Each takes a session, the documents and a data directory.

All steps but the last preserve their input columns, so they can be skipped or reordered. Nulls, empty and
long texts, duplicate rows and empty tables are handled as in the underlying operator. Thresholds are
inclusive: a document exactly at a quality limit is kept, and a pair exactly at the similarity threshold is
linked. Among identical texts or passages, the one with the smallest id is kept. Input columns whose names
collide with an operator's output columns pass through unchanged.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from linernotes.llm.decontamination import find_contamination
from linernotes.llm.line_quality import fit_line_model, score_quality
from linernotes.llm.near_dedup import drop_near_duplicates
from linernotes.llm.queries import PIECE_MODEL_FILE, read, resolve_tokenizer_path
from linernotes.llm.sentence_pieces import encode, load_piece_model
from linernotes.llm.staging import workspace
from linernotes.llm.substring_dedup import remove_duplicate_substrings
from linernotes.sources import scratch

Step = Callable[[SparkSession, DataFrame, str], DataFrame]


def _apply_preserving_columns(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply an operator to ``doc_id`` and ``text``, temporarily renaming other columns so it cannot overwrite them."""
    temp_names = [
        name if name in ("doc_id", "text") else f"passenger_{i}"
        for i, name in enumerate(docs.columns)
    ]
    return operator(docs.toDF(*temp_names)).select(temp_names).toDF(*docs.columns)


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that are too short, too repetitive or mostly boilerplate, including null and empty texts."""
    model = fit_line_model(docs, read(spark, data_dir, "labels"))
    return _apply_preserving_columns(
        docs, lambda df: score_quality(df, model).filter("kept")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop near-duplicates (5-word shingles, Jaccard threshold 0.8), keeping the smallest id in each group.

    Duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove 50-word duplicates of earlier documents and update ``n_chars``. Drop documents that lose every word."""
    deduped = _apply_preserving_columns(
        docs,
        lambda df: remove_duplicate_substrings(df).filter(
            "n_removed = 0 OR n_removed < n_words"
        ),
    )
    return (
        deduped.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents contaminated by the benchmark in ``data_dir``. Null and empty texts are kept."""
    benchmark = read(spark, data_dir, "benchmark")
    return _apply_preserving_columns(
        docs, lambda df: find_contamination(df, benchmark).filter("NOT contaminated")
    )


def encode_documents(
    spark: SparkSession,
    docs: DataFrame,
    data_dir: str,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, the packed SentencePiece ``ids`` and a digest of the decoded text for each row.

    A null text is treated as empty.
    """
    model = load_piece_model(resolve_tokenizer_path(PIECE_MODEL_FILE, tokenizer_dir))
    encoded = encode(docs, model, with_decoded=True)
    return encoded.selectExpr(
        "doc_id", "n_tokens", "ids", "sha2(decoded, 256) AS decoded_sha256"
    )


def run_steps(spark: SparkSession, data_dir: str, steps: Sequence[Step]) -> DataFrame:
    """Run the steps on the documents in ``data_dir``, staging each result as Parquet. Only the last stays on disk."""
    docs = read(spark, data_dir, "documents")
    with workspace(spark) as stage:
        for step in steps[:-1]:
            docs = stage(step(spark, docs, data_dir))
        return scratch.stage(steps[-1](spark, docs, data_dir))
