"""Queries that run each operator on a full table, given a session and a directory of ``<table>.parquet``.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html). Large outputs are reported as
digests so that runs can be compared. Files are written to new directories under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2

from linernotes.errors import LinerNotesError
from linernotes.llm.curriculum import assign_schedules_round_robin, mix_sources
from linernotes.llm.decontamination import find_contamination
from linernotes.llm.line_quality import fit_line_model, score_quality
from linernotes.llm.main_text import (
    extract_main_text,
    fit_page_model,
    generate_synthetic_pages,
)
from linernotes.llm.near_dedup import near_duplicates
from linernotes.llm.sentence_pieces import encode, load_piece_model
from linernotes.llm.source_divergence import audit_sources
from linernotes.llm.substring_dedup import remove_duplicate_substrings
from linernotes.llm.token_files import read_tokens, write_tokens
from linernotes.llm.toxicity import fit_toxicity_model, score_toxicity
from linernotes.llm.warc import read_warc, write_warc
from linernotes.llm.words import normalize_word_spacing
from linernotes.sources import scratch

PIECE_MODEL_FILE = "piece_bpe_32k.model"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
TOXICITY_THRESHOLD = 0.3
# Source weights start equal and change linearly during training, giving mean weights of 1, 2 and 3.
RISING_SCHEDULES = ((1, 1), (1, 3), (1, 5))


def equivalent_sql(name: str) -> str:
    """Return the DuckDB SQL equivalent of a query, or of its model-free part, over views named after the tables."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{table}.parquet")


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise LinerNotesError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return os.path.join(directory, filename)


def _is_held_out(n_folds: int, holdout_fold: int) -> Column:
    """Return whether a document is in the holdout fold. Documents with a null id are never held out."""
    return (
        (crc32(col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(holdout_fold)
        .alias("held_out")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and filter decisions from a line model trained on the ``quality`` labels."""
    docs = read(spark, data_dir, "documents")
    scored = score_quality(docs, fit_line_model(docs, read(spark, data_dir, "labels")))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return scored.select("doc_id", *count_cols, "base_failed", "kept", "content_share")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarise the matching benchmark items."""
    overlap = find_contamination(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )
    item_exprs = (
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
    )
    return overlap.selectExpr("doc_id", "n_words", "n_hit", *item_exprs, "contaminated")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words removed as 50-word duplicates of earlier documents, and hash the remaining words."""
    deduped = remove_duplicate_substrings(read(spark, data_dir, "documents"), window=50)
    return deduped.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalize_word_spacing("text"), 256).alias("kept_sha256"),
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using a model trained on the pages' words in random synthetic layouts."""
    pages = read(spark, data_dir, "pages")
    with scratch.temporary_stage(spark) as stage:
        model = fit_page_model(stage(generate_synthetic_pages(pages)))
    return extract_main_text(pages, model).select("page_id", "url", "text", "n_chars")


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count and the digests of its ids and decoded text."""
    model = load_piece_model(resolve_tokenizer_path(PIECE_MODEL_FILE, tokenizer_dir))
    encoded = encode(read(spark, data_dir, "documents"), model, with_decoded=True)
    digest_exprs = (
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )
    return encoded.selectExpr("doc_id", "n_tokens", *digest_exprs)


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back and return the record metadata."""
    path = scratch.new_scratch_path(spark, "warc")
    write_warc(read(spark, data_dir, "pages"), path)
    return read_warc(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def token_file_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all token ids, read them back and return each document's offset, length and checksum."""
    path = scratch.new_scratch_path(spark, "tokens")
    write_tokens(
        read(spark, data_dir, "documents"),
        path,
        resolve_tokenizer_path(WORD_TOKENIZER_FILE, tokenizer_dir),
        EOS_TOKEN_ID,
    )
    return read_tokens(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, using a lexicon fitted without the labels of the 25% ``held_out`` split."""
    docs = read(spark, data_dir, "documents")
    held_out = _is_held_out(4, 2)
    scored = score_toxicity(
        docs,
        fit_toxicity_model(docs, read(spark, data_dir, "labels").filter(~held_out)),
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", held_out, "score", predicted, "n_hits")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using 3-word shingles and a Jaccard threshold of 0.85."""
    return near_duplicates(
        read(spark, data_dir, "documents"), shingle_words=3, similarity=0.85
    )


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document a corpus-sized mix samples, and when, with a cap of three epochs."""
    docs = read(spark, data_dir, "documents")
    return mix_sources(
        docs,
        assign_schedules_round_robin(docs, RISING_SCHEDULES),
        share=1.0,
        max_epochs=3,
    ).documents


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, per language and source, the distance to every other source and the 50 most overrepresented terms."""
    return audit_sources(
        read(spark, data_dir, "documents"), min_docs=30, smoothing=5, top_terms=50
    )
