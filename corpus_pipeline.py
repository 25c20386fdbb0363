"""Corpus preprocessing pipeline: quality filtering, two deduplication passes, decontamination and tokenization."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linernotes.llm import stages

STAGES = [
    ("quality_rules", stages.keep_good_documents),
    ("near_dedup", stages.keep_one_of_each_group),
    ("substring_dedup", stages.cut_repeated_passages),
    ("decontamination", stages.drop_contaminated),
    ("sentencepiece", stages.encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on ``documents`` in ``sf_dir``. Each stage reads the previous stage's Parquet output."""
    return stages.run_steps(spark, sf_dir, [step for _, step in STAGES])
