"""Build packed training sequences from raw documents: quality filtering, deduplication, decontamination, packing.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and ``sf_dir`` is the
directory containing the ``documents``, ``labels`` and ``benchmark`` tables. Every stage except the last returns a
subset of the rows of ``docs``. Null text is treated as empty text, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowproof.llm.decontamination import build_benchmark_windows, drop_contaminated
from rowproof.llm.exact_dedup import drop_exact_duplicates
from rowproof.llm.jobs import run_packing
from rowproof.llm.near_dedup import drop_near_duplicates
from rowproof.llm.queries import (
    QUALITY_SCORE_THRESHOLD,
    SEQUENCE_TOKENS,
    compute_packed_digests,
    quality_model,
)
from rowproof.llm.tokenization import TokenizerConfig
from rowproof.sources.scratch import stage
from rowproof.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents scoring at least 0.7 on a classifier trained on ``labels``. Without labels, none are kept."""
    return docs.where(
        quality_model(spark, sf_dir).score("text") >= QUALITY_SCORE_THRESHOLD
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on exact text, keeping one row with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each cluster of near-duplicates. Documents with no words are always kept."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, along with any row that has the same id."""
    return drop_contaminated(
        docs, build_benchmark_windows(read_table(spark, sf_dir, "benchmark"))
    )


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each document chunk."""
    return compute_packed_digests(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir), stage_name)
    return docs


def run_sequence_pipeline(
    spark: SparkSession, sf_dir: str, tokenizer_config: TokenizerConfig, output_dir: str
) -> DataFrame:
    """Run the pipeline like ``run``, but return the training-ready ``sequences`` table with its token ids."""
    docs = read_table(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES[:-1]:
        docs = stage(stage_fn(spark, docs, sf_dir), stage_name)
    return run_packing(docs, tokenizer_config, SEQUENCE_TOKENS, output_dir).read(
        "sequences"
    )
