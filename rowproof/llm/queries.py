"""Queries that run the operators on the sample tables with production settings, each taking ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    crc32,
    left,
    length,
    lit,
    sha2,
    size,
)

from rowproof.llm.decontamination import build_benchmark_windows, find_contamination
from rowproof.llm.documents import id_hash_bucket, text_or_empty
from rowproof.llm.exact_dedup import mark_duplicates
from rowproof.llm.kneser_ney import train_ngram_model
from rowproof.llm.lattice import SubwordModel
from rowproof.llm.lexical_search import search
from rowproof.llm.lm_scoring import score_texts, train_language_model
from rowproof.llm.near_dedup import find_near_duplicates
from rowproof.llm.packing import split_into_chunks, pack_chunks
from rowproof.llm.quality import QualityModel, train_quality_model
from rowproof.llm.quality_rules import evaluate_quality
from rowproof.llm.secret_scan import scan_for_secrets, train_secret_model
from rowproof.llm.token_files import read_token_files, write_token_files
from rowproof.llm.tokenization import TokenizerConfig, get_tokenizer_path
from rowproof.llm.url_filter import RULE_SCHEMA, evaluate_urls
from rowproof.sources.scratch import new_scratch_path
from rowproof.sources.tables import read_table, create_local_df

QUALITY_SCORE_THRESHOLD = 0.7
SEQUENCE_TOKENS = 2048
# Maximum number of inserted words for a benchmark window to count as a near match.
NEAR_WORDS = 2
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train a classifier on ``labels.quality``, holding out a quarter of the ids."""
    labels = read_table(spark, data_dir, "labels").where(
        id_hash_bucket("doc_id", 4) != 2
    )
    return train_quality_model(read_table(spark, data_dir, "documents"), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it meets the threshold."""
    docs = read_table(spark, data_dir, "documents")
    score = quality_model(spark, data_dir).score("text")
    scored = docs.select(
        "doc_id",
        (id_hash_bucket("doc_id", 4) == 2).alias("held_out"),
        score.alias("score"),
    )
    return scored.withColumn(
        "predicted", (col("score") >= QUALITY_SCORE_THRESHOLD).cast("int")
    )


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, read them back, and return each document's offset, length and checksum."""
    folder = new_scratch_path(spark, "token-files")
    tokenizer_config = TokenizerConfig.load(
        get_tokenizer_path("word_bpe_49k.json"), end_id=2
    )
    write_token_files(
        read_table(spark, data_dir, "documents"), folder, tokenizer_config
    )
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def lattice_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under subword and word models, both trained on 90% of the ids."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = id_hash_bucket("doc_id", 10) == 0
    model = train_language_model(
        docs.where(~is_held_out),
        SubwordModel.load(get_tokenizer_path("piece_bpe_32k.model")),
    )
    train_tokens = lit(model.n_tokens).cast("bigint").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using five-word shingles and a similarity threshold of 0.75."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that exactly or nearly match ten-word benchmark windows, and the items matched."""
    windows = build_benchmark_windows(read_table(spark, data_dir, "benchmark"))
    return find_contamination(
        read_table(spark, data_dir, "documents"), windows, NEAR_WORDS
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        "n_near_hit",
        size("near_item_ids").cast("bigint").alias("n_near_items"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page is allowed or blocked, based on its URL and its aliases."""
    return evaluate_urls(
        read_table(spark, data_dir, "pages"),
        create_local_df(spark, URL_RULES, RULE_SCHEMA),
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the id that deduplication keeps."""
    marked = mark_duplicates(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    digest = sha2(text_or_empty(col("doc.text")), 256).alias("text_sha256")
    return marked.select("doc.doc_id", "keep_id", "group_size", "kept", digest)


def compute_packed_digests(docs: DataFrame) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's position and a checksum of its token ids."""
    tokenizer_config = TokenizerConfig.load(
        get_tokenizer_path("byte_bpe_50k.json"), end_id=0
    )
    chunks = split_into_chunks(docs, tokenizer_config, SEQUENCE_TOKENS)
    return pack_chunks(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``compute_packed_digests`` on the whole corpus."""
    return compute_packed_digests(read_table(spark, data_dir, "documents"))


def build_secret_report(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Train on ``findings`` and return each candidate secret's position, truncated preview and prediction."""
    return scan_for_secrets(
        docs, train_secret_model(findings), path_column="source"
    ).select(
        "doc_id",
        "start",
        length("value").alias("length"),
        concat(left("value", lit(3)), lit("...")).alias("preview"),
        "probability",
        "is_secret",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag short, repetitive and per-language perplexity-outlier documents, using a model of the whole corpus."""
    docs = read_table(spark, data_dir, "documents")
    return evaluate_quality(docs, train_ngram_model(docs))


def benchmark_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents for each benchmark item by lexical search."""
    return search(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
