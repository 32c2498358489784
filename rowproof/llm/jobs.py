"""Jobs that run the corpus operators. Each job writes one release, so its tables are published atomically.

Inputs must use the operators' default column names. Nulls, duplicates and empty tables are handled as in the operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from rowproof.llm.conversation_repair import (
    deleted_turns,
    renumber_turns,
    repair_conversations,
    repair_summary,
)
from rowproof.llm.documents import exclude_ids
from rowproof.llm.kneser_ney import train_ngram_model
from rowproof.llm.lexical_search import search, with_matched_terms
from rowproof.llm.packing import assemble_sequences, split_into_chunks, pack_chunks
from rowproof.llm.quality_rules import evaluate_quality
from rowproof.llm.quality_standard import QualityBaseline
from rowproof.llm.tokenization import TokenizerConfig
from rowproof.operators.joins import measured
from rowproof.sources.outputs import OutputFolder, Release
from rowproof.sources.scratch import stage


def get_language_column(docs: DataFrame) -> str | None:
    """Return ``"lang"`` if that column exists, or ``None`` to treat the table as monolingual."""
    return "lang" if "lang" in docs.columns else None


def run_quality_filter(
    docs: DataFrame, output_dir: str, baseline: QualityBaseline | None = None
) -> Release:
    """Publish the ``verdicts``, the ``kept`` rows with all their columns, and a ``report`` by language and reason.

    Without a ``baseline``, documents are scored with a model trained on the corpus itself. If any row is rejected,
    all rows with the same ID are dropped.
    """
    lang_column = get_language_column(docs)
    if baseline:
        evaluated = baseline.judge(docs, language_column=lang_column)
    else:
        evaluated = evaluate_quality(
            docs,
            train_ngram_model(docs, language_column=lang_column),
            language_column=lang_column,
        )
    with OutputFolder(docs.sparkSession, output_dir).publish() as release:
        verdicts = release.write("verdicts", evaluated)
        totals = count("*").alias("documents"), F.sum("n_words").alias("words")
        release.write_all(
            kept=exclude_ids(docs, "doc_id", verdicts.where("NOT kept")),
            report=verdicts.groupBy("language", "reason").agg(*totals),
        )
    return release


def run_conversation_repair(
    turns: DataFrame, output_dir: str, max_cost: int | None = None
) -> Release:
    """Publish a per-conversation ``summary``, the repaired ``turns`` renumbered from 0, and the ``deleted`` turns.

    A conversation whose repair cost exceeds ``max_cost`` is not ``accepted``, and its original rows are written to
    ``quarantine``.
    """
    repairs = stage(repair_conversations(turns), "repairs")
    is_accepted = lit(True) if max_cost is None else col("cost") <= max_cost
    join_key = struct("conv_id").alias("key")
    with OutputFolder(turns.sparkSession, output_dir).publish() as release:
        summary = release.write(
            "summary", repair_summary(repairs).withColumn("accepted", is_accepted)
        )
        rejected = measured(summary.where("NOT accepted").select(join_key))

        def join_rejected(df: DataFrame, how: str) -> DataFrame:
            return rejected.joined_to(
                df.select(join_key, struct("*").alias("row")), ["key"], how
            ).select("row.*")

        accepted = join_rejected(repairs, "left_anti")
        release.write_all(
            turns=renumber_turns(accepted),
            deleted=deleted_turns(accepted),
            quarantine=join_rejected(turns, "left_semi"),
        )
    return release


def run_search(
    docs: DataFrame, queries: DataFrame, output_dir: str, k: int = 10
) -> Release:
    """Publish the top ``k`` documents for each query as ``matches``, along with the matched terms."""
    ranked = stage(search(docs, queries, k), "matches")
    with OutputFolder(docs.sparkSession, output_dir).publish() as release:
        release.write("matches", with_matched_terms(ranked, docs, queries))
    return release


def run_packing(
    docs: DataFrame, tokenizer_config: TokenizerConfig, capacity: int, output_dir: str
) -> Release:
    """Publish packed training ``sequences``: their token IDs, and the source document and length of each chunk."""
    packed = pack_chunks(split_into_chunks(docs, tokenizer_config, capacity), capacity)
    with OutputFolder(docs.sparkSession, output_dir).publish() as release:
        release.write_json(
            "format",
            {"capacity": capacity, "end_id": tokenizer_config.end_id, "dtype": "<u4"},
        )
        release.write("sequences", assemble_sequences(packed))
    return release
