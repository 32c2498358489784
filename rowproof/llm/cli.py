"""Command-line interface for the corpus jobs: ``python -m rowproof.llm --help``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from rowproof.llm import jobs
from rowproof.llm.conversation_repair import FAULTS
from rowproof.llm.quality_rules import QualityThresholds
from rowproof.llm.quality_standard import QualityBaseline, fit_quality_baseline
from rowproof.llm.tokenization import TokenizerConfig
from rowproof.session import build_session

_MAX_DISPLAY_ROWS = 200


def _fit_standard(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Fit an n-gram model on trusted documents, and derive each language's perplexity band from a held-out set."""
    docs = spark.read.parquet(args.documents)
    thresholds = QualityThresholds(per_byte=args.per_byte)
    return fit_quality_baseline(
        docs,
        args.output,
        language_column=jobs.get_language_column(docs),
        limits=thresholds,
    ).bands


def _filter(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Drop the documents that are too short, repetitive, or outside their language's perplexity band."""
    baseline = QualityBaseline.load(spark, args.standard) if args.standard else None
    return jobs.run_quality_filter(
        spark.read.parquet(args.documents), args.output, baseline
    ).read("report")


def _repair(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Repair conversations into pairs of user and assistant turns using minimum-cost edits."""
    summary = jobs.run_conversation_repair(
        spark.read.parquet(args.turns), args.output, args.max_cost
    ).read("summary")
    totals = [F.sum(name).alias(name) for name in (*FAULTS, "illegal", "cost")]
    return summary.groupBy("accepted").agg(count("*").alias("conversations"), *totals)


def _search(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Find the documents whose words match each item best."""
    release = jobs.run_search(
        spark.read.parquet(args.documents),
        spark.read.parquet(args.items),
        args.output,
        args.top,
    )
    top_matches = release.read("matches").where("rank = 1")
    return top_matches.agg(
        count("*").alias("items_found"),
        count_if(col("coverage") == 1).alias("with_all_terms"),
    )


def _pack(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Tokenise documents and pack them into training sequences."""
    tokenizer_config = TokenizerConfig.load(args.tokenizer, args.end_id)
    release = jobs.run_packing(
        spark.read.parquet(args.documents), tokenizer_config, args.capacity, args.output
    )
    token_count_expr = (
        "sum(aggregate(lengths, 0L, (total, length) -> total + length)) AS tokens"
    )
    return release.read("sequences").selectExpr(
        "count(*) AS sequences", token_count_expr
    )


_ARGUMENTS = {
    "documents": {
        "help": "a Parquet table with doc_id and text, and lang if it has several languages"
    },
    "turns": {"help": "a Parquet table with conv_id, turn, role and text"},
    "items": {"help": "a Parquet table with item_id and text"},
    "tokenizer": {"help": "a file of the tokenizers library"},
    "output": {"help": "the output folder"},
    "--per-byte": {
        "action": "store_true",
        "help": "take perplexity per byte, for scripts without spaces",
    },
    "--standard": {
        "help": "the output of fit-standard; by default the corpus is judged by a model of itself"
    },
    "--max-cost": {
        "type": int,
        "help": "quarantine the conversations whose repair costs more",
    },
    "--top": {"type": int, "default": 10, "help": "the number of documents per item"},
    "--end-id": {
        "type": int,
        "required": True,
        "help": "the id that ends each document",
    },
    "--capacity": {
        "type": int,
        "default": 2048,
        "help": "the most tokens in a sequence",
    },
}
_COMMANDS = {
    "fit-standard": (_fit_standard, "documents output --per-byte"),
    "filter": (_filter, "documents output --standard"),
    "repair": (_repair, "turns output --max-cost"),
    "search": (_search, "documents items output --top"),
    "pack": (_pack, "documents tokenizer output --end-id --capacity"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and print a summary of its published output."""
    parser = argparse.ArgumentParser(
        prog="rowproof.llm", description="Prepare text for training language models."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    args = parser.parse_args(argv)
    summary = args.run(build_session(), args)
    summary.orderBy(*summary.columns).show(_MAX_DISPLAY_ROWS)
