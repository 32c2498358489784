"""Tests for the publishing jobs, run through the CLI. All texts and chat turns are synthetic."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql.functions import col

from rowproof import OutputFolder
from rowproof.llm import jobs
from rowproof.llm.cli import main
from rowproof.llm.quality_standard import QualityBaseline
from tests.llm import plain_repair
from tests.llm.support import edge_case_rows, corpus, tokenize_for_index, generate_words
from tests.support import assert_same_rows, create_df, collect_sorted_rows

TURN_SCHEMA = "conv_id string, turn int, role string, text string, key string, row int"


def _write_table(df, path) -> str:
    df.write.parquet(str(path))
    return str(path)


def test_quality_baseline_keeps_unseen_prose_and_rejects_frequent_low_quality_text(
    spark, tmp_path, out
):
    trusted_df = corpus(
        spark,
        [(i, " ".join(generate_words(i, 120))) for i in range(250)] + edge_case_rows(),
    )
    main(
        [
            "fit-standard",
            _write_table(trusted_df, tmp_path / "trusted"),
            baseline_dir := str(tmp_path / "standard"),
        ]
    )
    clean_rows = [(i, " ".join(generate_words(i, 120))) for i in range(1000, 1020)]
    keyword_rows = [(i, " | ".join(generate_words(i, 60))) for i in range(2000, 2100)]
    crawl_df = corpus(
        spark, [*clean_rows, *keyword_rows, (None, None), (7, ""), (7, "")]
    )
    main(
        [
            "filter",
            _write_table(crawl_df, tmp_path / "crawl"),
            out,
            "--standard",
            baseline_dir,
        ]
    )

    output = OutputFolder(spark, out)
    baseline = QualityBaseline.load(spark, baseline_dir)
    assert_same_rows(
        collect_sorted_rows(output.current("kept")),
        collect_sorted_rows(corpus(spark, clean_rows)),
    )
    report = dict(collect_sorted_rows(output.current("report"), "reason", "documents"))
    assert report == {None: 20, "high_perplexity": 100, "too_short": 3}
    single_verdict_df = baseline.judge(
        corpus(spark, keyword_rows[:1]), language_column=None
    )
    assert_same_rows(
        collect_sorted_rows(single_verdict_df),
        collect_sorted_rows(output.current("verdicts").where("doc_id = 2000")),
    )
    assert (
        jobs.run_quality_filter(corpus(spark, []), out, baseline).read("kept").isEmpty()
    )


def test_repair_numbers_turns_consecutively_and_quarantines_conversations_over_max_cost(
    spark, tmp_path, out
):
    rng = random.Random(0)

    def generate_conversation(length: int, error_rate: float) -> list[tuple]:
        valid_turns = [
            (turn, ("user", "assistant")[turn % 2], f"Turn {turn}.")
            for turn in range(length)
        ]
        return [
            (
                (row[0], "user", rng.choice([None, "cut"]))
                if rng.random() < error_rate
                else row
            )
            for row in valid_turns
        ]

    conversations = {
        "sound": generate_conversation(4, 0),
        "short": generate_conversation(9, 0.4),
        "long": generate_conversation(700, 0.02),
        None: generate_conversation(600, 0.02),
    }
    conversations["hopeless"] = generate_conversation(100, 1)
    turns_df = create_df(
        spark,
        TURN_SCHEMA,
        *[
            (conv_id, *row, "k", 1)
            for conv_id, rows in conversations.items()
            for row in rows
        ],
    )
    main(
        [
            "repair",
            _write_table(turns_df.repartition(3), tmp_path / "turns"),
            out,
            "--max-cost",
            "300",
        ]
    )

    output = OutputFolder(spark, out)
    assert collect_sorted_rows(output.current("quarantine")) == collect_sorted_rows(
        turns_df.where("conv_id = 'hopeless'")
    )
    repaired_turns = output.current("turns").orderBy("turn").collect()
    assert {row["conv_id"] for row in repaired_turns} == conversations.keys() - {
        "hopeless"
    }
    removed_count = sum(
        output.current(table).count() for table in ("deleted", "quarantine")
    )
    assert removed_count + sum(row["edit"] != "I" for row in repaired_turns) == sum(
        map(len, conversations.values())
    )
    for conv_id in conversations.keys() - {"hopeless"}:
        conv_turns = [row for row in repaired_turns if row["conv_id"] == conv_id]
        transcript = "\n".join(f"{row['role']}:{row['text']}" for row in conv_turns)
        assert [row["turn"] for row in conv_turns] == list(range(len(conv_turns)))
        assert (
            hashlib.sha256(transcript.encode()).hexdigest()
            == plain_repair.repair(conversations[conv_id])[-1]
        )


def test_search_results_include_matched_terms(spark, tmp_path, out):
    doc_rows = [
        (i, " ".join(generate_words(i, 40))) for i in range(30)
    ] + edge_case_rows()
    query_rows = [
        ("copy", doc_rows[3][1]),
        ("two rows", "ONE zzz"),
        ("two rows", "other one"),
        (None, "without"),
        ("no", None),
    ]
    items_df = create_df(spark, "item_id string, text string", *query_rows)
    input_paths = _write_table(
        corpus(spark, doc_rows), tmp_path / "docs"
    ), _write_table(items_df, tmp_path / "items")
    main(["search", *input_paths, out, "--top", "3"])

    def get_terms(rows: list[tuple], target_id: object) -> set[str]:
        return {
            term
            for row_id, text in rows
            if row_id == target_id
            for term in tokenize_for_index(text)
        }

    matches_df = OutputFolder(spark, out).current("matches")
    top_matches = collect_sorted_rows(
        matches_df.where(col("rank") == 1), "item_id", "doc_id"
    )
    assert (
        top_matches == [("copy", 3), ("two rows", 905), (None, None)]
        and matches_df.count() == 3 + 2 + 1
    )
    for match in matches_df.collect():
        query_terms = get_terms(query_rows, match["item_id"])
        assert match["matched_terms"] == sorted(
            query_terms & get_terms(doc_rows, match["doc_id"])
        )
        assert match["coverage"] == len(match["matched_terms"]) / len(query_terms)


def test_empty_tables_produce_empty_releases(spark, out):
    release = jobs.run_conversation_repair(create_df(spark, TURN_SCHEMA), out)
    assert [
        release.read(table).count()
        for table in ("summary", "turns", "deleted", "quarantine")
    ] == [0] * 4
    empty_items_df = create_df(spark, "item_id string, text string")
    assert (
        jobs.run_search(corpus(spark, []), empty_items_df, out)
        .read("matches")
        .isEmpty()
    )


def test_pack_requires_eos_token_id():
    with pytest.raises(SystemExit):
        main(["pack", "documents", "tokenizer.json", "out"])
