"""Tests for the LLM annotation job. The model is a stub and all of its replies are synthetic."""

from __future__ import annotations

import json
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rowproof import OutputFolder, rules
from rowproof.jobs.annotation import (
    METADATA_TASK,
    RateLimits,
    RecordedReplies,
    annotate_catalog,
    annotate_tables,
)
from rowproof.jobs.exports import run_evidence
from rowproof.queries.model_replies import model_annotation
from tests.support import create_df, collect_sorted_rows, read_table_rows

FAST_LIMITS = RateLimits(10**8, 10**12, 10**12, workers=2, attempts=3)
DOCUMENT = {
    "dataset_metadata": {
        "dataset_name": "d",
        "contains_pii": True,
        "business_domain": "sales",
    },
    "columns": [],
}


@pytest.fixture
def catalog(spark):
    rows = [
        (1, 1, "easy", "email", ["ada@mail.example", None]),
        (2, 2, "shy", "city", ["Oslo"]),
    ]
    rows += [
        (3, 3, "down", None, None),
        *[(i, 4, "wide", f"column_{i}", []) for i in range(10, 40)],
    ]
    schema = "column_id bigint, dataset_id bigint, dataset_name string, column_name string, sample_values array<string>"
    return create_df(spark, schema, *rows)


@pytest.fixture
def prompts(tmp_path) -> Path:
    (tmp_path / "prompts").mkdir()
    return tmp_path / "prompts"


@pytest.fixture
def model(prompts):
    """Stub model that returns valid JSON, except that 'shy' needs a correction prompt and 'down' always raises."""
    metadata_json = json.dumps(DOCUMENT)
    rules_json = json.dumps([rules.completeness("dq_01", ["a"]).to_record()])
    task = METADATA_TASK

    def generate_reply(prompt: str) -> str:
        import uuid

        (prompts / uuid.uuid4().hex).write_text(prompt)
        if '"down"' in prompt:
            raise ConnectionError("no answer")
        if '"shy"' in prompt and "was rejected" not in prompt:
            return "Certainly! " + metadata_json
        return metadata_json if prompt.startswith(task) else rules_json

    return generate_reply


def _read_sent_prompts(prompts: Path) -> list[str]:
    return [path.read_text() for path in prompts.iterdir()]


def test_replies_are_validated_retried_and_reused_on_rerun(
    spark, catalog, model, prompts, out
):
    expected = [
        (1, "complete", 2, 1),
        (2, "complete", 4, 1),
        (3, "out_of_attempts", 3, 0),
        (4, "complete", 2, 1),
    ]
    for _ in range(2):
        result_df = annotate_catalog(catalog, model, out, FAST_LIMITS)
        assert (
            collect_sorted_rows(
                result_df, "dataset_id", "status", "requests", "rule_count"
            )
            == expected
        )
        assert len(_read_sent_prompts(prompts)) == 2 + 4 + FAST_LIMITS.attempts + 2
    output = OutputFolder(spark, out)
    assert (output.current("documents").count(), output.current("rules").count()) == (
        3,
        3,
    )
    assert collect_sorted_rows(
        output.current("datasets").where("reason IS NOT NULL"), "dataset_id"
    ) == [(3,)]
    assert (
        "ConnectionError"
        in output.appended("metadata_replies")
        .where("dataset_id = 3")
        .first()["call_error"]
    )


@pytest.mark.parametrize("reveal_values", [False, True])
def test_pii_is_always_masked_in_prompts(catalog, model, prompts, out, reveal_values):
    annotate_catalog(
        catalog.where("dataset_id < 3"),
        model,
        out,
        replace(FAST_LIMITS, attempts=1),
        reveal_values,
    )
    prompt_text = "".join(_read_sent_prompts(prompts))
    assert "ada@mail.example" not in prompt_text and "A@A.A" in prompt_text
    assert ("Oslo" in prompt_text) == reveal_values


def test_requests_over_daily_token_limit_are_deferred(spark, catalog, model, out):
    low_limits = replace(FAST_LIMITS, tokens_per_day=3000, workers=1)
    subset_df = catalog.where("dataset_id IN (1, 4)")
    for _ in range(2):
        assert "waiting" in {
            row["status"]
            for row in annotate_catalog(subset_df, model, out, low_limits).collect()
        }
    output = OutputFolder(spark, out)
    replies = (
        output.appended("metadata_replies").collect()
        + output.appended("rule_replies").collect()
    )
    assert 0 < sum(reply["tokens"] for reply in replies) <= 3000
    assert {
        row["status"]
        for row in annotate_catalog(subset_df, model, out, FAST_LIMITS).collect()
    } == {"complete"}


def test_all_evidence_is_sent_within_request_size_limit(
    spark, catalog, model, prompts, out
):
    long_text = "漢" * 9000
    rows = [
        (n, 7, "long", f"column_{n}", [f"value{n}x{i}" for i in range(10)])
        for n in range(150)
    ]
    rows.append((150, 7, "long", "text", [long_text]))
    result_df = annotate_catalog(
        create_df(spark, catalog.schema, *rows),
        model,
        out,
        FAST_LIMITS,
        reveal_values=True,
    )
    assert collect_sorted_rows(result_df, "status") == [("complete",)]
    assert max(len(prompt.encode()) for prompt in _read_sent_prompts(prompts)) <= 3 * (
        FAST_LIMITS.request_tokens - FAST_LIMITS.reply_tokens
    )
    prompt_text = "".join(_read_sent_prompts(prompts))
    assert prompt_text.count("漢") == 2 * len(long_text) and all(
        prompt_text.count(f'"{row[4][-1]}"') == 2 for row in rows[:-1]
    )


def test_recorded_replies_are_replayed_per_attempt(spark, catalog, out):
    rules_json = json.dumps([rules.completeness("dq_01", ["a"]).to_record()])
    recorded = [
        (1, "metadata", 1, "{"),
        (1, "metadata", 3, repr(DOCUMENT)),
        (1, "metadata", 3, "{"),
        (1, "rules", 1, rules_json),
    ]
    replies_df = create_df(
        spark,
        "reply_id int, dataset_id bigint, stage string, attempt int, body string",
        *[(n, *r) for n, r in enumerate(recorded)],
    )
    result_df = annotate_catalog(
        catalog.where("dataset_id < 3"),
        RecordedReplies(replies_df),
        out,
        RateLimits(attempts=3),
    )
    actual = collect_sorted_rows(
        result_df, "dataset_id", "status", "requests", "business_domain", "rule_count"
    )
    assert actual == [
        (1, "complete", 4, "sales", 1),
        (2, "out_of_attempts", 3, None, 0),
    ]


def test_replay_schedule_respects_rate_limits(spark, catalog, out):
    limits = RateLimits(tokens_per_day=8000, attempts=3)
    empty_df = create_df(
        spark, "reply_id int, dataset_id bigint, stage string, attempt int, body string"
    )
    datasets_df = annotate_catalog(catalog, RecordedReplies(empty_df), out, limits)
    requests = collect_sorted_rows(
        OutputFolder(spark, out).current("schedule"), "second", "tokens", "day"
    )
    assert len(requests) == datasets_df.agg(F.sum("requests")).first()[0] == 12
    for start, _, _ in requests:
        assert (
            sum(
                tokens
                for sent_at, tokens, _ in requests
                if start <= sent_at < start + 86_400
            )
            <= limits.tokens_per_day
        )
        assert (
            sum(
                tokens
                for sent_at, tokens, _ in requests
                if start <= sent_at < start + 60
            )
            <= limits.tokens_per_minute
        )
    assert (
        datasets_df.agg(F.max("last_day")).first()[0]
        == max(day for _, _, day in requests)
        > 1
    )


def test_table_prompts_include_data_types_and_full_table_ratios(
    spark, model, prompts, tmp_path, out
):
    # The email addresses are synthetic.
    people_df = spark.range(100, 200).selectExpr(
        "id", "IF(id < 175, concat('user', id, '@mail.example'), NULL) AS email"
    )
    evidence = run_evidence(spark, {"people": people_df}, str(tmp_path / "evidence"))
    assert collect_sorted_rows(
        annotate_tables(evidence, model, out, FAST_LIMITS, reveal_values=True), "status"
    ) == [("complete",)]
    metadata_prompt, rules_prompt = sorted(
        _read_sent_prompts(prompts),
        key=lambda prompt: not prompt.startswith(METADATA_TASK),
    )
    assert (
        '"data_type":"bigint"' in metadata_prompt
        and '"null_ratio":0.25,"distinct_ratio":0.76' in metadata_prompt
    )
    assert (
        '"109"' in metadata_prompt
        and '"110"' not in metadata_prompt
        and '"119"' in rules_prompt
        and '"120"' not in rules_prompt
    )
    assert "mail.example" not in metadata_prompt + rules_prompt


def test_every_sample_dataset_reaches_a_terminal_status(spark, sample_dir):
    statuses = dict(
        model_annotation(spark, sample_dir).select("dataset_id", "status").collect()
    )
    assert statuses.keys() == {
        row["dataset_id"] for row in read_table_rows(sample_dir, "catalog_columns")
    }
    assert set(statuses.values()) == {"complete", "out_of_attempts"}


def test_throttling_respects_per_minute_limits(spark):
    limits = RateLimits(
        requests_per_minute=30, tokens_per_minute=20_000, request_tokens=3000, workers=2
    )
    sizes_df = create_df(
        spark,
        "tokens bigint",
        *[(tokens,) for tokens in [100] * 60 + [3000, 100, 3000] * 30],
    )
    elapsed, requests = 0.0, []
    for tokens, delay in sizes_df.select(
        "tokens", limits.pause(col("tokens"))
    ).collect():
        elapsed += delay
        requests.append((elapsed, tokens))
    for start, _ in requests:
        window_tokens = [
            tokens for sent_at, tokens in requests if start <= sent_at < start + 60
        ]
        assert limits.workers * len(window_tokens) <= limits.requests_per_minute
        assert limits.workers * sum(window_tokens) <= limits.tokens_per_minute
