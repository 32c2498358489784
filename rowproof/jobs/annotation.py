"""Generate metadata and rules for a catalog or for real tables with an LLM, subject to its rate limits.

The model is either a picklable function that maps a prompt to a reply and runs on the executors, or a
``RecordedReplies`` instance that replays earlier replies. Evidence is never truncated; it is split across as many
requests as needed. Replies are persisted before use and validated as untrusted input, so a run that is interrupted
or exhausts its daily token quota can resume later without sending duplicate requests.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_min,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    floor,
    from_json,
    greatest,
    inline,
    length,
    lit,
    max_by,
    min_by,
    mode,
    octet_length,
    pmod,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from rowproof.functions import patterns
from rowproof.functions.numbers import safe_divide
from rowproof.functions.python_text import literal_as_json, deduplicate_json_keys
from rowproof.functions.text import shape
from rowproof.operators.joins import lookup_join, salted_join
from rowproof.operators.replies import check_metadata_replies, with_rule_verdicts
from rowproof.operators.reshape import latest_per_key, union_all
from rowproof.operators.running_totals import with_running_total
from rowproof.plans.rules import CATEGORIES, CATEGORY_BY_TYPE, SEVERITIES
from rowproof.sources.outputs import OutputFolder
from rowproof.sources.scratch import checkpoint, stage

Model = Callable[[str], str]

_EVIDENCE_HEADING = "Evidence:"
METADATA_TASK = (
    "Describe the dataset below, which has a JSON object for each column. Answer with one JSON object and nothing "
    "else. It has dataset_metadata, an object with dataset_name, contains_pii (boolean) and business_domain, and "
    "columns, a list with one object per column. Each has column_name, semantic_type, pii_category "
    "(direct_identifier, indirect_identifier or null) and recommended_quality_rules, a list of objects with "
    f"rule_type, expression (a pattern or null), severity ({', '.join(SEVERITIES)}) and description. In masked "
    "examples, A stands for letters and 9 for digits."
)
RULES_TASK = (
    "Write data quality rules for the dataset below. Answer with one JSON list and nothing else. Each rule has "
    f"rule_id, rule_category ({', '.join(CATEGORIES)}), rule_type ({', '.join(CATEGORY_BY_TYPE)}), target_columns, "
    "condition (a Spark SQL predicate that is true for good rows), evaluation_metric, threshold (0 to 1), severity "
    f"({', '.join(SEVERITIES)}) and recommended_action. Use numeric rule types only where the data_type is numeric. "
    "Patterns must admit the variations seen in the examples."
)

_REQUEST_KEY = ["dataset_id", "part"]
_REPLY_SCHEMA = "dataset_id bigint, part bigint, attempt int, tokens bigint, body string, call_error string, asked_at double"
# Columns are first hashed into groups of about this size, so no single task has to batch an entire wide dataset.
_COLUMNS_PER_GROUP = 64
_PARTS_PER_GROUP = 2**24
# Bytes reserved in each prompt for the evidence heading and the previous reply's rejection reason.
_PROMPT_OVERHEAD_BYTES = 200
_MIN_EVIDENCE_BYTES = 600
# Conservative estimate for JSON; overestimating the token count only slows the job down.
_BYTES_PER_TOKEN = 3
_SECONDS_PER_DAY = 24 * 60 * 60


@dataclass(frozen=True)
class RateLimits:
    """The model provider's rate limits, split evenly across ``workers`` tasks.

    A request costs its prompt tokens plus ``reply_tokens``, and may cost at most ``request_tokens``.
    """

    requests_per_minute: int = 28
    tokens_per_minute: int = 5_500
    tokens_per_day: int = 450_000
    request_tokens: int = 3_500
    reply_tokens: int = 1_000
    workers: int = 1
    attempts: int = 5

    def __post_init__(self) -> None:
        if (
            self.requests_per_minute <= self.workers
            or self.tokens_per_minute <= self.workers * self.request_tokens
        ):
            raise ValueError(
                "The limits per minute must allow more than one request per worker."
            )
        if self.evidence_bytes < _MIN_EVIDENCE_BYTES:
            raise ValueError(
                "request_tokens leaves no room for evidence beside the task and the reply."
            )

    @property
    def evidence_bytes(self) -> int:
        """Maximum evidence size per request, in bytes."""
        task_bytes = max(len(task.encode()) for task in (METADATA_TASK, RULES_TASK))
        return (
            (self.request_tokens - self.reply_tokens) * _BYTES_PER_TOKEN
            - task_bytes
            - _PROMPT_OVERHEAD_BYTES
        )

    def pause(self, tokens: Column) -> Column:
        """Return the number of seconds a worker sleeps before sending a request.

        Sleeping first keeps throttling stateless, so the limits also hold across task retries. Each worker
        reserves headroom for one request whose delay started before a given one-minute window.
        """
        request_delay = lit(1 / (self.requests_per_minute - self.workers))
        token_delay = tokens / (
            self.tokens_per_minute - self.workers * self.request_tokens
        )
        return 60 * self.workers * greatest(request_delay, token_delay)

    def spacing(self, tokens: Column) -> Column:
        """Return the seconds between requests at a rate that is sustainable for days under all three limits."""
        daily_interval = (
            _SECONDS_PER_DAY
            * tokens
            / greatest(tokens, lit(self.tokens_per_day - self.request_tokens))
        )
        return greatest(self.pause(tokens) / self.workers, daily_interval)


@dataclass(frozen=True)
class RecordedReplies:
    """Previously recorded replies that are replayed instead of calling the model.

    ``replies`` has ``reply_id``, ``dataset_id``, ``stage`` ('metadata' or 'rules'), ``attempt`` and ``body``.
    Requests are built, sized and costed as for a live model. No provider is called, so nothing is throttled;
    the ``schedule`` table shows when the rate limits would allow each request.
    """

    replies: DataFrame

    def answer(self, requests: DataFrame, stage: str) -> DataFrame:
        """Look up each request's reply. Duplicates keep the lowest ``reply_id``; a missing reply is a failed call."""
        grouped_replies = self.replies.where(col("stage") == stage).groupBy(
            "dataset_id", "attempt"
        )
        bodies = grouped_replies.agg(min_by("body", "reply_id").alias("body"))
        return salted_join(
            requests.drop("prompt"), bodies, ["dataset_id", "attempt"]
        ).select(
            *_REQUEST_KEY,
            "attempt",
            "tokens",
            "body",
            when(col("body").isNull(), "No reply is recorded.").alias("call_error"),
            lit(None).cast("double").alias("asked_at"),
        )


def _build_evidence_lines(columns: DataFrame, reveal_values: bool) -> DataFrame:
    def mask_value(value: Column) -> Column:
        can_reveal = (
            lit(reveal_values)
            & ~patterns.holds_email(value)
            & ~patterns.holds_phone(value)
        )
        return when(can_reveal, value).otherwise(shape(value))

    values = array_compact("sample_values")
    column_profile = struct(
        "dataset_name",
        "column_name",
        "data_type",
        *[F.round(name, 4).alias(name) for name in ("null_ratio", "distinct_ratio")],
        array_max(transform(values, length)).alias("longest"),
        array_distinct(transform(values, mask_value)).alias("examples"),
    )
    group_counts = columns.groupBy("dataset_id").agg(
        ceil(count("*") / _COLUMNS_PER_GROUP).alias("groups")
    )
    lines = columns.select(
        "dataset_id", "column_id", "column_name", to_json(column_profile).alias("line")
    )
    group = pmod(xxhash64("column_id"), "groups").alias("group")
    return lookup_join(lines, group_counts, ["dataset_id"], "inner").select(
        "dataset_id", group, "column_name", "line"
    )


def build_column_evidence(catalog: DataFrame, reveal_values: bool) -> DataFrame:
    """Return each catalog row's ``group`` and a JSON ``line`` with its statistics and all distinct examples.

    Unless ``reveal_values`` is set, examples are masked so that only their shapes leave the cluster. Values that
    contain an email address or a phone number are always masked.
    """
    values = array_compact("sample_values")
    stats = {
        "data_type": lit("string"),
        "null_ratio": 1 - safe_divide(size(values), size("sample_values")),
        "distinct_ratio": safe_divide(size(array_distinct(values)), size(values)),
    }
    return _build_evidence_lines(catalog.withColumns(stats), reveal_values)


def _batch_into_requests(lines: DataFrame, limits: RateLimits) -> DataFrame:
    """Batch lines into request-sized ``evidence`` per ``dataset_id`` and ``part``. Long lines may span requests."""
    max_chunk_bytes = limits.evidence_bytes // 4
    # A UTF-8 character takes at most four bytes.
    split_line = regexp_extract_all(
        "line", lit(f"(?s).{{1,{max_chunk_bytes // 4}}}"), 0
    )
    chunks = when(octet_length("line") <= max_chunk_bytes, array("line")).otherwise(
        split_line
    )
    sort_key = struct("column_name", xxhash64("line").alias("line"), "pos")
    exploded = lines.select("*", posexplode(chunks)).select(
        "dataset_id", "group", sort_key.alias("place"), "pos", "col"
    )
    window = (
        Window.partitionBy("dataset_id", "group")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    byte_offset = coalesce(F.sum(octet_length("col") + 1).over(window), lit(0))
    part = col("group") * _PARTS_PER_GROUP + floor(
        byte_offset / (limits.evidence_bytes - max_chunk_bytes - 1)
    )
    text = concat(when(col("pos") == 0, "\n").otherwise(""), "col").alias("text")
    sorted_chunks = sort_array(collect_list(struct("place", text))).alias("pieces")
    batches = (
        exploded.withColumn("part", part).groupBy(*_REQUEST_KEY).agg(sorted_chunks)
    )
    return stage(
        batches.select(*_REQUEST_KEY, array_join("pieces.text", "").alias("evidence")),
        "evidence",
    )


def _send_requests(
    requests: DataFrame, model: Model, limits: RateLimits, remaining_tokens: int
) -> DataFrame:
    """Send requests until the token budget is exhausted. A call that raises produces a reply with a null body."""
    worker_budget = remaining_tokens // limits.workers

    def send_batches(batches):
        tokens_used = 0
        for batch in batches:
            batch = batch[batch["tokens"].cumsum() + tokens_used <= worker_budget]
            tokens_used += batch["tokens"].sum()
            replies = []
            for prompt, delay in zip(batch["prompt"], batch["pause"]):
                time.sleep(delay)
                try:
                    replies.append((model(prompt), None, time.time()))
                except Exception as error:
                    replies.append((None, repr(error), time.time()))
            if replies:
                reply_columns = dict(
                    zip(("body", "call_error", "asked_at"), zip(*replies))
                )
                yield batch.drop(columns=["prompt", "pause"]).assign(**reply_columns)

    throttled = requests.select(
        *_REQUEST_KEY,
        "attempt",
        "tokens",
        "prompt",
        limits.pause(col("tokens")).alias("pause"),
    )
    return throttled.repartition(limits.workers, xxhash64(*_REQUEST_KEY)).mapInPandas(
        send_batches, _REPLY_SCHEMA
    )


def _validate_metadata_replies(replies: DataFrame) -> DataFrame:
    """Validate metadata replies. Models often return a Python dict literal instead of JSON, so both are accepted."""
    return check_metadata_replies(replies, _normalize_to_json).drop("status")


def _normalize_to_json(body: Column) -> Column:
    return coalesce(literal_as_json(body), deduplicate_json_keys(body))


def _validate_rule_replies(replies: DataFrame) -> DataFrame:
    """Validate rule replies. One invalid rule rejects the whole list, so no rule is silently dropped."""
    reason = array_min("verdicts.reason").alias("reason")
    return with_rule_verdicts(replies).select(
        *replies.columns, reason, col("verdicts.rule").alias("rules")
    )


@dataclass(frozen=True)
class _AnnotationStage:
    """A stage's name, reply table, task prompt and validator, which adds the rejection ``reason``."""

    stage: str
    table: str
    task: str
    judged: Callable[[DataFrame], DataFrame]


_METADATA_STAGE = _AnnotationStage(
    "metadata", "metadata_replies", METADATA_TASK, _validate_metadata_replies
)
_RULES_STAGE = _AnnotationStage(
    "rules", "rule_replies", RULES_TASK, _validate_rule_replies
)


def _get_remaining_tokens(output: OutputFolder, limits: RateLimits) -> int:
    is_recent = col("asked_at") > time.time() - _SECONDS_PER_DAY
    tables = [
        output.appended(step.table)
        for step in (_METADATA_STAGE, _RULES_STAGE)
        if output.has(step.table)
    ]
    return limits.tokens_per_day - sum(
        table.where(is_recent).agg(F.sum("tokens")).first()[0] or 0 for table in tables
    )


def _get_pending_requests(
    step: _AnnotationStage,
    evidence: DataFrame,
    limits: RateLimits,
    output: OutputFolder,
) -> DataFrame:
    """Build prompts for requests with attempts left and no accepted reply. Retries include the rejection reason."""
    if output.has(step.table):
        replies = output.appended(step.table).select(*_REQUEST_KEY, "attempt", "reason")
        history = evidence.join(
            latest_per_key(replies, _REQUEST_KEY, ["attempt"]), _REQUEST_KEY, "left"
        ).fillna(0)
    else:
        history = evidence.withColumns(
            {"attempt": lit(0), "reason": lit(None).cast("string")}
        )
    is_pending = (col("attempt") == 0) | (
        col("reason").isNotNull() & (col("attempt") < limits.attempts)
    )
    feedback = concat(lit("Your last answer was rejected: "), col("reason"))
    requests = history.where(is_pending).select(
        *_REQUEST_KEY,
        (col("attempt") + 1).alias("attempt"),
        concat_ws(
            "\n", lit(step.task), feedback, lit(_EVIDENCE_HEADING), "evidence"
        ).alias("prompt"),
    )
    return requests.withColumn(
        "tokens", ceil(octet_length("prompt") / _BYTES_PER_TOKEN) + limits.reply_tokens
    )


def _request_with_retries(
    step: _AnnotationStage,
    evidence: DataFrame,
    model: Model | RecordedReplies,
    limits: RateLimits,
    output: OutputFolder,
) -> DataFrame:
    """Retry until every request has an accepted reply or runs out of attempts or tokens. Return all replies so far."""
    while True:
        requests = _get_pending_requests(step, evidence, limits, output)
        if isinstance(model, RecordedReplies):
            raw_replies = model.answer(requests, step.stage)
        else:
            # Model calls cost money, so checkpoint the replies before any further processing.
            raw_replies = checkpoint(
                _send_requests(
                    requests, model, limits, _get_remaining_tokens(output, limits)
                )
            )
        with output.publish(step.table) as release:
            replies = release.write(step.table, step.judged(raw_replies))
        if replies.where(
            col("reason").isNotNull() & (col("attempt") < limits.attempts)
        ).isEmpty():
            return output.appended(step.table)


def _get_request_status(
    evidence: DataFrame, replies: DataFrame, limits: RateLimits
) -> DataFrame:
    """Return each request's ``waiting`` flag, its cost, and the ``reason`` if it has failed permanently."""
    reply_stats = replies.groupBy(*_REQUEST_KEY).agg(
        F.max("attempt").alias("requests"),
        max_by("reason", "attempt").alias("reason"),
        F.sum("tokens").alias("tokens"),
        F.sum(limits.pause(col("tokens")) / limits.workers).alias("provider_seconds"),
    )
    is_rejected = col("reason").isNotNull()
    is_exhausted = col("requests") >= limits.attempts
    requests = evidence.select(*_REQUEST_KEY).join(reply_stats, _REQUEST_KEY, "left")
    is_waiting = col("requests").isNull() | (is_rejected & ~is_exhausted)
    return requests.withColumns(
        {"waiting": is_waiting, "reason": when(is_exhausted, col("reason"))}
    ).fillna(0)


def _build_schedule(replies: Sequence[DataFrame], limits: RateLimits) -> DataFrame:
    """Assign a zero-based ``day`` and ``minute`` to the requests of both stages, in the order they were made."""
    requests = union_all(
        stage_replies.select(
            lit(step.stage).alias("stage"), "attempt", *_REQUEST_KEY, "tokens"
        )
        for step, stage_replies in zip((_METADATA_STAGE, _RULES_STAGE), replies)
    )
    schedule = with_running_total(
        requests,
        ["stage", "attempt", *_REQUEST_KEY],
        limits.spacing(col("tokens")),
        "second",
    )
    second = col("second")
    return schedule.withColumns(
        {
            "day": floor(second / _SECONDS_PER_DAY),
            "minute": floor(second % _SECONDS_PER_DAY / 60),
        }
    )


def annotate_catalog(
    catalog: DataFrame,
    model: Model | RecordedReplies,
    output_dir: str,
    limits: RateLimits = RateLimits(),
    reveal_values: bool = False,
) -> DataFrame:
    """Request each dataset's metadata and then its rules, retrying rejected replies with the rejection reason.

    Publishes every raw reply, the accepted ``documents`` and ``rules``, and ``datasets``, which is returned.
    Each dataset's ``status`` is 'complete', 'waiting' (daily token quota exhausted; a later run resumes) or
    'out_of_attempts' with a ``reason``. ``provider_seconds`` is the time its requests take under the per-minute
    limits. ``schedule`` has the ``day`` and ``minute`` of each request at a steady rate within all limits, and a
    dataset's ``last_day`` is the day of its last request.
    """
    lines = stage(build_column_evidence(catalog, reveal_values), "columns")
    return _annotate(
        lines, lines, model, OutputFolder(catalog.sparkSession, output_dir), limits
    )


def annotate_tables(
    evidence: DataFrame,
    model: Model | RecordedReplies,
    output_dir: str,
    limits: RateLimits = RateLimits(),
    reveal_values: bool = False,
) -> DataFrame:
    """Like ``annotate_catalog``, but for the evidence documents produced by ``exports.run_evidence``.

    The model receives declared types and full-table ratios, with 10 sample rows for metadata and 20 for rules.
    """
    columns = evidence.select("dataset_id", "dataset_name", inline("columns"))
    columns = columns.withColumnRenamed("column_position", "column_id")
    metadata_lines, rule_lines = (
        _build_evidence_lines(
            columns.withColumn("sample_values", from_json(sample_col, "array<string>")),
            reveal_values,
        )
        for sample_col in ("metadata_sample", "rules_sample")
    )
    return _annotate(
        metadata_lines,
        rule_lines,
        model,
        OutputFolder(evidence.sparkSession, output_dir),
        limits,
    )


def _annotate(
    metadata_lines: DataFrame,
    rule_lines: DataFrame,
    model: Model | RecordedReplies,
    output: OutputFolder,
    limits: RateLimits,
) -> DataFrame:
    metadata_requests = _batch_into_requests(metadata_lines, limits)
    metadata_replies = _request_with_retries(
        _METADATA_STAGE, metadata_requests, model, limits, output
    )
    metadata_status = checkpoint(
        _get_request_status(metadata_requests, metadata_replies, limits)
    )
    documents = metadata_replies.where(col("reason").isNull()).select(
        *_REQUEST_KEY, "document.*"
    )

    # Request rules only for groups whose metadata is complete, sending each column's metadata with its evidence.
    group = floor(col("part") / _PARTS_PER_GROUP).alias("group")
    incomplete_groups = metadata_status.where(
        col("waiting") | col("reason").isNotNull()
    ).select("dataset_id", group)
    column_metadata = documents.select(
        "dataset_id", group, explode("columns").alias("column")
    ).select(
        "dataset_id", "group", "column.column_name", to_json("column").alias("line")
    )
    ready_lines = rule_lines.unionByName(column_metadata.distinct()).join(
        incomplete_groups, ["dataset_id", "group"], "left_anti"
    )
    rule_requests = _batch_into_requests(ready_lines, limits)
    rule_replies = _request_with_retries(
        _RULES_STAGE, rule_requests, model, limits, output
    )
    rules = (
        rule_replies.where(col("reason").isNull())
        .select("dataset_id", inline("rules"))
        .distinct()
    )

    status = when(count("reason") > 0, "out_of_attempts").when(
        bool_or("waiting"), "waiting"
    )
    progress = (
        metadata_status.unionByName(
            _get_request_status(rule_requests, rule_replies, limits)
        )
        .groupBy("dataset_id")
        .agg(
            status.otherwise("complete").alias("status"),
            F.min("reason").alias("reason"),
            *[
                F.sum(metric).alias(metric)
                for metric in ("requests", "tokens", "provider_seconds")
            ],
        )
    )
    with output.publish("annotations") as release:
        schedule = _build_schedule([metadata_replies, rule_replies], limits)
        documents, rules, schedule = release.write_all(
            documents=documents, rules=rules, schedule=schedule
        )
        last_days = schedule.groupBy("dataset_id").agg(F.max("day").alias("last_day"))
        dataset_metadata = documents.groupBy("dataset_id").agg(
            bool_or("dataset_metadata.contains_pii").alias("contains_pii"),
            mode("dataset_metadata.business_domain", deterministic=True).alias(
                "business_domain"
            ),
        )
        columns = documents.select(
            "dataset_id", explode("columns.column_name")
        ).distinct()
        for name, df in (("described_columns", columns), ("rule_count", rules)):
            progress = progress.join(
                df.groupBy("dataset_id").agg(count("*").alias(name)),
                "dataset_id",
                "left",
            )
        datasets = (
            progress.fillna(0)
            .join(dataset_metadata, "dataset_id", "left")
            .join(last_days, "dataset_id", "left")
        )
        return release.write("datasets", datasets)
