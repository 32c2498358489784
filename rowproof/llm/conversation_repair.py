"""Repair chat transcripts into an optional system turn followed by pairs of user and assistant turns.

A turn's fault is the first that applies: *blank* (only ASCII whitespace), *duplicate* (an earlier turn in the
conversation has the same role and text) or *truncated* (it doesn't end in ``.``, ``!`` or ``?``). The edits and their
costs are Keep (0), Rerole to user or assistant (3), Delete (4; required for blank and duplicate turns) and Insert an
empty turn (3). Retaining a truncated turn costs an extra 3. The minimum-cost edit sequence is chosen, with ties broken
by the ASCII order of the *audit*, the string of edit initials.

Spark sorts the turns, detects faults and applies the edits; the search only receives one character per turn, never the
text. Long conversations are split into runs that are searched in parallel, and a tree over the runs' transition costs
determines each run's entry and goal states. The result is identical to a single search over the whole conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_max,
    array_min,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    expr,
    get,
    inline,
    left,
    lit,
    monotonically_increasing_id,
    posexplode,
    replace,
    right,
    row_number,
    rtrim,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from rowproof.functions.names import column
from rowproof.llm import edit_search
from rowproof.llm.documents import text_or_empty
from rowproof.llm.edit_search import AFTER_USER, FINISHED, START, UNUSABLE, EditSearch
from rowproof.operators.joins import lookup_join, measured
from rowproof.operators.running_totals import with_running_total
from rowproof.sources.scratch import checkpoint, stage

FAULTS = ("blank", "duplicate", "truncated")
_TRANSITIONS_SCHEMA = "array<array<array<bigint>>>"
_PLAN_SCHEMA = "struct<cost: bigint, audit: string, steps: array<struct<edit: string, source: int, role: string>>>"
_NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"
_WHITESPACE = " \t\n\x0b\x0c\r"


def _make_row_udf(
    func: Callable[..., object], return_type: str, remember: bool = False
) -> Callable[..., Column]:
    """Wrap a row-wise function of small values as an Arrow UDF. With ``remember``, memoize results per batch."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def process_batch(*columns: pa.Array) -> pa.Array:
        compute = cache(func) if remember else func
        return pa.array(
            list(map(compute, *(values.to_pylist() for values in columns))), arrow_type
        )

    return arrow_udf(process_batch, return_type)


def _plan_repair(signature: str, entry: int, goal: int) -> dict:
    """Return the minimum cost, its audit, and an (edit, source turn index, new role) step per repaired turn."""
    cost, audit = EditSearch(signature, goal).cheapest(entry)
    steps = []
    source_index = 0
    expects_assistant = entry == AFTER_USER
    for edit in audit:
        if edit == "K":
            steps.append((edit, source_index, None))
            expects_assistant = signature[source_index] in "uU"
        elif edit != "D":
            steps.append(
                (
                    edit,
                    source_index if edit == "R" else None,
                    "assistant" if expects_assistant else "user",
                )
            )
            expects_assistant = not expects_assistant
        source_index += edit != "I"
    return {"cost": cost, "audit": audit, "steps": steps}


def _group_into_runs(df: DataFrame) -> DataFrame:
    """Aggregate rows with ``run`` and ``repeated`` columns into each run's sorted ``turns`` and ``signature``."""
    fault = (
        when(~col("text").rlike(_NON_WHITESPACE_PATTERN), "blank")
        .when(col("repeated"), "duplicate")
        .when(
            ~right(rtrim("text", lit(_WHITESPACE)), lit(1)).isin(".", "!", "?"),
            "truncated",
        )
    )

    def encode_turn(turn: Column) -> Column:
        initial = left(turn["role"], lit(1))
        role_code = when(initial.isin("s", "u", "a"), initial).otherwise("o")
        usable_code = when(turn["fault"].isNull(), role_code).when(
            turn["fault"] == "truncated", upper(role_code)
        )
        return usable_code.otherwise(UNUSABLE)

    turns = sort_array(
        collect_list(struct("turn", "role", "text", "repeated", fault.alias("fault")))
    )
    runs = df.groupBy("conversation", "run").agg(turns.alias("turns"))
    return runs.withColumn("signature", array_join(transform("turns", encode_turn), ""))


def _single_run_route() -> dict[str, Column]:
    null_turn = lit(None).cast("struct<turn: bigint, role: string>")
    return {"entry": lit(START), "goal": lit(FINISHED), "before": null_turn}


def _build_short_runs(df: DataFrame) -> DataFrame:
    """Build one run per conversation with a single shuffle."""
    is_duplicate = (
        row_number().over(
            Window.partitionBy("conversation", "role", "text").orderBy("turn")
        )
        > 1
    )
    flagged = df.repartition("conversation").withColumns(
        {"repeated": is_duplicate, "run": lit(0).cast("bigint")}
    )
    return _group_into_runs(flagged).withColumns(
        {**_single_run_route(), "whole": lit(True)}
    )


def _resolve_routes(nodes: DataFrame, fan_in: int) -> DataFrame:
    """Resolve each run's ``entry``, ``goal`` and preceding turn (``before``) from the ``crossings`` and ``last`` turns.

    If a conversation has more than ``fan_in`` runs, adjacent runs are first merged and routed recursively.
    """
    nodes = checkpoint(nodes)
    is_root = (
        nodes.groupBy("conversation").count().where(col("count") > fan_in).isEmpty()
    )
    parent_id = lit(0) if is_root else expr(f"run DIV {fan_in}")
    children = sort_array(collect_list(struct("run", "crossings", "last"))).alias(
        "children"
    )
    parents = nodes.groupBy("conversation", parent_id.alias("run")).agg(children)
    if is_root:
        parents = parents.withColumns(_single_run_route())
    else:
        transitions = _make_row_udf(edit_search.chained, _TRANSITIONS_SCHEMA)(
            "children.crossings"
        ).alias("crossings")
        parent_nodes = parents.select(
            "conversation",
            "run",
            transitions,
            element_at("children.last", -1).alias("last"),
        )
        parents = parents.join(
            _resolve_routes(parent_nodes, fan_in), ["conversation", "run"]
        )
    states = _make_row_udf(edit_search.route, "array<int>")(
        "children.crossings", "entry", "goal"
    )

    def route_child(child: Column, index: Column) -> Column:
        return struct(
            child["run"].alias("run"),
            col("states")[index].alias("entry"),
            col("states")[index + 1].alias("goal"),
            coalesce(get("children", index - 1)["last"], "before").alias("before"),
        )

    return parents.withColumn("states", states).select(
        "conversation", inline(transform("children", route_child))
    )


def _build_long_runs(df: DataFrame, run_turns: int, fan_in: int) -> DataFrame:
    """Sort conversations globally and split them into runs, so that a task only needs one run at a time."""
    sort_keys = ["conversation", "turn", "role", "text", "copy"]
    # Give identical rows distinct ids so that range partitioning can spread them across partitions too.
    with_ids = stage(
        df.withColumn("copy", monotonically_increasing_id()), "long-conversations"
    )
    sorted_df = with_ids.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    indexed = stage(
        sorted_df.withColumn("place", monotonically_increasing_id()), "ordered-turns"
    )
    first_seen = indexed.groupBy("conversation", "role", sha2("text", 256)).agg(
        F.min("place").alias("place")
    )
    flagged = indexed.join(
        first_seen.select("place", lit(False).alias("repeated")), "place", "left"
    ).fillna(True)
    runs = stage(
        _group_into_runs(flagged.withColumn("run", expr(f"place DIV {run_turns}"))),
        "runs",
    )

    last_turn = element_at("turns", -1)
    nodes = runs.select(
        "conversation",
        "run",
        _make_row_udf(edit_search.crossings, _TRANSITIONS_SCHEMA, remember=True)(
            "signature"
        ).alias("crossings"),
        struct(
            last_turn["turn"].alias("turn"),
            left(last_turn["role"], lit(1)).alias("role"),
        ).alias("last"),
    )
    return runs.join(
        _resolve_routes(nodes, fan_in), ["conversation", "run"]
    ).withColumn("whole", lit(False))


def _apply_repairs(runs: DataFrame) -> DataFrame:
    def count_turns(predicate: Callable[[Column, Column], Column]) -> Column:
        return size(F.filter("turns", predicate)).cast("bigint")

    def get_previous(field: str, index: Column) -> Column:
        return when(index > 0, get("turns", index - 1)[field]).otherwise(
            col("before")[field]
        )

    def is_invalid_transition(turn: Column, index: Column) -> Column:
        initials = [
            left(role, lit(1)) for role in (get_previous("role", index), turn["role"])
        ]
        return ~concat(*initials).isin("su", "ua", "au")

    def has_new_number(turn: Column, index: Column) -> Column:
        return turn["turn"].isNotNull() & ~turn["turn"].eqNullSafe(
            get_previous("turn", index)
        )

    def apply_step(step: Column) -> Column:
        source = get("turns", step["source"])
        return struct(
            source["turn"].alias("turn"),
            coalesce(step["role"], source["role"]).alias("role"),
            coalesce(source["text"], lit("")).alias("text"),
            step["edit"].alias("edit"),
        )

    def deleted_turn_or_null(turn: Column, edit: Column) -> Column:
        reason = coalesce(turn["fault"], lit("misplaced")).alias("reason")
        return when(
            edit == "D",
            struct(
                *[turn[name].alias(name) for name in ("turn", "role", "text")], reason
            ),
        )

    turn_edits = split(replace("plan.audit", lit("I")), "")
    planned = runs.withColumn(
        "plan",
        _make_row_udf(_plan_repair, _PLAN_SCHEMA, remember=True)(
            "signature", "entry", "goal"
        ),
    )
    return planned.select(
        col("conversation.id").alias("conv_id"),
        "run",
        "whole",
        array_min("turns.turn").alias("first_turn"),
        array_max("turns.turn").alias("last_turn"),
        count_turns(has_new_number).alias("turn_numbers"),
        *[
            expr(
                f"bigint(size(filter(turns.fault, fault -> fault = '{name}'))) AS {name}"
            )
            for name in FAULTS
        ],
        count_turns(is_invalid_transition).alias("illegal"),
        "plan.cost",
        "plan.audit",
        transform("plan.steps", apply_step).alias("repaired"),
        array_compact(zip_with("turns", turn_edits, deleted_turn_or_null)).alias(
            "deleted"
        ),
    )


def repair_conversations(
    turns: DataFrame,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
    whole_turns: int = 512,
    run_turns: int = 64,
    fan_in: int = 1024,
) -> DataFrame:
    """Return one row per ``conv_id`` and ``run``: fault counts, ``cost``, ``audit``, ``repaired`` and ``deleted`` turns.

    A conversation of up to ``whole_turns`` rows is a single run, flagged ``whole``. Longer ones are split into runs of
    at most ``run_turns`` rows, and each task routes up to ``fan_in`` runs at a time. These sizes never affect the
    repair itself. Pass the result to ``repaired_turns``, ``renumber_turns``, ``deleted_turns``, ``repair_summary`` or
    ``repair_digests``.

    Turns are sorted by turn number (nulls first), then by role and text, so a repeated row counts as a duplicate. A
    null role or text is treated as an empty string, and rows with a null id form one conversation. Other columns are
    ignored, and empty input gives an empty result.
    """
    if min(whole_turns, run_turns) < 1 or fan_in < 2:
        raise ValueError(
            "A run needs at least one turn, and a task must route at least two runs."
        )
    df = turns.select(
        struct(column(id_column).alias("id")).alias("conversation"),
        column(turn_column).cast("bigint").alias("turn"),
        text_or_empty(role_column).alias("role"),
        text_or_empty(text_column).alias("text"),
    )
    long_ids = measured(
        df.groupBy("conversation")
        .count()
        .where(col("count") > whole_turns)
        .drop("count")
    )
    if not long_ids.rows:
        return _apply_repairs(_build_short_runs(df))
    short_df, long_df = (
        long_ids.joined_to(df, ["conversation"], how)
        for how in ("left_anti", "left_semi")
    )
    return _apply_repairs(_build_short_runs(short_df)).unionByName(
        _apply_repairs(_build_long_runs(long_df, run_turns, fan_in))
    )


def repaired_turns(repairs: DataFrame) -> DataFrame:
    """Return the repaired turns, whose order is given by ``run`` and ``position``. Inserted turns have a null ``turn``."""
    exploded = repairs.select(
        "conv_id", "run", posexplode("repaired").alias("position", "repaired")
    )
    return exploded.select("conv_id", "run", "position", "repaired.*")


def deleted_turns(repairs: DataFrame) -> DataFrame:
    """Return every deleted turn with its ``conv_id``, ``turn``, ``role``, ``text`` and ``reason``.

    The reason is the turn's fault, or 'misplaced' for a valid turn deleted to restore the role order. Together with the
    non-inserted ``repaired_turns``, these account for each input row exactly once.
    """
    return repairs.select("conv_id", inline("deleted"))


def _compute_turn_offsets(runs: DataFrame) -> DataFrame:
    """Compute each run's ``first`` turn number: a global running total minus its value at the conversation's start."""
    sizes = runs.select("conversation", "run", size("repaired").alias("size"))
    totals = with_running_total(sizes, ["conversation", "run"], col("size"), "total")
    run_starts = totals.selectExpr(
        "conversation", "run", "bigint(total) - size AS start"
    )
    conversation_starts = run_starts.groupBy("conversation").agg(
        F.min("start").alias("origin")
    )
    return lookup_join(run_starts, conversation_starts, ["conversation"]).selectExpr(
        "conversation", "run", "start - origin AS first"
    )


def renumber_turns(repairs: DataFrame) -> DataFrame:
    """Return the repaired turns in the input schema: ``conv_id``, ``turn`` (consecutive from 0), ``role`` and ``text``.

    Each row also has ``edit`` and ``source_turn``. ``repairs`` is read three times, so materialize it first.
    """
    runs = repairs.select(
        struct("conv_id").alias("conversation"), "run", "whole", "repaired"
    )
    whole_runs = runs.where("whole").withColumn("first", lit(0))
    split_runs = runs.where("NOT whole")
    with_offsets = whole_runs.unionByName(
        split_runs.join(
            _compute_turn_offsets(split_runs).hint("merge"), ["conversation", "run"]
        )
    )
    turns = with_offsets.select(
        "conversation.conv_id",
        "first",
        posexplode("repaired").alias("position", "mended"),
    )
    return turns.selectExpr(
        "conv_id",
        "first + position AS turn",
        "mended.role",
        "mended.text",
        "mended.edit",
        "mended.turn AS source_turn",
    )


def _count_gaps(
    first_turn: Column, last_turn: Column, distinct_count: Column
) -> Column:
    missing = coalesce(
        last_turn.cast("decimal(20, 0)") - first_turn + 1 - distinct_count, lit(0)
    )
    return missing.try_cast("bigint").alias("gaps")


def repair_summary(repairs: DataFrame) -> DataFrame:
    """Total each conversation's missing turn numbers (``gaps``), faults, ``illegal`` role transitions and ``cost``.

    ``gaps`` is 0 if there are no turn numbers, and null if it overflows a bigint.
    """
    gaps = _count_gaps(F.min("first_turn"), F.max("last_turn"), F.sum("turn_numbers"))
    return repairs.groupBy("conv_id").agg(
        gaps, *[F.sum(name).alias(name) for name in (*FAULTS, "illegal", "cost")]
    )


def _compute_streaming_digests(transcripts: DataFrame) -> DataFrame:
    """Hash each long conversation in one task, since SHA-256 is sequential. Runs are streamed; only the audit is buffered."""
    schema = transcripts.select(
        "conv_id", "audit", col("transcript").alias("repaired_sha256")
    ).schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for conv_id, runs in groupby(rows, lambda row: row["conv_id"]):
            audits = []
            hasher = hashlib.sha256()
            separator = ""
            for run in runs:
                audits.append(run["audit"])
                if run["transcript"]:
                    hasher.update((separator + run["transcript"]).encode())
                    separator = "\n"
            yield pa.record_batch(
                [[conv_id], ["".join(audits)], [hasher.hexdigest()]], arrow_schema
            )

    return (
        transcripts.repartition("conv_id")
        .sortWithinPartitions("conv_id", "run")
        .mapInArrow(hash_partition, schema)
    )


def repair_digests(repairs: DataFrame) -> DataFrame:
    """Return ``repair_summary`` plus the full ``audit`` and the SHA-256 of the repaired ``role:text`` lines."""
    lines = transform(
        "repaired", lambda turn: concat(turn["role"], lit(":"), turn["text"])
    )
    repairs = repairs.withColumn("transcript", array_join(lines, "\n"))
    gaps = _count_gaps(col("first_turn"), col("last_turn"), col("turn_numbers"))
    whole_runs = repairs.where("whole").select(
        "conv_id",
        gaps,
        *FAULTS,
        "illegal",
        "cost",
        "audit",
        sha2("transcript", 256).alias("repaired_sha256"),
    )
    split_runs = repairs.where("NOT whole")
    digests = _compute_streaming_digests(
        split_runs.select("conv_id", "run", "audit", "transcript")
    ).withColumnRenamed("conv_id", "id")
    return whole_runs.unionByName(
        repair_summary(split_runs).join(digests, expr("conv_id <=> id")).drop("id")
    )
