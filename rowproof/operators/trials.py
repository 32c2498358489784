"""Run unvalidated rules with error isolation, so a broken rule is reported without affecting the others."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from operator import attrgetter

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    count,
    count_if,
    explode,
    lit,
    percentile,
    spark_partition_id,
    when,
)
from pyspark.sql.types import NumericType

from rowproof.functions import patterns
from rowproof.functions.names import column
from rowproof.functions.numbers import finite_or_null, safe_divide
from rowproof.operators.audit import failure_counts, with_violation_columns
from rowproof.operators.correlation import compute_correlations
from rowproof.operators.reshape import (
    columns_of_type,
    unpivot_columns,
    text_columns,
    union_all,
)
from rowproof.operators.rows import SAMPLE_ROWS, sample_rows
from rowproof.operators.spreads import (
    SpreadsByMeasure,
    select_numeric,
    compute_exact_spreads,
    get_outlier_measures,
)
from rowproof.plans.rules import (
    CORRELATION_CHECK,
    EXPRESSION,
    MAX_RULES,
    OUTLIER,
    RANGE_CHECK,
    UNIQUENESS,
    Rule,
    RuleError,
    row_rules,
    rules_of_type,
)
from rowproof.plans.validation import (
    find_evaluation_errors,
    isolate_errors,
    find_rule_list_errors,
    validate_rules,
)
from rowproof.sources.tables import collect_at_most, create_local_df

MIN_CASTABLE_RATIO = 0.8

_REPORT_SCHEMA = (
    "draft_id bigint, success boolean, failure_count bigint, error_text string"
)


def _rebind_to_source_columns(source_df: DataFrame, rows_df: DataFrame) -> DataFrame:
    """Rebind ``rows_df`` to the source's column references, so conditions such as ``df.price > 0`` still resolve.

    A union takes its columns from the left side, which Spark prunes without scanning because it is empty.
    """
    return source_df.limit(0).union(rows_df)


def fetch_sample_rows(
    df: DataFrame, n: int = SAMPLE_ROWS, order_by: Sequence[str] = ()
) -> DataFrame:
    """Materialize the first ``n`` rows so that repeated dry runs do not rescan the source."""
    return _rebind_to_source_columns(
        df,
        df.sparkSession.createDataFrame(
            sample_rows(df, n, order_by).toArrow(), df.schema
        ),
    )


def load_drafts(drafts_df: DataFrame) -> dict[int, Rule]:
    """Load draft rules keyed by ``draft_id``, since their rule IDs may be missing or duplicated."""
    rows = collect_at_most(drafts_df, MAX_RULES, "draft rules")
    return {row["draft_id"]: Rule.from_record(row.asDict()) for row in rows}


def _find_sample_errors(
    sample_df: DataFrame, rules: Sequence[Rule], spreads: SpreadsByMeasure
) -> dict[Rule, str]:
    """Find row rules that raise on the sample or contain an invalid regex that the sample never exercises.

    Invalid regexes are detected by making Spark compile the rules for a task that has no rows at runtime.
    """
    nullable_schema = sample_df.schema.toNullable()
    single_partition_df = create_local_df(
        sample_df.sparkSession, [(None,) * len(nullable_schema)], nullable_schema
    ).repartition(1)
    # Skip grouped rules: comparing against per-group bounds cannot raise, and computing them takes several jobs.
    ungrouped_rules = [rule for rule in row_rules(rules) if not rule.grouped_by]
    errors: dict[Rule, str] = {}
    for input_df in (
        sample_df,
        _rebind_to_source_columns(
            sample_df, single_partition_df.where(spark_partition_id() < 0)
        ),
    ):

        def evaluate_rules(
            batch: Sequence[Rule], input_df: DataFrame = input_df
        ) -> None:
            with_violation_columns(input_df, batch, spreads).selectExpr(
                *[rule.violated_sql for rule in batch]
            ).collect()

        errors.update(
            isolate_errors(
                [rule for rule in ungrouped_rules if rule not in errors], evaluate_rules
            )
        )
    return errors


def count_failures(
    df: DataFrame, rules: Sequence[Rule], sample_df: DataFrame
) -> dict[Rule, int | str]:
    """Return each rule's failure count on ``df``, or its error message if it cannot be evaluated.

    Error checks run in order of increasing cost: against the schema, on ``sample_df`` (a sample of ``df``),
    then on all rows. Rules that reach the last step share a single pass unless one of them raises there.
    """
    # Drafts may contain duplicates and unreliable IDs, so deduplicate them and run each check once under a new ID.
    dedup_key = attrgetter("rule_type", "target_columns", "condition", "params", "code")
    checks = {
        dedup_key(rule): replace(rule, rule_id=f"trial_{index}")
        for index, rule in enumerate(rules)
    }
    results: dict[Rule, int | str] = dict(
        find_evaluation_errors(df, list(checks.values()))
    )

    def get_pending_checks() -> list[Rule]:
        return [check for check in checks.values() if check not in results]

    def record_failure_counts(batch: Sequence[Rule]) -> None:
        counts_df = failure_counts(with_violation_columns(df, batch, spreads), batch)
        counts = dict(counts_df.select("rule_id", "failure_count").collect())
        results.update({check: counts[check.rule_id] for check in batch})

    spreads = compute_exact_spreads(df, get_pending_checks())
    results.update(_find_sample_errors(sample_df, get_pending_checks(), spreads))
    results.update(isolate_errors(get_pending_checks(), record_failure_counts))
    return {rule: results[checks[dedup_key(rule)]] for rule in rules}


def _find_runtime_errors(sample_df: DataFrame, rules: Sequence[Rule]) -> list[str]:
    """Return the errors a valid rule list raises on the sample. Quartiles and ``r`` also come from the sample."""
    spreads = {}
    if measures := get_outlier_measures(rules):
        # Only SQL conditions can raise, and those use quartiles. Any statistics will do for the other rules.
        targets = [measure.target for measure in measures]
        quartiles_df = select_numeric(sample_df, targets).agg(
            *[percentile(finite_or_null(column(t)), [0.25, 0.75]) for t in targets]
        )
        spreads = {
            measure: quartiles or (None, None)
            for measure, quartiles in zip(measures, quartiles_df.first())
        }
    errors = _find_sample_errors(sample_df, rules, spreads)
    correlation_rules = rules_of_type(rules, CORRELATION_CHECK)
    errors.update(
        isolate_errors(
            correlation_rules, lambda batch: failure_counts(sample_df, batch).collect()
        )
    )
    return [f"{rule.rule_id}: {error}" for rule, error in errors.items()]


def find_dry_run_errors(sample_df: DataFrame, rules: Sequence[Rule]) -> list[str]:
    """Return validation or runtime errors for the whole rule list on a ``fetch_sample_rows`` sample, if any."""
    return find_rule_list_errors(sample_df, rules) or _find_runtime_errors(
        sample_df, rules
    )


def require_runnable(df: DataFrame, rules: Sequence[Rule]) -> None:
    """Raise a ``RuleError`` unless the rule list is valid and runs on the table's first rows."""
    validate_rules(df, rules)
    if errors := _find_runtime_errors(fetch_sample_rows(df), rules):
        raise RuleError("\n".join(errors))


def _build_report(df: DataFrame, results: Mapping[int, int | str]) -> DataFrame:
    rows = [
        (
            (draft_id, False, None, result)
            if isinstance(result, str)
            else (draft_id, True, result, None)
        )
        for draft_id, result in results.items()
    ]
    return create_local_df(df.sparkSession, rows, _REPORT_SCHEMA)


def audit_unchecked_rules(df: DataFrame, drafts: Mapping[int, Rule]) -> DataFrame:
    """Run each draft on the full table and report ``success`` with either ``failure_count`` or ``error_text``."""
    results = count_failures(df, list(drafts.values()), fetch_sample_rows(df))
    return _build_report(
        df, {draft_id: results[rule] for draft_id, rule in drafts.items()}
    )


def dry_run_rules(
    df: DataFrame,
    drafts: Mapping[int, Rule],
    n: int | None = SAMPLE_ROWS,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Report whether each draft runs on the first ``n`` rows and how many of them it flags.

    If ``n`` is None, all rows are evaluated without collecting the full table to the driver.

    An outlier rule with one numeric target may also reference the quartiles of those rows. A correlation rule with
    two numeric targets may instead reference only their coefficient ``r``, giving a failure count of 0 or 1. All
    other conditions can reference only the current row.
    """
    sample_df = (
        fetch_sample_rows(df) if n is None else fetch_sample_rows(df, n, order_by)
    )
    input_df = df if n is None else sample_df
    numeric_columns = set(columns_of_type(df, NumericType))

    def has_numeric_targets(rule: Rule, rule_type: str, target_count: int) -> bool:
        targets = rule.target_columns
        return (
            rule.rule_type == rule_type
            and len(targets) == target_count
            and numeric_columns.issuperset(targets)
        )

    def to_dry_run_rule(rule: Rule) -> Rule:
        keeps_type = (
            rule.params
            or rule.rule_type == UNIQUENESS
            or has_numeric_targets(rule, OUTLIER, 1)
        )
        return rule if keeps_type else replace(rule, rule_type=EXPRESSION)

    results_by_rule = count_failures(
        input_df, [to_dry_run_rule(rule) for rule in drafts.values()], sample_df
    )
    results = {
        draft_id: results_by_rule[to_dry_run_rule(rule)]
        for draft_id, rule in drafts.items()
    }
    for draft_id, rule in drafts.items():
        if has_numeric_targets(rule, CORRELATION_CHECK, 2) and isinstance(
            results[draft_id], str
        ):
            correlation_df = fetch_sample_rows(
                compute_correlations(input_df, [rule.target_columns]).select("r")
            )
            results[draft_id] = count_failures(
                correlation_df, [to_dry_run_rule(rule)], correlation_df
            )[to_dry_run_rule(rule)]
    return _build_report(df, results)


def _classify_column_types(df: DataFrame, target_columns: set[str]) -> DataFrame:
    type_rows = [
        (field.name, isinstance(field.dataType, NumericType)) for field in df.schema
    ]
    values_df = unpivot_columns(
        df, [name for name in text_columns(df) if name in target_columns], "string"
    )
    is_number = patterns.starts_like_number(col("value")) & patterns.matches(
        col("value"), patterns.NUMBER
    )
    numeric_share = safe_divide(count_if(is_number), count("value"))
    numeric_share_df = values_df.groupBy("column_name").agg(
        numeric_share.alias("numeric_share")
    )
    declared_types_df = create_local_df(
        df.sparkSession, type_rows, "column_name string, is_numeric boolean"
    )
    return declared_types_df.join(broadcast(numeric_share_df), "column_name", "left")


def rule_applicability(
    datasets: Mapping[str, DataFrame], drafts_df: DataFrame
) -> DataFrame:
    """Check each draft's target columns for type compatibility with the rule, without evaluating conditions.

    Range and outlier rules require a numeric column; a string column with mostly numeric values is ``castable``.
    Correlation rules are never allowed on string columns.
    """
    targets_df = drafts_df.where(col("dataset_name").isin(*datasets)).select(
        "draft_id",
        "dataset_name",
        "rule_type",
        explode(array_distinct("target_columns")).alias("column_name"),
    )
    targets_df = targets_df.dropna(subset=["column_name"])
    existing_columns = sorted({name for df in datasets.values() for name in df.columns})
    matched_df = (
        targets_df.where(col("column_name").isin(existing_columns))
        .select("column_name")
        .distinct()
    )
    target_columns = {row["column_name"] for row in matched_df.collect()}
    column_types_df = union_all(
        _classify_column_types(df, target_columns).withColumn("dataset_name", lit(name))
        for name, df in datasets.items()
    )

    rule_type = col("rule_type")
    is_type_mismatch = rule_type.isin(RANGE_CHECK, OUTLIER, CORRELATION_CHECK) & ~col(
        "is_numeric"
    )
    is_castable = (rule_type != CORRELATION_CHECK) & (
        col("numeric_share") >= MIN_CASTABLE_RATIO
    )
    status = (
        when(col("is_numeric").isNull(), "missing_column")
        .when(is_type_mismatch, when(is_castable, "castable").otherwise("wrong_type"))
        .otherwise("ok")
    )
    joined_df = targets_df.join(
        broadcast(column_types_df), ["dataset_name", "column_name"], "left"
    )
    return joined_df.select(
        "draft_id", "column_name", status.alias("status"), "numeric_share"
    )
