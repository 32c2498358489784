"""Derive a table's metadata and rules from its schema and full-table statistics.

Only per-column and per-pair aggregates are collected, so the driver-side cost is independent of the row count.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import permutations
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, when
from pyspark.sql.types import (
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from rowproof.concurrency import run_concurrently
from rowproof.functions import patterns
from rowproof.functions.names import column, sql_name
from rowproof.functions.numbers import is_finite_sql
from rowproof.functions.text import shape
from rowproof.operators.correlation import compute_discovery_stats
from rowproof.operators.discovery import STRONG_CORRELATION
from rowproof.operators.histograms import column_quartiles
from rowproof.operators.inference import (
    DETECTORS,
    DIRECT_IDENTIFIER,
    MIN_CHARACTER_SUPPORT,
    PII_CATEGORY_BY_TYPE,
    SemanticTypeDetector,
    tokenize_column_name,
    classify_pii_by_name,
    resolve_types_from_schema,
)
from rowproof.operators.profile import (
    profile_from_counts,
    table_profile,
    unpivot_typed_cells,
    value_count_aggregates,
)
from rowproof.operators.reshape import columns_of_type, text_columns
from rowproof.operators.spreads import SpreadsByMeasure
from rowproof.plans import rules
from rowproof.plans.metadata import (
    ColumnDescription,
    DatasetDescription,
    Recommendation,
)
from rowproof.plans.params import IQR, Measure
from rowproof.plans.rules import Rule
from rowproof.plans.validation import QUARTILES
from rowproof.sources.tables import create_local_df

_PII_DOMAIN = "customer_data"
_CORRELATION_TOLERANCE = 0.1
_PLACEHOLDER_RULE_ID = ""
_PERSONAL = "personal"
_USUAL_SHAPE = "usual_shape"

_ACTION_BY_SEVERITY = {
    "high": "Hold the record and flag it for manual review",
    "medium": "Flag for manual review",
    "low": "Mention in the quality report",
}

# For each free-form semantic type: the characters that are always allowed (as the body of a regex character
# class), and optional characters that are allowed only if they are common in the column. \x27 is the apostrophe.
_FREE_FORM_CHARSETS = {
    "phone": (r"0-9\s+().x-", "/#"),
    "name": (r"\p{L}\p{M} .,\x27-", "’()"),
    "company": (r"\p{L}\p{M}0-9\s,.&-", "'’()/+!"),
    "job_title": (r"\p{L}\p{M} .,/&()\x27-", "’+"),
}
_FIXED_FORMAT_PATTERNS = {
    detector.semantic_type: detector.pattern
    for detector in DETECTORS
    if not detector.hints
}


@dataclass(frozen=True)
class Evidence:
    """Thresholds that the data must already meet for a rule to be derived."""

    min_type_share: float = 0.5
    max_null_ratio: float = 0.2
    min_key_ratio: float = 0.95
    min_shape_share: float = 0.8
    min_non_negative_share: float = 0.9
    min_ordered_share: float = 0.9
    min_correlation: float = STRONG_CORRELATION


def _collect_stats_by_column(stats_df: DataFrame) -> dict[str, Row]:
    return {row["column_name"]: row for row in stats_df.collect()}


def _meets_threshold(share: float | None, threshold: float) -> bool:
    return share is not None and share >= threshold


def _resolve_type_from_name(name: str, inferred_type: str) -> str:
    """Fall back to the type implied by the column name if the values are all null or too dirty to confirm PII."""
    tokens = tokenize_column_name(name)
    implied_type = next(
        (d.semantic_type for d in DETECTORS if tokens.intersection(d.name_words)),
        inferred_type,
    )
    return (
        implied_type
        if inferred_type == "unknown"
        or (inferred_type == "text" and implied_type in PII_CATEGORY_BY_TYPE)
        else inferred_type
    )


def _pattern_for_type(semantic_type: str, extra_chars: str) -> str | None:
    if semantic_type in _FREE_FORM_CHARSETS:
        return patterns.anchor_pattern(
            f"[{patterns.escape_regex_chars(extra_chars)}{_FREE_FORM_CHARSETS[semantic_type][0]}]+"
        )
    return (
        patterns.anchor_pattern(_FIXED_FORMAT_PATTERNS[semantic_type])
        if semantic_type in _FIXED_FORMAT_PATTERNS
        else None
    )


@dataclass(frozen=True)
class TableStats:
    """Single-scan table statistics: the ``profile`` and the per-column counts needed to infer metadata."""

    profile: DataFrame
    settled: Mapping[str, str | None]
    figures: Mapping[str, Mapping[str, Any]]

    def share(self, name: str, check_name: str) -> float | None:
        """Return the fraction of a column's non-null values that pass a check, or None if there are none."""
        column_stats = self.figures[name]
        non_null_count = column_stats["row_count"] - column_stats["null_count"]
        return column_stats[check_name] / non_null_count if non_null_count else None

    def inferred_type(self, name: str, min_share: float) -> str:
        matching_types = (
            d.semantic_type
            for d in DETECTORS
            if _meets_threshold(self.share(name, d.semantic_type), min_share)
        )
        return self.settled[name] or next(
            matching_types, "unknown" if self.share(name, _PERSONAL) is None else "text"
        )


def _char_flag_name(character: str) -> str:
    return f"has_{ord(character)}"


def compute_table_stats(
    df: DataFrame, overrides: Mapping[str, str] | None = None
) -> TableStats:
    """Compute column statistics from value counts, so that each check runs per distinct value rather than per row.

    ``overrides`` sets the semantic types of specific columns.
    """
    column_names = df.columns
    resolved_types = resolve_types_from_schema(df, df.columns, overrides)
    cells_df, value_cols_by_type = unpivot_typed_cells(df, column_names)
    string_value = (
        col(value_cols_by_type[StringType()])
        if StringType() in value_cols_by_type
        else lit(None).cast("string")
    )

    def column_filter(predicate: Callable[[str], object]) -> Column:
        return col("column_position").isin(
            [
                position
                for position, name in enumerate(column_names, 1)
                if predicate(name)
            ]
        )

    def is_candidate(detector: SemanticTypeDetector, name: str) -> bool:
        return not resolved_types[name] and (
            not detector.hints
            or bool(tokenize_column_name(name).intersection(detector.hints))
        )

    checks = {
        d.semantic_type: column_filter(partial(is_candidate, d))
        & d.matches(string_value)
        for d in DETECTORS
    }
    is_text_candidate = column_filter(
        lambda name: resolved_types[name] in (None, "text")
    )
    checks[_PERSONAL] = is_text_candidate & (
        patterns.holds_email(string_value) | patterns.holds_phone(string_value)
    )
    checks |= {
        _char_flag_name(c): string_value.contains(c)
        for _, optional_chars in _FREE_FORM_CHARSETS.values()
        for c in optional_chars
    }

    identifier_shape = when(
        column_filter(lambda name: resolved_types[name] == "identifier"),
        shape(string_value),
    ).alias("shape")
    value_counts_df = cells_df.groupBy(
        "column_position", *value_cols_by_type.values()
    ).count()
    pass_count_aggs = [
        F.sum(when(check, col("count")).otherwise(0)).alias(name)
        for name, check in checks.items()
    ]
    shape_counts_df = value_counts_df.groupBy("column_position", identifier_shape).agg(
        *value_count_aggregates(value_cols_by_type.values()), *pass_count_aggs
    )
    count_cols = ["row_count", "null_count", "distinct_count", *checks]
    top_shape_agg = F.min(
        when(col("shape").isNotNull(), struct(-col("row_count"), "shape"))
    ).alias("commonest")
    totals_df = shape_counts_df.groupBy("column_position").agg(
        *[F.sum(name).alias(name) for name in count_cols], top_shape_agg
    )

    stats_by_column = {
        name: dict.fromkeys([*count_cols, _USUAL_SHAPE], 0) for name in column_names
    }
    for row in totals_df.collect():
        negated_count, top_shape = row["commonest"] or (0, None)
        stats_by_column[column_names[row["column_position"] - 1]] = row.asDict() | {
            "shape": top_shape,
            _USUAL_SHAPE: -negated_count,
        }
    profile_rows = [
        (position, *(stats_by_column[name][count_col] for count_col in count_cols[:3]))
        for position, name in enumerate(column_names, 1)
    ]
    schema = "column_position int, row_count bigint, null_count bigint, distinct_count bigint"
    return TableStats(
        profile_from_counts(
            df, column_names, create_local_df(df.sparkSession, profile_rows, schema)
        ),
        resolved_types,
        stats_by_column,
    )


def _infer_business_domain(
    semantic_types: Mapping[str, str], lexicon: Mapping[str, Sequence[str]]
) -> str:
    votes = Counter(
        _PII_DOMAIN
        for semantic_type in semantic_types.values()
        if semantic_type in PII_CATEGORY_BY_TYPE
    )
    votes.update(
        domain
        for name in semantic_types
        for token in tokenize_column_name(name)
        for domain in lexicon.get(token, ())
    )
    return min(votes, key=lambda domain: (-votes[domain], domain), default="unknown")


def describe_dataset(
    df: DataFrame,
    dataset_name: str,
    stats: TableStats | None = None,
    lexicon: Mapping[str, Sequence[str]] | None = None,
    overrides: Mapping[str, str] | None = None,
    evidence: Evidence = Evidence(),
) -> DatasetDescription:
    """Infer a table's metadata document, in one scan or from ``stats`` precomputed with the same overrides.

    ``lexicon`` maps column name tokens to the business domains they indicate, and ``overrides`` sets the
    semantic types of specific columns. A column is classified as PII by its semantic type, or if it is free text
    containing an email address or phone number. The first identifier column is treated as the primary key and
    always gets completeness and uniqueness recommendations, regardless of its current data quality.
    """
    text_cols, stats = text_columns(df), stats or compute_table_stats(df, overrides)
    semantic_types = {
        name: _resolve_type_from_name(
            name, stats.inferred_type(name, evidence.min_type_share)
        )
        for name in df.columns
    }
    semantic_types.update(
        {
            name: semantic_type
            for name, semantic_type in (overrides or {}).items()
            if name in semantic_types
        }
    )
    primary_key = next(
        (name for name in df.columns if semantic_types[name] == "identifier"), None
    )

    def get_common_extra_chars(name: str) -> str:
        optional_chars = (
            _FREE_FORM_CHARSETS[semantic_types[name]][1]
            if semantic_types[name] in _FREE_FORM_CHARSETS
            else ""
        )
        return "".join(
            c
            for c in optional_chars
            if _meets_threshold(
                stats.share(name, _char_flag_name(c)), MIN_CHARACTER_SUPPORT
            )
        )

    def recommend_rules(name: str) -> Iterator[Recommendation]:
        semantic_type = semantic_types[name]
        column_stats = stats.figures[name]
        is_identifier = semantic_type == "identifier"
        row_count = column_stats["row_count"]
        if name == primary_key or (
            row_count
            and column_stats["null_count"] / row_count <= evidence.max_null_ratio
        ):
            severity = "high" if is_identifier else "medium"
            yield Recommendation(
                rules.COMPLETENESS, None, severity, f"{name} should always be filled."
            )
        if name == primary_key or (
            is_identifier
            and row_count
            and column_stats["distinct_count"] / row_count >= evidence.min_key_ratio
        ):
            yield Recommendation(
                rules.UNIQUENESS, None, "high", f"{name} should identify one row."
            )
        if name in text_cols and (
            pattern := _pattern_for_type(semantic_type, get_common_extra_chars(name))
        ):
            severity = "high" if semantic_type in PII_CATEGORY_BY_TYPE else "medium"
            yield Recommendation(
                rules.REGEX,
                pattern,
                severity,
                f"{name} should be a well-formed {semantic_type}.",
            )
        if column_stats[_USUAL_SHAPE] and _meets_threshold(
            stats.share(name, _USUAL_SHAPE), evidence.min_shape_share
        ):
            yield Recommendation(
                rules.FORMAT_CONSISTENCY,
                column_stats["shape"],
                "low",
                f"{name} should keep its shape.",
            )

    def get_pii_category(name: str) -> str | None:
        if name in text_cols and semantic_types[name] == "text":
            return classify_pii_by_name(name) or (
                DIRECT_IDENTIFIER if stats.figures[name][_PERSONAL] else None
            )
        return PII_CATEGORY_BY_TYPE.get(semantic_types[name])

    columns = tuple(
        ColumnDescription(
            name,
            semantic_types[name],
            get_pii_category(name),
            tuple(recommend_rules(name)),
        )
        for name in df.columns
    )
    contains_pii = any(column_meta.pii_category for column_meta in columns)
    return DatasetDescription(
        dataset_name,
        contains_pii,
        _infer_business_domain(semantic_types, lexicon or {}),
        columns,
    )


def _recommended_rules(metadata: DatasetDescription) -> Iterator[Rule]:
    """Convert recommendations to rules.

    Only the four types that ``describe_dataset`` produces are converted, as other types have no defined semantics.
    """
    for column_meta in metadata.columns:
        name = column_meta.column_name
        for recommendation in column_meta.recommended_quality_rules:
            if recommendation.rule_type == rules.COMPLETENESS:
                yield rules.completeness(
                    _PLACEHOLDER_RULE_ID, [name], severity=recommendation.severity
                )
            elif recommendation.rule_type == rules.UNIQUENESS:
                yield rules.uniqueness(
                    _PLACEHOLDER_RULE_ID, [name], severity=recommendation.severity
                )
            elif (
                recommendation.rule_type == rules.FORMAT_CONSISTENCY
                and recommendation.expression is not None
            ):
                yield rules.format_consistency(
                    _PLACEHOLDER_RULE_ID,
                    name,
                    [recommendation.expression],
                    severity=recommendation.severity,
                )
            elif (
                recommendation.rule_type == rules.REGEX
                and recommendation.expression is not None
            ):
                category = (
                    rules.SEMANTIC
                    if column_meta.semantic_type in PII_CATEGORY_BY_TYPE
                    else rules.FORMATTING
                )
                rule = rules.regex(
                    _PLACEHOLDER_RULE_ID,
                    name,
                    recommendation.expression,
                    severity=recommendation.severity,
                )
                yield replace(rule, rule_category=category)


def _is_id(name: str) -> bool:
    return name.lower().endswith("_id")


def _measure_columns(df: DataFrame) -> list[str]:
    return [name for name in columns_of_type(df, NumericType) if not _is_id(name)]


def _uniqueness_rules(df: DataFrame, evidence: Evidence) -> list[Rule]:
    id_cols = list(filter(_is_id, df.columns))
    return [
        rules.uniqueness(_PLACEHOLDER_RULE_ID, [name], severity="high")
        for name, column_stats in (
            _collect_stats_by_column(table_profile(df, id_cols)) if id_cols else {}
        ).items()
        if _meets_threshold(column_stats["distinct_ratio"], evidence.min_key_ratio)
    ]


def _completeness_rule(name: str) -> Rule:
    return rules.completeness(
        _PLACEHOLDER_RULE_ID, [name], severity="high" if _is_id(name) else "medium"
    )


def _correlation_rule(pair: tuple[str, str], r: float) -> Rule:
    bounds = round(max(r - _CORRELATION_TOLERANCE, -1), 2), round(
        min(r + _CORRELATION_TOLERANCE, 1), 2
    )
    return rules.correlation(_PLACEHOLDER_RULE_ID, *pair, *bounds, severity="low")


def _derive_rules_from_scan(
    df: DataFrame,
    required: Sequence[str],
    text_date_cols: Sequence[str],
    evidence: Evidence,
) -> list[Rule]:
    """Derive range, date-order, correlation and completeness rules in one scan.

    ``required`` lists the candidate columns for completeness rules. Date strings only sort chronologically when
    well formed, so malformed values are left to the regex rules.
    """
    range_checks = {
        rules.in_range(
            _PLACEHOLDER_RULE_ID, name, low=0
        ): f"IF({is_finite_sql(name)}, {sql_name(name)} >= 0, NULL)"
        for name in _measure_columns(df)
    }
    typed_date_cols = columns_of_type(df, DateType, TimestampType, TimestampNTZType)
    iso_date_checks = {
        name: rules.match_condition(name, patterns.anchor_pattern(patterns.ISO_DATE))
        for name in text_date_cols
    }
    cleaned_df = df.withColumns(
        {
            name: when(expr(check), column(name))
            for name, check in iso_date_checks.items()
        }
    )
    date_order_rules = [
        rules.cross_column(_PLACEHOLDER_RULE_ID, later, ">", earlier)
        for date_cols in (typed_date_cols, text_date_cols)
        for later, earlier in permutations(date_cols, 2)
    ]
    null_checks = {
        _completeness_rule(name): f"{sql_name(name)} IS NULL" for name in required
    }
    checks = (
        range_checks | null_checks | {rule: rule.condition for rule in date_order_rules}
    )
    stats = compute_discovery_stats(
        cleaned_df,
        _measure_columns(df),
        list(checks.values()),
        evidence.min_correlation,
    )
    shares = dict(zip(checks, stats.shares))

    def add_date_format_guard(rule: Rule) -> Rule:
        guards = " AND ".join(
            iso_date_checks[name]
            for name in rule.target_columns
            if name in iso_date_checks
        )
        return (
            replace(rule, condition=f"NOT ({guards}) OR {rule.condition}")
            if guards
            else rule
        )

    return [
        *(
            rule
            for rule in range_checks
            if _meets_threshold(shares[rule], evidence.min_non_negative_share)
        ),
        *(
            rule
            for rule in null_checks
            if shares[rule] is not None and shares[rule] <= evidence.max_null_ratio
        ),
        *(
            add_date_format_guard(rule)
            for rule in date_order_rules
            if _meets_threshold(shares[rule], evidence.min_ordered_share)
        ),
        *(_correlation_rule(pair, r) for pair, r in stats.strong.items()),
    ]


def _to_sql_rule(rule: Rule) -> Rule:
    """Drop the rule's params so that users can edit its SQL condition directly.

    Outlier rules keep their params if the target column has the name of a quartile, which would be ambiguous in SQL.
    """
    needs_params = (
        rule.rule_type == rules.OUTLIER and rule.target_columns[0].lower() in QUARTILES
    )
    return rule if needs_params else replace(rule, params=None)


class DerivedRules(NamedTuple):
    """A table's derived rules and the quartiles computed for them, which the audit can reuse."""

    rules: list[Rule]
    spreads: SpreadsByMeasure


def derive_rules(
    df: DataFrame,
    metadata: DatasetDescription | None = None,
    evidence: Evidence = Evidence(),
    outliers: bool = False,
) -> DerivedRules:
    """Like ``generate_rules``, but also return the computed quartiles for reuse in a subsequent audit."""
    metadata_date_cols = (
        [c.column_name for c in metadata.columns if c.semantic_type == "date"]
        if metadata
        else []
    )
    text_date_cols = [name for name in text_columns(df) if name in metadata_date_cols]
    derived_rules, single_column_rules, quartiles = run_concurrently(
        df.sparkSession,
        partial(
            _derive_rules_from_scan,
            df,
            [] if metadata else df.columns,
            text_date_cols,
            evidence,
        ),
        (
            partial(_recommended_rules, metadata)
            if metadata
            else partial(_uniqueness_rules, df, evidence)
        ),
        partial(column_quartiles, df, _measure_columns(df) if outliers else []),
    )
    nonzero_iqr_cols = [
        name for name, (q1, q3) in quartiles.items() if q1 is not None and q1 < q3
    ]
    derived_rules += [
        *single_column_rules,
        *(
            rules.outlier(_PLACEHOLDER_RULE_ID, name, severity="low")
            for name in nonzero_iqr_cols
        ),
    ]
    derived_rules.sort(key=lambda rule: (",".join(rule.target_columns), rule.rule_type))
    numbered_rules = [
        replace(
            _to_sql_rule(rule),
            rule_id=f"dq_{number:02d}",
            recommended_action=_ACTION_BY_SEVERITY[rule.severity],
        )
        for number, rule in enumerate(derived_rules, start=1)
    ]
    return DerivedRules(
        numbered_rules,
        {Measure(name, IQR): quartiles[name] for name in nonzero_iqr_cols},
    )


def generate_rules(
    df: DataFrame,
    metadata: DatasetDescription | None = None,
    evidence: Evidence = Evidence(),
    outliers: bool = False,
) -> list[Rule]:
    """Generate executable rules that the table already mostly satisfies, with deterministic ids from ``dq_01``.

    Completeness, uniqueness, range, date-order and correlation rules are based on the schema's data types; numeric
    rules are never derived for string columns. If ``metadata`` is given, its recommendations supply the single-column
    rules and its string date columns are included in the date-order pairs. ``outliers`` adds an IQR rule for each
    measure column with a non-zero IQR. The uniqueness and quartile queries read only the columns they need, and
    everything else shares one scan.
    """
    return derive_rules(df, metadata, evidence, outliers).rules
