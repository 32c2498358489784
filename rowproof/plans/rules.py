"""Data quality rules: the Rule dataclass, builders for common rule types, and table and JSON serialization."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from itertools import count
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from rowproof.functions import patterns
from rowproof.functions.names import sql_name, sql_string
from rowproof.plans.code import Code, Predicate
from rowproof.plans.errors import RuleError
from rowproof.plans.params import (
    IQR,
    MIN_GROUP_ROWS,
    RegexParams,
    Measure,
    OutlierParams,
    RuleParams,
    RangeParams,
    InvalidParams,
    parse_params,
)
from rowproof.sources.tables import collect_at_most, create_local_df

BASIC = "Basic Data Quality"
SEMANTIC = "Semantic Integrity"
FORMATTING = "Formatting"
LOGICAL = "Logical Checks"
CATEGORIES = (BASIC, SEMANTIC, FORMATTING, LOGICAL)
SEVERITIES = ("low", "medium", "high")

COMPLETENESS = "completeness"
UNIQUENESS = "uniqueness"
REGEX = "regex"
FORMAT_CONSISTENCY = "format_consistency"
RANGE_CHECK = "range_check"
OUTLIER = "outlier"
CROSS_COLUMN = "cross_column"
CORRELATION_CHECK = "correlation_check"
EXPRESSION = "expression"

CATEGORY_BY_TYPE = {
    COMPLETENESS: BASIC,
    UNIQUENESS: BASIC,
    REGEX: SEMANTIC,
    FORMAT_CONSISTENCY: FORMATTING,
    RANGE_CHECK: LOGICAL,
    OUTLIER: LOGICAL,
    CROSS_COLUMN: LOGICAL,
    CORRELATION_CHECK: LOGICAL,
    EXPRESSION: LOGICAL,
}
PARAMS_BY_TYPE = {RANGE_CHECK: RangeParams, OUTLIER: OutlierParams, REGEX: RegexParams}
COMPARISONS = ("<", "<=", "=", "<>", ">=", ">")

DEFAULT_THRESHOLD = 0.05
DEFAULT_ACTION = "Flag for manual review"
# Rules are collected to the driver to build the query plan, so their number is capped.
MAX_RULES = 10_000

RULE_SCHEMA = (
    "rule_id string, rule_category string, rule_type string, target_columns array<string>, "
    "rule_condition string, evaluation_metric string, threshold double, severity string, "
    "recommended_action string, params map<string, string>, code string"
)


@dataclass(frozen=True)
class Rule:
    """A data quality constraint on a table.

    ``condition`` is a Spark SQL predicate that is true for valid data. It is evaluated on a single row, with three
    exceptions: an outlier rule may also reference its target's quartiles, ``q1`` and ``q3``; a correlation rule
    references only ``r``; and a uniqueness rule uses its targets as the key, so its condition is only descriptive.
    ``threshold`` is the maximum fraction of rows allowed to fail.

    A rule can instead be defined by ``params`` (for a single target) or by ``code``, in which case ``condition`` is
    generated as a description. A ``Column`` or function passed as the condition is stored in ``code``.

    Draft rules may omit any field; ``plans.validation`` checks whether they are valid.
    """

    rule_id: str
    rule_type: str
    target_columns: tuple[str, ...]
    condition: str | Predicate | None = None
    severity: str = "medium"
    threshold: float = DEFAULT_THRESHOLD
    recommended_action: str = DEFAULT_ACTION
    rule_category: str | None = None
    evaluation_metric: str | None = None
    flag_suffix: str = ""
    params: RuleParams | InvalidParams | None = None
    code: Code | None = None

    def __post_init__(self) -> None:
        default_metric = (
            "correlation" if self.rule_type == CORRELATION_CHECK else "violation_ratio"
        )
        object.__setattr__(self, "target_columns", tuple(self.target_columns or ()))
        object.__setattr__(
            self,
            "rule_category",
            self.rule_category or CATEGORY_BY_TYPE.get(self.rule_type),
        )
        object.__setattr__(
            self, "evaluation_metric", self.evaluation_metric or default_metric
        )
        if isinstance(self.condition, Column) or callable(self.condition):
            name = getattr(self.condition, "__name__", "")
            object.__setattr__(
                self,
                "code",
                Code(name if name.isidentifier() else self.rule_id, self.condition),
            )
            object.__setattr__(self, "condition", None)
        if self.condition is None and self.code:
            object.__setattr__(
                self,
                "condition",
                f"code {self.code.name}({', '.join(map(str, self.target_columns))})",
            )
        elif self.condition is None:
            object.__setattr__(self, "condition", self.stated_by_params)

    @property
    def stated_by_params(self) -> str | None:
        """The condition derived from ``params``, or None unless they are valid and there is exactly one target."""
        match self.target_columns:
            case [str() as target] if isinstance(self.params, RuleParams):
                return self.params.condition(target)
        return None

    @property
    def casts(self) -> bool:
        """Whether the rule casts strings to numbers."""
        return (
            isinstance(self.params, (RangeParams, OutlierParams)) and self.params.cast
        )

    @property
    def measure(self) -> Measure:
        """The statistics required by an outlier rule."""
        return Measure(
            self.target_columns[0], self.params.method if self.params else IQR
        )

    @property
    def grouped_by(self) -> tuple[str, ...]:
        """The grouping columns for per-group outlier bounds."""
        return self.params.by if isinstance(self.params, OutlierParams) else ()

    @property
    def is_row_rule(self) -> bool:
        """Whether the rule is row-level. Uniqueness and correlation rules are table-level."""
        return self.rule_type not in (UNIQUENESS, CORRELATION_CHECK)

    @property
    def flag(self) -> str:
        """The name of the rule's 0/1 violation column in an audit table."""
        return f"violation_{self.rule_id}{self.flag_suffix}"

    @property
    def violated_sql(self) -> str:
        """A SQL predicate that is true when an audited row violates the rule."""
        return f"{sql_name(self.flag)} = 1"

    @classmethod
    def from_record(
        cls, record: Mapping[str, Any], code: Mapping[str, Predicate] | None = None
    ) -> Rule:
        """Build a rule from a JSON object or a rule table row. Tables store the condition as ``rule_condition``.

        ``code`` maps names to the predicates that the record may reference.
        """
        params = record.get("params")
        predicate_name = record.get("code")
        optional_fields = (
            "severity",
            "threshold",
            "recommended_action",
            "rule_category",
            "evaluation_metric",
        )
        return cls(
            record.get("rule_id"),
            record.get("rule_type"),
            record.get("target_columns"),
            record.get("condition", record.get("rule_condition")),
            params=(
                parse_params(PARAMS_BY_TYPE.get(str(record.get("rule_type"))), params)
                if params
                else None
            ),
            code=(
                Code(str(predicate_name), (code or {}).get(str(predicate_name)))
                if predicate_name
                else None
            ),
            **{name: record[name] for name in optional_fields if name in record},
        )

    def to_record(self) -> dict[str, Any]:
        """Return a JSON-serializable dict in ``RULE_SCHEMA`` order, omitting ``params`` and ``code`` if unset."""
        optional_fields = {
            "params": self.params and asdict(self.params),
            "code": self.code and self.code.name,
        }
        return {
            "rule_id": self.rule_id,
            "rule_category": self.rule_category,
            "rule_type": self.rule_type,
            "target_columns": list(self.target_columns),
            "condition": self.condition,
            "evaluation_metric": self.evaluation_metric,
            "threshold": self.threshold,
            "severity": self.severity,
            "recommended_action": self.recommended_action,
            **{name: value for name, value in optional_fields.items() if value},
        }


def row_rules(rules: Iterable[Rule]) -> list[Rule]:
    return [rule for rule in rules if rule.is_row_rule]


def with_distinct_flags(rules: Iterable[Rule]) -> list[Rule]:
    """Add a numeric suffix to flag names that collide with an earlier one. Spark column names are case-insensitive."""
    resolved_rules, seen_flags = [], set()
    for rule in rules:
        candidates = (
            replace(rule, flag_suffix=f"_{number}" if number > 1 else "")
            for number in count(1)
        )
        resolved_rules.append(
            next(
                candidate
                for candidate in candidates
                if candidate.flag.lower() not in seen_flags
            )
        )
        seen_flags.add(resolved_rules[-1].flag.lower())
    return resolved_rules


def rules_of_type(rules: Iterable[Rule], rule_type: str) -> list[Rule]:
    return [rule for rule in rules if rule.rule_type == rule_type]


def load_suite(
    rule_table: DataFrame, suite: str, code: Mapping[str, Predicate] | None = None
) -> list[Rule]:
    """Load a suite's rules, sorted by ID. ``code`` maps names to the predicates that the rules may reference."""
    rows = collect_at_most(rule_table.where(col("suite") == suite), MAX_RULES, "rules")
    if not rows:
        raise RuleError(f"There are no rules in suite {suite!r}.")
    return sorted(
        (Rule.from_record(row.asDict(), code) for row in rows),
        key=lambda rule: rule.rule_id or "",
    )


def rules_to_df(spark: SparkSession, rules: Iterable[Rule]) -> DataFrame:
    def to_row(record: dict[str, Any]) -> tuple:
        params = record.pop("params", {})
        code = record.pop("code", None)
        str_params = {
            name: value if isinstance(value, str) else json.dumps(value)
            for name, value in params.items()
        }
        return *record.values(), str_params or None, code

    return create_local_df(
        spark, [to_row(rule.to_record()) for rule in rules], RULE_SCHEMA
    )


def match_condition(target: str, pattern: str) -> str:
    return f"{sql_name(target)} RLIKE {sql_string(pattern)}"


def completeness(rule_id: str, targets: Sequence[str], **kwargs: Any) -> Rule:
    """Build a rule requiring all target columns to be non-null."""
    condition = " AND ".join(f"{sql_name(target)} IS NOT NULL" for target in targets)
    return Rule(rule_id, COMPLETENESS, tuple(targets), condition, **kwargs)


def uniqueness(rule_id: str, key_columns: Sequence[str], **kwargs: Any) -> Rule:
    """Build a rule requiring the key to be unique. Nulls compare as equal."""
    return Rule(
        rule_id, UNIQUENESS, tuple(key_columns), "row_count = distinct_count", **kwargs
    )


def regex(rule_id: str, target: str, pattern: str, **kwargs: Any) -> Rule:
    """Build a rule requiring the target to contain a regex match. Use ``patterns.anchor_pattern`` for a full match."""
    return Rule(rule_id, REGEX, (target,), match_condition(target, pattern), **kwargs)


def format_consistency(
    rule_id: str, target: str, shapes: Sequence[str], **kwargs: Any
) -> Rule:
    """Build a rule requiring the target to match one of the format masks in ``shapes`` (see ``text.shape``)."""
    pattern = patterns.anchor_pattern("|".join(map(patterns.shape_pattern, shapes)))
    return Rule(
        rule_id,
        FORMAT_CONSISTENCY,
        (target,),
        match_condition(target, pattern),
        **kwargs,
    )


def in_range(
    rule_id: str,
    target: str,
    low: float | None = None,
    high: float | None = None,
    inclusive: bool = True,
    cast: bool = False,
    **kwargs: Any,
) -> Rule:
    """Build a range rule. String targets require ``cast``; strings that are not finite numbers fail the rule."""
    return Rule(
        rule_id,
        RANGE_CHECK,
        (target,),
        params=RangeParams(low, high, inclusive, cast),
        **kwargs,
    )


def outlier(
    rule_id: str,
    target: str,
    k: float | None = None,
    method: str = IQR,
    cast: bool = False,
    by: Sequence[str] = (),
    min_rows: int = MIN_GROUP_ROWS,
    **kwargs: Any,
) -> Rule:
    """Build an outlier rule using the 'iqr' or 'zscore' method with multiplier ``k``. String targets require ``cast``.

    With ``by``, bounds are computed separately for each group that has at least ``min_rows`` finite values.
    """
    return Rule(
        rule_id,
        OUTLIER,
        (target,),
        params=OutlierParams(method, k, cast, by, min_rows),
        **kwargs,
    )


def cross_column(
    rule_id: str, left: str, operator: str, right: str, **kwargs: Any
) -> Rule:
    """Build a rule that compares two columns in the same row."""
    if operator not in COMPARISONS:
        raise RuleError(
            f"Unknown comparison {operator!r}; use one of {', '.join(COMPARISONS)}."
        )
    return Rule(
        rule_id,
        CROSS_COLUMN,
        (left, right),
        f"{sql_name(left)} {operator} {sql_name(right)}",
        **kwargs,
    )


def correlation(
    rule_id: str, x_column: str, y_column: str, low: float, high: float, **kwargs: Any
) -> Rule:
    """Build a rule requiring the Pearson correlation of two numeric columns to be within the inclusive bounds."""
    return Rule(
        rule_id,
        CORRELATION_CHECK,
        (x_column, y_column),
        f"r BETWEEN {low!r} AND {high!r}",
        **kwargs,
    )


def expression(
    rule_id: str, targets: Sequence[str], condition: str | Predicate, **kwargs: Any
) -> Rule:
    """Build a row-level rule from SQL, a ``Column``, or a function of the targets (e.g. a ``vectorised`` function).

    A ``Column`` built from ``F.col`` works with any table. A ``Column`` bound to a DataFrame works only with that
    DataFrame and its dry-run sample.
    """
    return Rule(rule_id, EXPRESSION, tuple(targets), condition, **kwargs)
