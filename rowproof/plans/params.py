"""Parameters for range, outlier and regex rules, as an alternative to writing SQL.

Each parameter class validates its values and builds the equivalent SQL condition for one target column.
"""

from __future__ import annotations

import json
import math
import sys
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, fields
from typing import Any, NamedTuple

from rowproof.functions.names import sql_name, sql_string
from rowproof.functions.numbers import parse_number_sql
from rowproof.plans.errors import RuleError

IQR, ZSCORE = "iqr", "zscore"
# Tukey's fences lie this many interquartile ranges outside the quartiles.
DEFAULT_IQR_MULTIPLIER = 1.5
DEFAULT_ZSCORE_THRESHOLD = 3.0
# In smaller groups, a single value is very unlikely to be three standard deviations from the mean.
MIN_GROUP_ROWS = 20
MAX_FLOAT = sys.float_info.max

# A column's (q1, q3) or (mean, stddev). Both are None if the column has no finite values.
Spread = tuple[float | None, float | None]


class Measure(NamedTuple):
    """The column and method that identify the statistics an outlier rule needs."""

    target: str
    method: str


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise RuleError(message)


def _is_finite_number(value: object) -> bool:
    return (
        isinstance(value, (int, float))
        and not isinstance(value, bool)
        and abs(value) <= MAX_FLOAT
    )


def _build_numeric_condition(target: str, cast: bool, *comparisons: str) -> str:
    """Combine comparisons on the target column with AND.

    With ``cast``, the target is parsed from text, and any non-null value that is not a finite number fails.
    """
    if not cast:
        return " AND ".join(
            f"{sql_name(target)} {comparison}" for comparison in comparisons
        )
    number_sql = parse_number_sql(target)
    pass_condition = " AND ".join(
        [
            f"abs({number_sql}) < double('Infinity')",
            *(f"{number_sql} {comparison}" for comparison in comparisons),
        ]
    )
    return f"{sql_name(target)} IS NULL OR coalesce({pass_condition}, false)"


@dataclass(frozen=True)
class RangeParams:
    """Require the target to be between ``low`` and ``high``. One of the bounds may be omitted."""

    low: float | None = None
    high: float | None = None
    inclusive: bool = True
    cast: bool = False

    def __post_init__(self) -> None:
        bounds = [bound for bound in (self.low, self.high) if bound is not None]
        _require(bool(bounds), "A range needs at least one bound.")
        _require(
            all(map(_is_finite_number, bounds)),
            "The bounds of a range must be finite numbers.",
        )
        _require(bounds == sorted(bounds), "The low bound is above the high one.")
        _require(
            isinstance(self.inclusive, bool) and isinstance(self.cast, bool),
            "inclusive and cast are booleans.",
        )

    def condition(self, target: str) -> str:
        bounds = {">": self.low, "<": self.high}
        comparisons = [
            f"{op}{'=' * self.inclusive} {bound}"
            for op, bound in bounds.items()
            if bound is not None
        ]
        return _build_numeric_condition(target, self.cast, *comparisons)


@dataclass(frozen=True)
class OutlierParams:
    """Require the target to be at most ``k`` IQRs outside its quartiles, or ``k`` standard deviations from its mean.

    NaN and infinite values are excluded from the statistics and always count as outliers.

    With ``by``, statistics are computed per group of those columns, with null treated as a regular key value. Groups
    with fewer than ``min_rows`` finite values fall back to the statistics of the whole column.
    """

    method: str = IQR
    k: float | None = None
    cast: bool = False
    by: Sequence[str] = ()
    min_rows: int = MIN_GROUP_ROWS

    def __post_init__(self) -> None:
        _require(
            self.method in (IQR, ZSCORE),
            f"Unknown method {self.method!r}; use {IQR} or {ZSCORE}.",
        )
        if self.k is None:
            object.__setattr__(
                self,
                "k",
                (
                    DEFAULT_IQR_MULTIPLIER
                    if self.method == IQR
                    else DEFAULT_ZSCORE_THRESHOLD
                ),
            )
        _require(
            _is_finite_number(self.k) and self.k >= 0,
            "k must be a finite number of at least 0.",
        )
        _require(isinstance(self.cast, bool), "cast is a boolean.")
        is_name_list = isinstance(self.by, (list, tuple)) and all(
            isinstance(name, str) for name in self.by
        )
        _require(is_name_list, "by is a list of column names.")
        _require(
            type(self.min_rows) is int and self.min_rows > 0,
            "min_rows must be a whole number of at least 1.",
        )
        object.__setattr__(self, "by", tuple(dict.fromkeys(self.by)))

    def condition(self, target: str) -> str:
        """Return a human-readable condition with named statistics. The audit executes ``bound_condition`` instead."""
        low, high, scale = (
            ("q1", "q3", "(q3 - q1)")
            if self.method == IQR
            else ("mean", "mean", "stddev")
        )
        within_fences = _build_numeric_condition(
            target,
            self.cast,
            f"BETWEEN {low} - {self.k} * {scale} AND {high} + {self.k} * {scale}",
        )
        return (
            f"{within_fences} for each {', '.join(map(sql_name, self.by))}"
            if self.by
            else within_fences
        )

    def fences(self, spread: Spread) -> tuple[float, float] | None:
        q1_or_mean, q3_or_stddev = spread
        if q1_or_mean is None:
            return None
        low, high, scale = (
            (q1_or_mean, q3_or_stddev, q3_or_stddev - q1_or_mean)
            if self.method == IQR
            else (q1_or_mean, q1_or_mean, q3_or_stddev)
        )
        margin = self.k * scale if self.k else 0.0
        return max(low - margin, -MAX_FLOAT), min(high + margin, MAX_FLOAT)

    def bound_condition(
        self, target: str, spread: Spread, group_fences_sql: str | None = None
    ) -> str:
        """Return the condition with the fences inlined as literals, so statistics cannot collide with column names.

        ``group_fences_sql`` is a SQL expression for a struct of per-group ``low`` and ``high`` fences, which override
        the column-wide fences wherever it is not null.
        """
        low, high = (
            f"double('{fence}')"
            for fence in self.fences(spread) or (math.inf, -math.inf)
        )
        if group_fences_sql:
            low = f"coalesce({group_fences_sql}.low, {low})"
            high = f"coalesce({group_fences_sql}.high, {high})"
        return _build_numeric_condition(target, self.cast, f"BETWEEN {low} AND {high}")


@dataclass(frozen=True)
class RegexParams:
    """Require the target to contain a match for ``pattern``, a plain regex without SQL backslash escaping."""

    pattern: str = ""

    def __post_init__(self) -> None:
        _require(
            isinstance(self.pattern, str) and bool(self.pattern),
            "The pattern must be a text that is not empty.",
        )

    def condition(self, target: str) -> str:
        return f"{sql_name(target)} RLIKE {sql_string(self.pattern)}"


@dataclass(frozen=True)
class InvalidParams:
    """Marks a draft rule's params as invalid. The error is reported for that rule without blocking the others."""

    reason: str


RuleParams = RangeParams | OutlierParams | RegexParams


def parse_params(
    params_cls: type[RuleParams] | None, raw_params: Any
) -> RuleParams | InvalidParams:
    """Parse params from a JSON object or a rule table's map column, where numbers and booleans are JSON-encoded."""
    if params_cls is None or not isinstance(raw_params, Mapping):
        return InvalidParams(
            "Only range, outlier and regex rules take params, and these must be an object."
        )
    field_types = {field.name: field.type for field in fields(params_cls)}
    if unknown_keys := [str(name) for name in raw_params if name not in field_types]:
        return InvalidParams(
            f"Unknown params: {', '.join(unknown_keys)}. Use {', '.join(field_types)}."
        )
    json_encoded_keys = [
        name
        for name, value in raw_params.items()
        if isinstance(value, str) and field_types[name] != "str"
    ]
    try:
        return params_cls(
            **{
                **raw_params,
                **{name: json.loads(raw_params[name]) for name in json_encoded_keys},
            }
        )
    except RuleError as error:
        return InvalidParams(str(error))
    except json.JSONDecodeError as error:
        return InvalidParams(
            f"{error.doc!r} is neither a number nor a boolean nor a list."
        )
