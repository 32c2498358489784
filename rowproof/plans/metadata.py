"""The dataset metadata document: semantic types, PII classification and recommended rules for each column."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import Any

from rowproof.plans.rules import SEVERITIES

COLUMNS_SCHEMA = (
    "array<struct<column_name: string, semantic_type: string, pii_category: string, recommended_quality_rules: "
    "array<struct<rule_type: string, expression: string, severity: string, description: string>>>>"
)
DOCUMENT_SCHEMA = (
    "dataset_metadata struct<dataset_name: string, contains_pii: boolean, business_domain: string>, "
    f"columns {COLUMNS_SCHEMA}"
)


class MetadataError(ValueError):
    """Raised when a required field of a metadata document is missing or invalid."""


def _require_field_types(
    instance: object, expected_type: type | tuple[type, ...], *field_names: str
) -> None:
    for name in field_names:
        if not isinstance(getattr(instance, name), expected_type):
            raise MetadataError(f"{name} cannot be {getattr(instance, name)!r}.")


@dataclass(frozen=True)
class Recommendation:
    """A recommended quality check for one column. ``expression`` is its regex pattern or shape, if any."""

    rule_type: str
    expression: str | None
    severity: str
    description: str

    def __post_init__(self) -> None:
        _require_field_types(self, str, "rule_type", "description")
        _require_field_types(self, (str, type(None)), "expression")
        if self.severity not in SEVERITIES:
            raise MetadataError(
                f"severity must be one of {', '.join(SEVERITIES)}, not {self.severity!r}."
            )


@dataclass(frozen=True)
class ColumnDescription:
    column_name: str
    semantic_type: str
    pii_category: str | None
    recommended_quality_rules: tuple[Recommendation, ...] = ()

    def __post_init__(self) -> None:
        _require_field_types(self, str, "column_name", "semantic_type")
        _require_field_types(self, (str, type(None)), "pii_category")


@dataclass(frozen=True)
class DatasetDescription:
    """A dataset's metadata document, validated on construction."""

    dataset_name: str
    contains_pii: bool
    business_domain: str
    columns: tuple[ColumnDescription, ...]

    def __post_init__(self) -> None:
        _require_field_types(self, str, "dataset_name", "business_domain")
        _require_field_types(self, bool, "contains_pii")

    def expression_for(self, column_name: str, rule_type: str) -> str | None:
        """Return the expression of the column's first recommendation of the given type, if any."""
        expressions = [
            rule.expression
            for column_meta in self.columns
            if column_meta.column_name == column_name
            for rule in column_meta.recommended_quality_rules
            if rule.rule_type == rule_type
        ]
        return expressions[0] if expressions else None

    def to_document(self) -> dict[str, Any]:
        """Serialise to a nested, JSON-compatible dict that matches ``DOCUMENT_SCHEMA``."""
        dataset = asdict(self)
        columns = dataset.pop("columns")
        return {"dataset_metadata": dataset, "columns": columns}

    @classmethod
    def from_document(cls, document: Mapping[str, Any]) -> DatasetDescription:
        try:
            dataset = document["dataset_metadata"]
            columns = tuple(
                map(_parse_column_description, _get_list_field(document, "columns"))
            )
            return cls(
                dataset["dataset_name"],
                dataset["contains_pii"],
                dataset["business_domain"],
                columns,
            )
        except (KeyError, TypeError, AttributeError) as error:
            raise MetadataError(
                f"A required field is missing or malformed: {error}"
            ) from error


def _get_list_field(mapping: Mapping[str, Any], field_name: str) -> Sequence[Any]:
    if not isinstance(mapping[field_name], (list, tuple)):
        raise MetadataError(f"{field_name} must be a list.")
    return mapping[field_name]


def _parse_column_description(entry: Mapping[str, Any]) -> ColumnDescription:
    recommendations = tuple(
        Recommendation(
            rule["rule_type"],
            rule.get("expression"),
            rule["severity"],
            rule["description"],
        )
        for rule in _get_list_field(entry, "recommended_quality_rules")
    )
    return ColumnDescription(
        entry["column_name"],
        entry["semantic_type"],
        entry["pii_category"],
        recommendations,
    )
