"""What each column holds, judged from its name and all of its values."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    count_if,
    explode,
    lit,
    octet_length,
    regexp_replace,
    split,
    struct,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegralType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from rowproof.functions import patterns
from rowproof.functions.names import column
from rowproof.functions.numbers import double, safe_divide
from rowproof.operators.reshape import (
    ensure_row_per_column,
    unpivot_columns,
    text_columns,
)
from rowproof.sources.tables import create_local_df

DIRECT_IDENTIFIER = "direct_identifier"
INDIRECT_IDENTIFIER = "indirect_identifier"
PII_CATEGORY_BY_TYPE = {
    "name": DIRECT_IDENTIFIER,
    "email": DIRECT_IDENTIFIER,
    "phone": DIRECT_IDENTIFIER,
    "company": INDIRECT_IDENTIFIER,
    "job_title": INDIRECT_IDENTIFIER,
}

MIN_MATCH_SHARE = 0.8
MIN_CHARACTER_SUPPORT = 0.05
# A column in which more letters than this are common is taken to allow every letter.
_FEW_LETTERS = 3
_DIGIT_PLACEHOLDER = "0"


@dataclass(frozen=True)
class SemanticTypeDetector:
    """A semantic type's pattern.

    A loose pattern only counts in a column whose name has one of the ``hints``. The others are tried on every
    column, so they have a ``precheck`` that is true for every match and much cheaper than the regex.
    """

    semantic_type: str
    pattern: str
    hints: tuple[str, ...] = ()
    precheck: Callable[[Column], Column] | None = None

    @property
    def name_words(self) -> tuple[str, ...]:
        """The words by which a column's name announces this type."""
        return self.hints or (self.semantic_type,)

    def matches(self, value: Column) -> Column:
        matched = patterns.matches(value, self.pattern)
        return self.precheck(value) & matched if self.precheck else matched


# In order of precedence. The hints are needed because every date is also a well-formed phone number, and
# most personal names are well-formed company names.
DETECTORS = (
    SemanticTypeDetector(
        "email", patterns.EMAIL, precheck=lambda value: value.contains("@")
    ),
    SemanticTypeDetector(
        "date",
        patterns.ISO_DATE,
        precheck=lambda value: octet_length(value) == len("yyyy-mm-dd"),
    ),
    SemanticTypeDetector("phone", patterns.PHONE, hints=("phone", "mobile", "tel")),
    SemanticTypeDetector("company", patterns.COMPANY, hints=("company", "employer")),
    SemanticTypeDetector("job_title", patterns.JOB_TITLE, hints=("job", "occupation")),
    SemanticTypeDetector("name", patterns.PERSON_NAME, hints=("name",)),
    SemanticTypeDetector(
        "integer", patterns.INTEGER, precheck=patterns.starts_like_number
    ),
    SemanticTypeDetector(
        "number", patterns.NUMBER, precheck=patterns.starts_like_number
    ),
)

_DECLARED_TYPES = (
    ((DateType, TimestampType, TimestampNTZType), "date"),
    (IntegralType, "integer"),
    (NumericType, "number"),
    (BooleanType, "boolean"),
)


def tokenize_column_name(name: str) -> set[str]:
    """The lower-cased words of a column name, whether underscores, spaces, dots or capitals separate them."""
    return {word.lower() for word in re.split(r"[\W_]+|(?<=[a-z])(?=[A-Z])", name)}


def _is_identifier(name: str) -> bool:
    return "id" in tokenize_column_name(name) or name.lower().endswith("key")


def _name_has_token(columns: Sequence[str], *tokens: str) -> Column:
    return col("column_name").isin(
        [name for name in columns if tokenize_column_name(name).intersection(tokens)]
    )


def _get_declared_type(kind: DataType) -> str | None:
    if isinstance(kind, StringType):
        return None
    return next(
        (label for kinds, label in _DECLARED_TYPES if isinstance(kind, kinds)), "other"
    )


def resolve_types_from_schema(
    df: DataFrame, columns: Sequence[str], overrides: Mapping[str, str] | None
) -> dict[str, str | None]:
    """Each column's semantic type by its name, its declared type or an override; None if the values decide."""
    settled = {name: _get_declared_type(df.schema[name].dataType) for name in columns}
    settled.update({name: "identifier" for name in columns if _is_identifier(name)})
    return settled | {
        name: label for name, label in (overrides or {}).items() if name in settled
    }


def classify_pii_by_name(name: str) -> str | None:
    """The category of personal data that a column's name announces, a direct one before an indirect."""
    announced = {
        PII_CATEGORY_BY_TYPE.get(d.semantic_type)
        for d in DETECTORS
        if tokenize_column_name(name).intersection(d.name_words)
    }
    return next(
        (
            category
            for category in (DIRECT_IDENTIFIER, INDIRECT_IDENTIFIER)
            if category in announced
        ),
        None,
    )


def infer_semantic_types(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    min_share: float = MIN_MATCH_SHARE,
    overrides: Mapping[str, str] | None = None,
) -> DataFrame:
    """Per column: ``semantic_type``, ``non_null_count`` and the ``match_share`` of the winning pattern.

    A column named like an id is an identifier, and one that is not text keeps its declared type. Otherwise
    the first detector that matches ``min_share`` of the non-null values wins. All columns share one scan.
    """
    columns = columns or df.columns
    settled = resolve_types_from_schema(df, columns, overrides)
    open_columns = [name for name in columns if settled[name] is None]

    def matching(detector: SemanticTypeDetector) -> Column:
        matched = detector.matches(col("value"))
        return count_if(
            _name_has_token(open_columns, *detector.hints) & matched
            if detector.hints
            else matched
        )

    # Of a settled column only the nulls matter, so any short text stands in for its values.
    texts = df.withColumns(
        {name: when(column(name).isNotNull(), "x") for name in columns if settled[name]}
    )
    shares = (
        unpivot_columns(texts, columns, "string")
        .groupBy("column_name")
        .agg(
            F.count("value").alias("non_null_count"),
            *[
                safe_divide(matching(detector), F.count("value")).alias(
                    detector.semantic_type
                )
                for detector in DETECTORS
            ],
        )
    )
    known = create_local_df(
        df.sparkSession, settled.items(), "column_name string, settled string"
    )

    def verdict(semantic_type: Column, share: Column) -> Column:
        return struct(semantic_type.alias("semantic_type"), share.alias("match_share"))

    choice = when(col("settled").isNotNull(), verdict(col("settled"), double(None)))
    choice = choice.when(
        col("non_null_count") == 0, verdict(lit("unknown"), double(None))
    )
    for detector in DETECTORS:
        share = col(detector.semantic_type)
        choice = choice.when(
            share >= min_share, verdict(lit(detector.semantic_type), share)
        )
    choice = choice.otherwise(verdict(lit("text"), double(None)))
    judged = (
        ensure_row_per_column(shares, columns)
        .join(broadcast(known), "column_name")
        .withColumn("choice", choice)
    )
    return judged.select(
        "column_name", "choice.semantic_type", "non_null_count", "choice.match_share"
    )


def classify_pii(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per text column: its ``pii_category``, and how many values hold an email or a phone number anywhere.

    The name decides first. Any other column identifies people directly as soon as one value does.
    """
    columns = text_columns(df) if columns is None else columns
    value = col("value")
    found = unpivot_columns(df, columns, "string").select(
        "column_name",
        patterns.holds_email(value).alias("email"),
        patterns.holds_phone(value).alias("phone"),
    )
    counts = found.groupBy("column_name").agg(
        count_if("email").alias("email_rows"),
        count_if("phone").alias("phone_rows"),
        count_if(col("email") | col("phone")).alias("pii_rows"),
    )

    def announced(category: str) -> Column:
        return col("column_name").isin(
            [name for name in columns if classify_pii_by_name(name) == category]
        )

    category = (
        when(announced(DIRECT_IDENTIFIER), DIRECT_IDENTIFIER)
        .when(announced(INDIRECT_IDENTIFIER), INDIRECT_IDENTIFIER)
        .when(col("pii_rows") > 0, DIRECT_IDENTIFIER)
    )
    return ensure_row_per_column(counts, columns).select(
        "column_name",
        category.alias("pii_category"),
        "email_rows",
        "phone_rows",
        "pii_rows",
    )


@dataclass(frozen=True)
class CharacterSet:
    """The characters that are common in a column."""

    digits: bool
    all_letters: bool
    others: str

    @property
    def pattern(self) -> str | None:
        """Matches exactly the non-empty strings of these characters; None if there are no characters."""
        members = (
            "0-9" * self.digits
            + r"\p{L}" * self.all_letters
            + patterns.escape_regex_chars(self.others)
        )
        return patterns.anchor_pattern(f"[{members}]+") if members else None


def find_common_characters(
    df: DataFrame, columns: Sequence[str], min_support: float = MIN_CHARACTER_SUPPORT
) -> dict[str, CharacterSet]:
    """Per column, the characters found in ``min_support`` of its non-null values. Digits count as one.

    What is collected is bounded by the size of Unicode, whatever the number of rows.
    """
    values = unpivot_columns(df, columns, "string").where(col("value").isNotNull())
    characters = array_distinct(
        split(regexp_replace("value", "[0-9]+", _DIGIT_PLACEHOLDER), "")
    )
    counts = values.select("column_name", explode(characters).alias("character"))
    counts = (
        counts.where(col("character") != "").groupBy("column_name", "character").count()
    )
    totals = values.groupBy("column_name").agg(F.count("*").alias("filled"))
    kept = counts.join(broadcast(totals), "column_name").where(
        col("count") / col("filled") >= min_support
    )
    rows = kept.select(
        "column_name", "character", col("character").rlike(r"\p{L}")
    ).collect()

    def character_set(name: str) -> CharacterSet:
        is_letter = {
            character: letter for owner, character, letter in rows if owner == name
        }
        widened = sum(is_letter.values()) > _FEW_LETTERS
        others = [
            c
            for c, letter in is_letter.items()
            if c != _DIGIT_PLACEHOLDER and not (widened and letter)
        ]
        return CharacterSet(
            _DIGIT_PLACEHOLDER in is_letter, widened, "".join(sorted(others))
        )

    return {name: character_set(name) for name in columns}


def infer_regex(
    df: DataFrame, columns: Sequence[str], min_support: float = MIN_CHARACTER_SUPPORT
) -> DataFrame:
    """Per column: a pattern of its common characters, and how many non-null values it would reject."""
    sets = find_common_characters(df, columns, min_support)
    rejected = [
        (
            count_if(~column(name).rlike(kept.pattern))
            if kept.pattern
            else F.count(column(name))
        )
        for name, kept in sets.items()
    ]
    rows = [
        (name, kept.digits, kept.all_letters, kept.others, count, kept.pattern)
        for (name, kept), count in zip(sets.items(), df.agg(*rejected).first())
    ]
    schema = (
        "column_name string, allows_digits boolean, allows_all_letters boolean, other_characters string, "
        "rejected_rows bigint, pattern string"
    )
    return create_local_df(df.sparkSession, rows, schema)
