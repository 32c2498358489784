"""Credential detection in text, implemented in pure Spark SQL.

A permissive regex extracts candidates: long tokens and values assigned to a name. Most are hashes, ids, long words
or placeholders. A random forest trained on manually labelled findings separates these from real secrets, using
length, character class transitions, dictionary coverage, file path and surrounding words as features.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    concat_ws,
    desc,
    explode,
    greatest,
    inline,
    least,
    left,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    right,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from rowproof.functions.names import column
from rowproof.llm.documents import text_or_empty
from rowproof.llm.forest import RandomForest, train_forest
from rowproof.sources.scratch import checkpoint

_CANDIDATE_PATTERN = r"""([:=] {0,3}+["']?+)(?!//)([^\s"'`,;&=\x00]{6,}+={0,2})|([A-Za-z0-9_+/-]{16,}+={0,2})"""
_MARKER = "\x00"
_CONTEXT_CHARACTERS = 48

# Keywords before a value that indicate a credential or a harmless value, respectively.
_SECRET_NAMES = "api.?key|auth(?!or(?!i[sz]))|bearer|credential|passw|private|pwd|secret|token|access.?key"
_HARMLESS_NAMES = r"build|checksum|commit|digest|etag|hash|integrity|md5|order|request|revision|sha|uuid|version|\bid\b"
_PLACEHOLDERS = "changeme|dummy|example|placeholder|redacted|sample|todo|your|xxxx|\\*\\*\\*|\\$\\{|<"
# Publicly documented credential prefixes of some issuers.
_ISSUER_PREFIXES = "AKIA|ASIA|AIza|eyJ|gh[opsu]_|glpat-|[sr]k[-_]|xox[abp]-"
_PASSWORD_IN_URL = r"://[^\s/:@]*:[^\s@]+@\S*\z"
_TEST_PATHS = r"(^|[^a-z])(docs?|examples?|fixtures?|mocks?|readme|samples?|specs?|tests?)([^a-z]|$)"
_CONFIG_PATHS = r"config|credentials|deploy|settings|\.(env|ini|properties|toml|ya?ml)$"
_LOCK_PATHS = r"lock(\.json)?$|\.sum$|checksums?"


def find_candidates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    path_column: str | None = None,
) -> DataFrame:
    """Extract candidate secrets as ``doc_id``, ``path``, ``start``, ``value``, ``before`` and ``after``.

    The full text is scanned, and ``start`` is a 0-based character offset. Null or empty text has no candidates, a null
    path becomes an empty string, and duplicate rows yield duplicate candidates. Context stops at adjacent candidates.
    """
    sanitized_text = replace(text_or_empty(text_column), lit(_MARKER), lit(" "))
    parts = split(
        regexp_replace(sanitized_text, _CANDIDATE_PATTERN, f"$1{_MARKER}$2$3{_MARKER}"),
        _MARKER,
    )
    path = text_or_empty(path_column) if path_column else lit("")
    split_docs = docs.select(
        column(id_column).alias("doc_id"),
        path.alias("path"),
        monotonically_increasing_id().alias("row"),
        parts.alias("parts"),
    )

    def build_candidate(index: Column) -> Column:
        preceding_text = col("parts")[index - 1]
        context_length = lit(_CONTEXT_CHARACTERS)
        return struct(
            index.alias("place"),
            F.length(preceding_text).alias("gap"),
            col("parts")[index].alias("value"),
            right(preceding_text, context_length).alias("before"),
            left(col("parts")[index + 1], context_length).alias("after"),
        )

    indices = when(size("parts") > 1, sequence(lit(1), size("parts") - 2, lit(2)))
    candidates = split_docs.select(
        "doc_id", "path", "row", inline(transform(indices, build_candidate))
    )
    end = F.sum(col("gap") + F.length("value")).over(
        Window.partitionBy("row").orderBy("place")
    )
    return candidates.select(
        "doc_id",
        "path",
        (end - F.length("value")).alias("start"),
        "value",
        "before",
        "after",
    )


def _build_features(dictionary: tuple[str, ...]) -> list[Column]:
    value, before, after, path = (
        text_or_empty(name) for name in ("value", "before", "after", "path")
    )
    length = greatest(F.length(value), lit(1))

    def match_ratio(pattern: str) -> Column:
        return regexp_count(value, lit(pattern)) / length

    def matches(text: Column, pattern: str) -> Column:
        return text.rlike(f"(?i){pattern}")

    dictionary_pattern = (
        "|".join(sorted(dictionary, key=lambda word: (-len(word), word))) or "(?!)"
    )
    key_name = regexp_extract(before, r"(\w[\w.-]*+)\W*+\z", 1)
    return [
        length,
        match_ratio(
            r"[a-z](?![a-z]|\z)|[A-Z](?![A-Z]|\z)|\d(?!\d|\z)|[^A-Za-z\d](?=[A-Za-z\d])"
        ),
        match_ratio(r"[A-Za-z](?=\d)|\d(?=[A-Za-z])"),
        match_ratio(r"[a-z](?=[A-Z])"),
        match_ratio(r"\d"),
        match_ratio(r"[^A-Za-z\d]"),
        size(array_distinct(split(value, ""))) / least(length, lit(64)),
        1 - F.length(regexp_replace(lower(value), dictionary_pattern, "")) / length,
        value.rlike(f"^({_ISSUER_PREFIXES})"),
        matches(value, _PLACEHOLDERS),
        matches(path, _TEST_PATHS),
        matches(path, _CONFIG_PATHS),
        matches(path, _LOCK_PATHS),
        matches(key_name, _SECRET_NAMES),
        matches(key_name, _HARMLESS_NAMES),
        matches(before, _SECRET_NAMES),
        matches(concat(before, value), _PASSWORD_IN_URL),
        before.rlike(r"""[:=] *["']?\z"""),
        matches(after, _PLACEHOLDERS),
    ]


def _build_feature_vector(dictionary: tuple[str, ...]) -> Column:
    return array(*(feature.cast("double") for feature in _build_features(dictionary)))


@dataclass(frozen=True)
class SecretModel:
    dictionary: tuple[str, ...]
    forest: RandomForest

    def judge(self, candidates: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add ``probability`` and ``is_secret`` columns to the output of ``find_candidates``."""
        scored = candidates.withColumn(
            "probability",
            self.forest.probability(_build_feature_vector(self.dictionary)),
        )
        return scored.withColumn("is_secret", col("probability") >= threshold)

    def evaluate(self, findings: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return one row of ``precision`` and ``recall`` on labelled findings. Use formats not seen in training."""
        labelled = findings.withColumnRenamed("is_secret", "label").where(
            col("label").isNotNull()
        )
        return self.judge(labelled, threshold).selectExpr(
            "count(*) AS findings",
            "try_divide(count_if(is_secret AND label), count_if(is_secret)) AS precision",
            "try_divide(count_if(is_secret AND label), count_if(label)) AS recall",
        )


def train_secret_model(
    findings: DataFrame, dictionary_size: int = 300, n_trees: int = 24, depth: int = 7
) -> SecretModel:
    """Train on all rows of ``value``, ``before``, ``after``, ``path`` and a boolean ``is_secret`` label.

    The dictionary holds the most frequent words in the findings' context. Unlabelled findings are ignored, other nulls
    are treated as empty strings, and duplicates are each counted. With no training data, every candidate is reported
    as a secret with probability 0.5.
    """
    labelled = checkpoint(
        findings.where(col("is_secret").isNotNull()).select(
            "value", "before", "after", "path", "is_secret"
        )
    )
    context = lower(concat_ws(" ", "before", "after"))
    words = labelled.select(
        explode(regexp_extract_all(context, lit(r"\b[a-z]{3,12}\b"), 0)).alias("word")
    )
    top_words = (
        words.groupBy("word")
        .count()
        .orderBy(desc("count"), "word")
        .limit(dictionary_size)
    )
    dictionary = tuple(row["word"] for row in top_words.collect())
    examples = labelled.select(
        _build_feature_vector(dictionary).alias("vector"),
        col("is_secret").alias("label"),
        xxhash64(*labelled.columns).alias("seed"),
    )
    return SecretModel(
        dictionary,
        train_forest(examples, len(_build_features(dictionary)), n_trees, depth),
    )


def scan_for_secrets(
    docs: DataFrame,
    model: SecretModel,
    id_column: str = "doc_id",
    text_column: str = "text",
    path_column: str | None = None,
) -> DataFrame:
    """Return every candidate with the model's prediction. Filter on ``is_secret`` to get the findings."""
    return model.judge(find_candidates(docs, id_column, text_column, path_column))
