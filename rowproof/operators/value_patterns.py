"""Infer a regular expression for a string column from the order and lengths of the tokens in its values.

A character class alone would accept ``-----`` as a phone number. Instead, each value is split into *tokens*: runs of
uppercase letters, lowercase letters, combining marks, caseless letters or digits, and any other single character.
Spark counts token sequences and token lengths over all rows. Only frequent sequences are collected and merged into
a trie.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    repeat,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from rowproof.functions import patterns
from rowproof.functions.names import column
from rowproof.operators.reshape import unpivot_columns
from rowproof.plans import rules
from rowproof.sources.scratch import checkpoint
from rowproof.sources.tables import create_local_df

# Maps each symbol used in a token sequence to its regex character class.
_CHAR_CLASSES = {
    "A": r"\p{Lu}",
    "a": r"\p{Ll}",
    "m": r"\p{M}",
    "L": r"[\p{Lo}\p{Lm}\p{Lt}]",
    "9": "[0-9]",
}
_TOKEN_PATTERN = (
    "(?s)" + "".join(f"{char_class}+|" for char_class in _CHAR_CLASSES.values()) + "."
)
_END_MARKER = ""


@dataclass(frozen=True)
class InductionConfig:
    """Thresholds that control how much of a column the inferred pattern matches.

    Token sequences are selected in descending frequency until they reach ``coverage`` of the values or fall below
    ``min_share``. A sequence with a single distinct value, such as 'n/a', is skipped as a placeholder unless it
    accounts for at least ``constant_share`` of the values or the other sequences cover less than ``least_coverage``.

    A token has a fixed length if at least ``fixed_share`` of its occurrences have that length. Otherwise it gets a
    length range with ``length_tail`` trimmed from each end of the distribution. Values longer than ``max_length`` are
    not tokenized. If the selected sequences cover less than half of a column, it is treated as free text and only
    its length is constrained.
    """

    coverage: float = 0.99
    least_coverage: float = 0.9
    min_share: float = 0.005
    constant_share: float = 0.05
    fixed_share: float = 0.97
    length_tail: float = 0.0005
    max_length: int = 256


class LearnedPattern(NamedTuple):
    """An inferred pattern. ``covered_share`` is the fraction of training values with one of its token sequences."""

    pattern: str | None
    training_values: int
    covered_share: float | None


def _token_sequence(value: Column, max_length: int) -> Column:
    sequence = when(F.length(value) <= max_length, value)
    for symbol, char_class in _CHAR_CLASSES.items():
        sequence = regexp_replace(sequence, f"{char_class}+", symbol)
    return sequence


def _find_frequent_sequences(
    values_df: DataFrame, min_share: float
) -> tuple[list[Row], list[Row]]:
    """Collect per-column totals and the sequences that meet ``min_share`` (at most ``1 / min_share`` per column)."""
    value_hash = xxhash64("value")
    length = F.length("value")
    counts_df = values_df.groupBy("column_name", "sequence").agg(
        count("*").alias("rows"),
        (F.min(value_hash) < F.max(value_hash)).alias("varies"),
        F.min(length).alias("shortest"),
        F.max(length).alias("longest"),
    )
    counts_df = checkpoint(counts_df)
    totals_df = counts_df.groupBy("column_name").agg(
        F.sum("rows").alias("total"),
        F.min("shortest").alias("low"),
        F.max("longest").alias("high"),
    )
    shares_df = (
        counts_df.dropna()
        .join(broadcast(totals_df), "column_name")
        .withColumn("share", expr("rows / total"))
    )
    return totals_df.collect(), shares_df.where(col("share") >= min_share).collect()


def _select_sequences(
    candidates: Sequence[Row], config: InductionConfig
) -> dict[str, float]:
    def is_placeholder(row: Row) -> bool:
        return not row["varies"] and row["share"] < config.constant_share

    selected: dict[str, float] = {}
    for row in sorted(
        candidates, key=lambda row: (is_placeholder(row), -row["rows"], row["sequence"])
    ):
        if sum(selected.values()) < (
            config.least_coverage if is_placeholder(row) else config.coverage
        ):
            selected[row["sequence"]] = row["share"]
    return selected if sum(selected.values()) >= 0.5 else {}


def _length_ranges(
    values_df: DataFrame, config: InductionConfig
) -> dict[tuple[str, int, str], tuple[int, int]]:
    """Compute each run's allowed length range, keyed by column, position and sequence prefix through the next token.

    Sequences with a common prefix pool their counts, while ``555`` before a dash stays separate from a bare number.
    """
    lengths = transform(
        regexp_extract_all("value", lit(_TOKEN_PATTERN), 0), F.length
    ).alias("lengths")
    length_counts_df = (
        values_df.select("column_name", "sequence", lengths)
        .groupBy("column_name", "sequence", "lengths")
        .count()
    )
    tokens_df = length_counts_df.select(
        "*", posexplode("lengths").alias("position", "length")
    )
    runs_df = tokens_df.where(
        expr("substr(sequence, position + 1, 1)").isin(*_CHAR_CLASSES)
    )
    node_keys = ["column_name", "position", "prefix"]
    grouped = runs_df.withColumn(
        "prefix", expr("left(sequence, position + 2)")
    ).groupBy(*node_keys, "length")
    row_count = col("rows")
    node_window = Window.partitionBy(*node_keys)
    total = F.sum(row_count).over(node_window)
    shares_df = grouped.agg(F.sum("count").alias("rows")).withColumns(
        {
            "share": row_count / total,
            "reached": F.sum(row_count).over(node_window.orderBy("length")) / total,
        }
    )
    tail = config.length_tail
    share = col("share")
    cumulative_share = col("reached")
    fixed_length = F.max(when(share >= config.fixed_share, col("length")))
    trimmed_groups = shares_df.where(
        (cumulative_share > tail) & (cumulative_share - share < 1 - tail)
    ).groupBy(*node_keys)
    ranges_df = trimmed_groups.agg(
        coalesce(fixed_length, F.min("length")), coalesce(fixed_length, F.max("length"))
    )
    return {row[:3]: row[3:] for row in ranges_df.collect()}


def _trie_to_regex(trie: dict) -> str:
    """Convert a token trie to a regular expression, wrapping alternatives in non-capturing groups."""
    prefix = ""
    while len(trie) == 1:
        ((token, trie),) = trie.items()
        prefix += token
    branches = [
        token + _trie_to_regex(subtrie)
        for token, subtrie in sorted(trie.items())
        if token != _END_MARKER
    ]
    return (
        f"{prefix}(?:{'|'.join(branches)}){'?' * (_END_MARKER in trie)}"
        if branches
        else prefix
    )


def _with_quantifier(char_class: str, low: int, high: int) -> str:
    return char_class + (
        "" if low == high == 1 else f"{{{low}}}" if low == high else f"{{{low},{high}}}"
    )


def learn_patterns(
    df: DataFrame, columns: Sequence[str], config: InductionConfig = InductionConfig()
) -> dict[str, LearnedPattern]:
    """Infer a full-match regex for each column from all its non-null values, using two scans.

    A column with no non-null values gets no pattern.
    """
    values_df = unpivot_columns(df, columns, "string").where(col("value").isNotNull())
    values_df = values_df.withColumn(
        "sequence", _token_sequence(col("value"), config.max_length)
    )
    totals, candidates = _find_frequent_sequences(values_df, config.min_share)
    selected = {
        name: _select_sequences(
            [row for row in candidates if row["column_name"] == name], config
        )
        for name in columns
    }
    selected_rows = [
        (name, sequence)
        for name, sequences in selected.items()
        for sequence in sequences
    ]
    selected_df = broadcast(
        create_local_df(
            df.sparkSession, selected_rows, "column_name string, sequence string"
        )
    )
    ranges = _length_ranges(
        values_df.join(selected_df, ["column_name", "sequence"], "left_semi"), config
    )

    learned_patterns = dict.fromkeys(columns, LearnedPattern(None, 0, None))
    for name, total, min_length, max_length in totals:
        trie: dict = {}
        for sequence in selected[name]:
            node = trie
            for position, symbol in enumerate(sequence):
                length_range = ranges.get((name, position, sequence[: position + 2]))
                node = node.setdefault(
                    (
                        _with_quantifier(_CHAR_CLASSES[symbol], *length_range)
                        if length_range
                        else patterns.escape_regex_chars(symbol)
                    ),
                    {},
                )
            node[_END_MARKER] = {}
        pattern = (
            _trie_to_regex(trie)
            if trie
            else _with_quantifier(r"[\s\S]", min_length, max_length)
        )
        learned_patterns[name] = LearnedPattern(
            rf"^{pattern}\z", total, sum(selected[name].values()) if trie else 1.0
        )
    return learned_patterns


def build_pattern_rules(
    learned_patterns: Mapping[str, LearnedPattern],
) -> list[rules.Rule]:
    """Build a regex rule per pattern. Its threshold is the uncovered share of training values plus the default."""
    return [
        rules.regex(
            f"pattern_{index:02d}",
            name,
            learned.pattern,
            rule_category=rules.FORMATTING,
            threshold=round(1 - learned.covered_share + rules.DEFAULT_THRESHOLD, 2),
        )
        for index, (name, learned) in enumerate(learned_patterns.items(), start=1)
        if learned.pattern is not None
    ]


def evaluate_patterns(
    holdout_df: DataFrame, learned_patterns: Mapping[str, LearnedPattern]
) -> DataFrame:
    """Count each column's pattern matches on held-out values: unchanged, with characters sorted, and repeated twice.

    A good pattern matches nearly all unchanged values and almost none of the altered ones.
    """

    def build_match_stats(name: str, learned: LearnedPattern) -> Column:
        value = column(name).cast("string")
        variants = {
            "matched_values": value,
            "scrambled_matches": array_join(sort_array(split(value, "")), ""),
            "doubled_matches": repeat(value, 2),
        }
        matches = {
            label: variant.rlike(learned.pattern) if learned.pattern else lit(False)
            for label, variant in variants.items()
        }
        return struct(
            lit(name).alias("column_name"),
            lit(learned.pattern).cast("string").alias("pattern"),
            lit(learned.training_values).cast("bigint").alias("training_values"),
            count(value).alias("held_out_values"),
            *[count_if(is_match).alias(label) for label, is_match in matches.items()],
        )

    return holdout_df.agg(
        array(*[build_match_stats(*item) for item in learned_patterns.items()]).alias(
            "fits"
        )
    ).select(inline("fits"))
