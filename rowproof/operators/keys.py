"""Discover approximate candidate keys: the minimal column sets that are nearly unique.

An exact distinct count shuffles the table, so as few sets as possible are counted exactly. Sketches, which need no
such shuffle, predict the result. Exact counts then verify only its border in the column set lattice: the minimal
keys and the maximal non-keys. Every superset of a key is a key and every subset of a non-key is a non-key, so
verifying the border proves the whole result. If a count contradicts the prediction, the border is recomputed and
verified again. The estimates affect only the run time, never the result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, struct

from rowproof.functions.names import sql_name
from rowproof.operators.joins import lookup_join
from rowproof.operators.profile import unpivot_typed_cells
from rowproof.operators.reshape import stack
from rowproof.operators.sketches import approx_profile
from rowproof.plans.rules import DEFAULT_THRESHOLD
from rowproof.sources.scratch import stage
from rowproof.sources.tables import create_local_df

# A set of columns, represented by their indices in the list of candidate columns.
ColumnSet = frozenset[int]

# Spark supports codegen for a stack of up to this many rows.
_SETS_PER_SCAN = 50


def estimated_counts(
    df: DataFrame, column_sets: Sequence[ColumnSet]
) -> dict[ColumnSet, int]:
    """Return the approximate distinct count of each column set."""
    hashed_df = df.selectExpr(
        *[f"xxhash64({sql_name(name)}) AS hash{i}" for i, name in enumerate(df.columns)]
    )
    hash_exprs = [
        f"xxhash64({', '.join(f'hash{i}' for i in sorted(column_set))})"
        for column_set in column_sets
    ]
    profile_df = approx_profile(
        hashed_df.selectExpr(
            *[f"{expr} AS `{index}`" for index, expr in enumerate(hash_exprs)]
        )
    )
    return {
        column_sets[int(row["column_name"])]: row["distinct_estimate"]
        for row in profile_df.collect()
    }


def encode_repeated_values(df: DataFrame) -> DataFrame:
    """Dictionary-encode the values that repeat within their column as bigint codes, and set unique values to null.

    Each value is shuffled once here, however many column sets it is later counted in. Rows with no repeated
    values are dropped.
    """
    code_cols = [f"code{i}" for i in range(len(df.columns))]
    indexed_df = stage(
        df.toDF(*code_cols).withColumn("row", monotonically_increasing_id()), "rows"
    )
    cells_df, slots = unpivot_typed_cells(indexed_df, code_cols, ["row"])
    cells_df = cells_df.select(
        "row", struct("column_position", *slots.values()).alias("cell")
    )
    repeated_df = (
        cells_df.groupBy("cell")
        .agg(F.min("row").alias("code"), F.count("*").alias("rows"))
        .where("rows > 1")
    )
    codes_by_row = lookup_join(
        cells_df, repeated_df.drop("rows"), ["cell"], "inner"
    ).groupBy("row")
    code_exprs = [
        F.expr(f"max(IF(cell.column_position = {i}, code, NULL)) AS {name}")
        for i, name in enumerate(code_cols, 1)
    ]
    return stage(codes_by_row.agg(*code_exprs).drop("row"), "codes")


def count_duplicates_per_set(
    codes_df: DataFrame, column_sets: Sequence[ColumnSet]
) -> DataFrame:
    """Count duplicate rows per ``candidate`` set, excluding first occurrences. Rows with a unique value are skipped."""
    max_set_size = max(map(len, column_sets))
    slot_cols = [f"slot{i}" for i in range(max_set_size)]
    stack_rows = [
        (
            index,
            *(f"code{i}" for i in sorted(column_set)),
            *["0L"] * (max_set_size - len(column_set)),
        )
        for index, column_set in enumerate(column_sets)
    ]
    combinations_df = (
        stack(codes_df, stack_rows, ["candidate", *slot_cols])
        .dropna()
        .groupBy("candidate", *slot_cols)
        .count()
    )
    return combinations_df.groupBy("candidate").agg(
        F.sum(col("count") - 1).alias("repeats")
    )


def _exact_distinct_counts(
    codes_df: DataFrame, row_count: int, column_sets: Sequence[ColumnSet]
) -> dict[ColumnSet, int]:
    """Return the exact distinct count of each column set."""
    counts = dict.fromkeys(column_sets, row_count)
    for batch in batched(column_sets, _SETS_PER_SCAN):
        counts.update(
            {
                batch[index]: row_count - duplicates
                for index, duplicates in count_duplicates_per_set(
                    codes_df, batch
                ).collect()
            }
        )
    return counts


def _find_lattice_border(
    column_count: int, select_keys: Callable[[list[ColumnSet]], set[ColumnSet]]
) -> tuple[set[ColumnSet], set[ColumnSet]]:
    """Return the minimal keys and maximal non-keys, using a bottom-up, level-wise search that extends only non-keys."""
    keys: set[ColumnSet] = set()
    non_keys: set[ColumnSet] = set()
    level = {frozenset([i]) for i in range(column_count)}
    while level:
        keys |= select_keys(sorted(level, key=sorted))
        non_keys |= level - keys
        supersets = {
            column_set | {i}
            for column_set in level - keys
            for i in range(column_count)
            if i not in column_set
        }
        level = {
            column_set
            for column_set in supersets
            if all(column_set - {i} in non_keys for i in column_set)
        }
    non_maximal = {column_set - {i} for column_set in non_keys for i in column_set}
    return keys, non_keys - non_maximal


def discover_keys(
    df: DataFrame,
    columns: Sequence[str],
    threshold: float = DEFAULT_THRESHOLD,
    estimate: Callable[
        [DataFrame, Sequence[ColumnSet]], dict[ColumnSet, int]
    ] = estimated_counts,
) -> DataFrame:
    """Return the minimal column sets whose duplicate ratio is at most ``threshold``. Null is treated as a value."""
    candidates_df = df.selectExpr(*map(sql_name, columns))
    row_count = candidates_df.count()
    codes_df = encode_repeated_values(candidates_df)
    exact_counts: dict[ColumnSet, int] = {}
    approx_counts: dict[ColumnSet, int] = {}

    def is_within_threshold(distinct_count: int) -> bool:
        return (row_count - distinct_count) / row_count <= threshold

    def infer_is_key(column_set: ColumnSet) -> bool | None:
        for counted_set, distinct_count in exact_counts.items():
            if is_within_threshold(distinct_count) and counted_set <= column_set:
                return True
            if not is_within_threshold(distinct_count) and column_set <= counted_set:
                return False
        return None

    def select_keys(level: list[ColumnSet]) -> set[ColumnSet]:
        unresolved = [
            column_set for column_set in level if infer_is_key(column_set) is None
        ]
        if missing := [
            column_set for column_set in unresolved if column_set not in approx_counts
        ]:
            approx_counts.update(estimate(candidates_df, missing))
        return {column_set for column_set in level if infer_is_key(column_set)} | {
            s for s in unresolved if is_within_threshold(approx_counts[s])
        }

    keys: set[ColumnSet] = set()
    while row_count:
        keys, non_keys = _find_lattice_border(len(columns), select_keys)
        unverified = [key for key in keys if key not in exact_counts] + [
            non_key for non_key in non_keys if infer_is_key(non_key) is None
        ]
        if not unverified:
            break
        exact_counts.update(
            _exact_distinct_counts(codes_df, row_count, sorted(unverified, key=sorted))
        )

    failure_counts = {
        tuple(columns[i] for i in sorted(key)): row_count - exact_counts[key]
        for key in keys
    }
    return create_local_df(
        df.sparkSession,
        [
            (",".join(names), len(names), count, count / row_count)
            for names, count in failure_counts.items()
        ],
        "target_columns string, key_size int, failure_count bigint, violation_ratio double",
    )
