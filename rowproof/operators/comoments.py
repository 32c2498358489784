"""Compute pairwise co-moments of many numeric columns in a single scan, without exploding rows.

Each task maintains four square matrices, updates them with a few matrix products per batch, and emits one row per
pair. These partial aggregates merge exactly (Chan, Golub and LeVeque, 1979), whether they come from tasks or from
stored deliveries. Each pair uses only the rows where both values are finite (pairwise deletion).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain, groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, signum, sqrt, struct, when
from pyspark.sql.types import StructType

from rowproof.functions.json_values import serialize_key
from rowproof.functions.names import column, sql_name
from rowproof.functions.numbers import finite_or_null, safe_divide
from rowproof.operators.reshape import require_numeric

_SCHEMA = (
    "a int, b int, total_rows bigint, pair_rows bigint, "
    "mean_a double, mean_b double, squares_a double, squares_b double, products double"
)
_CELLS_AT_ONCE = 2**21
# Below this ratio of centred to raw sum of squares, catastrophic cancellation has lost too much precision.
_MIN_RETAINED_RATIO = 1e-4


class _ComomentMatrices(NamedTuple):
    """Pairwise statistics. Entry ``[i, j]`` describes column ``i`` over the rows where column ``j`` is also finite."""

    total: int
    rows: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    products: np.ndarray


def _compute_batch_comoments(values: np.ndarray) -> _ComomentMatrices:
    """Compute a batch's co-moments. Centring on an observed value makes a constant column's squares sum to exactly 0."""
    is_finite = np.isfinite(values)
    weights = is_finite.astype(np.float64)
    filled = np.where(is_finite, values, 0.0)
    distance = np.abs(
        filled - (filled / np.maximum(is_finite.sum(axis=0), 1)).sum(axis=0)
    )
    centres = filled[
        np.where(is_finite, distance, np.inf).argmin(axis=0), np.arange(values.shape[1])
    ]
    centred = np.where(is_finite, filled - centres, 0.0)

    counts = weights.T @ weights
    sums = centred.T @ weights
    raw_squares = (centred * centred).T @ weights
    offsets = sums / np.maximum(counts, 1)
    mean = centres[:, None] + offsets
    squares = raw_squares - sums * offsets
    products = centred.T @ centred - sums * offsets.T
    # Precision is lost when a pair's rows lie far from the column's centre, so re-centre on those rows only.
    is_unstable = ~(squares >= _MIN_RETAINED_RATIO * raw_squares)
    squares[counts == 0] = products[counts == 0] = 0.0
    for i, j in np.argwhere(np.triu((is_unstable | is_unstable.T) & (counts > 0))):
        pair = values[:, [i, j]][is_finite[:, i] & is_finite[:, j]]
        shift = (pair - pair[0]).mean(axis=0)
        centred_i, centred_j = (pair - pair[0] - shift).T
        mean[i, j], mean[j, i] = pair[0] + shift
        squares[i, j], squares[j, i] = centred_i @ centred_i, centred_j @ centred_j
        products[i, j] = products[j, i] = centred_i @ centred_j
    return _ComomentMatrices(len(values), counts, mean, squares, products)


def _merged(left: _ComomentMatrices, right: _ComomentMatrices) -> _ComomentMatrices:
    counts = left.rows + right.rows
    delta = np.where(left.rows * right.rows > 0, right.mean - left.mean, 0.0)
    right_weight = right.rows / np.maximum(counts, 1)
    return _ComomentMatrices(
        left.total + right.total,
        counts,
        np.where(left.rows > 0, left.mean + delta * right_weight, right.mean),
        left.squares + right.squares + delta * delta * left.rows * right_weight,
        left.products + right.products + delta * delta.T * left.rows * right_weight,
    )


def _to_record_batch(
    a: np.ndarray, b: np.ndarray, total: int, counts: np.ndarray, *moments: np.ndarray
) -> pa.RecordBatch:
    means = [pa.array(mean, mask=counts == 0) for mean in moments[:2]]
    keys_and_counts = (
        a.astype(np.int32),
        b.astype(np.int32),
        np.full(len(a), total),
        counts.astype(np.int64),
    )
    return pa.record_batch(
        [*keys_and_counts, *means, *moments[2:]],
        [field.split()[0] for field in _SCHEMA.split(",")],
    )


def _compute_partition_comoments(
    width: int, num_predicates: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute a partition's co-moments. Each batch has ``width`` numeric columns followed by the predicate results."""
    acc = None
    non_null_counts = np.zeros(num_predicates)
    true_counts = np.zeros(num_predicates)
    chunk_size = max(1, _CELLS_AT_ONCE // width)
    for chunk in (
        batch.slice(start, chunk_size).columns
        for batch in batches
        for start in range(0, len(batch), chunk_size)
    ):
        with np.errstate(over="ignore", invalid="ignore"):
            matrices = _compute_batch_comoments(
                np.stack(
                    [values.to_numpy(zero_copy_only=False) for values in chunk[:width]]
                ).T
            )
            acc = matrices if acc is None else _merged(acc, matrices)
        non_null_counts += [
            len(results) - results.null_count for results in chunk[width:]
        ]
        true_counts += [results.true_count for results in chunk[width:]]
    if acc is None:
        return
    total, counts, mean, squares, products = acc
    a, b = np.triu_indices(width)
    yield _to_record_batch(
        a,
        b,
        total,
        counts[a, b],
        mean[a, b],
        mean[b, a],
        squares[a, b],
        squares[b, a],
        products[a, b],
    )
    indices = width + np.arange(num_predicates)
    pass_rate = true_counts / np.maximum(non_null_counts, 1)
    yield _to_record_batch(
        indices,
        indices,
        total,
        non_null_counts,
        pass_rate,
        pass_rate,
        *[true_counts * (1 - pass_rate)] * 3,
    )


def _compute_grouped_comoments(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute co-moments per ``group``. Rows arrive sorted by ``name``, so only one group's matrices are in memory."""
    runs = (
        batch.slice(start, end - start)
        for batch in batches
        for start, end in pairwise(
            [0, *pc.run_end_encode(batch["name"]).run_ends.to_pylist()]
        )
    )
    for _, parts in groupby(runs, lambda run: run["name"][0].as_py()):
        first = next(parts)
        for result in _compute_partition_comoments(
            width,
            0,
            (part.drop_columns(["group", "name"]) for part in chain([first], parts)),
        ):
            yield result.append_column(
                "group", first["group"].take(np.zeros(len(result), np.int64))
            )


def merge_comoments(parts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge partial ``comoments``, overall or per group. All parts must be computed over the same column list."""
    pair_window = Window.partitionBy(*by, "a", "b")
    pair_rows = col("pair_rows")
    # Offset the means by their minimum so that equal means give a delta of exactly zero.
    min_means = {
        f"lowest_{side}": F.min(f"mean_{side}").over(pair_window) for side in "ab"
    }
    weighted_df = parts.withColumns(
        {
            **min_means,
            "share": safe_divide(pair_rows, F.sum(pair_rows).over(pair_window)),
        }
    )
    overall_means = {
        f"overall_{s}": col(f"lowest_{s}")
        + F.sum(F.expr(f"share * (mean_{s} - lowest_{s})")).over(pair_window)
        for s in "ab"
    }
    delta_a, delta_b = (
        F.expr(f"coalesce(mean_{side} - overall_{side}, 0)") for side in "ab"
    )
    return (
        weighted_df.withColumns(overall_means)
        .groupBy(*by, "a", "b")
        .agg(
            F.sum("total_rows").alias("total_rows"),
            F.sum(pair_rows).alias("pair_rows"),
            F.min("overall_a").alias("mean_a"),
            F.min("overall_b").alias("mean_b"),
            F.sum(col("squares_a") + pair_rows * delta_a * delta_a).alias("squares_a"),
            F.sum(col("squares_b") + pair_rows * delta_b * delta_b).alias("squares_b"),
            F.sum(col("products") + pair_rows * delta_a * delta_b).alias("products"),
        )
    )


def comoments(
    df: DataFrame, columns: Sequence[str], predicates: Sequence[str] = ()
) -> DataFrame:
    """Return one row per pair of indices ``a <= b`` in ``columns``, or no rows for an empty table.

    Each row has ``pair_rows``, the means, and the sums of centred ``squares`` and ``products``. ``predicates`` are SQL
    conditions evaluated as 0 or 1 in the same scan. They are indexed after ``columns`` and paired only with themselves.
    """
    require_numeric(df, columns)
    exprs = [
        *(f"double({sql_name(name)})" for name in columns),
        *(f"boolean({predicate})" for predicate in predicates),
    ]
    values_df = df.selectExpr(
        *[f"{expr} AS c{index}" for index, expr in enumerate(exprs)]
    )
    return merge_comoments(
        values_df.mapInArrow(
            partial(_compute_partition_comoments, len(columns), len(predicates)),
            _SCHEMA,
        )
    )


def group_comoments(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute ``comoments`` per ``group``, a struct of the ``by`` columns. Null is a valid group key.

    Rows are only sorted within partitions, so the input is not shuffled and large groups stay spread across tasks.
    """
    require_numeric(df, columns)
    numeric_cols = [
        column(name).cast("double").alias(f"c{index}")
        for index, name in enumerate(columns)
    ]
    keyed_df = df.select(*numeric_cols, struct(*map(column, by)).alias("group"))
    sorted_df = keyed_df.withColumn(
        "name", serialize_key(col("group"))
    ).sortWithinPartitions("name")
    schema = StructType([*StructType.fromDDL(_SCHEMA), keyed_df.schema["group"]])
    return merge_comoments(
        sorted_df.mapInArrow(partial(_compute_grouped_comoments, len(columns)), schema),
        ["group"],
    )


def pearson(products: Column, squares_a: Column, squares_b: Column) -> Column:
    """Return Pearson's r, clamped to [-1, 1] against rounding error. Null if a column is constant or overflows."""
    r = finite_or_null(
        safe_divide(products, finite_or_null(sqrt(squares_a) * sqrt(squares_b)))
    )
    return when(F.abs(r) > 1, signum(r)).otherwise(r)
