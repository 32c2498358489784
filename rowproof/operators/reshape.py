"""Reshaping that many operators share."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, get
from pyspark.sql.types import DataType, NumericType, StringType

from rowproof.functions.names import column, sql_name, sql_string, make_unique_name
from rowproof.sources.tables import create_local_df


def columns_of_type(df: DataFrame, *types: type[DataType]) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, types)]


def text_columns(df: DataFrame) -> list[str]:
    return columns_of_type(df, StringType)


def require_numeric(df: DataFrame, columns: Iterable[str]) -> None:
    numeric = columns_of_type(df, NumericType)
    refused = [name for name in columns if name not in numeric]
    if refused:
        raise TypeError(f"Not a numeric column: {', '.join(refused)}.")


def append_columns(df: DataFrame, extras: Mapping[str, Column]) -> DataFrame:
    """Add columns without replacing any: a name that is taken gets a number, as in ``reason_2``."""
    names = list(df.columns)
    for wanted in extras:
        names.append(make_unique_name(names, wanted))
    return df.select(
        "*",
        *[
            value.alias(name)
            for value, name in zip(extras.values(), names[len(df.columns) :])
        ],
    )


def stack(
    df: DataFrame,
    rows: Sequence[Sequence[object]],
    names: Sequence[str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Turn each input row into several. Each of ``rows`` has one SQL expression for each of ``names``."""
    cells = ", ".join(str(cell) for row in rows for cell in row)
    return df.selectExpr(
        *map(sql_name, keep), f"stack({len(rows)}, {cells}) AS ({', '.join(names)})"
    )


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], as_type: str, keep: Sequence[str] = ()
) -> DataFrame:
    """One row per input row and column: the ``keep`` columns, ``column_name`` and ``value``.

    Aggregating this by ``column_name`` takes one scan and the same small plan however wide the table is.
    """
    if not columns:
        return stack(
            df, [("''", f"CAST(NULL AS {as_type})")], ["column_name", "value"], keep
        ).limit(0)
    cells = [
        (sql_string(name), f"CAST({sql_name(name)} AS {as_type})") for name in columns
    ]
    return stack(df, cells, ["column_name", "value"], keep)


def lookup_by_index(options: Sequence[str], index: Column) -> Column:
    """The name at an index, counted from 0. Shuffling the index is cheaper than shuffling the name."""
    return get(
        expr(f"array({', '.join(map(sql_string, options))})").cast("array<string>"),
        index.cast("int"),
    )


def ensure_row_per_column(stats: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per-column figures with a row for every column, also for one that had no values to aggregate."""
    names = create_local_df(
        stats.sparkSession, [(name,) for name in columns], "column_name string"
    )
    return fill_null_counts(names.join(broadcast(stats), "column_name", "left"))


def fill_null_counts(df: DataFrame) -> DataFrame:
    """Read the missing counts of an outer join, which are its bigint columns, as zero."""
    counts = [name for name, kind in df.dtypes if kind == "bigint"]
    return df.withColumns(
        {name: expr(f"coalesce({sql_name(name)}, 0)") for name in counts}
    )


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], *extra: Column
) -> DataFrame:
    """Each key's last row in ``order``, nulls coming first.

    ``extra`` aggregates over all the key's rows replace the columns of the same names. As an aggregate rather
    than a window, this reduces a hot key on the map side.
    """
    others = [name for name in df.columns if name not in keys]
    latest = f"max_by(struct({', '.join(map(sql_name, others))}), struct({', '.join(map(sql_name, order))}))"
    reduced = df.groupBy(*map(column, keys)).agg(expr(latest).alias("_latest"), *extra)
    aggregated = [*keys, *reduced.columns[len(keys) + 1 :]]
    return reduced.selectExpr(
        *[
            sql_name(name) if name in aggregated else f"_latest.{sql_name(name)}"
            for name in df.columns
        ]
    )
