"""Row-level inspection helpers: null filtering, distinct values, previews and JSON serialization."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array, col, length, lit, row_number, struct, to_json

from rowproof.functions.names import column

SAMPLE_ROWS = 20

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def filter_nulls(df: DataFrame, name: str) -> DataFrame:
    """Return the rows where the column is null. Empty strings and placeholders do not count as null."""
    return df.where(column(name).isNull())


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct combinations of ``columns``, treating null as a value, as uniqueness rules do."""
    return df.select(*map(column, columns)).distinct()


def sample_rows(
    df: DataFrame, n: int = SAMPLE_ROWS, order_by: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``n`` rows. The result is deterministic only with an ``order_by`` that has no ties."""
    return (df.orderBy(*map(column, order_by)) if order_by else df).limit(n)


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str | Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1.

    Spark also applies the limit on the map side, so a skewed group shuffles at most ``n`` rows per task.
    """
    window = Window.partitionBy(*map(column, group_by)).orderBy(*map(column, order_by))
    return df.select(row_number().over(window).alias(rank_col), "*").where(
        col(rank_col) <= n
    )


def to_json_record(columns: Sequence[str]) -> Column:
    """Serialize the columns as single-line JSON, preserving null fields and microsecond timestamp precision."""
    return to_json(struct(*map(column, columns)), _JSON_OPTIONS)


def json_value(name: str) -> Column:
    """Serialize one column's value as JSON in the same format as ``to_json_record``. Nulls become ``null``."""
    json_array = to_json(array(column(name)), _JSON_OPTIONS)
    return json_array.substr(lit(2), length(json_array) - 2)


def records_json(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the ``keep`` columns plus each full row serialized as a JSON object in ``record_json``."""
    return df.select(
        *map(column, keep), to_json_record(df.columns).alias("record_json")
    )
