"""Exact column profiling: null counts, distinct counts, numeric statistics and value formats."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    posexplode,
    stddev_samp,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StructType,
    VariantType,
)

from rowproof.functions.names import column, sql_name
from rowproof.functions.numbers import finite_or_null, is_finite, safe_divide
from rowproof.functions.text import shape
from rowproof.operators.histograms import column_quantiles
from rowproof.operators.joins import lookup_join
from rowproof.operators.reshape import (
    lookup_by_index,
    require_numeric,
    stack,
    unpivot_columns,
    union_all,
    fill_null_counts,
)
from rowproof.sources.scratch import checkpoint
from rowproof.sources.tables import create_local_df


def _ratio_columns() -> dict[str, Column]:
    return {
        "null_ratio": safe_divide("null_count", "row_count"),
        "distinct_ratio": safe_divide("distinct_count", "row_count"),
    }


def _contains_type(data_type: DataType, *target_types: type[DataType]) -> bool:
    if isinstance(data_type, target_types):
        return True
    if isinstance(data_type, StructType):
        return any(_contains_type(field.dataType, *target_types) for field in data_type)
    inner_type = (
        data_type.elementType
        if isinstance(data_type, ArrayType)
        else data_type.valueType if isinstance(data_type, MapType) else None
    )
    return inner_type is not None and _contains_type(inner_type, *target_types)


def _as_json_bytes(name: str) -> str:
    """Return SQL that serializes the column to JSON bytes.

    Variants do not support equality. Their JSON is comparable because object fields are sorted by name,
    regardless of input order.
    """
    return f"binary(to_json({sql_name(name)}))"


def to_orderable(df: DataFrame, name: str) -> Column:
    """Return the column, serialized to JSON bytes if Spark cannot sort its type."""
    return (
        expr(_as_json_bytes(name))
        if _contains_type(df.schema[name].dataType, VariantType, MapType)
        else column(name)
    )


def unpivot_typed_cells(
    df: DataFrame, columns: Sequence[str], keep_columns: Sequence[str] = ()
) -> tuple[DataFrame, dict[DataType, str]]:
    """Unpivot to one row per cell, with its ``column_position`` and one value column per data type.

    Returns the DataFrame and a mapping from data type to value column name. This lets values be compared in their
    native type, never by hash. Only types containing a variant are compared as JSON.
    """
    variant_columns = {
        name
        for name in columns
        if _contains_type(df.schema[name].dataType, VariantType)
    }
    value_exprs = [
        _as_json_bytes(name) if name in variant_columns else sql_name(name)
        for name in columns
    ]
    data_types = [
        BinaryType() if name in variant_columns else df.schema[name].dataType
        for name in columns
    ]
    value_columns = {
        data_type: f"_value{index}"
        for index, data_type in enumerate(dict.fromkeys(data_types))
    }
    cells = [
        (
            position,
            *(
                value_expr if column_type == data_type else "NULL"
                for column_type in value_columns
            ),
        )
        for position, (value_expr, data_type) in enumerate(
            zip(value_exprs, data_types), start=1
        )
    ]
    return (
        stack(df, cells, ["column_position", *value_columns.values()], keep_columns),
        value_columns,
    )


def value_count_aggregates(value_columns: Iterable[str]) -> list[Column]:
    """Return aggregate expressions for the row, null and distinct counts.

    They apply to the distinct rows of ``unpivot_typed_cells``, each with its ``count``.
    """
    is_null = expr(" AND ".join(f"{name} IS NULL" for name in value_columns))
    return [
        F.sum("count").alias("row_count"),
        F.sum(when(is_null, col("count")).otherwise(0)).alias("null_count"),
        count("*").alias("distinct_count"),
    ]


def _counts_per_column(
    df: DataFrame, columns: Sequence[str], group_by: Sequence[str] = ()
) -> DataFrame:
    """Count rows, nulls and distinct values per ``group_by`` key and ``column_position`` in a single scan.

    Counting by value first partitions the work by value and pre-aggregates hot values, which avoids skew.
    """
    cells_df, value_columns = unpivot_typed_cells(df, columns, group_by)
    group_keys = [*map(column, group_by), "column_position"]
    return (
        cells_df.groupBy(*group_keys, *value_columns.values())
        .count()
        .groupBy(*group_keys)
        .agg(*value_count_aggregates(value_columns.values()))
    )


def row_count(df: DataFrame) -> DataFrame:
    return df.agg(count("*").alias("row_count"))


def null_ratio(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return each column's null count and null ratio.

    With no distinct counts to compute, this takes one scan and shuffles only one row per task.
    """
    columns = columns or df.columns
    non_null_counts_sql = ", ".join(f"count({sql_name(name)})" for name in columns)
    totals_df = df.selectExpr(
        "count(*) AS row_count", f"array({non_null_counts_sql}) AS filled"
    )
    per_column_df = totals_df.select(
        "row_count", posexplode("filled").alias("index", "filled")
    )
    return per_column_df.select(
        lookup_by_index(columns, col("index")).alias("column_name"),
        "row_count",
        (col("row_count") - col("filled")).alias("null_count"),
    ).withColumn("null_ratio", safe_divide("null_count", "row_count"))


def distinct_ratio(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return each column's exact distinct count and its ratio to the row count. Null counts as one value."""
    return table_profile(df, columns).select(
        "column_name", "row_count", "distinct_count", "distinct_ratio"
    )


def table_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return one row per column with its position, data type, row, null and distinct counts, and both ratios."""
    columns = columns or df.columns
    return profile_from_counts(df, columns, _counts_per_column(df, columns))


def profile_from_counts(
    df: DataFrame, columns: Sequence[str], counts_df: DataFrame
) -> DataFrame:
    """Build a ``table_profile`` from precomputed ``value_count_aggregates`` per ``column_position``."""
    schema_df = create_local_df(
        df.sparkSession,
        [
            (name, index, df.schema[name].dataType.simpleString())
            for index, name in enumerate(columns, start=1)
        ],
        "column_name string, column_position int, data_type string",
    )
    profile_df = schema_df.join(broadcast(counts_df), "column_position", "left")
    profile_df = profile_df.select(
        *schema_df.columns, "row_count", "null_count", "distinct_count"
    )
    return fill_null_counts(profile_df).withColumns(_ratio_columns())


def _iter_field_paths(
    path: str, value: Column, data_type: DataType
) -> Iterator[tuple[str, Column, DataType]]:
    yield path, value, data_type
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _iter_field_paths(
                f"{path}.{field.name}", value[field.name], field.dataType
            )


def _iter_nested_profiles(df: DataFrame) -> Iterator[DataFrame]:
    paths = [
        entry
        for field in df.schema
        for entry in _iter_field_paths(field.name, column(field.name), field.dataType)
    ]
    yield table_profile(df.select(*[value.alias(path) for path, value, _ in paths]))
    for path, value, data_type in paths:
        if isinstance(data_type, ArrayType):
            yield from _iter_nested_profiles(
                df.select(explode(value).alias(f"{path}[]"))
            )


def nested_profile(df: DataFrame) -> DataFrame:
    """Recursively profile all columns, struct fields (``a.b``) and array elements (``a[]``)."""
    return union_all(_iter_nested_profiles(df)).select(
        col("column_name").alias("column_path"),
        col("row_count").alias("value_count"),
        "null_count",
        "distinct_count",
        "null_ratio",
        "distinct_ratio",
    )


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile several tables and union the results. ``is_key`` marks columns with no nulls or duplicates."""
    profiles = [
        table_profile(df).select(lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    ]
    is_key = (col("null_count") == 0) & (col("distinct_count") == col("row_count"))
    return union_all(profiles).withColumn("is_key", when(col("row_count") > 0, is_key))


def profile_by_group(
    df: DataFrame, group_col: str, columns: Sequence[str]
) -> DataFrame:
    """Profile each group, adding the table's overall null ratio and the group's rank by descending null ratio.

    Only the distinct null ratios are sorted, and these stay few even when there are many groups.
    """
    counts_df = checkpoint(
        _counts_per_column(df, columns, [group_col]).withColumns(_ratio_columns())
    )
    null_ratios_df = counts_df.groupBy("column_position", "null_ratio").agg(
        count("*").alias("groups"),
        F.sum("null_count").alias("nulls"),
        F.sum("row_count").alias("rows"),
    )
    column_window = Window.partitionBy("column_position")
    cumulative_groups = F.sum("groups").over(column_window.orderBy(desc("null_ratio")))
    ranked_df = null_ratios_df.select(
        "column_position",
        "null_ratio",
        (F.sum("nulls").over(column_window) / F.sum("rows").over(column_window)).alias(
            "overall_null_ratio"
        ),
        (cumulative_groups - col("groups") + 1).cast("int").alias("null_rank"),
    )
    return lookup_join(
        counts_df, ranked_df, ["column_position", "null_ratio"], "inner"
    ).select(
        column(group_col),
        lookup_by_index(columns, col("column_position") - 1).alias("column_name"),
        "row_count",
        "null_ratio",
        "distinct_ratio",
        "overall_null_ratio",
        "null_rank",
    )


def standard_deviation(value: Column) -> Column:
    """Return the sample standard deviation: null for fewer than two values, exactly zero if all are equal."""
    return when(
        count(value) > 1,
        when(F.min(value) < F.max(value), stddev_samp(value)).otherwise(0.0),
    )


def numeric_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the min, max, mean, standard deviation and exact quartiles of each column's finite values.

    Null and non-finite values are counted separately.
    """
    require_numeric(df, columns)
    values_df = unpivot_columns(df, columns, "double")
    finite_value = finite_or_null(col("value"))
    stats_df = values_df.groupBy("column_name").agg(
        count_if(col("value").isNull()).alias("null_count"),
        count_if(~is_finite(col("value"))).alias("nonfinite_count"),
        count(finite_value).alias("finite_count"),
        count_if(finite_value < 0).alias("negative_count"),
        F.min(finite_value).alias("min_value"),
        F.max(finite_value).alias("max_value"),
        avg(finite_value).alias("mean_value"),
        standard_deviation(finite_value).alias("std_dev"),
    )
    quartiles_df = create_local_df(
        df.sparkSession,
        [
            (name, *quartiles)
            for name, quartiles in column_quantiles(
                df, columns, (0.25, 0.5, 0.75)
            ).items()
        ],
        "column_name string, q1 double, median_value double, q3 double",
    )
    profile_df = quartiles_df.join(broadcast(stats_df), "column_name", "left")
    return fill_null_counts(profile_df).select(
        *stats_df.columns, *quartiles_df.columns[1:]
    )


def shape_profile(
    df: DataFrame, columns: Sequence[str], examples: bool = True
) -> DataFrame:
    """Count each format pattern among a column's non-null values, with its minimum value as an example.

    Setting ``examples=False`` lets Spark use hash aggregation instead of sort-based aggregation.
    """
    values_df = unpivot_columns(df, columns, "string").where(col("value").isNotNull())
    example_aggs = [F.min("value").alias("example_value")] if examples else []
    shapes = values_df.groupBy("column_name", shape(col("value")).alias("shape"))
    shapes = shapes.agg(count("*").alias("row_count"), *example_aggs)
    totals_df = values_df.groupBy("column_name").agg(count("*").alias("filled"))
    return shapes.join(broadcast(totals_df), "column_name").select(
        "column_name",
        "shape",
        "row_count",
        (col("row_count") / col("filled")).alias("shape_share"),
        *(["example_value"] if examples else []),
    )


def find_placeholders(
    df: DataFrame, columns: Sequence[str], factor: int = 20, min_rows: int = 10
) -> DataFrame:
    """Find likely placeholders for missing data, such as 'n/a' or a dummy address, which null counts miss.

    Intended for columns that should be nearly unique. A value is reported if it occurs at least ``min_rows``
    times and at least ``factor`` times the column's mean value frequency.
    """
    values_df = unpivot_columns(df, columns, "string").where(col("value").isNotNull())
    counts_df = checkpoint(
        values_df.groupBy("column_name", "value").agg(count("*").alias("row_count"))
    )
    totals_df = counts_df.groupBy("column_name").agg(
        F.sum("row_count").alias("filled"), count("*").alias("distinct")
    )
    frequent_df = counts_df.where(col("row_count") >= min_rows).join(
        broadcast(totals_df), "column_name"
    )
    placeholders_df = frequent_df.where(
        col("row_count") >= factor * col("filled") / col("distinct")
    )
    return placeholders_df.select(
        "column_name",
        "value",
        "row_count",
        safe_divide("row_count", "filled").alias("value_share"),
    )
