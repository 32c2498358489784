"""Profile JSON documents with an unknown schema: every path, its value types and their frequencies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    inline_outer,
    lit,
    map_entries,
    min_by,
    monotonically_increasing_id,
    schema_of_variant,
    struct,
    transform,
    when,
)
from pyspark.sql.types import VariantType

from rowproof.functions.json_values import elements, members
from rowproof.functions.names import column
from rowproof.operators.joins import lookup_join
from rowproof.operators.replies import with_parsed_json
from rowproof.operators.reshape import union_all
from rowproof.sources.scratch import checkpoint, stage

ROOT_PATH = "$"
LEVELS_PER_PASS = 8
_SCALAR_TYPES = ("string", "number", "boolean")


def _build_node(path: Column, value: Column, value_type: Column) -> Column:
    return struct(
        path.alias("json_path"), value.alias("value"), value_type.alias("value_type")
    )


def _expand_one_level(nodes_df: DataFrame) -> DataFrame:
    """Resolve the ``value_type`` of each untyped node and add rows for its children. Typed nodes pass through."""
    path = col("json_path")
    value = col("value")
    known_type = col("value_type")
    unexpanded_value = when(known_type.isNull(), value)
    null_type = lit(None).cast("string")
    expanded_df = nodes_df.withColumns(
        {"members": members(unexpanded_value), "elements": elements(unexpanded_value)}
    )
    container_type = when(col("members").isNotNull(), "object").when(
        col("elements").isNotNull(), "array"
    )
    type_mapping = create_map(
        *map(lit, ("STRING", "string", "BOOLEAN", "boolean", "VOID", "null"))
    )
    value_type = coalesce(
        known_type,
        container_type,
        type_mapping[schema_of_variant(value)],
        lit("number"),
    )
    children = coalesce(
        transform(
            map_entries("members"),
            lambda m: _build_node(
                concat_ws(".", path, m["key"]), m["value"], null_type
            ),
        ),
        transform(
            "elements",
            lambda element: _build_node(concat(path, lit("[]")), element, null_type),
        ),
        array(),
    )
    current_node = _build_node(path, when(container_type.isNull(), value), value_type)
    # Use inline_outer so that Spark does not expand every value a second time just to filter out empty arrays early.
    return expanded_df.select(
        "group", "document", inline_outer(concat(array(current_node), children))
    )


def flatten_json(
    df: DataFrame,
    column_name: str,
    by: Sequence[str] = (),
    levels_per_pass: int = LEVELS_PER_PASS,
) -> DataFrame:
    """Return one row per value at any depth: ``group``, ``document``, ``json_path``, ``value_type`` and ``scalar``.

    ``group`` is a struct of the ``by`` columns, and ``scalar`` is a string, boolean or double cast to string. Each pass
    expands ``levels_per_pass`` nesting levels without a shuffle, and the next pass processes only the deeper nodes.
    """
    documents_df = df.select(
        struct(lit(0).alias("_"), *map(column, by)).alias("group"),
        column(column_name).alias("body"),
    )
    is_parsed = isinstance(documents_df.schema["body"].dataType, VariantType)
    parsed_df = (
        documents_df.withColumnRenamed("body", "value")
        if is_parsed
        else with_parsed_json(documents_df, "value")
    )
    root = _build_node(
        lit(ROOT_PATH), col("value"), when(col("value").isNull(), "unparsable")
    )
    nodes_df = parsed_df.select(
        "group", monotonically_increasing_id().alias("document"), root.alias("root")
    )
    nodes_df = nodes_df.select("group", "document", "root.*")
    pass_dfs = []

    value = col("value")
    value_type = col("value_type")
    # Adding zero normalizes -0.0 to 0.0.
    scalar = when(value_type == "number", (value.cast("double") + 0.0).cast("string"))
    scalar = scalar.when(value_type.isin(*_SCALAR_TYPES), value.cast("string"))
    while not pass_dfs or not nodes_df.isEmpty():
        for _ in range(levels_per_pass):
            nodes_df = _expand_one_level(nodes_df)
        pass_dfs.append(
            stage(
                nodes_df.withColumns(
                    {"scalar": scalar, "value": when(value_type.isNull(), value)}
                ),
                "json",
            )
        )
        nodes_df = pass_dfs[-1].where(value_type.isNull()).drop("scalar")
    return union_all(pass_dfs).where(value_type.isNotNull()).drop("value")


def json_path_profile(
    df: DataFrame, column_name: str, by: Sequence[str] = ()
) -> DataFrame:
    """Profile a JSON string or VARIANT column, returning one row per ``by`` group, ``json_path`` and ``value_type``.

    The root path is ``$``; object fields append ``.`` and the field name, and array elements append ``[]``. The types
    are object, array, string, number, boolean and null. SQL null and text that is not a single strict JSON value each
    count as one 'unparsable' value at the root. ``value_count`` is the number of values, ``document_count`` the number
    of rows with at least one, and ``document_share`` their fraction of the group. ``distinct_count`` is exact, with
    numbers compared as doubles, and is null unless the type is string, number or boolean.
    """
    values_df = flatten_json(df, column_name, by)
    group_cols = ["group", "json_path", "value_type"]
    # Pre-aggregate by value and by document to avoid skew on paths that occur in every document.
    by_value_df = (
        values_df.groupBy(*group_cols, "scalar")
        .count()
        .selectExpr(*group_cols, "count AS values", "1L AS distinct")
    )
    by_document_df = (
        values_df.select(*group_cols, "document")
        .distinct()
        .selectExpr(*group_cols, "1L AS documents")
    )
    counts_df = (
        union_all([by_value_df, by_document_df])
        .groupBy(*group_cols)
        .agg(
            F.sum("values").alias("value_count"),
            F.sum("documents").alias("document_count"),
            when(col("value_type").isin(*_SCALAR_TYPES), F.sum("distinct")).alias(
                "distinct_count"
            ),
        )
    )
    counts_df = checkpoint(counts_df)
    totals_df = (
        counts_df.where(col("json_path") == ROOT_PATH)
        .groupBy("group")
        .agg(F.sum("value_count").alias("documents"))
    )
    return lookup_join(counts_df, totals_df, ["group"], "inner").select(
        *[col("group")[field].alias(field) for field in by],
        "json_path",
        "value_type",
        "value_count",
        "document_count",
        (col("document_count") / col("documents")).alias("document_share"),
        "distinct_count",
    )


def find_json_type_conflicts(
    profile_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``json_path_profile`` types that differ from their path's ``usual_type``, with their ``value_share``.

    A load with a fixed schema would drop or reject these values. JSON null is compatible with every type and is
    excluded. ``usual_type`` is the path's most frequent type, with ties broken alphabetically.
    """
    path_window = Window.partitionBy(*map(column, by), "json_path")
    usual_type = min_by("value_type", struct(-col("value_count"), "value_type")).over(
        path_window
    )
    value_share = col("value_count") / F.sum("value_count").over(path_window)
    type_stats_df = profile_df.where(col("value_type") != "null").withColumns(
        {"usual_type": usual_type, "value_share": value_share}
    )
    return type_stats_df.where(col("value_type") != col("usual_type")).select(
        *map(column, by),
        "json_path",
        "usual_type",
        "value_type",
        "value_count",
        "document_count",
        "value_share",
    )
