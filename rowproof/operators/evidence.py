"""Build language model context for a table: its schema, full-table profile ratios and sample rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_join,
    col,
    collect_list,
    concat,
    lit,
    regexp_extract,
    sort_array,
    struct,
    transform,
)

from rowproof.operators.profile import to_orderable, table_profile
from rowproof.operators.reshape import union_all
from rowproof.operators.rows import SAMPLE_ROWS, to_json_record, json_value

METADATA_ROWS = 10


def _to_json_array(json_values: Column, limit: int) -> Column:
    return concat(lit("["), array_join(F.slice(json_values, 1, limit), ","), lit("]"))


def _build_document(df: DataFrame) -> DataFrame:
    """Build a table's document by merging its single-row profile and sample with a union and an aggregate."""
    sort_key = to_orderable(df, df.columns[0])
    json_values = array(*map(json_value, df.columns))
    sample_row = struct(
        sort_key.alias("key"),
        to_json_record(df.columns).alias("record"),
        json_values.alias("cells"),
    )
    sample_df = (
        df.orderBy(sort_key)
        .limit(SAMPLE_ROWS)
        .agg(sort_array(collect_list(sample_row)).alias("rows"))
    )
    column_stats_df = table_profile(df).select(
        struct("column_position", struct("*").alias("figures")).alias("placed")
    )
    profile_df = column_stats_df.agg(
        sort_array(collect_list("placed"))["figures"].alias("profile")
    )
    combined_df = union_all([profile_df, sample_df]).agg(
        *[any_value(name, True).alias(name) for name in ("profile", "rows")]
    )

    def describe_column(stats: Column, index: Column) -> Column:
        sample_values = transform("rows", lambda row: row["cells"][index])
        return struct(
            *[stats[name].alias(name) for name in ("column_name", "column_position")],
            regexp_extract(stats["data_type"], "[a-z]+", 0).alias("data_type"),
            *[stats[name].alias(name) for name in ("null_ratio", "distinct_ratio")],
            _to_json_array(sample_values, METADATA_ROWS).alias("metadata_sample"),
            _to_json_array(sample_values, SAMPLE_ROWS).alias("rules_sample"),
        )

    return combined_df.select(
        lit(df.schema.json()).alias("schema_json"),
        col("profile")[0]["row_count"].alias("row_count"),
        transform("profile", describe_column).alias("columns"),
        col("rows.record").alias("sample_records"),
    )


def build_evidence_documents(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table with a sequential ``dataset_id``, name, schema, ``columns`` and JSON ``sample_records``.

    The sample is the first 20 rows ordered by the first column, nulls first. Each column entry has its base type name,
    exact ratios, and sample values as JSON arrays: 10 for metadata generation and all 20 for rule generation.
    """
    return union_all(
        _build_document(df).select(
            lit(dataset_id).cast("bigint").alias("dataset_id"),
            lit(name).alias("dataset_name"),
            "*",
        )
        for dataset_id, (name, df) in enumerate(tables.items(), start=1)
    )
