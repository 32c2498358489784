"""DuckDB reference SQL for the parts of the LLM queries that plain SQL can express."""

from __future__ import annotations

from rowproof.queries.common_sql import union
from rowproof.queries.model_replies import ANNOTATED_TABLES

# Null and distinct ratios reported in the annotation evidence.
COLUMN_RATIOS = union(f"""
    SELECT '{table}' AS dataset_name, name AS column_name, value[1] AS null_ratio, value[2] AS distinct_ratio
    FROM (
        UNPIVOT (
            SELECT [count_if(COLUMNS(*) IS NULL) / nullif(count(*), 0),
                    count(DISTINCT [COLUMNS(*)]) / nullif(count(*), 0)]
            FROM {table}
        ) ON COLUMNS(*)
    )""" for table in ANNOTATED_TABLES)
