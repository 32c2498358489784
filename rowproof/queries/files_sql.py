"""DuckDB reference SQL for the queries over uploaded CSV files."""

from __future__ import annotations

from rowproof.queries.common_sql import PARSED_CSV, joined
from rowproof.queries.tables import CONTACT_COLUMNS

CSV_PROFILE = f"""
WITH {PARSED_CSV}
SELECT file_id, column_position, dataset_name, column_name, count(fields) AS row_count,
       (count(fields) - count(fields[column_position])) / nullif(count(fields), 0) AS null_ratio,
       count(DISTINCT [fields[column_position]]) / nullif(count(fields), 0) AS distinct_ratio
FROM file_columns LEFT JOIN lines USING (file_id) GROUP BY 1, 2, 3, 4"""

CSV_LAYOUT_CHECK = f"""
WITH {PARSED_CSV},
headers AS (
    SELECT file_id, len(header)::INTEGER AS header_fields,
           list_filter({list(CONTACT_COLUMNS)}, lambda name: NOT list_contains(names, name)) AS missing,
           list_filter(header, lambda name: NOT list_contains({list(CONTACT_COLUMNS)}, lower(name))) AS extra
    FROM files
)
SELECT file_id, header_fields, {joined("missing")} AS missing_columns, {joined("extra")} AS extra_columns,
       count(fields) AS data_lines, count(*) FILTER (WHERE len(fields) < header_fields) AS short_lines,
       count(*) FILTER (WHERE len(fields) > header_fields) AS long_lines,
       len(missing) + len(extra) + short_lines + long_lines = 0 AS layout_ok
FROM headers LEFT JOIN lines USING (file_id) GROUP BY file_id, header_fields, missing, extra"""
