"""DuckDB reference SQL for the profiling queries."""

from __future__ import annotations

from rowproof.queries import profiling
from rowproof.queries.common_sql import cells, distinct_count, shape, union
from rowproof.queries.tables import CONTACT_COLUMNS, MEASURES

_CONTACT_TYPES = {
    "row_id": "bigint",
    "source_id": "bigint",
    "loaded_at": "timestamp_ntz",
    **dict.fromkeys(CONTACT_COLUMNS, "string"),
}
_SHIPMENT_COLUMNS = (
    "shipment_id contact_row_id product_code product_group warehouse quantity distance_m price amount weight_kg "
    "freight tax_rate order_date ship_date delivery_date express destination tags"
).split()
_WAREHOUSE_COLUMNS = {
    "customer": "c_custkey c_name c_nationkey c_acctbal c_mktsegment",
    "supplier": "s_suppkey s_name s_nationkey s_acctbal",
    "part": "p_partkey p_name p_brand p_type p_size p_retailprice",
    "orders": "o_orderkey o_custkey o_orderstatus o_totalprice o_orderdate o_orderpriority",
    "lineitem": (
        "l_orderkey l_partkey l_suppkey l_linenumber l_quantity l_extendedprice l_discount l_tax l_returnflag "
        "l_linestatus l_shipdate"
    ),
    "events": "event_id ts user_id event_type value props",
}
_RATIOS = "null_count / nullif(row_count, 0) AS null_ratio, distinct_count / nullif(row_count, 0) AS distinct_ratio"
_MONTH = "date_trunc('month', loaded_at)::DATE AS load_month"


def _column_counts_sql(table: str, value: str, label_exprs: str) -> str:
    return f"""
    SELECT {label_exprs}, count(*) AS row_count, count(*) - count({value}) AS null_count,
           {distinct_count(table, value)} AS distinct_count
    FROM {table}"""


FILTER_NULLS = "SELECT * FROM contacts WHERE email IS NULL"

DISTINCT_VALUES = "SELECT DISTINCT company, job FROM contacts"

SAMPLE_ROWS = """
SELECT row_number() OVER (PARTITION BY source_id ORDER BY loaded_at, row_id)::INTEGER AS sample_rank, *
FROM contacts QUALIFY sample_rank <= 20"""

ROW_COUNT = "SELECT count(*) AS row_count FROM contacts"

_CONTACT_COUNTS = union(
    _column_counts_sql(
        "contacts",
        name,
        f"'{name}' AS column_name, {position} AS column_position, '{data_type}' AS data_type",
    )
    for position, (name, data_type) in enumerate(_CONTACT_TYPES.items(), start=1)
)

TABLE_PROFILE = f"SELECT *, {_RATIOS} FROM ({_CONTACT_COUNTS})"

NULL_RATIO = (
    f"SELECT column_name, row_count, null_count, null_ratio FROM ({TABLE_PROFILE})"
)

DISTINCT_RATIO = f"""
SELECT column_name, row_count, distinct_count, distinct_ratio FROM ({TABLE_PROFILE}) WHERE data_type = 'string'"""

_NESTED_COUNTS = union(
    [
        *(
            _column_counts_sql("shipments", path, f"'{path}' AS column_path")
            for path in (
                *_SHIPMENT_COLUMNS,
                "destination.city",
                "destination.postcode",
                "destination.country",
            )
        ),
        _column_counts_sql(
            "(SELECT unnest(tags) AS tag FROM shipments)",
            "tag",
            "'tags[]' AS column_path",
        ),
    ]
)

NESTED_PROFILE = f"""
SELECT column_path, row_count AS value_count, null_count, distinct_count, {_RATIOS} FROM ({_NESTED_COUNTS})"""

_WAREHOUSE_COUNTS = union(
    _column_counts_sql(table, name, f"'{table}' AS table_name, '{name}' AS column_name")
    for table, column_names in _WAREHOUSE_COLUMNS.items()
    for name in column_names.split()
)

PROFILE_MANY_TABLES = f"""
SELECT table_name, column_name, row_count, {_RATIOS},
       CASE WHEN row_count > 0 THEN null_count = 0 AND distinct_count = row_count END AS is_key
FROM ({_WAREHOUSE_COUNTS})"""

NUMERIC_PROFILE = union(
    f"""
    SELECT '{name}' AS column_name, count(*) - count({name}) AS null_count, count({name}) - count(x) AS nonfinite_count,
           count(x) AS finite_count, count(*) FILTER (WHERE x < 0) AS negative_count, min(x) AS min_value,
           max(x) AS max_value, avg(x) AS mean_value, stddev_samp(x) AS std_dev, quantile_cont(x, 0.25) AS q1,
           quantile_cont(x, 0.5) AS median_value, quantile_cont(x, 0.75) AS q3
    FROM (SELECT {name}, CASE WHEN isfinite({name}::DOUBLE) THEN {name}::DOUBLE END AS x FROM shipments)"""
    for name in MEASURES
)

SHAPE_PROFILE = f"""
SELECT column_name, {shape("value")} AS shape, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS shape_share, min(value) AS example_value
FROM ({cells("contacts", profiling.FORMATTED_COLUMNS)}) WHERE value IS NOT NULL GROUP BY 1, 2"""

FIND_PLACEHOLDERS = f"""
SELECT column_name, value, count(*) AS row_count, count(*) / sum(count(*)) OVER same_column AS value_share
FROM ({cells("contacts", profiling.IDENTIFYING_COLUMNS)}) WHERE value IS NOT NULL GROUP BY 1, 2
WINDOW same_column AS (PARTITION BY column_name)
QUALIFY row_count >= 10 AND row_count >= 20 * avg(count(*)) OVER same_column"""

PROFILE_BY_SOURCE = f"""
WITH cells AS ({cells("contacts", CONTACT_COLUMNS, keep="source_id")}),
overall AS (SELECT column_name, (count(*) - count(value)) / count(*) AS overall_null_ratio FROM cells GROUP BY 1),
sources AS (
    SELECT source_id, column_name, count(*) AS row_count, (count(*) - count(value)) / count(*) AS null_ratio,
           count(DISTINCT [value]) / count(*) AS distinct_ratio
    FROM cells GROUP BY 1, 2
)
SELECT sources.*, overall_null_ratio,
       rank() OVER (PARTITION BY column_name ORDER BY null_ratio DESC)::INTEGER AS null_rank
FROM sources JOIN overall USING (column_name)"""

PROFILE_DRIFT = f"""
WITH cells AS ({cells("contacts", profiling.DRIFTING_COLUMNS, keep=_MONTH)}),
shapes AS (SELECT column_name, load_month, {shape("value")} AS shape, count(*) AS n FROM cells GROUP BY ALL),
months AS (
    SELECT column_name, load_month, count(*) AS total, (count(*) - count(value)) / count(*) AS null_ratio,
           lag(load_month) OVER earlier AS previous_month, lag(total) OVER earlier AS previous_total,
           lag(null_ratio) OVER earlier AS previous_null_ratio
    FROM cells GROUP BY 1, 2 WINDOW earlier AS (PARTITION BY column_name ORDER BY load_month)
),
differences AS (
    SELECT m.column_name, m.load_month, shape,
           abs(sum(CASE WHEN s.load_month = m.load_month THEN n * previous_total ELSE -n * total END)) AS difference
    FROM months m JOIN shapes s ON s.column_name = m.column_name AND s.load_month IN (m.load_month, previous_month)
    GROUP BY ALL
)
SELECT column_name, load_month, null_ratio, previous_null_ratio,
       sum(difference) / (2 * any_value(total) * any_value(previous_total)) AS shape_distance,
       shape_distance > 0.05 AS drifted
FROM months JOIN differences USING (column_name, load_month) GROUP BY 1, 2, 3, 4"""

INCREMENTAL_PROFILE = f"""
WITH cells AS ({cells("contacts", profiling.GROWING_COLUMNS, keep=_MONTH)}),
totals AS (
    SELECT months.load_month, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
           count(DISTINCT [value]) AS distinct_count
    FROM (SELECT DISTINCT load_month FROM cells) months JOIN cells ON cells.load_month <= months.load_month
    GROUP BY 1, 2
)
SELECT *, distinct_count - lag(distinct_count, 1, 0) OVER (PARTITION BY column_name ORDER BY load_month) AS new_values
FROM totals"""

# DuckDB's JSON parser accepts NaN, infinities and trailing commas, so check for them outside string literals.
JSON_PATH_PROFILE = r"""
WITH RECURSIVE walked(reply_id, stage, place, json_path, value) AS (
    SELECT reply_id, stage, '', '$',
           CASE WHEN json_valid(body) AND NOT regexp_matches(
               regexp_replace(body, '"(\\.|[^"\\])*"', '0', 'g'), '(?i)nan|inf|,\s*[\]}]') THEN body::JSON END
    FROM model_replies
    UNION ALL
    SELECT reply_id, stage, place || '/' || child.id,
           json_path || CASE json_type(walked.value) WHEN 'OBJECT' THEN '.' || child.key ELSE '[]' END, child.value
    FROM walked, json_each(walked.value) AS child WHERE json_type(walked.value) IN ('OBJECT', 'ARRAY')
    QUALIFY row_number() OVER (PARTITION BY reply_id, place, child.key ORDER BY child.id DESC) = 1
), typed AS (
    SELECT *, CASE WHEN json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                   WHEN json_type(value) = 'VARCHAR' THEN 'string'
                   ELSE coalesce(lower(json_type(value)), 'unparsable') END AS value_type
    FROM walked
)
SELECT stage, json_path, value_type, count(*) AS value_count, count(DISTINCT reply_id) AS document_count,
       document_count / any_value(documents) AS document_share,
       CASE WHEN value_type = 'number' THEN count(DISTINCT TRY_CAST(value ->> '$' AS DOUBLE))
            WHEN value_type IN ('string', 'boolean') THEN count(DISTINCT value ->> '$') END AS distinct_count
FROM typed JOIN (SELECT stage, count(*) AS documents FROM model_replies GROUP BY stage) USING (stage)
GROUP BY stage, json_path, value_type"""

JSON_TYPE_CONFLICTS = f"""
SELECT stage, json_path, first_value(value_type) OVER (same_path ORDER BY value_count DESC, value_type) AS usual_type,
       value_type, value_count, document_count, value_count / sum(value_count) OVER same_path AS value_share
FROM ({JSON_PATH_PROFILE}) WHERE value_type <> 'null'
WINDOW same_path AS (PARTITION BY stage, json_path) QUALIFY value_type <> usual_type"""
