"""DuckDB SQL reference implementations of the audit queries."""

from __future__ import annotations

from rowproof.queries.checks import FENCED_MEASURES
from rowproof.queries.common_sql import (
    DATE,
    FIRST_SUITE,
    FIRST_SUITE_KEYS,
    NUMBER,
    ROUTE,
    SECOND_SUITE,
    SECOND_SUITE_KEYS,
    cells,
    failure_counts,
    flag,
    joined,
    judged,
    pearson,
    union,
    whole,
)
from rowproof.queries.tables import CONTACT_COLUMNS, MEASURES

_RATIO = "failure_count / nullif(total_rows, 0)"

APPLY_DQ_RULES = f"""
SELECT rule_id, rule_type, total_rows, failure_count, {_RATIO} AS violation_ratio, threshold,
       violation_ratio <= threshold AS passed, severity, recommended_action
FROM ({failure_counts("contacts", FIRST_SUITE, FIRST_SUITE_KEYS)}) JOIN dq_rules USING (rule_id)"""

FAILURE_SUMMARY = (
    f"SELECT rule_id, rule_type, total_rows, failure_count FROM ({APPLY_DQ_RULES})"
)

THRESHOLD_VERDICT = f"""
SELECT rule_id, {_RATIO} AS violation_ratio, threshold, violation_ratio <= threshold AS passed,
       severity, recommended_action
FROM ({failure_counts("contacts", SECOND_SUITE, SECOND_SUITE_KEYS)}) JOIN dq_rules USING (rule_id)"""

VIOLATION_COLUMNS = f"""
SELECT *, {", ".join(f"{flag(condition)} AS violation_{rule_id}" for rule_id, condition in FIRST_SUITE.items())} FROM contacts"""

_SHIPMENT_RULES = {
    "dq_41": "contact_row_id IS NOT NULL AND product_code IS NOT NULL",
    "dq_44": "quantity BETWEEN 1 AND 100",
    "dq_45": "price > 0 AND price <= 1000",
    "dq_46": "distance_m >= 0",
    "dq_47": "ship_date > order_date",
    "dq_48": "delivery_date >= ship_date",
    "dq_49": "abs(amount - quantity * price) <= 0.005",
    "dq_50": whole("destination.postcode", "[0-9]{5}"),
    "dq_51": "weight_kg BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)",
}
_SHIPMENT_KEYS = {
    "dq_42": "shipment_id",
    "dq_43": "contact_row_id::VARCHAR, product_code, order_date::VARCHAR",
}
_SHIPMENT_PAIRS = [
    ("dq_52", "weight_kg", "freight", "r >= 0.7"),
    ("dq_53", "distance_m", "freight", "r BETWEEN 0.6 AND 1"),
    ("dq_54", "amount", "tax_rate", "r BETWEEN -0.2 AND 0.2"),
]
_SHIPMENT_CORRELATIONS = union(
    f"SELECT '{rule_id}' AS rule_id, r, {condition} AS holds FROM ({pearson('shipments', x_column, y_column)})"
    for rule_id, x_column, y_column, condition in _SHIPMENT_PAIRS
)

APPLY_DQ_RULES_TYPED = f"""
WITH measured AS (
    SELECT * FROM shipments, (
        SELECT quantile_cont(weight_kg, 0.25) AS q1, quantile_cont(weight_kg, 0.75) AS q3
        FROM shipments WHERE isfinite(weight_kg)
    )
)
SELECT rule_id, rule_type, total_rows, failure_count, {_RATIO} AS metric_value, metric_value <= threshold AS passed
FROM ({failure_counts("measured", _SHIPMENT_RULES, _SHIPMENT_KEYS)}) JOIN dq_rules USING (rule_id)
UNION ALL
SELECT rule_id, rule_type, (SELECT count(*) FROM shipments), {flag("holds")}, r, holds
FROM ({_SHIPMENT_CORRELATIONS}) JOIN dq_rules USING (rule_id)"""

_UNFENCED_RULES = {
    rule_id: condition
    for rule_id, condition in _SHIPMENT_RULES.items()
    if rule_id != "dq_51"
}
_CORRELATIONS_SO_FAR = union(
    f"""SELECT order_month, '{rule_id}' AS rule_id, count(*) AS total_rows,
               CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS r, {condition} AS holds
        FROM (
            SELECT order_month, isfinite({x_column}::DOUBLE) AND isfinite({y_column}::DOUBLE) AS paired,
                   CASE WHEN paired THEN {x_column}::DOUBLE END AS x, CASE WHEN paired THEN {y_column}::DOUBLE END AS y
            FROM so_far
        ) GROUP BY order_month"""
    for rule_id, x_column, y_column, condition in _SHIPMENT_PAIRS
)

# For each month, recompute the audit over all rows up to and including that month.
CUMULATIVE_AUDIT = f"""
WITH filed AS (
    SELECT *, date_trunc('month', coalesce(order_date, min(order_date) OVER ()))::DATE AS delivered FROM shipments
), so_far AS (
    SELECT * FROM (SELECT DISTINCT delivered AS order_month FROM filed)
    JOIN filed ON delivered <= order_month OR delivered IS NULL
)
SELECT order_month, rule_id, rule_type, total_rows, failure_count, {_RATIO} AS metric_value,
       metric_value <= threshold AS passed
FROM ({failure_counts("so_far", _UNFENCED_RULES, _SHIPMENT_KEYS, "order_month")}) JOIN dq_rules USING (rule_id)
UNION ALL
SELECT order_month, rule_id, rule_type, total_rows, {flag("holds")}, r, holds
FROM ({_CORRELATIONS_SO_FAR}) JOIN dq_rules USING (rule_id)"""

_ORDER_LINE_RULES = {
    "dq_01": "l_orderkey IS NOT NULL",
    "dq_02": "l_discount BETWEEN 0 AND 0.08",
    "dq_03": "l_returnflag IN ('A', 'N', 'R')",
    "dq_04": "l_shipdate > o_orderdate",
}

ORDER_LINES_AUDIT = f"""
WITH lines AS (SELECT * FROM lineitem LEFT JOIN orders ON o_orderkey = l_orderkey)
SELECT *, {_RATIO} AS violation_ratio, violation_ratio <= 0.05 AS passed
FROM ({failure_counts("lines", _ORDER_LINE_RULES, {"dq_05": "l_orderkey, l_linenumber"})})"""

_TEXT_COLUMNS = {
    "contacts": CONTACT_COLUMNS,
    "shipments": ("product_code", "product_group", "warehouse"),
}
_NUMERIC_COLUMNS = {
    "contacts": ("row_id", "source_id"),
    "shipments": ("shipment_id", "contact_row_id", *MEASURES),
}
_OTHER_COLUMNS = {
    "contacts": ("loaded_at",),
    "shipments": (
        "order_date",
        "ship_date",
        "delivery_date",
        "express",
        "destination",
        "tags",
    ),
}
_COLUMN_KINDS = union(
    [
        *(
            f"""SELECT '{table}' AS dataset_name, '{name}' AS column_name, false AS is_numeric,
                       avg({whole(name, NUMBER)}::INT) AS numeric_share FROM {table}"""
            for table, column_names in _TEXT_COLUMNS.items()
            for name in column_names
        ),
        *(
            f"SELECT '{table}', unnest({list(column_names)}), {is_numeric}, NULL"
            for is_numeric, columns_by_table in (
                (True, _NUMERIC_COLUMNS),
                (False, _OTHER_COLUMNS),
            )
            for table, column_names in columns_by_table.items()
        ),
    ]
)

RULE_APPLICABILITY = f"""
SELECT draft_id, column_name,
       CASE WHEN is_numeric IS NULL THEN 'missing_column'
            WHEN is_numeric THEN 'ok'
            WHEN rule_type IN ('range_check', 'outlier') AND numeric_share >= 0.8 THEN 'castable'
            WHEN rule_type IN ('range_check', 'outlier', 'correlation_check') THEN 'wrong_type'
            ELSE 'ok' END AS status,
       numeric_share
FROM (
    SELECT draft_id, dataset_name, rule_type, unnest(list_distinct(target_columns)) AS column_name
    FROM draft_rules WHERE dataset_name IN ('contacts', 'shipments')
) LEFT JOIN ({_COLUMN_KINDS}) USING (dataset_name, column_name)"""

QUARANTINE_SPLIT = f"SELECT row_id, {ROUTE} AS route, {joined('broken')} AS violated_rules FROM ({judged('contacts')})"


def _as_date(name: str) -> str:
    return f"CASE WHEN {whole(name, DATE)} AND {name} NOT LIKE '0000%' THEN try_cast({name} AS DATE) END"


TYPED_LOAD = rf"""
SELECT row_id,
       CASE WHEN regexp_full_match(price, '[+-]?[0-9]{{1,15}}(\.[0-9]+)?') THEN price::DOUBLE END AS price_value,
       {_as_date("order_date")} AS order_day, {_as_date("ship_date")} AS ship_day,
       concat_ws(',', CASE WHEN price IS NOT NULL AND price_value IS NULL THEN 'price' END,
                      CASE WHEN order_date IS NOT NULL AND order_day IS NULL THEN 'order_date' END,
                      CASE WHEN ship_date IS NOT NULL AND ship_day IS NULL THEN 'ship_date' END) AS failed_columns
FROM contacts"""

INCREMENTAL_AUDIT_UPSERT = f"""
SELECT customer_id, row_id, loaded_at, {joined("broken")} AS violated_rules, count(*) OVER customer AS versions,
       bool_or(len(broken) > 0) OVER customer AS ever_flagged
FROM ({judged("contacts")}) WHERE customer_id IS NOT NULL
WINDOW customer AS (PARTITION BY customer_id)
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY loaded_at DESC, row_id DESC) = 1"""

# Covers only the exact columns of the incremental outlier audit, since its quartiles are approximate.
DELIVERED_MEASURE_COUNTS = f"""
SELECT order_month, column_name, count(*) AS total_rows,
       (sum(count(*) FILTER (isfinite(value))) OVER (PARTITION BY column_name ORDER BY order_month))::BIGINT
           AS finite_count
FROM (
    SELECT *, date_trunc('month', coalesce(order_date, min(order_date) OVER ()))::DATE AS order_month
    FROM ({cells("shipments", FENCED_MEASURES, "DOUBLE", "order_date")})
)
WHERE order_month IS NOT NULL GROUP BY order_month, column_name"""

# Results for all custom rules except dq_03, since DuckDB does not support NFKC normalization.
CUSTOM_RULE_VERDICTS = f"""
WITH parsed AS (
    SELECT *, CASE WHEN {whole("price", NUMBER)} THEN TRY_CAST(price AS DOUBLE) END AS read,
           CASE WHEN isfinite(read) THEN read END AS number
    FROM contacts
), scored AS (
    SELECT *, abs(number - avg(number) OVER ()) > 3 * stddev_samp(number) OVER () AS is_far FROM parsed
), counted AS (
    SELECT count(*) AS total_rows, count(*) FILTER (email IS NULL AND phone IS NULL) AS dq_01,
           count(*) FILTER (ship_date <= order_date) AS dq_02, count(price) - count(*) FILTER (number > 0) AS dq_04,
           count(price) - count(number) + count(*) FILTER (is_far) AS dq_05,
           count(*) - count(DISTINCT [customer_id]) AS dq_06
    FROM scored
)
SELECT rule_id, total_rows, failure_count, {_RATIO} AS violation_ratio, violation_ratio <= 0.05 AS passed
FROM counted UNPIVOT (failure_count FOR rule_id IN (dq_01, dq_02, dq_04, dq_05, dq_06))"""


def _within_iqr_fences(name: str, k: float, window: str) -> str:
    q1, q3 = (
        f"quantile_cont(finite_{name}, {quantile}) OVER {window}"
        for quantile in (0.25, 0.75)
    )
    return f"{name} BETWEEN {q1} - {k} * ({q3} - {q1}) AND {q3} + {k} * ({q3} - {q1})"


def _within_stddevs(name: str, k: float, window: str) -> str:
    mean, stddev, min_val, max_val = (
        f"{agg}(finite_{name}) OVER {window}"
        for agg in ("avg", "stddev_samp", "min", "max")
    )
    return f"{min_val} = {max_val} OR abs({name} - {mean}) <= {k} * {stddev}"


_GROUPED_FLAGS = ", ".join(
    flag(
        f"""isfinite({name}) AND CASE WHEN count(finite_{name}) OVER {window} >= 20 THEN {within_bounds(name, k, window)}
                                      ELSE {within_bounds(name, k, "()")} END"""
    )
    + f" AS violation_{rule_id}"
    for rule_id, name, within_bounds, k, window in [
        ("price", "price", _within_iqr_fences, 1.5, "()"),
        ("price_of_product", "price", _within_iqr_fences, 1.5, "product"),
        ("weight_of_product", "weight_kg", _within_stddevs, 3, "product"),
        ("freight_of_service", "freight", _within_iqr_fences, 3, "service"),
    ]
)
_FINITE = ", ".join(
    f"CASE WHEN isfinite({x}) THEN {x} END AS finite_{x}"
    for x in ("price", "weight_kg", "freight")
)

APPLY_GROUPED_OUTLIER_RULES = f"""
SELECT shipment_id, product_code, {_GROUPED_FLAGS} FROM (SELECT *, {_FINITE} FROM shipments)
WINDOW product AS (PARTITION BY product_code), service AS (PARTITION BY warehouse, express)"""
