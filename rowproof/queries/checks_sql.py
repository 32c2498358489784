"""DuckDB reference SQL for the individual data quality checks."""

from __future__ import annotations

from rowproof.queries import checks
from rowproof.queries.common_sql import (
    COMPANY,
    CONTACT_COLUMNS_SQL,
    EMAIL,
    JOB_TITLE,
    NAME,
    NUMBER,
    PHONE,
    cells,
    distinct_count,
    flag,
    pearson,
    shape,
    union,
    whole,
)

CHECK_COMPLETENESS = f"""
SELECT row_id,
       {flag(" AND ".join(f"{name} IS NOT NULL" for name in checks.REQUIRED_COLUMNS))} AS violation_completeness,
       concat_ws(',', {", ".join(f"CASE WHEN {name} IS NULL THEN '{name}' END" for name in checks.REQUIRED_COLUMNS)})
           AS missing_columns
FROM contacts"""

CHECK_REGEX = f"""
SELECT shipment_id, destination.postcode AS postcode, {flag("regexp_matches(postcode, '[0-9]{5}')")} AS violation_regex
FROM shipments"""

_EMAIL_FLAG = f"{flag(whole('email', EMAIL))} AS violation_email"
_PHONE_FLAG = f"{flag(whole('phone', PHONE))} AS violation_phone"
_NAME_FLAG = f"{flag(whole('full_name', NAME))} AS violation_name"
_COMPANY_FLAG = f"{flag(whole('company', COMPANY))} AS violation_company"
_JOB_FLAG = f"{flag(whole('job', JOB_TITLE))} AS violation_job_title"

CHECK_EMAIL = f"SELECT row_id, email, {_EMAIL_FLAG} FROM contacts"

CHECK_PHONE = f"SELECT row_id, phone, {_PHONE_FLAG} FROM contacts"

CHECK_NAME = f"SELECT row_id, full_name, {_NAME_FLAG} FROM contacts"

CHECK_COMPANY = f"SELECT row_id, company, {_COMPANY_FLAG} FROM contacts"

CHECK_JOB_TITLE = f"SELECT row_id, job, {_JOB_FLAG} FROM contacts"

CHECK_CONTACT_PATTERNS = f"""
SELECT row_id, {_EMAIL_FLAG}, {_PHONE_FLAG}, {_NAME_FLAG}, {_COMPANY_FLAG}, {_JOB_FLAG} FROM contacts"""

CHECK_RANGE = f"""
SELECT row_id, price, (reason IS NOT NULL)::INTEGER AS violation_range, reason FROM (
    SELECT *, CASE WHEN NOT {whole("price", NUMBER)} THEN 'not_a_number'
                   WHEN try_cast(price AS DOUBLE) <= 0 THEN 'out_of_range' END AS reason
    FROM contacts
)"""

CHECK_CROSS_COLUMN = f"""
SELECT shipment_id, order_date, ship_date, delivery_date,
       {flag("ship_date > order_date")} AS violation_ship_after_order,
       {flag("delivery_date >= ship_date")} AS violation_delivery_after_ship
FROM shipments"""

CHECK_EXPRESSION = f"""
SELECT shipment_id, quantity > 0 AND (NOT express OR delivery_date - order_date <= 7) AS condition_result,
       {flag("condition_result")} AS violation_expression
FROM shipments"""


def _rare_format_flag(name: str) -> str:
    formats_sql = f"""
    SELECT {name}_shape FROM shaped WHERE {name}_shape IS NOT NULL GROUP BY 1
    QUALIFY count(*) * 20 >= sum(count(*)) OVER () OR row_number() OVER (ORDER BY count(*) DESC, {name}_shape) = 1"""
    return f"{flag(f'{name}_shape IS NULL OR {name}_shape IN ({formats_sql})')} AS violation_{name}_format"


CHECK_FORMAT_CONSISTENCY = f"""
WITH shaped AS (SELECT row_id, {shape("phone")} AS phone_shape, {shape("order_date")} AS order_date_shape FROM contacts)
SELECT *, {_rare_format_flag("phone")}, {_rare_format_flag("order_date")} FROM shaped"""

CHECK_DEPENDENCY = f"""
WITH usual AS (
    SELECT product_code, product_group AS expected_group FROM shipments WHERE product_group IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY product_code ORDER BY count(*) DESC, product_group) = 1
)
SELECT shipment_id, product_code, product_group, expected_group,
       {flag("product_group = expected_group")} AS violation_dependency
FROM shipments LEFT JOIN usual USING (product_code)"""

JOINED_AUDIT = f"""
SELECT shipment_id, contact_row_id,
       (contact_row_id IS NOT NULL AND row_id IS NULL)::INTEGER AS violation_unknown_contact,
       (row_id IS NOT NULL AND email IS NULL AND phone IS NULL)::INTEGER AS violation_unreachable,
       {flag("shipments.order_date >= loaded_at::DATE")} AS violation_order_before_load
FROM shipments LEFT JOIN contacts ON row_id = contact_row_id"""

CHECK_UNIQUENESS = union(
    f"""
    SELECT '{",".join(key)}' AS target_columns, *, total_rows - distinct_keys AS failure_count,
           failure_count / nullif(total_rows, 0) <= 0.05 AS passed
    FROM (SELECT count(*) AS total_rows, {distinct_count("contacts", ", ".join(key))} AS distinct_keys FROM contacts)"""
    for key in checks.CONTACT_KEYS
)

DUPLICATE_KEY_REPORT = f"""
SELECT customer_id, count(*) AS row_count, count(DISTINCT [{CONTACT_COLUMNS_SQL}]) AS distinct_records,
       distinct_records > 1 AS conflicting, first(row_id ORDER BY loaded_at, row_id) AS first_row_id,
       last(row_id ORDER BY loaded_at, row_id) AS last_row_id
FROM contacts GROUP BY 1 HAVING count(*) > 1"""

CHECK_CORRELATION = union(
    f"""
    SELECT '{column_a}' AS column_a, '{column_b}' AS column_b, *, r BETWEEN {low} AND {high} AS passed,
           ({flag("passed")})::BIGINT AS failure_count
    FROM ({pearson("lineitem", column_a, column_b)})"""
    for (column_a, column_b), (low, high) in checks.EXPECTED_CORRELATIONS.items()
)


def _iqr_fences(value: str) -> str:
    q1 = f"quantile_cont({value}, 0.25)"
    q3 = f"quantile_cont({value}, 0.75)"
    return f"{q1} - 1.5 * ({q3} - {q1}) AS low_fence, {q3} + 1.5 * ({q3} - {q1}) AS high_fence"


def _z_score(table: str, value: str) -> str:
    from_clause = f"FROM {table} WHERE isfinite({value})"
    stddev_sql = f"(SELECT CASE WHEN min({value}) < max({value}) THEN stddev_samp({value}) END {from_clause})"
    return f"CASE WHEN isfinite({value}) THEN ({value} - (SELECT avg({value}) {from_clause})) / {stddev_sql} END"


CHECK_OUTLIER_IQR = f"""
SELECT shipment_id, weight_kg, low_fence, high_fence,
       {flag("isfinite(weight_kg) AND weight_kg BETWEEN low_fence AND high_fence")} AS violation_outlier
FROM shipments, (SELECT {_iqr_fences("weight_kg")} FROM shipments WHERE isfinite(weight_kg))"""

CHECK_OUTLIER_ZSCORE = f"""
SELECT *, {flag("isfinite(value) AND abs(z_score) <= 3")} AS violation_outlier
FROM (SELECT event_id, value, {_z_score("events", "value")} AS z_score FROM events)"""

CHECK_OUTLIER = f"""
SELECT shipment_id, freight, {flag("isfinite(freight) AND freight BETWEEN low_fence AND high_fence")} AS violation_iqr,
       {flag(f"isfinite(freight) AND abs({_z_score('shipments', 'freight')}) <= 3")} AS violation_zscore
FROM shipments, (SELECT {_iqr_fences("freight")} FROM shipments WHERE isfinite(freight))"""

GROUPED_OUTLIERS = f"""
WITH usable AS (
    SELECT product_code, weight_kg / quantity AS unit_weight FROM shipments
    WHERE product_code IS NOT NULL AND isfinite(weight_kg) AND quantity > 0
),
fences AS (SELECT product_code, {_iqr_fences("unit_weight")} FROM usable GROUP BY 1 HAVING count(*) >= 10)
SELECT product_code, count(*) AS usable_rows, low_fence, high_fence,
       count(*) FILTER (WHERE unit_weight NOT BETWEEN low_fence AND high_fence) AS outlier_rows
FROM usable LEFT JOIN fences USING (product_code) GROUP BY product_code, low_fence, high_fence"""

LEARNED_NUMERIC_RULE = f"""
WITH marked AS (
    SELECT shipment_id, freight, weight_kg AS w, distance_m::DOUBLE AS d,
           isfinite(freight) AND isfinite(w) AND isfinite(d) AS usable
    FROM shipments
),
moments AS (
    SELECT avg(freight) AS mf, avg(w) AS mw, avg(d) AS md, var_pop(w) AS ww, var_pop(d) AS dd, covar_pop(w, d) AS wd,
           covar_pop(w, freight) AS wf, covar_pop(d, freight) AS df,
           CASE WHEN ww * dd - wd * wd > 1e-12 * ww * dd THEN ww * dd - wd * wd END AS determinant
    FROM marked WHERE usable
),
fitted AS (
    SELECT shipment_id, freight, CASE WHEN usable THEN
        mf + ((wf * dd - df * wd) * (w - mw) + (df * ww - wf * wd) * (d - md)) / determinant END AS expected_freight
    FROM marked, moments
)
SELECT *, {flag("abs(freight - expected_freight) <= 3 * sqrt(avg((freight - expected_freight) ** 2) OVER ())")}
    AS violation_relation
FROM fitted"""

_MONTH = "date_trunc('month', order_date)::DATE AS order_month"

RULE_BACKTEST = f"""
WITH cells AS (
    SELECT * FROM ({cells("shipments", checks.BACKTESTED_MEASURES, "DOUBLE", _MONTH)}) WHERE order_month IS NOT NULL
),
bounds AS (
    SELECT column_name, months.order_month, list(value ORDER BY value) AS earlier,
           earlier[(count(*) + 99) // 100] AS low_bound, earlier[(99 * count(*) + 99) // 100] AS high_bound
    FROM (SELECT DISTINCT order_month FROM cells) months
    JOIN cells ON cells.order_month < months.order_month AND isfinite(value) GROUP BY 1, 2
)
SELECT column_name, order_month, low_bound, high_bound, count(*) AS total_rows,
       count(*) FILTER (WHERE NOT isfinite(value) OR value NOT BETWEEN low_bound AND high_bound) AS failure_count,
       failure_count / total_rows <= 0.05 AS passed
FROM cells JOIN (SELECT * EXCLUDE (earlier) FROM bounds) USING (column_name, order_month) GROUP BY 1, 2, 3, 4"""
