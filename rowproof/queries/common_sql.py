"""SQL fragments shared by the DuckDB reference queries.

SQL cannot evaluate a condition stored in a table, so the approved rules are hardcoded here. Regex patterns are
duplicated rather than imported, so that a bug in the library does not carry over to the reference queries.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from rowproof.queries.tables import CONTACT_COLUMNS

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
PHONE = r"[0-9\t-\r +().x-]+"
NAME = r"\p{L}[\p{L} .,''-]*"
COMPANY = r"[A-Za-z0-9\t-\r ,.&-]+"
JOB_TITLE = r"\p{L}[\p{L} .,/&()''-]*"
DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
NUMBER = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"
PRICE = r"[0-9]+(\.[0-9]{1,2})?"
EMBEDDED_EMAIL = r"[A-Za-z0-9._%+-]@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
CONTACT_COLUMNS_SQL = ", ".join(CONTACT_COLUMNS)


def whole(expr: str, pattern: str) -> str:
    return f"regexp_full_match({expr}, '{pattern}')"


def shape(expr: str) -> str:
    return rf"regexp_replace(regexp_replace({expr}, '\p{{L}}+', 'A', 'g'), '[0-9]+', '9', 'g')"


def flag(pass_condition: str) -> str:
    return f"CASE WHEN NOT ({pass_condition}) THEN 1 ELSE 0 END"


def union(queries: Iterable[str]) -> str:
    return "\nUNION ALL ".join(f"({query})" for query in queries)


def cells(
    table: str, columns: Iterable[str], dtype: str = "VARCHAR", keep: str = ""
) -> str:
    """Build SQL that unpivots ``columns`` into ``column_name`` and ``value``, alongside the ``keep`` expressions."""
    prefix = f"{keep}, " if keep else ""
    return union(
        f"SELECT {prefix}'{name}' AS column_name, {name}::{dtype} AS value FROM {table}"
        for name in columns
    )


def distinct_count(table: str, key: str) -> str:
    return f"(SELECT count(*) FROM (SELECT DISTINCT {key} FROM {table}))"


def pearson(table: str, column_a: str, column_b: str) -> str:
    """Build a single-row query for ``pair_rows`` and Pearson's ``r`` over rows where both values are finite."""
    return f"""
    SELECT count(*) AS pair_rows, CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS r
    FROM (SELECT {column_a}::DOUBLE AS x, {column_b}::DOUBLE AS y FROM {table}) WHERE isfinite(x) AND isfinite(y)"""


_BOTH_DATES_WELL_FORMED = f"{whole('order_date', DATE)} AND {whole('ship_date', DATE)}"
FIRST_SUITE = {
    "dq_01": "customer_id IS NOT NULL",
    "dq_02": "full_name IS NOT NULL AND email IS NOT NULL",
    "dq_03": whole("email", EMAIL),
    "dq_04": whole("phone", PHONE),
    "dq_05": whole("full_name", NAME),
    "dq_06": whole("company", COMPANY),
    "dq_07": whole("job", JOB_TITLE),
    "dq_08": whole("price", PRICE),
    "dq_09": _BOTH_DATES_WELL_FORMED,
    "dq_10": "ship_date > order_date",
    "dq_11": "email IS NOT NULL OR phone IS NOT NULL",
    "dq_12": "length(customer_id) <= 32",
}
FIRST_SUITE_KEYS = {"dq_13": "customer_id", "dq_14": "full_name, email, order_date"}
SECOND_SUITE = {
    "dq_21": "customer_id IS NOT NULL AND full_name IS NOT NULL",
    "dq_22": whole("customer_id", "C[0-9]{10}"),
    "dq_23": f"{whole('email', EMAIL)} AND email <> 'none@example.com'",
    "dq_24": f"{whole('phone', PHONE)} AND regexp_matches(phone, '[1-9]')",
    "dq_25": whole("full_name", NAME),
    "dq_26": whole("company", r"[\p{L}0-9 ,.&()''-]+"),
    "dq_27": f"{whole('price', PRICE)} AND regexp_matches(price, '[1-9]')",
    "dq_28": f"NOT ({_BOTH_DATES_WELL_FORMED}) OR ship_date >= order_date",
    "dq_29": "email IS NOT NULL OR phone IS NOT NULL",
}
SECOND_SUITE_KEYS = {"dq_30": "customer_id"}


def broken(conditions: Mapping[str, str] = FIRST_SUITE) -> str:
    """Build a SQL expression that lists the IDs of the rules a row violates."""
    cases = ", ".join(
        f"CASE WHEN NOT ({condition}) THEN '{rule_id}' END"
        for rule_id, condition in conditions.items()
    )
    return f"list_filter([{cases}], lambda id: id IS NOT NULL)"


def joined(array_expr: str) -> str:
    return f"coalesce(array_to_string({array_expr}, ','), '')"


def rule_ids_by_severity(severity: str) -> str:
    return f"(SELECT list(rule_id) FROM dq_rules WHERE severity = '{severity}')"


def judged(table: str) -> str:
    """Build SQL that adds ``broken`` (violated ``FIRST_SUITE`` rule IDs) and ``serious`` (any is high severity)."""
    return f"""
    SELECT *, list_has_any(broken, {rule_ids_by_severity('high')}) AS serious
    FROM (SELECT *, {broken()} AS broken FROM {table})"""


def failure_counts(
    table: str,
    conditions: Mapping[str, str],
    keys: Mapping[str, str],
    group_by: str = "",
) -> str:
    """Build SQL that computes ``total_rows`` and ``failure_count`` per rule, optionally grouped by ``group_by``."""
    prefix = f"{group_by}, " if group_by else ""
    count_exprs = {
        rule_id: f"count(*) FILTER (WHERE NOT ({condition}))"
        for rule_id, condition in conditions.items()
    }
    count_exprs.update(
        {
            rule_id: f"count(*) - count(DISTINCT [[{key}]::VARCHAR[]])"
            for rule_id, key in keys.items()
        }
    )
    return union(
        f"SELECT {prefix}'{rule_id}' AS rule_id, count(*) AS total_rows, {count_expr} AS failure_count FROM {table}"
        + (f" GROUP BY {group_by}" if group_by else "")
        for rule_id, count_expr in count_exprs.items()
    )


ROW_RULES = (
    "(SELECT * FROM dq_rules WHERE suite = 'contacts_v1' AND rule_type <> 'uniqueness')"
)
ROUTE = "CASE WHEN serious THEN 'quarantine' WHEN len(broken) > 0 THEN 'warn' ELSE 'clean' END"

# CTEs that parse csv_files: ``files`` holds each file's header, ``lines`` holds the fields of each data
# line, and ``records`` holds the contact columns from files that have a customer_id column.
PARSED_CSV = rf"""
raw_lines AS (
    SELECT file_id, generate_subscripts(parts, 1) AS place, regexp_replace(unnest(parts), '\r$', '') AS line
    FROM (SELECT file_id, string_split(body, chr(10)) AS parts FROM csv_files)
),
split_lines AS (
    SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY place) AS number,
           list_transform(
               regexp_extract_all(',' || line, ',("(?:[^"\\]|\\.)*"|[^,]*)', 1),
               lambda field: nullif(
                   CASE WHEN field LIKE '"%"' THEN regexp_replace(field[2:-2], '\\(["\\])', '\1', 'g')
                        ELSE field END, ''
               )
           ) AS fields
    FROM raw_lines WHERE trim(line, ' ') <> ''
),
files AS (
    SELECT f.*, string_split(file_path, '/')[-1] AS dataset_name,
           coalesce(list_transform(fields, lambda name: coalesce(name, '')), []) AS header,
           list_transform(header, lambda name: lower(name)) AS names
    FROM csv_files f LEFT JOIN split_lines l ON l.file_id = f.file_id AND number = 1
),
lines AS (SELECT file_id, fields FROM split_lines WHERE number > 1),
records AS (
    SELECT file_id, dataset_name, {", ".join(f"fields[list_position(names, '{c}')] AS {c}" for c in CONTACT_COLUMNS)}
    FROM files JOIN lines USING (file_id) WHERE list_contains(names, 'customer_id')
),
file_columns AS (
    SELECT file_id, dataset_name, generate_subscripts(header, 1)::INTEGER AS column_position,
           unnest(header) AS column_name
    FROM files
)"""
