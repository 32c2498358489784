"""DuckDB reference SQL for the inference queries. Free-text output columns are omitted."""

from __future__ import annotations

from itertools import combinations, permutations

from rowproof.queries import inference
from rowproof.queries.common_sql import (
    COMPANY,
    DATE,
    EMAIL,
    EMBEDDED_EMAIL,
    JOB_TITLE,
    NAME,
    NUMBER,
    PHONE,
    cells,
    distinct_count,
    pearson,
    shape,
    union,
    whole,
)
from rowproof.queries.tables import CONTACT_COLUMNS, MEASURES

_WORDS = "regexp_extract_all(coalesce(column_name, ''), '[A-Za-z]+')"
_TOKENS = f"list_distinct(list_transform({_WORDS}, lambda word: lower(word)))"
_PERSONAL_WORDS = "['email', 'phone', 'mobile', 'tel', 'name', 'company', 'employer', 'job', 'occupation']"
_DETECTORS = (
    ("email", EMAIL, None),
    ("date", DATE, None),
    ("phone", PHONE, "phone"),
    ("company", COMPANY, "company"),
    ("job_title", JOB_TITLE, "job"),
    ("name", NAME, "name"),
    ("integer", "[+-]?[0-9]{1,18}", None),
    ("number", NUMBER, None),
)


def _semantic_type_sql(name: str) -> str:
    tokens = name.split("_")
    match_ratios = [
        (
            label,
            f"count(*) FILTER (WHERE {whole(name, pattern)}) / nullif(count({name}), 0)",
        )
        for label, pattern, required_token in _DETECTORS
        if required_token is None or required_token in tokens
    ]
    is_id = "id" in tokens
    return f"""
    SELECT '{name}' AS column_name,
           CASE WHEN {is_id} THEN 'identifier' WHEN count({name}) = 0 THEN 'unknown'
                {" ".join(f"WHEN {ratio} >= 0.8 THEN '{label}'" for label, ratio in match_ratios)}
                ELSE 'text' END AS semantic_type,
           count({name}) AS non_null_count,
           CASE WHEN {is_id} THEN NULL
                {" ".join(f"WHEN {ratio} >= 0.8 THEN {ratio}" for _, ratio in match_ratios)} END AS match_share
    FROM contacts"""


INFER_SEMANTIC_TYPES = union(map(_semantic_type_sql, CONTACT_COLUMNS))

CLASSIFY_PII = union(
    rf"""
    SELECT '{name}' AS column_name,
           CASE WHEN list_has_any({name.split("_")}, ['name', 'email', 'phone']) THEN 'direct_identifier'
                WHEN list_has_any({name.split("_")}, ['company', 'job']) THEN 'indirect_identifier'
                WHEN bool_or(has_email OR has_phone) THEN 'direct_identifier' END AS pii_category,
           count(*) FILTER (WHERE has_email) AS email_rows, count(*) FILTER (WHERE has_phone) AS phone_rows,
           count(*) FILTER (WHERE has_email OR has_phone) AS pii_rows
    FROM (SELECT regexp_matches({name}, '{EMBEDDED_EMAIL}') AS has_email,
                 regexp_matches({name}, '[0-9]{{3}}\)?[ .-][0-9]{{3}}[.-][0-9]{{4}}') AS has_phone FROM contacts)"""
    for name in CONTACT_COLUMNS
)

COMMON_CHARACTERS = rf"""
WITH texts AS (
    SELECT column_name, value,
           list_distinct(regexp_extract_all(regexp_replace(value, '[0-9]', '0', 'g'), '(?s).')) AS characters
    FROM ({cells("contacts", inference.FREE_FORM_COLUMNS)}) WHERE value IS NOT NULL
),
kept AS (
    SELECT column_name, symbol, regexp_matches(symbol, '\p{{L}}') AS letter
    FROM (SELECT column_name, unnest(characters) AS symbol FROM texts)
    JOIN (SELECT column_name, count(*) AS total FROM texts GROUP BY 1) USING (column_name)
    GROUP BY 1, 2, total HAVING count(*) * 20 >= total
),
sets AS (
    SELECT column_name, coalesce(list(symbol ORDER BY symbol) FILTER (WHERE symbol IS NOT NULL), []) AS symbols,
           count(*) FILTER (WHERE letter) > 3 AS widened
    FROM (SELECT unnest({list(inference.FREE_FORM_COLUMNS)}) AS column_name)
    LEFT JOIN kept USING (column_name) GROUP BY 1
)
SELECT column_name, list_contains(symbols, '0') AS allows_digits, widened AS allows_all_letters,
       coalesce(array_to_string(list_filter(
           symbols, lambda c: c <> '0' AND NOT (widened AND regexp_matches(c, '\p{{L}}'))
       ), ''), '') AS other_characters,
       count(*) FILTER (WHERE value = '' OR len(list_filter(
           characters, lambda c: NOT list_contains(symbols, c) AND NOT (widened AND regexp_matches(c, '\p{{L}}'))
       )) > 0) AS rejected_rows
FROM sets LEFT JOIN texts USING (column_name) GROUP BY column_name, symbols, widened"""

DATASET_METADATA = f"""
WITH columns AS (SELECT *, {_TOKENS} AS tokens FROM catalog_columns),
datasets AS (
    SELECT dataset_id, min(dataset_name) AS dataset_name, count(*) AS column_count,
           count(*) FILTER (
               WHERE list_has_any(tokens, {_PERSONAL_WORDS})
               OR len(list_filter(sample_values, lambda v: regexp_matches(v, '{EMBEDDED_EMAIL}'))) > 0
           ) AS pii_columns
    FROM columns GROUP BY 1
),
winners AS (
    SELECT dataset_id, business_domain, count(*) AS votes
    FROM (SELECT dataset_id, unnest(tokens) AS term FROM columns)
    JOIN (SELECT DISTINCT * FROM domain_terms) USING (term)
    GROUP BY 1, 2 QUALIFY row_number() OVER (PARTITION BY dataset_id ORDER BY votes DESC, business_domain) = 1
)
SELECT datasets.*, pii_columns > 0 AS contains_pii, coalesce(business_domain, 'unknown') AS business_domain,
       coalesce(votes, 0) AS votes
FROM datasets LEFT JOIN winners USING (dataset_id)"""

COLUMN_RULE_SUPPORT = f"""
WITH samples AS (SELECT column_id, {_TOKENS} AS tokens, unnest(sample_values) AS value FROM catalog_columns),
filled AS (SELECT * FROM samples WHERE value IS NOT NULL),
supports AS (
    SELECT column_id, 'completeness' AS rule_type, count(value) / count(*) AS support FROM samples GROUP BY 1
    UNION ALL
    SELECT column_id, 'uniqueness', count(DISTINCT value) / count(*) FROM filled
    WHERE list_has_any(tokens, ['id', 'key']) GROUP BY 1
    UNION ALL
    SELECT column_id, 'format_consistency', max(n) / sum(n)
    FROM (SELECT column_id, {shape("value")}, count(*) AS n FROM filled GROUP BY 1, 2) GROUP BY 1
    UNION ALL
    SELECT column_id, 'regex', count(*) FILTER (WHERE CASE
        WHEN list_contains(tokens, 'phone') THEN {whole("value", PHONE)}
        WHEN list_contains(tokens, 'company') THEN {whole("value", COMPANY)}
        ELSE {whole("value", EMAIL)} END) / count(*)
    FROM filled GROUP BY 1
)
SELECT * FROM supports WHERE support >= 0.8"""

DISCOVER_CORRELATIONS = union(
    f"""SELECT '{column_a}' AS column_a, '{column_b}' AS column_b, *, coalesce(abs(r) >= 0.8, false) AS suggested
    FROM ({pearson("shipments", column_a, column_b)})"""
    for column_a, column_b in combinations(MEASURES, 2)
)

_MEASURE_PAIRS = union(
    f"""SELECT warehouse, '{column_a}' AS column_a, '{column_b}' AS column_b,
               isfinite({column_a}::DOUBLE) AND isfinite({column_b}::DOUBLE) AS paired,
               CASE WHEN paired THEN {column_a}::DOUBLE END AS x, CASE WHEN paired THEN {column_b}::DOUBLE END AS y
        FROM shipments""" for column_a, column_b in combinations(MEASURES, 2)
)

CORRELATIONS_BY_WAREHOUSE = f"""
WITH own AS (
    SELECT warehouse, column_a, column_b, count(x) AS pair_rows,
           CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS r
    FROM ({_MEASURE_PAIRS}) GROUP BY ALL
)
SELECT own.*, overall.r AS overall_r, coalesce(own.pair_rows >= 100 AND abs(own.r - overall.r) > 0.2, false) AS departs
FROM own JOIN ({DISCOVER_CORRELATIONS}) overall USING (column_a, column_b)"""

DISCOVER_TRAIT_CORRELATIONS = f"""
WITH names AS (
    SELECT * FROM unnest({list(CONTACT_COLUMNS)}) WITH ORDINALITY AS columns(column_name, place),
                  unnest(['missing', 'length', 'digits', 'capitals']) AS traits(trait)
), traits AS (
    SELECT row_id, place, trait,
           CASE trait WHEN 'missing' THEN (value IS NULL)::INTEGER WHEN 'length' THEN length(value)
                WHEN 'digits' THEN len(regexp_extract_all(value, '[0-9]'))
                ELSE len(regexp_extract_all(value, '[A-Z]')) END AS x
    FROM ({cells("contacts", CONTACT_COLUMNS, keep="row_id")}) JOIN names USING (column_name)
), measured AS (
    SELECT a.place AS i, a.trait AS s, b.place AS j, b.trait AS t, count(*) AS pair_rows,
           CASE WHEN min(a.x) < max(a.x) AND min(b.x) < max(b.x) THEN corr(a.x, b.x) END AS r
    FROM traits a JOIN traits b ON a.row_id = b.row_id AND a.place < b.place
    WHERE a.x IS NOT NULL AND b.x IS NOT NULL GROUP BY ALL
)
SELECT a.column_name AS column_a, a.trait AS trait_a, b.column_name AS column_b, b.trait AS trait_b,
       coalesce(pair_rows, 0) AS pair_rows, r
FROM names a JOIN names b ON a.place < b.place
LEFT JOIN measured ON i = a.place AND s = a.trait AND j = b.place AND t = b.trait"""

# Training and holdout sample sizes for the learned value patterns.
PATTERN_SAMPLE_SIZES = union(
    f"""
    SELECT '{name}' AS column_name, count({name}) FILTER (month < latest) AS training_values,
           count({name}) FILTER (month = latest) AS held_out_values
    FROM (SELECT *, date_trunc('month', loaded_at) AS month, max(month) OVER () AS latest FROM contacts)"""
    for name in inference.STRUCTURED_COLUMNS
)

DISCOVER_DEPENDENCIES = union(
    f"""
    SELECT '{determinant}' AS determinant, '{dependent}' AS dependent, coalesce(sum(total), 0)::BIGINT AS pair_rows,
           count(*) AS determinant_values, coalesce(sum(total - most), 0)::BIGINT AS violating_rows,
           violating_rows / nullif(pair_rows, 0) <= 0.05 AS holds
    FROM (
        SELECT sum(n) AS total, max(n) AS most FROM (
            SELECT {determinant} AS x, {dependent} AS y, count(*) AS n FROM (SELECT *, destination.* FROM shipments)
            WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY 1, 2
        ) GROUP BY x
    )"""
    for determinant, dependent in permutations(
        (*inference.CATEGORY_COLUMNS, *inference.DESTINATION_FIELDS), 2
    )
)

_CANDIDATES = ", ".join(inference.KEY_CANDIDATES)

# CUBE evaluates all column subsets at once. Each set bit in ``absent`` marks a column excluded from the subset.
DISCOVER_KEYS = f"""
WITH counted AS (
    SELECT absent, (sum(n) - count(*))::BIGINT AS failure_count, failure_count / sum(n) AS violation_ratio
    FROM (SELECT grouping({_CANDIDATES}) AS absent, count(*) AS n FROM contacts GROUP BY CUBE ({_CANDIDATES}))
    WHERE absent < {2 ** len(inference.KEY_CANDIDATES) - 1} GROUP BY 1 HAVING violation_ratio <= 0.05
),
minimal AS (
    SELECT *, list_filter({list(inference.KEY_CANDIDATES)},
                          lambda name, i: absent & (1 << ({len(inference.KEY_CANDIDATES)} - i)) = 0) AS names
    FROM counted c
    WHERE NOT EXISTS (SELECT 1 FROM counted s WHERE s.absent <> c.absent AND s.absent & c.absent = c.absent)
)
SELECT array_to_string(names, ',') AS target_columns, len(names)::INTEGER AS key_size, failure_count, violation_ratio
FROM minimal"""

_DATES = ("order_date", "ship_date", "delivery_date")
_IDS = ("shipment_id", "contact_row_id")
_OTHERS = (
    "product_code",
    "product_group",
    "warehouse",
    "express",
    "destination",
    "tags",
)
_RULE_EVIDENCE = union(
    f"SELECT '{rule_type}' AS rule_type, '{target_columns}' AS target_columns, (SELECT {check_sql}) AS holds"
    for rule_type, target_columns, check_sql in [
        *(
            (
                "completeness",
                name,
                f"(count(*) - count({name})) / nullif(count(*), 0) <= 0.2 FROM shipments",
            )
            for name in (*_IDS, *MEASURES, *_DATES, *_OTHERS)
        ),
        *(
            (
                "uniqueness",
                name,
                f"{distinct_count('shipments', name)} / nullif(count(*), 0) >= 0.95 FROM shipments",
            )
            for name in _IDS
        ),
        *(
            (
                "range_check",
                name,
                f"avg(({name} >= 0)::INT) >= 0.9 FROM shipments WHERE isfinite({name}::DOUBLE)",
            )
            for name in MEASURES
        ),
        *(
            (
                "cross_column",
                f"{later},{earlier}",
                f"avg(({later} > {earlier})::INT) >= 0.9 FROM shipments",
            )
            for later, earlier in permutations(_DATES, 2)
        ),
        *(
            (
                "correlation_check",
                f"{a},{b}",
                f"abs(r) >= 0.8 FROM ({pearson('shipments', a, b)})",
            )
            for a, b in combinations(MEASURES, 2)
        ),
    ]
)

DERIVED_RULES = f"""
SELECT rule_type, target_columns, printf('dq_%02d', row_number() OVER (ORDER BY target_columns, rule_type)) AS rule_id,
       CASE WHEN rule_type IN ('completeness', 'uniqueness') THEN 'Basic Data Quality'
            ELSE 'Logical Checks' END AS rule_category,
       CASE WHEN rule_type = 'correlation_check' THEN 'correlation' ELSE 'violation_ratio' END AS evaluation_metric,
       0.05::DOUBLE AS threshold
FROM ({_RULE_EVIDENCE}) WHERE holds"""
