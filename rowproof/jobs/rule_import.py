"""Import rule lists whose conditions are written as column expressions, such as ``col('price') > 0``.

The audit accepts only SQL and rejects such conditions. This separate step translates the few unambiguous forms to
SQL, quarantines the rest with a reason, and evaluates the translated conditions against a table.
"""

from __future__ import annotations

from itertools import batched, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, forall, lit, when
from pyspark.sql.types import StructType

from rowproof.functions import patterns
from rowproof.functions.column_expressions import translate_condition
from rowproof.functions.names import enclosed
from rowproof.operators.audit import count_row_rule_failures, with_violation_columns
from rowproof.operators.joins import lookup_join
from rowproof.operators.reshape import union_all
from rowproof.plans import rules as rule_types
from rowproof.sources.outputs import OutputFolder, Release
from rowproof.sources.scratch import checkpoint, create_temp_folder
from rowproof.sources.tables import create_local_df

TRANSLATED = "translated"
_REJECTION_REASONS = {
    "unsupported": "The condition is not one of the supported column expressions.",
    "broken_pattern": "A pattern in the condition is not a valid regular expression.",
    "wrong_type": "A test in the condition does not suit the type of its column.",
    "unknown_column": "The condition names a column that the table does not have.",
}
CONDITIONS_PER_TABLE = 1000
_CONDITIONS_PER_SCAN = 200
_COUNT_SCHEMA = "sql_condition string, failure_count bigint"
# The audit requires numeric columns for other rule types, whereas translated conditions parse numeric strings directly.
_PASSTHROUGH_RULE_TYPES = (
    rule_types.COMPLETENESS,
    rule_types.UNIQUENESS,
    rule_types.REGEX,
    rule_types.FORMAT_CONSISTENCY,
    rule_types.CROSS_COLUMN,
)


def translate_conditions(rules_df: DataFrame, schema: StructType) -> DataFrame:
    """Return each distinct non-null ``rule_condition`` with its ``rule_count`` and ``status`` for the given schema.

    The status is the first match among 'unsupported', 'broken_pattern', 'wrong_type' and 'translated'. The sorted
    ``columns`` and ``sql_condition`` are set only for translated conditions. ``fits`` is true if the condition is
    a column expression and all its columns exist in the schema.
    """
    non_null_df = rules_df.where(col("rule_condition").isNotNull())
    counts_df = non_null_df.groupBy("rule_condition").agg(
        F.count("*").alias("rule_count")
    )
    parsed_df = counts_df.withColumn(
        "read", translate_condition(col("rule_condition"), schema)
    )
    status = (
        when(col("read.columns").isNull(), "unsupported")
        .when(~forall("read.patterns", patterns.is_valid), "broken_pattern")
        .when(col("read.sql").isNull(), "wrong_type")
        .otherwise(TRANSLATED)
    )
    translation = when(col("status") == TRANSLATED, col("read"))
    return parsed_df.withColumn("status", status).select(
        *counts_df.columns,
        "status",
        translation["columns"].alias("columns"),
        translation["sql"].alias("sql_condition"),
        forall("read.columns", lambda name: name.isin(schema.names))
        .eqNullSafe(True)
        .alias("fits"),
    )


def _rejection_reason(status: Column) -> Column:
    reasons = [
        when(status == code, message) for code, message in _REJECTION_REASONS.items()
    ]
    return coalesce(*reasons, lit("There is no condition.")).alias("reason")


def _count_failures(conditions_df: DataFrame, df: DataFrame) -> DataFrame:
    """Count failing rows per condition, fetching and evaluating conditions in batches to bound the query plan size."""
    spark = df.sparkSession
    temp_dir = create_temp_folder(df.sparkSession, "failure-counts")
    sql_conditions = (
        row[0]
        for row in conditions_df.where("fits")
        .select("sql_condition")
        .dropna()
        .distinct()
        .toLocalIterator()
    )
    create_local_df(spark, [], _COUNT_SCHEMA).write.parquet(temp_dir, mode="append")
    for batch in batched(sql_conditions, _CONDITIONS_PER_SCAN):
        counts = df.selectExpr(
            *[f"count_if(NOT {enclosed(condition)})" for condition in batch]
        ).first()
        create_local_df(spark, zip(batch, counts), _COUNT_SCHEMA).coalesce(
            1
        ).write.parquet(temp_dir, mode="append")
    return spark.read.parquet(temp_dir)


def run_rule_import(
    rules_df: DataFrame, df: DataFrame, output_dir: str
) -> list[DataFrame]:
    """Publish and return ``conditions``, ``rules`` and ``quarantine`` for a rule table.

    ``conditions`` is the output of ``translate_conditions``, plus a full-table ``failure_count`` for conditions whose
    columns all exist in ``df``. ``rules`` holds the translated rules in audit format, and ``quarantine`` the rest.
    """
    translated_df = checkpoint(translate_conditions(rules_df, df.schema))
    conditions_df = lookup_join(
        translated_df, _count_failures(translated_df, df), ["sql_condition"]
    )
    rule_status_df = lookup_join(
        rules_df, translated_df.drop("rule_count"), ["rule_condition"]
    )
    is_translated = col("status").eqNullSafe(TRANSLATED)
    rule_type = when(
        col("rule_type").isin(*_PASSTHROUGH_RULE_TYPES), col("rule_type")
    ).otherwise(rule_types.EXPRESSION)
    imported_df = rule_status_df.where(is_translated).withColumns(
        {"rule_type": rule_type, "rule_condition": col("sql_condition")}
    )
    with OutputFolder(rules_df.sparkSession, output_dir).publish() as release:
        return release.write_all(
            conditions=conditions_df,
            rules=imported_df.select(*rules_df.columns),
            quarantine=rule_status_df.where(~is_translated).select(
                *rules_df.columns, _rejection_reason(col("status"))
            ),
        )


def _write_audits(
    release: Release, df: DataFrame, runnable_df: DataFrame, conditions_per_table: int
) -> DataFrame:
    """Write the audit tables and return each ``rule_condition`` with its ``flag``, ``audit_table`` and failure count."""
    schema = "rule_id string, rule_condition string, flag string, audit_table string"
    existing_cols = {name.lower() for name in df.columns}
    count_dfs = []
    rule_ids = (
        f"condition_{i}"
        for i in count(1)
        if f"violation_condition_{i}" not in existing_cols
    )
    conditions_df = runnable_df.select(
        "rule_condition", "columns", "sql_condition"
    ).orderBy("rule_condition")
    for batch_num, batch in enumerate(
        batched(conditions_df.toLocalIterator(), conditions_per_table), start=1
    ):
        rules = {
            condition: rule_types.expression(next(rule_ids), columns, sql)
            for condition, columns, sql in batch
        }
        table_name = "audit" if batch_num == 1 else f"audit_{batch_num}"
        audited_df = release.write(
            table_name, with_violation_columns(df, list(rules.values()))
        )
        lookup_df = create_local_df(
            df.sparkSession,
            [
                (r.rule_id, condition, r.flag, table_name)
                for condition, r in rules.items()
            ],
            schema,
        )
        count_dfs.append(
            count_row_rule_failures(audited_df, list(rules.values())).join(
                broadcast(lookup_df), "rule_id"
            )
        )
    if not count_dfs:
        release.write("audit", df)
        count_dfs.append(
            create_local_df(df.sparkSession, [], f"{schema}, failure_count bigint")
        )
    return union_all(count_dfs).select(
        "rule_condition", "flag", "audit_table", "failure_count"
    )


def run_imported_audit(
    rules_df: DataFrame,
    df: DataFrame,
    output_dir: str,
    conditions_per_table: int = CONDITIONS_PER_TABLE,
) -> DataFrame:
    """Audit a table with every distinct condition in a rule table that is compatible with its schema.

    Publishes and returns ``conditions``: those where ``fits`` is true, each with its ``status`` ('ok',
    'broken_pattern' or 'wrong_type') and, if it ran, its ``failure_count`` and the name of its ``flag`` column in the
    ``audit`` table. Flags beyond ``conditions_per_table`` are written to ``audit_2`` and so on. All rules that did
    not run are written to ``quarantine`` with a ``reason``.
    """
    status = col("status")
    outcome = when(status == "unsupported", status).when(~col("fits"), "unknown_column")
    outcome = outcome.when(status == TRANSLATED, "ok").otherwise(status)
    condition_status_df = checkpoint(
        translate_conditions(rules_df, df.schema).withColumn("status", outcome)
    )
    rule_status_df = lookup_join(
        rules_df,
        condition_status_df.select("rule_condition", status.alias("_outcome")),
        ["rule_condition"],
    )
    quarantine_df = rule_status_df.where(~col("_outcome").eqNullSafe("ok")).select(
        *rules_df.columns, _rejection_reason(col("_outcome"))
    )
    with OutputFolder(rules_df.sparkSession, output_dir).publish() as release:
        counts_df = _write_audits(
            release, df, condition_status_df.where(status == "ok"), conditions_per_table
        )
        conditions_df = (
            condition_status_df.where("fits")
            .drop("fits")
            .join(counts_df, "rule_condition", "left")
        )
        return release.write_all(conditions=conditions_df, quarantine=quarantine_df)[0]
