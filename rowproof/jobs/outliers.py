"""Outlier detection jobs that persist their results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from rowproof.functions.names import column
from rowproof.operators.outliers import (
    LinearRelation,
    fit_linear_relation,
    compute_group_fences,
    find_group_outliers,
)
from rowproof.sources.outputs import OutputFolder


def run_grouped_outliers(
    df: DataFrame, group_col: str, target_col: str, output_dir: str
) -> DataFrame:
    """Publish per-group ``fences`` and the ``outliers`` outside them, and return the fences with outlier counts."""
    with OutputFolder(df.sparkSession, output_dir).publish() as release:
        fences_df = release.write(
            "fences", compute_group_fences(df, group_col, target_col)
        )
        outliers_df = release.write(
            "outliers", find_group_outliers(df, group_col, target_col, fences_df)
        )
    counts_df = outliers_df.groupBy(column(group_col)).agg(
        count("*").alias("outlier_rows")
    )
    return fences_df.join(counts_df, group_col, "left").fillna(0, ["outlier_rows"])


def run_learn_relation(
    df: DataFrame,
    target_col: str,
    predictors: Sequence[str],
    rule_id: str,
    output_dir: str,
) -> LinearRelation | None:
    """Regress ``target_col`` on the predictors and publish the fit as a rule in ``rules.json`` for regular audits."""
    relation = fit_linear_relation(df, target_col, predictors)
    with OutputFolder(df.sparkSession, output_dir).publish() as release:
        release.write_json(
            "rules", [relation.as_rule(rule_id).to_record()] if relation else []
        )
    return relation
