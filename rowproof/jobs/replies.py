"""Load raw model replies into typed tables, quarantining rejected records with the rejection reason."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from rowproof.operators.replies import check_metadata_replies, check_rule_replies
from rowproof.sources.outputs import OutputFolder
from rowproof.sources.scratch import stage


def run_metadata_load(
    replies_df: DataFrame,
    output_dir: str,
    as_json: Callable[[Column], Column] | None = None,
) -> list[DataFrame]:
    """Publish valid documents to the nested ``documents`` table and all other replies to ``quarantine``."""
    passthrough_cols = [name for name in replies_df.columns if name != "body"]
    is_valid = col("status") == "valid"
    checked_df = stage(
        check_metadata_replies(replies_df, as_json).withColumn(
            "body", when(~is_valid, col("body"))
        ),
        "replies",
    )
    with OutputFolder(replies_df.sparkSession, output_dir).publish() as release:
        documents_df = checked_df.where(is_valid).select(
            *passthrough_cols, "document.*"
        )
        return release.write_all(
            documents=documents_df,
            quarantine=checked_df.where(~is_valid).drop("document"),
        )


def run_rule_load(replies_df: DataFrame, output_dir: str) -> list[DataFrame]:
    """Publish accepted rules to the ``rules`` table, and rejected rules and replies to ``quarantine``."""
    passthrough_cols = [name for name in replies_df.columns if name != "body"]
    is_accepted = col("status") == "ok"
    checked_df = stage(check_rule_replies(replies_df), "replies")
    accepted_df = checked_df.where(is_accepted).select(
        *passthrough_cols, "rule_position", "rule.*"
    )
    with OutputFolder(replies_df.sparkSession, output_dir).publish() as release:
        rules_df = accepted_df.withColumnRenamed("condition", "rule_condition")
        return release.write_all(
            rules=rules_df, quarantine=checked_df.where(~is_accepted).drop("rule")
        )
