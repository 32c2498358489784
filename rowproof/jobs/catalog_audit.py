"""Audit every dataset in a catalog against its LLM-generated rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import min_by, struct

from rowproof.operators import many_datasets
from rowproof.operators.many_datasets import Datasets
from rowproof.sources.outputs import OutputFolder
from rowproof.sources.scratch import stage


def select_first_valid_rule_lists(accepted_rules: DataFrame) -> DataFrame:
    """Keep the rules from each dataset's first accepted reply, ordered by ``attempt`` and then ``reply_id``."""
    first_reply_id = min_by("reply_id", struct("attempt", "reply_id")).alias("reply_id")
    return accepted_rules.join(
        accepted_rules.groupBy("dataset_id").agg(first_reply_id),
        ["dataset_id", "reply_id"],
        "left_semi",
    )


def run_catalog_audit(
    datasets: Datasets, rules: DataFrame, output_dir: str
) -> DataFrame:
    """Publish row-level ``flags`` and a ``summary`` with each rule's verdict or the reason it cannot run.

    ``rules`` is a rule table with a ``dataset_id``. An invalid rule neither fails the job nor affects the counts of
    other rules. Returns the summary.
    """
    validated_rules = stage(
        many_datasets.validate_dataset_rules(datasets, rules), "judged-rules"
    )
    records = stage(many_datasets.records(datasets, validated_rules), "records")
    with OutputFolder(rules.sparkSession, output_dir).publish() as release:
        flags = release.write(
            "flags", many_datasets.flag_row_violations(records, validated_rules)
        )
        return release.write(
            "summary",
            many_datasets.compute_rule_verdicts(records, flags, validated_rules),
        )
