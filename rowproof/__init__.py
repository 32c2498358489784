"""Data quality for Spark tables: profiling, metadata inference, rule generation and row-level auditing."""

import sys

from pyspark import cloudpickle

from rowproof.jobs.audit import run_audit, run_quarantine
from rowproof.jobs.auto_audit import run_auto_audit
from rowproof.operators.audit import Audit, apply_dq_rules
from rowproof.operators.profile import table_profile
from rowproof.plans import rules
from rowproof.plans.code import vectorised
from rowproof.plans.derivation import describe_dataset, generate_rules
from rowproof.plans.metadata import DatasetDescription
from rowproof.plans.rules import Rule, RuleError
from rowproof.session import build_session
from rowproof.sources.csv_files import read_csv
from rowproof.sources.outputs import OutputFolder

# Pickle the package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "Audit",
    "DatasetDescription",
    "OutputFolder",
    "Rule",
    "RuleError",
    "apply_dq_rules",
    "build_session",
    "describe_dataset",
    "generate_rules",
    "read_csv",
    "rules",
    "run_audit",
    "run_auto_audit",
    "run_quarantine",
    "table_profile",
    "vectorised",
]
