"""Jobs that export profiles and records for downstream tools."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import VariantType

from rowproof.operators.evidence import build_evidence_documents
from rowproof.operators.json_paths import json_path_profile
from rowproof.operators.profile import profile_tables
from rowproof.operators.reshape import columns_of_type, union_all
from rowproof.operators.rows import records_json
from rowproof.sources.outputs import OutputFolder


def run_profile(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    output_dir: str,
    json_columns: Sequence[str] = (),
) -> DataFrame:
    """Profile tables with arbitrary schemas, then publish and return the results as a single ``profile`` table.

    JSON paths in VARIANT columns, and in string columns listed in ``json_columns``, are profiled in ``paths``.
    """
    path_profiles = [
        json_path_profile(df, column_name).select(
            lit(table_name).alias("table_name"),
            lit(column_name).alias("column_name"),
            "*",
        )
        for table_name, df in tables.items()
        for column_name in df.columns
        if column_name in json_columns
        or column_name in columns_of_type(df, VariantType)
    ]
    with OutputFolder(spark, output_dir).publish() as release:
        if path_profiles:
            release.write("paths", union_all(path_profiles))
        return release.write("profile", profile_tables(tables))


def run_evidence(
    spark: SparkSession, tables: Mapping[str, DataFrame], output_dir: str
) -> DataFrame:
    """Publish and return each table's ``evidence`` document, the input to ``annotation.annotate_tables``.

    The documents contain unmasked rows, so secure the output folder like the source tables. Values are masked when
    they are sent to a model.
    """
    with OutputFolder(spark, output_dir).publish() as release:
        return release.write("evidence", build_evidence_documents(tables))


def run_json_export(df: DataFrame, output_dir: str) -> DataFrame:
    """Publish all rows as JSON Lines under ``records`` and return the lines in a ``record_json`` column."""
    with OutputFolder(df.sparkSession, output_dir).publish() as release:
        records_json(df).write.text(release.location("records"))
        return df.sparkSession.read.text(
            release.location("records"), lineSep="\n"
        ).toDF("record_json")
