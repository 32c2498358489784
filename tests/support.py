"""Helpers for building inputs and comparing results."""

from __future__ import annotations

import contextlib
import io
import math
import os
import statistics
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from rowproof.sources.tables import create_local_df


def data_dir(scale: str = "sf0.01") -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def connect_duckdb(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection and register each Parquet table in the directory as a view."""
    connection = duckdb.connect()
    for path in Path(tables_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()),
        key=_row_sort_key,
    )


def _row_sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [f"{value:.6e}" for value in row if isinstance(value, float)]


def _values_match(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        both_nan = math.isnan(found) and math.isnan(expected)
        return both_nan or math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-11)
    return found == expected


def assert_same_rows(found: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows match, ignoring order and comparing floats within a tolerance."""
    assert len(found) == len(expected), f"{len(found)} rows instead of {len(expected)}"
    for left, right in zip(
        sorted(found, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} instead of {right}"


def _arrow_to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*[column.to_pylist() for column in table.columns]))


def assert_matches_sql(
    df: DataFrame, sql: str, tables_dir: str, subset: bool = False
) -> None:
    """Assert that the schema and rows match the DuckDB query. With ``subset``, compare only the query's columns."""
    expected = connect_duckdb(tables_dir).sql(sql).to_arrow_table()
    found = (df.select(*expected.column_names) if subset else df).toArrow()
    assert [(f.name, str(f.type)) for f in found.schema] == [
        (f.name, str(f.type)) for f in expected.schema
    ]
    assert_same_rows(_arrow_to_tuples(found), _arrow_to_tuples(expected))


def read_table_rows(tables_dir: str, table_name: str) -> list[dict]:
    """Read a Parquet table into a list of dicts without Spark."""
    return pq.read_table(Path(tables_dir) / f"{table_name}.parquet").to_pylist()


def create_df(spark: SparkSession, schema: str, *rows: tuple) -> DataFrame:
    return create_local_df(spark, rows, schema)


def physical_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def reference_sigma_clip(values: list[float]) -> tuple:
    """Apply iterative 3-sigma clipping and return (iterations, inlier count, outlier count, mean, stddev)."""
    total, iterations = len(values), 0
    while len(values) > 1:
        mean, stddev = statistics.fmean(values), statistics.stdev(values)
        inliers = [value for value in values if abs(value - mean) <= 3 * stddev]
        if len(inliers) == len(values):
            break
        values, iterations = inliers, iterations + 1
    mean = statistics.fmean(values) if values else None
    return (
        iterations,
        len(values),
        total - len(values),
        mean,
        statistics.stdev(values) if len(values) > 1 else None,
    )
