"""Adaptive histograms of numeric columns, with buckets that can be refined on demand.

A histogram is pre-aggregated map-side and has a bounded number of buckets, so it is safe to collect. Exact
quartiles and sigma clipping depend on only a few buckets, and one additional scan refines all of them at once.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, floor, log, signum, when

from rowproof.functions.numbers import is_finite
from rowproof.operators.reshape import require_numeric, unpivot_columns
from rowproof.sources.tables import create_local_df

Quartiles = tuple[float | None, float | None]

# Initial buckets are 0.4% wide. The full range of doubles spans 750,000 of them; a typical column, a few thousand.
COARSE_BITS = 8
PARTS_PER_CELL = 4096
# Shifts the logarithm of the smallest positive double above zero.
_LOG_OFFSET = 750


def log_bucket(value: Column, bits: int) -> Column:
    """Map a finite value to a log-scale bucket of width ``2**-bits``. The mapping is monotonically non-decreasing."""
    signed_log = when(value == 0, 0.0).otherwise(
        signum(value) * (log(F.abs(value)) + _LOG_OFFSET)
    )
    return floor(signed_log * float(2**bits)).cast("double")


class Histograms:
    """Per-column histograms of finite values. Each bucket has ``rows``, ``low``, ``high``, ``mean`` and ``variance``."""

    def __init__(self, df: DataFrame, columns: Sequence[str]):
        require_numeric(df, columns)
        values_df = unpivot_columns(df, list(dict.fromkeys(columns)), "double").where(
            is_finite(col("value"))
        )
        self._values = values_df.withColumn(
            "coarse", log_bucket(col("value"), COARSE_BITS)
        )
        self._keep(_collect_histogram(self._values))

    def _keep(self, *bucket_frames: pd.DataFrame) -> None:
        self._cells = pd.concat(bucket_frames).sort_values(
            ["column_name", "low"], ignore_index=True
        )

    def of(self, name: str) -> pd.DataFrame:
        """Return a column's buckets in ascending order. Their index labels are valid for the next call to ``open``."""
        return self._cells[self._cells["column_name"] == name]

    def open(self, indices: Iterable[int]) -> None:
        """Split the given buckets into equal-width sub-buckets, always separating a bucket's minimum and maximum."""
        selected_buckets = self._cells.loc[
            sorted(set(indices)), ["column_name", "coarse", "low", "high"]
        ]
        schema = "column_name string, coarse double, start double, stop double"
        ranges_df = create_local_df(
            self._values.sparkSession, selected_buckets.itertuples(index=False), schema
        )
        in_range_df = self._values.join(
            broadcast(ranges_df), ["column_name", "coarse"]
        ).where("value BETWEEN start AND stop")
        refined_df = in_range_df.withColumn(
            "part", expr(f"floor((value - start) / (stop - start) * {PARTS_PER_CELL})")
        )
        self._keep(
            self._cells.drop(selected_buckets.index),
            _collect_histogram(refined_df, "start", "part"),
        )


def _collect_histogram(values_df: DataFrame, *sub_bucket_cols: str) -> pd.DataFrame:
    buckets_df = values_df.groupBy("column_name", "coarse", *sub_bucket_cols).agg(
        expr("count(*) AS rows"),
        expr("min(value) AS low"),
        expr("max(value) AS high"),
        expr("IF(min(value) = max(value), min(value), avg(value)) AS mean"),
        expr("IF(min(value) = max(value), 0D, var_pop(value)) AS variance"),
    )
    return buckets_df.drop(*sub_bucket_cols).toArrow().to_pandas()


def _interpolate_quantile(
    buckets: pd.DataFrame, probability: float, undecided: list[int]
) -> float | None:
    """Return the interpolated quantile. It is exact unless buckets that need refining are appended to ``undecided``."""
    if buckets.empty:
        return None
    cumulative_counts = buckets["rows"].cumsum().to_numpy()
    fractional_rank = probability * (int(cumulative_counts[-1]) - 1)

    def get_value_at_rank(rank: int) -> float:
        position = np.searchsorted(cumulative_counts, rank, side="right")
        bucket = buckets.iloc[position]
        if rank == cumulative_counts[position] - 1:
            return float(bucket["high"])
        if (
            rank > cumulative_counts[position] - bucket["rows"]
            and bucket["low"] < bucket["high"]
        ):
            undecided.append(buckets.index[position])
        return float(bucket["low"])

    lower = get_value_at_rank(math.floor(fractional_rank))
    upper = get_value_at_rank(math.ceil(fractional_rank))
    return lower + (fractional_rank - math.floor(fractional_rank)) * (upper - lower)


def column_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, tuple]:
    """Compute exact, linearly interpolated quantiles of each column's finite values; each is None if there are none."""
    if not columns:
        return {}
    histograms = Histograms(df, columns)
    while True:
        undecided: list[int] = []
        quantiles = {
            name: tuple(
                _interpolate_quantile(histograms.of(name), p, undecided)
                for p in probabilities
            )
            for name in columns
        }
        if not undecided:
            return quantiles
        histograms.open(undecided)


def column_quartiles(df: DataFrame, columns: Sequence[str]) -> dict[str, Quartiles]:
    """Compute each column's exact first and third quartiles."""
    return column_quantiles(df, columns, (0.25, 0.75))
