"""Sigma clipping: remove outliers iteratively so that extreme values cannot mask smaller outliers.

Clipping can take dozens of iterations, and one scan per iteration would dominate the cost. The iterations therefore
run on a histogram whose cells (bins) store a count, mean and variance. If a cutoff falls inside a cell, one more
scan refines all such cells together. This repeats until every cutoff falls between cells and the result is exact.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from rowproof.operators.histograms import Histograms
from rowproof.plans.params import DEFAULT_ZSCORE_THRESHOLD
from rowproof.sources.tables import create_local_df

# Maximum number of cells refined per column in one scan, which bounds the data collected to the driver.
_CELLS_PER_SCAN = 64


@dataclass
class _ClippingResult:
    """Clipping result for one column. It is exact if ``undecided`` is empty, i.e. no cutoff fell inside a cell."""

    total: int
    steps: int = 0
    kept: int = 0
    mean: float | None = None
    deviation: float | None = None
    undecided: list[int] = field(default_factory=list)


def _clip_histogram(cells: pd.DataFrame, sigmas: float) -> _ClippingResult:
    """Clip one column's histogram. Cells straddling a cutoff are recorded and provisionally classified by mean."""
    result = _ClippingResult(total=int(cells["rows"].sum()))
    while len(cells):
        result.kept = int(cells["rows"].sum())
        result.mean = float(
            np.average(cells["mean"], weights=cells["rows"] / result.kept)
        )
        if result.kept < 2:
            result.deviation = None
            return result
        sum_squares = cells["rows"] * (
            cells["variance"] + (cells["mean"] - result.mean) ** 2
        )
        result.deviation = float(np.sqrt(sum_squares.sum() / (result.kept - 1)))

        cutoff = sigmas * result.deviation
        low_delta = cells["low"] - result.mean
        high_delta = cells["high"] - result.mean
        straddles = ((low_delta < -cutoff) & (high_delta >= -cutoff)) | (
            (low_delta <= cutoff) & (high_delta > cutoff)
        )
        result.undecided += cells.index[straddles].tolist()
        is_outlier = (cells["mean"] - result.mean).abs() > cutoff
        if not is_outlier.any():
            return result
        cells = cells[~is_outlier]
        result.steps += 1
    return _ClippingResult(result.total, result.steps, undecided=result.undecided)


def sigma_clip_columns(
    df: DataFrame, columns: Sequence[str], sigmas: float = DEFAULT_ZSCORE_THRESHOLD
) -> DataFrame:
    """Return per-column statistics after clipping finite values beyond ``sigmas`` standard deviations of the mean.

    Clipping runs to convergence with no iteration limit. ``rounds`` counts the iterations that removed values.
    """
    histograms = Histograms(df, columns)
    while True:
        results = {
            name: _clip_histogram(histograms.of(name), sigmas) for name in columns
        }
        cells_to_refine = [
            index
            for result in results.values()
            for index in result.undecided[:_CELLS_PER_SCAN]
        ]
        if not cells_to_refine:
            break
        histograms.open(cells_to_refine)
    return create_local_df(
        df.sparkSession,
        [
            (name, r.steps, r.kept, r.total - r.kept, r.mean, r.deviation)
            for name, r in results.items()
        ],
        "column_name string, rounds int, kept_rows bigint, removed_rows bigint, mean_value double, std_dev double",
    )
