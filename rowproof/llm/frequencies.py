"""Select the most frequent rows of a count table without a global sort or a shuffle to a single partition."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import floor, log2

_LEVELS_PER_DOUBLING = 16


class FrequencyCutoff(NamedTuple):
    """A filter condition, with the number of rows that match it (``chosen``) and that do not (``others``)."""

    condition: Column
    chosen: int
    others: int


def commonest(counts: DataFrame, count_column: str, max_rows: int) -> FrequencyCutoff:
    """Return a cutoff that selects up to ``max_rows`` rows with the highest counts. Ties are never split.

    Only a log-scale histogram of the counts is collected, which has at most about a thousand bins.
    """
    log_bin = floor(log2(count_column) * _LEVELS_PER_DOUBLING)
    min_bin, n_selected, n_total = math.inf, 0, 0
    for bin_index, n_rows in sorted(
        counts.groupBy(log_bin).count().collect(), reverse=True
    ):
        n_total += n_rows
        if n_total <= max_rows:
            min_bin, n_selected = bin_index, n_total
    return FrequencyCutoff(log_bin >= min_bin, n_selected, n_total - n_selected)
