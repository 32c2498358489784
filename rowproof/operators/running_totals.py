"""Compute a global running total without a single-partition window."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, spark_partition_id

from rowproof.sources.scratch import stage
from rowproof.sources.tables import create_local_df


def with_running_total(
    df: DataFrame, order_by: Sequence[str], value: Column, output_col: str
) -> DataFrame:
    """Add the cumulative sum of ``value`` as a double. Only one subtotal per range partition is collected."""
    partitioned_df = df.repartitionByRange(*order_by).withColumns(
        {"_range": spark_partition_id(), output_col: value.cast("double")}
    )
    partitioned_df = stage(partitioned_df, "running-total")
    subtotals = dict(
        sorted(
            partitioned_df.groupBy("_range")
            .agg(coalesce(F.sum(output_col), lit(0.0)))
            .collect()
        )
    )
    offsets = zip(subtotals, accumulate(subtotals.values(), initial=0.0))
    joined_df = partitioned_df.join(
        broadcast(
            create_local_df(df.sparkSession, offsets, "_range int, _before double")
        ),
        "_range",
    )
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return joined_df.withColumn(
        output_col, col("_before") + F.sum(output_col).over(window)
    ).drop("_range", "_before")
