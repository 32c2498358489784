"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each iteration, every node merges into the member of its neighbourhood that ranks first in a random order. This
removes a constant fraction of the nodes regardless of graph diameter. Fully contracted components drop out
immediately, so iterations quickly become cheaper.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from rowproof.operators.joins import (
    SizedTable,
    fits_broadcast,
    join_with_known_size,
    measured,
    get_shuffle_partitions,
)
from rowproof.operators.reshape import stack
from rowproof.sources.scratch import checkpoint, stage


def _relabel(
    df: DataFrame,
    node_col: str,
    merges_df: DataFrame,
    size: int,
    hot_keys: Sequence[int] | None = None,
) -> DataFrame:
    """Replace each node in ``node_col`` with the root it was merged into."""
    mapping_df = merges_df.select(
        col("node").alias(node_col), col("root").alias("_merged")
    )
    joined_df = join_with_known_size(df, mapping_df, [node_col], "left", size, hot_keys)
    return joined_df.withColumn(node_col, coalesce("_merged", node_col)).drop("_merged")


def _compute_merges(edges_df: DataFrame, iteration: int) -> DataFrame:
    """Pick each node's root. The first iteration orders by ID, which collapses a star centred on its smallest node."""

    def sort_key(name: str) -> Column:
        return xxhash64(lit(iteration), name) if iteration else col(name)

    first_endpoint = when(sort_key("a") <= sort_key("b"), col("a")).otherwise(col("b"))
    endpoints_df = stack(
        edges_df.withColumn("first", first_endpoint),
        [("a",), ("b",)],
        ["node"],
        keep=["first"],
    )
    return endpoints_df.groupBy("node").agg(
        min_by("first", sort_key("first")).alias("root"), count("*").alias("degree")
    )


def _materialize_edges(edges_df: DataFrame) -> SizedTable:
    """Drop self-loops and stage as Parquet so Spark knows the size. A checkpoint would inherit the size estimate, the
    product of all previously joined table sizes, whose digit count triples per iteration until planning takes minutes.
    """
    return measured(
        edges_df.where(col("a") != col("b")), partial(stage, purpose="edges")
    )


def _find_hot_nodes(merges: SizedTable, edge_count: int) -> list[int]:
    """Return the hashes of high-degree nodes that would skew a shuffle join (at most twice the partition count)."""
    if fits_broadcast(merges.size):
        return []
    hot_nodes_df = merges.table.where(
        col("degree") > edge_count / get_shuffle_partitions(merges.table)
    )
    return [key for (key,) in hot_nodes_df.select(xxhash64("node")).collect()]


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to the ``root`` of its connected component, given edges between nodes ``a`` and ``b``.

    Nodes may be numbers or strings. Self-loops and edges with a null endpoint are ignored. The choice of root is
    arbitrary but deterministic.
    """
    active_edges = _materialize_edges(edges_df.select("a", "b"))
    merge_history: list[SizedTable] = []
    while active_edges.rows:
        merges = measured(_compute_merges(active_edges.table, len(merge_history)))
        merge_history.append(merges)
        hot_keys = _find_hot_nodes(merges, active_edges.rows)
        relabeled_df = active_edges.table
        for endpoint in ("a", "b"):
            relabeled_df = _relabel(
                relabeled_df, endpoint, merges.table, merges.size, hot_keys
            )
        canonical_df = relabeled_df.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        )
        active_edges = _materialize_edges(canonical_df.distinct())
    if not merge_history:
        return active_edges.table.toDF("node", "root")

    # Resolve roots in reverse order, joining each iteration's smaller mapping onto the larger one before it.
    roots_df, _, size = merge_history[-1]
    for merges in reversed(merge_history[:-1]):
        roots_df = _relabel(merges.table, "root", roots_df, size)
        size = merges.size
    roots_df = roots_df.select("node", "root")
    return checkpoint(roots_df) if len(merge_history) > 1 else roots_df
