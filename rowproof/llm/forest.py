"""A random forest (Breiman, 2001) trained with Spark SQL aggregations and evaluated as a SQL expression.

Training is level-wise: each pass adds one level to every tree. A pass aggregates class counts by tree, node, feature
and bin, so the data collected to choose splits is bounded by the forest's size, regardless of the number of examples.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    avg,
    col,
    explode,
    expr,
    lit,
    percentile_approx,
    pmod,
    size,
    transform,
    when,
    xxhash64,
    zip_with,
)

from rowproof.sources.scratch import checkpoint

# CDF of Poisson(1), used to draw the number of times an example appears in a bootstrap sample.
_POISSON_CDF = (0.3679, 0.7358, 0.9197, 0.9810, 0.9963)


def _double_array(values: Sequence[float]) -> Column:
    return expr(f"array({', '.join(f'{float(value)!r}D' for value in values)})")


def _int_array(values: Sequence[int]) -> Column:
    return expr(f"array({', '.join(map(str, values))})")


@dataclass
class RandomForest:
    """A forest stored as parallel lists indexed by node. The first ``n_trees`` nodes are the roots.

    A node routes a vector to ``child`` if its ``feature`` is at most ``threshold``, and to ``child + 1`` otherwise. A
    leaf is its own child, and ``share`` is the fraction of its examples that are positive.
    """

    n_trees: int
    depth: int = 0
    feature: list[int] = field(default_factory=list)
    threshold: list[float] = field(default_factory=list)
    child: list[int] = field(default_factory=list)
    share: list[float] = field(default_factory=list)

    def add_leaf(self, positive_rate: float) -> None:
        self.child.append(len(self.child))
        self.feature.append(0)
        self.threshold.append(1e300)
        self.share.append(positive_rate)

    def leaf(self, tree: Column, vector: Column) -> Column:
        def descend(node: Column, _: Column) -> Column:
            goes_right = (
                vector[_int_array(self.feature)[node]]
                > _double_array(self.threshold)[node]
            )
            return _int_array(self.child)[node] + when(goes_right, 1).otherwise(0)

        return aggregate(array_repeat(lit(0), self.depth), tree, descend)

    def probability(self, vector: Column) -> Column:
        """Return the mean tree prediction for an array of finite doubles. Null features take the left branch."""
        positive_rates = _double_array(self.share)
        trees = _int_array(range(self.n_trees))

        def sum_predictions(features: Column) -> Column:
            return aggregate(
                trees,
                lit(0.0),
                lambda acc, tree: acc + positive_rates[self.leaf(tree, features)],
            )

        # Bind the vector to a lambda argument so it is evaluated once. Otherwise Spark inlines it at every node.
        return transform(array(vector), sum_predictions)[0] / self.n_trees


def _gini_impurity(positive: float, total: float) -> float:
    return positive * (total - positive) / total


def _find_best_split(
    histograms: dict[int, dict[int, tuple[int, int]]],
) -> tuple[int, int, float, float] | None:
    """Return the split with the highest Gini gain as (feature, last left bin, left and right positive rates)."""
    best_split, best_gain = None, 1e-9
    for feature, bins in sorted(histograms.items()):
        positive, total = map(sum, zip(*bins.values()))
        left_positive = left_total = 0
        for split_bin in sorted(bins)[:-1]:
            left_positive = left_positive + bins[split_bin][0]
            left_total = left_total + bins[split_bin][1]
            right = (positive - left_positive, total - left_total)
            gain = (
                _gini_impurity(positive, total)
                - _gini_impurity(left_positive, left_total)
                - _gini_impurity(*right)
            ) / total
            if gain > best_gain:
                best_split = (
                    feature,
                    split_bin,
                    left_positive / left_total,
                    right[0] / right[1],
                )
                best_gain = gain
    return best_split


def train_forest(
    examples: DataFrame,
    n_features: int,
    n_trees: int = 24,
    depth: int = 7,
    n_bins: int = 16,
) -> RandomForest:
    """Train a forest on a ``vector`` of doubles, a boolean ``label`` and a bigint bootstrap ``seed``.

    Each node considers a random third of the features, with their quantiles as candidate thresholds. With no
    examples, every tree predicts 0.5.
    """
    examples = checkpoint(
        examples.select("vector", col("label").cast("int").alias("label"), "seed")
    )
    fractions = [i / n_bins for i in range(n_bins)]
    quantiles = [
        percentile_approx(col("vector")[feature], fractions)
        for feature in range(n_features)
    ]
    base_rate, *feature_quantiles = examples.agg(avg("label"), *quantiles).first()
    bin_edges = [sorted(set(values or [0.0])) for values in feature_quantiles]
    forest = RandomForest(n_trees)
    for _ in range(n_trees):
        forest.add_leaf(0.5 if base_rate is None else base_rate)

    edge_arrays = array(*map(_double_array, bin_edges))
    binned = zip_with(
        "vector",
        edge_arrays,
        lambda value, edges: size(F.filter(edges, lambda edge: edge < value)),
    )
    samples = checkpoint(examples.withColumn("bins", binned)).withColumn(
        "tree", explode(_int_array(range(n_trees)))
    )
    uniform = pmod(xxhash64("seed", "tree"), lit(10_000)) / 10_000
    samples = samples.withColumn(
        "weight", sum((uniform >= p).cast("int") for p in _POISSON_CDF)
    ).where("weight > 0")
    feature_draws = explode(_int_array(range(max(1, -(-n_features // 3)))))

    for level in range(depth):
        node_samples = samples.select(
            "label",
            "weight",
            "bins",
            forest.leaf(col("tree"), col("vector")).alias("node"),
            feature_draws,
        )
        candidates = node_samples.withColumn(
            "feature",
            pmod(xxhash64("node", lit(level), "col"), lit(n_features)).cast("int"),
        )
        grouped = candidates.groupBy("node", "feature", col("bins")[col("feature")])
        counts = grouped.agg(F.sum(col("weight") * col("label")), F.sum("weight"))
        histograms: dict[int, dict] = defaultdict(lambda: defaultdict(dict))
        for node, feature, bin_index, *bin_counts in counts.collect():
            histograms[node][feature][bin_index] = tuple(bin_counts)
        for node in sorted(histograms):
            if split := _find_best_split(histograms[node]):
                feature, split_bin, *positive_rates = split
                forest.feature[node], forest.threshold[node] = (
                    feature,
                    bin_edges[feature][split_bin],
                )
                forest.child[node] = len(forest.child)
                for positive_rate in positive_rates:
                    forest.add_leaf(positive_rate)
        forest.depth += 1
    return forest
