"""A classifier over sets of text tokens, the feature representation used by all models in this package."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    array_repeat,
    col,
    get,
    lit,
    sort_array,
)

from rowproof.sources.outputs import OutputFolder
from rowproof.sources.scratch import checkpoint, create_temp_folder
from rowproof.sources.tables import collect_at_most

_MAX_LABELS = 1000
# Floating-point sums across partitions can vary slightly between runs; rounding to this precision keeps results stable.
_DECIMALS = 6


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters. Tokens are hashed into ``features`` buckets, so model size is independent of the vocabulary."""

    features: int = 2**12
    penalty: float = 0.002
    iterations: int = 25


def _hash_features(df: DataFrame, num_features: int) -> DataFrame:
    return HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=num_features, binary=True
    ).transform(df)


def _fit_and_reload(
    estimator: LogisticRegression, train_df: DataFrame
) -> LogisticRegressionModel:
    """Fit the model, then save and reload it to drop the training summary.

    The summary of a freshly fitted model references the SparkSession, which would be shipped to every scoring
    task. A session that has observed metrics cannot be serialised.
    """
    temp_dir = create_temp_folder(train_df.sparkSession, "fitted-model")
    estimator.fit(train_df).save(f"{temp_dir}/model")
    return LogisticRegressionModel.load(f"{temp_dir}/model")


@dataclass(frozen=True)
class TokenClassifier:
    """Logistic regression over hashed tokens. ``model`` is None if there are fewer than two labels."""

    labels: tuple[str, ...]
    model: LogisticRegressionModel | None

    @classmethod
    def train(
        cls, train_df: DataFrame, config: TrainingConfig = TrainingConfig()
    ) -> TokenClassifier:
        """Train on rows with ``tokens`` and a non-null ``label``. Examples are deduplicated and weighted by count."""
        weighted_df = train_df.groupBy(
            sort_array("tokens").alias("tokens"), "label"
        ).count()
        weighted_df = checkpoint(weighted_df.sortWithinPartitions("tokens", "label"))
        label_rows = collect_at_most(
            weighted_df.select("label").distinct(), _MAX_LABELS, "labels"
        )
        labels = tuple(sorted(row["label"] for row in label_rows))
        if len(labels) < 2:
            return cls(labels, None)
        indexed_df = weighted_df.withColumn(
            "label", array_position(lit(list(labels)), col("label")) - 1
        )
        estimator = LogisticRegression(
            weightCol="count",
            regParam=config.penalty,
            maxIter=config.iterations,
            standardization=False,
        )
        return cls(
            labels,
            _fit_and_reload(estimator, _hash_features(indexed_df, config.features)),
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Replace ``tokens`` with ``chances``, the per-label probabilities read by ``chance_of`` and ``likeliest``."""
        if self.model is None:
            return df.withColumn(
                "chances", array_repeat(lit(1.0), len(self.labels))
            ).drop("tokens")
        scored_df = self.model.transform(_hash_features(df, self.model.numFeatures))
        passthrough_cols = [name for name in df.columns if name != "tokens"]
        return scored_df.select(
            *passthrough_cols, vector_to_array("probability").alias("chances")
        )

    def chance_of(self, *labels: str) -> Column:
        """Return the probability that a scored row has one of the given labels."""
        probabilities = [
            col("chances")[index]
            for index, label in enumerate(self.labels)
            if label in labels
        ]
        return F.round(sum(probabilities, lit(0.0)), _DECIMALS)

    def likeliest(self) -> tuple[Column, Column]:
        """Return a scored row's most likely label and its probability. Both are null if training saw no labels."""
        max_probability = array_max("chances")
        labels = lit(list(self.labels)).cast("array<string>")
        return get(
            labels, array_position("chances", max_probability).cast("int") - 1
        ), F.round(max_probability, _DECIMALS)

    def save(self, output: OutputFolder) -> None:
        with output.publish("model") as release:
            release.write_json("labels", self.labels)
            if self.model is not None:
                self.model.save(release.location("model"))

    @classmethod
    def load(cls, output: OutputFolder) -> TokenClassifier:
        """Load the most recently saved classifier from the output folder."""
        release = output.latest()
        model = (
            LogisticRegressionModel.load(release.location("model"))
            if release.has("model")
            else None
        )
        return cls(tuple(release.read_json("labels")), model)
