"""A persisted quality baseline for evaluating later crawls: a model of trusted text and its perplexity bands.

Scoring a corpus with a model trained on it lets frequent junk through, because the model learns the junk too. The
resulting bands do not generalise either, since perplexity is lower on training data than on unseen text. A baseline
therefore trains its model on trusted documents and computes its bands from held-out trusted documents.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit, pmod, xxhash64

from rowproof.llm.documents import text_or_empty
from rowproof.llm.kneser_ney import ORDER, NgramModel, train_ngram_model
from rowproof.llm.quality_rules import QualityThresholds, evaluate_quality
from rowproof.sources.outputs import OutputFolder


@dataclass(frozen=True)
class QualityBaseline:
    """A baseline whose ``bands`` hold ``band_low``, ``band_high`` and sample size (``documents``) per ``language``."""

    model: NgramModel
    bands: DataFrame
    limits: QualityThresholds

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> QualityBaseline:
        """Load the latest baseline published to the folder."""
        release = OutputFolder(spark, folder).latest("bands")
        model = NgramModel.load(spark, f"{release.path}/model")
        return cls(
            model,
            release.read("bands"),
            QualityThresholds(**release.read_json("limits")),
        )

    def judge(
        self,
        docs: DataFrame,
        id_column: str = "doc_id",
        text_column: str = "text",
        language_column: str | None = "lang",
    ) -> DataFrame:
        """Run ``evaluate_quality`` against this baseline. Each document's result is independent of the other rows."""
        return evaluate_quality(
            docs,
            self.model,
            id_column,
            text_column,
            language_column,
            self.limits,
            self.bands,
        )


def fit_quality_baseline(
    trusted_docs: DataFrame,
    folder: str,
    text_column: str = "text",
    language_column: str | None = "lang",
    limits: QualityThresholds = QualityThresholds(),
    order: int = ORDER,
    n_folds: int = 5,
) -> QualityBaseline:
    """Compute the bands on one of ``n_folds`` folds, train the model on the rest, and publish them together.

    Folds are assigned by text hash, so duplicates of training texts cannot leak into the held-out fold and narrow a
    band. Null text or language is treated as an empty string, duplicate rows are each counted, and other columns are
    not read. Languages with too few held-out documents get no band, so empty input gives a baseline that applies only
    the base rules.
    """
    if n_folds < 2:
        raise ValueError("The model and the bands each need a fold.")
    texts = trusted_docs.select(
        lit(None).alias("doc_id"),
        text_or_empty(text_column).alias("text"),
        text_or_empty(lit(None) if language_column is None else language_column).alias(
            "lang"
        ),
    )
    is_held_out = pmod(xxhash64("text"), n_folds) == 0
    with OutputFolder(trusted_docs.sparkSession, folder).publish("standard") as release:
        model = train_ngram_model(
            texts.where(~is_held_out), f"{release.path}/model", order=order
        )
        with_bands = evaluate_quality(
            texts.where(is_held_out), model, limits=limits
        ).where("band_low IS NOT NULL")
        bands = with_bands.groupBy("language", "band_low", "band_high").agg(
            count("*").alias("documents")
        )
        release.write_json("limits", asdict(limits))
        return QualityBaseline(model, release.write("bands", bands), limits)
