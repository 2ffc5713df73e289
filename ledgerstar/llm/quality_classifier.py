"""Score document quality from text statistics with regularized quadratic discriminant analysis (QDA).

Prose forms a tight cluster in feature space, and each kind of low-quality text deviates from it in a
different direction. Per-class covariances can separate these where a linear decision boundary cannot.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledgerstar.llm.batches import Columns, map_batches, map_texts
from ledgerstar.llm.frames import doc_id, text_or_empty
from ledgerstar.llm.text_statistics import compute_text_statistics
from ledgerstar.operators.joins import lookup

# Each feature is the log ratio of two counts: (numerator, denominator, typical ratio in prose).
RATIO_FEATURES = (
    ("word_chars", "n_words", 5.0),
    ("n_letters", "word_chars", 0.95),
    ("n_capitals", "n_letters", 0.03),
    ("n_symbols", "word_chars", 0.0),
    ("n_short_words", "n_words", 0.4),
    ("n_distinct_words", "n_words", 0.8),
    ("n_repeat_words", "n_words", 0.0),
    ("n_dup_lines", "n_lines", 0.0),
)
N_FEATURES = len(RATIO_FEATURES) + 1

# Pseudocount that smooths each ratio towards typical prose; ratios of very short texts are too noisy otherwise.
SMOOTHING = 5
# Added before taking the log, so ratios well below it are effectively treated as zero.
LOG_OFFSET = 0.1

POOLING = 0.01
SHRINKAGE = 0.01


def _compute_features(texts: pa.Array) -> np.ndarray:
    counts = compute_text_statistics(texts)
    ratios = [
        (counts[numer] + SMOOTHING * prior) / (counts[denom] + SMOOTHING)
        for numer, denom, prior in RATIO_FEATURES
    ]
    return np.log(np.column_stack([counts["n_words"] + 1, *ratios]) + LOG_OFFSET)


def _to_feature_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["features"].flatten().to_numpy().reshape(-1, N_FEATURES)


def extract_quality_features(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and full-text ``features`` for each document. Materialize the result if it is reused."""

    def featurize_batch(batch: pa.RecordBatch) -> Columns:
        features = pa.FixedSizeListArray.from_arrays(
            _compute_features(batch["text"]).ravel(), N_FEATURES
        )
        return {"doc_id": batch["doc_id"], "features": features}

    return map_texts(
        docs.select(doc_id(), text_or_empty().alias("text")),
        featurize_batch,
        "doc_id bigint, features array<double>",
    )


@dataclass(frozen=True)
class ClassDensity:
    """Gaussian density of one class, weighted by its prior. The Cholesky factor is inverted once, at fit time."""

    mean: np.ndarray
    inverse_factor: np.ndarray
    log_scale: float

    @classmethod
    def of(
        cls, mean: np.ndarray, covariance: np.ndarray, prior: float
    ) -> "ClassDensity":
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean, np.linalg.inv(factor), np.log(prior) - np.log(np.diag(factor)).sum()
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        mahalanobis = np.square((features - self.mean) @ self.inverse_factor.T).sum(
            axis=1
        )
        return self.log_scale - mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    poor: ClassDensity
    good: ClassDensity

    def score(self, features: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``log_odds`` of label 1 and a ``score`` in [0, 1] per ``extract_quality_features`` row.

        Null and empty texts are scored normally, with all counts equal to zero.
        """

        def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                matrix = _to_feature_matrix(batch)
                log_odds = self.good.log_density(matrix) - self.poor.log_density(matrix)
                yield {
                    "doc_id": batch["doc_id"],
                    "log_odds": log_odds,
                    "score": np.exp(-np.logaddexp(0, -log_odds)),
                }

        schema = "doc_id bigint, log_odds double, score double"
        return map_batches(features.select("doc_id", "features"), score_batches, schema)


def _compute_class_moments(examples: DataFrame) -> np.ndarray:
    """Sum the outer products of ``(1, features)`` for labels 0 and 1, giving counts, sums and cross products."""

    def compute_partial_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            augmented, labels = (
                np.insert(_to_feature_matrix(batch), 0, 1, axis=1),
                batch["label"].to_numpy(),
            )
            cells = np.stack(
                [
                    augmented[labels == label].T @ augmented[labels == label]
                    for label in (0, 1)
                ]
            ).ravel()
            yield {"cell": np.arange(len(cells)), "total": cells}

    moments = np.zeros((2, N_FEATURES + 1, N_FEATURES + 1))
    totals = (
        map_batches(examples, compute_partial_moments, "cell bigint, total double")
        .groupBy("cell")
        .sum("total")
    )
    for cell, total in totals.collect():
        moments.flat[cell] = total
    return moments


def _mean_and_scatter(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mean = moments[0, 1:] / max(moments[0, 0], 1)
    return mean, moments[1:, 1:] - moments[0, 0] * np.outer(mean, mean)


def fit_quality_model(
    features: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    pooling: float = POOLING,
    shrinkage: float = SHRINKAGE,
) -> QualityModel:
    """Fit the model on all ``extract_quality_features`` rows labelled 0 or 1 in ``labels``, without sampling.

    Each class covariance is shrunk towards the pooled covariance by ``pooling``, then towards the overall
    variances by ``shrinkage``, or more if the class has few examples. Null ids and other label values are
    ignored, labels are deduplicated, and a document with both labels counts in both classes.
    If either class has no examples, all documents get the same score: the smoothed prior of label 1.
    """
    valid_labels = (
        labels.select(doc_id(), col(label_col).cast("int").alias("label"))
        .filter("label IN (0, 1)")
        .distinct()
    )
    moments = _compute_class_moments(
        lookup(features.select("doc_id", "features"), valid_labels, ["doc_id"], "inner")
    )
    class_counts = moments[:, 0, 0]
    priors = (class_counts + 1) / (class_counts.sum() + 2)
    if not class_counts.all():
        return QualityModel(
            *(
                ClassDensity.of(np.zeros(N_FEATURES), np.eye(N_FEATURES), prior)
                for prior in priors
            )
        )

    means, scatters = zip(*map(_mean_and_scatter, moments))
    pooled_cov = sum(scatters) / class_counts.sum()
    variances = np.diag(
        np.diag(_mean_and_scatter(moments.sum(axis=0))[1]) / class_counts.sum() + 1e-4
    )
    densities = []
    for mean, scatter, count, prior in zip(means, scatters, class_counts, priors):
        blended_cov = (1 - pooling) * scatter / count + pooling * pooled_cov
        weight = max(shrinkage, 1 / count)
        densities.append(
            ClassDensity.of(
                mean, (1 - weight) * blended_cov + weight * variances, prior
            )
        )
    return QualityModel(*densities)
