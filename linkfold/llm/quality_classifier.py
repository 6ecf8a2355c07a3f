"""Score document quality with regularized quadratic discriminant analysis of text statistics.

Each class is a Gaussian over log-scaled lengths and the log-odds of proportions. As in Friedman,
"Regularized Discriminant Analysis" (1989), its covariance is shrunk toward the pooled covariance
and toward a diagonal. Spark aggregates the moments of all labeled documents, and the Cholesky
factors are inlined into a native column expression, so scoring needs no Python UDF or shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    exp,
    lit,
    log,
    log1p,
)

from linkfold.llm.corpus import quality_labels, unused_column_name, text_or_empty
from linkfold.llm.text_statistics import text_counts, text_ratios, text_statistics
from linkfold.plans.joins import lookup

# Prevents a feature with zero training variance from dominating the score.
_VARIANCE_FLOOR = 1e-3


@dataclass(frozen=True)
class ClassDensity:
    """A class's prior-weighted Gaussian density, parameterized by the inverse Cholesky factor."""

    mean: np.ndarray
    whitening: np.ndarray
    log_scale: float

    @classmethod
    def of(cls, prior: float, mean: np.ndarray, covariance: np.ndarray) -> ClassDensity:
        factor = np.linalg.cholesky(covariance)
        log_scale = np.log(prior) - np.log(factor.diagonal()).sum()
        return cls(mean, np.linalg.inv(factor), float(log_scale))

    def log_density(self, features: Column) -> Column:
        centered = [features[i] - value for i, value in enumerate(self.mean.tolist())]
        whitened = [
            sum(weight * value for weight, value in zip(row[: i + 1], centered))
            for i, row in enumerate(self.whitening.tolist())
        ]
        return self.log_scale - sum(value**2 for value in whitened) / 2


@dataclass(frozen=True)
class QualityClassifier:
    """A binary quality classifier with one density per class.

    If a class was missing from the training data, both are None and every score is ``base_rate``.
    """

    base_rate: float
    good: ClassDensity | None = None
    bad: ClassDensity | None = None

    def score(self, features_df: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add ``score`` (probability of label 1) and ``predicted`` (1 if score >= threshold)."""
        score = lit(self.base_rate)
        if self.good and self.bad:
            features = col("features")
            log_odds = self.good.log_density(features) - self.bad.log_density(features)
            score = 1 / (1 + exp(-log_odds))
        predicted = (col("score") >= threshold).cast("int")
        return features_df.withColumn("score", score).withColumn("predicted", predicted)


def with_quality_features(docs: DataFrame) -> DataFrame:
    """Add a ``features`` column computed solely from each row's full text.

    Null text is treated as empty. Proportions are smoothed, so all features are always finite.
    """
    counts_col = unused_column_name(docs)
    statistics = text_statistics(col(counts_col))
    features = [log1p(statistics["n_words"]), log1p(statistics["word_length"])]
    for numerator, denominator in text_ratios(col(counts_col)).values():
        smoothing = 0.5 + denominator / 100
        features.append(
            log((numerator + smoothing) / (denominator - numerator + smoothing))
        )
    counts_df = docs.withColumn(counts_col, text_counts(text_or_empty()))
    return counts_df.withColumn("features", array(*features)).drop(counts_col)


def fit_quality_classifier(
    features_df: DataFrame,
    labels: DataFrame,
    pooling: float = 0.05,
    shrinkage: float = 0.05,
) -> QualityClassifier:
    """Fit on every row of ``features_df`` that has a ``quality`` label; duplicate rows add weight.

    ``pooling`` is the weight of the covariance pooled over both classes, and ``shrinkage`` is the
    weight of its diagonal. Null IDs and null or conflicting labels are ignored.
    """
    valid_labels = quality_labels(labels)
    examples = lookup(
        features_df.select("doc_id", "features"),
        valid_labels,
        "doc_id",
        "good",
        how="inner",
    )
    num_features = len(text_statistics(lit(None)))
    features = [col("features")[i] for i in range(num_features)]
    covariances = [
        covar_pop(a, b) for a, b in combinations_with_replacement(features, 2)
    ]
    class_moments = (
        examples.groupBy("good")
        .agg(
            count("*").alias("rows"),
            array(*map(avg, features)).alias("mean"),
            array(*covariances).alias("triangle"),
        )
        .collect()
    )
    return _classifier_from_moments(class_moments, pooling, shrinkage)


def _classifier_from_moments(
    class_moments: Sequence[Row], pooling: float, shrinkage: float
) -> QualityClassifier:
    total = sum(moments.rows for moments in class_moments)
    base_rate = (sum(moments.rows for moments in class_moments if moments.good) + 1) / (
        total + 2
    )
    if len(class_moments) < 2:
        return QualityClassifier(base_rate)

    pooled_cov = sum(
        moments.rows / total * _covariance(moments) for moments in class_moments
    )
    ridge = np.diag(shrinkage * pooled_cov.diagonal() + _VARIANCE_FLOOR)
    densities = {}
    for moments in class_moments:
        blended_cov = (1 - pooling) * _covariance(moments) + pooling * pooled_cov
        densities[moments.good] = ClassDensity.of(
            moments.rows / total,
            np.array(moments.mean),
            (1 - shrinkage) * blended_cov + ridge,
        )
    return QualityClassifier(base_rate, densities[True], densities[False])


def _covariance(moments: Row) -> np.ndarray:
    upper = np.zeros((len(moments.mean),) * 2)
    upper[np.triu_indices_from(upper)] = moments.triangle
    return upper + np.triu(upper, 1).T
