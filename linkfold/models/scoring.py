"""Logistic regression over numeric features that may have missing values."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr


@dataclass(frozen=True)
class Scorer:
    """A fitted model: an intercept and a weight per SQL term, evaluated as a single expression."""

    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def fit(
        cls, examples: DataFrame, features: Sequence[str], label_col: str
    ) -> Scorer:
        """Fit a binary classifier on SQL expressions. Scores are constant if a class is absent."""
        num_rows, num_positives = examples.selectExpr(
            "count(*)", f"count_if({label_col})"
        ).first()
        if num_positives in (0, num_rows):
            return cls(
                math.log((num_positives + 1) / (num_rows - num_positives + 1)), {}
            )
        terms = [
            term
            for feature in features
            for term in _value_and_missing_indicator(feature)
        ]
        training = examples.select(
            array_to_vector(array(*map(expr, terms))).alias("features"),
            col(label_col).cast("double").alias("label"),
        )
        model = LogisticRegression(regParam=1 / num_rows, maxIter=50, tol=1e-5).fit(
            training
        )
        return cls(model.intercept, dict(zip(terms, map(float, model.coefficients))))

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``score``, the predicted probability that the label is true."""
        weighted_terms = (
            f"{weight!r}D * {term}" for term, weight in self.weights.items()
        )
        log_odds = " + ".join([f"{self.intercept!r}D", *weighted_terms])
        return df.withColumn("score", expr(f"1 / (1 + exp(-({log_odds})))"))


def _value_and_missing_indicator(feature: str) -> tuple[str, str]:
    """Return the zero-imputed feature and a missing indicator, so missingness gets its own weight."""
    is_finite = f"abs(double({feature})) < double('inf')"
    return f"IF({is_finite}, double({feature}), 0D)", f"IF({is_finite}, 0D, 1D)"
