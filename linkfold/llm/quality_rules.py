"""Document quality filtering with interpretable rules learned from labeled examples.

Text counts and rule evaluation use only built-in Spark functions and require no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from linkfold.llm.corpus import (
    bounded_sample,
    quality_labels,
    unused_column_name,
    text_or_empty,
    with_struct_fields,
)
from linkfold.llm.decision_lists import Rule, learn_decision_list, first_matching_rule
from linkfold.llm.text_statistics import text_counts, text_statistics

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = 10_000
) -> list[Rule]:
    """Learn an ordered list of rules that reject documents like those labeled ``quality`` = 0.

    The rules are fitted on the statistics of at most ``max_examples`` labeled documents. Null and
    conflicting labels are ignored. Returns an empty list unless both classes have examples.
    """
    sampled_labels = broadcast(bounded_sample(quality_labels(labels), max_examples))
    statistics = text_statistics(col("counts"))
    rows = (
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .withColumn("counts", text_counts(text_or_empty()))
        .select(
            "doc_id", "good", *(value.alias(name) for name, value in statistics.items())
        )
        .orderBy(xxhash64("doc_id", *statistics))
        .take(max_examples)
    )
    features = {name: np.array([row[name] for row in rows]) for name in statistics}
    return learn_decision_list(features, np.array([not row.good for row in rows], bool))


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule],
    min_words: int = MIN_WORDS,
    max_repeat_percent: int = MAX_REPEAT_PERCENT,
) -> DataFrame:
    """Add the ``text_counts`` fields, ``base_failed``, ``rejected_by`` and ``kept`` as columns.

    ``base_failed`` flags texts that are too short or too repetitive, regardless of ``rules``.
    ``rejected_by`` is the first matching rule, or null. A document that passes both checks is kept.
    A null or empty text has no words and fails. Each row is evaluated independently on its full
    text, so null and duplicate ids do not affect the result.
    """
    counts_col = unused_column_name(docs)
    decision_columns = _quality_decision_columns(
        col(counts_col), rules, min_words, max_repeat_percent
    )
    docs_with_counts = docs.withColumn(counts_col, text_counts(text_or_empty()))
    return (
        with_struct_fields(docs_with_counts, col(counts_col))
        .withColumns(decision_columns)
        .drop(counts_col)
    )


def filter_quality(
    docs: DataFrame,
    rules: Sequence[Rule],
    min_words: int = MIN_WORDS,
    max_repeat_percent: int = MAX_REPEAT_PERCENT,
) -> DataFrame:
    """Return the rows that ``evaluate_quality`` marks as kept, with their columns unchanged."""
    counts_col = unused_column_name(docs)
    is_kept = _quality_decision_columns(
        col(counts_col), rules, min_words, max_repeat_percent
    )["kept"]
    return (
        docs.withColumn(counts_col, text_counts(text_or_empty()))
        .filter(is_kept)
        .drop(counts_col)
    )


def _quality_decision_columns(
    counts: Column, rules: Sequence[Rule], min_words: int, max_repeat_percent: int
) -> dict[str, Column]:
    n_words = counts["n_words"]
    n_repeat_words = counts["n_repeat_words"]
    base_failed = (n_words < min_words) | (
        100 * n_repeat_words > max_repeat_percent * n_words
    )
    matched_rule = first_matching_rule(rules, text_statistics(counts))
    return {
        "base_failed": base_failed,
        "kept": ~base_failed & matched_rule.isNull(),
        "rejected_by": matched_rule,
    }
