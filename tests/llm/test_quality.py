from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from linkfold.llm import queries
from linkfold.llm.decision_lists import Condition, Rule, learn_decision_list
from linkfold.llm.quality_classifier import (
    fit_quality_classifier,
    with_quality_features,
)
from linkfold.llm.quality_rules import (
    filter_quality,
    evaluate_quality,
    learn_quality_rules,
)
from linkfold.sources.tables import read_table, create_local_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    numbered,
    random_text,
    assert_same_rows,
    split_words,
    read_table_rows,
    with_clashing_columns,
)

pytestmark = pytest.mark.concurrent

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    num_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        num_dup_lines,
        len(repeated_positions),
        base_failed,
    )


def labels(spark, rows):
    return create_local_table(spark, rows, "doc_id long, quality int")


def test_counts_match_reference_on_long_and_edge_case_texts(spark):
    texts = [*EDGE_CASE_TEXTS, "a\n \n \na\na \n<b>|&\na", random_text(60_000, 1, 60)]
    texts += [random_text(size, size, 6) for size in (3, 4, 20, 49, 50, 90)]
    rows = [
        *numbered(texts),
        (None, random_text(70, 2)),
        (1, "same id"),
        (1, "same id"),
    ]
    evaluated_df = evaluate_quality(with_clashing_columns(documents(spark, rows)), [])
    expected = [(doc_id, *reference_counts(text), "mine") for doc_id, text in rows]
    assert_same_rows(
        evaluated_df.select("doc_id", *COUNT_COLUMNS, "_result").collect(), expected
    )


def test_reports_first_matching_rule_and_filter_preserves_columns(spark):
    symbol_rule = Rule(
        (Condition("symbol_share", True, 0.2), Condition("n_words", False, 100))
    )
    length_rule = Rule((Condition("n_words", True, 55),))
    texts = [
        random_text(52, 1),
        random_text(60, 2),
        random_text(60, 3).replace(" ", "### "),
        "short",
    ]
    docs_df = with_clashing_columns(documents(spark, numbered(texts)))
    evaluated_df = evaluate_quality(docs_df, [symbol_rule, length_rule])
    expected = [
        (0, True, None),
        (1, False, str(length_rule)),
        (2, False, str(symbol_rule)),
        (3, False, None),
    ]
    assert_same_rows(
        evaluated_df.select("doc_id", "kept", "rejected_by").collect(), expected
    )

    filtered_df = filter_quality(docs_df, [symbol_rule, length_rule])
    assert filtered_df.collect() == docs_df.filter("doc_id = 0").collect()
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))


def test_sequential_covering_recovers_conjunctions_from_noisy_labels():
    rng = np.random.default_rng(0)
    features = dict(zip("xyz", rng.random((3, 6_000))))
    true_labels = (features["x"] > 0.7) & (features["y"] <= 0.4) | (features["z"] > 0.9)
    noisy_labels = true_labels ^ (rng.random(6_000) < 0.03)
    rules = learn_decision_list(
        {name: values[:3_000] for name, values in features.items()},
        noisy_labels[:3_000],
    )
    predictions = np.any([rule.holds(features) for rule in rules], axis=0)
    assert (predictions == true_labels)[3_000:].mean() > 0.98
    assert sum(len(rule.conditions) for rule in rules) < 25


@pytest.mark.parametrize("target", [[], [True] * 6, [False] * 6, [True, False] * 3])
def test_learns_no_rules_from_constant_feature(target):
    assert (
        learn_decision_list({"x": np.ones(len(target))}, np.array(target, bool)) == []
    )


def test_rules_generalize_to_held_out_documents(spark, data_root):
    docs_df, labels_df = (
        read_table(spark, data_root / "sf0.01", name)
        for name in ("documents", "labels")
    )
    rules = learn_quality_rules(
        docs_df, labels_df.filter("doc_id % 3 > 0"), max_examples=250
    )
    held_out_df = evaluate_quality(docs_df, rules).join(
        labels_df.filter("doc_id % 3 = 0"), "doc_id"
    )
    assert (
        held_out_df.selectExpr("avg(int(isnull(rejected_by) = (quality = 1)))").first()[
            0
        ]
        >= 0.97
    )


def test_quality_verdicts_query_matches_reference_counts_and_labels(spark, data_root):
    data_dir = data_root / "sf0.01"
    result = {
        row.doc_id: row
        for row in queries.quality_verdicts(spark, str(data_dir)).collect()
    }
    expected = {
        doc["doc_id"]: reference_counts(doc["text"])
        for doc in read_table_rows(data_dir, "documents")
    }
    assert {doc_id: row[1:7] for doc_id, row in result.items()} == expected
    assert all(
        row.kept == (not row.base_failed and not row.rejected_by)
        for row in result.values()
    )
    label_rows = read_table_rows(data_dir, "labels")
    is_correct = [
        (not result[row["doc_id"]].rejected_by) == row["quality"] for row in label_rows
    ]
    assert np.mean(is_correct) >= 0.98


def test_quality_scores_query_predicts_held_out_labels(spark, data_root):
    data_dir = data_root / "sf0.01"
    label_by_id = {
        row["doc_id"]: row["quality"] for row in read_table_rows(data_dir, "labels")
    }
    rows = queries.quality_scores(spark, str(data_dir)).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    is_correct = [
        row.predicted == label_by_id[row.doc_id]
        for row in rows
        if row.held_out and row[0] in label_by_id
    ]
    assert len(is_correct) > 50 and np.mean(is_correct) >= 0.97


def test_scores_are_gaussian_posteriors(spark):
    rng = np.random.default_rng(1)
    samples_by_class = [
        rng.normal(0.3 * k, 1, (size, 8)) @ (np.eye(8) + 0.2 * k)
        for k, size in numbered([40, 80])
    ]
    all_samples = np.vstack(samples_by_class)
    features_df = create_local_table(
        spark, numbered(all_samples.tolist()), "doc_id long, features array<double>"
    )
    model = fit_quality_classifier(
        features_df, labels(spark, numbered([0] * 40 + [1] * 80)), 0.5, 0.2
    )

    class_covs = [np.cov(samples.T, bias=True) for samples in samples_by_class]
    pooled_cov = (class_covs[0] + 2 * class_covs[1]) / 3
    densities = []
    for samples, cov in zip(samples_by_class, class_covs):
        cov = 0.8 * (cov + pooled_cov) / 2 + np.diag(0.2 * pooled_cov.diagonal() + 1e-3)
        centered = all_samples - samples.mean(axis=0)
        mahalanobis_sq = np.sum(centered * np.linalg.solve(cov, centered.T).T, axis=1)
        densities.append(
            len(samples) * np.exp(-mahalanobis_sq / 2) / np.sqrt(np.linalg.det(cov))
        )
    scores = [row.score for row in model.score(features_df).orderBy("doc_id").collect()]
    assert scores == pytest.approx(densities[1] / sum(densities))


def test_handles_edge_case_rows_and_labels(spark):
    rows = [
        *numbered([*EDGE_CASE_TEXTS, random_text(80, 1), random_text(90, 2)]),
        (None, "no id"),
        (4, "one"),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    labels_df = labels(
        spark,
        [
            (0, 0),
            (7, 0),
            (9, 1),
            (10, 1),
            (10, 1),
            (4, 0),
            (4, 1),
            (5, None),
            (None, 1),
        ],
    )
    features_df = with_quality_features(docs_df)
    scores = dict(
        fit_quality_classifier(features_df, labels_df)
        .score(features_df)["doc_id", "score"]
        .collect()
    )
    assert (
        all(0 <= score <= 1 for score in scores.values())
        and scores[9] > 0.5 > scores[0]
    )
    filtered_df = filter_quality(docs_df, learn_quality_rules(docs_df, labels_df))
    assert sorted(row.doc_id for row in filtered_df.collect()) == [9, 10]


def test_empty_tables(spark):
    empty_docs_df = documents(spark, [])
    empty_labels_df = labels(spark, [])
    assert learn_quality_rules(empty_docs_df, empty_labels_df) == []
    assert evaluate_quality(empty_docs_df, []).collect() == []
    features_df = with_quality_features(documents(spark, [(1, "text")]))
    scored_df = fit_quality_classifier(features_df, empty_labels_df).score(features_df)
    assert scored_df.select(col("score"), "predicted").collect() == [(0.5, 1)]
