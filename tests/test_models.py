import random
from datetime import datetime

import pandas as pd
import pytest
from pyspark.sql.functions import col, to_date, when

from linkfold.models.flags import score_nodes
from linkfold.models.links import train_matcher
from linkfold.models.scoring import Scorer
from linkfold.queries.inputs import read_main_graph
from linkfold.queries.models import (
    HOLDOUT_START,
    component_anomaly_ranking,
    learned_link_components,
    node_flag_model,
)
from linkfold.sources.tables import read_table, create_local_table
from tests import graphs
from tests.graphs import rows_by_key

pytestmark = pytest.mark.concurrent


def compute_auc(scores_and_labels):
    """Return the ROC AUC of (score, label) pairs, giving tied scores half credit."""
    pdf = pd.DataFrame(scores_and_labels, columns=["score", "truth"])
    num_positives = pdf.truth.sum()
    u_statistic = (
        pdf.score.rank()[pdf.truth].sum() - num_positives * (num_positives + 1) / 2
    )
    return u_statistic / (num_positives * (len(pdf) - num_positives))


def flip_holdout_labels(df, label_col, timestamp_col):
    is_train = to_date(timestamp_col) < HOLDOUT_START
    return df.withColumn(
        label_col, when(is_train, col(label_col)).otherwise(~col(label_col))
    )


def test_matcher_meets_holdout_auc_and_labels_accepted_links(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    candidates = read_table(spark, data_dir, "candidate_links").collect()
    predictions = rows_by_key(learned_link_components(spark, data_dir))
    holdout = [
        c
        for c in candidates
        if c.is_match is not None and c.proposed_at.date() >= HOLDOUT_START
    ]
    assert (
        compute_auc([(predictions[c.candidate_id][0], c.is_match) for c in holdout])
        >= 0.89
    )

    labels = graphs.labels(
        (c.src, c.dst) for c in candidates if predictions[c.candidate_id][1]
    )
    assert len(predictions) == len(candidates)
    for c in candidates:
        score, accepted, *components = predictions[c.candidate_id]
        assert 0 <= score <= 1 and accepted == (
            score >= 0.5 and None not in (c.src, c.dst)
        )
        assert components == [labels.get(c.src, c.src), labels.get(c.dst, c.dst)]


def test_holdout_labels_do_not_leak_into_matcher(spark, data_root):
    candidates_df = read_table(spark, data_root / "sf0.001", "candidate_links")
    flipped_df = flip_holdout_labels(candidates_df, "is_match", "proposed_at")
    assert train_matcher(flipped_df, HOLDOUT_START) == train_matcher(
        candidates_df, HOLDOUT_START
    )


def test_flag_model_meets_holdout_auc_without_label_leakage(spark, data_root):
    graph = read_main_graph(spark, data_root / "sf0.01")
    nodes_df = read_table(spark, data_root / "sf0.01", "graph_nodes")
    predictions = rows_by_key(node_flag_model(spark, data_root / "sf0.01"))
    nodes = nodes_df.collect()
    labels = graphs.labels(graph.edges.select("src", "dst").collect())
    assert {node: row[0] for node, row in predictions.items()} == {
        n.node: labels.get(n.node, n.node) for n in nodes
    }

    labeled = [n for n in nodes if n.flagged is not None]
    holdout = [
        n
        for n in labeled
        if n.reviewed_at is None or n.reviewed_at.date() >= HOLDOUT_START
    ]
    assert compute_auc([(predictions[n.node][1], n.flagged) for n in holdout]) >= 0.78

    predictions_after_flip = rows_by_key(
        score_nodes(
            graph,
            flip_holdout_labels(nodes_df, "flagged", "reviewed_at"),
            HOLDOUT_START,
        )
    )
    assert [predictions_after_flip[node][1] for node in predictions] == pytest.approx(
        [score for _, score in predictions.values()]
    )


@pytest.mark.parametrize("verdicts", [[], [True, True], [True, False, False, True]])
def test_scorer_scores_every_row_with_minimal_training_data(spark, verdicts):
    train_df = create_local_table(
        spark, [(float(v), v) for v in verdicts], "x double, verdict boolean"
    )
    test_df = create_local_table(
        spark, [(None,), (float("nan"),), (float("-inf"),), (1e300,)], "x double"
    )
    scores = [
        row.score
        for row in Scorer.fit(train_df, ["x"], "verdict").score(test_df).collect()
    ]
    assert len(scores) == 4 and all(0 <= score <= 1 for score in scores)


def test_injected_anomalies_rank_highest(spark, edge_table, data_folder):
    rng, rows = random.Random(8), []

    def add_component(edges, weight):
        rows.extend(
            (a, b, weight, datetime(2025, 3, rng.randint(1, 28))) for a, b in edges
        )

    for start in range(0, 2000, 10):
        add_component(graphs.path(range(start, start + rng.randint(4, 7))), 0.8)
    add_component(graphs.path(range(5000, 5005)), 0.05)
    add_component([(a, b) for a in range(6000, 6006) for b in range(6000, a)], 0.8)
    add_component(graphs.star(7000, range(7001, 7300)), 0.8)
    nodes_df = spark.range(8000).selectExpr("id AS node", "false AS flagged")
    edges_df = edge_table(rows, "weight double, seen_at timestamp_ntz")

    data_dir = data_folder(graph_edges=edges_df, graph_nodes=nodes_df)
    ranking = (
        component_anomaly_ranking(spark, data_dir).orderBy("anomaly_rank").collect()
    )
    assert [row.anomaly_rank for row in ranking] == list(range(1, 204))
    top_reasons = {row.component_id: row.main_reason for row in ranking[:3]}
    assert top_reasons.keys() == {5000, 6000, 7000}
    assert (top_reasons[5000], top_reasons[6000]) == ("mean_strength", "cycle_share")
