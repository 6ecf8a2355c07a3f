import numpy as np
import pytest

from linkfold import Graph
from linkfold.operators.centrality import page_rank
from linkfold.queries.inputs import read_main_edges
from linkfold.queries.structure import member_centrality
from tests import graphs
from tests.graphs import rows_by_key
from tests.sandbox import parametrize_limits

pytestmark = pytest.mark.concurrent


def assert_matches_exact_solution(scores_df, edges, damping=0.85, tolerance=1e-3):
    adjacency = graphs.neighbors(edges)
    labels_with_sizes = graphs.labels_with_sizes(edges)
    node_index = {node: index for index, node in enumerate(adjacency)}
    coefficients = np.eye(len(adjacency))
    for node, neighbors in adjacency.items():
        for neighbor in neighbors or [node]:
            coefficients[node_index[neighbor], node_index[node]] -= damping / max(
                1, len(neighbors)
            )
    exact_scores = np.linalg.solve(
        coefficients, [(1 - damping) / labels_with_sizes[node][1] for node in adjacency]
    )
    assert rows_by_key(scores_df) == {
        node: (labels_with_sizes[node][0], pytest.approx(score, rel=tolerance))
        for node, score in zip(adjacency, exact_scores)
    }


@parametrize_limits
def test_page_rank_matches_exact_solution(edge_table, limits):
    edges = graphs.mixed_graph_edges()
    assert_matches_exact_solution(page_rank(Graph(edge_table(edges))), edges)


@pytest.mark.parametrize("damping, tolerance", [(0.85, 1e-3), (0.5, 1e-6), (0, 1e-3)])
def test_page_rank_meets_tolerance_on_star_with_attached_path(
    edge_table, damping, tolerance
):
    edges = graphs.star(0, range(1, 1_000)) + graphs.path(range(999, 1_040))
    scores_df = page_rank(Graph(edge_table(edges)), damping, tolerance)
    assert_matches_exact_solution(scores_df, edges, damping, tolerance)


@pytest.mark.parametrize(
    "edges, scores",
    [([], {}), ([(1, 1), (None, 2), (None, None)], {1: (1, 1), 2: (2, 1)})],
)
def test_isolated_nodes_score_one(edge_table, edges, scores):
    assert rows_by_key(page_rank(Graph(edge_table(edges)))) == scores


@pytest.mark.parametrize(
    "options", [{"damping": 1}, {"damping": -0.1}, {"tolerance": 0}]
)
def test_rejects_invalid_damping_or_tolerance(edge_table, options):
    with pytest.raises(ValueError):
        page_rank(Graph(edge_table([(1, 2)])), **options)


def test_member_centrality_matches_exact_solution_on_main_graph(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    edges = read_main_edges(spark, data_dir).select("src", "dst").collect()
    scores_df = member_centrality(spark, data_dir)
    assert scores_df.dtypes == [
        ("node", "bigint"),
        ("component_id", "bigint"),
        ("score", "double"),
    ]
    assert_matches_exact_solution(scores_df, edges)
