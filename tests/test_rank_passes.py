from unittest.mock import Mock

from linkfold import Graph
from linkfold.operators import centrality
from tests import graphs
from tests.test_centrality import assert_matches_exact_solution


def test_small_components_avoid_per_iteration_shuffle(edge_table, monkeypatch):
    monkeypatch.setattr(centrality, "_advance", Mock(side_effect=AssertionError))
    edges = graphs.mixed_graph_edges()
    result = centrality.page_rank(Graph(edge_table(edges)), 0.95, 1e-6)
    assert_matches_exact_solution(result, edges, 0.95, 1e-6)
