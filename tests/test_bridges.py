from itertools import combinations

from linkfold.operators import cuts
from linkfold.operators.graph import Graph
from tests import graphs
from tests.graphs import rows_by_key


def test_two_edge_connected_components_are_labeled_from_tree_edges_only(
    edge_table, monkeypatch
):
    original_label_nodes = cuts.label_nodes
    edge_counts = []

    def label_nodes_spy(edges_df):
        edge_counts.append(edges_df.count())
        return original_label_nodes(edges_df)

    monkeypatch.setattr(cuts, "label_nodes", label_nodes_spy)
    monkeypatch.delattr(cuts.Forest, "with_meeting_depth")
    non_bridge_edges = [
        *combinations(range(8), 2),
        *graphs.ring(range(10, 14)),
        (20, 20),
        (21, None),
    ]
    analysis = cuts.CutAnalysis(
        Graph(edge_table([*non_bridge_edges, (7, 10), (12, 20)]))
    )
    assert rows_by_key(analysis.label_without_bridges()) == graphs.labels_with_sizes(
        non_bridge_edges
    )
    assert rows_by_key(analysis.bridges(), 2) == {
        (7, 10): (0, 8, 5),
        (12, 20): (0, 12, 1),
    }
    assert edge_counts == [14]
