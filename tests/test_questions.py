from linkfold.operators import distances, questions, trees
from linkfold.operators.contraction import Contraction
from linkfold.operators.graph import Graph
from tests import graphs
from tests.graphs import rows_by_key


def test_paths_in_shallow_graph_skip_rewiring_search(edge_table, monkeypatch):
    monkeypatch.delattr(distances, "Search")
    graph = Graph(edge_table(graphs.star(5, range(10, 30)) + graphs.ring([0, 2, 5, 1])))
    pairs_df = edge_table(
        [(10, 11, 1), (2, 12, 2), (12, 12, 3), (12, 99, 4)], "number int"
    )
    paths_df = questions.connecting_paths(graph, pairs_df, "number").select(
        "number", "path"
    )
    assert rows_by_key(paths_df) == {1: [10, 5, 11], 2: [2, 0, 1, 5, 12], 3: [12]}


def test_paths_do_not_compute_labels_or_leaf_ancestors(edge_table, monkeypatch):
    original_forest, tree_sizes = trees.Forest, []

    def forest_spy(tree_df):
        tree_sizes.append(tree_df.count())
        return original_forest(tree_df)

    def reference_path(src, dst):
        if src == dst:
            return [src]
        return (
            [src, *reference_path(parents[src], dst)]
            if src > dst
            else reference_path(dst, src)[::-1]
        )

    monkeypatch.setattr(trees, "Forest", forest_spy)
    monkeypatch.delattr(Contraction, "final_labels")
    parents = {1: 0, 2: 0, 3: 1, 4: 1, 5: 3, 6: 5, 7: 2} | dict.fromkeys(
        range(8, 200), 6
    )
    pairs = [(src, dst, 10 * src + dst) for src in range(10) for dst in range(10)] + [
        (9, 7, None)
    ]
    graph = Graph(edge_table(list(parents.items())))
    pairs_df = edge_table(pairs, "number int")
    paths_df = questions.connecting_paths(graph, pairs_df, "number").select(
        "number", "path"
    )
    assert rows_by_key(paths_df) == {
        pair_id: reference_path(src, dst) for src, dst, pair_id in pairs
    }
    assert tree_sizes == [5]
