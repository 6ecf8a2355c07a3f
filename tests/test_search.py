from linkfold.operators import distances
from linkfold.operators.graph import Graph
from tests import graphs
from tests.graphs import rows_by_key


def test_finalized_nodes_are_pruned_from_later_iterations(
    spark, edge_table, monkeypatch
):
    original_advance = distances._advance
    state_counts = []

    def advance_spy(state_df, *args, **kwargs):
        state_counts.append(state_df.count())
        return original_advance(state_df, *args, **kwargs)

    monkeypatch.setattr(distances, "_advance", advance_spy)
    links_df = edge_table(graphs.star(0, range(100, 600)) + graphs.path(range(30)))
    search = distances.Search(links_df, spark.range(1).toDF("node"))
    expected = {node: (node, 0) for node in range(30)} | dict.fromkeys(
        range(100, 600), (1, 0)
    )
    assert rows_by_key(search.reached) == expected
    assert max(state_counts[2:]) < 60


def test_only_links_beyond_initial_bfs_levels_are_rewired(edge_table, monkeypatch):
    original_advance = distances._advance
    state_counts = []

    def advance_spy(state_df, *args, **kwargs):
        state_counts.append(state_df.count())
        return original_advance(state_df, *args, **kwargs)

    monkeypatch.setattr(distances, "_advance", advance_spy)
    edges = graphs.star(3, range(100, 200)) + graphs.path(range(12))
    tree_df = distances.shortest_path_tree(Graph(edge_table(edges)))
    expected = {node: (0, node, node - 1) for node in range(1, 12)} | {0: (0, 0, None)}
    assert rows_by_key(tree_df) == expected | dict.fromkeys(range(100, 200), (0, 4, 3))
    assert max(state_counts) < 12
