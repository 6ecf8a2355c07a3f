from linkfold.operators import distances
from linkfold.operators.graph import Graph
from linkfold.sources.tables import create_local_table
from tests import graphs
from tests.graphs import rows_by_key


def test_distant_nodes_get_smallest_source_via_unexplored_links(
    spark, edge_table, monkeypatch
):
    original_search = distances.Search
    link_counts = []

    def search_spy(links_df, *args, **kwargs):
        link_counts.append(links_df.count())
        return original_search(links_df, *args, **kwargs)

    monkeypatch.setattr(distances, "Search", search_spy)
    # Put the smaller source id at the end of the path that has the larger node ids.
    path_nodes = [2, *range(10, 21), 1]
    marked_df = create_local_table(spark, [(1,), (2,), (2,), (None,)], "node bigint")
    result_df = distances.nearest_marked(
        Graph(edge_table(graphs.path(path_nodes))), marked_df
    )
    assert rows_by_key(result_df) == {
        n: (2, i) if i < 6 else (1, 12 - i) for i, n in enumerate(path_nodes)
    }
    assert link_counts == [4]


def test_distant_node_search_skips_components_without_source(
    spark, edge_table, monkeypatch
):
    original_advance = distances._advance
    state_counts = []

    def advance_spy(state_df, *args, **kwargs):
        state_counts.append(state_df.count())
        return original_advance(state_df, *args, **kwargs)

    monkeypatch.setattr(distances, "_advance", advance_spy)
    clique = [(a, b) for a in range(100, 110) for b in range(100, a)]
    graph = Graph(edge_table(graphs.path(range(10)) + clique))
    actual = rows_by_key(distances.nearest_marked(graph, spark.range(1).toDF("node")))
    assert actual == {n: (0, n) for n in range(10)} | dict.fromkeys(
        range(100, 110), (None, None)
    )
    assert max(state_counts) < 10
