from linkfold import connected_components
from linkfold.operators import regrouping
from tests import graphs
from tests.graphs import rows_by_key


def reference_history(edges):
    links, history = graphs.links(edges), []
    while not history or history[-1] != (0, 0):
        neighborhoods = [
            {node, *neighbors} for node, neighbors in graphs.neighbors(links).items()
        ]
        prev_links, links = links, graphs.links(
            (min(nodes), n) for nodes in neighborhoods for n in nodes
        )
        history.append((2 * len(links - prev_links), 2 * len(prev_links - links)))
    return history


def test_converged_stars_are_pruned_from_later_iterations(edge_table, monkeypatch):
    original_transition = regrouping._transition
    link_counts = []

    def transition_spy(links_df, *args, **kwargs):
        link_counts.append(links_df.count())
        return original_transition(links_df, *args, **kwargs)

    monkeypatch.setattr(regrouping, "_transition", transition_spy)
    edges = graphs.star(700, range(200, 600)) + graphs.path(
        [1, 9, 2, 8, 3, 7, 4, 6, 5, 0]
    )
    run = connected_components(edge_table(edges), method="regrouping")
    assert [(s.added_edges, s.removed_edges) for s in run.history] == reference_history(
        edges
    )
    assert rows_by_key(run.labels) == graphs.labels(edges)
    assert max(link_counts[2:]) < 50
