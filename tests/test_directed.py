from unittest.mock import Mock

from linkfold.operators import directed
from tests import graphs
from tests.graphs import rows_by_key


def test_small_components_are_labeled_without_distributed_pass(edge_table, monkeypatch):
    monkeypatch.setattr(directed, "_landmarks", Mock(side_effect=AssertionError))
    edges = [
        edge
        for start in range(0, 400, 10)
        for edge in graphs.ring(range(start, start + 10))
    ]
    edges += [(start + 3, start + 15) for start in range(0, 400, 20)]
    actual = rows_by_key(directed.label_strong_components(edge_table(edges)))
    assert actual == {node: (node - node % 10, 10) for node in range(400)}
