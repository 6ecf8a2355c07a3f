import pytest

from linkfold import connected_components
from linkfold.operators.components import convergence_trace
from linkfold.queries.labeling import label_settling_trace
from tests import graphs
from tests.graphs import rows_by_key
from tests.sandbox import LIMIT_PROFILES

pytestmark = pytest.mark.concurrent


def test_trace_matches_default_run_at_each_iteration_limit(edge_table):
    edges_df = edge_table(graphs.mixed_graph_edges())
    run = convergence_trace(edges_df)
    assert run.converged and run.history == connected_components(edges_df).history
    label_history = rows_by_key(run.table.select("node", "labels"))
    for max_iterations in range(run.iterations + 1):
        capped_labels = rows_by_key(
            connected_components(edges_df, max_iterations).labels
        )
        assert capped_labels == {
            node: labels[max_iterations] for node, labels in label_history.items()
        }


def test_labels_decrease_within_component_regardless_of_partitioning(
    edge_table, configure
):
    edges = graphs.mixed_graph_edges(2)
    neighbors = graphs.neighbors(edges)
    final_labels = graphs.labels(edges)
    trace = rows_by_key(convergence_trace(edge_table(edges)).table)
    assert trace.keys() == final_labels.keys()
    for node, (component, iterations, labels, settled_at) in trace.items():
        assert (
            labels[0] == min(neighbors[node] | {node})
            and labels[-1] == component == final_labels[node]
        )
        assert labels == sorted(labels, reverse=True) and len(labels) == iterations + 1
        assert {final_labels[label] for label in labels} == {component}
        assert settled_at == labels.index(component)

    configure(LIMIT_PROFILES["cramped"] | {"spark.sql.shuffle.partitions": 3})
    reversed_df = edge_table([edge[::-1] for edge in edges * 2]).repartition(7)
    assert rows_by_key(convergence_trace(reversed_df).table) == trace


def test_trace_reports_non_convergence_at_iteration_limit(edge_table):
    run = convergence_trace(edge_table(graphs.path(range(5))), 1)
    assert not run.converged
    # Pointer jumping relabels each node with its grandparent. Node 4 is also pruned from the
    # active graph, so it inherits the label of node 2.
    expected = {0: [0, 0], 1: [0, 0], 2: [1, 0], 3: [2, 1], 4: [3, 0]}
    assert rows_by_key(run.table.select("node", "labels")) == expected


@pytest.mark.parametrize(
    "edges, rows", [([], {}), ([(7, None)], {7: (7, 1, [7, 7], 0)})]
)
def test_query_reports_at_least_one_iteration(
    spark, edge_table, data_folder, edges, rows
):
    progress_lines = []
    data_dir = data_folder(graph_edges=edge_table(edges))
    trace_df = label_settling_trace(spark, data_dir, progress=progress_lines.append)
    assert rows_by_key(trace_df) == rows
    assert progress_lines == ["iteration=1 links=0 retired=0 converged=True"]
    assert trace_df.schema.simpleString() == (
        "struct<node:bigint,component_id:bigint,iterations:int,labels:array<bigint>,settled_at:int>"
    )
