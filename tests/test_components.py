import math
import random
from dataclasses import astuple

import pyarrow as pa
import pytest
from pyspark import TaskContext

from linkfold import connected_components, label_nodes
from linkfold.operators import regrouping
from linkfold.operators.components import METHODS, iteration_history
from linkfold.plans.buckets import BUCKET_SETTING, TaskLimits
from tests import graphs
from tests.graphs import rows_by_key
from tests.sandbox import parametrize_limits, cramped

pytestmark = pytest.mark.concurrent

parametrize_methods = pytest.mark.parametrize("method", METHODS)

TRIANGLE_AND_PAIRS = [
    (1, 2),
    (2, 1),
    (2, 3),
    (4, 5),
    (5, 4),
    (6, 7),
    (7, 8),
    (8, 6),
    (9, 9),
    (10, 10),
]


@parametrize_methods
@parametrize_limits
def test_labels_match_reference_implementation(edge_table, limits, method):
    edges = graphs.mixed_graph_edges()
    run = connected_components(edge_table(edges), method=method)
    assert run.converged
    assert run.labels.collect() == sorted(graphs.labels(edges).items())


@parametrize_methods
@pytest.mark.parametrize("edges", [[], [(None, None)]])
def test_empty_graph_converges_in_one_iteration(edge_table, method, edges):
    run = connected_components(edge_table(edges), method=method)
    assert (run.labels.collect(), run.iterations, run.converged) == ([], 1, True)


@parametrize_limits
def test_label_nodes_includes_component_sizes(edge_table, limits):
    edges = graphs.mixed_graph_edges(2)
    assert rows_by_key(label_nodes(edge_table(edges))) == graphs.labels_with_sizes(
        edges
    )


@parametrize_limits
def test_graphs_are_labeled_independently_per_grouping_key(edge_table, limits):
    edges_by_kind = {
        "a": graphs.mixed_graph_edges(3),
        "A ": graphs.mixed_graph_edges(4),
        None: graphs.path(range(9)),
    }
    rng = random.Random(0)
    for i in range(300):
        nodes = range(rng.randint(1, 25))
        edges_by_kind[f"random {i}"] = [
            rng.choices(nodes, k=2) for _ in range(rng.randint(1, 25))
        ]
    rows = [(*edge, kind) for kind, edges in edges_by_kind.items() for edge in edges]
    rng.shuffle(rows)
    assert rows_by_key(label_nodes(edge_table(rows, "kind string"), by="kind"), 2) == {
        (kind, node): label
        for kind, edges in edges_by_kind.items()
        for node, label in graphs.labels_with_sizes(edges).items()
    }


@cramped
def test_labels_are_correct_when_task_retries_reorder_rows(edge_table, limits):
    def fail_once_then_reorder(batches):
        arrow_table = pa.Table.from_batches(list(batches))
        if TaskContext.get().attemptNumber() == 0:
            yield from arrow_table.slice(0, 100).to_batches()
            raise ConnectionError("lost")
        yield from arrow_table.sort_by("dst").to_batches()

    edges = graphs.mixed_graph_edges()
    edges_df = edge_table(edges)
    labels_df = label_nodes(
        edges_df.mapInArrow(fail_once_then_reorder, edges_df.schema)
    )
    assert rows_by_key(labels_df) == graphs.labels_with_sizes(edges)


@cramped
@pytest.mark.parametrize("large_text", ["false", "true"])
def test_label_nodes_supports_string_ids(spark, configure, limits, large_text):
    configure({"spark.sql.execution.arrow.useLargeVarTypes": large_text})
    edges = [(f"é{src}", f"é{dst}") for src, dst in graphs.mixed_graph_edges()]
    edges_df = spark.createDataFrame(edges, "src string, dst string")
    assert rows_by_key(label_nodes(edges_df)) == graphs.labels_with_sizes(edges)


def test_contraction_shrinks_sorted_path_geometrically(spark, configure):
    configure({BUCKET_SETTING: 30})
    path_df = spark.range(1000).selectExpr(
        "id AS src", "id + 1 AS dst", "xxhash64(id) AS place"
    )
    run = connected_components(path_df.orderBy("place"), method="contraction")
    open_membership_counts = [stats.open_memberships for stats in run.history]
    assert open_membership_counts == sorted(open_membership_counts, reverse=True)
    assert run.converged and run.iterations <= math.log(1000, 1.5)
    assert run.table.drop("node").distinct().collect() == [(0, 1001)]


@cramped
def test_contraction_history_counts_all_nodes_and_components(edge_table, limits):
    edges = graphs.mixed_graph_edges()
    labels = graphs.labels(edges)
    history = iteration_history(edge_table(edges), method="contraction").collect()
    assert history[0].retired == len(labels)
    assert sum(row.finished_components for row in history) == len(set(labels.values()))
    assert [row.converged for row in history] == [False] * (len(history) - 1) + [True]


def test_hub_emits_at_most_one_membership_per_slice_and_bucket(spark, configure):
    configure({BUCKET_SETTING: 5_000})
    star_df = spark.range(20_000, numPartitions=1).selectExpr("7 AS src", "id AS dst")
    run = connected_components(star_df, method="contraction")
    num_slices = 4
    num_buckets = TaskLimits.of(spark).buckets(20_004)
    assert run.history[0].open_memberships <= num_slices * num_buckets
    assert run.table.drop("node").distinct().collect() == [(0, 20_000)]


@parametrize_methods
@cramped
def test_partial_labels_stay_within_their_component(edge_table, limits, method):
    edges = graphs.mixed_graph_edges()
    run = connected_components(edge_table(edges), 1, method=method)
    partial = rows_by_key(run.labels)
    final = graphs.labels(edges)
    assert (run.iterations, run.converged) == (1, False)
    assert partial.keys() == final.keys()
    assert all(
        label <= node and final[label] == final[node] for node, label in partial.items()
    )


def test_partial_labels_are_deterministic_and_non_increasing(edge_table, configure):
    edges = graphs.mixed_graph_edges()
    partial_labels = [
        rows_by_key(connected_components(edge_table(edges), cap).labels)
        for cap in range(3)
    ]
    assert partial_labels[0] != partial_labels[1] != partial_labels[2]
    assert all(
        partial_labels[0][node] >= partial_labels[1][node] >= partial_labels[2][node]
        for node in partial_labels[0]
    )

    configure({BUCKET_SETTING: 20})
    reversed_df = edge_table([edge[::-1] for edge in edges * 2]).repartition(7)
    assert [
        rows_by_key(connected_components(reversed_df, cap).labels) for cap in (1, 2)
    ] == partial_labels[1:]


def test_stars_edge_count_never_exceeds_input_on_sorted_path(spark):
    path_df = spark.range(4_096).selectExpr("id AS src", "id + 1 AS dst")
    run = connected_components(path_df.coalesce(1), method="stars")
    assert max(stats.links for stats in run.history) == 4_096 and run.iterations == 13
    assert run.table.drop("node").distinct().collect() == [(0,)]


def test_stars_prunes_hub_edges_before_attached_path_converges(edge_table):
    edges = graphs.star(500, range(1, 500)) + graphs.path(range(500, 564))
    run = connected_components(edge_table(edges), method="stars")
    assert run.iterations > 4 and all(stats.links < 70 for stats in run.history[2:])
    assert rows_by_key(run.labels) == graphs.labels(edges)


@pytest.mark.parametrize(
    "cap, labels, history",
    [
        (0, [1, 1, 2, 3, 4, 5, 6, 7], []),
        (1, [1, 1, 1, 2, 3, 4, 5, 6], [(1, 12, 0, False)]),
        (2, [1, 1, 1, 1, 1, 2, 3, 4], [(1, 12, 0, False), (2, 18, 2, False)]),
    ],
)
def test_regrouping_doubles_propagation_distance_on_path(
    edge_table, cap, labels, history
):
    run = connected_components(
        edge_table(graphs.path(range(1, 9))), cap, method="regrouping"
    )
    assert [row.component_id for row in run.labels.collect()] == labels
    assert [astuple(stats) for stats in run.history] == history
    assert not run.converged


def test_regrouping_steps_can_run_individually(edge_table):
    first_pairs_df = regrouping.emitted_pairs(edge_table(graphs.path(range(1, 9))))
    change_counts_df = regrouping.pair_changes(first_pairs_df).groupBy("change").count()
    assert rows_by_key(change_counts_df) == {"added": 18, "removed": 2}
    labels_df = regrouping.min_neighbors(regrouping.emitted_pairs(first_pairs_df))
    assert rows_by_key(labels_df) == dict(enumerate([1, 1, 1, 1, 1, 2, 3, 4], 1))


def test_regrouping_reports_each_iteration(edge_table):
    progress_lines = []
    run = connected_components(
        edge_table(TRIANGLE_AND_PAIRS),
        method="regrouping",
        progress=progress_lines.append,
    )
    assert [label for _, label in run.pairs.collect()] == [
        1,
        1,
        1,
        4,
        4,
        6,
        6,
        6,
        9,
        10,
    ]
    assert progress_lines == [
        "iteration=1 added_edges=2 removed_edges=2 converged=False",
        "iteration=2 added_edges=0 removed_edges=2 converged=False",
        "iteration=3 added_edges=0 removed_edges=0 converged=True",
    ]


@pytest.mark.parametrize(
    "edges, iterations",
    [
        ([(1, 1), (2, 2)], 1),
        (graphs.star(0, range(1, 50)), 1),
        (graphs.star(50, range(1, 50)), 3),
        (graphs.path(range(16)), 6),
        (graphs.ring(range(64)), 7),
    ],
)
def test_regrouping_iteration_count_includes_convergence_check(
    edge_table, edges, iterations
):
    assert (
        connected_components(edge_table(edges), method="regrouping").iterations
        == iterations
    )


@parametrize_methods
def test_interrupted_run_resumes_from_last_complete_checkpoint(
    edge_table, configure, tmp_path, method
):
    configure({BUCKET_SETTING: 8})
    edges = graphs.path(range(0, 120, 2)) + [(1, 3)]
    edges.sort(key=lambda edge: edge[0] * 37 % 101)
    options = {"method": method, "state_folder": str(tmp_path), "save_every": 2}

    def interrupt_on_third_iteration(line):
        if line.startswith("iteration=3"):
            raise InterruptedError

    with pytest.raises(InterruptedError):
        connected_components(
            edge_table(edges), progress=interrupt_on_third_iteration, **options
        )
    # Simulate a partially written checkpoint with a truncated journal entry.
    (tmp_path / "_journal" / "0000000001.json").write_text('{"method": "Cut')

    progress_lines = []
    resumed_run = connected_components(
        edge_table(edges), progress=progress_lines.append, **options
    )
    assert progress_lines[0].startswith("iteration=3")
    assert [stats.iteration for stats in resumed_run.history] == list(
        range(1, len(progress_lines) + 3)
    )
    assert rows_by_key(resumed_run.labels) == graphs.labels(edges)

    rerun = connected_components(edge_table(edges), progress=pytest.fail, **options)
    assert rerun.history == resumed_run.history
    assert rows_by_key(rerun.labels) == graphs.labels(edges)


def test_resume_rejects_checkpoint_from_different_method(edge_table, tmp_path):
    connected_components(edge_table([(1, 2)]), state_folder=str(tmp_path))
    with pytest.raises(ValueError, match="another labeling method"):
        connected_components(
            edge_table([(1, 2)]), method="regrouping", state_folder=str(tmp_path)
        )


def test_resume_requires_checkpoint_from_same_graph(edge_table, tmp_path):
    first_run = connected_components(
        edge_table(graphs.path(range(5))), 1, state_folder=str(tmp_path)
    )
    with pytest.raises(ValueError, match="other edges"):
        connected_components(
            edge_table(graphs.path(range(1, 6))), state_folder=str(tmp_path)
        )
    reversed_df = edge_table(graphs.path(range(4, -1, -1)) * 2)
    resumed_run = connected_components(reversed_df, state_folder=str(tmp_path))
    assert resumed_run.history[:1] == first_run.history
    assert rows_by_key(resumed_run.labels) == dict.fromkeys(range(5), 0)


def test_error_lists_missing_columns(spark):
    with pytest.raises(ValueError, match=r"\['dst', 'src'\]; missing: \['dst'\]"):
        connected_components(spark.range(1).toDF("src"))


@pytest.mark.parametrize(
    "options", [{"max_iterations": -1}, {"save_every": 0}, {"method": "guess"}]
)
def test_rejects_invalid_options(edge_table, options):
    with pytest.raises(ValueError):
        connected_components(edge_table([(1, 2)]), **options)


def test_ids_are_compared_as_numbers(spark):
    edges_df = spark.createDataFrame([("10", 9), (" +007", 10)], "src string, dst int")
    assert rows_by_key(connected_components(edges_df).labels) == {7: 7, 9: 7, 10: 7}
