import math
from collections import Counter, defaultdict

import pytest

from linkfold.operators import layout
from linkfold.operators.graph import Graph
from linkfold.queries.inputs import read_main_edges
from linkfold.queries.summaries import component_sample, component_shards
from tests import graphs
from tests.graphs import row_multiset, rows_by_key

pytestmark = pytest.mark.concurrent


def assert_balanced(assignment, shards):
    mean_shard_size = sum(size for size, _ in assignment.values()) / shards
    sizes_by_shard = defaultdict(list)
    for size, shard in assignment.values():
        sizes_by_shard[shard].append(size)
    assert sizes_by_shard.keys() <= set(range(shards))
    for sizes in sizes_by_shard.values():
        assert sum(sizes) - max(sizes) <= mean_shard_size
        assert max(sizes) <= mean_shard_size or len(sizes) == 1


def get_row_label(row, labels):
    return labels.get(row[1] if row[0] is None else row[0])


@pytest.mark.parametrize("shards", [1, 3, 8, 500])
def test_shards_are_balanced_and_independent_of_row_order(edge_table, shards):
    edges = graphs.mixed_graph_edges() + [(n, n + n % 2) for n in range(1000, 1100)]
    assignment = rows_by_key(layout.assign_shards(Graph(edge_table(edges)), shards))
    expected_sizes = Counter(graphs.labels(edges).values())
    assert {label: size for label, (size, _) in assignment.items()} == expected_sizes
    assert_balanced(assignment, shards)
    if shards == 8:
        assert (
            rows_by_key(layout.assign_shards(Graph(edge_table(edges[::-1])), shards))
            == assignment
        )


def test_rerun_writes_each_row_to_its_shard_without_duplicates(
    spark, data_root, tmp_path
):
    data_dir = str(data_root / "sf0.001")
    component_shards(spark, data_dir, str(tmp_path))
    assignment = rows_by_key(component_shards(spark, data_dir, str(tmp_path)))
    assert_balanced(assignment, 64)

    edges_df = read_main_edges(spark, data_dir)
    rows = edges_df.collect()
    labels = graphs.labels(row[:2] for row in rows)
    labeled_rows = [
        (*row, get_row_label(row, labels)) for row in rows if row[:2] != (None, None)
    ]
    output_df = spark.read.parquet(str(tmp_path))
    assert row_multiset(
        output_df.select(*edges_df.columns, "component_id", "shard")
    ) == Counter((*row, assignment[row[-1]][1]) for row in labeled_rows)


def test_sample_contains_all_rows_of_sampled_components(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.01")
    components = rows_by_key(component_sample(spark, data_dir, str(tmp_path)))
    sampled_labels = {label for label, (_, sampled) in components.items() if sampled}
    assert abs(len(sampled_labels) - len(components) / 10) <= 1.5 * math.sqrt(
        len(components)
    )

    rows = read_main_edges(spark, data_dir).collect()
    labels = graphs.labels(row[:2] for row in rows)
    expected = Counter(
        tuple(row) for row in rows if get_row_label(row, labels) in sampled_labels
    )
    assert row_multiset(spark.read.parquet(str(tmp_path))) == expected


def test_labeled_edges_overwrites_existing_label_column(edge_table):
    graph = Graph(edge_table([(2, 1, 99), (None, 3, 99)], "component_id bigint"))
    assert set(row_multiset(layout.labeled_edges(graph))) == {(2, 1, 1), (None, 3, 3)}


def test_sampling_is_unbiased_for_evenly_spaced_ids(spark):
    ids_df = spark.range(100_000).selectExpr("id * 1024 AS component_id")
    assert ids_df.filter(layout.is_sampled(0.1, 42)).count() == pytest.approx(
        10_000, abs=400
    )


def test_pages_and_dense_ids_are_contiguous_across_range_partitions(
    edge_table, configure
):
    configure({"spark.sql.adaptive.enabled": "false"})
    edges = graphs.mixed_graph_edges()
    graph = Graph(edge_table(edges))
    members = defaultdict(list)
    for node, label in sorted(graphs.labels(edges).items()):
        members[label].append(node)

    assert rows_by_key(layout.paginate_members(graph, 7), 2) == {
        (label, start // 7): (nodes[start : start + 7], len(nodes))
        for label, nodes in members.items()
        for start in range(0, len(nodes), 7)
    }
    ranked_labels = sorted(members, key=lambda label: (-len(members[label]), label))
    sorted_rows = [
        (node, label, index)
        for index, label in enumerate(ranked_labels)
        for node in members[label]
    ]
    assert row_multiset(layout.assign_dense_ids(graph)) == Counter(
        (*row, n) for n, row in enumerate(sorted_rows)
    )
