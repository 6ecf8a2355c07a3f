from collections import defaultdict

import pytest
from pyspark.sql.functions import rand

from linkfold.operators import estimates
from linkfold.plans.buckets import BUCKET_SETTING
from linkfold.queries import estimates as jobs
from linkfold.queries.inputs import read_main_edges
from tests import graphs
from tests.graphs import rows_by_key
from tests.sandbox import parametrize_limits

pytestmark = pytest.mark.concurrent


def test_size_estimates_per_kind_are_within_five_percent(
    spark, data_root, edge_table, data_folder
):
    main_edges_df = read_main_edges(spark, data_root / "sf0.01").select(
        "src", "dst", "kind"
    )
    edges_df = main_edges_df.union(edge_table([(None, None, "void")], "kind string"))
    edges_by_kind = defaultdict(list)
    for src, dst, kind in edges_df.collect():
        edges_by_kind[kind].append((src, dst))
    actual = rows_by_key(
        jobs.approx_graph_size(spark, data_folder(graph_edges=edges_df))
    )
    assert actual.keys() == edges_by_kind.keys()
    for kind, rows in edges_by_kind.items():
        exact_counts = (len(graphs.neighbors(rows)), len(graphs.links(rows)))
        assert actual[kind][0] == len(rows)
        assert actual[kind][1:] == pytest.approx(exact_counts, rel=0.05, abs=3)


def test_component_estimate_meets_error_bound_regardless_of_row_order(
    spark, data_root, configure
):
    edges_df = read_main_edges(spark, data_root / "sf0.01")
    configure({BUCKET_SETTING: 300})
    labels = graphs.labels(edges_df.select("src", "dst").collect())
    estimate = jobs.approx_component_count(spark, data_root / "sf0.01").first()
    assert estimate.num_nodes == len(labels)
    assert abs(estimate.approx_components - len(set(labels.values()))) <= 0.01 * len(
        labels
    )

    reordered_df = (
        edges_df.selectExpr("dst AS src", "src AS dst").orderBy(rand(1)).repartition(5)
    )
    assert estimates.estimate_component_count(reordered_df, 0.01).first() == estimate


def test_empty_graph_has_no_components(edge_table):
    assert estimates.estimate_component_count(edge_table([])).collect() == [(0, 0)]


@parametrize_limits
def test_reach_estimates_are_within_twenty_percent_for_most_nodes(
    spark, data_root, limits
):
    edges_df = read_main_edges(spark, data_root / "sf0.001")
    adjacency = graphs.neighbors(edges_df.select("src", "dst").collect())
    actual = rows_by_key(jobs.approx_reach_sizes(spark, data_root / "sf0.001"))
    assert actual.keys() == adjacency.keys()
    num_within_tolerance = 0
    for node, approx_reach in actual.items():
        distances = graphs.bfs_distances(adjacency, node).values()
        exact_reach = tuple(
            sum(d <= max_hops for d in distances) for max_hops in (1, 2, 3)
        )
        assert exact_reach[0] == approx_reach[0] <= approx_reach[1] <= approx_reach[2]
        num_within_tolerance += approx_reach == pytest.approx(
            exact_reach, rel=0.2, abs=2
        )
    assert num_within_tolerance >= 0.95 * len(actual)
