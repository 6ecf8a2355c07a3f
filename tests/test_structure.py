import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime

import pytest

from linkfold.operators import distances, subgraphs
from linkfold.operators.cuts import CutAnalysis
from linkfold.operators.directed import label_strong_components
from linkfold.operators.graph import Graph
from linkfold.plans.buckets import BUCKET_SETTING
from linkfold.queries import estimates, structure
from tests import graphs
from tests.graphs import rows_by_key
from tests.sandbox import parametrize_limits, cramped

pytestmark = pytest.mark.concurrent

EDGES = graphs.mixed_graph_edges()
NEIGHBORS = graphs.neighbors(EDGES)
LINKS = graphs.links(EDGES)
LABELS = graphs.labels(EDGES)
SELF_LOOPS = [(node, node) for node in NEIGHBORS]


def query_pairs(edge_table):
    rng, nodes = random.Random(5), sorted(NEIGHBORS)
    pairs = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(300)]
    pairs += [
        (nodes[3], nodes[3]),
        (nodes[3], None),
        (nodes[3], 9999),
        (9999, 9999),
        (None, None),
    ]
    pairs_df = edge_table(
        [(*pair, n) for n, pair in enumerate(pairs)], "candidate_id bigint"
    )
    return dict(enumerate(pairs)), pairs_df


@parametrize_limits
def test_finds_nearest_marked_node_for_each_node(spark, edge_table, limits):
    marked = [*sorted(NEIGHBORS)[::17], 9999]
    marked_df = spark.createDataFrame([(node,) for node in marked], "node bigint")
    hops_by_source = {
        source: graphs.bfs_distances(NEIGHBORS, source) for source in marked
    }
    expected = {}
    for node in NEIGHBORS:
        candidates = [
            (hops[node], src) for src, hops in hops_by_source.items() if node in hops
        ]
        hops, source = min(candidates, default=(None, None))
        expected[node] = (source, hops)
    assert (
        rows_by_key(distances.nearest_marked(Graph(edge_table(EDGES)), marked_df))
        == expected
    )


def test_deep_graph_search_takes_logarithmic_passes(spark, edge_table):
    size, rng = 2_000, random.Random(4)
    chain, ring, comb, tree = (range(n * 10_000, n * 10_000 + size) for n in range(4))
    edges = (
        graphs.path(chain)
        + graphs.ring(ring)
        + graphs.path(comb)
        + [(n, -n) for n in comb]
    )
    edges += [(n, max(tree[0], n - rng.randint(1, 4))) for n in tree[1:]]
    sources = [chain[0], chain[-2], ring[0], comb[0], tree[0]]

    sources_df = spark.createDataFrame([(source,) for source in sources], "node bigint")
    search = distances.Search(edge_table(sorted(graphs.links(edges))), sources_df)
    expected, adjacency = {}, graphs.neighbors(edges)
    for source in sources:
        for node, hops in graphs.bfs_distances(adjacency, source).items():
            expected[node] = min((hops, source), expected.get(node, (math.inf,)))
    assert rows_by_key(search.reached) == expected
    assert search.passes <= 3 * math.log2(size)


def test_diameter_bounds_contain_exact_diameter(spark, edge_table, data_folder):
    exact = defaultdict(int)
    for node in NEIGHBORS:
        exact[LABELS[node]] = max(
            exact[LABELS[node]], *graphs.bfs_distances(NEIGHBORS, node).values()
        )
    data = data_folder(graph_edges=edge_table(EDGES))
    actual = rows_by_key(estimates.approx_component_diameter(spark, data))
    assert {label: row[0] for label, row in actual.items()} == Counter(LABELS.values())
    for label, (size, lower, upper) in actual.items():
        assert lower <= exact[label] <= upper <= min(2 * lower, size - 1)


@parametrize_limits
def test_connecting_paths_are_valid_simple_paths(
    spark, edge_table, data_folder, limits
):
    pairs, pairs_df = query_pairs(edge_table)
    data = data_folder(graph_edges=edge_table(EDGES), candidate_links=pairs_df)
    paths = rows_by_key(structure.pair_connecting_paths(spark, data))
    assert paths.keys() == {
        n for n, (a, b) in pairs.items() if LABELS.get(a, "?") == LABELS.get(b)
    }
    for candidate_id, (src, dst, path, hops) in paths.items():
        depth = graphs.bfs_distances(NEIGHBORS, LABELS[src])
        assert (src, dst) == (path[0], path[-1]) == pairs[candidate_id]
        assert (
            len(set(path)) == len(path) == hops + 1 and hops <= depth[src] + depth[dst]
        )
        assert all(b in NEIGHBORS[a] for a, b in graphs.path(path))


def reference_bridges_and_cut_nodes():
    """Return the expected bridges, cut nodes and component labels after removing bridges.

    Uses brute force, removing each link and node in turn.
    """
    bridges = {}
    for link in LINKS:
        labels = graphs.labels_with_sizes([*LINKS - {link}, *SELF_LOOPS])
        (src_label, src_size), (dst_label, dst_size) = labels[link[0]], labels[link[1]]
        if src_label != dst_label:
            bridges[link] = (LABELS[link[0]], src_size, dst_size)
    cut_nodes = {}
    for node, neighbors in NEIGHBORS.items():
        labels = graphs.labels(
            [edge for edge in [*LINKS, *SELF_LOOPS] if node not in edge]
        )
        if (num_components := len({labels[neighbor] for neighbor in neighbors})) > 1:
            cut_nodes[node] = (LABELS[node], num_components)
    return (
        bridges,
        cut_nodes,
        graphs.labels_with_sizes([*LINKS - set(bridges), *SELF_LOOPS]),
    )


@cramped
def test_shared_cut_analysis_matches_reference(edge_table, limits):
    analysis = CutAnalysis(Graph(edge_table(EDGES)))
    bridges = analysis.bridges()
    cuts = analysis.cut_nodes()
    labels = analysis.label_without_bridges()
    assert (
        rows_by_key(bridges, 2),
        rows_by_key(cuts),
        rows_by_key(labels),
    ) == reference_bridges_and_cut_nodes()


@pytest.mark.parametrize(
    "job, keys, answer",
    [
        (structure.bridge_links, 2, 0),
        (structure.cut_nodes, 1, 1),
        (structure.components_without_bridges, 1, 2),
    ],
)
def test_cut_analysis_jobs_match_reference(
    spark, edge_table, data_folder, job, keys, answer
):
    result_df = job(spark, data_folder(graph_edges=edge_table(EDGES)))
    assert rows_by_key(result_df, keys) == reference_bridges_and_cut_nodes()[answer]


def weighted_edges():
    rng = random.Random(6)
    rows = [
        (*edge, rng.choice([0.0, 0.3, 0.3, 0.8, 1.0, None, float("nan"), -1.0, 99.0]))
        for edge in EDGES
    ]
    strength = dict.fromkeys(LINKS, 0.0)
    for a, b, weight in rows:
        for link in {(a, b), (b, a)} & LINKS:
            if weight is not None and 0 <= weight <= 1:
                strength[link] = max(strength[link], weight)
    return rows, strength


@parametrize_limits
def test_strongest_spanning_forest_matches_kruskal(
    spark, edge_table, data_folder, limits
):
    rows, strength = weighted_edges()
    forest = []
    for link in sorted(LINKS, key=lambda link: (-strength[link], link)):
        if link[1] not in graphs.bfs_distances(graphs.neighbors(forest), link[0]):
            forest.append(link)
    data = data_folder(graph_edges=edge_table(rows, "weight double"))
    result_df = structure.strongest_spanning_forest(spark, data)
    assert rows_by_key(result_df, 2) == {
        link: (strength[link], LABELS[link[0]]) for link in forest
    }


def find_first_connecting_stage(pairs, stages):
    """Return the value of the first (value, edges) stage connecting each pair of distinct nodes."""
    result = {n: None for n, (a, b) in pairs.items() if None not in (a, b) and a != b}
    for value, edges in reversed(stages):
        labels = graphs.labels(edges)
        result |= {
            n: value
            for n in result
            if labels.get(pairs[n][0], "?") == labels.get(pairs[n][1])
        }
    return result


def test_connection_strength_is_highest_connecting_threshold(
    spark, edge_table, data_folder
):
    (rows, strength), (pairs, pairs_df) = weighted_edges(), query_pairs(edge_table)
    stages = [
        (t, [link for link in LINKS if strength[link] >= t])
        for t in (1.0, 0.8, 0.3, 0.0)
    ]
    data = data_folder(
        graph_edges=edge_table(rows, "weight double"), candidate_links=pairs_df
    )
    result_df = structure.pair_connection_strength(spark, data)
    assert rows_by_key(result_df) == find_first_connecting_stage(pairs, stages)


@parametrize_limits
def test_pair_first_connected_returns_earliest_date(
    spark, edge_table, data_folder, limits
):
    rng, (pairs, pairs_df) = random.Random(7), query_pairs(edge_table)
    times = [
        None,
        *(datetime(2025, 3, day, hour) for day in range(1, 16) for hour in (0, 23)),
    ]
    rows = [(*edge, rng.choice(times)) for edge in EDGES]
    days = [date(2025, 3, day) for day in range(1, 16)]
    stages = [
        (day, [(a, b) for a, b, ts in rows if ts and ts.date() <= day]) for day in days
    ]
    data = data_folder(
        graph_edges=edge_table(rows, "seen_at timestamp_ntz"), candidate_links=pairs_df
    )
    result_df = structure.pair_first_connected(spark, data)
    assert rows_by_key(result_df) == find_first_connecting_stage(pairs, stages)


def test_long_directed_cycle_is_one_strongly_connected_component(spark):
    cycle_df = spark.range(600).selectExpr("id AS src", "(id + 1) % 600 AS dst")
    assert label_strong_components(cycle_df).drop("node").distinct().collect() == [
        (0, 600)
    ]


@parametrize_limits
def test_k_core_matches_iterative_peeling(edge_table, limits):
    strip = [(n, n + offset) for n in range(1000, 1012) for offset in (1, 2)]
    core = graphs.links(EDGES + strip)
    while low_degree := {
        n for n, adjacent in graphs.neighbors(core).items() if len(adjacent) < 3
    }:
        core = {link for link in core if not low_degree & set(link)}
    adjacency = graphs.neighbors(core)
    labels = graphs.labels(core)
    result_df = subgraphs.label_k_core(Graph(edge_table(EDGES + strip)), 3)
    assert core and rows_by_key(result_df) == {
        n: (labels[n], len(adjacency[n])) for n in adjacency
    }


def test_k_core_converges_on_long_peeling_cascade(edge_table, configure):
    configure({BUCKET_SETTING: 2_000})
    strip = [(n, n + offset) for n in range(3_000) for offset in (1, 2)]
    clique = [(a, b) for a in range(-3, 1) for b in range(-3, a)]
    result_df = subgraphs.label_k_core(Graph(edge_table(strip + clique)), 3)
    assert rows_by_key(result_df) == dict.fromkeys(range(-3, 1), (-3, 3))


@parametrize_limits
def test_triangle_link_endpoints_share_a_neighbor(edge_table, limits):
    result_df = subgraphs.triangle_links(Graph(edge_table(EDGES)).links)
    assert graphs.row_multiset(result_df) == Counter(
        (a, b) for a, b in LINKS if NEIGHBORS[a] & NEIGHBORS[b]
    )
