import random
from itertools import combinations

import pytest

from linkfold import Graph
from linkfold.operators.repair import split_false_merges
from linkfold.queries.inputs import read_main_edges
from linkfold.queries.structure import false_merge_repair
from linkfold.sources.tables import read_table
from tests import graphs
from tests.graphs import rows_by_key
from tests.sandbox import LIMIT_PROFILES
from tests.tables import write_with_edge_case_rows

pytestmark = pytest.mark.concurrent


def assert_repaired(groups_df, cut_links_df, edges, cannot_links):
    rows = rows_by_key(groups_df)
    links = graphs.links(edges)
    assert {node: component for node, (component, _) in rows.items()} == graphs.labels(
        edges
    )
    group_ids = {node: group_id for node, (_, group_id) in rows.items()}
    expected_cut = {
        (a, b): (group_ids[a], group_ids[b])
        for a, b in links
        if group_ids[a] != group_ids[b]
    }
    assert rows_by_key(cut_links_df, 2) == expected_cut
    assert group_ids == graphs.labels(
        [*(links - expected_cut.keys()), *zip(group_ids, group_ids)]
    )
    active_constraints = [
        (a, b) for a, b in cannot_links if a != b and {a, b} <= rows.keys()
    ]
    conflicting_groups = {
        frozenset((group_ids[a], group_ids[b])) for a, b in active_constraints
    }
    assert all(len(pair) == 2 for pair in conflicting_groups)
    assert set(map(frozenset, expected_cut.values())) <= conflicting_groups


def test_repair_satisfies_constraints_and_is_deterministic(edge_table, configure):
    edges, rng = graphs.mixed_graph_edges(), random.Random(0)
    nodes = [*graphs.neighbors(edges), None, 10_000]
    cannot_links = [tuple(rng.choices(nodes, k=2)) for _ in range(120)]
    repair = split_false_merges(Graph(edge_table(edges)), edge_table(cannot_links))
    assert_repaired(repair.groups, repair.cut_links, edges, cannot_links)
    assert repair.cut_links.count()

    configure(LIMIT_PROFILES["cramped"])
    edges, cannot_links = (
        edge_table([row[::-1] for row in rows[::-1] * 2])
        for rows in (edges, cannot_links)
    )
    assert rows_by_key(
        split_false_merges(Graph(edges), cannot_links).groups
    ) == rows_by_key(repair.groups)


@pytest.mark.parametrize(
    "edges, vetoes",
    [
        ([], [(1, 2)]),
        ([(1, 2), (3, 4)], [(1, 1), (2, 3), (4, None), (4, 5)]),
        ([(1, 2)], [(2, 1)]),
        (graphs.star(0, range(1, 30)), list(combinations(range(1, 20), 2))),
    ],
    ids=["no edges", "idle vetoes", "a vetoed link", "rivals around a hub"],
)
def test_repair_handles_cannot_link_edge_cases(edge_table, edges, vetoes):
    repair = split_false_merges(Graph(edge_table(edges)), edge_table(vetoes))
    assert_repaired(repair.groups, repair.cut_links, edges, vetoes)


@pytest.mark.parametrize(
    "edges, most_passes",
    [(graphs.star(0, range(1, 500)), 3), (graphs.path(range(500)), 18)],
)
def test_star_and_path_graphs_converge_in_few_passes(edge_table, edges, most_passes):
    repair = split_false_merges(Graph(edge_table(edges)), edge_table([(1, 499)]))
    assert_repaired(repair.groups, repair.cut_links, edges, [(1, 499)])
    assert repair.cut_links.count() == 1 and repair.passes <= most_passes


def test_query_separates_rejected_candidates_and_exports_cut_links(
    spark, data_root, tmp_path
):
    write_with_edge_case_rows(data_root / "sf0.001", tmp_path)
    groups_df = false_merge_repair(spark, str(tmp_path), str(tmp_path / "cut"))
    edges = read_main_edges(spark, str(tmp_path)).select("src", "dst").collect()
    candidates = read_table(spark, str(tmp_path), "candidate_links").collect()
    cannot_links = [(row.src, row.dst) for row in candidates if row.is_match is False]
    assert_repaired(
        groups_df, spark.read.parquet(str(tmp_path / "cut")), edges, cannot_links
    )
