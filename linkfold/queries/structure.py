"""Component structure queries: paths, distances, spanning forests, cuts and centrality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkfold.operators import distances, questions
from linkfold.operators.centrality import page_rank
from linkfold.operators.cuts import CutAnalysis
from linkfold.operators.repair import split_false_merges
from linkfold.operators.spanning import maximum_spanning_forest
from linkfold.plans.scratch import work_folder
from linkfold.queries import sql
from linkfold.queries.inputs import read_main_edges, read_main_graph
from linkfold.sources.exports import Export
from linkfold.sources.tables import read_table


def _read_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "candidate_links")


def pair_connectivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each candidate's endpoints are connected in the graph."""
    graph = read_main_graph(spark, data_dir)
    return questions.are_connected(
        graph, _read_candidates(spark, data_dir), "candidate_id"
    )


PAIR_CONNECTIVITY_SQL = f"""
WITH RECURSIVE {sql.LABELED_GRAPH}
SELECT candidate_id, a.component_id AS src_component, b.component_id AS dst_component,
       (src_component = dst_component) IS TRUE AS connected
FROM candidate_links LEFT JOIN labeled a ON a.node = src LEFT JOIN labeled b ON b.node = dst"""


def pair_connecting_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a path between each candidate's endpoints if they are in the same component."""
    graph = read_main_graph(spark, data_dir)
    return questions.connecting_paths(
        graph, _read_candidates(spark, data_dir), "candidate_id"
    )


def pair_first_connected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date on which each candidate's endpoints first became connected."""
    edges = read_main_edges(spark, data_dir)
    return questions.first_connected(
        edges, "seen_at", _read_candidates(spark, data_dir), "candidate_id"
    )


def pair_connection_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bottleneck strength of the widest path between each candidate's endpoints."""
    edges = read_main_edges(spark, data_dir)
    return questions.connection_strength(
        edges, _read_candidates(spark, data_dir), "candidate_id"
    )


def hops_to_component_root(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's hop count to its component root and its shortest-path tree parent."""
    return distances.shortest_path_tree(read_main_graph(spark, data_dir))


ROOT_DISTANCES_SQL = f"""
WITH RECURSIVE {sql.LABELED_GRAPH}, {sql.distances("tree", "labeled WHERE node = component_id")}
SELECT node, source AS component_id, hops, parent FROM tree"""


def nearest_flagged_node(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's nearest flagged node and the distance to it."""
    flagged = read_table(spark, data_dir, "graph_nodes").filter("flagged")
    nearest = distances.nearest_marked(read_main_graph(spark, data_dir), flagged)
    return nearest.withColumnRenamed("source", "flagged_node")


NEAREST_FLAGGED_SQL = f"""
WITH RECURSIVE {sql.GRAPH}, {sql.distances("reached", "graph_nodes WHERE flagged")}
SELECT node, source AS flagged_node, hops FROM nodes LEFT JOIN reached USING (node)"""


def strongest_spanning_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the graph's maximum spanning forest, weighted by link strength."""
    return maximum_spanning_forest(read_main_graph(spark, data_dir))


def bridge_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bridge and the number of nodes its removal would disconnect."""
    return CutAnalysis(read_main_graph(spark, data_dir)).bridges()


def cut_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each articulation point and how many parts its removal splits its component into."""
    return CutAnalysis(read_main_graph(spark, data_dir)).cut_nodes()


def components_without_bridges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the 2-edge-connected components, which no single incorrect link could have merged."""
    return CutAnalysis(read_main_graph(spark, data_dir)).label_without_bridges()


def member_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank within each component, accurate to 0.1 percent, to find central nodes."""
    return page_rank(read_main_graph(spark, data_dir))


def false_merge_repair(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split components that contain known non-matching pairs, and export the removed links."""
    non_matches = _read_candidates(spark, data_dir).filter("NOT is_match")
    repair = split_false_merges(read_main_graph(spark, data_dir), non_matches)
    Export(spark, output or work_folder(spark, "cut-links")).write(repair.cut_links)
    return repair.groups
