"""Split connected components to satisfy cannot-link constraints.

A *veto* is a cannot-link constraint: a pair of nodes that must not share a group. Components that
contain no veto are unchanged. The others are reset to single nodes and merged iteratively until
merging any two linked groups would violate a veto.

In each pass, every group proposes a merge with one eligible neighbor. Only groups that are not
merge targets move, so merges form stars and a hub can absorb all its neighbors in one pass. A star
can then only violate a veto between two of its incoming groups, and one of those proposals is
dropped, as in Luby's independent set algorithm (1986). Ties are broken by hashing ids, so chains
shrink by a constant factor per pass and the result depends only on the graph and the vetoes.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from linkfold.operators.components import label_nodes
from linkfold.operators.edges import to_arcs, as_edges, canonicalize_links
from linkfold.operators.graph import Graph
from linkfold.plans.joins import lookup, lookup_ends
from linkfold.plans.scratch import (
    materialize,
    materialize_parts,
    release,
    row_count,
    temporary_tables,
)


@dataclass(frozen=True)
class Repair:
    """``groups`` has (node, component_id, group_id) per node; each id is the minimum member id.

    ``cut_links`` has (src, dst, src_group_id, dst_group_id) for each link between two groups.
    """

    groups: DataFrame
    cut_links: DataFrame
    passes: int


def split_false_merges(graph: Graph, vetoes: DataFrame) -> Repair:
    """Split the graph into connected groups so that no group contains both endpoints of a veto.

    No two linked groups in the result can be merged without violating a veto. Groups with many
    links between them are merged first, but a minimum cut is not guaranteed. Vetoes with null,
    unknown or identical endpoints are ignored.
    """
    links, labels = graph.links, graph.labels
    with temporary_tables() as keep:
        labeled_vetoes = lookup_ends(
            canonicalize_links(as_edges(vetoes)), labels, "component_id", how="inner"
        )
        violations = materialize(
            labeled_vetoes.filter("src_component_id = dst_component_id")
        )
        affected_components = violations.selectExpr(
            "src_component_id AS component_id"
        ).distinct()
        members, affected_nodes = materialize_parts(
            lookup(labels, affected_components, "component_id", "true AS disputed"),
            "true",
            "disputed",
        )
        affected_links = lookup(links, affected_nodes, "node AS src", how="inner")
        merges = _merge_groups(affected_links, violations)
        group_labels = label_nodes(
            reduce(DataFrame.union, merges, links.limit(0))
        ).selectExpr("node", "component_id AS group_id")
        group_id_expr = (
            "IF(disputed, coalesce(group_id, node), component_id) AS group_id"
        )
        groups = keep(
            members.join(group_labels, "node", "left").selectExpr(
                "node", "component_id", group_id_expr
            )
        )
        cut = lookup_ends(affected_links, groups, "group_id").filter(
            "src_group_id <> dst_group_id"
        )
        cut_links = keep(cut.select("src", "dst", "src_group_id", "dst_group_id"))
    return Repair(groups, cut_links, len(merges))


def _merge_groups(links: DataFrame, vetoes: DataFrame) -> list[DataFrame]:
    """Return the (node, host) merges of each pass, identifying each group by one of its members."""
    pairs, mergeable, vetoed = _aggregate_group_pairs(
        links.selectExpr("src", "dst", "1L AS links", "false AS vetoed").union(
            vetoes.selectExpr("src", "dst", "0L", "true")
        )
    )
    merges = []
    while row_count(mergeable):
        proposals = materialize(_propose_merges(mergeable, seed=len(merges)))
        accepted = materialize(
            _drop_conflicting_proposals(proposals, vetoed, seed=len(merges))
        )
        merges.append(accepted)
        relabeled = lookup_ends(pairs, accepted, "host").selectExpr(
            "coalesce(src_host, src) AS src",
            "coalesce(dst_host, dst) AS dst",
            "links",
            "vetoed",
        )
        previous_pairs, (pairs, mergeable, vetoed) = pairs, _aggregate_group_pairs(
            relabeled
        )
        release(previous_pairs, proposals)
    return merges


def _aggregate_group_pairs(df: DataFrame) -> list[DataFrame]:
    """Materialize one row per pair of groups and return all, mergeable and vetoed pairs."""
    pairs = (
        canonicalize_links(df, "links", "vetoed")
        .groupBy("src", "dst")
        .agg(F.sum("links").alias("links"), F.max("vetoed").alias("vetoed"))
    )
    return materialize_parts(pairs, "true", "NOT vetoed", "vetoed")


def _propose_merges(mergeable: DataFrame, seed: int) -> DataFrame:
    """Return (node, host) merge proposals in which no target (host) is also a source (node)."""
    # Compare link counts on a log scale; otherwise gradually increasing counts would chain the
    # proposals and serialize the merges.
    priority_expr = f"struct(int(log2(links)), xxhash64({seed}, neighbor), neighbor)"
    targets = (
        to_arcs(mergeable, "links")
        .groupBy("node")
        .agg(expr(f"max({priority_expr}).neighbor AS host"))
    )
    return (
        targets.selectExpr(
            "stack(2, node, host, NULL, host, NULL, node) AS (node, host, suitor)"
        )
        .groupBy("node")
        .agg(
            expr("max(host) AS host"),
            expr("max(suitor) AS suitor"),
            expr("count(suitor) AS suitors"),
        )
        .filter("suitors = 0 OR (suitors = 1 AND suitor = host AND node > host)")
        .select("node", "host")
    )


def _drop_conflicting_proposals(
    proposals: DataFrame, vetoed: DataFrame, seed: int
) -> DataFrame:
    conflicts = lookup_ends(vetoed, proposals, "host", how="inner").filter(
        "src_host = dst_host"
    )
    rejected_expr = (
        f"IF(xxhash64({seed}, src) < xxhash64({seed}, dst), src, dst) AS node"
    )
    return proposals.join(
        conflicts.selectExpr(rejected_expr).distinct(), "node", "left_anti"
    )
