"""Bridges and articulation points: links and nodes whose removal disconnects a component.

A spanning tree link is a bridge if no other link leaves the subtree below it. Each link's 128-bit
hash is assigned to both endpoints, so XOR over a subtree cancels all links except those leaving it
(after Pritchard and Thurimella, 2011). There are no false negatives, and a false positive requires
a collision in all 128 bits.

Every non-tree link forms a cycle whose shallowest node is the lowest common ancestor of its
endpoints. The minimum depth reached by each subtree's cycles is enough to find the biconnected
components, or blocks (after Tarjan and Vishkin, 1985), without a depth-first search.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, expr

from linkfold.operators.components import label_nodes
from linkfold.operators.distances import shortest_path_tree
from linkfold.operators.edges import to_arcs
from linkfold.operators.graph import Graph
from linkfold.operators.trees import Forest
from linkfold.plans.joins import lookup_ends
from linkfold.plans.scratch import materialize

_SIGNATURE_COLUMNS = ("signature_0", "signature_1")


class CutAnalysis:
    """Finds bridges, articulation points and 2-edge-connected components from one spanning forest."""

    def __init__(self, graph: Graph):
        self._links = graph.links
        self._labels = graph.labels
        self._tree = shortest_path_tree(graph)
        self._forest = Forest(self._tree)

    @cached_property
    def _crossings(self) -> DataFrame:
        """The tree with subtree sizes and an ``is_bridge`` flag for each node's parent link."""
        arc_signatures = to_arcs(self._links).selectExpr(
            "node", "NULL", "0L", *_link_signature_sql("node", "neighbor")
        )
        node_values = (
            self._tree.selectExpr(
                "node", "hops", "1L size", *(f"0L {s}" for s in _SIGNATURE_COLUMNS)
            )
            .union(arc_signatures)
            .groupBy("node")
            .agg(
                expr("max(hops) AS hops"),
                expr("sum(size) AS subtree_size"),
                *(bit_xor(name).alias(name) for name in _SIGNATURE_COLUMNS),
            )
        )
        aggregations = {"subtree_size": "sum"} | dict.fromkeys(
            _SIGNATURE_COLUMNS, "bit_xor"
        )
        matches_parent_link = " AND ".join(
            map(
                "{} = {}".format,
                _SIGNATURE_COLUMNS,
                _link_signature_sql("node", "parent"),
            )
        )
        return materialize(
            self._forest.subtree_totals(node_values, aggregations)
            .join(self._tree, "node")
            .selectExpr(
                *self._tree.columns,
                "subtree_size",
                f"hops > 0 AND {matches_parent_link} AS is_bridge",
            )
        )

    @cached_property
    def _closing_links(self) -> DataFrame:
        enriched_links = lookup_ends(self._links, self._tree, "hops", "parent")
        non_tree_links = enriched_links.filter(
            "NOT (src_parent <=> dst OR dst_parent <=> src)"
        )
        return materialize(non_tree_links.select("src", "dst", "src_hops", "dst_hops"))

    @cached_property
    def _subtrees(self) -> DataFrame:
        """The tree with each subtree's size and the minimum depth (``top``) its cycles reach."""
        cycles = self._forest.with_meeting_depth(self._closing_links, max_gap=1)
        node_values = self._tree.selectExpr(
            "node", "hops", "hops AS top", "1L AS subtree_size"
        ).union(
            cycles.selectExpr(
                "stack(2, src, src_hops, dst, dst_hops)", "meet_hops", "0L"
            )
        )
        totals = self._forest.subtree_totals(
            node_values, {"top": "min", "subtree_size": "sum"}
        )
        return materialize(totals.join(self._tree, "node"))

    def bridges(self) -> DataFrame:
        """Return the links that are not part of any cycle, with the node count on each side."""
        return (
            self._crossings.filter("is_bridge")
            .join(self._labels.select("node", "component_size"), "node")
            .selectExpr(
                "least(node, parent) AS src",
                "greatest(node, parent) AS dst",
                "component_id",
                "IF(node < parent, subtree_size, component_size - subtree_size) AS src_side",
                "IF(node > parent, subtree_size, component_size - subtree_size) AS dst_side",
            )
        )

    def label_without_bridges(self) -> DataFrame:
        """Label the 2-edge-connected components, which stay connected if any one link is removed.

        The tree path between two nodes of such a component has no bridge, so tree links suffice.
        """
        dst_expr = "IF(is_bridge, node, parent) AS dst"
        return label_nodes(self._crossings.selectExpr("node AS src", dst_expr))

    def cut_nodes(self) -> DataFrame:
        """Return the articulation points, with the number of components each one's removal leaves.

        A tree link is identified by its child node. Two tree links share a block if a non-tree link
        joins those nodes, or if one is below the other and a cycle from below reaches above both.
        """
        tree_links = self._subtrees.filter("parent IS NOT NULL")
        same_block_edges = tree_links.selectExpr(
            "node AS src", "IF(top < hops - 1, parent, node) AS dst"
        )
        blocks = label_nodes(
            same_block_edges.union(self._closing_links.select("src", "dst"))
        )
        return (
            tree_links.join(blocks.selectExpr("node", "component_id AS block"), "node")
            .selectExpr("explode(array(node, parent)) AS node", "component_id", "block")
            .groupBy("node", "component_id")
            .agg(expr("count(DISTINCT block) AS pieces"))
            .filter("pieces > 1")
        )


def _link_signature_sql(left_col: str, right_col: str) -> list[str]:
    """Build a SQL expression for each part of a link's hash, independent of endpoint order."""
    endpoints = f"least({left_col}, {right_col}), greatest({left_col}, {right_col})"
    return [f"xxhash64({seed}, {endpoints})" for seed in range(len(_SIGNATURE_COLUMNS))]
