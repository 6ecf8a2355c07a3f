"""Minimum spanning forests and bottleneck (minimax) path costs.

Both use the merge hierarchy of Boruvka's algorithm: at each level, every group selects its
minimum-cost outgoing link and the connected groups merge, which at least halves their number.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from linkfold.operators.components import label_nodes
from linkfold.operators.edges import to_arcs, link_strengths
from linkfold.operators.graph import Graph
from linkfold.plans.joins import lookup_ends
from linkfold.plans.scratch import register_row_count, materialize, release, row_count

# Sort key for links. The endpoints break ties between equal costs.
_RANK_COLUMNS = ("cost", "link_src", "link_dst")


class MergeHierarchy:
    """Boruvka merge levels for distinct links (src, dst, cost) with src < dst."""

    def __init__(self, links: DataFrame):
        rank_exprs = ("double(cost) AS cost", "src AS link_src", "dst AS link_dst")
        cross_links = materialize(links.selectExpr("src", "dst", *rank_exprs))
        self._tables: list[DataFrame] = []
        while row_count(cross_links) or not self._tables:
            cross_links = self._merge_once(cross_links)
        release(cross_links)

    def _merge_once(self, cross_links: DataFrame) -> DataFrame:
        rank_sql = ", ".join(_RANK_COLUMNS)
        min_links = materialize(
            to_arcs(cross_links, *_RANK_COLUMNS)
            .groupBy("node")
            .agg(expr(f"min(struct({rank_sql}, neighbor)) AS choice"))
            .select("node", "choice.*")
        )
        groups = label_nodes(min_links.selectExpr("node AS src", "neighbor AS dst"))
        level = min_links.join(groups, "node").selectExpr(
            f"{len(self._tables)} AS level",
            "node",
            "component_id AS group",
            *_RANK_COLUMNS,
        )
        self._tables.append(register_row_count(level, row_count(min_links)))
        remaining = materialize(
            lookup_ends(cross_links, groups, "component_id")
            .filter("src_component_id <> dst_component_id")
            .groupBy(
                expr("least(src_component_id, dst_component_id) AS src"),
                expr("greatest(src_component_id, dst_component_id) AS dst"),
            )
            .agg(expr(f"min(struct({rank_sql})) AS cheapest"))
            .select("src", "dst", "cheapest.*")
        )
        release(cross_links)
        return remaining

    def forest(self) -> DataFrame:
        """Return the (src, dst, cost) links of the minimum spanning forest."""
        selected_links = reduce(DataFrame.union, self._tables)
        return selected_links.selectExpr(
            "link_src AS src", "link_dst AS dst", "cost"
        ).distinct()

    def bottlenecks(self, pairs: DataFrame, key: str) -> DataFrame:
        """Return (key, cost) with the minimax path cost from src to dst, or null if there is none.

        This is the maximum cost selected by either node's groups before they merged (King, 1997),
        so each pair only needs one traversal of the levels.
        """
        state = pairs.selectExpr(key, "src", "dst", "double(NULL) AS cost")
        for merges in self._tables:
            state = lookup_ends(state, merges, "group", "cost", costly=True).selectExpr(
                key,
                "IF(src = dst, src, src_group) AS src",
                "IF(src = dst, dst, dst_group) AS dst",
                "IF(src = dst, cost, greatest(cost, src_cost, dst_cost)) AS cost",
            )
        return state.selectExpr(key, "IF(src = dst, cost, NULL) AS cost")


def maximum_spanning_forest(graph: Graph) -> DataFrame:
    """Return the maximum spanning forest, which preserves components at any strength threshold."""
    links = link_strengths(graph.edges).selectExpr("src", "dst", "-strength AS cost")
    forest = graph.with_component(MergeHierarchy(links).forest(), "src", costly=True)
    return forest.selectExpr("src", "dst", "abs(cost) AS strength", "component_id")
