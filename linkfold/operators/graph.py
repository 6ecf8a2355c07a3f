"""An edge table and the derived tables shared by most graph analyses."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from linkfold.operators.components import component_roots, label_nodes
from linkfold.operators.edges import as_edges, distinct_nodes, distinct_pairs
from linkfold.plans.joins import lookup
from linkfold.plans.scratch import materialize_parts, row_count


class Graph:
    """An undirected graph whose links and labels are computed lazily and cached."""

    def __init__(self, edges: DataFrame):
        self.edges = as_edges(edges)
        self._leanest_edges = self.edges

    @cached_property
    def links(self) -> DataFrame:
        """The distinct links, with src < dst.

        They are materialized with the self-loops so that later steps need not rescan the input.
        """
        pairs = distinct_pairs(self.edges)
        self._leanest_edges, links = materialize_parts(pairs, "true", "src < dst")
        return links

    @cached_property
    def labels(self) -> DataFrame:
        """(node, component_id, component_size) for every node."""
        return label_nodes(self._leanest_edges)

    @cached_property
    def roots(self) -> DataFrame:
        """(node) for the smallest node of each component. Cheaper to compute than ``labels``."""
        if "labels" in vars(self):
            return self.components.selectExpr("component_id AS node")
        return component_roots(self._leanest_edges)

    @property
    def nodes(self) -> DataFrame:
        return distinct_nodes(self._leanest_edges)

    @property
    def num_nodes(self) -> int:
        return row_count(self.labels)

    @property
    def components(self) -> DataFrame:
        """(component_id, num_nodes), taken from each component's root row to avoid a shuffle."""
        roots = self.labels.filter("node = component_id")
        return roots.selectExpr("component_id", "component_size AS num_nodes")

    def with_component(
        self, df: DataFrame, node_col: str = "node", costly: bool = False
    ) -> DataFrame:
        """Add ``component_id`` to ``df``, using ``node_col`` as the join key."""
        return lookup(
            df, self.labels, f"node AS {node_col}", "component_id", costly=costly
        )
