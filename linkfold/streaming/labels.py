"""A label store that supports streaming updates without a full scan or rewrite."""

from __future__ import annotations

from pyspark.sql import DataFrame

from linkfold.operators.edges import as_edges, fill_null_endpoints
from linkfold.operators.incremental import label_contracted_edges
from linkfold.plans.joins import lookup
from linkfold.plans.scratch import register_row_count, materialize, row_count
from linkfold.sources.batches import BatchTable
from linkfold.sources.versioned import Table


class LabelStore:
    """Stores labels in two tables, so a component merge writes one row instead of one per node.

    ``nodes`` has one row per node, with its initial label. ``merges``, keyed by ``component_id``,
    maps each initial label that has since been merged into a smaller one to its ``current`` label.
    Each value of the optional ``by`` column is treated as a separate graph.
    """

    def __init__(self, nodes: BatchTable, merges: Table, by: str | None = None):
        self._nodes = nodes
        self._merges = merges
        self._by = by
        self._graph = [by] if by else []

    def read(self) -> DataFrame:
        """Return the current (node, component_id) labels."""
        return self._brought_up_to_date(self._nodes.read(), self._merges.read())

    def add(self, edges: DataFrame, batch_id: int) -> None:
        """Apply a batch of edges, reading only the affected partitions.

        Merges are written first. If the job stops after that, replaying the batch assigns the same
        labels to its new nodes.
        """
        group_cols = self._graph
        node_keys = [*self._graph, "node"]
        edges = materialize(
            fill_null_endpoints(as_edges(edges), *group_cols).distinct()
        )
        batch_nodes = edges.selectExpr(
            *group_cols, "explode(array(src, dst)) AS node"
        ).distinct()
        batch_nodes = register_row_count(batch_nodes, 2 * row_count(edges))
        if self._nodes.exists():
            merges = materialize(self._merges.read_near(batch_nodes))
            existing = lookup(
                self._nodes.read_near(batch_nodes),
                batch_nodes,
                node_keys,
                how="left_semi",
            )
            existing = materialize(self._brought_up_to_date(existing, merges))
        else:
            existing = register_row_count(
                batch_nodes.selectExpr("*", "node AS component_id").limit(0), 0
            )
            merges = existing.selectExpr(*group_cols, "component_id", "node AS current")
        merged = label_contracted_edges(edges, existing, self._by)

        old_labels = existing.selectExpr(*group_cols, "component_id AS node").distinct()
        relabeled = merged.filter("component_id < node").join(
            old_labels, node_keys, "left_semi"
        )
        relabeled = register_row_count(
            relabeled.select(*node_keys, "component_id"), row_count(merged)
        )
        updated_merges = lookup(
            merges,
            relabeled,
            [*group_cols, "node AS current"],
            "component_id AS lower",
            how="inner",
        )
        changes = relabeled.union(
            updated_merges.select(*group_cols, "component_id", "lower")
        )
        self._merges.upsert(
            changes.toDF(*group_cols, "component_id", "current"), batch_id
        )
        new_nodes = batch_nodes.join(existing, node_keys, "left_anti").join(
            merged, node_keys
        )
        self._nodes.append(new_nodes.select(*node_keys, "component_id"), batch_id)

    def _brought_up_to_date(self, labels: DataFrame, merges: DataFrame) -> DataFrame:
        return lookup(
            labels, merges, [*self._graph, "component_id"], "current"
        ).selectExpr(
            *self._graph, "node", "coalesce(current, component_id) AS component_id"
        )
