"""Ingestion, comparison and repair of externally produced labelings.

A labeling is a table (node, component_id) with one row per node and no nulls. Its labels are opaque
identifiers: they need not be members of their groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from linkfold.functions.ids import strict_id
from linkfold.operators.components import label_nodes
from linkfold.operators.edges import require_columns
from linkfold.operators.graph import Graph
from linkfold.plans.joins import lookup, lookup_ends
from linkfold.plans.scratch import materialize, materialize_parts, release, row_count
from linkfold.sources.pairs import Pairs, pairs_table

_LABEL_COLUMNS = ("node", "component_id")
_NON_NULL_IDS = "node IS NOT NULL AND component_id IS NOT NULL"


def _cast_ids(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: strict_id(col(name), df.schema[name].dataType)
            for name in _LABEL_COLUMNS
        }
    )


def as_labeling(spark: SparkSession, labels: Pairs) -> DataFrame:
    """Convert (node, label) pairs in any supported format to 64-bit ids; reject other input."""
    if isinstance(labels, DataFrame) and set(_LABEL_COLUMNS) <= set(labels.columns):
        labels = labels.select(*_LABEL_COLUMNS)
    return _cast_ids(pairs_table(spark, labels, *_LABEL_COLUMNS)).filter(_NON_NULL_IDS)


def incomplete_claims(claims: DataFrame) -> DataFrame:
    """Return the rows that ``deduplicate_claims`` drops because the node or label is null."""
    return claims.filter(f"NOT ({_NON_NULL_IDS})")


def deduplicate_claims(claims: DataFrame) -> DataFrame:
    """Keep the latest label per labeler and node, setting ``conflicting`` if the labels differ."""
    return _latest_claims(claims, "labeler")


def get_labeling(claims: DataFrame, labeler: str) -> DataFrame:
    """Return one labeler's labeling, grouped only by node so a join on node avoids a reshuffle."""
    return _latest_claims(claims.filter(col("labeler") == labeler)).select(
        *_LABEL_COLUMNS
    )


def _latest_claims(claims: DataFrame, *by: str) -> DataFrame:
    require_columns(claims, ["row_id", *by, *_LABEL_COLUMNS])
    return (
        _cast_ids(claims)
        .filter(_NON_NULL_IDS)
        .groupBy(*by, "node")
        .agg(
            expr("max_by(component_id, row_id) AS component_id"),
            expr("min(component_id) < max(component_id) AS conflicting"),
        )
    )


def with_canonical_ids(deduped_claims: DataFrame) -> DataFrame:
    """Add ``canonical_id``, the smallest node that has the same label from the same labeler."""
    deduped_claims = materialize(deduped_claims)
    group_cols = ["labeler", "component_id"]
    canonical_ids = deduped_claims.groupBy(*group_cols).agg(
        expr("min(node) AS canonical_id")
    )
    return lookup(deduped_claims, canonical_ids, group_cols, "canonical_id").select(
        *deduped_claims.columns, "canonical_id"
    )


def diff_labelings(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the nodes whose labels differ or that appear in only one labeling."""
    return (
        left.selectExpr("node", "component_id AS left_component")
        .join(
            right.selectExpr("node", "component_id AS right_component"), "node", "full"
        )
        .filter("NOT left_component <=> right_component")
    )


def audit_groups(graph: Graph, labeling: DataFrame) -> DataFrame:
    """Check whether each group is connected, complete and labeled with its smallest node."""
    labeling = materialize(labeling)
    labeled_links = lookup_ends(graph.links, labeling, "component_id")
    internal_links, boundary_links = materialize_parts(
        labeled_links,
        "src_component_id = dst_component_id",
        "NOT src_component_id <=> dst_component_id",
    )
    boundary_counts = (
        boundary_links.selectExpr(
            "explode(array(src_component_id, dst_component_id)) AS component_id"
        )
        .groupBy("component_id")
        .agg(expr("count(*) AS leaving_links"))
    )
    known_nodes = graph.nodes.selectExpr("node", "true AS known")
    group_stats = (
        labeling.join(known_nodes, "node", "left")
        .join(
            label_nodes(internal_links).selectExpr("node", "component_id AS piece"),
            "node",
            "left",
        )
        .groupBy("component_id")
        .agg(
            expr("count(*) AS members"),
            expr("count_if(known IS NULL) AS unknown_members"),
            expr("count_if(piece IS NULL OR piece = node) AS pieces"),
            expr("min(node) AS smallest"),
        )
    )
    return (
        group_stats.join(boundary_counts, "component_id", "left")
        .fillna({"leaving_links": 0})
        .selectExpr(
            "* EXCEPT (smallest)",
            "pieces = 1 AND leaving_links = 0 AND unknown_members = 0 AS is_component",
            "component_id = smallest AS label_is_smallest",
        )
    )


def _count_overlaps(graph: Graph, labels: DataFrame, *by: str) -> DataFrame:
    """Count the nodes that each claimed ``label`` shares with each true component."""
    return (
        labels.selectExpr(*by, "node", "component_id AS label")
        .join(graph.labels, "node")
        .groupBy(*by, "label", "component_id")
        .agg(expr("count(*) AS shared_nodes"))
    )


def pair_agreement(graph: Graph, deduped_claims: DataFrame) -> DataFrame:
    """Compute each labeler's pairwise precision and recall from group sizes alone.

    Pairs are counted as decimals, so the ratios stay correct even when a count overflows bigint
    and is reported as null.
    """
    group_cols = ("labeler", "label", "component_id")
    sizes = (
        _count_overlaps(graph, deduped_claims, "labeler")
        .groupingSets(
            [group_cols, ("labeler", "label"), ("labeler", "component_id")], *group_cols
        )
        .agg(expr("sum(shared_nodes) AS size"))
        .selectExpr("*", "cast(size AS decimal(19, 0)) * (size - 1) / 2 AS pairs")
    )
    metric_filters = {
        "true_pairs": "label IS NULL",
        "claimed_pairs": "component_id IS NULL",
        "agreed_pairs": "label IS NOT NULL AND component_id IS NOT NULL",
    }
    agg_exprs = (
        f"sum(pairs) FILTER (WHERE {predicate}) AS {name}"
        for name, predicate in metric_filters.items()
    )
    return (
        sizes.groupBy("labeler")
        .agg(
            expr("sum(size) FILTER (WHERE label IS NULL) AS shared_nodes"),
            *map(expr, agg_exprs),
        )
        .selectExpr(
            "labeler",
            "shared_nodes",
            *(f"try_cast({name} AS bigint) AS {name}" for name in metric_filters),
            "try_divide(double(agreed_pairs), double(claimed_pairs)) AS pair_precision",
            "try_divide(double(agreed_pairs), double(true_pairs)) AS pair_recall",
        )
    )


def inherit_ids(graph: Graph, published_labels: DataFrame) -> DataFrame:
    """Assign each published label to at most one component, keeping ids stable across reruns.

    Each label is matched to the component it overlaps most. A component with several candidate
    labels takes the one with the largest overlap. Ties go to the smaller id.
    """
    best_matches = (
        _count_overlaps(graph, published_labels)
        .groupBy("label")
        .agg(expr("min(struct(-shared_nodes AS lack, component_id)) AS offer"))
        .groupBy("offer.component_id")
        .agg(expr("min(struct(offer.lack, label)) AS taken"))
    )
    return graph.components.join(best_matches, "component_id", "left").selectExpr(
        "component_id",
        "num_nodes",
        "taken.label AS inherited_id",
        "coalesce(-taken.lack, 0) AS shared_nodes",
    )


def resolve_chains(labeling: DataFrame) -> DataFrame:
    """Resolve each node's label transitively by pointer doubling.

    The status is ``resolved`` if the chain ends at a self-labeled node, ``dangling`` if it ends at
    an id with no label, and ``cycle`` otherwise. An unfinished acyclic chain always has a node that
    terminates in the next pass, so once a pass makes no progress only cycles remain.
    """
    initial_chains = labeling.selectExpr(
        "node",
        "IF(node = component_id, true, NULL) AS resolved",
        "component_id AS final_id",
        "bigint(node <> component_id) AS hops",
    )
    chains, pending = materialize_parts(initial_chains, "true", "resolved IS NULL")
    previous_count = None
    while row_count(pending) not in (0, previous_count):
        previous_count = row_count(pending)
        previous_chains = chains
        next_cols = (
            f"{name} AS next_{name}" for name in ("resolved", "final_id", "hops")
        )
        extended = lookup(pending, chains, "node AS final_id", *next_cols).selectExpr(
            "node",
            "IF(next_final_id IS NULL, false, next_resolved) AS resolved",
            "coalesce(next_final_id, final_id) AS final_id",
            "hops + coalesce(next_hops, 0) AS hops",
        )
        terminated = chains.filter("resolved IS NOT NULL")
        chains, pending = materialize_parts(
            terminated.union(extended), "true", "resolved IS NULL"
        )
        release(previous_chains)
    return chains.selectExpr(
        "node",
        "IF(resolved IS NULL, 'cycle', IF(resolved, 'resolved', 'dangling')) AS status",
        "IF(resolved IS NULL, NULL, final_id) AS final_id",
        "IF(resolved IS NULL, NULL, hops) AS hops",
    )
