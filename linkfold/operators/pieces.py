"""Task-local processing of a graph's small components, avoiding a shuffle per iteration."""

from __future__ import annotations

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame

from linkfold.plans.buckets import TaskLimits, apply_in_buckets
from linkfold.plans.joins import lookup
from linkfold.plans.scratch import register_row_count, materialize_parts, row_count

# A bucket fits this many small components, even if each is a complete directed graph.
_COMPONENTS_PER_BUCKET = 32
# An edge and the arrays for its two endpoints count as this many rows when sizing buckets.
_ROWS_PER_EDGE = 4


def split_by_size(edges: DataFrame, labels: DataFrame) -> list[DataFrame]:
    """Split distinct edges into those of small components and those of large components.

    Both are materialized as (src, dst, component_id); ``component_id`` is null for large ones.
    """
    max_nodes = math.isqrt(
        TaskLimits.of(edges.sparkSession).bucket_rows // _COMPONENTS_PER_BUCKET
    )
    small_labels = register_row_count(
        labels.filter(f"component_size <= {max_nodes}"), row_count(labels)
    )
    labeled = lookup(edges, small_labels, "node AS src", "component_id")
    labeled = labeled.select("src", "dst", "component_id")
    return materialize_parts(
        labeled, "component_id IS NOT NULL", "component_id IS NULL"
    )


def apply_to_small_components(
    edges: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to size-bounded hash buckets of edges, each containing whole components."""
    num_buckets = TaskLimits.of(edges.sparkSession).buckets(
        _ROWS_PER_EDGE * row_count(edges)
    )
    return apply_in_buckets(
        edges, ["component_id"], num_buckets, lambda _, table: func(table), schema
    )
