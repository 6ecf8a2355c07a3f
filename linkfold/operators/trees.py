"""Queries on rooted trees using binary lifting, in O(log depth) joins."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from linkfold.plans.joins import lookup, lookup_ends
from linkfold.plans.scratch import register_row_count, materialize, row_count


class Forest:
    """Rooted trees from a materialized (node, parent, hops) table, where ``hops`` is the depth.

    For each stride 1, 2, 4, ... a table maps every sufficiently deep node to its ancestor at that
    distance. Any distance is a sum of these strides, and the tables shrink as the stride grows.
    """

    def __init__(self, tree: DataFrame):
        max_depth = tree.agg(F.max("hops")).first()[0] or 0
        parents = tree.filter("parent IS NOT NULL").selectExpr(
            "node", "parent AS ancestor"
        )
        self._strides = {1: register_row_count(parents, row_count(tree))}
        while 2 * (stride := max(self._strides)) <= max_depth:
            ancestors = self._strides[stride]
            halfway = ancestors.toDF("node", "halfway")
            doubled = lookup(
                halfway, ancestors, "node AS halfway", "ancestor", how="inner"
            )
            self._strides[2 * stride] = materialize(doubled.select("node", "ancestor"))

    def _longest_first(
        self, max_stride: float = math.inf
    ) -> list[tuple[int, DataFrame]]:
        strides = reversed(self._strides.items())
        return [
            (stride, ancestors) for stride, ancestors in strides if stride <= max_stride
        ]

    def _climb(
        self,
        rows: DataFrame,
        distance: str,
        step: Callable[[DataFrame, int, DataFrame], DataFrame],
        max_stride: float = math.inf,
    ) -> DataFrame:
        """Apply ``step(rows, stride, ancestors)`` for each stride, longest first.

        Each row starts at the longest stride within its ``distance``, so rows from shallow trees
        skip the joins that only deep trees need.
        """
        rows, active = materialize(rows), []
        for stride, ancestors in self._longest_first(max_stride):
            new_rows = rows.filter(f"{distance} BETWEEN {stride} AND {2 * stride - 1}")
            active = [
                step(reduce(DataFrame.unionByName, active, new_rows), stride, ancestors)
            ]
        return reduce(DataFrame.unionByName, active, rows.filter(f"{distance} < 1"))

    def with_meeting_depth(
        self, pairs: DataFrame, max_gap: float = math.inf
    ) -> DataFrame:
        """Add ``meet_hops``, the depth of the lowest common ancestor of two nodes in the same tree.

        ``pairs`` has src, dst, src_hops and dst_hops. ``max_gap`` is a known upper bound on the
        difference between the two depths, used to skip unnecessary joins.
        """
        state = pairs.selectExpr(
            "struct(*) AS pair",
            "IF(src_hops > dst_hops, src, dst) AS src",
            "IF(src_hops > dst_hops, dst, src) AS dst",
            "least(src_hops, dst_hops) AS hops",
            "abs(src_hops - dst_hops) AS gap",
        )

        def align_depths(
            rows: DataFrame, stride: int, ancestors: DataFrame
        ) -> DataFrame:
            return lookup(
                rows, ancestors, "node AS src", "ancestor", costly=True
            ).selectExpr(
                "pair",
                f"IF(gap & {stride} > 0, ancestor, src) AS src",
                "dst",
                "hops",
                "gap",
            )

        def lift_toward_lca(
            rows: DataFrame, stride: int, ancestors: DataFrame
        ) -> DataFrame:
            return lookup_ends(rows, ancestors, "ancestor", costly=True).selectExpr(
                "pair",
                "IF(src_ancestor <> dst_ancestor, src_ancestor, src) AS src",
                "IF(src_ancestor <> dst_ancestor, dst_ancestor, dst) AS dst",
                f"IF(src_ancestor <> dst_ancestor, hops - {stride}, hops) AS hops",
            )

        state = self._climb(
            register_row_count(state, row_count(pairs)), "gap", align_depths, max_gap
        )
        state = self._climb(
            state.drop("gap"), "IF(src = dst, 0, hops - 1)", lift_toward_lca
        )
        return state.selectExpr("pair.*", "IF(src = dst, hops, hops - 1) AS meet_hops")

    def subtree_totals(
        self, values: DataFrame, agg_funcs: Mapping[str, str]
    ) -> DataFrame:
        """Aggregate columns of (node, hops, ...) rows over each subtree with "sum", "min" or "max".

        Each stride propagates every partial aggregate upward once. Every distance has a unique
        binary decomposition, so each row reaches each of its ancestors exactly once. A row starts
        at the longest stride within its depth, so long strides shuffle very little data.
        """
        aggregates = [
            expr(f"{func}({name}) AS {name}") for name, func in agg_funcs.items()
        ]
        node_totals = materialize(values.groupBy("node", "hops").agg(*aggregates))

        def filter_by_depth(min_depth: int, max_depth: int) -> DataFrame:
            return node_totals.filter(f"hops BETWEEN {min_depth} AND {max_depth}").drop(
                "hops"
            )

        partial_totals = None
        for stride, ancestors in self._longest_first():
            new_rows = filter_by_depth(stride, 2 * stride - 1)
            partial_totals = (
                (new_rows if partial_totals is None else partial_totals.union(new_rows))
                .groupBy("node")
                .agg(*aggregates)
                .join(ancestors, "node", "left")
                .selectExpr("explode(array(node, ancestor)) AS node", *agg_funcs)
                .filter("node IS NOT NULL")
            )
        return (
            partial_totals.union(filter_by_depth(0, 0)).groupBy("node").agg(*aggregates)
        )

    def paths(self, pairs: DataFrame, key: str) -> DataFrame:
        """Return (key, path) from src to dst. See ``with_meeting_depth`` for the input columns."""
        segments = self.with_meeting_depth(pairs).selectExpr(
            key,
            """stack(2, src, 0, 1, src_hops - meet_hops,
                        dst, src_hops + dst_hops - 2 * meet_hops, -1, dst_hops - meet_hops - 1)
               AS (node, place, direction, remaining)""",
        )

        def split_segments(
            rows: DataFrame, stride: int, ancestors: DataFrame
        ) -> DataFrame:
            return (
                lookup(rows, ancestors, "node", "ancestor", costly=True)
                .selectExpr(
                    key,
                    f"""stack(2, node, place, direction, least(remaining, {stride - 1}),
                                 ancestor, place + direction * {stride}, direction,
                                 remaining - {stride})
                        AS (node, place, direction, remaining)""",
                )
                .filter("remaining >= 0")
            )

        segments = self._climb(
            segments.filter("remaining >= 0"), "remaining", split_segments
        )
        return segments.groupBy(key).agg(
            expr("sort_array(collect_list(struct(place, node))).node AS path")
        )


def tree_paths(tree: DataFrame, pairs: DataFrame, key: str) -> DataFrame:
    """Return paths like ``Forest.paths``, for materialized pairs with src_parent and dst_parent.

    Most nodes of a shallow tree are leaves, which can only be path endpoints. Paths are therefore
    computed between the endpoints' parents, using ancestor tables that exclude leaves. Identical,
    adjacent and sibling endpoints need no traversal.
    """
    short_path = expr("""CASE WHEN src = dst THEN array(src)
                WHEN src_parent = dst OR dst_parent = src THEN array(src, dst)
                WHEN src_parent = dst_parent THEN array(src, src_parent, dst) END""")
    distant_pairs = pairs.filter(short_path.isNull())
    parent_pairs = distant_pairs.selectExpr(
        key,
        *(
            f"coalesce({endpoint}_parent, {endpoint}) AS {endpoint}"
            for endpoint in ("src", "dst")
        ),
        *(
            f"greatest({endpoint}_hops - 1, 0) AS {endpoint}_hops"
            for endpoint in ("src", "dst")
        ),
    )
    parents = tree.filter("hops > 1").selectExpr("parent AS node").distinct()
    internal_nodes = tree.filter("hops > 0").join(parents, "node", "left_semi")
    forest = Forest(materialize(internal_nodes.select("node", "parent", "hops")))
    parent_paths = forest.paths(
        register_row_count(parent_pairs, row_count(pairs)), key
    ).toDF("_key", "path")

    # An endpoint that is an ancestor of the other is already on the path, next to its own parent.
    prepend_src = """CASE src WHEN path[0] THEN path
                           WHEN get(path, 1) THEN slice(path, 2, size(path))
                           ELSE concat(array(src), path) END"""
    append_dst = """CASE dst WHEN element_at(path, -1) THEN path
                         WHEN try_element_at(path, -2) THEN slice(path, 1, size(path) - 1)
                         ELSE concat(path, array(dst)) END"""
    return (
        distant_pairs.join(parent_paths, col(key).eqNullSafe(col("_key")))
        .withColumn("path", expr(prepend_src))
        .select(key, expr(append_dst).alias("path"))
        .union(pairs.filter(short_path.isNotNull()).select(key, short_path))
    )
