"""Connected components by star contraction, using only DataFrame operations.

A node's parent is its smallest neighbor, if that is smaller than the node. Each iteration rewires a
link to a parent to the grandparent, and any other link to the parents of its two endpoints. This
combines the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
and Beyond" (2014).

Every link produces at most one link, so the state is never larger than the input. A leaf whose only
link is to its parent cannot affect other labels, so it is *retired*: it leaves the active state and
inherits the label of the node it is attached to. Late iterations needed by a few long chains
therefore read only those chains. The algorithm depends only on ids: its iteration history and
intermediate labels are independent of partitioning and row order, and labels never increase.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from linkfold.operators.edges import to_arcs, distinct_links
from linkfold.operators.regrouping import min_neighbors
from linkfold.plans.iteration import Step
from linkfold.plans.joins import lookup, lookup_ends
from linkfold.plans.scratch import (
    register_row_count,
    materialize,
    row_count,
    temporary_tables,
    write_and_count,
)

_SCHEMA = "src bigint, dst bigint, retired boolean"


@dataclass(frozen=True)
class StarStats:
    """The link count after one iteration, and how many of those links were retired."""

    iteration: int
    links: int
    retired: int
    converged: bool


class Stars:
    """Computes component labels for (src, dst) edges with 64-bit ids by star contraction."""

    stats_type = StarStats
    needs_earlier_tables = True

    def __init__(self, edges: DataFrame):
        self._edges = edges.select("src", "dst")

    def advance(self, steps: list[Step[StarStats]], path: str) -> StarStats:
        with temporary_tables():
            links = (
                self._active(steps[-1])
                if steps
                else materialize(distinct_links(self._edges))
            )
            num_links, num_retired = write_and_count(
                _contract_stars(links), path, ["true", "retired"]
            )
        return StarStats(
            len(steps) + 1, num_links, num_retired, num_links == num_retired
        )

    def labels(self, steps: list[Step[StarStats]]) -> DataFrame:
        """Return (node, component_id). A node that is still active is labeled with its parent."""
        state = self._hanging(steps)
        if not steps[-1].stats.converged:
            active = self._active(steps[-1])
            state = _replace_src_with_parent(state, _find_parents(active)).union(active)
        unlinked = self._edges.filter("src = dst OR src IS NULL OR dst IS NULL")
        return min_neighbors(state.union(unlinked)).toDF("node", "component_id")

    def _hanging(self, steps: list[Step[StarStats]]) -> DataFrame:
        """Map each retired node (dst) to its nearest active ancestor (src) by pointer jumping.

        A node always retires before its parent, so there is at most one hop per iteration.
        """
        num_retired = sum(step.stats.retired for step in steps)
        retired = register_row_count(self._read(steps, "retired"), num_retired)
        for _ in range((len(steps) - 1).bit_length()):
            retired = register_row_count(materialize(retired), num_retired)
            retired = _replace_src_with_parent(
                retired, register_row_count(retired.toDF("parent", "node"), num_retired)
            )
        return retired

    def _active(self, step: Step[StarStats]) -> DataFrame:
        return register_row_count(
            self._read([step], "NOT retired"), step.stats.links - step.stats.retired
        )

    def _read(self, steps: list[Step[StarStats]], condition: str) -> DataFrame:
        links = self._edges.sparkSession.read.schema(_SCHEMA).parquet(
            *(s.path for s in steps)
        )
        return links.filter(condition).select("src", "dst")


def _find_parents(links: DataFrame) -> DataFrame:
    arcs_by_node = to_arcs(links).groupBy("node")
    parents = arcs_by_node.agg(
        expr("min(neighbor) AS parent"), expr("count(*) = 1 AS leaf")
    )
    return register_row_count(parents.filter("parent < node"), row_count(links))


def _replace_src_with_parent(links: DataFrame, parents: DataFrame) -> DataFrame:
    with_parents = lookup(links, parents, "node AS src", "parent", costly=True)
    return with_parents.selectExpr("coalesce(parent, src) AS src", "dst")


def _contract_stars(links: DataFrame) -> DataFrame:
    return (
        lookup_ends(links, _find_parents(links), "parent", "leaf")
        .selectExpr(
            "coalesce(src_parent, src) AS one",
            "IF(dst_parent = src, dst, dst_parent) AS other",
            "dst_leaf",
        )
        .filter("one <> other")
        .groupBy(expr("least(one, other) AS src"), expr("greatest(one, other) AS dst"))
        .agg(F.max("dst_leaf").alias("retired"))
    )
