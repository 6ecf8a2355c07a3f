"""Queries that expose each step of minimum-neighbor regrouping, for debugging convergence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkfold.operators import regrouping
from linkfold.operators.components import connected_components, iteration_history
from linkfold.queries import sql
from linkfold.queries.inputs import read_main_edges

_ITERATION_CAP = 2

_INITIAL_STATE_CTE = (
    f"{sql.GRAPH}, start AS (FROM arcs UNION ALL SELECT node, node FROM nodes)"
)

_EMISSIONS_CTE = f"""{_INITIAL_STATE_CTE},
paired AS (SELECT *, min(neighbor) OVER (PARTITION BY node) AS low FROM start),
emissions AS (
    SELECT low AS node, neighbor FROM paired
    UNION ALL SELECT neighbor, low FROM paired WHERE neighbor <> low
    UNION ALL SELECT DISTINCT node, node FROM paired)"""

# The adjacency state at each iteration, up to and including the fixed point.
_STATES_CTE = f"""{_INITIAL_STATE_CTE},
run(iteration, node, neighbor, low, repeated) AS (
    SELECT 0, node, neighbor, min(neighbor) OVER (PARTITION BY node), false FROM start
    UNION ALL
    SELECT iteration + 1, a, b, min(b) FILTER (emitted) OVER (PARTITION BY a),
           bool_and(emitted AND held) OVER ()
    FROM (SELECT iteration, a, b, bool_or(fresh) AS emitted, bool_or(NOT fresh) AS held
          FROM (SELECT iteration, unnest([false, true, true, true]) AS fresh,
                       unnest([node, low, neighbor, node]) AS a,
                       unnest([neighbor, neighbor, low, node]) AS b
                FROM run WHERE NOT repeated)
          GROUP BY ALL)
    QUALIFY emitted),
states AS (SELECT iteration, node, neighbor FROM run WHERE NOT repeated)"""


def adjacency_initial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the initial adjacency: each link in both directions, plus a self-loop per node."""
    return regrouping.initial_adjacency(read_main_edges(spark, data_dir))


INITIAL_ADJACENCY_SQL = f"WITH {_INITIAL_STATE_CTE} SELECT node, neighbor FROM start"


def min_neighbor_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's initial label: the minimum ID among itself and its direct neighbors."""
    return regrouping.min_neighbors(read_main_edges(spark, data_dir))


MIN_NEIGHBORS_SQL = f"""
WITH {_INITIAL_STATE_CTE} SELECT node, min(neighbor) AS min_neighbor FROM start GROUP BY node"""


def adjacency_with_minimum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the initial adjacency with the minimum neighbor used to regroup each pair."""
    return regrouping.adjacency_with_minimum(read_main_edges(spark, data_dir))


ADJACENCY_WITH_MINIMUM_SQL = f"""
WITH {_INITIAL_STATE_CTE}
SELECT node, neighbor, min(neighbor) OVER (PARTITION BY node) AS min_neighbor,
       neighbor = min_neighbor AS is_min_neighbor
FROM start"""


def emitted_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs emitted by the first iteration, with a count for each."""
    return regrouping.emitted_pairs(read_main_edges(spark, data_dir))


EMITTED_PAIRS_SQL = f"""
WITH {_EMISSIONS_CTE} SELECT node, neighbor, count(*) AS times_emitted FROM emissions GROUP BY ALL"""


def pair_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs added or removed by the first iteration; empty if already converged."""
    return regrouping.pair_changes(read_main_edges(spark, data_dir))


PAIR_CHANGES_SQL = f"""
WITH {_EMISSIONS_CTE}
SELECT *, 'added' AS change FROM (FROM emissions EXCEPT FROM start)
UNION ALL SELECT *, 'removed' FROM (FROM start EXCEPT FROM emissions)"""


def convergence_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pairs added and removed per iteration, including the final no-op iteration."""
    return iteration_history(read_main_edges(spark, data_dir), method="regrouping")


CONVERGENCE_HISTORY_SQL = f"""
WITH RECURSIVE {_STATES_CTE},
final AS (SELECT coalesce(max(iteration), 0) + 1 AS last FROM states),
moves AS (
    SELECT step, node, neighbor, sum(change) AS change
    FROM (SELECT *, unnest([iteration, iteration + 1]) AS step, unnest([1, -1]) AS change
          FROM states)
    GROUP BY ALL)
SELECT step AS iteration, count(*) FILTER (change > 0) AS added_edges,
       count(*) FILTER (change < 0) AS removed_edges, false AS converged
FROM moves WHERE step > 0 AND step < (FROM final) GROUP BY step
UNION ALL SELECT last, 0, 0, true FROM final"""


def capped_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels after at most two iterations, and whether they have converged."""
    result = connected_components(
        read_main_edges(spark, data_dir), _ITERATION_CAP, method="regrouping"
    )
    return result.table.selectExpr(
        "node",
        "component_id",
        f"{result.iterations} AS iterations",
        f"{result.converged} AS converged",
    )


CAPPED_LABELS_SQL = f"""
WITH RECURSIVE {_STATES_CTE}, final AS (SELECT max(iteration) AS last FROM states)
SELECT node, min(neighbor) AS component_id,
       least((FROM final) + 1, {_ITERATION_CAP}) AS iterations, (FROM final) < {_ITERATION_CAP} AS converged
FROM states WHERE iteration = least((FROM final), {_ITERATION_CAP}) GROUP BY node"""
