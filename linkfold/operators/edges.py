"""Checking, cleaning and profiling edge tables.

An *edge* is an input row (src, dst). Each non-null end is a node. A *link* joins two different
nodes, has no direction and is written once, with src < dst. An *arc* is a link seen from one of
its ends, as (node, neighbor).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.types import DataType, IntegralType

from linkfold.functions.columns import with_columns_evaluated_once
from linkfold.functions.ids import strict_id, try_id

ENDPOINT_COLUMNS = ("src", "dst")

# A weight is a confidence from 0 to 1; anything else says nothing about the link.
STRENGTH_SQL = "IF(weight > 0 AND weight <= 1, double(weight), 0D)"


def require_columns(
    frame: DataFrame, required: Iterable[str] = ENDPOINT_COLUMNS
) -> None:
    """Refuse a table that lacks some of the required columns, before any job runs."""
    required = sorted(required)
    if missing := [name for name in required if name not in frame.columns]:
        raise ValueError(f"The input needs the columns {required}; missing: {missing}")


def as_edges(frame: DataFrame) -> DataFrame:
    """Convert src and dst to 64-bit ids, failing on a bad one. Other columns are kept."""
    require_columns(frame)
    if all(
        isinstance(frame.schema[end].dataType, IntegralType) for end in ENDPOINT_COLUMNS
    ):
        return frame.withColumns(
            {end: expr(f"bigint({end})") for end in ENDPOINT_COLUMNS}
        )
    return _convert_endpoints(frame, strict_id).select(
        [f"`{name}`" for name in frame.columns]
    )


def _convert_endpoints(
    frame: DataFrame, convert: Callable[[Column, DataType], Column]
) -> DataFrame:
    ids = {
        end: convert(col(f"raw_{end}"), frame.schema[end].dataType)
        for end in ENDPOINT_COLUMNS
    }
    return with_columns_evaluated_once(
        frame.withColumnsRenamed({end: f"raw_{end}" for end in ENDPOINT_COLUMNS}), **ids
    )


def check_ids(frame: DataFrame, strict: bool = False) -> DataFrame:
    """Convert both ends and grade each row as ok, one_end, empty or bad_id in ``status``.

    The original values move to ``raw_src`` and ``raw_dst``. A bad end becomes null, or fails the
    job if ``strict``.
    """
    require_columns(frame)
    return _convert_endpoints(frame, strict_id if strict else try_id).selectExpr(
        "*",
        """CASE WHEN src IS NULL AND raw_src IS NOT NULL THEN 'bad_id'
                WHEN dst IS NULL AND raw_dst IS NOT NULL THEN 'bad_id'
                WHEN src IS NULL AND dst IS NULL THEN 'empty'
                WHEN src IS NULL OR dst IS NULL THEN 'one_end'
                ELSE 'ok' END AS status""",
    )


def fill_null_endpoints(edges: DataFrame, *keep: str) -> DataFrame:
    """Turn a row with one null end into a loop, and drop rows with no end at all."""
    return edges.filter("src IS NOT NULL OR dst IS NOT NULL").selectExpr(
        "coalesce(src, dst) AS src", "coalesce(dst, src) AS dst", *keep
    )


def canonicalize_links(edges: DataFrame, *keep: str) -> DataFrame:
    """The rows that give a link, turned so that src < dst. Repeats remain."""
    return edges.filter("src <> dst").selectExpr(
        "least(src, dst) AS src", "greatest(src, dst) AS dst", *keep
    )


def distinct_links(edges: DataFrame) -> DataFrame:
    return canonicalize_links(edges).distinct()


def distinct_pairs(edges: DataFrame) -> DataFrame:
    """The distinct links, and a loop for each node that has one or stands beside a null."""
    ordered = edges.selectExpr("least(src, dst) AS src", "greatest(src, dst) AS dst")
    return ordered.filter("src IS NOT NULL").distinct()


def link_strengths(edges: DataFrame) -> DataFrame:
    """Each link with the largest valid weight among its rows, 0 if there is none."""
    return (
        canonicalize_links(edges, "weight")
        .groupBy(*ENDPOINT_COLUMNS)
        .agg(expr(f"max({STRENGTH_SQL}) AS strength"))
    )


def to_arcs(links: DataFrame, *keep: str) -> DataFrame:
    """Each link from both of its ends, in a single scan."""
    return links.selectExpr(
        "inline(array(struct(src AS node, dst AS neighbor), struct(dst AS node, src AS neighbor)))",
        *keep,
    )


def degrees(links: DataFrame) -> DataFrame:
    """(node, degree) for each end of the given distinct links."""
    ends = links.selectExpr("explode(array(src, dst)) AS node")
    return ends.groupBy("node").agg(expr("count(*) AS degree"))


def symmetrize(pairs: DataFrame, *keep: str) -> DataFrame:
    """Like ``arcs``, for pairs that may be loops: a loop comes out once."""
    return pairs.selectExpr(
        "*", "explode(IF(src = dst, array(src), array(src, dst))) AS node"
    ).selectExpr("node", "IF(node = src, dst, src) AS neighbor", *keep)


def self_loops(nodes: DataFrame, *keep: str) -> DataFrame:
    """An edge for each node that keeps it in a graph without linking it."""
    return nodes.selectExpr("node AS src", "node AS dst", *keep)


def distinct_nodes(edges: DataFrame) -> DataFrame:
    return (
        edges.selectExpr("explode(array(src, dst)) AS node")
        .filter("node IS NOT NULL")
        .distinct()
    )


def normalize_edges(edges: DataFrame) -> DataFrame:
    """The symmetric edge set: each link in both directions and each loop once.

    Repeats are removed before the rows are mirrored, which halves the shuffle.
    """
    return symmetrize(distinct_pairs(as_edges(edges))).toDF(*ENDPOINT_COLUMNS)


def _aggregate_pair_directions(edges: DataFrame, *by: str) -> DataFrame:
    """One row per unordered pair of ends, with its row count and the ways it was written.

    A row with one null end falls under the same pair as a loop of its other end.
    """
    return edges.groupBy(
        *by, expr("least(src, dst) AS low"), expr("greatest(src, dst) AS high")
    ).agg(
        expr("count(*) AS input_rows"),
        expr("count_if(src = dst) AS loop_rows"),
        expr("count_if(src < dst) > 0 AS upward"),
        expr("count_if(src > dst) > 0 AS downward"),
    )


def node_degrees(edges: DataFrame) -> DataFrame:
    """Every node with its distinct neighbors in total and by direction, and whether it loops."""
    return (
        _aggregate_pair_directions(as_edges(edges))
        .filter("low IS NOT NULL")
        .selectExpr(
            "loop_rows",
            """inline(array(struct(low AS node, upward AS leaves, downward AS arrives),
                            struct(high AS node, downward AS leaves, upward AS arrives)))""",
        )
        .groupBy("node")
        .agg(
            expr("count_if(leaves OR arrives) AS degree"),
            expr("count_if(leaves) AS out_degree"),
            expr("count_if(arrives) AS in_degree"),
            expr("max(loop_rows) > 0 AS has_loop"),
        )
    )


def quality_report(edges: DataFrame, by: str) -> DataFrame:
    """Account for every row of each ``by`` group: empty, half, loop, new link or repeat."""
    return (
        _aggregate_pair_directions(as_edges(edges), by)
        .groupBy(by)
        .agg(
            expr("sum(input_rows) AS input_rows"),
            expr("sum(IF(low IS NULL, input_rows, 0)) AS empty_rows"),
            expr("sum(IF(low = high, input_rows - loop_rows, 0)) AS one_end_rows"),
            expr("sum(loop_rows) AS loop_rows"),
            expr("count_if(low < high) AS distinct_links"),
            expr("count_if(upward AND downward) AS two_way_links"),
            expr("sum(IF(low < high, input_rows - 1, 0)) AS surplus_rows"),
        )
    )
