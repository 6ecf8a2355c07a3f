"""Parsing, cleaning and profiling edges before they are labeled."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkfold.operators import edges
from linkfold.plans.scratch import work_folder
from linkfold.queries import sql
from linkfold.queries.inputs import read_main_edges
from linkfold.sources.edge_text import MALFORMED, parse_edge_lines
from linkfold.sources.exports import Export
from linkfold.sources.tables import read_table


def edge_text_parse(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse each non-blank line into an edge or error status; quarantine raw malformed lines."""
    parsed_df = parse_edge_lines(read_table(spark, data_dir, "edge_lines"))
    quarantine = Export(spark, output or work_folder(spark, "bad-lines"))
    quarantine.write(parsed_df.filter(MALFORMED).drop("src", "dst"))
    return parsed_df.filter("status <> 'blank'").select(
        "file_name", "line_no", "status", "src", "dst"
    )


PARSED_EDGE_LINES_SQL = f"""
WITH {sql.PARSED_LINES}
SELECT file_name, line_no, status,
       IF(status = 'ok', src, NULL) AS src, IF(status = 'ok', dst, NULL) AS dst
FROM parsed_lines WHERE status <> 'blank'"""


def edge_ids_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the string ids in edge_exports losslessly to 64-bit integers, with a status per row."""
    validated_df = edges.check_ids(read_table(spark, data_dir, "edge_exports"))
    return validated_df.select("row_id", "src", "dst", "status")


CONVERTED_IDS_SQL = f"WITH {sql.VALIDATED_EXPORTS} SELECT * FROM checked_exports"


def edges_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symmetrize and deduplicate graph_edges."""
    return edges.normalize_edges(read_main_edges(spark, data_dir))


SYMMETRIC_EDGES_SQL = """
WITH filled AS (SELECT coalesce(src, dst) AS a, coalesce(dst, src) AS b FROM graph_edges)
SELECT DISTINCT unnest([a, b]) AS src, unnest([b, a]) AS dst FROM filled WHERE a IS NOT NULL"""


def node_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each node's distinct neighbors to identify hubs and isolated nodes."""
    return edges.node_degrees(read_main_edges(spark, data_dir))


NODE_DEGREES_SQL = f"""
WITH {sql.GRAPH}
SELECT node, degree,
       (SELECT count(DISTINCT dst) FROM graph_edges WHERE src = node AND dst <> node) AS out_degree,
       (SELECT count(DISTINCT src) FROM graph_edges WHERE dst = node AND src <> node) AS in_degree,
       node IN (SELECT src FROM graph_edges WHERE src = dst) AS has_loop
FROM degrees"""


def edge_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count empty, single-endpoint, self-loop, distinct and duplicate edges per edge kind."""
    return edges.quality_report(read_main_edges(spark, data_dir), by="kind")


EDGE_QUALITY_SQL = """
SELECT kind, count(*) AS input_rows,
       count(*) FILTER (src IS NULL AND dst IS NULL) AS empty_rows,
       count(*) FILTER ((src IS NULL) <> (dst IS NULL)) AS one_end_rows,
       count(*) FILTER (src = dst) AS loop_rows,
       count(DISTINCT (least(src, dst), greatest(src, dst))) FILTER (src <> dst) AS distinct_links,
       count(DISTINCT (src, dst)) FILTER (src <> dst) - distinct_links AS two_way_links,
       count(*) FILTER (src <> dst) - distinct_links AS surplus_rows
FROM graph_edges GROUP BY kind"""
