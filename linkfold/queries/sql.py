"""Shared common table expressions (CTEs) used to build the ``_SQL`` statements."""

from __future__ import annotations


def components(name: str, edges: str, by: str = "0") -> str:
    """Build CTE ``name(graph, node, component_id, component_size)`` using min-label propagation."""
    return f"""
{name}_arcs AS MATERIALIZED (
    SELECT DISTINCT {by} AS graph, unnest([src, dst]) AS node, unnest([dst, src]) AS neighbor
    FROM {edges}),
{name}_least(graph, node, component_id) USING KEY (graph, node) AS (
    SELECT DISTINCT graph, node, node FROM {name}_arcs WHERE node IS NOT NULL
    UNION ALL
    SELECT a.graph, a.node, min(sent.component_id)
    FROM {name}_least sent
    JOIN {name}_arcs a ON a.neighbor = sent.node AND a.graph IS NOT DISTINCT FROM sent.graph
    JOIN recurring.{name}_least held
      ON held.node = a.node AND held.graph IS NOT DISTINCT FROM a.graph
    WHERE sent.component_id < held.component_id
    GROUP BY ALL),
{name} AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY graph, component_id) AS component_size
    FROM {name}_least)"""


def distances(name: str, sources: str) -> str:
    """Build CTE ``name(node, source, hops, parent)`` using breadth-first search over ``arcs``."""
    return f"""
{name}(node, source, hops, parent) USING KEY (node) AS (
    SELECT node, node, 0, NULL::BIGINT FROM {sources}
    UNION ALL
    SELECT a.node, min(f.source), min(f.hops) + 1, min(f.node)
    FROM {name} f JOIN arcs a ON a.neighbor = f.node
    WHERE a.node NOT IN (SELECT node FROM recurring.{name})
    GROUP BY a.node)"""


def strip_whitespace(expr: str) -> str:
    return rf"regexp_replace({expr}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def as_id(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN try_cast({expr} AS BIGINT) END"


GRAPH = """
nodes AS (
    SELECT DISTINCT node FROM (SELECT unnest([src, dst]) AS node FROM graph_edges)
    WHERE node IS NOT NULL),
links AS MATERIALIZED (
    SELECT least(src, dst) AS src, greatest(src, dst) AS dst, count(*) AS input_rows,
           coalesce(max(weight) FILTER (weight BETWEEN 0 AND 1), 0) AS strength
    FROM graph_edges e WHERE e.src <> e.dst GROUP BY 1, 2),
arcs AS MATERIALIZED (SELECT unnest([src, dst]) AS node, unnest([dst, src]) AS neighbor FROM links),
degrees AS (
    SELECT node, count(neighbor) AS degree FROM nodes LEFT JOIN arcs USING (node) GROUP BY node)"""

LABELED_GRAPH = f"{GRAPH}, {components('labeled', 'graph_edges')}"

CLAIMS = """
claims AS (
    SELECT labeler, node, arg_max(component_id, row_id) AS label,
           count(DISTINCT component_id) > 1 AS conflicting
    FROM claimed_labels WHERE node IS NOT NULL AND component_id IS NOT NULL GROUP BY ALL),
legacy AS (SELECT node, label FROM claims WHERE labeler = 'legacy'),
outside AS (SELECT node, label FROM claims WHERE labeler = 'external')"""

PARSED_LINES = rf"""
split_lines AS (
    SELECT *, regexp_split_to_array({strip_whitespace("line_text")}, '[, \t\n\x0B\f\r]+') AS fields
    FROM edge_lines),
parsed_lines AS (
    SELECT file_name, line_no, {as_id("fields[1]")} AS src, {as_id("fields[2]")} AS dst,
           CASE WHEN fields = [''] THEN 'blank'
                WHEN coalesce(fields[2], '') = '' THEN 'too_few_fields'
                WHEN src IS NULL OR dst IS NULL THEN 'bad_id'
                ELSE 'ok' END AS status
    FROM split_lines)"""

VALIDATED_EXPORTS = f"""
checked_exports AS (
    SELECT row_id, {as_id(strip_whitespace("one"))} AS src, {as_id(strip_whitespace("other"))} AS dst,
           CASE WHEN (src IS NULL) <> (one IS NULL) OR (dst IS NULL) <> (other IS NULL)
                THEN 'bad_id'
                ELSE ['ok', 'one_end', 'empty'][1 + (src IS NULL)::INT + (dst IS NULL)::INT]
           END AS status
    FROM (SELECT row_id, src AS one, dst AS other FROM edge_exports))"""

LATEST_VALID_EVENTS = """
deciding AS (
    SELECT least(f.src, f.dst) AS src, greatest(f.src, f.dst) AS dst, op, event_id
    FROM edge_feed f
    WHERE op IN ('add', 'remove') AND event_time IS NOT NULL AND f.src <> f.dst
    QUALIFY row_number() OVER (PARTITION BY least(f.src, f.dst), greatest(f.src, f.dst)
                               ORDER BY event_time DESC, event_id DESC) = 1)"""
