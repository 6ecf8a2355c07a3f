"""Queries that summarize, partition and sample graph_edges by component."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkfold.operators import layout, summaries
from linkfold.plans.scratch import materialize, work_folder
from linkfold.queries import sql
from linkfold.queries.inputs import read_main_graph
from linkfold.sources.exports import Export
from linkfold.sources.tables import read_table


def component_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the graph's node, link and component counts as a single row."""
    return summaries.count_components(read_main_graph(spark, data_dir))


COMPONENT_COUNT_SQL = f"""
WITH RECURSIVE {sql.LABELED_GRAPH}
SELECT count(*) AS num_nodes, (SELECT count(*) FROM links) AS num_links,
       count(DISTINCT component_id) AS num_components,
       count(*) FILTER (component_size = 1) AS num_singletons,
       coalesce(max(component_size), 0) AS largest_size
FROM labeled"""


def component_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each component's node, link and cycle counts, density and maximum degree."""
    return summaries.profile_components(read_main_graph(spark, data_dir))


COMPONENT_PROFILES_SQL = f"""
WITH RECURSIVE {sql.LABELED_GRAPH}
SELECT component_id, count(*) AS num_nodes, (sum(degree) // 2)::BIGINT AS num_links,
       max(degree) AS max_degree, num_links - num_nodes + 1 AS num_cycles,
       2 * num_links / nullif(num_nodes * (num_nodes - 1), 0) AS density
FROM labeled JOIN degrees USING (node) GROUP BY component_id"""


def component_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of component sizes."""
    return summaries.size_histogram(read_main_graph(spark, data_dir))


SIZE_HISTOGRAM_SQL = f"""
WITH RECURSIVE {sql.LABELED_GRAPH}
SELECT component_size, count(DISTINCT component_id) AS num_components, count(*) AS num_nodes,
       sum(count(*)) OVER (ORDER BY component_size) / sum(count(*)) OVER () AS cumulative_share
FROM labeled GROUP BY component_size"""


def largest_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 largest components, each with its highest-degree node."""
    return summaries.rank_largest(read_main_graph(spark, data_dir), 100)


LARGEST_COMPONENTS_SQL = f"""
WITH RECURSIVE {sql.LABELED_GRAPH}
SELECT (row_number() OVER (ORDER BY count(*) DESC, component_id))::INT AS size_rank, component_id,
       count(*) AS num_nodes, count(*) / sum(count(*)) OVER () AS node_share,
       first(node ORDER BY degree DESC, node) AS hub_node, max(degree) AS hub_degree
FROM labeled JOIN degrees USING (node) GROUP BY component_id QUALIFY size_rank <= 100"""


def component_attribute_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate registry attributes by component and select a representative node for each."""
    registry = read_table(spark, data_dir, "graph_nodes")
    return summaries.roll_up_attributes(read_main_graph(spark, data_dir), registry)


ATTRIBUTE_ROLLUP_SQL = f"""
WITH RECURSIVE {sql.LABELED_GRAPH}
SELECT component_id, count(*) AS num_nodes, count(r.node) AS registered_nodes,
       count(DISTINCT district) AS num_districts,
       coalesce(sum(activity), 0)::BIGINT AS total_activity,
       count(*) FILTER (flagged) AS flagged_nodes,
       first(r.node ORDER BY created_at NULLS LAST, r.node NULLS LAST) AS representative
FROM labeled l LEFT JOIN graph_nodes r ON r.node = l.node GROUP BY component_id"""


def giant_component_links(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the largest component as a deduplicated edge table, and return that table."""
    table = Export(spark, output or work_folder(spark, "giant-component"))
    table.write(layout.largest_component_links(read_main_graph(spark, data_dir)))
    return table.read()


GIANT_COMPONENT_LINKS_SQL = f"""
WITH RECURSIVE {sql.LABELED_GRAPH}
SELECT src, dst, component_id, input_rows FROM links JOIN labeled ON node = src
WHERE component_id = (SELECT component_id FROM labeled ORDER BY component_size DESC, 1 LIMIT 1)"""


def component_member_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each component's members as sorted arrays, in pages of 1000."""
    return layout.paginate_members(read_main_graph(spark, data_dir), 1000)


MEMBER_PAGES_SQL = f"""
WITH RECURSIVE {sql.LABELED_GRAPH},
paged AS (
    SELECT *, (row_number() OVER (PARTITION BY component_id ORDER BY node) - 1) // 1000 AS page_no
    FROM labeled)
SELECT component_id, page_no, list(node ORDER BY node) AS members, component_size
FROM paged GROUP BY ALL"""


def component_dense_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign dense IDs to nodes and components, with a contiguous node ID range per component."""
    return layout.assign_dense_ids(read_main_graph(spark, data_dir))


DENSE_IDS_SQL = f"""
WITH RECURSIVE {sql.LABELED_GRAPH}
SELECT node, component_id,
       dense_rank() OVER (ORDER BY component_size DESC, component_id) - 1 AS component_index,
       row_number() OVER (ORDER BY component_size DESC, component_id, node) - 1 AS node_index
FROM labeled"""


def component_shards(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the graph as 64 balanced shards of whole components; return the shard assignment."""
    graph = read_main_graph(spark, data_dir)
    assignment = materialize(layout.assign_shards(graph, 64))
    export = Export(spark, output or work_folder(spark, "shards"))
    export.replace(lambda path: layout.write_shards(graph, assignment, path))
    return assignment


def component_sample(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the edges of a deterministic 10% sample of components.

    Return all components with a ``sampled`` flag.
    """
    graph = read_main_graph(spark, data_dir)
    sample_filter = layout.is_sampled(fraction=0.1, seed=42)
    sample = layout.labeled_edges(graph).filter(sample_filter).drop("component_id")
    Export(spark, output or work_folder(spark, "sample")).write(sample)
    return graph.components.withColumn("sampled", sample_filter)
