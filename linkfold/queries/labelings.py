"""Queries that validate and repair the labelings supplied by other systems in claimed_labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkfold.operators import labelings
from linkfold.operators.entities import label_by_shared_key
from linkfold.plans.scratch import work_folder
from linkfold.queries import sql
from linkfold.queries.inputs import read_claimed_labeling, read_main_graph
from linkfold.sources.exports import Export
from linkfold.sources.tables import read_table


def _read_deduplicated_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelings.deduplicate_claims(read_table(spark, data_dir, "claimed_labels"))


def labeling_import(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate claims and add each group's minimum node ID as a canonical ID for comparison."""
    claims = read_table(spark, data_dir, "claimed_labels")
    deduplicated = labelings.deduplicate_claims(claims)
    quarantine = Export(spark, output or work_folder(spark, "incomplete-claims"))
    quarantine.write(labelings.incomplete_claims(claims))
    return labelings.with_canonical_ids(deduplicated)


IMPORTED_LABELINGS_SQL = f"""
WITH {sql.CLAIMS}
SELECT labeler, node, label AS component_id, conflicting,
       min(node) OVER (PARTITION BY labeler, label) AS canonical_id
FROM claims"""


def labeling_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return nodes whose legacy (left) and external (right) labels differ, ordered by node."""
    left, right = (
        read_claimed_labeling(spark, data_dir, labeler)
        for labeler in ("legacy", "external")
    )
    return labelings.diff_labelings(left, right).orderBy("node")


LABEL_DIFFERENCES_SQL = f"""
WITH {sql.CLAIMS}
SELECT node, legacy.label AS left_component, outside.label AS right_component
FROM legacy FULL JOIN outside USING (node)
WHERE left_component IS DISTINCT FROM right_component"""


def labeling_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each legacy group is a connected component and report any discrepancies."""
    legacy = read_claimed_labeling(spark, data_dir, "legacy")
    return labelings.audit_groups(read_main_graph(spark, data_dir), legacy)


GROUP_AUDIT_SQL = f"""
WITH RECURSIVE {sql.GRAPH}, {sql.CLAIMS},
sides AS (
    SELECT a.node AS src, a.neighbor AS dst, near.label, far.label AS far_label
    FROM arcs a JOIN legacy near USING (node) LEFT JOIN legacy far ON far.node = a.neighbor),
{sql.components("pieces", "sides WHERE label = far_label")},
leaving AS (
    SELECT label, count(*) AS n FROM sides WHERE far_label IS DISTINCT FROM label GROUP BY 1)
SELECT label AS component_id, count(*) AS members, count(*) - count(degree) AS unknown_members,
       count(DISTINCT coalesce(p.component_id, node)) AS pieces,
       coalesce(max(n), 0) AS leaving_links,
       pieces = 1 AND leaving_links = 0 AND unknown_members = 0 AS is_component,
       label = min(node) AS label_is_smallest
FROM legacy LEFT JOIN degrees USING (node) LEFT JOIN pieces p USING (node)
LEFT JOIN leaving USING (label)
GROUP BY label"""


def labeling_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each labeler's pairwise precision and recall against the true components."""
    return labelings.pair_agreement(
        read_main_graph(spark, data_dir), _read_deduplicated_claims(spark, data_dir)
    )


PAIR_AGREEMENT_SQL = f"""
WITH RECURSIVE {sql.LABELED_GRAPH}, {sql.CLAIMS},
partners AS (
    SELECT labeler, count(*) OVER (PARTITION BY labeler, component_id) - 1 AS truly,
           count(*) OVER (PARTITION BY labeler, label) - 1 AS claimed,
           count(*) OVER (PARTITION BY labeler, label, component_id) - 1 AS agreed
    FROM claims JOIN labeled USING (node))
SELECT labeler, count(*) AS shared_nodes, (sum(truly) // 2)::BIGINT AS true_pairs,
       (sum(claimed) // 2)::BIGINT AS claimed_pairs, (sum(agreed) // 2)::BIGINT AS agreed_pairs,
       agreed_pairs / nullif(claimed_pairs, 0) AS pair_precision,
       agreed_pairs / nullif(true_pairs, 0) AS pair_recall
FROM partners GROUP BY labeler"""


def labeling_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transitively merge legacy and external groups that share a node."""
    claims = _read_deduplicated_claims(spark, data_dir).filter(
        "labeler IN ('legacy', 'external')"
    )
    keyed = claims.selectExpr(
        "node", "labeler = 'legacy' AS is_legacy", "component_id AS label"
    )
    return label_by_shared_key(keyed, ["is_legacy", "label"]).select(
        "node", "component_id"
    )


MERGED_LABELINGS_SQL = f"""
WITH RECURSIVE {sql.CLAIMS},
stars AS (
    SELECT node AS src, max(node) OVER (PARTITION BY labeler, label) AS dst
    FROM claims WHERE labeler IN ('legacy', 'external')),
{sql.components("labeled", "stars")}
SELECT node, component_id FROM labeled"""


def label_chain_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve label chains in the draft labeling, flagging dangling references and cycles."""
    return labelings.resolve_chains(read_claimed_labeling(spark, data_dir, "draft"))


RESOLVED_CHAINS_SQL = f"""
WITH RECURSIVE {sql.CLAIMS},
draft AS (SELECT node, label FROM claims WHERE labeler = 'draft'),
ending(node, status, final_id, hops) AS (
    (SELECT node, 'resolved', node, 0::BIGINT FROM draft WHERE node = label
     UNION ALL
     SELECT node, 'dangling', label, 1 FROM draft WHERE label NOT IN (SELECT node FROM draft))
    UNION ALL
    SELECT d.node, status, final_id, hops + 1
    FROM ending e JOIN draft d ON d.label = e.node AND d.node <> d.label)
SELECT node, coalesce(status, 'cycle') AS status, final_id, hops
FROM draft LEFT JOIN ending USING (node)"""


def stable_component_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the published legacy IDs to the newly computed components."""
    legacy = read_claimed_labeling(spark, data_dir, "legacy")
    return labelings.inherit_ids(read_main_graph(spark, data_dir), legacy)


INHERITED_IDS_SQL = f"""
WITH RECURSIVE {sql.LABELED_GRAPH}, {sql.CLAIMS},
offers AS (
    SELECT label, component_id, count(*) AS n FROM legacy JOIN labeled USING (node) GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY label ORDER BY n DESC, component_id) = 1),
taken AS (
    FROM offers QUALIFY row_number() OVER (PARTITION BY component_id ORDER BY n DESC, label) = 1)
SELECT component_id, component_size AS num_nodes, label AS inherited_id,
       coalesce(n, 0) AS shared_nodes
FROM labeled LEFT JOIN taken USING (component_id) WHERE node = component_id"""
