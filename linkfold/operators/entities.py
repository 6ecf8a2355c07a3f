"""Connected components for inputs other than plain integer edge lists."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    conv,
    expr,
    get,
    lit,
    lpad,
    shiftleft,
    substring,
    unhex,
)

from linkfold.functions.ids import strict_id
from linkfold.operators.components import label_nodes
from linkfold.operators.edges import require_columns
from linkfold.operators.graph import Graph
from linkfold.plans.joins import lookup
from linkfold.plans.scratch import materialize, temporary_tables

_SIGN_BIT = -(2**63)


def label_names(edges: DataFrame) -> DataFrame:
    """Label string nodes with their component's smallest name by code point. Ignores empty names."""
    require_columns(edges)
    return label_nodes(
        edges.selectExpr("nullif(src, '') AS src", "nullif(dst, '') AS dst")
    )


def label_with_registry(graph: Graph, registry: DataFrame) -> DataFrame:
    """Label all nodes in the graph or in a registry of distinct nodes, including isolated ones."""
    registered = registry.selectExpr("node", "true AS registered")
    return graph.labels.join(registered, "node", "full").selectExpr(
        "node",
        "coalesce(component_id, node) AS component_id",
        "coalesce(component_size, 1) AS component_size",
        "coalesce(registered, false) AS registered",
    )


def label_by_shared_key(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Label the ``node`` values connected by a shared key, directly or transitively.

    Each node is linked only to the smallest node with the same key, so there is one edge per row
    however many nodes share the key. A key with a null in any column creates no links.
    """
    with temporary_tables() as keep:
        node_keys = materialize(
            df.filter("node IS NOT NULL").select("node", *key_cols).distinct()
        )
        min_node_by_key = node_keys.groupBy(*key_cols).agg(expr("min(node) AS dst"))
        edges = lookup(node_keys, min_node_by_key, key_cols, "dst")
        return keep(label_nodes(edges.selectExpr("node AS src", "dst")))


def label_by_identifier(identifiers: DataFrame) -> DataFrame:
    """Label nodes by shared (id_type, id_value), after trimming and lowercasing the values."""
    normalized = identifiers.selectExpr(
        "node", "id_type", "nullif(lower(trim(id_value)), '') AS id_value"
    )
    return label_by_shared_key(normalized, ["id_type", "id_value"])


@dataclass(frozen=True)
class Relation:
    """A table whose rows link keys of one entity type to keys of another."""

    table: DataFrame
    src_type: str
    src_key: str
    dst_type: str
    dst_key: str


def label_across_tables(relations: Iterable[Relation]) -> DataFrame:
    """Label each (node_type, node_key) with its component's smallest node, by type and then key."""
    relations = list(relations)
    node_types = sorted({name for r in relations for name in (r.src_type, r.dst_type)})

    def encode_endpoint(df: DataFrame, node_type: str, key_col: str) -> Column:
        node_key = strict_id(df[key_col], df.schema[key_col].dataType)
        return _encode_node(node_types.index(node_type), node_key)

    edge_dfs = (
        r.table.select(
            encode_endpoint(r.table, r.src_type, r.src_key).alias("src"),
            encode_endpoint(r.table, r.dst_type, r.dst_key).alias("dst"),
        )
        for r in relations
    )
    return label_nodes(reduce(DataFrame.union, edge_dfs)).select(
        *_decode_node("node", node_types, "node"),
        *_decode_node("component_id", node_types, "component"),
        "component_size",
    )


def _encode_node(type_index: int, key: Column) -> Column:
    """Encode (type, key) as 10 bytes, flipping the key's sign bit to preserve sort order."""
    key_hex = lpad(F.hex(key.bitwiseXOR(_SIGN_BIT)), 16, "0")
    return unhex(concat(lit(f"{type_index:04X}"), key_hex))


def _decode_node(
    column: str, node_types: list[str], prefix: str
) -> tuple[Column, Column]:
    def read_uint(start: int, length: int) -> Column:
        return conv(F.hex(substring(column, start, length)), 16, 10).cast("bigint")

    key = (
        shiftleft(read_uint(3, 4), 32).bitwiseOR(read_uint(7, 4)).bitwiseXOR(_SIGN_BIT)
    )
    node_type = get(lit(node_types), read_uint(1, 2).cast("int"))
    return node_type.alias(f"{prefix}_type"), key.alias(f"{prefix}_key")
