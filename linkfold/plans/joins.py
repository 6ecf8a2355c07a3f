"""Skew-aware many-to-one joins.

A hub node or a giant component concentrates most rows on one join key. The lookup table is
broadcast when its measured size allows. Otherwise, hot keys are detected by sampling, their rows
are salted, and the matching lookup row is replicated for each salt. Sampling only affects
partitioning, never the join result.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, desc, expr
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from linkfold.plans.buckets import TaskLimits
from linkfold.plans.scratch import has_row_count, materialize, row_count

BROADCAST_SETTING = "spark.linkfold.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024
HOT_KEY_SETTING = "spark.linkfold.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000

_SAMPLED_ROWS_PER_SALT = 50
# Only the most frequent keys are salted; adaptive query execution handles any remaining skew.
_MAX_SALTED_KEYS = 2_000
_MAX_SALTS = 4_096
_UNHASHED_TYPE = re.compile(r"\b(array<|map<|variant\b)")
_FIXED_WIDTH = (NumericType, BooleanType, DateType, TimestampType, TimestampNTZType)

# Maps each view yielded by ``placed`` to its partition keys, cached salted rows and hot key info.
_placements: WeakKeyDictionary[DataFrame, tuple] = WeakKeyDictionary()


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    *take: str,
    how: str = "left",
    costly: bool = False,
    sampled: DataFrame | None = None,
) -> DataFrame:
    """Join columns from ``table``, which must have one row per join key, onto ``rows``.

    ``on`` and ``take`` are SQL expressions over ``table``. Join key names must match ``rows``, e.g.
    ``lookup(links, labels, "node AS src", "component_id")``. ``costly`` materializes ``rows`` when
    sampling is needed, to avoid computing them twice. ``sampled`` is a materialized table with the
    same hot keys, to sample instead of ``rows``.
    """
    keys = [on] if isinstance(on, str) else list(on)
    return _join_sides(rows, table, [(keys, take)], how, costly, sampled)


def lookup_ends(
    pairs: DataFrame,
    table: DataFrame,
    *take: str,
    by: Sequence[str] = (),
    how: str = "left",
    costly: bool = False,
) -> DataFrame:
    """Look up ``src`` and ``dst`` by ``node``, adding ``src_<name>`` and ``dst_<name>``."""
    sides = [
        (
            [*by, f"node AS {endpoint}"],
            [f"{name} AS {endpoint}_{name}" for name in take],
        )
        for endpoint in ("src", "dst")
    ]
    return _join_sides(pairs, table, sides, how, costly)


@contextmanager
def placed(rows: DataFrame, *keys: str) -> Iterator[DataFrame]:
    """Repartition and cache ``rows`` so a ``lookup`` by ``keys`` shuffles only the lookup table.

    Apply filters to the lookup result rather than the yielded view. Lost partitions are
    recomputed, so the source tables of ``rows`` must outlive the block.
    """
    [skew] = _find_hot_keys(rows, [list(keys)])
    num_partitions = TaskLimits.of(rows.sparkSession).buckets(row_count(rows))
    salted_df, by = (
        (_with_salt(rows, keys, *skew), [*keys, "_salt"]) if skew[0] else (rows, keys)
    )
    cached_df = salted_df.repartition(num_partitions, *by).persist()
    try:
        # The planner only uses a cache's partitioning once the cache is populated.
        cached_df.count()
        view = cached_df.select(*rows.columns)
        _placements[view] = list(keys), cached_df, skew
        yield view
    finally:
        cached_df.unpersist()


def _join_sides(
    rows: DataFrame,
    table: DataFrame,
    sides: Sequence[tuple[Sequence[str], Sequence[str]]],
    how: str,
    costly: bool,
    sampled: DataFrame | None = None,
) -> DataFrame:
    table = materialize(table)
    views = [table.selectExpr(*on, *take) for on, take in sides]
    key_sets = [view.columns[: len(on)] for view, (on, _) in zip(views, sides)]
    size = measure_size_bytes(views[0], row_count(table))
    threshold = broadcast_budget(rows.sparkSession)

    if size <= threshold:
        for view, keys in zip(views, key_sets):
            rows = rows.join(broadcast(view), keys, how)
        return rows

    # Unique keys partition evenly. If a partition fits in memory, a hash join avoids both sorts.
    if size <= threshold * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ):
        views = [view.hint("shuffle_hash") for view in views]

    keys, cached_df, skew = _placements.get(rows, (None, None, None))
    if key_sets == [keys]:
        return _salted_join(cached_df, views[0], keys, how, *skew)

    joined_df = rows = materialize(rows) if costly else rows
    sampled = rows if sampled is None else sampled
    for view, keys, skew in zip(views, key_sets, _find_hot_keys(sampled, key_sets)):
        joined_df = _salted_join(joined_df, view, keys, how, *skew)
    return joined_df


def fits_broadcast(df: DataFrame, rows: int) -> bool:
    """Return whether the row count alone proves that ``df`` is within the broadcast threshold."""
    is_fixed_width = all(
        isinstance(field.dataType, _FIXED_WIDTH) for field in df.schema
    )
    return is_fixed_width and measure_size_bytes(df, rows) <= broadcast_budget(
        df.sparkSession
    )


def broadcast_budget(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def measure_size_bytes(df: DataFrame, rows: int) -> float:
    """Estimate in-memory size. Strings and flat arrays are measured; deeper nesting returns inf."""
    size_exprs = []
    for field in df.schema:
        dtype = field.dataType
        if isinstance(dtype, (StringType, BinaryType)):
            size_exprs.append(f"sum(8L + octet_length(`{field.name}`))")
        elif isinstance(dtype, ArrayType) and isinstance(
            dtype.elementType, _FIXED_WIDTH
        ):
            size_exprs.append(f"sum(16 + 9L * array_size(`{field.name}`))")
        elif not isinstance(dtype, _FIXED_WIDTH):
            return math.inf
    variable_bytes = (
        sum(filter(None, df.selectExpr(*size_exprs).first())) if size_exprs else 0
    )
    return rows * 8 * (1 + len(df.columns)) + variable_bytes


def _hash_expr(columns: Sequence[str]) -> str:
    return "xxhash64({})".format(", ".join(f"`{name}`" for name in columns))


def _find_hot_keys(
    rows: DataFrame, key_sets: list[list[str]]
) -> list[tuple[list[int], int]]:
    """Return the hot key hashes and the number of salts needed for each set of key columns."""
    threshold = int(
        rows.sparkSession.conf.get(HOT_KEY_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )
    if has_row_count(rows) and row_count(rows) <= threshold:
        return [([], 1)] * len(key_sets)
    fraction = min(1.0, _SAMPLED_ROWS_PER_SALT / threshold)
    hot_keys = (
        rows.selectExpr(f"array({', '.join(map(_hash_expr, key_sets))}) AS hashes")
        .sample(fraction, seed=0)
        .selectExpr("posexplode(hashes) AS (side, key_hash)")
        .groupBy("side", "key_hash")
        .agg(expr(f"count(*) / {fraction * threshold} AS load"))
        .filter("load > 1")
        .orderBy(desc("load"))
        .take(_MAX_SALTED_KEYS)
    )
    loads = [
        {r.key_hash: r.load for r in hot_keys if r.side == i}
        for i in range(len(key_sets))
    ]
    return [
        (
            list(load_by_hash),
            min(_MAX_SALTS, 8 * math.ceil(max(load_by_hash.values(), default=0))),
        )
        for load_by_hash in loads
    ]


def _salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: list[str],
    how: str,
    hot_hashes: list[int],
    num_salts: int,
) -> DataFrame:
    if not hot_hashes:
        return rows.join(table, keys, how)
    salted_df = (
        rows
        if "_salt" in rows.columns
        else _with_salt(rows, keys, hot_hashes, num_salts)
    )
    salt_count_sql = _salt_count_expr(rows, keys, hot_hashes, num_salts)
    replicated_df = table.selectExpr(
        "*", f"explode(sequence(0L, {salt_count_sql} - 1)) AS _salt"
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def _salt_count_expr(
    rows: DataFrame, keys: Sequence[str], hot_hashes: list[int], num_salts: int
) -> str:
    # Equal numbers of different types hash differently, so cast both sides to the types in `rows`.
    cast_keys = ", ".join(
        f"try_cast(`{key}` AS {dict(rows.dtypes)[key]})" for key in keys
    )
    return f"IF(xxhash64({cast_keys}) IN ({', '.join(f'{h}L' for h in hot_hashes)}), {num_salts}L, 1L)"


def _with_salt(
    rows: DataFrame, keys: Sequence[str], hot_hashes: list[int], num_salts: int
) -> DataFrame:
    # Derive the salt from row content only, so partitioning is deterministic across task retries.
    row_hash = _hash_expr(
        [name for name, dtype in rows.dtypes if not _UNHASHED_TYPE.search(dtype)]
    )
    return rows.selectExpr(
        "*",
        f"pmod({row_hash}, {_salt_count_expr(rows, keys, hot_hashes, num_salts)}) AS _salt",
    )
