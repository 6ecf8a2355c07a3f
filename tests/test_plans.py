import itertools
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import desc, spark_partition_id

from linkfold import label_nodes
from linkfold.functions.arrays import find_component_roots
from linkfold.plans import scratch
from linkfold.plans.buckets import (
    BUCKET_BYTES_SETTING,
    BUCKET_SETTING,
    TaskLimits,
    apply_in_buckets,
    apply_in_slices,
)
from linkfold.plans.joins import BROADCAST_SETTING, HOT_KEY_SETTING, lookup, placed
from linkfold.plans.ordering import with_offsets
from tests import graphs
from tests.graphs import row_multiset, rows_by_key
from tests.sandbox import parametrize_limits, cramped


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def get_table_dir(df):
    return Path(urlparse(df.inputFiles()[0]).path).parent


@pytest.fixture
def skewed_rows(spark):
    key_expr = "CASE id % 3 WHEN 0 THEN 5 WHEN 1 THEN NULL ELSE id END AS key"
    return spark.range(9_000).selectExpr("id", key_expr)


@pytest.fixture
def keyed_table(spark):
    return spark.range(4_000).selectExpr("int(id) AS node", "-id AS value")


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@parametrize_limits
def test_lookup_matches_plain_join(skewed_rows, keyed_table, limits, how):
    expected_df = skewed_rows.join(keyed_table.toDF("key", "value"), "key", how)
    assert row_multiset(
        lookup(skewed_rows, keyed_table, "node AS key", "value", how=how)
    ) == row_multiset(expected_df)


@cramped
def test_hot_and_null_keys_are_spread_across_partitions(
    skewed_rows, keyed_table, limits, configure
):
    configure({HOT_KEY_SETTING: 200, "spark.sql.adaptive.enabled": "false"})
    joined_df = lookup(skewed_rows, keyed_table, "node AS key", "value")
    partition_sizes = rows_by_key(joined_df.groupBy(spark_partition_id()).count())
    assert max(partition_sizes.values()) < 1.5 * 9_000 / 8


def test_lookup_broadcasts_only_within_size_threshold(
    skewed_rows, keyed_table, configure, capsys
):
    def uses_broadcast(max_bytes, column):
        configure(
            {BROADCAST_SETTING: max_bytes, "spark.sql.autoBroadcastJoinThreshold": -1}
        )
        joined_df = lookup(skewed_rows, keyed_table, "node AS key", column)
        return "Broadcast" in get_query_plan(joined_df, capsys)

    assert uses_broadcast(4_000 * 24, "value")
    assert not uses_broadcast(4_000 * 24 - 1, "value")
    assert uses_broadcast(4_000 * 132, "repeat('x', 100) AS text")
    assert not uses_broadcast(4_000 * 132, "repeat('é', 100) AS text")
    assert not uses_broadcast(4_000 * 132, "array_repeat(value, 20) AS list")
    assert not uses_broadcast(10**9, "map(1, value) AS nested")


@cramped
def test_lookup_uses_shuffled_hash_join_when_partitions_fit_in_memory(
    skewed_rows, keyed_table, limits, configure, capsys
):
    configure({BROADCAST_SETTING: 4_000 * 24 // 8})
    plan = get_query_plan(
        lookup(skewed_rows, keyed_table, "node AS key", "value"), capsys
    )
    assert "ShuffledHashJoin" in plan and "_salt" in plan


@pytest.mark.parametrize("hot_rows", [200, 100_000])
@cramped
def test_lookup_does_not_reshuffle_prepartitioned_rows(
    skewed_rows, keyed_table, limits, configure, capsys, hot_rows
):
    configure({HOT_KEY_SETTING: hot_rows})
    expected = row_multiset(
        skewed_rows.join(keyed_table.toDF("key", "value"), "key", "left")
    )
    with placed(skewed_rows, "key") as partitioned_df:
        joined_df = lookup(partitioned_df, keyed_table, "node AS key", "value")
        assert get_query_plan(joined_df, capsys).count("ENSURE_REQUIREMENTS") == 1
        assert row_multiset(joined_df) == expected


def test_offsets_accumulate_per_group_across_range_partitions(spark, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    df = spark.range(500).selectExpr(
        "id", "IF(id % 4 = 0, id % 3, 9) AS team", "id % 7 AS load"
    )
    result_df = with_offsets(
        df, {"place": "1L", "before": "load"}, [desc("id")], by=["team"]
    )
    sorted_rows = sorted(result_df.collect(), key=lambda row: -row.id)
    for team_id in (0, 1, 2, 9):
        team_rows = [row for row in sorted_rows if row.team == team_id]
        running_totals = list(itertools.accumulate(row.load for row in team_rows))
        assert [row.place for row in team_rows] == list(range(len(team_rows)))
        assert [row.before + row.load for row in team_rows] == running_totals


@pytest.mark.parametrize(
    "limit", [{BUCKET_SETTING: 7_000}, {BUCKET_BYTES_SETTING: 700_000}]
)
def test_slices_respect_size_limit_and_preserve_row_count(spark, configure, limit):
    def count_rows(table):
        return pa.table({"rows": [table.num_rows]})

    configure(limit)
    names_df = spark.range(25_000, numPartitions=1).selectExpr("lpad(id, 96) AS name")
    sizes = [
        row.rows
        for row in apply_in_slices(names_df, count_rows, "rows bigint").collect()
    ]
    assert (len(sizes), sum(sizes)) == (4, 25_000) and max(sizes) <= 7_000


def test_bucket_count_scales_with_byte_size():
    assert TaskLimits(bucket_bytes=1_000).buckets(rows=10, size=50_000) == 50


def test_apply_in_buckets_uses_single_shuffle(spark, capsys):
    def count_rows(bucket, table):
        return pa.table({"bucket": [bucket], "rows": [table.num_rows]})

    sizes_df = apply_in_buckets(
        spark.range(10_000), ["id"], 50, count_rows, "bucket bigint, rows bigint"
    )
    assert get_query_plan(sizes_df, capsys).count("Exchange") == 1
    bucket_sizes = rows_by_key(sizes_df)
    assert sorted(bucket_sizes) == list(range(50))
    assert sum(bucket_sizes.values()) == 10_000 and max(bucket_sizes.values()) < 300


@given(st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30))))
def test_component_root_is_smallest_connected_id(pairs):
    left, right = np.array(pairs, dtype=np.int64).reshape(-1, 2).T
    expected = graphs.labels(pairs)
    assert find_component_roots(left, right, 31).tolist() == [
        expected.get(n, n) for n in range(31)
    ]


def test_temporary_tables_are_deleted_on_exit_unless_retained(spark):
    with scratch.temporary_tables():
        with scratch.temporary_tables() as retain:
            temp_df, retained_df = (
                scratch.materialize(spark.range(3)) for _ in range(2)
            )
            assert retain(retained_df) is retained_df
            table_dirs = [
                get_table_dir(df)
                for df in (temp_df, retained_df, retain(temp_df.toDF("node")))
            ]
        assert [table_dir.exists() for table_dir in table_dirs] == [False, True, True]
    assert not any(table_dir.exists() for table_dir in table_dirs)


def test_labeling_leaves_only_result_in_checkpoint_dir(spark, edge_table):
    run_dir = get_table_dir(scratch.materialize(spark.range(1))).parent
    root = (
        spark.conf.get(scratch.CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert run_dir.parent == Path(urlparse(root).path)
    existing_paths = set(run_dir.iterdir())
    labels_df = label_nodes(edge_table(graphs.mixed_graph_edges()))
    assert set(run_dir.iterdir()) - existing_paths == {get_table_dir(labels_df)}


def test_release_does_not_delete_external_tables(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "theirs"))
    external_df = spark.read.parquet(str(tmp_path / "theirs"))
    scratch.release(external_df)
    assert external_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.work_folder(
            SimpleNamespace(sparkContext=spark_context, conf={}), "labels"
        )
