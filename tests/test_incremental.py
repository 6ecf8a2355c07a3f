import random
from collections import Counter
from datetime import date, datetime

import pytest

from linkfold.operators import incremental, timeline
from linkfold.sources.tables import create_local_table
from linkfold.sources.versioned import Table
from tests import graphs
from tests.graphs import row_multiset, rows_by_key
from tests.sandbox import parametrize_limits

pytestmark = pytest.mark.concurrent

FEED_SCHEMA = (
    "event_id bigint, op string, src bigint, dst bigint, event_time timestamp_ntz"
)


def july_timestamp(day):
    return datetime(2025, 7, day)


@parametrize_limits
def test_incremental_batches_match_full_recompute(spark, edge_table, limits, tmp_path):
    edges = graphs.mixed_graph_edges()
    labels_table = Table(spark, str(tmp_path), ["node"])
    for start, end in ((0, 120), (120, 170), (170, len(edges))):
        incremental.add_edges(labels_table, edge_table(edges[start:end]))
        assert rows_by_key(labels_table.read()) == graphs.labels(edges[:end])


def test_only_changed_rows_are_written(spark, edge_table, tmp_path):
    labels_table = Table(spark, str(tmp_path), ["node"])
    incremental.add_edges(labels_table, edge_table([(2, 3), (5, 6), (8, 9)]))
    batch_df = edge_table([(3, 6), (9, 10), (11, None)])
    assert rows_by_key(
        incremental.compute_label_changes(labels_table.read(), batch_df)
    ) == {5: 2, 6: 2, 10: 8, 11: 11}

    incremental.add_edges(labels_table, batch_df)
    files_before = set(tmp_path.rglob("*"))
    incremental.add_edges(labels_table, batch_df)
    assert set(tmp_path.rglob("*")) == files_before


@parametrize_limits
def test_edge_removals_split_and_additions_merge_components(
    spark, edge_table, limits, tmp_path
):
    rng = random.Random(3)
    edges = graphs.mixed_graph_edges()
    nodes = sorted(graphs.neighbors(edges))
    links = sorted(graphs.links(edges))
    removed = rng.sample(links, 40)
    added = [
        (rng.choice(nodes), new_node) for new_node in (-9000, 9000, 9000)
    ] + removed[:3]
    events = [
        ("remove", dst, src, july_timestamp(2)) for src, dst in [*removed, (7001, 7002)]
    ]
    events += [("add", src, dst, july_timestamp(3)) for src, dst in added] + [
        ("add", *removed[5], july_timestamp(1))
    ]
    feed_df = create_local_table(
        spark,
        [(event_id, *event) for event_id, event in enumerate(events)] * 2,
        FEED_SCHEMA,
    )

    labels_table = Table(spark, str(tmp_path), ["node"])
    incremental.add_edges(labels_table, edge_table(edges))
    incremental.apply_feed(labels_table, edge_table(edges), feed_df)
    expected_edges = [*set(links) - set(removed), *added, *zip(nodes, nodes)]
    assert rows_by_key(labels_table.read()) == graphs.labels(expected_edges)


@pytest.mark.parametrize("order", [(0, 1, 0), (1, 0, 1)])
def test_merge_feed_is_idempotent_and_order_independent(
    spark, edge_table, tmp_path, order
):
    batches = [
        [
            (1, "remove", 2, 1, july_timestamp(5)),
            (2, "add", 5, 6, july_timestamp(5)),
            (3, "remove", 7, 8, july_timestamp(5)),
        ],
        [
            (4, "add", 1, 2, july_timestamp(4)),
            (5, "remove", 6, 5, july_timestamp(5)),
            (6, "add", 8, 7, july_timestamp(6)),
        ],
    ]
    links_table = Table(spark, str(tmp_path), ["src", "dst"])
    links_table.replace(incremental.initial_links(edge_table([(1, 2), (4, 3), (9, 9)])))
    for batch_index in order:
        files_before = set(tmp_path.rglob("*"))
        incremental.merge_feed(
            links_table, create_local_table(spark, batches[batch_index], FEED_SCHEMA)
        )
    assert set(tmp_path.rglob("*")) == files_before
    assert rows_by_key(links_table.read().drop("last_event_time"), 2) == {
        (1, 2): (False, 1, True),
        (3, 4): (True, None, True),
        (5, 6): (False, 5, False),
        (7, 8): (True, 6, False),
    }


def test_detects_invalid_events(spark):
    invalid_events = [
        (1, "Add", 1, 2, july_timestamp(1)),
        (2, None, 1, 2, july_timestamp(1)),
        (3, "add", 1, 1, july_timestamp(1)),
        (4, "add", 1, None, july_timestamp(1)),
        (5, "remove", 1, 2, None),
    ]
    feed_df = create_local_table(
        spark, [*invalid_events, (6, "add", 1, 2, july_timestamp(1))], FEED_SCHEMA
    )
    assert row_multiset(incremental.invalid_events(feed_df)) == Counter(invalid_events)


def test_growth_accumulates_across_month_batches(edge_table):
    rng = random.Random(4)
    timestamps = [
        None,
        *(datetime(2025, month, 31, 23, 59) for month in (1, 3, 5, 8, 10)),
    ]
    rows = [(*edge, rng.choice(timestamps)) for edge in graphs.mixed_graph_edges()]
    rows.append((None, None, datetime(2024, 12, 1)))

    expected = {date(2024, 12, 1): (0, 0, 0, 0)}
    for month_end in timestamps[1:]:
        cumulative_edges = [
            (src, dst) for src, dst, seen_at in rows if seen_at and seen_at <= month_end
        ]
        sizes = Counter(graphs.labels(cumulative_edges).values())
        graph_stats = (
            sizes.total(),
            len(graphs.links(cumulative_edges)),
            len(sizes),
            max(sizes.values()),
        )
        expected[month_end.date().replace(day=1)] = graph_stats
    growth_df = timeline.growth_by_month(
        edge_table(rows, "seen timestamp_ntz"), "seen", months_per_run=2
    )
    assert rows_by_key(growth_df) == expected
