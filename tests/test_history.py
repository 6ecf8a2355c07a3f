import random
from datetime import date, datetime, timedelta

import pytest

from linkfold.operators.history import labels_as_of, membership_history
from linkfold.queries.maintenance import component_membership_history
from tests import graphs
from tests.graphs import row_multiset, rows_by_key
from tests.sandbox import parametrize_limits

pytestmark = pytest.mark.concurrent

SEEN_AT_FIELD = "seen_at timestamp_ntz"
NEW_YEAR = datetime(2025, 1, 1)


def labels_by(rows, as_of_date):
    return graphs.labels(
        [
            (src, dst)
            for src, dst, seen_at in rows
            if seen_at and seen_at.date() <= as_of_date
        ]
    )


def reference_periods(rows):
    periods, previous_labels = {}, {}
    for day in sorted({seen_at.date() for *_, seen_at in rows if seen_at}):
        current_labels = labels_by(rows, day)
        for node, label in current_labels.items() - previous_labels.items():
            periods[node, label] = (day, None)
            if node in previous_labels:
                periods[node, previous_labels[node]] = (
                    periods[node, previous_labels[node]][0],
                    day,
                )
        previous_labels = current_labels
    return periods


@parametrize_limits
def test_history_matches_daily_full_recompute(edge_table, limits):
    rng = random.Random(0)
    timestamps = [
        None,
        *(NEW_YEAR + timedelta(hours=hours) for hours in range(0, 7 * 24, 5)),
    ]
    rows = [(*edge, rng.choice(timestamps)) for edge in graphs.mixed_graph_edges()]
    history_df = membership_history(edge_table(rows, SEEN_AT_FIELD), "seen_at")
    assert rows_by_key(history_df, 2) == reference_periods(rows)
    for as_of_date in (date(2024, 12, 31), date(2025, 1, 3), date(2030, 1, 1)):
        assert rows_by_key(labels_as_of(history_df, as_of_date)) == labels_by(
            rows, as_of_date
        )


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1, 2, None), (None, None, NEW_YEAR), (3, None, NEW_YEAR), (4, 4, NEW_YEAR)],
        [(-day, -day - 1, NEW_YEAR + timedelta(day)) for day in range(20)],
        [
            (5, 6, datetime(1901, 1, 1)),
            (4, 6, NEW_YEAR),
            (5, 1, datetime(9999, 12, 31, 23, 59)),
        ],
    ],
    ids=["empty", "no links", "a new label every day", "centuries apart"],
)
def test_history_handles_date_edge_cases(edge_table, rows):
    history_df = membership_history(edge_table(rows, SEEN_AT_FIELD), "seen_at")
    assert rows_by_key(history_df, 2) == reference_periods(rows)


def test_rerun_overwrites_stored_history(spark, edge_table, data_folder, tmp_path):
    data_dir = data_folder(graph_edges=edge_table([(2, 1, NEW_YEAR)], SEEN_AT_FIELD))
    for _ in range(2):
        component_membership_history(spark, data_dir, str(tmp_path / "history"))
    stored_df = spark.read.parquet(str(tmp_path / "history"))
    assert row_multiset(stored_df) == {
        (node, 1, NEW_YEAR.date(), None): 1 for node in (1, 2)
    }
