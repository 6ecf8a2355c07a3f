"""Helpers for adding edge-case rows to test tables and comparing Spark results with DuckDB."""

from datetime import datetime

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.graphs import LARGEST, SMALLEST

NAN = float("nan")
MARCH_END = datetime(2025, 3, 31, 23, 59, 59, 999_999)
APRIL_START = datetime(2025, 4, 1)
JULY_TIMESTAMP = datetime(2025, 7, 3, 23, 59)

# All rows are synthetic test data, including the malformed lines and identifiers.
EDGE_CASE_ROWS = {
    "graph_edges": [
        (SMALLEST, LARGEST, "", NAN, MARCH_END),
        (LARGEST, 11, None, 0.7, APRIL_START),
        (11, 12, "device", -0.0, None),
        (12, 11, "device", float("inf"), APRIL_START),
        (13, None, "lonely", 0.9, MARCH_END),
        (None, None, "void", None, datetime(2024, 11, 5)),
    ],
    "graph_nodes": [
        (LARGEST, "", None, None, None, True),
        (11, "", -4, None, None, None),
    ],
    "edge_feed": [
        *[(-1, "add", 13, 12, JULY_TIMESTAMP, JULY_TIMESTAMP)] * 2,
        (-2, "remove", 12, 13, JULY_TIMESTAMP, JULY_TIMESTAMP),
        (-3, "remove", SMALLEST, LARGEST, JULY_TIMESTAMP, JULY_TIMESTAMP),
        (-4, "add", 14, None, None, JULY_TIMESTAMP),
        (-5, None, None, None, None, JULY_TIMESTAMP),
    ],
    "claimed_labels": [
        (-1, "legacy", LARGEST, SMALLEST),
        (-2, "legacy", LARGEST, 5),
        (-3, "Legacy", 11, 11),
        (-4, "stranger", 15, 15),
        (-5, "draft", SMALLEST, LARGEST),
        (-6, "external", 11, None),
    ],
    "node_identifiers": [
        (11, "token", " ÉTÉ "),
        (12, "token", "été"),
        (13, "token", "\tété"),
        (14, "Token", "été"),
        (15, None, "été"),
        (16, "token", "  "),
        (17, "token", ""),
    ],
    "candidate_links": [
        (-1, 13, 13, NAN, None, None, JULY_TIMESTAMP, None),
        (-2, 15, 15, None, None, 0, JULY_TIMESTAMP, True),
    ],
    "edge_lines": [
        ("with gaps/é.txt", 2, "1 2"),
        ("with gaps/é.txt", 9, "3"),
        ("_blank", 1, " \r"),
        ("limits", 1, f"{SMALLEST}\r{LARGEST}"),
        ("marked", 1, "\ufeff21 22"),
    ],
    "edge_exports": [
        (-1, str(SMALLEST), f"+0{LARGEST}"),
        (-2, "5\n", "٥"),
        (-3, None, None),
    ],
    "named_edges": [
        ("\uffff", "\U00010000"),
        ("e\u0301", "é "),
        ("é", ""),
        ("a\0", "a"),
    ],
    "sweep_runs": [
        (-1, 1, "rdd", JULY_TIMESTAMP, 7, 10, 2, float("inf"), 1, "OK", " padded\r"),
        (-2, 1, "steady", JULY_TIMESTAMP, 7, 10, None, 2.0, 1, "ok", None),
        (-3, 1, "steady", JULY_TIMESTAMP, 7, 99, None, 2.0, 1, "ok", None),
        (-4, 1, "once", JULY_TIMESTAMP, 7, 10, None, 0.0000005, None, "ok", ""),
        (-5, 1, "dataframe", JULY_TIMESTAMP, 7, 10, 3, NAN, 1, "ok", ""),
    ],
    "metric_lines": [
        ("odd.csv", 1, '"status",elapsed_seconds,num_nodes,iterations'),
        ("odd.csv", 2, '"ok","1.5",007,3'),
        ("odd.csv", 3, "ok,1.,7,3"),
        ("odd.csv", 4, "ok,1,7,3000000000"),
        ("odd.csv", 5, "ok,1, 7,3"),
        ("headless.csv", 2, "7,8,3,1.5,2,ok,"),
    ],
    "orders": [(SMALLEST, LARGEST), (LARGEST, None)],
}


def write_with_edge_case_rows(source_dir, target_dir):
    for name in [*EDGE_CASE_ROWS, "nation", "customer", "supplier"]:
        table = pq.read_table(source_dir / f"{name}.parquet")
        records = [
            dict(zip(table.column_names, row)) for row in EDGE_CASE_ROWS.get(name, [])
        ]
        edge_case_table = pa.Table.from_pylist(records, table.schema)
        pq.write_table(
            pa.concat_tables([table, edge_case_table]), target_dir / f"{name}.parquet"
        )


def open_database(data_dir):
    connection = duckdb.connect()
    for path in data_dir.glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def assert_same_rows(df, relation):
    def sort_key(row):
        return repr([value for value in row if not isinstance(value, float)])

    assert df.columns == relation.columns
    actual, expected = (
        sorted(map(tuple, rows), key=sort_key)
        for rows in (df.collect(), relation.fetchall())
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == tuple(
            pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
            for v in expected_row
        )
