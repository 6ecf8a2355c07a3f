"""Tests for random graphs, timing sweeps and metrics files. The malformed CSV data is synthetic."""

import csv
import itertools
import math
import random
import statistics
from collections import Counter

import pytest
from pyspark.sql.functions import col

from linkfold.functions.csv import format_six_decimals, split_record
from linkfold.jobs import metrics, sweeps
from linkfold.operators.timings import exact_medians
from linkfold.queries import capacity
from linkfold.sources.exports import Export
from linkfold.sources.metrics_csv import METRIC_COLUMNS
from linkfold.sources.random_graph import random_graph
from linkfold.sources.tables import create_local_table
from linkfold.sources.versioned import Table
from tests import graphs
from tests.graphs import row_multiset, rows_by_key

pytestmark = pytest.mark.concurrent

HEADER = ",".join(METRIC_COLUMNS)


def read_csv_rows(csv_dir):
    [part_file] = csv_dir.glob("part-*")
    return list(csv.DictReader(part_file.read_text().splitlines()))


def make_file_lines_df(spark, **files):
    rows = [
        (name, line_no, text)
        for name, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]
    return create_local_table(
        spark, rows, "file_name string, line_no bigint, line_text string"
    )


@pytest.mark.parametrize(
    "nodes, factor, links",
    [(0, 1, 0), (1, 1, 0), (3, 1, 3), (4, 9, 6), (30, 14, 420), (50, 0, 1)],
)
def test_random_graph_has_exact_edge_count(spark, nodes, factor, links):
    rows = row_multiset(random_graph(spark, nodes, factor))
    assert len(rows) == rows.total() == nodes + links
    assert {src for src, dst in rows if src == dst} == set(range(nodes))
    assert all(0 <= src <= dst < nodes for src, dst in rows)


def test_random_graph_is_uniform_and_deterministic(spark, configure):
    num_nodes = 20_000
    rows = row_multiset(random_graph(spark, num_nodes))
    degree_counts = Counter(
        len(neighbors) for neighbors in graphs.neighbors(rows).values()
    )
    for degree in range(6):
        poisson_pmf = math.exp(-2) * 2**degree / math.factorial(degree)
        assert degree_counts[degree] == pytest.approx(
            num_nodes * poisson_pmf, abs=2 * math.sqrt(num_nodes)
        )

    assert row_multiset(random_graph(spark, num_nodes, seed=43)) != rows
    configure(
        {"spark.sql.leafNodeDefaultParallelism": 3, "spark.sql.shuffle.partitions": 5}
    )
    assert row_multiset(random_graph(spark, num_nodes)) == rows


def test_sweep_records_failed_run_and_continues(spark, tmp_path):
    failed, ok = sweeps.time_scaling(
        spark, sweeps.Sweep([-5, 400]), str(tmp_path)
    ).collect()
    num_components = len(
        set(graphs.labels(row_multiset(random_graph(spark, 400, seed=43))).values())
    )
    assert (failed.status, failed.components) == (
        "failed",
        0,
    ) and "-5 nodes" in failed.error
    assert ok[:5] == (1, 400, 800, 400, num_components)
    assert (
        ok.iterations >= 1
        and ok.elapsed_seconds > 0
        and (ok.status, ok.error) == ("ok", "")
    )

    saved_rows = read_csv_rows(tmp_path / "metrics")
    assert [tuple(row) for row in saved_rows] == [METRIC_COLUMNS] * 2
    assert saved_rows[1]["elapsed_seconds"] == f"{ok.elapsed_seconds:.6f}"


def test_run_stopped_at_max_iterations_is_marked_failed(spark, tmp_path):
    [row] = sweeps.time_scaling(
        spark, sweeps.Sweep([400], 1.0, 1), str(tmp_path)
    ).collect()
    assert (row.status, row.components) == (
        "failed",
        0,
    ) and "did not converge" in row.error


def test_sweep_queries_end_at_graph_nodes_row_count(spark, data_folder):
    def count_components(num_nodes, step):
        return len(
            set(
                graphs.labels(
                    row_multiset(random_graph(spark, num_nodes, seed=42 + step))
                ).values()
            )
        )

    data_dir = data_folder(graph_nodes=spark.range(300))
    assert row_multiset(capacity.random_graph_edges(spark, data_dir)) == row_multiset(
        random_graph(spark, 300)
    )
    expected = [
        (0, 100, 200, count_components(100, 0), "ok"),
        (1, 300, 600, count_components(300, 1), "ok"),
    ]
    timing_rows = capacity.scaling_sweep(spark, data_dir, sizes=[100]).collect()
    assert [(*row[:3], row.components, row.status) for row in timing_rows] == expected
    comparison_rows = capacity.scaling_sweep_two_entries(
        spark, data_dir, sizes=[100]
    ).collect()
    assert [
        (*row[:3], row.table_components, row.table_status) for row in comparison_rows
    ] == expected
    assert [
        (*row[:3], row.pairs_components, row.pairs_status) for row in comparison_rows
    ] == expected


def test_entry_points_fail_independently_and_interrupt_preserves_earlier_rows(
    spark, tmp_path
):
    class FailingSweepConfig(sweeps.Sweep):
        def label_pairs(self, edges):
            if error := {40: MemoryError("no room"), 60: KeyboardInterrupt()}.get(
                edges.count()
            ):
                raise error
            return super().label_pairs(edges)

    with pytest.raises(KeyboardInterrupt):
        sweeps.compare_entry_points(
            spark, FailingSweepConfig([10, 20, 30]), str(tmp_path)
        )
    both_ok, pairs_failed = read_csv_rows(tmp_path / "comparison")
    assert both_ok["table_components"] == both_ok["pairs_components"] != "0"
    assert (pairs_failed["table_status"], pairs_failed["pairs_status"]) == (
        "ok",
        "failed",
    )
    assert pairs_failed["pairs_error"] == "MemoryError: no room"


def test_sweep_config_rejects_empty_sizes():
    with pytest.raises(ValueError, match="at least one"):
        sweeps.Sweep([])


def test_split_record_matches_csv_module(spark):
    lines = [
        "".join(chars)
        for n in range(1, 7)
        for chars in itertools.product('a," ', repeat=n)
    ]
    lines.append('1,"' + 'long, ""quoted"" ' * 5_000 + '",2')
    lines_df = create_local_table(spark, [(line,) for line in lines], "line string")
    actual = rows_by_key(lines_df.withColumn("fields", split_record(col("line"))))
    assert actual == {line: next(csv.reader([line])) for line in lines}


def test_format_six_decimals_matches_python_formatting(spark):
    rng = random.Random(2)
    numbers = {
        rng.randrange(10**digits) / 1e7 for digits in range(1, 15) for _ in range(700)
    }
    numbers |= {(10 * n + 5) / 1e7 for n in range(3000)} | {n / 128 for n in range(256)}
    numbers |= {0.9999995, 0.99999951, 1e-300, 1e15, -2.5, -0.0000005}
    seconds_df = create_local_table(
        spark, [(None,), *((n,) for n in numbers)], "seconds double"
    )
    actual = rows_by_key(seconds_df.withColumn("text", format_six_decimals("seconds")))
    assert actual == {None: None} | {n: f"{n:.6f}" for n in numbers}


def test_exported_files_match_reported_lines(spark, tmp_path):
    errors = [
        None,
        "",
        " padded ",
        "a,b",
        'say "no"',
        "two\nlines",
        "back\\slash",
        "cr\rhere",
        "#é",
    ]
    rows = [
        (n, "ab"[n % 2], 10, None, 3, 1.5, 2, "failed", error)
        for n, error in enumerate(errors)
    ]
    schema = """run_id bigint, engine string, num_nodes bigint, num_edges bigint, iterations int,
                elapsed_seconds double, components bigint, status string, error string"""
    export = Export(spark, str(tmp_path))
    metrics.export_runs(
        create_local_table(spark, rows, schema), Export(spark, str(tmp_path))
    )
    reported = rows_by_key(
        metrics.export_runs(create_local_table(spark, rows * 2, schema), export)
    )
    assert reported[4] == ("a", '10,,3,1.500000,2,failed,"say ""no"""')
    assert reported[5] == ("b", "10,,3,1.500000,2,failed,two lines")

    written = Counter()
    for part_file in tmp_path.glob("engine=*/part-*"):
        header, *lines = part_file.read_bytes().decode().removesuffix("\n").split("\n")
        assert header == HEADER
        written.update((part_file.parent.name[-1], line) for line in lines)
    assert written == Counter(reported.values())


def test_reloading_file_replaces_its_rows(spark, tmp_path):
    runs_table = Table(spark, str(tmp_path / "runs"))
    quarantine = Table(spark, str(tmp_path / "bad"))
    format_run = "{},20,3,1.5,4,ok,".format
    initial_df = make_file_lines_df(
        spark,
        a=[HEADER, format_run(1), "", "7,cut"],
        b=[HEADER, format_run(2)],
        c=[HEADER, format_run(3)],
    )
    metrics.load_metrics(initial_df, runs_table, quarantine)
    assert row_multiset(quarantine.read()) == {("a", 4, "7,cut"): 1}

    metrics.load_metrics(
        make_file_lines_df(spark, a=[HEADER, format_run(9)], c=[HEADER]),
        runs_table,
        quarantine,
    )
    assert row_multiset(runs_table.read().select("file_name", "num_nodes")) == {
        ("a", 9): 1,
        ("b", 2): 1,
    }
    assert quarantine.read().isEmpty()


def test_medians_are_exact_for_groups_spanning_range_partitions(spark, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    rng = random.Random(3)
    groups = {
        size: [float(rng.randrange(60)) for _ in range(size)]
        for size in (1, 2, 3, 10, 400, 401)
    }
    values_df = create_local_table(
        spark,
        [(g, v) for g, values in groups.items() for v in values],
        "g int, v double",
    )
    assert rows_by_key(exact_medians(values_df, "v", ["g"])) == {
        g: statistics.median(values) for g, values in groups.items()
    }
