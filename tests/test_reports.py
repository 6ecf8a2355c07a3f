"""Tests for how jobs log and export progress and rejected records.

All malformed lines are synthetic.
"""

from pathlib import Path

import pytest

from linkfold import connected_components
from linkfold.jobs import metrics
from linkfold.jobs.labeling import label_text_files
from linkfold.sources.edge_text import read_edge_files
from linkfold.sources.exports import Export
from linkfold.sources.metrics_csv import METRIC_COLUMNS
from linkfold.sources.text import read_lines
from tests import graphs
from tests.graphs import row_multiset, rows_by_key

HEADER = ",".join(METRIC_COLUMNS)


def read_text_lines(output_dir):
    return [
        line
        for part_file in sorted(Path(output_dir).glob("part-*"))
        for line in part_file.read_text().splitlines()
    ]


@pytest.fixture
def inbox(tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "a.txt").write_text("10 9\n\n-3,+10\n")
    (input_dir / "b.txt").write_text("4 4\n009 20\n")
    (input_dir / "broken.txt").write_text("4 10\n\noops\n1 x\n")
    return input_dir


def test_progress_is_shown_by_default(edge_table, capsys):
    run = connected_components(edge_table(graphs.mixed_graph_edges()))
    lines = capsys.readouterr().err.splitlines()
    assert len(lines) == run.iterations and lines[-1].endswith("converged=True")


def test_malformed_line_rejects_entire_file(spark, inbox):
    edge_files = read_edge_files(spark, str(inbox))
    rejected_uri = f"file:{inbox}/broken.txt"
    assert set(row_multiset(edge_files.edges)) == {(10, 9), (-3, 10), (4, 4), (9, 20)}
    assert set(row_multiset(edge_files.bad_lines)) == {
        (rejected_uri, 3, "too_few_fields", "oops"),
        (rejected_uri, 4, "bad_id", "1 x"),
    }
    assert rows_by_key(edge_files.audit)[rejected_uri] == (1, 1, 2, 3, False)


def test_text_job_writes_sorted_labels_and_reports_rejected_files(
    spark, configure, inbox, tmp_path, caplog
):
    configure({"spark.sql.adaptive.enabled": "false"})
    label_text_files(spark, str(inbox), str(tmp_path / "out"))
    labels_dir = str(tmp_path / "out" / "labels")
    assert read_text_lines(labels_dir) == ["-3,-3", "4,4", "9,-3", "10,-3", "20,-3"]
    assert "broken.txt, line 3: too_few_fields: 'oops'" in caplog.text
    [report_line] = read_text_lines(str(tmp_path / "out" / "rejected_files"))
    assert "broken.txt" in report_line and "oops" in report_line


def test_scaling_curve_reports_unparseable_runs_and_empty_result(
    spark, tmp_path, caplog
):
    (tmp_path / "old.csv").write_text(
        f'\ufeff{HEADER}\r\n10,20,3,"1,5",4,ok,\r\n10,20,0,0,0,failed,\r\n'
    )
    quarantine = Export(spark, str(tmp_path / "unreadable"))
    assert metrics.scaling_curve(
        read_lines(spark, str(tmp_path / "old.csv")), quarantine
    ).isEmpty()
    assert [row.line_no for row in quarantine.read().collect()] == [2]
    assert "1 successful runs have unreadable" in caplog.text
    assert "No successful run" in caplog.text
