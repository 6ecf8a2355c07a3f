import subprocess
import sys
from pathlib import Path

import pytest

import linkfold
from linkfold.cli import main
from linkfold.sources.batches import BatchTable
from tests.graphs import row_multiset

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def edge_file(tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "edges.txt").write_text("2 1\n2,3\n7 7\n")
    return str(tmp_path / "in" / "edges.txt")


def test_missing_path_prints_usage_and_fails():
    result = subprocess.run(
        [sys.executable, "-m", "linkfold", "label"],
        cwd=Path(linkfold.__file__).parent.parent,
        capture_output=True,
        text=True,
    )
    assert result.returncode != 0 and result.stderr.startswith("usage:")


def test_validate_accepts_label_output_and_rejects_invalid_labels(
    spark, edge_file, tmp_path, capsys
):
    output_args = ["--output", str(tmp_path / "out")]
    assert main(["label", edge_file, "50", *output_args]) == 0
    assert "converged=True" in capsys.readouterr().out
    labels_path = str(tmp_path / "out" / "labels")
    assert main(["validate", edge_file, labels_path, *output_args]) == 0

    invalid_labels_path = tmp_path / "wrong.txt"
    invalid_labels_path.write_text("1,1\n2,1\n3,3\n7,7\n")
    assert (
        main(
            [
                "validate",
                edge_file,
                labels_path,
                "--external",
                str(invalid_labels_path),
                *output_args,
            ]
        )
        == 1
    )


def test_extracted_component_can_be_labeled_from_parquet(spark, data_root, tmp_path):
    output_args = ["--output", str(tmp_path)]
    assert (
        main(
            ["query", "giant_component_links", str(data_root / "sf0.001"), *output_args]
        )
        == 0
    )
    links_path = str(tmp_path / "giant_component_links" / "output")
    assert main(["label", links_path, "--format", "parquet", *output_args]) == 0
    labels_df = spark.read.parquet(str(tmp_path / "labels"))
    assert set(row_multiset(labels_df.drop("node"))) == {
        (spark.read.parquet(links_path).first().component_id,)
    }


def test_help_lists_query_descriptions(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert "  cut_nodes\n      The nodes whose loss" in capsys.readouterr().out


def test_curve_reads_latest_sweep_metrics(spark, tmp_path):
    output_args = ["--output", str(tmp_path)]
    assert main(["sweep", "--sizes", "10", "--edge-factor", "0.2", *output_args]) == 0
    assert (
        main(["sweep", "--sizes", "60, 30", "--edge-factor", "0.2", *output_args]) == 0
    )
    assert main(["curve", str(tmp_path / "metrics"), *output_args]) == 0
    curve_df = spark.read.csv(str(tmp_path / "curve"), header=True)
    assert [row.num_nodes for row in curve_df.collect()] == ["30", "60"]


def test_compare_rejects_empty_sizes():
    with pytest.raises(SystemExit) as exc_info:
        main(["compare", "--sizes", " , "])
    assert exc_info.value.code != 0


def test_watch_ingests_available_files(spark, edge_file, tmp_path):
    assert (
        main(["watch", str(Path(edge_file).parent), "--output", str(tmp_path / "out")])
        == 0
    )
    edges_df = BatchTable(spark, str(tmp_path / "out" / "edges")).read()
    assert set(row_multiset(edges_df)) == {(2, 1), (2, 3), (7, 7)}
