"""Tests for id validation, text edge files and unnamed pairs. All malformed input is synthetic."""

import gzip
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from linkfold.jobs.labeling import label_pairs
from linkfold.operators.edges import check_ids
from linkfold.sources.edge_text import parse_edge_lines, read_edges
from linkfold.sources.exports import Export
from linkfold.sources.pairs import pairs_table
from linkfold.sources.text import read_lines, write_lines
from tests.graphs import LARGEST, SMALLEST, row_multiset, rows_by_key

pytestmark = pytest.mark.concurrent

LINE_PARSE_CASES = {
    "1 2": ("ok", 1, 2),
    "2,3": ("ok", 2, 3),
    "\t4 ,\t5 9\r": ("ok", 4, 5),
    "-6  +6": ("ok", -6, 6),
    "\x01007\x0c8\x1a": ("ok", 7, 8),
    "1\r2 not,numbers": ("ok", 1, 2),
    f"{SMALLEST},{LARGEST},": ("ok", SMALLEST, LARGEST),
    **dict.fromkeys(["", "  \r", "\x00"], ("blank", None, None)),
    **dict.fromkeys(
        ["5", "5,", ",", "1;2", "1\xa02", "1\x012"], ("too_few_fields", None, None)
    ),
    **dict.fromkeys(
        [
            ",1 2",
            ",1",
            "a b",
            "1.0 2",
            f"{LARGEST + 1} 1",
            '"1","2"',
            "1\x01 2",
            "1 2\x85",
            "١ 2",
            "+ 1",
        ],
        ("bad_id", None, None),
    ),
}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_edge_lines_returns_edge_or_error_status(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    lines_df = spark.createDataFrame(
        [(line,) for line in LINE_PARSE_CASES], "line_text string"
    )
    assert rows_by_key(parse_edge_lines(lines_df)) == LINE_PARSE_CASES


@pytest.mark.parametrize("line", ["5", ",1 2", "a b"])
def test_strict_read_error_includes_malformed_line(spark, tmp_path, line):
    (tmp_path / "edges.txt").write_text(f"1 2\n\n{line}\n")
    with pytest.raises(PySparkException, match=f'Malformed edge line "{line}"'):
        read_edges(spark, str(tmp_path)).collect()


@pytest.mark.parametrize(
    "kind, good, bad",
    [
        (
            "string",
            {" +007\t": 7, str(2**53 + 1): 2**53 + 1},
            ["", "7.0", "1E3", "0x1F", str(2**63)],
        ),
        ("double", {3.0: 3}, [1.9, float("nan"), float("inf"), 2.0**53]),
        (
            "decimal(30,2)",
            {Decimal(LARGEST): LARGEST},
            [Decimal("0.5"), Decimal(2**63)],
        ),
    ],
)
def test_ids_are_cast_losslessly_or_rejected(spark, kind, good, bad):
    df = spark.createDataFrame(
        [(value, 1) for value in [*good, *bad]], f"src {kind}, dst int"
    )
    expected = {(node_id, "ok"): 1 for node_id in good.values()} | {
        (None, "bad_id"): len(bad)
    }
    assert row_multiset(check_ids(df).select("src", "status")) == expected
    with pytest.raises(PySparkException, match="is not a 64-bit integer id"):
        check_ids(df, strict=True).collect()


def test_line_numbers_are_contiguous_across_file_splits(spark, configure, tmp_path):
    configure(
        {"spark.sql.files.maxPartitionBytes": 700, "spark.sql.files.openCostInBytes": 1}
    )
    long_file = tmp_path / "a b+c%20.txt"
    gzip_file = tmp_path / "packed.txt.gz"
    long_file.write_text("".join(f"line {n}\n" for n in range(1, 501)))
    gzip_file.write_bytes(gzip.compress(b"first\n\nlast"))
    expected = {(f"file:{long_file}", n): f"line {n}" for n in range(1, 501)}
    expected |= {
        (f"file:{gzip_file}", n): text
        for n, text in enumerate(["first", "", "last"], 1)
    }
    assert rows_by_key(read_lines(spark, str(tmp_path)), 2) == expected


def test_multipart_files_round_trip(spark, tmp_path):
    rows = [("big.txt", n, f"\ufeff {n}\r") for n in range(1, 300)]
    rows += [(name, 1, "") for name in ("", "_hidden", "a/b=c%2F+ d.txt")]
    lines_df = spark.createDataFrame(
        rows, "file_name string, line_no bigint, line_text string"
    )
    write_lines(lines_df, str(tmp_path), part_lines=25)
    assert len(list(tmp_path.glob("file_part=big.txt.*"))) == 12
    assert row_multiset(read_lines(spark, str(tmp_path))) == row_multiset(lines_df)


@pytest.mark.parametrize("distributed", [True, False])
def test_labels_mixed_type_pairs_and_quarantines_invalid_pairs(
    spark, tmp_path, distributed
):
    pairs = [
        (10, "9"),
        [" 007", 9.0],
        (2**53 + 1, None),
        ("1E3", 7),
        (1.5, 2),
        (None, None),
    ]
    quarantine = Export(spark, str(tmp_path))
    input_pairs = spark.sparkContext.parallelize(pairs, 2) if distributed else pairs
    labeling = label_pairs(spark, input_pairs, quarantine=quarantine)
    assert labeling.pairs.collect() == [(7, 7), (9, 7), (10, 7), (2**53 + 1, 2**53 + 1)]
    assert set(row_multiset(quarantine.read())) == {("1E3", "7"), ("1.5", "2")}


def test_invalid_pair_fails_job_without_quarantine(spark):
    with pytest.raises(PySparkException, match="'n/a' is not a 64-bit integer id"):
        label_pairs(spark, [(1, "n/a")])


def test_pairs_table_rejects_non_pair_input(spark):
    for invalid_input in ([(1, 2, 3)], ["12"], "12", 12, spark.range(1)):
        with pytest.raises((TypeError, ValueError), match="Expected"):
            pairs_table(spark, invalid_input, "node", "label")
