import os

import pytest
from pyspark.errors import PySparkException

from linkfold.plans.journal import Journal
from linkfold.sources.exports import Export
from linkfold.sources.versioned import Table
from tests.graphs import row_multiset, rows_by_key

pytestmark = pytest.mark.concurrent


def values(spark, ids, value):
    return spark.range(ids.start, ids.stop, numPartitions=1).selectExpr(
        "id", f"'{value}' AS value"
    )


def test_upserts_keep_latest_values_across_compaction(spark, tmp_path):
    table = Table(spark, str(tmp_path), ["id"], most_parts=3)
    expected = {}
    for batch_id in range(8):
        ids = range(batch_id, batch_id + 4)
        table.upsert(values(spark, ids, batch_id), batch=batch_id)
        expected |= dict.fromkeys(ids, str(batch_id))
        assert rows_by_key(Table(spark, str(tmp_path)).read()) == expected
    assert table.has_batch(7) and not table.has_batch(8)
    assert len(list(tmp_path.glob("part-*"))) < 8


@pytest.mark.parametrize("keys", [(), ("id",)])
def test_small_writes_never_rewrite_a_large_part(spark, tmp_path, keys):
    table = Table(spark, str(tmp_path), keys, most_parts=3)
    table.replace(values(spark, range(1000), "old"))
    large_part_files = set(table.read().inputFiles())
    for i in range(7):
        (table.upsert if keys else table.append)(values(spark, range(i, i + 1), "new"))
    files = set(table.read().inputFiles())
    assert large_part_files < files and len(files) <= 3
    assert row_multiset(table.read().drop("id")) == {
        ("new",): 7,
        ("old",): 993 if keys else 1000,
    }


def test_journal_returns_latest_record_at_any_length(spark, tmp_path):
    assert Journal(spark, str(tmp_path)).latest() is None
    for number in range(20):
        Journal(spark, str(tmp_path)).append({"number": number})
        assert Journal(spark, str(tmp_path)).latest() == {"number": number}


@pytest.mark.parametrize("kept_bytes", [0, 5])
def test_journal_skips_truncated_record(spark, tmp_path, kept_bytes):
    journal = Journal(spark, str(tmp_path))
    journal.append({"number": 0})
    journal.append({"number": 1})
    os.truncate(tmp_path / "_journal" / "0000000001.json", kept_bytes)
    assert journal.latest() == {"number": 0}
    journal.append({"number": 2})
    assert journal.latest() == {"number": 2}


def test_append_is_idempotent_per_batch_id(spark, tmp_path):
    for batch_id in (0, 1, 1, 0):
        Table(spark, str(tmp_path)).append(values(spark, range(1), batch_id), batch_id)
    assert row_multiset(Table(spark, str(tmp_path)).read()) == {
        (0, "0"): 1,
        (0, "1"): 1,
    }


def test_reads_have_snapshot_isolation(spark, tmp_path):
    table = Table(spark, str(tmp_path), ["id"])
    table.replace(values(spark, range(1), "old"))
    snapshot_df = table.read()
    table.upsert(values(spark, range(1), "new"))
    table.replace(table.read())
    assert (rows_by_key(snapshot_df), rows_by_key(table.read())) == (
        {0: "old"},
        {0: "new"},
    )


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(values(spark, range(2), "kept"))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(9).selectExpr(
                "id", "IF(id = 8, raise_error('full'), 'x') AS value"
            )
        )
    assert rows_by_key(table.read()) == {0: "kept", 1: "kept"}


def test_rejects_read_of_missing_table_and_upsert_without_keys(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()
    with pytest.raises(ValueError, match="keys"):
        Table(spark, str(tmp_path)).upsert(values(spark, range(1), "x"))


def test_rerun_replaces_export_and_deletes_only_its_own_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not,ours")
    Export(spark, str(tmp_path)).replace(values(spark, range(1), "a").write.csv)
    export = Export(spark, str(tmp_path))
    for value in "bc":
        export.replace(values(spark, range(1), value).write.csv)
    recursive_reader = spark.read.option("recursiveFileLookup", True)
    assert row_multiset(recursive_reader.csv(str(tmp_path))) == {
        ("0", "c"): 1,
        ("not", "ours"): 1,
    }
    assert row_multiset(recursive_reader.csv(f"{tmp_path}/_superseded/*")) == {
        ("0", "a"): 1
    }


def test_failed_export_preserves_previous_export_and_unmanaged_directories(
    spark, tmp_path
):
    export = Export(spark, str(tmp_path))
    export.write(values(spark, range(1), "a"))
    (tmp_path / "id=0").mkdir()
    with pytest.raises(FileExistsError):
        export.replace(values(spark, range(1), "b").write.partitionBy("id").parquet)
    assert row_multiset(export.read()) == {(0, "a"): 1}


def test_read_near_prunes_partitions_after_compaction(spark, tmp_path):
    table = Table(spark, str(tmp_path), ["id"], most_parts=2, section="id DIV 10")
    for text, ids in (
        ("a", range(30)),
        ("b", range(8, 12)),
        ("c", range(11, 13)),
        ("d", range(1)),
    ):
        table.upsert(values(spark, ids, text))
    pruned_files = [
        file for file in tmp_path.rglob("*.parquet") if file.parent.name != "section=1"
    ]
    # Corrupt the other partitions' files so the read fails if it opens any of them.
    for file in pruned_files:
        file.write_bytes(b"unreadable")
    df = Table(spark, str(tmp_path)).read_near(values(spark, range(15, 16), "?"))
    assert rows_by_key(df) == dict.fromkeys(range(10, 20), "a") | {
        10: "b",
        11: "c",
        12: "c",
    }
    assert {file.parent.name for file in pruned_files} == {"section=0", "section=2"}
