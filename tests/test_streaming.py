from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from linkfold import label_nodes
from linkfold.sources.tables import create_local_table
from linkfold.sources.versioned import Table
from linkfold.streaming import jobs
from linkfold.streaming.sources import FEED_SCHEMA, replay_feed, watch_feed, watch_text
from tests.graphs import row_multiset, rows_by_key

pytestmark = pytest.mark.concurrent

MONDAY = datetime(2025, 7, 7, 23, 30)
TUESDAY = datetime(2025, 7, 8, 0, 30)

EARLY_EVENTS = [
    (1, "add", 5, 6, MONDAY),
    (2, "add", 8, 7, MONDAY),
    (3, "add", 6, 5, TUESDAY),
]
LATE_EVENTS = [
    (1, "add", 5, 6, MONDAY),
    (4, "add", 7, 6, MONDAY),
    (5, "add", 8, 2, None),
    (6, "remove", 5, 6, TUESDAY),
    (7, "add", 9, None, TUESDAY),
]


def run_with_crash_before_commit(spark, tmp_path, job_type, *job_args):
    """Run a job on two batches, crashing once after a batch is written but before its commit."""
    input_dir = str(tmp_path / "inbox")
    job_dir = str(tmp_path / "job")

    def append_events(events):
        events_df = create_local_table(
            spark, [(*event, TUESDAY) for event in events], FEED_SCHEMA
        )
        events_df.coalesce(1).write.mode("append").parquet(input_dir)

    class CrashingJob(job_type):
        def store(self, batch_df, batch_id):
            super().store(batch_df, batch_id)
            raise InterruptedError

    initial_df = job_type(spark, job_dir, *job_args).result()
    append_events(EARLY_EVENTS)
    with pytest.raises(StreamingQueryException):
        CrashingJob(spark, job_dir, *job_args).drain(watch_feed(spark, input_dir))
    append_events(LATE_EVENTS)
    job = job_type(spark, job_dir, *job_args)
    job.drain(watch_feed(spark, input_dir))
    assert initial_df.isEmpty() and initial_df.dtypes == job.result().dtypes
    return job.result()


def test_new_link_relabels_existing_nodes(spark, tmp_path):
    labels_df = run_with_crash_before_commit(spark, tmp_path, jobs.LabelStream)
    assert rows_by_key(labels_df) == {2: 2, 5: 2, 6: 2, 7: 2, 8: 2, 9: 9}


def test_late_event_updates_labels_for_its_event_date(spark, tmp_path):
    monday = date(2025, 7, 7)
    tuesday = date(2025, 7, 8)
    assert rows_by_key(
        run_with_crash_before_commit(spark, tmp_path, jobs.DailyLabelStream), 2
    ) == {
        **{(monday, node): (5, 4) for node in (5, 6, 7, 8)},
        **{(tuesday, 5): (5, 2), (tuesday, 6): (5, 2), (tuesday, 9): (9, 1)},
    }


def test_replayed_events_are_deduplicated(spark, tmp_path):
    assert rows_by_key(
        run_with_crash_before_commit(spark, tmp_path, jobs.LinkStream), 2
    ) == {
        (5, 6): (2, MONDAY, TUESDAY),
        (7, 8): (1, MONDAY, MONDAY),
        (6, 7): (1, MONDAY, MONDAY),
        (2, 8): (1, None, None),
    }


def test_each_merge_event_alerts_exactly_once(spark, tmp_path, edge_table):
    labels_df = label_nodes(edge_table([(5, 5), (6, 1), (7, 8), (8, 3)]))
    assert rows_by_key(
        run_with_crash_before_commit(spark, tmp_path, jobs.MergeAlertStream, labels_df)
    ) == {
        1: (1, 5, 2, 1),
        3: (1, 5, 2, 1),
        4: (1, 3, 2, 3),
    }


@pytest.mark.parametrize(
    "job_type", [jobs.LabelStream, jobs.DailyLabelStream, jobs.MergeAlertStream]
)
def test_batch_does_not_read_unrelated_history(spark, tmp_path, edge_table, job_type):
    input_dir = str(tmp_path / "inbox")
    job_dir = tmp_path / "job"
    singletons_df = label_nodes(edge_table([(node, node) for node in range(1, 5)]))
    job = job_type(
        spark,
        str(job_dir),
        *([singletons_df] if job_type is jobs.MergeAlertStream else []),
    )

    def process_event(event_id, src, dst, timestamp):
        event_df = create_local_table(
            spark, [(event_id, "add", src, dst, timestamp, timestamp)], FEED_SCHEMA
        )
        event_df.write.mode("append").parquet(input_dir)
        job.drain(watch_feed(spark, input_dir))

    process_event(1, 1, 2, MONDAY)
    before = row_multiset(job.result())
    # Corrupt Monday's files during Tuesday's batch so that any attempt to read them fails.
    backups = {
        file: file.read_bytes() for file in job_dir.glob("*/*/section=*/*.parquet")
    }
    for file in backups:
        file.write_bytes(b"unreadable")
    process_event(2, 3, 4, TUESDAY)
    for file, content in backups.items():
        file.write_bytes(content)
    after = row_multiset(job.result())
    assert backups and before < after and after.total() == 2 * before.total()


def test_alerts_are_plain_parquet_partitioned_by_batch_and_day(
    spark, tmp_path, edge_table
):
    job = jobs.MergeAlertStream(
        spark, str(tmp_path), label_nodes(edge_table([(1, 1), (2, 2)]))
    )
    event = (7, "add", 1, 2, MONDAY, MONDAY)
    for batch_id, events in ((0, []), (1, [event]), (1, [event]), (2, [event])):
        job.store(job.prepare(create_local_table(spark, events, FEED_SCHEMA)), batch_id)
    alerts_df = spark.read.parquet(str(tmp_path / "alerts"))
    alert_partitions_df = alerts_df.selectExpr(
        "event_id", "batch", "date_from_unix_date(section)"
    )
    assert row_multiset(alert_partitions_df) == {(7, 1, MONDAY.date()): 1}
    assert not list(tmp_path.rglob("_journal"))


def test_edge_file_stream_rejects_journaled_table(spark, tmp_path, edge_table):
    Table(spark, str(tmp_path / "edges")).append(edge_table([(1, 2)]), 0)
    with pytest.raises(ValueError, match="journaled"):
        jobs.EdgeFileStream(spark, str(tmp_path))


def test_files_are_ingested_exactly_once_after_crash_between_table_writes(
    spark, tmp_path
):
    input_dir = tmp_path / "inbox"
    job_dir = str(tmp_path / "job")
    input_dir.mkdir()
    (input_dir / "a.txt").write_text("1 2\n\n1 2\n")

    def simulate_crash(*_):
        raise InterruptedError

    crashing_job = jobs.EdgeFileStream(spark, job_dir)
    crashing_job.quarantine.append = simulate_crash
    with pytest.raises(StreamingQueryException):
        crashing_job.drain(watch_text(spark, str(input_dir)))

    # Synthetic file with a header line that fails id parsing.
    (input_dir / "b.txt").write_text("\nsrc,dst\n3 4\n")
    (input_dir / "c.txt").write_text("5,6")
    (input_dir / "an empty+é.txt").touch()
    job = jobs.EdgeFileStream(spark, job_dir)
    job.drain(watch_text(spark, str(input_dir)))

    assert row_multiset(job.edges.read()) == {(1, 2): 2, (5, 6): 1}
    assert row_multiset(job.quarantine.read()) == {
        (f"file:{input_dir}/b.txt", 2, "bad_id", "src,dst"): 1
    }
    assert rows_by_key(job.result()) == {
        f"file:{input_dir}/a.txt": (2, 1, 0, None, True),
        f"file:{input_dir}/b.txt": (1, 1, 1, 2, False),
        f"file:{input_dir}/c.txt": (1, 0, 0, None, True),
        f"file:{input_dir}/an empty+é.txt": (0, 0, 0, None, True),
    }


def test_replay_feed_emits_all_rows_across_micro_batches(spark, data_root, tmp_path):
    feed_df = spark.read.parquet(str(data_root / "sf0.001" / "edge_feed.parquet"))
    batches = []
    writer = replay_feed(feed_df, str(tmp_path / "feed"), 3).writeStream
    writer = writer.foreachBatch(
        lambda batch_df, _: batches.append(row_multiset(batch_df))
    )
    writer = writer.option("checkpointLocation", str(tmp_path / "progress"))
    writer.trigger(availableNow=True).start().awaitTermination()
    assert len(batches) == 3
    assert batches[0] + batches[1] + batches[2] == row_multiset(feed_df)
