import os
from pathlib import Path

import pyarrow as pa
import pytest

from linkfold.plans.buckets import TaskLimits, apply_in_buckets, apply_in_slices


@pytest.mark.parametrize("unit", ["slice", "bucket"])
def test_worker_releases_memory_between_calls(spark, unit):
    def measure_rss_then_allocate(*_):
        pages = int(Path("/proc/self/statm").read_text().split()[1])
        arrays = [pa.repeat(n, 250_000) for n in range(50)]
        rss = pages * os.sysconf("SC_PAGE_SIZE")
        allocated_bytes = sum(array.nbytes for array in arrays)
        return pa.table(
            {"worker": [os.getpid()], "resident": [rss], "used": [allocated_bytes]}
        )

    df = spark.range(1_000, numPartitions=1)
    schema = "worker long, resident long, used long"
    if unit == "slice":
        usage_df = apply_in_slices(
            df, measure_rss_then_allocate, schema, TaskLimits(bucket_rows=250)
        )
    else:
        usage_df = apply_in_buckets(df, ["id"], 32, measure_rss_then_allocate, schema)
    baseline_rss = {}
    for pid, rss, allocated_bytes in usage_df.collect():
        assert rss - baseline_rss.setdefault(pid, rss) < allocated_bytes / 2
