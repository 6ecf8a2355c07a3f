import tracemalloc

from linkfold import label_nodes
from linkfold.operators import contraction
from linkfold.plans.buckets import BUCKET_BYTES_SETTING


def test_task_peak_memory_stays_within_byte_limit(spark, configure, monkeypatch):
    max_bytes = 16_000_000

    def enforce_memory_limit(kernel):
        def wrapper(*args, **kwargs):
            tracemalloc.start()
            try:
                result = kernel(*args, **kwargs)
                if (peak_bytes := tracemalloc.get_traced_memory()[1]) > max_bytes:
                    raise MemoryError(peak_bytes)
            finally:
                tracemalloc.stop()
            return result

        return wrapper

    for name in ("_collapse", "_merge_bucket"):
        monkeypatch.setattr(
            contraction, name, enforce_memory_limit(getattr(contraction, name))
        )
    configure({BUCKET_BYTES_SETTING: max_bytes})
    disjoint_edges_df = spark.range(150_000, numPartitions=1).selectExpr(
        "2 * id AS src", "2 * id + 1 AS dst"
    )
    assert (
        label_nodes(disjoint_edges_df).filter("component_id = node - node % 2").count()
        == 300_000
    )
