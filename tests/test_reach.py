from pyspark.sql.functions import spark_partition_id

from linkfold.operators import estimates
from linkfold.plans.buckets import BUCKET_BYTES_SETTING
from tests import graphs
from tests.graphs import rows_by_key
from tests.sandbox import cramped


@cramped
def test_partitions_are_sized_by_sketch_bytes(
    spark, edge_table, configure, monkeypatch, limits
):
    original_lookup = estimates.lookup
    row_counts = []
    bucket_bytes = 100 * 512

    def lookup_spy(*args, **kwargs):
        joined_df = original_lookup(*args, **kwargs)
        row_counts.extend(
            n for _, n in joined_df.groupBy(spark_partition_id()).count().collect()
        )
        return joined_df

    monkeypatch.setattr(estimates, "lookup", lookup_spy)
    configure({BUCKET_BYTES_SETTING: bucket_bytes})
    original_shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    reach_df = estimates.estimate_reach(edge_table(graphs.ring(range(300))), max_hops=2)
    assert rows_by_key(reach_df) == dict.fromkeys(range(300), (3, 5))
    assert 512 * max(row_counts) < 2 * bucket_bytes
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_shuffle_partitions
