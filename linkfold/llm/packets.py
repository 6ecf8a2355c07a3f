"""Pack many small integer records into a few rows for efficient shuffling.

A packet holds the records that one chunk sends to one bucket. Fields use frame-of-reference
encoding: each is stored as a delta from its minimum in the chunk, in as few bytes as possible.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from linkfold.llm.chunks import (
    binary_array,
    to_byte_buffer,
    lengths_to_offsets,
    run_start_mask,
)
from linkfold.plans.buckets import shuffle_partition_count

PACKET_SCHEMA = "bucket int, lows binary, widths binary, records binary"


def pack(fields: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
    """Encode a 64-bit integer array with one row per field into one packet per bucket."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    starts = np.flatnonzero(run_start_mask(buckets[order]))
    mins = fields.min(axis=1, initial=np.iinfo(np.int64).max)
    columns = []
    for field, field_min in zip(fields, mins):
        deltas = (field[order] - field_min).view("<u8")
        width = (int(deltas.max(initial=0)).bit_length() + 7) // 8
        # The first field uses at least one byte so the packet length determines the record count.
        columns.append(
            deltas.view(np.uint8).reshape(-1, 8)[:, : max(width, not columns)]
        )
    records = np.hstack(columns)
    widths = bytes(column.shape[1] for column in columns)
    offsets = np.append(starts, len(order)) * sum(widths)
    return pa.record_batch(
        {
            "bucket": buckets[order[starts]].astype(np.int32),
            "lows": pa.repeat(mins.tobytes(), len(starts)),
            "widths": pa.repeat(widths, len(starts)),
            "records": binary_array(records.ravel(), offsets).cast("binary"),
        }
    )


def unpack(packets: pa.Table, field_count: int) -> np.ndarray:
    """Decode the records of all packets. Record order is not guaranteed."""
    parts = [np.empty((field_count, 0), np.int64)]
    for widths in packets["widths"].unique().to_pylist():
        group = packets.filter(pc.equal(packets["widths"], widths))
        data, offsets = to_byte_buffer(group["records"].combine_chunks())
        records = data.reshape(-1, sum(widths))
        padded = np.zeros((field_count, len(records), 8), np.uint8)
        for field, start, width in zip(
            padded, lengths_to_offsets(list(widths)), widths
        ):
            field[:, :width] = records[:, start : start + width]
        mins = np.frombuffer(b"".join(group["lows"].to_pylist()), "<i8").reshape(
            -1, field_count
        )
        parts.append(
            padded.view("<i8")[..., 0]
            + mins.T.repeat(np.diff(offsets) // sum(widths), 1)
        )
    return np.hstack(parts)


def apply_per_bucket(
    packets: DataFrame,
    buckets: int,
    function: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``function`` to each bucket's packets. A task holds one bucket in memory at a time."""

    def process_bucket(rows: pa.Table) -> pa.Table:
        return function(rows)

    num_partitions = min(buckets, shuffle_partition_count(packets.sparkSession))
    partitioned_df = packets.repartitionById(num_partitions, "bucket")
    return partitioned_df.groupBy("bucket").applyInArrow(process_bucket, schema)
