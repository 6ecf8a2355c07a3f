"""Vectorized helpers for processing text in chunks bounded by byte size rather than row count."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, explode
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

CHUNK_BYTES = 4 << 20


class _PickleByValue:
    """Wrapper that unpickles as ``value``, using cloudpickle to include its class definitions."""

    def __init__(self, value):
        self._value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._value),)


def share(spark: SparkSession, value) -> Broadcast:
    """Broadcast a model of bounded size without requiring this package on the executors."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment offsets."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous row in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def run_start_indices(is_run_start: np.ndarray) -> np.ndarray:
    """Return the start index of each row's run."""
    return np.flatnonzero(is_run_start)[np.cumsum(is_run_start) - 1]


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous bytes and value offsets of a string or binary array."""
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a buffer and offsets; the inverse of ``to_byte_buffer``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def concat_segments(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate ``values`` between consecutive ``offsets`` into one binary value per segment."""
    data, byte_offsets = to_byte_buffer(values)
    return binary_array(data, byte_offsets[offsets])


def _chunk_bounds(values: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    """Return balanced row slices of up to about ``chunk_bytes``. Larger values are never split."""
    if pa.types.is_list(values.type):
        lengths = values.value_lengths().fill_null(0).to_numpy()
        offsets = lengths_to_offsets(lengths) * values.type.value_type.byte_width
    else:
        offsets = to_byte_buffer(values)[1]
    total_bytes = int(offsets[-1]) + 1
    chunk_ids = offsets[:-1] * -(-total_bytes // chunk_bytes) // total_bytes
    starts = np.flatnonzero(run_start_mask(chunk_ids)).tolist()
    return map(slice, starts, [*starts[1:], len(values)])


def text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks by the byte size of their ``text`` column."""
    for batch in batches:
        for row_slice in _chunk_bounds(batch["text"], chunk_bytes):
            yield batch[row_slice]


def apply_in_chunks(
    chunk_fn: Callable[..., dict],
    schema_ddl: str,
    *columns: Column,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``chunk_fn`` to Arrow chunks of ``columns`` and return a ``schema_ddl`` struct column.

    Chunks are sized by the first column, which must hold strings, binary values or numeric arrays.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    def to_arrow_array(values, dtype: pa.DataType) -> pa.Array:
        if not isinstance(values, pa.Array):
            return pa.array(values, dtype)
        # Spark strings may contain invalid UTF-8, so reinterpret the bytes without validation.
        return (
            values.cast(pa.binary()).view(dtype)
            if dtype == pa.string()
            else values.cast(dtype)
        )

    def process_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in _chunk_bounds(arrays[0], chunk_bytes):
                result = chunk_fn(*(array[row_slice] for array in arrays))
                values = [
                    to_arrow_array(result[field.name], field.type)
                    for field in arrow_fields
                ]
                yield pa.StructArray.from_arrays(values, fields=arrow_fields)

    udf = arrow_udf(process_batches, schema)
    # Wrap the UDF in a generator so that predicate pushdown does not evaluate it again.
    return explode(F.array(udf(*columns)))
