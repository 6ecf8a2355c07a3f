"""On-disk token store: one zstandard frame per document, with a shared dictionary and an index.

A store directory contains:

* ``frames/*.bin``: a magic number and the SHA-256 of the dictionary, then the frames of a range of
  documents in id order. A frame holds little-endian ids of 2 bytes, or 4 for a large vocabulary.
* ``index/``: Parquet rows (doc_id, start, n_tokens, file, offset, length). Any document can be
  fetched with one range read, and the dictionary lets even short documents compress well.
* ``dictionary.zstd``, and ``manifest.json``, which is written last and marks the store complete.

Each task attempt writes its own file, and Spark commits the index rows of only one attempt, so
orphaned files from a lost executor are never read. The directory must be on a file system that
both Spark and PyArrow can access.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, expr, octet_length, xxhash64

from linkfold.llm.chunks import (
    CHUNK_BYTES,
    lengths_to_offsets,
    run_start_mask,
    share,
    text_chunks,
)
from linkfold.llm.corpus import bounded_sample, text_or_empty
from linkfold.llm.document_encoder import DocumentEncoder
from linkfold.llm.token_ids import ID_TYPE, id_counts, unpack_ids, ids_column_type
from linkfold.plans import files
from linkfold.plans.joins import lookup
from linkfold.plans.scratch import register_row_count, materialize, temporary_tables
from linkfold.sources.tables import create_local_table

MAGIC = b"LFTOK001"

_SHORT_TEXT_BYTES = 4_096
_FRAME_LOCATION_SCHEMA = "n_tokens long, file string, offset long, length long"


def write_token_store(
    docs: DataFrame,
    folder: str,
    encoder: DocumentEncoder,
    level: int = 3,
    dictionary_bytes: int = 110 << 10,
    dictionary_documents: int = 1_000,
) -> None:
    """Tokenize the full text of every row into a new store. Raise if the store already exists.

    The dictionary is trained on at most ``dictionary_documents`` short documents. Null or empty
    text encodes to just the end id. Every row is stored: null ids sort last, and rows with
    duplicate ids are ordered by a hash of their text.
    """
    spark = docs.sparkSession
    folder = files.qualify_path(spark, folder)
    if files.exists(spark, f"{folder}/index"):
        raise FileExistsError(f"There is a token store in {folder} already.")
    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    short_texts = texts.filter(octet_length("text") <= _SHORT_TEXT_BYTES)
    sample = (
        bounded_sample(short_texts, dictionary_documents)
        .toArrow()["text"]
        .combine_chunks()
    )
    dictionary = _train_dictionary(encoder.serialize(sample), dictionary_bytes, level)

    fs, path = _open(folder)
    fs.create_dir(f"{path}/frames")
    sort_keys = asc_nulls_last("doc_id"), xxhash64("text")
    write_partition = partial(
        _write_frames, folder, share(spark, encoder), dictionary, level
    )
    with temporary_tables():
        local_index = materialize(
            texts.repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .mapInArrow(
                write_partition,
                f"doc_id long, part long, start long, {_FRAME_LOCATION_SCHEMA}",
            )
        )
        totals = sorted(local_index.groupBy("part").sum("n_tokens").collect())
        starts = lengths_to_offsets([size for _, size in totals]).tolist()
        offset_rows = [
            (partition_id, start) for (partition_id, _), start in zip(totals, starts)
        ]
        partition_offsets = register_row_count(
            create_local_table(spark, offset_rows, "part long, shift long"), len(totals)
        )
        index = lookup(local_index, partition_offsets, "part", "shift").withColumn(
            "start", expr("start + shift")
        )
        index.drop("part", "shift").write.parquet(f"{folder}/index")

    with fs.open_output_stream(f"{path}/dictionary.zstd", compression=None) as stream:
        stream.write(dictionary)
    manifest = {"id_type": encoder.id_type, "end_id": encoder.end_id}
    manifest["dictionary_sha256"] = hashlib.sha256(dictionary).hexdigest()
    files.create_text(spark, f"{folder}/manifest.json", json.dumps(manifest))


def read_token_store(
    spark: SparkSession, folder: str, where: Column | str = "true", packed: bool = False
) -> DataFrame:
    """Return (doc_id, start, n_tokens, ids) for the documents whose index rows match ``where``.

    ``start`` is the document's global token offset. ``ids`` is a list, or little-endian 32-bit
    integers if ``packed``. Only the requested frames are read. Reading fails if a frame is corrupt
    or was written with a different dictionary.
    """
    folder = files.qualify_path(spark, folder)
    manifest = json.loads(files.read_text(spark, f"{folder}/manifest.json"))
    fs, path = _open(folder)
    with fs.open_input_file(f"{path}/dictionary.zstd") as stream:
        dictionary = stream.read()
    if hashlib.sha256(dictionary).hexdigest() != manifest["dictionary_sha256"]:
        raise ValueError(f"The dictionary in {folder} does not match its manifest.")
    read_partition = partial(
        _read_frames, folder, dictionary, manifest["id_type"], packed
    )
    schema = f"doc_id long, start long, n_tokens long, ids {ids_column_type(packed)}"
    return (
        spark.read.parquet(f"{folder}/index")
        .filter(where)
        .mapInArrow(read_partition, schema)
    )


def _open(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    scheme, _, path = folder.partition(":")
    if scheme == "file":
        return pyarrow.fs.LocalFileSystem(), path
    return pyarrow.fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", folder))


def _build_header(dictionary: bytes) -> bytes:
    return MAGIC + hashlib.sha256(dictionary).digest()


def _train_dictionary(samples: list[bytes], size: int, level: int) -> bytes:
    """Train a zstandard dictionary, falling back to the raw samples if there are too few."""
    try:
        return zstandard.train_dictionary(
            size, samples, k=200, d=6, level=level
        ).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:size]


def _write_frames(
    folder: str,
    encoder: Broadcast,
    dictionary: bytes,
    level: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    chunks = text_chunks(batches)
    if (first_chunk := next(chunks, None)) is None:
        return
    partition_id = TaskContext.get().partitionId()
    token_offset = 0
    bytes_per_id = np.dtype(encoder.value.id_type).itemsize
    file_name = f"{partition_id:06d}-{uuid.uuid4().hex[:12]}.bin"
    zstd_dict = zstandard.ZstdCompressionDict(dictionary)
    codec = zstandard.ZstdCompressor(
        level, zstd_dict, write_checksum=True, write_dict_id=False
    )
    fs, path = _open(folder)
    with fs.open_output_stream(f"{path}/frames/{file_name}") as stream:
        stream.write(_build_header(dictionary))
        for chunk in chain([first_chunk], chunks):
            serialized = encoder.value.serialize(chunk["text"])
            frames = list(map(codec.compress, serialized))
            lengths = np.array(list(map(len, frames)))
            token_counts = np.array(list(map(len, serialized))) // bytes_per_id
            columns = {
                "doc_id": chunk["doc_id"],
                "part": pa.repeat(partition_id, len(frames)),
                "start": token_offset + lengths_to_offsets(token_counts)[:-1],
                "n_tokens": token_counts,
                "file": pa.repeat(file_name, len(frames)),
                "offset": stream.tell() + lengths_to_offsets(lengths)[:-1],
                "length": lengths,
            }
            stream.write(b"".join(frames))
            token_offset += token_counts.sum()
            yield pa.record_batch(columns)


def _read_frames(
    folder: str,
    dictionary: bytes,
    id_type: str,
    packed: bool,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    codec = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    header, (fs, path) = _build_header(dictionary), _open(folder)
    for rows in chain.from_iterable(map(_group_adjacent_frames, batches)):
        offsets = lengths_to_offsets(rows["length"].to_numpy()).tolist()
        with fs.open_input_file(f"{path}/frames/{rows['file'][0]}") as stream:
            if stream.read_at(len(header), 0) != header:
                raise ValueError(
                    f"{rows['file'][0]} was written with another dictionary."
                )
            data = stream.read_at(offsets[-1], rows["offset"][0].as_py())
        payloads = [
            codec.decompress(data[frame]) for frame in map(slice, offsets, offsets[1:])
        ]
        ids = pa.array(
            [np.frombuffer(ids, id_type).astype(ID_TYPE).tobytes() for ids in payloads]
        )
        token_columns = {
            "n_tokens": id_counts(ids),
            "ids": ids if packed else unpack_ids(ids),
        }
        yield pa.record_batch(
            {"doc_id": rows["doc_id"], "start": rows["start"]} | token_columns
        )


def _group_adjacent_frames(index: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Group the index rows of contiguous frames so each group needs one bounded range read."""
    offsets, lengths, token_counts = (
        index[name].to_numpy() for name in ("offset", "length", "n_tokens")
    )
    gaps = offsets - lengths_to_offsets(lengths)[:-1]
    decoded_offsets = lengths_to_offsets(token_counts)[:-1] * ID_TYPE.itemsize
    is_group_start = run_start_mask(
        index["file"].to_numpy(zero_copy_only=False),
        gaps,
        decoded_offsets // CHUNK_BYTES,
    )
    starts = np.flatnonzero(is_group_start).tolist()
    return (index[rows] for rows in map(slice, starts, [*starts[1:], index.num_rows]))
