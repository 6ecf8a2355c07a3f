"""Near-duplicate document detection with SimHash fingerprints.

Texts are read once, and fingerprints are deduplicated before any comparison. Groups are the
connected components of the links that ``pigeonring`` finds between distinct fingerprints.
"""

from __future__ import annotations

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, struct

from linkfold.llm.chunks import (
    apply_in_chunks,
    to_byte_buffer,
    lengths_to_offsets,
    offsets_to_segment_ids,
    ranges,
)
from linkfold.llm.corpus import document_key, text_or_empty
from linkfold.llm.pigeonring import hamming_links
from linkfold.llm.words import Words
from linkfold.operators.components import label_nodes
from linkfold.plans.joins import lookup
from linkfold.plans.scratch import materialize, materialize_parts

_SEED = 42
_CHUNK_BYTES = 1 << 20


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) for every row; other columns are dropped.

    A fingerprint bit is set if it is set in over half of the XXH64 hashes of a text's shingles:
    runs of ``shingle_words`` words, with A-Z lowercased. A shorter text is one shingle. A text that
    is null or has no words gets fingerprint 0, which links like any other. Fingerprints link if
    their Hamming distance is at most ``max_distance``, and ``component_id`` is the smallest id in
    the connected component.

    Rows are grouped by text only, so duplicate ids are allowed. A null id is never the smallest:
    ``component_id`` is null only if every id in the group is null.
    """
    grouped = _assign_duplicate_groups(docs, shingle_words, max_distance)
    return grouped.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one row per group from ``near_duplicate_groups``, with its columns unchanged.

    The row with the smallest id is kept. Ties are broken by a hash of the text, and arbitrarily
    among rows with the same id and text. The texts are shuffled once, or not at all if the keys of
    the dropped rows fit the broadcast budget.
    """
    key = document_key()
    drop_keys, dedup_keys = _find_keys_to_drop(
        _assign_duplicate_groups(docs, shingle_words, max_distance)
    )
    keyed_docs = docs.select(
        struct("*").alias("row"), *(key[name].alias(name) for name in key)
    )
    unaffected_docs = lookup(keyed_docs, drop_keys, list(key), how="left_anti")
    deduplicated_docs = lookup(
        keyed_docs, dedup_keys, list(key), how="left_semi"
    ).dropDuplicates(list(key))
    return unaffected_docs.unionByName(deduplicated_docs).select("row.*")


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Return a generated struct whose ``fingerprint`` is the SimHash as a signed 64-bit integer."""
    if shingle_words < 1:
        raise ValueError(f"shingle_words must be at least 1, got {shingle_words}")
    fingerprint_chunk = partial(_compute_fingerprints, shingle_words=shingle_words)
    return apply_in_chunks(
        fingerprint_chunk, "fingerprint long", text, chunk_bytes=_CHUNK_BYTES
    )


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key and fingerprint, with its group's fingerprint and smallest id."""
    hashed = materialize(
        docs.select("doc_id", "text")
        .withColumns(document_key())
        .withColumn("hashed", simhash(text_or_empty(), shingle_words))
        .select("doc_id", "id", "version", "hashed.fingerprint")
    )
    distinct_fingerprints = materialize(
        hashed.groupBy("fingerprint").agg(
            expr("min(doc_id) low"), expr("count(*) copies")
        )
    )
    components = label_nodes(hamming_links(distinct_fingerprints, max_distance))
    # Most fingerprints belong to one document and have no link, so they can be omitted here.
    duplicate_fingerprints = materialize(
        distinct_fingerprints.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        .filter("copies > 1 OR component_id IS NOT NULL")
        .selectExpr(
            "fingerprint", "coalesce(component_id, fingerprint) AS group", "low"
        )
    )
    group_min_ids = duplicate_fingerprints.groupBy("group").agg(
        F.min("low").alias("low")
    )
    groups = lookup(duplicate_fingerprints.drop("low"), group_min_ids, "group", "low")
    return lookup(hashed, groups, "fingerprint", "group", "low").withColumns(
        {
            "group": coalesce("group", "fingerprint"),
            "component_id": coalesce("low", "doc_id"),
        }
    )


def _find_keys_to_drop(grouped: DataFrame) -> list[DataFrame]:
    """Return the (id, version) keys with rows to drop, and the subset that must retain one row."""
    has_min_id = expr("doc_id <=> component_id AS leads")
    key_counts = grouped.groupBy("id", "version", "group", has_min_id).count()
    retained_keys = (
        key_counts.filter("leads")
        .groupBy("group", "id")
        .agg(F.min("version").alias("version"))
    )
    flagged_keys = key_counts.join(
        retained_keys.selectExpr("id", "version", "true stays"),
        ["id", "version"],
        "left",
    )
    drop_keys = flagged_keys.filter("stays IS NULL OR count > 1").select(
        "id", "version", "stays"
    )
    return materialize_parts(drop_keys, "true", "stays")


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> dict:
    words = Words(texts, lower=True)
    empty, space = pa.array([b"", b" "], pa.large_binary())
    data, byte_offsets = to_byte_buffer(
        pc.binary_join_element_wise(words.values(), empty, space)
    )

    shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    row_indices = offsets_to_segment_ids(lengths_to_offsets(shingle_counts))
    starts = ranges(words.offsets[:-1], shingle_counts)
    ends = np.minimum(starts + shingle_words, words.offsets[1:][row_indices])
    joined_words = data.tobytes()
    shingles = (
        joined_words[start:end]
        for start, end in zip(
            byte_offsets[starts].tolist(), (byte_offsets[ends] - 1).tolist()
        )
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8", len(starts)
    )

    # Each masked sum counts two bit positions at once, one in each half of a 64-bit total.
    has_shingles = shingle_counts > 0
    shingle_offsets = lengths_to_offsets(shingle_counts)[:-1][has_shingles]
    fingerprints = np.zeros((len(texts), 2), "<u4")
    for bit in range(32):
        bit_counts = (
            np.add.reduceat(hashes >> bit & (1 << 32 | 1), shingle_offsets)
            .view("<u4")
            .reshape(-1, 2)
        )
        fingerprints[has_shingles] |= (
            bit_counts > shingle_counts[has_shingles, None] // 2
        ).astype("<u4") << bit
    return {"fingerprint": fingerprints.view("<i8").ravel()}
