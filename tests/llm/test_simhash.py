import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from linkfold.llm import queries
from linkfold.llm.pigeonring import Chain, hamming_links
from linkfold.llm.simhash import drop_near_duplicates, near_duplicate_groups
from linkfold.sources.tables import read_table, create_local_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    lower,
    numbered,
    random_text,
    assert_same_rows,
    split_words,
    read_table_rows,
    with_clashing_columns,
)
from tests.sandbox import parametrize_limits

pytestmark = pytest.mark.concurrent


def reference_simhash(text):
    words = split_words(lower(text))
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), 42).intdigest() for shingle in shingles
    ]
    bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(axis=0)
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return components


def find_pairs_within_distance(fingerprints, distance):
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if (a ^ b).bit_count() <= distance
    ]


def reference_groups(rows):
    fingerprints = [reference_simhash(text) for _, text in rows]
    components = find_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, 2)
    )
    for (doc_id, _), fingerprint in zip(rows, fingerprints):
        member_ids = [
            other_id
            for (other_id, _), other in zip(rows, fingerprints)
            if other in components[fingerprint] and other_id is not None
        ]
        yield doc_id, fingerprint, min(member_ids, default=None)


def make_near_duplicate_rows():
    texts = [
        f"{random_text(700, seed % 4)} {random_text(seed // 4, seed)}"
        for seed in range(40)
    ]
    rows = numbered(
        [*texts, *EDGE_CASE_TEXTS, texts[0].upper(), random_text(100_000, 9)], -5
    )
    return (
        rows
        + [rows[0]] * 20
        + [(None, texts[1]), (None, "alone"), (None, "too"), (3, "other")]
    )


@parametrize_limits
def test_groups_match_all_pairs_reference(spark, limits):
    result = near_duplicate_groups(
        with_clashing_columns(documents(spark, make_near_duplicate_rows()))
    ).collect()
    assert_same_rows(
        [
            (doc_id, fingerprint % 2**64, group_id)
            for doc_id, fingerprint, group_id in result
        ],
        reference_groups(make_near_duplicate_rows()),
    )


@parametrize_limits
def test_dedup_keeps_exactly_one_row_per_group(spark, limits):
    docs_df = with_clashing_columns(documents(spark, make_near_duplicate_rows()))
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = {
        (doc_id, fingerprint)
        for doc_id, fingerprint, group_id in reference_groups(
            make_near_duplicate_rows()
        )
        if doc_id == group_id
    }
    assert_same_rows(
        [(row.doc_id, reference_simhash(row.text)) for row in deduped_df.collect()],
        expected,
    )


@parametrize_limits
def test_dedup_shuffles_documents_at_most_once(spark, data_root, limits):
    deduped_df = drop_near_duplicates(
        read_table(spark, data_root / "sf0.001", "documents")
    )
    deduped_df.collect()
    final_plan = (
        deduped_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    # A shuffle join has two exchanges: one for the documents and one for the keys.
    assert (
        final_plan.count("Exchange hashpartitioning")
        == {"roomy": 0, "cramped": 2}[limits]
    )


@pytest.mark.parametrize(
    "distance, max_bucket", [(0, 1_000), (1, 30), (2, 30), (3, 1_000)]
)
def test_splitting_oversized_buckets_preserves_connected_components(
    spark, distance, max_bucket
):
    rng = random.Random(distance)
    centers = [rng.getrandbits(64) for _ in range(2)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(0, 64, 3), 5)) for _ in range(300)
    ]
    fingerprints = {
        center ^ mask
        for center in centers
        for mask in [*flip_masks, *range(0, 1024, 7)]
    }
    signed_rows = [
        (fingerprint - (fingerprint >> 63 << 64),) for fingerprint in fingerprints
    ]
    edges_df = hamming_links(
        create_local_table(spark, signed_rows, "fingerprint long"), distance, max_bucket
    )
    edges = [(a % 2**64, b % 2**64) for a, b in edges_df.collect()]
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, distance)
    )


def test_chains_cover_all_near_pairs_and_prune_distant_pairs():
    def is_candidate(chain, diff_bits):
        within_budget = (
            (diff_bits & mask).bit_count() <= budget for mask, budget in chain.budgets
        )
        return not diff_bits & ~chain.free and all(within_budget)

    chains = Chain().split(5, 2)
    for a, b in combinations(range(64), 2):
        assert any(is_candidate(chain, 1 << a | 1 << b) for chain in chains)
    assert not any(is_candidate(chain, chain.free) for chain in chains)


def test_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_near_duplicates_query_matches_reference(spark, data_root):
    data_dir = data_root / "sf0.01"
    rows = [
        (doc["doc_id"], doc["text"]) for doc in read_table_rows(data_dir, "documents")
    ]
    expected = [
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in reference_groups(rows)
    ]
    assert_same_rows(queries.near_duplicates(spark, str(data_dir)).collect(), expected)
