import random

import numpy as np
import pyarrow as pa
import pytest

from linkfold.llm import queries
from linkfold.llm.packets import pack, unpack
from linkfold.llm.substring_dedup import ReferenceShard, dedup_substrings
from linkfold.llm.suffix_automaton import SuffixAutomaton
from linkfold.plans.joins import BROADCAST_SETTING
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    documents,
    numbered,
    random_text,
    assert_same_rows,
    split_words,
    with_clashing_columns,
)

pytestmark = pytest.mark.concurrent


def reference_dedup(rows, window):
    seen_ngrams, results = set(), {}
    for doc_id, text in sorted(set(rows)):
        words, removed_positions = split_words(text), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen_ngrams:
                removed_positions.update(range(start, start + window))
            seen_ngrams.add(ngram)
        retained_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        results[doc_id] = (doc_id, len(words), len(removed_positions), retained_words)
    return [results[doc_id] for doc_id, _ in rows]


@pytest.mark.parametrize(
    "alphabet, window", [("a", 3), ("ab", 1), ("ab", 6), ("abcd", 4)]
)
def test_matching_statistics_match_brute_force(alphabet, window):
    rng = random.Random(window)
    text, query = (
        "".join(rng.choices(letters, k=300))
        for letters in (alphabet, alphabet * 9 + "z")
    )
    lengths, ends = SuffixAutomaton(text.encode()).matching_statistics(
        query.encode(), window
    )
    for stop, (length, end) in enumerate(zip(lengths, ends), 1):
        assert length == max(
            n for n in range(min(window, stop) + 1) if query[stop - n : stop] in text
        )
        assert end == text.index(query[stop - length : stop]) + length - 1


def test_long_match_avoids_per_word_transition_lookups():
    class AccessCountingList(list):
        steps = 0

        def __getitem__(self, state):
            self.steps += 1
            return super().__getitem__(state)

    automaton = SuffixAutomaton(range(5_000))
    transitions = AccessCountingList(automaton._states[0])
    automaton._states = (transitions, *automaton._states[1:])
    lengths, ends = automaton.matching_statistics(
        [*range(3_000), -1, *range(3_001, 5_000)], 20
    )
    assert list(ends) == [*range(3_000), -1, *range(3_001, 5_000)]
    assert list(lengths) == [min(n, 20) for n in (*range(1, 3_001), *range(2_000))]
    assert transitions.steps < 100


def test_shard_reports_only_exact_matches_of_earlier_text():
    def make_passage_batch(*rows):
        return pa.record_batch(list(zip(*rows)), ["id", "version", "start", "text"])

    shard = ReferenceShard(
        pa.table(make_passage_batch((5, 0, 0, "a b c d"), (9, 0, 0, "x y z")))
    )
    removals = shard.removals(
        make_passage_batch((7, 0, 10, "a b c d x y z"), (8, 0, 0, "a b e d")), window=3
    )
    assert removals.to_pylist() == [{"id": 7, "version": 0, "start": 10, "end": 14}]


@pytest.mark.parametrize(
    "fields", [[[], []], [[5], [5]], [[-(2**63), 2**63 - 1, 0], [7, 300, 7]]]
)
def test_pack_unpack_round_trip(fields):
    fields = np.array(fields, np.int64)
    packets = pa.table(pack(fields, np.arange(fields.shape[1]) % 2))
    assert sorted(unpack(packets, 2).T.tolist()) == sorted(fields.T.tolist())


@pytest.mark.parametrize(
    "window, budget", [(20, 1 << 25), (5, 60_000), (20, 0), (1, 0)]
)
def test_dedup_substrings_matches_reference_across_broadcast_thresholds(
    spark, configure, window, budget
):
    configure({BROADCAST_SETTING: budget})
    rng = random.Random(window)
    passage_pool = [random_text(rng.randrange(3, 60), seed) for seed in range(25)]
    texts = [
        rng.choice([" ", "\n", " \t"]).join(rng.choices(passage_pool, k=4))
        for _ in range(60)
    ]
    long_text = random_text(10_000, 99)
    texts += [
        long_text,
        f"edited {long_text[9_000:]}",
        random_text(3_000, 1, 2),
        "ha " * 9_000,
        *[passage_pool[0]] * 90,
    ]
    rows = numbered([*EDGE_CASE_TEXTS, *texts], -40)
    rows += rows[20:25]
    rng.shuffle(rows)
    result = dedup_substrings(
        with_clashing_columns(documents(spark, rows)), window, 1_000, 20_000
    ).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, split_words(row.kept_text))
        for row in result
    ]
    assert_same_rows(actual, reference_dedup(rows, window))


def test_handles_null_and_duplicate_ids_and_preserves_text_outside_spans(spark):
    rows = [
        (None, "x\n a  b c\ty"),
        (None, "no id here"),
        (9, "a b c"),
        (9, "a b c"),
        (9, "d e f"),
    ]
    result_df = dedup_substrings(documents(spark, rows), 3).select(
        "doc_id", "spans", "kept_text"
    )
    expected = [
        (None, [(1, 4)], "x\n \ty"),
        *((doc_id, [], text) for doc_id, text in rows[1:]),
    ]
    assert_same_rows(
        [
            (doc_id, list(map(tuple, spans)), text)
            for doc_id, spans, text in result_df.collect()
        ],
        expected,
    )


def test_empty_table(spark):
    assert dedup_substrings(documents(spark, [])).collect() == []


def test_substring_dedup_query_matches_reference_sql(spark, data_root):
    query = queries.deduplicated_substrings
    sql = queries.DEDUPLICATED_SUBSTRINGS_SQL
    assert_matches_sql(spark, data_root / "sf0.01", query, sql)
