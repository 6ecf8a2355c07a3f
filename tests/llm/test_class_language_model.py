import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from linkfold.llm import queries
from linkfold.llm.class_language_model import fit_class_model
from linkfold.llm.exchange_clustering import (
    BucketLayout,
    best_classes,
    run_exchange_sweep,
    log_likelihood,
)
from linkfold.llm.packets import unpack
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    lower,
    numbered,
    random_text,
    split_words,
    read_table_rows,
    with_clashing_columns,
)

pytestmark = pytest.mark.concurrent

END = "the end"
WORD_CLASSES = [["the", "a"], ["cat", "dog", "fox", "owl"], ["sees", "eats", "hears"]]


def tokens(text):
    return [*split_words(lower(text)), END]


def reference_base_scores(counts, total_tokens, text):
    smoothed_total = total_tokens + 0.5 * (len(counts) + 1)
    frequencies = [counts[token] for token in tokens(text)]
    return (
        len(frequencies),
        np.count_nonzero(frequencies),
        sum(math.log10((n + 0.5) / smoothed_total) for n in frequencies),
    )


def get_word_classes(model, words):
    units, _ = model.lexicon.value.look_up(
        pa.array([word.encode() for word in words], "binary")
    )
    unit_by_word = {
        bytes(row.word): row.unit for row in model.word_counts.dropna().collect()
    }
    units = [unit_by_word.get(word.encode(), unit) for word, unit in zip(words, units)]
    return dict(zip(words, model.class_of_unit[units].tolist())) | {END: 0}


def test_exchange_sweep_matches_brute_force():
    rng = np.random.default_rng(0)
    sequence = rng.integers(0, 12, 900)
    bigrams = np.zeros((12, 12))
    np.add.at(bigrams, (sequence, np.roll(sequence, -1)), 1)
    initial_classes = np.array([0, *rng.integers(1, 4, 11)])
    left_contexts = bigrams.T @ np.eye(4)[initial_classes]
    right_contexts = bigrams @ np.eye(4)[initial_classes]

    def score_assignment(assignment):
        membership = np.eye(4)[assignment].T
        return log_likelihood(membership @ left_contexts) + log_likelihood(
            membership @ right_contexts
        )

    expected = initial_classes.tolist()
    for unit in range(1, 12):
        candidates = (
            [*expected[:unit], target, *expected[unit + 1 :]] for target in (1, 2, 3)
        )
        expected = max(candidates, key=score_assignment)
    assert (
        run_exchange_sweep(
            np.hstack([left_contexts, right_contexts]), initial_classes, 4
        ).tolist()
        == expected
        != initial_classes.tolist()
    )


def test_parallel_moves_match_brute_force():
    rng = np.random.default_rng(1)
    contexts, initial_classes = rng.poisson(1.5, (30, 4)).astype(float), rng.integers(
        1, 4, 30
    )
    contexts = np.hstack([contexts, rng.permuted(contexts, axis=1)])

    def score_move(unit, target):
        totals = (
            np.eye(4)[[*initial_classes[:unit], target, *initial_classes[unit + 1 :]]].T
            @ contexts
        )
        return log_likelihood(totals[:, :4]) + log_likelihood(totals[:, 4:])

    new_classes = best_classes(
        contexts, initial_classes, np.eye(4)[initial_classes].T @ contexts
    )
    best_scores = [
        max(score_move(unit, target) for target in (1, 2, 3)) for unit in range(30)
    ]
    assert [score_move(*move) for move in enumerate(new_classes)] == pytest.approx(
        best_scores, abs=1e-9
    )


@pytest.mark.parametrize("corpus_tokens", [0, 3_000_000])
def test_routes_each_bigram_to_both_units(corpus_tokens):
    layout = BucketLayout(70, 200, corpus_tokens)
    bigrams = np.random.default_rng(2).poisson(0.5, (200, 200))
    packets = pa.Table.from_batches(
        layout.packets(np.flatnonzero(bigrams), bigrams[bigrams > 0])
    )
    received_counts = np.zeros((2, 200, 200))
    for row_index, bucket in enumerate(packets["bucket"].to_pylist()):
        keys, counts = unpack(packets.slice(row_index, 1), 2)
        unit_sides, neighbors = np.divmod(keys, 200)
        received_counts[
            unit_sides % 2, layout.members(bucket)[unit_sides // 2], neighbors
        ] += counts
    assert (received_counts == [bigrams.T, bigrams]).all()


def test_context_distinguishes_same_suffix_words_in_large_vocabulary(spark):
    stems = [*map(str, range(4_500)), "long" * 30]
    fluent_texts = [f"the n{stem}ing is v{stem}ing" for stem in stems]
    swapped_texts = [f"the v{stem}ing is n{stem}ing" for stem in stems]
    train_df = documents(spark, numbered(fluent_texts * 10))
    eval_df = documents(spark, numbered(fluent_texts + swapped_texts))
    broadcast_scores, join_scores = (
        np.array(
            [row.score for row in model.score(eval_df).orderBy("doc_id").collect()]
        )
        for model in (
            fit_class_model(train_df),
            fit_class_model(train_df, common_words=0),
        )
    )
    assert (broadcast_scores[: len(stems)] > broadcast_scores[len(stems) :] + 2).all()
    assert join_scores == pytest.approx(broadcast_scores)


def test_only_rare_and_unseen_words_fall_back_to_suffix_class(spark):
    texts = ["the king is going"] * 10 + ["the ring is the wing"] * 9
    model = fit_class_model(documents(spark, numbered(texts)), 2, 5, 2, 0)
    assert {bytes(row.word) for row in model.word_counts.dropna().collect()} == {
        b"king",
        b"going",
    }
    class_by_word = get_word_classes(model, ["ring", "wing", "thing", "going"])
    assert (
        class_by_word["ring"]
        == class_by_word["wing"]
        == class_by_word["thing"]
        != class_by_word["going"]
    )


def test_clustering_recovers_parts_of_speech(spark):
    rng = random.Random(0)
    texts = [
        " ".join(rng.choice(word_class) for word_class in WORD_CLASSES * 10)
        for _ in range(40)
    ]
    # Exchange clustering is a local search: "the" and "a" seed separate classes that never merge.
    model = fit_class_model(documents(spark, numbered(texts)), classes=5, tolerance=0)
    class_by_word = get_word_classes(model, sum(WORD_CLASSES, []))
    assert [
        {class_by_word[word] for word in word_class} for word_class in WORD_CLASSES
    ] == [{1, 2}, {4}, {3}]
    scored_df = model.score(
        documents(spark, numbered(["a owl sees the cat eats", "eats a sees owl"]))
    )
    fluent_row, scrambled_row = scored_df.orderBy("doc_id").collect()
    assert fluent_row.perplexity < 6 and scrambled_row.perplexity > 100


@pytest.mark.parametrize("order, common_words", [(1, 0), (2, 5), (3, 10_000)])
def test_scores_match_reference_class_model(spark, order, common_words):
    train_texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(150, seed, 10 + 9 * seed) for seed in range(8)),
    ]
    model = fit_class_model(
        documents(spark, numbered(train_texts)), order, 5, 5, common_words
    )
    rows = [
        *numbered([*train_texts, random_text(30_000, 9, 200)]),
        (None, "W1 new"),
        (4, "one"),
        (4, "x"),
    ]

    counts = Counter(token for text in train_texts for token in tokens(text))
    class_by_word = get_word_classes(
        model, sorted({token for _, text in rows for token in tokens(text)})
    )
    class_totals = Counter(dict.fromkeys(range(1, 5), 0.5))
    for token, count in counts.items():
        class_totals[class_by_word[token]] += count + 0.5

    def get_class_ngrams(text):
        class_ids = [0] * (order - 1) + [class_by_word[token] for token in tokens(text)]
        return [
            tuple(class_ids[i : i + order]) for i in range(len(class_ids) - order + 1)
        ]

    ngram_counts = Counter(
        ngram[k:]
        for text in train_texts
        for ngram in get_class_ngrams(text)
        for k in range(order)
    )
    history_counts = Counter(ngram[:-1] for ngram in ngram_counts.elements())

    def estimate_prob(ngram):
        lower_order_prob = estimate_prob(ngram[1:]) if len(ngram) > 1 else 1 / 5
        return (ngram_counts[ngram] + 10 * lower_order_prob) / (
            history_counts[ngram[:-1]] + 10
        )

    def reference_score(text):
        pairs = zip(tokens(text), get_class_ngrams(text))
        return sum(
            math.log10(
                estimate_prob(ngram) * (counts[token] + 0.5) / class_totals[ngram[-1]]
            )
            for token, ngram in pairs
        )

    result_df = (
        model.score(with_clashing_columns(documents(spark, rows)))
        .fillna(-1)
        .drop("perplexity")
    )
    expected = [
        (
            -1 if doc_id is None else doc_id,
            *reference_base_scores(counts, counts.total(), text),
            reference_score(text),
        )
        for doc_id, text in rows
    ]
    assert np.array(sorted(result_df.collect())) == pytest.approx(
        np.array(sorted(expected))
    )
    assert model.transitions.sum(-1) == pytest.approx(1)


def test_empty_tables(spark):
    model = fit_class_model(documents(spark, []))
    assert model.tokens == 0 and model.score(documents(spark, [])).collect() == []
    [row] = model.score(documents(spark, [(1, "new words")])).collect()
    assert row[:4] == (1, 3, 0, 0) and -math.inf < row.score < 0


def test_scoring_query_has_exact_counts_and_beats_unigram_baseline_on_holdout(
    spark, data_root
):
    data_dir = data_root / "sf0.01"
    text_by_id = {
        doc["doc_id"]: doc["text"] for doc in read_table_rows(data_dir, "documents")
    }
    held_out_ids = {
        doc_id for doc_id in text_by_id if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    counts = Counter(
        token
        for doc_id in text_by_id.keys() - held_out_ids
        for token in tokens(text_by_id[doc_id])
    )
    total_tokens = counts.total()
    rows = queries.language_model_scores(spark, str(data_dir)).collect()
    assert sorted(row.doc_id for row in rows) == sorted(text_by_id)
    for row in rows:
        assert (row.held_out, row.train_tokens) == (
            row.doc_id in held_out_ids,
            total_tokens,
        )
        expected = reference_base_scores(counts, total_tokens, text_by_id[row.doc_id])
        assert (row.n_tokens, row.n_known, row.base_score) == pytest.approx(expected)
    assert np.mean([row.score > row.base_score for row in rows if row.held_out]) > 0.95
