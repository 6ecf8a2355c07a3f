import numpy as np
import pytest
import regex

from linkfold.llm import queries
from linkfold.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from linkfold.llm.fm_index import FMIndex
from linkfold.sources.tables import create_local_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    documents,
    lower,
    numbered,
    random_text,
    assert_same_rows,
    with_clashing_columns,
)

pytestmark = pytest.mark.concurrent


def benchmark(spark, rows):
    return create_local_table(spark, rows, "item_id long, text string")


def reference_tokenize(text):
    return tuple(regex.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)))


def reference_contamination(text, benchmark_rows):
    words = reference_tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in benchmark_rows:
        item = reference_tokenize(item)
        ngram_size = min(13, len(item))
        ngrams = {
            item[i : i + ngram_size] for i in range(len(item) - ngram_size + 1)
        } - {()}
        for start in range(len(words)):
            if words[start : start + ngram_size] in ngrams:
                matched_positions.update(range(start, start + ngram_size))
                matched_ids.add(item_id)
    is_contaminated = 0 < 20 * len(matched_positions) >= len(words)
    return (
        len(words),
        len(matched_positions),
        is_contaminated,
        sorted(map(str, matched_ids - {None})),
    )


@pytest.mark.parametrize("alphabet, size", [(1, 0), (1, 130), (2, 500), (300, 2_000)])
def test_fm_index_finds_all_occurrences(alphabet, size):
    rng = np.random.default_rng(size)
    text = rng.integers(1, alphabet + 1, size)
    symbols = np.concatenate(
        [text[:60], rng.integers(1, alphabet + 1, 20), [-1, -1, -1, -1]]
    )
    symbols[~np.isin(symbols, text)] = -1
    ends = np.arange(5, len(symbols) + 1)
    lengths = rng.integers(1, 6, len(ends))
    index = FMIndex(text, sample_every=7)
    for end, length, range_start, count in zip(
        ends, lengths, *index.search(symbols, ends, lengths)
    ):
        pattern = symbols[end - length : end].tolist()
        expected = [i for i in range(size) if text[i : i + length].tolist() == pattern]
        assert (
            sorted(index.locate(np.arange(range_start, range_start + count)))
            == expected
        )


@pytest.mark.parametrize("shard_bytes, block_bytes", [(1 << 22, 1 << 22), (300, 400)])
def test_find_contamination_matches_brute_force(spark, shard_bytes, block_bytes):
    passage = random_text(30, 1).split()
    benchmark_rows = [
        (2, " ".join(passage)),
        (10, ", ".join(passage[5:20]).upper()),
        (2, "École école"),
    ]
    benchmark_rows += [
        (None, "two words"),
        (4, None),
        (5, "?!"),
        (6, "a " * 20),
        (7, "中文"),
        (7, "中文"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(passage[:12]),
        " ".join(passage[12:24]),
        "a " * 30_000,
    ]
    texts += [
        f"{random_text(size, size)} {'-'.join(passage[6:19])}" for size in (0, 247, 248)
    ]
    rows = [
        *numbered(texts),
        (None, " ".join(passage * 2)),
        (3, "two_words"),
        (3, "two_words"),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    result_df = find_contamination(
        docs_df, benchmark(spark, benchmark_rows), 13, 5, shard_bytes, block_bytes
    )
    actual = result_df.select(
        "doc_id", "n_words", "n_hit", "contaminated", "item_ids"
    ).collect()
    assert_same_rows(
        actual,
        [
            (doc_id, *reference_contamination(text, benchmark_rows))
            for doc_id, text in rows
        ],
    )


def test_removes_merged_spans_or_drops_contaminated_documents(spark):
    docs_df = with_clashing_columns(
        documents(spark, numbered(["Keep: b c, d e! Stay b c", "b c", "clean"]))
    )
    benchmark_df = benchmark(spark, [(1, "b c"), (2, "c d e")])
    cleaned_df = remove_contaminated_spans(
        find_contamination(docs_df, benchmark_df)
    ).orderBy("doc_id")
    expected = [([(1, 5), (6, 8)], "Keep: ! Stay "), ([(0, 2)], ""), ([], "clean")]
    assert cleaned_df.select("spans", "kept_text").collect() == expected
    assert (
        drop_contaminated(docs_df, benchmark_df).collect()
        == docs_df.filter("doc_id = 2").collect()
    )


def test_empty_tables(spark):
    assert (
        find_contamination(documents(spark, []), benchmark(spark, [(1, "a")])).collect()
        == []
    )
    assert (
        drop_contaminated(documents(spark, [(1, "a")]), benchmark(spark, [])).count()
        == 1
    )


def test_contamination_query_matches_reference_sql(spark, data_root):
    data_dir = data_root / "sf0.01"
    assert_matches_sql(
        spark, data_dir, queries.benchmark_contamination, queries.CONTAMINATION_SQL
    )
