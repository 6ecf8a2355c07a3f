"""Small test corpora and shared test helpers. All text is synthetic."""

import random

import duckdb
import pyarrow.parquet as pq
import regex

from linkfold.sources.tables import create_local_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "Two  WORDS",
    "ÉCOLE école İ ß  no break em \x1cfs\x00nul 😀😀 中文 é",
    "a a a a a a a a a a a a a a a a a a a a a a a a a a a a a a",
    "x" * 20_000,
]

# Extra input columns whose names collide with those the operators use internally.
CONFLICTING_COLUMN_NAMES = [
    "id",
    "version",
    "_result",
    "kept",
    "n_words",
    "fingerprint",
    "spans",
    "a.b",
    "col",
]


def random_text(num_words, seed, vocab_size=5_000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def split_words(text):
    return regex.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text):
    return (text or "").encode().lower().decode()


def documents(spark, rows, num_partitions=3):
    return create_local_table(spark, rows, "doc_id long, text string").coalesce(
        num_partitions
    )


def numbered(texts, start=0):
    return list(enumerate(texts, start))


def with_clashing_columns(df):
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def read_table_rows(data_dir, name):
    return pq.read_table(data_dir / f"{name}.parquet").to_pylist()


def assert_same_rows(actual, expected):
    assert sorted(map(tuple, actual), key=repr) == sorted(
        map(tuple, expected), key=repr
    )


def assert_matches_sql(spark, data_dir, query, sql):
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.read_parquet(str(data_dir / f"{name}.parquet")).create_view(name)
        expected = conn.sql(sql)
        result_df = query(spark, str(data_dir))
        assert result_df.columns == expected.columns
        assert_same_rows(result_df.collect(), expected.fetchall())
