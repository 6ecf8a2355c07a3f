import base64
import random
from functools import cache
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from linkfold.llm import queries
from linkfold.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, decode, encode
from linkfold.llm.perfect_hash import PerfectHash
from linkfold.llm.token_ids import PieceCache, unpack_ids, tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    numbered,
    assert_same_rows,
    read_table_rows,
    with_clashing_columns,
)

pytestmark = pytest.mark.concurrent


@cache
def library():
    lines = Path(tokenizer_path(queries.BYTE_RANKS_FILE)).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def tokenizer():
    return ByteBpe.from_file(tokenizer_path(queries.BYTE_RANKS_FILE))


@pytest.mark.parametrize("size", [1, 2, 3, 1_000])
def test_perfect_hash_is_collision_free_and_minimal(size):
    keys = [str(i).encode() for i in range(size)]
    table = PerfectHash(keys)
    assert sorted(table.slots(keys)) == list(range(size))
    assert table.find([*keys, b"", b"absent"]).tolist() == [*range(size), -1, -1]


def test_encoding_matches_tiktoken_on_mixed_whitespace_and_scripts():
    rng = random.Random(0)
    whitespace = [
        chr(code_point) for code_point in range(0x3001) if chr(code_point).isspace()
    ]
    fragments = [
        *whitespace,
        *" " * 30,
        "'s",
        "'ll",
        "'",
        "S",
        "the",
        "aaa",
        "12",
        "²",
        "é",
        "…",
        "中",
        "😀",
    ]
    fragments += ["​", "᠎", "﻿", "́", "<|endoftext|>", "«", "の", "\x00", "--"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(20_000)
    ]
    ids = unpack_ids(tokenizer().encode_texts(pa.array(texts))).to_pylist()
    assert ids == list(map(library().encode_ordinary, texts))


@pytest.mark.parametrize("packed", [False, True])
def test_edge_case_rows_round_trip(spark, packed):
    rows = [
        *numbered([*EDGE_CASE_TEXTS, "ab" * 40_000 + " " * 9_000]),
        (None, "it's"),
        (4, "one"),
    ]
    bpe = tokenizer()
    result = decode(
        encode(with_clashing_columns(documents(spark, rows)), bpe, packed), bpe
    ).collect()
    assert_same_rows([row[:2] for row in result], rows)
    for row in result:
        ids = np.frombuffer(row.ids, "<u4").tolist() if packed else row.ids
        assert ids == library().encode_ordinary(row.text or "") and row.n_tokens == len(
            ids
        )
        assert row.decoded == (row.text or "").encode()
    assert decode(encode(documents(spark, []), bpe, packed), bpe).collect() == []


def test_replaces_invalid_utf8_and_rejects_unknown_ids(spark):
    bpe = tokenizer()
    # Synthetic text with a deliberately invalid UTF-8 byte.
    malformed_df = spark.sql("SELECT string(X'61FF62') AS text")
    assert (
        encode(malformed_df, bpe, round_trip=True).select("decoded").first()[0]
        == "a�b".encode()
    )
    with pytest.raises(IndexError):
        bpe.decode_ids(pa.array([[60_000]]))


def test_encodes_all_pieces_when_cache_is_full():
    piece_cache = PieceCache(capacity=2)
    pieces = pa.array([b"a", b"b", b"c", b"a", b"d"])
    for _ in range(2):
        result = piece_cache.encode(
            pieces,
            np.array([0, 2, 5]),
            lambda uncached: list(map(bytes.upper, uncached)),
        )
        assert result.to_pylist() == [b"AB", b"CAD"]


def test_encoding_query_matches_tiktoken(spark, data_root):
    data_dir, expected = data_root / "sf0.01", []
    for doc in read_table_rows(data_dir, "documents"):
        ids = np.array(library().encode_ordinary(doc["text"]), "<u4")
        digests = (sha256(data).hexdigest() for data in (ids, doc["text"].encode()))
        expected.append((doc["doc_id"], len(ids), *digests))
    assert_same_rows(
        queries.encoded_and_decoded(spark, str(data_dir)).collect(), expected
    )
