import pickle
import random

import numpy as np
import pyarrow as pa
import pytest

from linkfold.llm import token_ids
from linkfold.llm.token_ids import PieceCache


def uppercase_with_cache(piece_cache, pieces):
    """Uppercase pieces through the cache and return the results and the sorted cache misses."""
    cache_misses = []

    def encode_uncached(uncached):
        cache_misses.extend(uncached)
        return map(bytes.upper, uncached)

    result = piece_cache.encode(
        pa.array(pieces, "large_binary"), np.arange(len(pieces) + 1), encode_uncached
    )
    return result.to_pylist(), sorted(cache_misses)


def test_only_new_and_oversized_pieces_miss_cache():
    piece_cache, long_piece = PieceCache(), b"x" * 100
    assert uppercase_with_cache(piece_cache, []) == ([], [])
    assert uppercase_with_cache(piece_cache, [b"a", b"", long_piece, b"a"])[1] == [
        b"",
        b"a",
        long_piece,
    ]
    unpickled_cache = pickle.loads(pickle.dumps(piece_cache))
    result, cache_misses = uppercase_with_cache(
        unpickled_cache, [b"b", b"a", long_piece, b""]
    )
    assert result == [b"B", b"A", long_piece.upper(), b""] and cache_misses == [
        b"b",
        long_piece,
    ]


@pytest.mark.parametrize("capacity", [0, 20, 10_000])
@pytest.mark.parametrize("colliding", [False, True])
def test_full_cache_and_hash_collisions_do_not_change_ids(
    monkeypatch, capacity, colliding
):
    if colliding:
        original_hash_fn = token_ids._hashes
        monkeypatch.setattr(
            token_ids, "_hashes", lambda pieces: original_hash_fn(pieces) % 3
        )
    rng = random.Random(0)
    piece_cache = PieceCache(capacity)
    for _ in range(20):
        pieces = [
            bytes(rng.choices(b"ab\x00\xff", k=rng.randrange(6))) for _ in range(80)
        ]
        assert uppercase_with_cache(piece_cache, pieces)[0] == [
            piece.upper() for piece in pieces
        ]
