"""Byte-level BPE encoding and decoding from a file of token ranks.

Pre-tokens that exactly match a vocabulary entry are looked up with a minimal perfect hash. Others
are merged from their bytes using a linked list and a heap of candidate merges, which is O(n log n)
even for multi-megabyte pre-tokens. The vocabulary is broadcast, so no shuffle is needed.
"""

from __future__ import annotations

import base64
from collections.abc import Mapping
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import BinaryType

from linkfold.llm.chunks import (
    binary_array,
    apply_in_chunks,
    to_byte_buffer,
    concat_segments,
    lengths_to_offsets,
    share,
)
from linkfold.llm.corpus import text_or_empty, with_struct_fields
from linkfold.llm.perfect_hash import PerfectHash
from linkfold.llm.token_ids import (
    ID_TYPE,
    PieceCache,
    id_counts,
    unpack_ids,
    ids_column_type,
)

# Pre-tokenization regex expected by the rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Possible first bytes of a UTF-8 encoded whitespace character.
_WHITESPACE_LEAD_BYTES = list(b" \t\n\x0b\x0c\r\xc2\xe1\xe2\xe3")
_CHUNK_BYTES = 2 << 20


class ByteBpe:
    """A byte-level BPE tokenizer whose ids are the merge ranks. Ranks must cover all 256 bytes."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if missing := [byte for byte in range(256) if bytes([byte]) not in ranks]:
            raise ValueError(
                f"The vocabulary lacks {len(missing)} of the 256 single bytes."
            )
        self._whole = PerfectHash(list(ranks))
        self._ranks = np.array([*ranks.values(), -1])
        self._byte_ids = [ranks[bytes([byte])] for byte in range(256)]
        self._width = max(ranks.values()) + 1
        self._merges = {
            ranks[token[:split_pos]] * self._width + ranks[token[split_pos:]]: rank
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        }
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(tokens_by_id.get, range(self._width)), pa.large_binary()
        )
        self._memo = PieceCache()

    @classmethod
    def from_file(cls, path: str) -> ByteBpe:
        """Load one base64 token and its rank per line. Only the calling process opens the file."""
        with open(path, "rb") as rank_file:
            entries = [line.split() for line in rank_file if line.strip()]
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def encode_texts(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids."""
        data, offsets = to_byte_buffer(texts)
        split_points = _find_safe_split_points(data, offsets)
        pieces = binary_array(data, split_points)
        return self._memo.encode(
            pieces, np.searchsorted(split_points, offsets), self._encode_pieces
        )

    def decode_ids(self, ids: pa.Array) -> pa.Array:
        """Decode each id list to bytes. Raises ``IndexError`` for null or out-of-vocabulary ids."""
        tokens = self._tokens.take(ids.flatten())
        if tokens.null_count:
            raise IndexError("Some ids are null or not in the vocabulary.")
        return concat_segments(
            tokens, lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        )

    def _encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        pre_tokenize = regex.compile(SPLIT_PATTERN).findall
        splits = [pre_tokenize(piece.decode(errors="replace")) for piece in pieces]
        pre_tokens = list(map(str.encode, chain.from_iterable(splits)))
        ranks = self._ranks[self._whole.find(pre_tokens)].tolist()
        ids = [
            self._merge(token) if rank < 0 else (rank,)
            for token, rank in zip(pre_tokens, ranks)
        ]
        offsets = lengths_to_offsets(list(map(len, ids)))[
            lengths_to_offsets(list(map(len, splits)))
        ]
        packed = np.fromiter(chain.from_iterable(ids), ID_TYPE)
        return binary_array(packed, offsets * ID_TYPE.itemsize).to_numpy(
            zero_copy_only=False
        )

    def _merge(self, pre_token: bytes) -> list[int]:
        """Merge adjacent tokens, lowest rank first and leftmost on ties, until no merge applies."""
        get_merge_rank = self._merges.get
        vocab_size = self._width
        length = len(pre_token)
        ids = [self._byte_ids[byte] for byte in pre_token]
        prev_pos = list(range(-1, length))
        next_pos = list(range(1, length + 1))
        pair_ranks = [
            get_merge_rank(left * vocab_size + right)
            for left, right in zip(ids, ids[1:])
        ]
        heap = [
            rank * length + pos
            for pos, rank in enumerate(pair_ranks)
            if rank is not None
        ]
        pair_ranks.append(None)
        heapify(heap)
        while heap:
            rank, pos = divmod(heappop(heap), length)
            if pair_ranks[pos] != rank:
                continue
            removed_pos = next_pos[pos]
            pair_ranks[pos] = pair_ranks[removed_pos] = ids[removed_pos] = None
            ids[pos], left, right = rank, prev_pos[pos], next_pos[removed_pos]
            next_pos[pos], prev_pos[right] = right, pos
            if right < length:
                pair_ranks[pos] = new_rank = get_merge_rank(
                    rank * vocab_size + ids[right]
                )
                if new_rank is not None:
                    heappush(heap, new_rank * length + pos)
            if left >= 0:
                pair_ranks[left] = new_rank = get_merge_rank(
                    ids[left] * vocab_size + rank
                )
                if new_rank is not None:
                    heappush(heap, new_rank * length + left)
        return [token_id for token_id in ids if token_id is not None]


def _find_safe_split_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets where text can be split without changing its pre-tokenization.

    Splits occur before a space followed by non-whitespace, and between an ASCII letter and an ASCII
    non-letter. The latter lets "word," and "word." share the cached encoding of "word".
    """
    is_split = np.zeros(len(data) + 1, bool)
    is_letter = (data | 32) - np.uint8(ord("a")) < 26
    is_split[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 128)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_split[offsets] = is_split[
        spaces[~np.isin(data[spaces + 1], _WHITESPACE_LEAD_BYTES)]
    ] = True
    return np.flatnonzero(is_split)


def encode(
    docs: DataFrame, tokenizer: ByteBpe, packed: bool = False, round_trip: bool = False
) -> DataFrame:
    """Add ``n_tokens`` and ``ids`` (an array, or little-endian 32-bit integers if ``packed``).

    Each row's full text is encoded independently, with no special tokens. Null or empty text yields
    no ids. Invalid UTF-8 bytes are encoded as the replacement character. ``round_trip`` also adds
    ``decoded``, as ``decode`` would, without a second Python worker per task.
    """
    tokenizer_bc = share(docs.sparkSession, tokenizer)

    def encode_chunk(texts: pa.Array) -> dict:
        ids = tokenizer_bc.value.encode_texts(texts)
        return {
            "n_tokens": id_counts(ids),
            "ids": ids if packed else unpack_ids(ids),
            "decoded": (
                tokenizer_bc.value.decode_ids(unpack_ids(ids)) if round_trip else None
            ),
        }

    schema = (
        f"n_tokens long, ids {ids_column_type(packed)}"
        + ", decoded binary" * round_trip
    )
    return with_struct_fields(
        docs,
        apply_in_chunks(
            encode_chunk, schema, text_or_empty(), chunk_bytes=_CHUNK_BYTES
        ),
    )


def decode(encoded_df: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Decode packed or array ``ids`` into a binary ``decoded`` column. Null ids yield no bytes."""
    tokenizer_bc = share(encoded_df.sparkSession, tokenizer)
    packed = encoded_df.select("ids").schema[0].dataType == BinaryType()

    def decode_chunk(ids: pa.Array) -> dict:
        return {
            "decoded": tokenizer_bc.value.decode_ids(unpack_ids(ids) if packed else ids)
        }

    return with_struct_fields(
        encoded_df, apply_in_chunks(decode_chunk, "decoded binary", col("ids"))
    )
