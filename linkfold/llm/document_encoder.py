"""Document encoding with the ``tokenizers`` library, caching the token ids of each distinct word."""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from itertools import compress
from operator import not_
from string import ascii_letters

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from linkfold.llm.chunks import binary_array, to_byte_buffer
from linkfold.llm.token_ids import ID_TYPE, PieceCache
from linkfold.llm.words import Words

_PUNCTUATION_MARKS = ".,"
_PIECES_PER_CALL = 2_000


class DocumentEncoder:
    """Encodes documents with a ``tokenizers`` file and appends ``end_id`` to each one.

    Only the calling process opens the file. Set ``drops_white_space`` if the tokenizer discards
    whitespace; each distinct word is then encoded only once.
    """

    def __init__(self, path: str, end_id: int, drops_white_space: bool = False):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._drops_white_space = drops_white_space
        self._memo = PieceCache()
        self._folds_words = drops_white_space and _folds_words(self._tokenizer)
        self._spelling = _spelling(self._tokenizer) if self._folds_words else {}
        self.end_id = end_id
        max_id = max(end_id, *self._tokenizer.get_vocab().values())
        self.id_type = "<u2" if max_id < 2**16 else "<u4"

    def serialize(self, texts: pa.Array) -> list[bytes]:
        """Serialize each text's token ids, followed by the end id, in the binary storage format."""
        if self._drops_white_space:
            words = Words(_normalize_texts(texts) if self._folds_words else texts)
            pieces = words.values()
            piece_offsets = words.offsets
        else:
            pieces = texts.cast(pa.large_binary())
            piece_offsets = np.arange(len(texts) + 1)
        data, offsets = to_byte_buffer(
            self._memo.encode(pieces, piece_offsets, self._encode)
        )
        offsets = offsets // ID_TYPE.itemsize
        ids = np.insert(
            data.view(ID_TYPE).astype(self.id_type), offsets[1:], self.end_id
        )
        return binary_array(
            ids, (offsets + np.arange(len(offsets))) * ids.itemsize
        ).to_pylist()

    def _encode(self, pieces: list[bytes]) -> Iterator[bytes]:
        """Yield the packed token ids of each piece.

        Normalization and pre-tokenization dominate the runtime, so words made up entirely of
        letters with a precomputed normalized form skip both steps.
        """
        tokenize = self._tokenizer.model.tokenize
        known_letters = set(map(chr, self._spelling))
        for start in range(0, len(pieces), _PIECES_PER_CALL):
            batch = [
                p.decode(errors="replace")
                for p in pieces[start : start + _PIECES_PER_CALL]
            ]
            fast_path_mask = list(map(known_letters.issuperset, batch))
            slow_path_pieces = list(compress(batch, map(not_, fast_path_mask)))
            encodings = iter(
                self._tokenizer.encode_batch_fast(
                    slow_path_pieces, add_special_tokens=False
                )
            )
            for word, use_fast_path in zip(batch, fast_path_mask):
                if use_fast_path:
                    ids = [
                        token.id for token in tokenize(word.translate(self._spelling))
                    ]
                else:
                    ids = next(encodings).ids
                yield struct.pack(f"<{len(ids)}I", *ids)


def _pre_tokenize(tokenizer: Tokenizer, text: str) -> list[str]:
    normalized = tokenizer.normalizer.normalize_str(text)
    return [part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)]


def _spelling(tokenizer: Tokenizer) -> dict[int, str]:
    """Build a translation table from Latin-1 letters to their normalized form within a word."""
    letter_codes = [code for code in range(256) if chr(code).isalpha()]
    parts_by_code = {
        code: _pre_tokenize(tokenizer, f"a{chr(code)}a") for code in letter_codes
    }
    return {
        code: parts[0][1:-1] for code, parts in parts_by_code.items() if len(parts) == 1
    }


def _folds_words(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer lowercases ASCII and splits off trailing periods and commas."""
    if not (tokenizer.normalizer and tokenizer.pre_tokenizer):
        return False
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    parts = _pre_tokenize(
        tokenizer, " ".join(ascii_letters + mark for mark in _PUNCTUATION_MARKS)
    )
    expected = [
        part for mark in _PUNCTUATION_MARKS for part in (ascii_letters.lower(), mark)
    ]
    return parts == expected and all(
        re.fullmatch(r"[<\[][^\s.,]+", token) for token in added_tokens
    )


def _normalize_texts(texts: pa.Array) -> pa.Array:
    """Normalize case and punctuation spacing to reduce distinct words: "So," becomes "so ,".

    The token ids are unchanged for tokenizers that satisfy ``_folds_words``.
    """
    data, offsets = to_byte_buffer(texts)
    mark_positions = (
        np.flatnonzero(
            (data[1:] == ord(_PUNCTUATION_MARKS[0]))
            | (data[1:] == ord(_PUNCTUATION_MARKS[1]))
        )
        + 1
    )
    mark_positions = mark_positions[data[mark_positions - 1] - np.uint8(ord("a")) < 26]
    data = np.insert(data, mark_positions, ord(" "))
    upper_positions = np.flatnonzero(data[1:-1] - np.uint8(ord("A")) < 26) + 1
    # Skip letters that may precede a combining accent, since case affects Unicode composition.
    can_lowercase = np.isin(data[upper_positions - 1], list(b" \n")) & (
        data[upper_positions + 1] < 128
    )
    data[upper_positions[can_lowercase]] += ord("a") - ord("A")
    return binary_array(data, offsets + np.searchsorted(mark_positions, offsets))
