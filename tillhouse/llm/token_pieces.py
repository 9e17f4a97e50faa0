"""Piecewise token counting for byte-level tokenizers, cached so that each word is encoded only once.

These tokenizers never merge a space or line feed with a preceding visible character, or punctuation with
a preceding letter. Texts are split at those boundaries, and a text's count is the sum over its pieces.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import flatten_bytes, counts_to_offsets
from tillhouse.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# Returns the token count of each text in an array without nulls.
Counter = Callable[[pa.Array], np.ndarray]

_GAPS, _STOPS = " \n", ".,;:!?"


def _build_suffix_table(characters: Iterable[str]) -> np.ndarray:
    """Build a lookup table of the possible last two bytes of a text ending in one of ``characters``."""
    table = np.zeros((256, 256), bool)
    for character in characters:
        *leading_bytes, last_byte = character.encode()
        table[leading_bytes[-1] if leading_bytes else slice(None), last_byte] = True
    return table


# There is no whitespace above U+3000, and two bytes uniquely identify any character below U+0800.
_MAY_END_SPACE = _build_suffix_table(filter(str.isspace, map(chr, range(0x3001))))
_ENDS_LETTER = _build_suffix_table(filter(str.isalpha, map(chr, range(0x800))))


def supports_piecewise_counting(settings: dict) -> bool:
    """Return whether ``settings`` describes a plain byte-level tokenizer whose tokens never span pieces."""
    pre_tokenizer = settings.get("pre_tokenizer") or {}
    added_tokens = settings.get("added_tokens", ())
    return (
        settings.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(token["rstrip"] for token in added_tokens)
        and not any(
            char.isspace() or char in _STOPS
            for token in added_tokens
            for char in token["content"]
        )
    )


def split_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split non-null texts into a flat array of pieces, returned with each text's offset into it."""
    data, text_offsets = flatten_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    for delimiters, can_split_after in (
        (_GAPS, ~_MAY_END_SPACE),
        (_STOPS, _ENDS_LETTER),
    ):
        positions = np.flatnonzero(
            np.logical_or.reduce([data == byte for byte in delimiters.encode()])
        )
        preceding_bytes = data.take(positions - 2, mode="clip"), data.take(
            positions - 1, mode="clip"
        )
        is_boundary[positions[can_split_after[preceding_bytes]]] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int64, copy=False)
    pieces = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return pieces, np.searchsorted(boundaries, text_offsets)


class CachedPieceCounter:
    """A token counter that caches counts per piece and calls the wrapped counter only for cache misses.

    When the cached pieces exceed ``memory_bytes``, the half used in the fewest calls is evicted.
    """

    def __init__(self, count: Counter, memory_bytes: int = 1 << 25) -> None:
        self._count = count
        self._memory_bytes = memory_bytes
        self._pieces = pa.array([], pa.large_string())
        self._tokens = np.zeros(0, np.int32)
        self._uses = np.zeros(0, np.int32)

    def __call__(self, texts: pa.Array) -> np.ndarray:
        pieces, offsets = split_pieces(texts)
        encoded = pieces.dictionary_encode()
        token_counts = self._tokens_of(encoded.dictionary)
        while len(self._pieces) and self._pieces.nbytes > self._memory_bytes:
            keep = np.argsort(-self._uses, kind="stable")[: len(self._uses) // 2]
            self._pieces, self._tokens, self._uses = (
                self._pieces.take(keep),
                self._tokens[keep],
                self._uses[keep],
            )
        return np.diff(
            counts_to_offsets(token_counts[encoded.indices.to_numpy()])[offsets]
        )

    def _tokens_of(self, distinct_pieces: pa.Array) -> np.ndarray:
        # Probe this call's pieces with the cached ones, since that builds a much smaller hash table.
        indices = pc.index_in(self._pieces, distinct_pieces).fill_null(-1).to_numpy()
        is_hit = indices >= 0
        token_counts = np.full(len(distinct_pieces), -1, np.int32)
        token_counts[indices[is_hit]] = self._tokens[is_hit]
        is_miss = token_counts < 0
        new_pieces = distinct_pieces.filter(is_miss)
        token_counts[is_miss] = self._count(new_pieces)
        self._pieces = pa.concat_arrays([self._pieces, new_pieces])
        self._tokens = np.concatenate([self._tokens, token_counts[is_miss]])
        self._uses = np.concatenate(
            [self._uses + is_hit, np.ones(len(new_pieces), np.int32)]
        )
        return token_counts
