"""Tokenize texts into arrays of word hashes.

A word is a lowercased run of ASCII letters, digits and non-ASCII characters other than common spaces
and punctuation marks. Scripts that are written without spaces are not segmented.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import (
    GOLDEN_RATIO_64,
    sliding_uint64_view,
    expand_group_indices,
    flatten_bytes,
    mix,
    counts_to_offsets,
)
from tillhouse.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

_IS_WORD_BYTE = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))
_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """The flattened words of a batch of texts; text ``i`` spans ``offsets[i]:offsets[i + 1]``."""

    hashes: np.ndarray
    heads: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def of_text(self, text_index: int) -> np.ndarray:
        """Return the word hashes of one text."""
        return self.hashes[self.offsets[text_index] : self.offsets[text_index + 1]]

    def stem_hashes(self, prefix_bytes: int) -> np.ndarray:
        """Hash the first ``prefix_bytes`` bytes (at most eight) of every word."""
        return mix(
            mix(self.heads & _PREFIX_MASKS[prefix_bytes]) + np.uint64(prefix_bytes)
        )


def split_words(texts: pa.Array) -> Words:
    """Split non-null texts into words. Each 64-bit hash covers the whole word, regardless of length."""
    lowercased = pc.utf8_lower(texts.cast(pa.string()))
    # Pad with spaces to separate the texts and make an eight-byte read safe anywhere in a word.
    data, text_offsets = flatten_bytes(
        pc.binary_join_element_wise(lowercased, "", " " * 8)
    )
    boundaries = np.flatnonzero(np.diff(_word_mask(data), prepend=False))
    starts = boundaries[::2].copy()
    lengths = boundaries[1::2] - boundaries[::2]
    blocks = sliding_uint64_view(data)
    heads = blocks[starts] & _PREFIX_MASKS[np.minimum(lengths, 8)]
    hashes = mix(heads)

    long_words = np.flatnonzero(lengths > 8)
    tail_block_counts = (lengths[long_words] - 1) // 8
    group_idx, block_idx = expand_group_indices(tail_block_counts)
    word_idx = long_words[group_idx]
    byte_offsets = 8 * block_idx + 8
    tails = (
        blocks[starts[word_idx] + byte_offsets]
        & _PREFIX_MASKS[np.minimum(lengths[word_idx] - byte_offsets, 8)]
    )
    tails = mix(tails + byte_offsets.view(np.uint64) * GOLDEN_RATIO_64)
    hashes[long_words] += np.add.reduceat(
        tails, counts_to_offsets(tail_block_counts)[:-1]
    )
    return Words(hashes, heads, np.searchsorted(starts, text_offsets))


def _word_mask(data: np.ndarray) -> np.ndarray:
    in_word = np.frombuffer(bytearray(data).translate(_IS_WORD_BYTE), bool)
    # In UTF-8, Latin-1 symbols start with C2, general punctuation with E2 80 and CJK punctuation with E3 80.
    lead_idx = np.flatnonzero(data >= 0xC2)
    symbol_idx = lead_idx[data[lead_idx] == 0xC2]
    punct_idx = lead_idx[(data[lead_idx] | 1 == 0xE3) & (data[lead_idx + 1] == 0x80)]
    in_word[
        np.concatenate(
            [symbol_idx, symbol_idx + 1, punct_idx, punct_idx + 1, punct_idx + 2]
        )
    ] = False
    return in_word
