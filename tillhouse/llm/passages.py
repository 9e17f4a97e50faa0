"""Sliding-window word passages and vectorised longest common subsequence (LCS) over passage pairs."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tillhouse.llm.arrays import expand_group_indices, counts_to_offsets
from tillhouse.llm.words import Words
from tillhouse.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

STRIDE = 16
PASSAGE_WORDS = 2 * STRIDE


@dataclass(frozen=True)
class Passages:
    """Texts stored as ``blocks`` of ``STRIDE`` word hashes, with zero padding between and after the texts.

    A passage is two consecutive blocks. ``starts`` holds its first block index and ``texts`` its text index.
    """

    blocks: np.ndarray
    starts: np.ndarray
    texts: np.ndarray

    @classmethod
    def of(cls, words: Words) -> Passages:
        """Build passages covering every word. A text with no words produces no passages."""
        passage_counts = np.where(
            words.counts > 0, np.maximum((words.counts - 1) // STRIDE, 1), 0
        )
        block_offsets = counts_to_offsets(passage_counts + 2) + 1
        blocks = np.zeros((block_offsets[-1], STRIDE), np.uint64)
        shifts = np.repeat(
            block_offsets[:-1] * STRIDE - words.offsets[:-1], words.counts
        )
        blocks.ravel()[np.arange(len(shifts)) + shifts] = words.hashes
        text_indices, index_in_text = expand_group_indices(passage_counts)
        return cls(blocks, block_offsets[text_indices] + index_in_text, text_indices)

    def joined(self, block_values: np.ndarray) -> np.ndarray:
        """Concatenate values aligned with ``blocks`` into one row per passage."""
        return np.hstack([block_values[self.starts], block_values[self.starts + 1]])

    def surroundings(self, passage_indices: np.ndarray) -> np.ndarray:
        """Return the word hashes of the given passages, with one block of context on each side."""
        return self.blocks[
            self.starts[passage_indices, None] + np.arange(-1, 3)
        ].reshape(-1, 4 * STRIDE)


def build_covering_passages(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Cover each text with the fewest evenly spaced passages; return text indices and zero-padded word hashes."""
    passage_counts = -(-words.counts // PASSAGE_WORDS)
    text_indices, index_in_text = expand_group_indices(passage_counts)
    max_start = np.maximum(words.counts - PASSAGE_WORDS, 0)[text_indices]
    starts = words.offsets[text_indices] + max_start * index_in_text // np.maximum(
        passage_counts[text_indices] - 1, 1
    )
    positions = starts[:, None] + np.arange(PASSAGE_WORDS)
    is_word = positions < words.offsets[text_indices + 1, None]
    return (
        text_indices,
        np.append(words.hashes, np.uint64(0))[np.where(is_word, positions, -1)],
    )


def compute_match_masks(passages: np.ndarray, sequences: np.ndarray) -> np.ndarray:
    """Return, for each word in each row of ``sequences``, a bitmask of its positions in the paired passage."""
    is_match = sequences[:, :, None] == passages[:, None, :]
    masks = (
        np.packbits(is_match.ravel(), bitorder="little")
        .view("<u4")
        .reshape(sequences.shape)
    )
    return np.where(sequences == 0, np.uint32(0), masks)


def common_subsequence_lengths(masks: np.ndarray) -> np.ndarray:
    """Return the LCS length of each pair from :func:`compute_match_masks`, using the bit-vector recurrence."""
    unmatched = np.full(len(masks), 0xFFFFFFFF, np.uint32)
    for mask in masks.T:
        matched = unmatched & mask
        unmatched = (unmatched + matched) | (unmatched - matched)
    return np.bitwise_count(~unmatched).astype(np.int64)


def has_common_ngram(masks: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return whether each pair from :func:`compute_match_masks` shares ``ngram_size`` consecutive words."""
    for _ in range(ngram_size - 1):
        masks = masks[:, 1:] & masks[:, :-1] << 1
    return masks.any(axis=1)
