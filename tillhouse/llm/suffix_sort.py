"""Suffix bucketing and sorting, the two task-local steps of finding repeated windows."""

from __future__ import annotations

import numpy as np

from tillhouse.llm.arrays import (
    GOLDEN_RATIO_64,
    sliding_uint64_view,
    expand_group_indices,
    run_start_mask,
)
from tillhouse.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

DIGIT_BYTES = 8

# Number of windows hashed at a time, chosen to keep the working set in the CPU cache.
_CHUNK_SIZE = 1 << 14


def split_segments(
    data: np.ndarray, offsets: np.ndarray, length: int, anchor: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Split the ``length``-byte windows of each text into segments: runs that share a bucket.

    A window's bucket is its minimizer, the smallest hash of any ``anchor`` consecutive bytes in it. It
    depends only on the window's content, but adjacent windows usually share it. Each window is in exactly
    one segment, and a segment has at most ``length`` windows. Returns each segment's text index, start,
    window count and bucket, and whether its anchor may repeat; if not, it cannot contain two equal windows.
    """
    empty_hashes = np.empty(0, np.uint64)
    chunk_results = [(np.empty(0, np.int64), empty_hashes, empty_hashes)]
    for chunk_start in range(0, len(data) - length + 1, _CHUNK_SIZE):
        # Chunks overlap by the maximum segment size, so any two windows of a segment share a chunk.
        hashes = _anchor_hashes(
            data[chunk_start : chunk_start + _CHUNK_SIZE + 2 * length], anchor
        )
        minima = _sliding_extreme(np.minimum, hashes, length - anchor + 1)
        change_points = np.flatnonzero(run_start_mask(minima[:_CHUNK_SIZE]))
        chunk_results.append(
            (
                change_points + chunk_start,
                minima[change_points],
                _find_repeated_minima(hashes, minima),
            )
        )
    change_points, minima, repeated_minima = map(np.concatenate, zip(*chunk_results))
    is_change = run_start_mask(minima)
    change_points = change_points[is_change]
    minima = minima[is_change]

    boundaries = np.sort(np.concatenate([change_points, offsets]))
    boundaries = boundaries[run_start_mask(boundaries)]
    text_idx = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    ends = np.minimum(boundaries[1:], offsets[text_idx + 1] - length + 1)
    run_idx, segment_idx = expand_group_indices(
        -(-np.maximum(ends - boundaries[:-1], 0) // length)
    )
    text_idx = text_idx[run_idx]
    starts = boundaries[run_idx] + segment_idx * length
    buckets = minima[np.searchsorted(change_points, starts, "right") - 1]
    window_counts = np.minimum(ends[run_idx] - starts, length)
    return (
        text_idx,
        starts - offsets[text_idx],
        window_counts,
        buckets,
        np.isin(buckets, repeated_minima),
    )


def _anchor_hashes(data: np.ndarray, anchor: int) -> np.ndarray:
    """Hash the ``anchor`` bytes at each position by repeatedly doubling the hashed width."""
    hashes, width = (
        (sliding_uint64_view(data) * GOLDEN_RATIO_64, 8)
        if anchor >= 8
        else (data * GOLDEN_RATIO_64, 1)
    )
    while width < anchor:
        step = min(width, anchor - width)
        combined = hashes[:-step] >> 29
        combined ^= hashes[:-step]
        combined += hashes[step:]
        combined *= GOLDEN_RATIO_64
        hashes, width = combined, width + step
    return hashes


def _sliding_extreme(ufunc: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Return the sliding minimum or maximum over ``width`` consecutive values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = ufunc(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _find_repeated_minima(hashes: np.ndarray, minima: np.ndarray) -> np.ndarray:
    """Return the hashes that are a window minimum at more than one position."""
    padding = np.zeros(len(hashes) - len(minima), np.uint64)
    # A hash is a window minimum if and only if it equals the largest minimum of the windows containing it.
    max_minima = _sliding_extreme(
        np.maximum, np.concatenate([padding, minima, padding]), len(padding) + 1
    )
    minimizers = np.sort(hashes[hashes == max_minima])
    duplicates = minimizers[~run_start_mask(minimizers)]
    return duplicates[run_start_mask(duplicates)]


def find_matching_suffixes(
    data: np.ndarray, suffixes: np.ndarray, buckets: np.ndarray, depth: int
) -> np.ndarray:
    """Return the suffixes whose first ``depth`` bytes match another suffix in the same bucket.

    This is a most-significant-digit radix sort truncated at that depth. Suffixes are given as start
    offsets and must be grouped by bucket. Each pass sorts every group by its next digit and splits it
    where the digit changes. Singleton groups are fully sorted and are dropped from later passes.
    """
    digit_view = sliding_uint64_view(
        np.concatenate([data, np.zeros(DIGIT_BYTES, np.uint8)]), ">"
    )
    is_group_start = run_start_mask(buckets)
    for byte_offset in range(0, depth, DIGIT_BYTES):
        if not len(suffixes):
            break
        digits = digit_view[suffixes + byte_offset] >> np.uint64(
            8 * max(byte_offset + DIGIT_BYTES - depth, 0)
        )
        group_ids = np.cumsum(is_group_start)
        needs_sort = np.zeros(group_ids[-1] + 1, bool)
        needs_sort[group_ids[run_start_mask(digits) & ~is_group_start]] = True
        unsorted_idx = np.flatnonzero(needs_sort[group_ids])
        order = unsorted_idx[
            _argsort_within_groups(group_ids[unsorted_idx], digits[unsorted_idx])
        ]
        suffixes[unsorted_idx], digits[unsorted_idx] = suffixes[order], digits[order]
        is_group_start |= run_start_mask(digits)
        has_match = ~(is_group_start & np.append(is_group_start[1:], True))
        suffixes = suffixes[has_match]
        is_group_start = is_group_start[has_match]
    return suffixes


def _argsort_within_groups(group_ids: np.ndarray, digits: np.ndarray) -> np.ndarray:
    """Return indices that sort by group, then digit. Two plain sorts are several times faster than ``lexsort``."""
    digit_order = np.argsort(digits)
    return digit_order[
        np.sort(group_ids[digit_order] << 32 | np.arange(len(digits))) & 0xFFFFFFFF
    ]
