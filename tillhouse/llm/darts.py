"""Weighted word shingle sets, DartMinHash signatures and exact weighted Jaccard similarity.

DartMinHash (Christiani, 2020) uses hashing to generate points ("darts") in a weight-by-rank plane for
each element. A dart hits a set if it lies below the set's weight for that element. Each dart maps
to one signature coordinate, which keeps the minimum-rank hit. The probability that two sets agree on a
coordinate equals their weighted Jaccard similarity. The cost is roughly the number of elements
plus the number of coordinates, rather than their product.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import (
    GOLDEN_RATIO_64,
    expand_group_indices,
    mix,
    counts_to_offsets,
    run_start_mask,
)
from tillhouse.llm.words import split_words
from tillhouse.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

_DENSE_COLUMNS = 1 << 12


@dataclass(frozen=True)
class WeightedSets:
    """Non-empty sets flattened into parallel arrays of set indices (``owners``), 64-bit elements and positive weights."""

    owners: np.ndarray
    elements: np.ndarray
    weights: np.ndarray

    def __len__(self) -> int:
        return int(self.owners[-1]) + 1 if len(self.owners) else 0

    def regions(self) -> WeightedSets:
        """Split each element's weight axis into unit regions, weighted by the fraction that the set covers."""
        element_idx, level = expand_group_indices(
            np.ceil(self.weights).astype(np.int64)
        )
        region_ids = mix(
            self.elements[element_idx] + level.view(np.uint64) * GOLDEN_RATIO_64
        )
        return WeightedSets(
            self.owners[element_idx],
            region_ids,
            np.minimum(self.weights[element_idx] - level, 1),
        )


def count_shingles(texts: pa.Array, width: int) -> WeightedSets:
    """Count the occurrences of each ``width``-word shingle in each text.

    A shorter text yields a single shingle. A text with no words yields one shared only by exact duplicates.
    """
    words = split_words(texts)
    pad_text_idx, _ = expand_group_indices(np.maximum(width - words.counts, 0))
    pad_values = np.zeros(len(texts), np.uint64)
    for i in np.flatnonzero(words.counts == 0):
        pad_values[i] = int.from_bytes(
            hashlib.sha256(texts[i].as_py().encode()).digest()[:8]
        )
    hashes = np.insert(
        words.hashes, words.offsets[pad_text_idx + 1], pad_values[pad_text_idx]
    )
    lengths = np.maximum(words.counts, width)

    rolling_hashes = hashes[: len(hashes) - width + 1].copy()
    for shift in range(1, width):
        rolling_hashes *= GOLDEN_RATIO_64
        rolling_hashes += hashes[shift : shift + len(rolling_hashes)]
    set_ids, _ = expand_group_indices(lengths - width + 1)
    shingles = rolling_hashes[np.arange(len(set_ids)) + set_ids * (width - 1)]
    for start, end in pairwise(counts_to_offsets(lengths - width + 1)):
        shingles[start:end].sort()
    run_starts = np.flatnonzero(run_start_mask(set_ids, shingles))
    return WeightedSets(
        set_ids[run_starts],
        shingles[run_starts],
        np.diff(run_starts, append=len(shingles)),
    )


def compute_dart_signatures(sets: WeightedSets, size: int) -> np.ndarray:
    """Compute a signature of ``size`` coordinates per set. Each holds the minimum dart rank, which identifies the dart.

    A region's darts follow a Poisson process along the rank axis. Each region keeps generating batches
    of darts while one of them could still be the minimum for some coordinate.
    """
    regions = sets.regions()
    set_ids = regions.owners
    region_ids = regions.elements
    heights = regions.weights
    min_ranks = np.full((len(sets), size), np.inf)
    last_ranks = np.zeros(len(region_ids))
    num_darts = 0
    while len(region_ids):
        batch_size = num_darts // 2 + 1
        darts = mix(
            region_ids
            + np.arange(num_darts + 1, num_darts + batch_size + 1, dtype=np.uint64)[
                :, None
            ]
            * GOLDEN_RATIO_64
        )
        # Dart hash layout: 36 bits for the rank increment, 12 for the height and 16 for the coordinate.
        ranks = last_ranks - np.cumsum(
            np.log(((darts >> 28).view(np.int64) + 0.5) / 2**36), axis=0
        )
        hits = ((darts >> 16) & 0xFFF).view(np.int64) < heights * 0x1000
        slots = set_ids * size + ((darts & 0xFFFF).view(np.int64) * size >> 16)
        np.minimum.at(min_ranks.ravel(), slots[hits], ranks[hits])
        active = np.flatnonzero(ranks[-1] < min_ranks.max(axis=1)[set_ids])
        set_ids = set_ids[active]
        region_ids = region_ids[active]
        heights = heights[active]
        last_ranks = ranks[-1][active]
        num_darts += batch_size
    return min_ranks


def compute_band_keys(signatures: np.ndarray, bands: int) -> np.ndarray:
    """Compute one LSH key per band of consecutive signature coordinates."""
    return (
        mix(signatures.view(np.uint64))
        .reshape(len(signatures), bands, -1)
        .sum(axis=2)
        .view(np.int64)
    )


def compute_fingerprints(sets: WeightedSets) -> list[bytes]:
    """Compute a 128-bit hash of each set. Weights must be integers."""
    set_starts = np.flatnonzero(run_start_mask(sets.owners))
    weighted_hashes = mix(
        sets.elements + sets.weights.astype(np.uint64) * GOLDEN_RATIO_64
    )
    sums = [
        np.add.reduceat(hashes, set_starts)
        for hashes in (weighted_hashes, mix(weighted_hashes))
    ]
    return [pair.tobytes() for pair in np.stack(sums, axis=1)]


def pairwise_weighted_jaccard(sets: WeightedSets) -> np.ndarray:
    """Compute the exact weighted Jaccard similarity matrix for a small number of sets with integer weights."""
    regions = sets.regions()
    order = np.argsort(regions.elements)
    is_run_start = run_start_mask(regions.elements[order])
    is_shared = ~(is_run_start & np.roll(is_run_start, -1))
    set_ids = regions.owners[order[is_shared]]
    columns = np.cumsum(is_run_start[is_shared]) - 1
    intersections = np.zeros((len(sets), len(sets)))
    for start, end in pairwise(
        [*np.flatnonzero(run_start_mask(columns // _DENSE_COLUMNS)), len(columns)]
    ):
        incidence = np.zeros(
            (len(sets), columns[end - 1] - columns[start] + 1), np.float32
        )
        incidence[set_ids[start:end], columns[start:end] - columns[start]] = 1
        intersections += incidence @ incidence.T
    sizes = np.bincount(regions.owners)
    np.fill_diagonal(intersections, sizes)
    return intersections / (sizes[:, None] + sizes - intersections)
