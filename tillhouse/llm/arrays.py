"""NumPy helpers with which tasks handle a whole Arrow batch of texts at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

SLICE_BYTES = 1 << 19

# What a row is taken to cost beyond its text, which limits the number of rows in a slice.
_ROW_BYTES = 512

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= _HASH_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _HASH_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each of consecutive groups of the given sizes starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_group_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every member of consecutive groups of the given sizes: its group, and its place in it."""
    group = np.repeat(np.arange(len(counts)), counts)
    return group, np.arange(len(group)) - counts_to_offsets(counts)[group]


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """A mask of the rows that differ from their predecessor in any column, the first row included."""
    starts = np.zeros(len(columns[0]), bool)
    starts[:1] = True
    for column in columns:
        starts[1:] |= column[1:] != column[:-1]
    return starts


def scatter_add_rows(
    totals: np.ndarray, targets: np.ndarray, vectors: np.ndarray, sources: np.ndarray
) -> None:
    """Add each row ``sources[i]`` of the vectors to row ``targets[i]`` of the totals. The targets must be sorted.

    Targets with equally many rows are summed together, which is far quicker than ``np.add.at``.
    """
    starts = np.flatnonzero(run_start_mask(targets))
    counts = np.diff(starts, append=len(targets))
    for count in np.flatnonzero(np.bincount(counts)):
        firsts = starts[counts == count]
        totals[targets[firsts]] += vectors.take(
            sources[np.arange(count)[:, None] + firsts], axis=0
        ).sum(axis=0)


def slice_batches(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The rows in slices that hold about ``size`` bytes of ``text``, plus at most one long text."""
    for batch in batches:
        before = counts_to_offsets(
            pc.binary_length(batch["text"]).to_numpy() + _ROW_BYTES
        )[:-1]
        for first, end in pairwise(
            [*np.flatnonzero(run_start_mask(before // size)), len(batch)]
        ):
            yield batch.slice(first, end - first)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null texts end to end, and the offsets of the texts in them."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of non-null lists end to end, and the offsets of the lists in them."""
    return lists.flatten().to_numpy(), counts_to_offsets(
        lists.value_lengths().to_numpy()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """The inverse of :func:`flat_lists`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """One list per row of a matrix."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def sliding_uint64_view(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """A view of the 64-bit number that starts at each byte but the last seven."""
    return np.ndarray(max(len(data) - 7, 0), f"{byte_order}u8", data, strides=(1,))
