"""TF-IDF passage vectors and latent semantic analysis (LSA) using a distributed randomised SVD.

The SVD uses subspace iteration from a random basis (Halko, Martinsson and Tropp, 2011). All products
with the passage matrix run on the executors. The driver only holds terms-by-rank matrices, whose
size is bounded by ``TERM_SLOTS`` regardless of corpus size.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import scatter_add_rows, matrix_to_list_array, slice_batches
from tillhouse.llm.passages import PASSAGE_WORDS, STRIDE, Passages
from tillhouse.llm.words import split_words
from tillhouse.runtime import broadcast_with_code, register_pickle_by_value

register_pickle_by_value(__name__)

TERM_SLOTS = 1 << 17

# Added to the IDF so that a word occurring in every passage still has a non-zero weight.
_MIN_WEIGHT = 0.1

_OVERSAMPLING = 10
_PASSAGE_BATCH_SIZE = 2048
_TERMS_PER_ROW = 32


@dataclass(frozen=True)
class Vocabulary:
    """Maps hash slots to term ids and term ids to IDF weights. Term 0 is out-of-vocabulary and has zero weight."""

    term_of_slot: np.ndarray
    idf: np.ndarray
    corpus_passages: int

    def terms(self, word_hashes: np.ndarray) -> np.ndarray:
        """Map word hashes to term ids, preserving the shape."""
        return _lookup_terms(self.term_of_slot, word_hashes)

    def squared_lengths(self, term_ids: np.ndarray) -> np.ndarray:
        """Return the squared L2 norm of the TF-IDF vector for each row of term ids."""
        sorted_ids = np.sort(term_ids, axis=1)
        run_starts = np.flatnonzero(
            np.diff(sorted_ids, axis=1, prepend=np.int32(-1)) > 0
        )
        tf_idf = (
            np.diff(run_starts, append=sorted_ids.size)
            * self.idf[sorted_ids.ravel()[run_starts]]
        )
        return np.bincount(run_starts // term_ids.shape[1], tf_idf**2, len(term_ids))

    def dense_tf_idf(self, passages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct terms of a small batch of passages, and unit TF-IDF vectors over those terms."""
        term_ids, columns = np.unique(self.terms(passages).ravel(), return_inverse=True)
        flat_indices = (
            np.repeat(np.arange(len(passages)), passages.shape[1]) * len(term_ids)
            + columns
        )
        counts = np.bincount(
            flat_indices, minlength=len(passages) * len(term_ids)
        ).reshape(len(passages), -1)
        return term_ids, normalise_rows(counts.astype(np.float32) * self.idf[term_ids])


def _lookup_terms(term_of_slot: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    return term_of_slot[word_hashes.view(np.int64) & (TERM_SLOTS - 1)] * (
        word_hashes != 0
    )


def normalise_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalise each row, leaving all-zero rows unchanged."""
    return (
        matrix
        / np.sqrt(np.maximum(np.einsum("ij,ij->i", matrix, matrix), 1e-20))[:, None]
    )


def to_word_matrix(passages: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of passages to a matrix with one row of word hashes per passage."""
    return (
        pc.list_flatten(passages).to_numpy().view(np.uint64).reshape(-1, PASSAGE_WORDS)
    )


def embed(term_vectors: np.ndarray, term_ids: np.ndarray) -> np.ndarray:
    """Embed each row of term ids as the sum of its term vectors."""
    embeddings = term_vectors.take(term_ids[:, 0], axis=0)
    for column in term_ids.T[1:]:
        embeddings += term_vectors.take(column, axis=0)
    return embeddings


def fit_vocabulary(texts: DataFrame, queries: DataFrame) -> Vocabulary:
    """Build a vocabulary from the query passages' ``words``, with IDF computed over all passages of ``texts``.

    Words absent from the queries cannot increase similarity to any query, so they need no dimension.
    """
    slots = queries.select(F.explode("words").alias("word")).select(
        F.pmod("word", F.lit(TERM_SLOTS))
    )
    used_slots = np.sort(slots.distinct().toArrow()[0].to_numpy())
    term_of_slot = np.zeros(TERM_SLOTS, np.int32)
    term_of_slot[used_slots] = np.arange(1, len(used_slots) + 1)

    def count_passages_per_term(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Count the partition's passages containing each term; term 0 holds the total passage count."""
        frequencies = np.zeros(len(used_slots) + 1, np.int64)
        for batch in slice_batches(batches):
            passages = Passages.of(split_words(batch["text"]))
            term_ids = np.sort(
                passages.joined(_lookup_terms(term_of_slot, passages.blocks)), axis=1
            )
            frequencies += np.bincount(
                term_ids[np.diff(term_ids, axis=1, prepend=0) > 0],
                minlength=len(frequencies),
            )
            frequencies[0] += len(term_ids)
        seen_terms = np.flatnonzero(frequencies)
        yield pa.record_batch({"term": seen_terms, "passages": frequencies[seen_terms]})

    partial_counts = texts.select("text").mapInArrow(
        count_passages_per_term, "term bigint, passages bigint"
    )
    totals = partial_counts.groupBy("term").agg(F.sum("passages")).toArrow()
    frequencies = np.zeros(len(used_slots) + 1)
    frequencies[totals[0].to_numpy()] = totals[1].to_numpy()
    idf = (
        np.log((frequencies[0] + 1) / (frequencies + 1)).astype(np.float32)
        + _MIN_WEIGHT
    )
    idf[0] = 0
    return Vocabulary(term_of_slot, idf, int(frequencies[0]))


def extract_passages(texts: DataFrame) -> DataFrame:
    """Split the texts into passages and return one row of ``words`` per passage."""

    def split_into_passages(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            passages = Passages.of(split_words(batch["text"]))
            yield pa.record_batch(
                {
                    "words": matrix_to_list_array(
                        passages.joined(passages.blocks).view(np.int64)
                    )
                }
            )

    return texts.select("text").mapInArrow(split_into_passages, "words array<bigint>")


def randomised_svd(
    passages: DataFrame,
    vocabulary: Vocabulary,
    rank: int,
    power_iterations: int = 1,
    seed: int = 0,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top singular values of the passage matrix and their right singular vectors as columns.

    The matrix rows are the unit TF-IDF vectors of ``words``, each scaled by its ``weight``. An input row
    may have a ``text`` instead of ``words``; it is split into passages inside the tasks, and these are
    never persisted. Components with near-zero singular values are dropped.
    """
    n_terms = len(vocabulary.idf)
    basis = np.random.default_rng(seed).standard_normal(
        (n_terms, min(rank + _OVERSAMPLING, n_terms)), np.float32
    )
    for _ in range(power_iterations):
        basis, _ = np.linalg.qr(_gram_product(passages, vocabulary, basis))
    eigenvalues, eigenvectors = np.linalg.eigh(
        basis.T @ _gram_product(passages, vocabulary, basis)
    )
    top_indices = np.flatnonzero(eigenvalues > 1e-5 * eigenvalues[-1])[::-1][:rank]
    return np.sqrt(eigenvalues[top_indices]), basis @ eigenvectors[:, top_indices]


def _iter_weighted_passages(
    batch: pa.RecordBatch,
) -> Iterator[tuple[Passages, np.ndarray]]:
    """Yield passages and row weights for the rows that have ``words`` or a ``text``."""
    presplit = batch.select(["words", "weight"]).drop_null()
    rows = np.arange(len(presplit))
    yield Passages(
        to_word_matrix(presplit["words"]).reshape(-1, STRIDE), 2 * rows, rows
    ), presplit["weight"].to_numpy()
    if "text" in batch.schema.names:
        for texts in slice_batches([batch.select(["text", "weight"]).drop_null()]):
            yield Passages.of(split_words(texts["text"])), texts["weight"].to_numpy()


def _add_product(
    product: np.ndarray,
    term_vectors: np.ndarray,
    blocks: np.ndarray,
    starts: np.ndarray,
    scales: np.ndarray,
) -> None:
    """Add each passage's scaled embedding to its terms' rows of ``product``, once per occurrence.

    A passage is two consecutive blocks beginning at an index in ``starts``. Overlapping passages share block sums.
    """
    flat_indices = np.flatnonzero(blocks > 0)
    block_ids = flat_indices // STRIDE
    term_ids = blocks.ravel()[flat_indices]
    block_vectors = np.zeros((len(blocks), product.shape[1]), np.float32)
    scatter_add_rows(block_vectors, block_ids, term_vectors, term_ids)
    passage_vectors = block_vectors[:-1] + block_vectors[1:]
    passage_vectors *= np.bincount(starts, scales, len(passage_vectors)).astype(
        np.float32
    )[:, None]
    block_vectors[:-1], block_vectors[-1] = passage_vectors, 0
    block_vectors[1:] += passage_vectors
    term_block_keys = np.sort(term_ids.astype(np.int64) << 32 | block_ids)
    scatter_add_rows(
        product, term_block_keys >> 32, block_vectors, term_block_keys & 0xFFFFFFFF
    )


def _gram_product(
    passages: DataFrame, vocabulary: Vocabulary, basis: np.ndarray
) -> np.ndarray:
    """Compute ``A.T @ A @ basis`` for the passage matrix ``A``, pre-aggregating within each partition."""
    broadcast = broadcast_with_code(
        passages.sparkSession, (vocabulary, basis * vocabulary.idf[:, None])
    )

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vocabulary, term_vectors = broadcast.value
        product = np.zeros(term_vectors.shape, np.float32)
        for rows, weights in chain.from_iterable(map(_iter_weighted_passages, batches)):
            term_ids = vocabulary.terms(rows.blocks)
            scales = weights[rows.texts] ** 2 / np.maximum(
                vocabulary.squared_lengths(rows.joined(term_ids)), 1e-20
            )
            for offset in range(0, len(scales), _PASSAGE_BATCH_SIZE):
                chunk = slice(offset, offset + _PASSAGE_BATCH_SIZE)
                low, high = rows.starts[chunk][[0, -1]]
                _add_product(
                    product,
                    term_vectors,
                    term_ids[low : high + 2],
                    rows.starts[chunk] - low,
                    scales[chunk],
                )
        parts = {
            offset: product[offset : offset + _TERMS_PER_ROW]
            for offset in range(0, len(product), _TERMS_PER_ROW)
        }
        yield from _to_partial_sum_batches(parts)

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(float)
        for batch in batches:
            for offset, sums in zip(batch["first_term"].to_pylist(), batch["sums"]):
                totals[offset] += np.frombuffer(sums.as_buffer(), np.float32).astype(
                    np.float64
                )
        yield from _to_partial_sum_batches(totals)

    schema = "first_term bigint, sums binary"
    parts = (
        passages.mapInArrow(compute_partial_sums, schema)
        .repartition("first_term")
        .mapInArrow(merge_partial_sums, schema)
        .collect()
    )
    broadcast.unpersist()
    product = np.zeros(basis.shape, np.float32)
    for offset, sums in parts:
        product[offset : offset + _TERMS_PER_ROW] = np.frombuffer(
            sums, np.float32
        ).reshape(-1, basis.shape[1])
    return product * vocabulary.idf[:, None]


def _to_partial_sum_batches(parts: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Serialise each part of a product as one row, skipping all-zero parts."""
    if sums := {
        offset: part.astype(np.float32).tobytes()
        for offset, part in parts.items()
        if part.any()
    }:
        yield pa.record_batch({"first_term": list(sums), "sums": list(sums.values())})
