"""A convolutional text classifier in NumPy (after Kim, 2014), over hashed word embeddings.

A word's embedding is the sum of several rows of one embedding table, indexed by hash: two whole-word
hashes, so a single collision does not conflate two words, and prefix hashes, which generalise
to unseen inflections. Filters of several widths are convolved over the full text, followed by
global max pooling, ReLU and a logistic output unit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import mix, counts_to_offsets
from tillhouse.llm.words import split_words
from tillhouse.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

_WINDOW_BATCH_SIZE = 1 << 14
_GRID = 256


@dataclass(frozen=True)
class NetworkSettings:
    """Network architecture and training hyperparameters."""

    table_rows: int = 1 << 19
    dimensions: int = 8
    stem_bytes: tuple[int, ...] = (4, 5)
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 4
    epochs: int = 6
    min_steps: int = 400
    batch_texts: int = 32
    learning_rate: float = 0.02
    embedding_rate: float = 0.5
    weight_decay: float = 0.002
    seed: int = 0


@dataclass(frozen=True)
class EncodedTexts:
    """Embedding table indices (``rows``) for each word. Each text ends in padding, which uses index 0."""

    rows: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, settings: NetworkSettings) -> EncodedTexts:
        """Encode texts without truncation. Padding keeps filters within a text and gives empty texts a window."""
        words = split_words(texts)
        padding = max(settings.widths)
        hashes = (
            words.hashes,
            mix(words.hashes),
            *map(words.stem_hashes, settings.stem_bytes),
        )
        offsets = counts_to_offsets(words.counts + padding)
        positions = np.arange(len(words.hashes)) + np.repeat(
            np.arange(len(texts)) * padding, words.counts
        )
        rows = np.zeros((len(hashes), offsets[-1]), np.int32)
        for indices, hash_values in zip(rows, hashes):
            indices[positions] = (
                (hash_values >> 32) * np.uint64(settings.table_rows - 1) >> 32
            ) + 1
        return cls(rows, offsets)

    @classmethod
    def joined(cls, parts: list[EncodedTexts]) -> EncodedTexts:
        """Concatenate several batches of encoded texts."""
        lengths = np.concatenate([np.diff(part.offsets) for part in parts])
        return cls(np.hstack([part.rows for part in parts]), counts_to_offsets(lengths))

    def take(self, indices: np.ndarray) -> EncodedTexts:
        """Select the texts at the given indices."""
        rows = np.hstack(
            [self.rows[:, self.offsets[i] : self.offsets[i + 1]] for i in indices]
        )
        return EncodedTexts(rows, counts_to_offsets(np.diff(self.offsets)[indices]))


@dataclass
class TextNetwork:
    """Model weights. ``filters`` has axes (window position, dimension, filter); narrow filters are zero-padded."""

    settings: NetworkSettings
    table: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, settings: NetworkSettings, log_odds: float = 0.0) -> TextNetwork:
        """Initialise a network that predicts the same log odds for every text."""
        rng = np.random.default_rng(settings.seed)
        mask = _build_filter_mask(settings)
        filters = 0.1 * rng.standard_normal(
            (len(mask), settings.dimensions, mask.shape[2]), np.float32
        )
        # Initialise each filter to average the first embedding dimension over its width.
        filters[:, :1] = 1 / mask.sum(axis=0)
        num_filters = mask.shape[2]
        return cls(
            settings,
            np.zeros((settings.table_rows, settings.dimensions), np.float32),
            filters * mask,
            np.zeros(num_filters, np.float32),
            np.full(num_filters, 1 / num_filters, np.float32),
            np.array([log_odds], np.float32),
        )

    def round_weights(self) -> None:
        """Quantise the weights so that sums are exact and a text's score does not depend on its batch."""
        for weights in (
            self.table,
            self.filters,
            self.filter_bias,
            self.output,
            self.output_bias,
        ):
            weights[:] = np.round(weights * _GRID) / _GRID

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Predict the probability of label 1 for each text, without truncation."""
        encoded = EncodedTexts.of(texts, self.settings)
        pooled = np.maximum.reduceat(
            self._responses(encoded), encoded.offsets[:-1], axis=1
        )
        return _sigmoid(self._log_odds(self._rectified(pooled).astype(np.float64)))

    def _responses(self, texts: EncodedTexts) -> np.ndarray:
        """Compute each filter's response to the window starting at each word."""
        max_width, _, num_filters = self.filters.shape
        responses = np.zeros((num_filters, texts.offsets[-1]), np.float32)
        for start in range(0, responses.shape[1], _WINDOW_BATCH_SIZE):
            batch_rows = texts.rows[
                :, start : start + _WINDOW_BATCH_SIZE + max_width - 1
            ]
            embeddings = sum(self.table.take(rows, axis=0) for rows in batch_rows)
            for position, weights in enumerate(self.filters):
                shifted = embeddings[position : position + _WINDOW_BATCH_SIZE]
                responses[:, start : start + len(shifted)] += weights.T @ shifted.T
        # Mask windows that start in padding, since they would extend into the next text.
        responses[:, texts.rows[0] == 0] = 0
        return responses

    def _rectified(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum(pooled.T + self.filter_bias, 0)

    def _log_odds(self, features: np.ndarray) -> np.ndarray:
        return features @ self.output + self.output_bias

    def gradients(
        self, texts: EncodedTexts, labels: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Return the dense gradients, embedding row indices and embedding gradients for the mean log loss.

        Max pooling passes gradients only to each filter's argmax window, so only those windows are visited.
        """
        responses = self._responses(texts)
        spans = zip(texts.offsets, texts.offsets[1:])
        max_positions = np.array(
            [start + responses[:, start:end].argmax(axis=1) for start, end in spans]
        )
        features = self._rectified(
            np.take_along_axis(responses, max_positions.T, axis=1)
        )
        errors = (_sigmoid(self._log_odds(features)) - labels).astype(np.float32) / len(
            labels
        )
        feature_grads = errors[:, None] * self.output * (features > 0)

        positions = np.minimum(
            max_positions[:, :, None] + np.arange(len(self.filters)),
            responses.shape[1] - 1,
        )
        rows = texts.rows[:, positions]
        filter_grads = np.einsum(
            "tf,tfpd->pdf", feature_grads, self.table[rows].sum(axis=0)
        )
        word_grads = np.einsum("tf,pdf->tfpd", feature_grads, self.filters)
        dense_grads = [
            filter_grads * _build_filter_mask(self.settings),
            feature_grads.sum(axis=0),
            errors @ features,
            errors.sum(),
        ]
        is_word = rows > 0
        return (
            dense_grads,
            rows[is_word],
            np.broadcast_to(word_grads, (len(rows), *word_grads.shape))[is_word],
        )


def train(
    texts: EncodedTexts, labels: np.ndarray, settings: NetworkSettings
) -> TextNetwork:
    """Train a network on binary labels, using SGD for the embedding table and Adam for the dense weights."""
    network = TextNetwork.untrained(settings)
    network.table[:, 0] = _compute_feature_log_odds(texts, labels, settings.table_rows)
    dense_weights = [
        network.filters,
        network.filter_bias,
        network.output,
        network.output_bias,
    ]
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in dense_weights] for _ in range(2)
    )
    for step, batch in enumerate(_iter_batch_indices(len(labels), settings), 1):
        dense_grads, rows, embedding_grads = network.gradients(
            texts.take(batch), labels[batch]
        )
        np.subtract.at(network.table, rows, settings.embedding_rate * embedding_grads)
        for weights, grad, first_moment, second_moment in zip(
            dense_weights, dense_grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (
                grad
                + settings.weight_decay * weights * (weights.ndim > 1)
                - first_moment
            )
            second_moment += 0.001 * (grad**2 - second_moment)
            scale = np.sqrt(second_moment / (1 - 0.999**step)) + 1e-4
            weights -= settings.learning_rate * first_moment / (1 - 0.9**step) / scale
    return network


def _compute_feature_log_odds(
    texts: EncodedTexts, labels: np.ndarray, table_rows: int
) -> np.ndarray:
    """Compute each embedding row's log-likelihood ratio for label 1, minus an uncertainty penalty.

    Max pooling passes gradients only to the argmax window, so training needs an initialisation in
    which discriminative words already score highly.
    """
    doc_counts = np.zeros((2, table_rows), np.float32)
    for i, label in enumerate(labels):
        doc_counts[label, texts.rows[:, texts.offsets[i] : texts.offsets[i + 1]]] += 1
    class_counts = np.bincount(labels, minlength=2)[:, None]
    smoothed = doc_counts + 2 * class_counts / len(labels)
    log_ratio = np.log(smoothed[1] / class_counts[1]) - np.log(
        smoothed[0] / class_counts[0]
    )
    log_odds = np.maximum(
        log_ratio - 1.5 * np.sqrt((1 / smoothed).sum(axis=0)), 0
    ) / len(texts.rows)
    log_odds[0] = 0
    return log_odds


def _iter_batch_indices(
    num_samples: int, settings: NetworkSettings
) -> Iterator[np.ndarray]:
    rng = np.random.default_rng(settings.seed)
    steps_per_epoch = -(-num_samples // settings.batch_texts)
    for _ in range(max(settings.epochs, -(-settings.min_steps // steps_per_epoch))):
        yield from np.array_split(rng.permutation(num_samples), steps_per_epoch)


def _build_filter_mask(settings: NetworkSettings) -> np.ndarray:
    """Build a mask of the window positions each filter covers, broadcastable to the filter weights."""
    widths = np.repeat(settings.widths, settings.filters_per_width)
    return (np.arange(max(settings.widths))[:, None, None] < widths).astype(np.float32)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
