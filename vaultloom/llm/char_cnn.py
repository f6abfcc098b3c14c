"""A small character-level CNN that classifies a text span using its surrounding context."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from vaultloom.llm.arrays import counts_to_offsets, counts_to_run_ids, run_start_mask

_KERNEL_SIZE = 7
_EMBEDDING_DIM = 16
_NUM_FILTERS = 48
_HIDDEN_DIM = 32

# Each ASCII character has its own symbol id. Two extra ids cover non-ASCII characters and padding.
_OTHER, _PADDING = 128, 129
_CHAR_CLASS_PREDICATES = (str.islower, str.isupper, str.isdigit, str.isspace, bool)
_CHAR_CLASSES = np.array(
    [
        [predicate(chr(code)) for predicate in _CHAR_CLASS_PREDICATES].index(True)
        for code in range(_OTHER)
    ]
    + [0, 3]
)

_BATCH_SIZE = 32
_LEARNING_RATE = 0.005
_WEIGHT_DECAY = 0.02
_POSITIONS_PER_STEP = 1 << 14


class Snippet(NamedTuple):
    """A text span with its left and right context. Each of the three fields is a zone."""

    before: str
    value: str
    after: str


_NUM_ZONES = len(Snippet._fields)


@dataclass(frozen=True)
class _SnippetBatch:
    """Concatenated snippets with one segment per zone, padded so no filter spans two snippets."""

    symbols: np.ndarray
    roles: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, snippets: Sequence[Snippet]) -> _SnippetBatch:
        padding = "\0" * (_KERNEL_SIZE // 2)
        segments = [
            segment
            for before, value, after in snippets
            for segment in (padding + before, value or "\0", after + padding)
        ]
        code_points = np.frombuffer(
            "".join([padding, *segments, padding]).encode("utf-32-le"), np.int32
        )
        symbols = np.where(code_points == 0, _PADDING, np.minimum(code_points, _OTHER))
        lengths = np.array([len(segment) for segment in segments], np.int64)
        zones = np.pad(counts_to_run_ids(lengths) % _NUM_ZONES, len(padding)) * (
            symbols != _PADDING
        )
        return cls(
            symbols,
            zones * len(_CHAR_CLASS_PREDICATES) + _CHAR_CLASSES[symbols],
            lengths,
        )


class CharCNN:
    """Binary classifier: embedding, convolution, per-zone max and mean pooling, hidden layer, logit.

    Each character is the sum of a symbol embedding and a role embedding. The role combines its zone
    and character class (lowercase, uppercase, digit, whitespace or other). Pooling allows values of
    any length.
    """

    def __init__(self, seed: int = 0):
        self._random = np.random.default_rng(seed)

        def init_weights(fan_in: int, *shape: int) -> np.ndarray:
            return self._random.normal(0, fan_in**-0.5, shape).astype(np.float32)

        pooled_dim = 2 * _NUM_ZONES * _NUM_FILTERS
        self.weights = {
            # Start symbol embeddings small so character classes are learned before single characters.
            "symbols": init_weights(400, _PADDING + 1, _EMBEDDING_DIM),
            "roles": init_weights(
                4, _NUM_ZONES * len(_CHAR_CLASS_PREDICATES), _EMBEDDING_DIM
            ),
            "filters": init_weights(
                _KERNEL_SIZE * _EMBEDDING_DIM,
                _KERNEL_SIZE * _EMBEDDING_DIM,
                _NUM_FILTERS,
            ),
            "filter_bias": np.zeros(_NUM_FILTERS, np.float32),
            "hidden": init_weights(pooled_dim, pooled_dim, _HIDDEN_DIM),
            "hidden_bias": np.zeros(_HIDDEN_DIM, np.float32),
            "output": init_weights(_HIDDEN_DIM, _HIDDEN_DIM),
        }

    def logits(self, snippets: Sequence[Snippet]) -> np.ndarray:
        """Return the log odds for each snippet. Long inputs are convolved in chunks."""
        batch = _SnippetBatch.of(snippets)
        segment_ids = counts_to_run_ids(batch.lengths)
        maxima, sums = np.zeros(
            (2, len(batch.lengths), _NUM_FILTERS), self.weights["filters"].dtype
        )
        for start in range(0, len(segment_ids), _POSITIONS_PER_STEP):
            chunk_segment_ids = segment_ids[start : start + _POSITIONS_PER_STEP]
            _, activations = self._convolve(
                batch, start, start + len(chunk_segment_ids)
            )
            offsets = np.flatnonzero(run_start_mask(chunk_segment_ids))
            unique_ids = chunk_segment_ids[offsets]
            maxima[unique_ids] = np.maximum(
                maxima[unique_ids], np.maximum.reduceat(activations, offsets)
            )
            sums[unique_ids] += np.add.reduceat(activations, offsets)
        return self._judge(maxima, sums, batch.lengths)[-1]

    def fit(self, snippets: Sequence[Snippet], labels: np.ndarray, epochs: int) -> None:
        """Minimize logistic loss with AdamW, decaying the learning rate linearly to zero."""
        first_moments = {
            name: np.zeros_like(weight) for name, weight in self.weights.items()
        }
        second_moments = {
            name: np.zeros_like(weight) for name, weight in self.weights.items()
        }
        order = np.concatenate(
            [self._random.permutation(len(labels)) for _ in range(epochs)]
        )
        for step, start in enumerate(range(0, len(order), _BATCH_SIZE), 1):
            batch_idx = order[start : start + _BATCH_SIZE]
            learning_rate = _LEARNING_RATE * (1 - start / len(order))
            for name, grad in self.gradients(
                [snippets[i] for i in batch_idx], labels[batch_idx]
            ).items():
                first_moments[name] += 0.1 * (grad - first_moments[name])
                second_moments[name] += 0.01 * (grad**2 - second_moments[name])
                scale = np.sqrt(second_moments[name] / (1 - 0.99**step)) + 1e-6
                update = first_moments[name] / (1 - 0.9**step) / scale
                self.weights[name] -= learning_rate * (
                    update + _WEIGHT_DECAY * self.weights[name]
                )

    def gradients(
        self, snippets: Sequence[Snippet], labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradient of the mean logistic loss with respect to each weight."""
        batch = _SnippetBatch.of(snippets)
        weights = self.weights
        segment_ids = counts_to_run_ids(batch.lengths)
        offsets = counts_to_offsets(batch.lengths)[:-1]
        windows, activations = self._convolve(batch, 0, len(segment_ids))
        maxima, sums = (
            pool.reduceat(activations, offsets) for pool in (np.maximum, np.add)
        )
        pooled, hidden, logits = self._judge(maxima, sums, batch.lengths)

        grad_logits = ((sigmoid(logits) - labels) / len(labels)).astype(logits.dtype)
        grad_hidden = np.outer(grad_logits, weights["output"]) * (1 - hidden**2)
        grad_max, grad_mean = np.hsplit(
            (grad_hidden @ weights["hidden"].T).reshape(len(maxima), -1), 2
        )
        is_max = activations == maxima[segment_ids]
        grad_max /= np.add.reduceat(is_max, offsets, dtype=activations.dtype)
        grad_mean /= batch.lengths[:, None]
        grad_conv = (is_max * grad_max[segment_ids] + grad_mean[segment_ids]) * (
            activations > 0
        )
        grad_windows = (grad_conv @ weights["filters"].T).reshape(
            -1, _KERNEL_SIZE, _EMBEDDING_DIM
        )
        grad_embedded = np.zeros(
            (len(batch.symbols), _EMBEDDING_DIM), activations.dtype
        )
        for kernel_pos in range(_KERNEL_SIZE):
            grad_embedded[kernel_pos : kernel_pos + len(segment_ids)] += grad_windows[
                :, kernel_pos
            ]

        def compute_embedding_grad(name: str, indices: np.ndarray) -> np.ndarray:
            return (
                np.eye(len(weights[name]), dtype=activations.dtype)[indices].T
                @ grad_embedded
            )

        return {
            "symbols": compute_embedding_grad("symbols", batch.symbols),
            "roles": compute_embedding_grad("roles", batch.roles),
            "filters": windows.T @ grad_conv,
            "filter_bias": grad_conv.sum(axis=0),
            "hidden": pooled.T @ grad_hidden,
            "hidden_bias": grad_hidden.sum(axis=0),
            "output": hidden.T @ grad_logits,
        }

    def _convolve(
        self, batch: _SnippetBatch, start: int, stop: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the input windows and ReLU activations for positions in [start, stop)."""
        span = slice(start, stop + _KERNEL_SIZE - 1)
        weights = self.weights
        embedded = (
            weights["symbols"][batch.symbols[span]]
            + weights["roles"][batch.roles[span]]
        )
        windows = sliding_window_view(embedded.ravel(), _KERNEL_SIZE * _EMBEDDING_DIM)[
            ::_EMBEDDING_DIM
        ].copy()
        return windows, np.maximum(
            windows @ weights["filters"] + weights["filter_bias"], 0
        )

    def _judge(self, maxima: np.ndarray, sums: np.ndarray, lengths: np.ndarray):
        """Return the pooled features, hidden activations and logit for each snippet."""
        means = sums / lengths[:, None].astype(sums.dtype)
        pooled = np.hstack([maxima, means]).reshape(-1, len(self.weights["hidden"]))
        hidden = np.tanh(pooled @ self.weights["hidden"] + self.weights["hidden_bias"])
        return pooled, hidden, hidden @ self.weights["output"]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -logits))
