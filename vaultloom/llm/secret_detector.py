"""Train and calibrate the classifier that separates secrets from false positives.

A quarter of the values form the holdout set, and the network is trained on a bounded sample of the
rest. All holdout findings are then scored without collecting them to the driver, and their logit
histogram is used to fit the calibration and decision thresholds.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, left, lit, right

from vaultloom.llm.char_cnn import CharCNN, Snippet, sigmoid
from vaultloom.llm.columns import sanitize_text
from vaultloom.llm.ordering import bounded_sample
from vaultloom.session import ship_package
from vaultloom.sources.scratch import Materialized

# Number of context characters passed to the network on each side of a candidate.
CONTEXT_CHARS = 32

LabelledSnippet = tuple[Snippet, bool]

# Finding counts keyed by (is_long, is_secret, logit bin).
_Histogram = Counter[tuple[bool, bool, int]]
_BINS_PER_LOGIT = 64

# Short values, mostly passwords, are harder to classify than keys and use a separate threshold.
_MIN_KEY_LENGTH = 16
_MAX_TRAINING_LENGTH = 4096
_HOLDOUT_MODULUS = 4
_SCORING_BATCH_SIZE = 512
_CALIBRATION_STEPS = 50


@dataclass(frozen=True)
class SecretDetector:
    """A trained network with Platt scaling parameters and thresholds for short and long values."""

    network: CharCNN
    calibration: tuple[float, float]
    thresholds: tuple[float, float]

    def judge(self, snippets: Sequence[Snippet]) -> tuple[np.ndarray, np.ndarray]:
        """Return each snippet's secret probability and whether it meets the reporting threshold."""
        probs = _apply_calibration(self.network.logits(snippets), self.calibration)
        return probs, probs >= [
            self.thresholds[_is_long(snippet)] for snippet in snippets
        ]


def train_detector(
    findings_df: DataFrame,
    extra_examples: Sequence[LabelledSnippet] = (),
    min_recall: float = 0.98,
    max_examples: int = 3000,
    epochs: int = 3,
    seed: int = 0,
) -> SecretDetector:
    """Train a detector on (before, value, after, is_secret) rows and `extra_examples`.

    The network is trained on a hash-based sample of at most `max_examples` of the rows. Platt
    scaling converts its logits to probabilities. Each threshold is 0.5, lowered as needed to reach
    `min_recall` on secrets distributed like the holdout set.

    Rows without a label or value are dropped, duplicates are removed, and null context is treated
    as empty. Raises ValueError if there are too few findings for training and calibration.
    """
    valid_df = findings_df.select(
        right(sanitize_text("before"), lit(CONTEXT_CHARS)).alias("before"),
        sanitize_text("value").alias("value"),
        left(sanitize_text("after"), lit(CONTEXT_CHARS)).alias("after"),
        col("is_secret").cast("boolean"),
    ).where("is_secret IS NOT NULL AND value <> ''")
    is_holdout = f"crc32(value) % {_HOLDOUT_MODULUS} = 0"
    is_train = f"NOT {is_holdout} AND length(value) <= {_MAX_TRAINING_LENGTH}"
    train_set, holdout_set = [], []
    for example in extra_examples:
        remainder = zlib.crc32(example[0].value.encode()) % _HOLDOUT_MODULUS
        (train_set if remainder else holdout_set).append(example)

    with Materialized(
        valid_df.distinct(), taught=f"count_if({is_train})"
    ) as materialized:
        sample = bounded_sample(
            materialized.rows.where(is_train),
            materialized["taught"],
            max_examples,
            seed,
        )
        train_set += [(Snippet(*row[:3]), row.is_secret) for row in sample]
        labels = _require_both_classes([label for _, label in train_set])
        network = CharCNN(seed)
        network.fit([snippet for snippet, _ in train_set], labels, epochs)
        histogram = _build_logit_histogram(
            network, holdout_set
        ) + _build_logit_histogram_from_df(network, materialized.rows.where(is_holdout))
    return _calibrate(network, histogram, min_recall)


def fit_platt_scaling(
    logits: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Return the slope and intercept of a logistic fit, smoothing labels to limit overfitting."""
    positives = counts[labels].sum()
    negatives = counts[~labels].sum()
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    inputs = np.column_stack([logits, np.ones(len(logits))])
    coefficients = np.zeros(2)
    for _ in range(_CALIBRATION_STEPS):
        probs = sigmoid(inputs @ coefficients)
        hessian = inputs.T * (counts * probs * (1 - probs)) @ inputs + 1e-6 * np.eye(2)
        coefficients -= np.linalg.solve(
            hessian, inputs.T @ (counts * (probs - targets))
        )
    return float(coefficients[0]), float(coefficients[1])


def find_recall_threshold(
    probs: np.ndarray, counts: np.ndarray, min_recall: float
) -> float:
    """Return the highest threshold, capped at 0.5, that achieves `min_recall` on unseen secrets.

    `probs` holds the holdout secrets' probabilities in ascending order, and `counts` their
    frequencies. An unseen secret scores below the j-th lowest of n with probability j / (n + 1).
    If there are too few samples for that bound, every holdout secret must meet the threshold.
    """
    rank = max(1, math.floor((1 - min_recall) * (counts.sum() + 1)))
    return float(probs[np.cumsum(counts) >= rank].min(initial=0.5))


def _build_logit_histogram(
    network: CharCNN, examples: Sequence[LabelledSnippet]
) -> _Histogram:
    histogram = Counter()
    for batch in batched(examples, _SCORING_BATCH_SIZE):
        snippets, labels = zip(*batch)
        bins = np.floor(network.logits(snippets) * _BINS_PER_LOGIT).astype(int)
        histogram.update(zip(map(_is_long, snippets), labels, bins.tolist()))
    return histogram


def _build_logit_histogram_from_df(
    network: CharCNN, findings_df: DataFrame
) -> _Histogram:
    """Score findings on the executors and collect their logit histogram.

    The hidden layer's activations are bounded, which also bounds the number of bins collected.
    """
    ship_package(findings_df.sparkSession)

    def count_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(column.to_pylist() for column in batch.columns))
            histogram = _build_logit_histogram(
                network, [(Snippet(*texts), label) for *texts, label in rows]
            )
            columns = [*zip(*histogram), histogram.values()]
            yield pa.record_batch(
                list(map(list, columns)), ["is_long", "label", "bin", "n"]
            )

    counts_df = findings_df.mapInArrow(
        count_bins, "is_long boolean, label boolean, bin bigint, n bigint"
    )
    totals = counts_df.groupBy("is_long", "label", "bin").sum("n").collect()
    return Counter({tuple(key): count for *key, count in totals})


def _calibrate(
    network: CharCNN, histogram: _Histogram, min_recall: float
) -> SecretDetector:
    entries = sorted((*key, count) for key, count in histogram.items())
    labels = _require_both_classes([label for _, label, _, _ in entries])
    is_long, _, bins, counts = np.array(entries).T
    calibration = fit_platt_scaling(bins / _BINS_PER_LOGIT, labels, counts)
    probs = _apply_calibration(bins / _BINS_PER_LOGIT, calibration)
    secret_masks = (labels & (is_long == long) for long in (False, True))
    thresholds = (
        find_recall_threshold(probs[mask], counts[mask], min_recall)
        for mask in secret_masks
    )
    return SecretDetector(network, calibration, tuple(thresholds))


def _require_both_classes(labels: Sequence[bool]) -> np.ndarray:
    if len(set(labels)) < 2:
        raise ValueError(
            "too few labelled findings: both secrets and harmless values are needed"
        )
    return np.array(labels)


def _apply_calibration(
    logits: np.ndarray, calibration: tuple[float, float]
) -> np.ndarray:
    return sigmoid(calibration[0] * logits.astype(float) + calibration[1])


def _is_long(snippet: Snippet) -> bool:
    return len(snippet.value) >= _MIN_KEY_LENGTH
