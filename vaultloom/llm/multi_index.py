"""Approximate nearest neighbours by multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Vectors are encoded as binary codes using a rotation learned by iterative quantization (Gong and
Lazebnik, 2011). Each code is split into m substrings, each with its own hash table. Two codes that
differ in at most `m * s + t` bits differ in at most s bits in one of the first t + 1 substrings, or
in fewer in one of the others. Probing the tables in turn thus finds every code in a Hamming radius.
"""

from __future__ import annotations

from functools import partial
from itertools import product
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from vaultloom.llm.arrays import counts_to_offsets, concat_ranges
from vaultloom.llm.ordering import bounded_sample
from vaultloom.llm.vector_search import (
    PART_ROWS,
    TopK,
    Vectors,
    as_matrix,
    select_finite_vectors,
    search_shards,
)
from vaultloom.sources.scratch import self_cleaning

_ROTATION_STEPS = 20

# A substring should have about as many possible values as the shard has rows.
_MIN_ROWS_FOR_16_BITS = 1 << 15

# Batch sizes for tracking (query, item) pairs and for multiplying vector components.
_PAIR_BATCH_SIZE = 1 << 21
_COMPONENT_BATCH_SIZE = 1 << 16


def learn_rotation(sample: np.ndarray, bits: int, seed: int = 0) -> np.ndarray:
    """Fit a (width, bits) orthogonal map minimizing the normalized sample's quantization error."""

    def orthogonalize(matrix: np.ndarray) -> np.ndarray:
        u, _, vt = np.linalg.svd(matrix, full_matrices=False)
        return u @ vt

    unit_vectors = sample / _l2_norms(sample)[:, None]
    rotation = orthogonalize(
        np.random.default_rng(seed).normal(size=(sample.shape[1], bits))
    )
    for _ in range(_ROTATION_STEPS):
        # The previous rotation sets directions that a small or low-rank sample leaves unconstrained.
        rotation = orthogonalize(
            unit_vectors.T @ np.sign(unit_vectors @ rotation) + rotation
        )
    return rotation


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.hypot.reduce(vectors, axis=1, initial=0.0)


def compute_binary_codes(vectors: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    """Pack the signs of the rotated vectors into 64-bit words."""
    return np.packbits(vectors @ rotation > 0, axis=1).view(np.uint64)


class HammingTables:
    """One hash table per substring, mapping each substring value to the matching rows."""

    def __init__(self, codes: np.ndarray, substring_bits: int):
        self._codes = codes
        self._type = np.dtype(f"u{substring_bits // 8}")
        values = np.arange(1 << substring_bits)
        self._flips = [
            values[np.bitwise_count(values) == n] for n in range(substring_bits + 1)
        ]
        columns = codes.view(self._type).T
        self._rows = [np.argsort(column, kind="stable") for column in columns]
        self._bounds = [
            counts_to_offsets(np.bincount(column, minlength=len(values)))
            for column in columns
        ]

    def within(self, codes: np.ndarray, radii: np.ndarray):
        """Yield (query, row) index arrays covering each pair within the query's radius once.

        Closer codes tend to come first. The caller may reduce `radii` in place between iterations.
        """
        seen = np.zeros(len(codes) * len(self._codes), bool)
        steps = product(self._flips, range(len(self._rows)))
        for radius, (flip_masks, table_idx) in enumerate(steps):
            active = np.flatnonzero(radii >= radius)
            if not len(active):
                return
            probes = codes.view(self._type)[active, table_idx, None] ^ flip_masks
            starts = self._bounds[table_idx][probes]
            counts = self._bounds[table_idx][probes + 1] - starts
            row_idx = self._rows[table_idx][
                concat_ranges(starts.ravel(), counts.ravel())
            ]
            query_idx = np.repeat(active, counts.sum(axis=1))
            distances = np.zeros(len(row_idx), np.int16)
            for query_words, item_words in zip(codes.T, self._codes.T):
                distances += np.bitwise_count(
                    query_words[query_idx] ^ item_words[row_idx]
                )
            in_radius = np.flatnonzero(distances <= radii[query_idx])
            pairs = query_idx[in_radius] * len(self._codes) + row_idx[in_radius]
            pairs = pairs[~seen[pairs]]
            seen[pairs] = True
            yield np.divmod(pairs, len(self._codes))


class MultiIndex:
    """Per-shard index that retrieves candidates from Hamming tables and reranks them by vector."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, rotation: np.ndarray, recall: float
    ):
        self._ids = ids
        self._vectors = vectors
        self._rotation = rotation
        self._deviations = NormalDist().inv_cdf(recall)
        norms = _l2_norms(vectors)
        self._shortest = norms.min()
        self._longest = norms.max()
        substring_bits = 16 if len(ids) >= _MIN_ROWS_FOR_16_BITS else 8
        self._tables = HammingTables(
            compute_binary_codes(vectors, rotation), substring_bits
        )

    def search(self, queries: np.ndarray, top_k: TopK) -> None:
        """Rerank candidates in each query's radius, which shrinks as its kth best score rises."""
        batch_size = max(1, _PAIR_BATCH_SIZE // len(self._ids))
        for start in range(0, len(queries), batch_size):
            batch = queries[start : start + batch_size]
            thresholds = top_k.floors[start : start + batch_size]
            norms = _l2_norms(batch)
            radii = self._radii(thresholds / norms)
            for query_idx, row_idx in self._tables.within(
                compute_binary_codes(batch, self._rotation), radii
            ):
                top_k.offer(
                    start + query_idx,
                    self._ids[row_idx],
                    self._scores(batch, query_idx, row_idx),
                )
                np.minimum(radii, self._radii(thresholds / norms), out=radii)

    def _radii(self, thresholds: np.ndarray) -> np.ndarray:
        """Estimate the Hamming radius likely to cover items reaching a unit query's score threshold.

        Each bit of two codes differs with probability equal to their vectors' angle divided by pi.
        """
        bits = self._rotation.shape[1]
        cosines = thresholds / np.where(thresholds > 0, self._longest, self._shortest)
        flip_prob = np.arccos(cosines.clip(-1, 1)) / np.pi
        margin = self._deviations * np.sqrt(bits * flip_prob * (1 - flip_prob))
        return np.ceil(bits * flip_prob + margin).astype(np.int16)

    def _scores(
        self, queries: np.ndarray, query_idx: np.ndarray, row_idx: np.ndarray
    ) -> np.ndarray:
        """Compute inner products with a fixed summation order, so equal vectors tie exactly."""
        scores = np.empty(len(row_idx))
        batch_size = max(1, _COMPONENT_BATCH_SIZE // queries.shape[1])
        for start in range(0, len(row_idx), batch_size):
            batch = slice(start, start + batch_size)
            scores[batch] = (
                queries[query_idx[batch]] * self._vectors[row_idx[batch]]
            ).sum(axis=1)
        return scores


@self_cleaning
def approximate_top_k(
    items: DataFrame,
    queries: DataFrame,
    k: int = 20,
    bits: int = 128,
    recall: float = 0.95,
    sample_rows: int = 8192,
    key: str = "vec_id",
    vector: str = "embedding",
    shard_rows: int = PART_ROWS,
    seed: int = 0,
) -> DataFrame:
    """Return each query's approximate top k by inner product as (query_id, rank, vec_id, score).

    The rotation is fitted on at most `sample_rows` items, and every item is indexed. `recall` is
    the target probability of finding a query's kth neighbour; closer ones have higher recall. The
    search is fast when neighbours are much closer than other items, and otherwise nears a full scan.

    Scores are double-precision inner products of the original vectors. Ranks start at 1, and ties
    go to the smaller id. Each query excludes its own id and gets k items unless there are fewer.

    Rows with a null id, a null or zero vector, or a null or non-finite component are dropped.
    Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the greatest vector.
    Other columns are ignored, and the result is empty if either input is empty.
    """
    if bits < 64 or bits % 64:
        raise ValueError("bits must be a multiple of 64")
    item_vectors, query_vectors = (
        Vectors.of(
            select_finite_vectors(df, key, vector).where("exists(vector, x -> x <> 0)")
        )
        for df in (items, queries)
    )
    sampled_items = bounded_sample(
        item_vectors.rows, item_vectors.count, sample_rows, seed
    )
    sample = pa.array([row.vector for row in sampled_items], pa.list_(pa.float64()))
    rotation = learn_rotation(
        as_matrix(sample, max(item_vectors.width, query_vectors.width, 1)), bits, seed
    )
    index_factory = partial(MultiIndex, rotation=rotation, recall=recall)
    return search_shards(item_vectors, query_vectors, k, index_factory, shard_rows)


def measure_recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of `exact` (query_id, vec_id) pairs retrieved, or 1 if there are none."""
    hits = approximate.select("query_id", "vec_id", lit(1).alias("hit"))
    joined = exact.select("query_id", "vec_id").join(
        hits, ["query_id", "vec_id"], "left"
    )
    return joined.selectExpr("coalesce(avg(coalesce(hit, 0)), 1D)").first()[0]
