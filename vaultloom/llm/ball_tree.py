"""Exact top-k inner-product search by branch and bound on ball trees (Ram and Gray, 2012)."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from vaultloom.llm.vector_search import (
    PART_ROWS,
    TopK,
    Vectors,
    select_finite_vectors,
    search_shards,
)
from vaultloom.sources.scratch import self_cleaning

# Bounds are computed in floating point, so pad them by far more than the rounding error.
_TOLERANCE = 1e-9

# Below these limits, doubles represent integers exactly and inner products fit in a bigint.
_FLOAT64_EXACT_LIMIT = 2.0**52
_MAX_SQUARED_NORM = 9.2e18

_QUERY_BATCH_SIZE = 4096


@dataclass(frozen=True)
class _BallNode:
    """Bounding ball for a subset of a shard's rows. `halves` holds the children (none for a leaf)."""

    centre: np.ndarray
    radius: float
    rows: np.ndarray
    halves: tuple[_BallNode, ...]


class BallTree:
    """Ball tree index over one shard's vectors.

    For a query q, every score in a node is at most `dot(q, centre) + |q| * radius`.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf_rows: int = 256):
        self._ids = ids
        self._vectors = vectors
        self._leaf_rows = leaf_rows
        self._root = self._enclose(np.arange(len(ids)))
        self._longest = np.linalg.norm(self._root.centre) + self._root.radius

    def search(self, queries: np.ndarray, top_k: TopK) -> None:
        """Update `top_k` for each query, visiting the child with the higher upper bound first.

        Queries that take the same path are batched, so scoring a leaf is one matrix product.
        """
        float_queries = queries.astype(float, copy=False)
        norms = np.linalg.norm(float_queries, axis=1)

        def visit(node: _BallNode, active: np.ndarray, bounds: np.ndarray) -> None:
            active = active[bounds >= top_k.floors[active]]
            if not len(active):
                return
            if not node.halves:
                scores = self._scores(queries[active], norms[active].max(), node.rows)
                query_idx, row_idx = np.nonzero(scores >= top_k.floors[active, None])
                top_k.offer(
                    active[query_idx],
                    self._ids[node.rows[row_idx]],
                    scores[query_idx, row_idx],
                )
                return
            left, right = node.halves
            left_bounds, right_bounds = (
                float_queries[active] @ child.centre + norms[active] * child.radius
                for child in node.halves
            )
            left_first = left_bounds >= right_bounds
            visit(left, active[left_first], left_bounds[left_first])
            visit(right, active, right_bounds)
            visit(left, active[~left_first], left_bounds[~left_first])

        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            active = np.arange(start, min(len(queries), start + _QUERY_BATCH_SIZE))
            visit(self._root, active, np.full(len(active), np.inf))

    def _scores(
        self, queries: np.ndarray, max_query_norm: float, rows: np.ndarray
    ) -> np.ndarray:
        """Return inner products in the vectors' dtype, using faster float64 math when it is exact."""
        vectors = self._vectors[rows]
        if max_query_norm * self._longest < _FLOAT64_EXACT_LIMIT:
            return (queries.astype(float) @ vectors.T.astype(float)).astype(
                vectors.dtype
            )
        return queries @ vectors.T

    def _enclose(self, rows: np.ndarray) -> _BallNode:
        """Build a subtree, splitting at the median along the axis between two distant points."""
        centre = self._vectors[rows].mean(axis=0)
        offsets = self._vectors[rows] - centre
        distances = np.sqrt(np.einsum("ij,ij->i", offsets, offsets))
        radius = distances.max() + _TOLERANCE * (
            distances.max() + np.linalg.norm(centre)
        )
        if len(rows) <= self._leaf_rows:
            return _BallNode(centre, radius, rows, ())
        pivot = offsets[distances.argmax()]
        axis = pivot - offsets[(distances**2 - 2 * (offsets @ pivot)).argmax()]
        child_rows = np.array_split(rows[np.argsort(offsets @ axis)], 2)
        return _BallNode(centre, radius, rows, tuple(map(self._enclose, child_rows)))


@self_cleaning
def exact_top_k(
    items: DataFrame,
    queries: DataFrame,
    k: int = 10,
    scale: int | None = None,
    key: str = "vec_id",
    vector: str = "embedding",
    shard_rows: int = PART_ROWS,
    leaf_rows: int = 256,
) -> DataFrame:
    """Return each query's top k items by inner product as (query_id, rank, vec_id, score).

    If `scale` is set, each component x is quantized to `floor(scale * x)` and scores are exact
    bigints. Otherwise scores are doubles. Ranks start at 1, and ties go to the smaller id. A query
    never matches its own id, and returns all other items if there are fewer than k.

    Rows with a null id, a null vector, or a null or non-finite component are dropped, as are scaled
    vectors whose norm is large enough for scores to overflow a bigint. Vectors with fewer
    dimensions are zero-padded. Rows are deduplicated by id, keeping the greatest vector. Other
    columns are ignored, and the result is empty if either input is empty.
    """

    def prepare_vectors(df: DataFrame) -> Vectors:
        vectors = select_finite_vectors(df, key, vector)
        if scale is None:
            return Vectors.of(vectors)
        squared_norm_sql = (
            f"aggregate(vector, 0D, (total, x) -> total + pow(abs({scale} * x) + 1, 2))"
        )
        in_range_df = vectors.where(f"{squared_norm_sql} < {_MAX_SQUARED_NORM}")
        quantized_sql = f"transform(vector, x -> floor({scale} * x)) AS vector"
        return Vectors.of(in_range_df.selectExpr("id", quantized_sql))

    build_index = partial(BallTree, leaf_rows=leaf_rows)
    return search_shards(
        prepare_vectors(items), prepare_vectors(queries), k, build_index, shard_rows
    )
