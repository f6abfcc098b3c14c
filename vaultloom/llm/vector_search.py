"""Sharded top-k inner-product search with a pluggable per-shard index.

Items are hash-partitioned by id into shards, and queries into blocks, so duplicate vectors are
distributed evenly. Each task indexes one shard and searches it for one query block; neither side
is broadcast or collected. Shards are searched in waves of increasing size. Each query's kth best
score so far becomes its threshold in the next wave, letting the index prune most candidates.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number

from vaultloom.llm.arrays import concat_ranges
from vaultloom.session import ship_package
from vaultloom.sources.scratch import Materialized

# Maximum number of vectors, and of vector components, per shard or query block.
PART_ROWS = 1 << 16
_PART_COMPONENTS = 1 << 22

_MIN_PART_ROWS = 256
_WAVE_GROWTH = 8


class TopK:
    """Running top-k items per query, ordered by descending score and then ascending id.

    `floors` holds each query's minimum score for a candidate to be considered.
    """

    def __init__(self, query_ids: np.ndarray, thresholds: np.ndarray, k: int):
        self.floors = thresholds.copy()
        self._query_ids = query_ids
        self._ids = np.zeros((len(thresholds), k), np.int64)
        self._scores = np.zeros((len(thresholds), k), thresholds.dtype)
        self._filled = np.zeros((len(thresholds), k), bool)

    def offer(
        self, query_rows: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge new (query row, item id, score) candidates into the top k, skipping self-matches."""
        is_eligible = (scores >= self.floors[query_rows]) & (
            ids != self._query_ids[query_rows]
        )
        affected_rows = np.unique(query_rows[is_eligible])
        if not len(affected_rows):
            return
        rows, ranks = np.nonzero(self._filled[affected_rows])
        filled_slots = affected_rows[rows], ranks
        query_rows = np.concatenate([query_rows[is_eligible], filled_slots[0]])
        ids = np.concatenate([ids[is_eligible], self._ids[filled_slots]])
        scores = np.concatenate([scores[is_eligible], self._scores[filled_slots]])
        order = np.lexsort((ids, -scores, query_rows))
        ranks = np.arange(len(order)) - np.searchsorted(
            query_rows[order], query_rows[order]
        )
        in_top_k = ranks < self._ids.shape[1]
        top_indices = order[in_top_k]
        slots = query_rows[top_indices], ranks[in_top_k]
        self._ids[slots], self._scores[slots] = ids[top_indices], scores[top_indices]
        self._filled[slots] = True
        full_rows = affected_rows[self._filled[affected_rows, -1]]
        self.floors[full_rows] = self._scores[full_rows, -1]

    def table(self) -> pa.Table:
        slots = np.nonzero(self._filled)
        columns = [self._query_ids[slots[0]], self._ids[slots], self._scores[slots]]
        return pa.table(columns, ["query_id", "vec_id", "score"])


class ShardIndex(Protocol):
    def search(self, queries: np.ndarray, top_k: TopK) -> None:
        """Update `top_k` with the shard's items that may meet each query's score threshold."""


@dataclass(frozen=True)
class Vectors:
    """Materialized (id, vector) rows, unique by id, with their count and maximum dimension."""

    rows: DataFrame
    count: int
    width: int

    @classmethod
    def of(cls, df: DataFrame) -> Vectors:
        """Deduplicate by id, keeping the lexicographically greatest vector, and materialize."""
        deduped = df.groupBy("id").agg(F.max("vector").alias("vector"))
        result = Materialized(
            deduped, vectors="count(*)", width="coalesce(max(size(vector)), 0)"
        )
        return cls(result.rows, result["vectors"], result["width"])


def select_finite_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Select (id, vector of doubles), dropping rows with any null or non-finite value."""
    vectors = df.select(
        col(id_col).cast("bigint").alias("id"),
        col(vector_col).cast("array<double>").alias("vector"),
    )
    is_finite = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    return vectors.where(f"id IS NOT NULL AND {is_finite}")


def as_matrix(vectors: pa.ListArray, dim: int) -> np.ndarray:
    """Convert a list array to a matrix with one row per vector, zero-padded to `dim` columns."""
    values = vectors.flatten().to_numpy()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros(len(vectors) * dim, values.dtype)
    matrix[concat_ranges(np.arange(len(vectors)) * dim, lengths)] = values
    return matrix.reshape(len(vectors), dim)


def search_shards(
    items: Vectors,
    queries: Vectors,
    k: int,
    build_index: Callable[[np.ndarray, np.ndarray], ShardIndex],
    partition_rows: int = PART_ROWS,
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for the top k items of each query.

    Each shard is indexed by calling `build_index(ids, vectors)`.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    ship_package(items.rows.sparkSession)
    dim = max(items.width, queries.width, 1)
    partition_rows = max(1, min(partition_rows, _PART_COMPONENTS // max(dim, k)))
    num_shards = _part_count(items, partition_rows)
    num_blocks = _part_count(queries, partition_rows)
    score_type = items.rows.schema["vector"].dataType.elementType.simpleString()
    min_score = -math.inf if score_type == "double" else np.iinfo(np.int64).min

    def search_shard(shard, block):
        block_thresholds = block["floor"].fill_null(min_score).to_numpy()
        top_k = TopK(block["id"].to_numpy(), block_thresholds, k)
        if len(shard) and len(block):
            item_matrix, query_matrix = (
                as_matrix(table["vector"].combine_chunks(), dim)
                for table in (shard, block)
            )
            build_index(shard["id"].to_numpy(), item_matrix).search(query_matrix, top_k)
        return top_k.table()

    queries_with_threshold = queries.rows.withColumn(
        "floor", lit(None).cast(score_type)
    )
    top_k_df = None
    for first, last in _shard_wave_ranges(num_shards):
        shards_df = items.rows.selectExpr(
            f"int(pmod(xxhash64(id), {num_shards})) AS shard",
            f"explode(sequence(0, {num_blocks - 1})) AS block",
            "*",
        ).where(f"shard BETWEEN {first} AND {last}")
        blocks_df = queries_with_threshold.selectExpr(
            f"explode(sequence({first}, {last})) AS shard",
            f"int(pmod(xxhash64(id), {num_blocks})) AS block",
            "*",
        )
        cogrouped = shards_df.groupBy("shard", "block").cogroup(
            blocks_df.groupBy("shard", "block")
        )
        hits = cogrouped.applyInArrow(
            search_shard, f"query_id bigint, vec_id bigint, score {score_type}"
        )
        candidates = (
            hits if top_k_df is None else hits.unionByName(top_k_df.drop("rank"))
        )
        top_k_df = Materialized(_rank_top_k(candidates, k)).rows
        thresholds = top_k_df.where(f"rank = {k}").selectExpr(
            "query_id AS id", "score AS floor"
        )
        queries_with_threshold = queries.rows.join(thresholds, "id", "left")
    return top_k_df


def _part_count(vectors: Vectors, partition_rows: int) -> int:
    """Choose a partition count that bounds their size and lets shard-block pairs use all cores."""
    cores = vectors.rows.sparkSession.sparkContext.defaultParallelism
    min_partitions = min(math.sqrt(2 * cores), vectors.count / _MIN_PART_ROWS)
    return math.ceil(max(1, min_partitions, vectors.count / partition_rows))


def _shard_wave_ranges(num_shards: int) -> Iterator[tuple[int, int]]:
    """Yield the inclusive (first, last) shard range of each wave."""
    start = 0
    while start < num_shards:
        stop = min(num_shards, max(1, start * _WAVE_GROWTH))
        yield start, stop - 1
        start = stop


def _rank_top_k(df: DataFrame, k: int) -> DataFrame:
    window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = df.select(
        "query_id", row_number().over(window).alias("rank"), "vec_id", "score"
    )
    return ranked.where(col("rank") <= k)
