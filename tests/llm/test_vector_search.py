"""Tests for exact and approximate top-k search against a brute-force baseline."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    run_duckdb_query,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import bag, collect_tuples
from vaultloom.llm import jobs
from vaultloom.llm.ball_tree import BallTree, exact_top_k
from vaultloom.llm.expected import LARGEST_INNER_PRODUCTS_SQL
from vaultloom.llm.multi_index import (
    HammingTables,
    MultiIndex,
    approximate_top_k,
    learn_rotation,
    measure_recall,
)
from vaultloom.llm.vector_search import TopK

_rng = np.random.default_rng(4)
_NOISE = _rng.normal(size=(3000, 24))
DISTRIBUTIONS = {
    "even": _NOISE,
    "clustered": 0.1 * _NOISE
    + _rng.normal(size=(30, 24))[_rng.integers(30, size=3000)],
    "of many lengths": _NOISE * _rng.lognormal(size=(3000, 1)),
    "off centre": _NOISE + 3,
    "flat": _NOISE[:, :3],
}
INVALID_ROWS = [
    (None, [9.0]),
    (901, None),
    (902, [1.0, None]),
    (903, [math.nan]),
    (904, [math.inf]),
]


def create_vectors_df(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return with_conflicting_columns(
        spark.createDataFrame(table), "vector", "score", "shard"
    )


def brute_force_top_k(items: dict, queries: dict, k: int) -> list[tuple]:
    result = []
    for query_id, query_vector in queries.items():
        scores = [
            (-sum(a * b for a, b in zip(query_vector, items[n])), n)
            for n in items
            if n != query_id
        ]
        result += [
            (query_id, i + 1, n, -neg_score)
            for i, (neg_score, n) in enumerate(sorted(scores)[:k])
        ]
    return result


def search(index, vectors: np.ndarray, min_score: float = -math.inf) -> set[tuple]:
    top_k = TopK(np.arange(-50, 0), np.full(50, min_score), 10)
    index.search(vectors[:50], top_k)
    return set(collect_tuples(top_k.table(), ["query_id", "vec_id"]))


def get_ground_truth_pairs(vectors: np.ndarray) -> set[tuple]:
    nearest = np.argsort(-vectors[:50] @ vectors.T)[:, :10]
    return {(query - 50, item) for query, items in enumerate(nearest) for item in items}


@pytest.mark.parametrize("shape", DISTRIBUTIONS)
def test_ball_tree_is_exact_and_multi_index_reaches_90_percent_recall(shape):
    vectors = DISTRIBUTIONS[shape]
    ids = np.arange(3000)
    multi_index = MultiIndex(
        ids, vectors, learn_rotation(vectors[:1000], 128), recall=0.95
    )

    assert search(BallTree(ids, vectors, 32), vectors) == get_ground_truth_pairs(
        vectors
    )
    assert (
        len(search(multi_index, vectors) & get_ground_truth_pairs(vectors)) >= 0.9 * 500
    )


def test_bounds_prune_ball_tree_and_shared_min_score_prunes_further(monkeypatch):
    vectors = DISTRIBUTIONS["clustered"]
    pair_counts = []
    original_scores = BallTree._scores

    def scores_spy(tree, queries, max_norm, rows):
        pair_counts[-1] += len(queries) * len(rows)
        return original_scores(tree, queries, max_norm, rows)

    monkeypatch.setattr(BallTree, "_scores", scores_spy)
    for min_score in (-math.inf, 45.0):
        pair_counts.append(0)
        search(BallTree(np.arange(3000), vectors, 16), vectors, min_score)

    assert pair_counts[1] < pair_counts[0] < 0.25 * 50 * 3000


@pytest.mark.parametrize("substring_bits", [8, 16])
def test_probing_finds_each_code_within_hamming_radius_once(substring_bits):
    codes = np.random.default_rng(2).integers(2**64, size=(400, 2), dtype=np.uint64)
    radii = np.array([0, 50, 55, 56, 64, 128], np.int16)
    distances = np.bitwise_count(codes[:6, None] ^ codes).sum(axis=2)

    batches = HammingTables(codes, substring_bits).within(codes[:6], radii)

    matches = sorted(pair for batch in batches for pair in zip(*batch))
    assert matches == list(zip(*np.nonzero(distances <= radii[:, None])))


def test_learned_rotation_is_orthogonal_and_improves_quantization():
    vectors = DISTRIBUTIONS["clustered"]
    rotation = learn_rotation(vectors, 24)

    assert rotation @ rotation.T == pytest.approx(np.eye(24))
    assert np.abs(vectors @ rotation).sum() > 1.1 * np.abs(vectors).sum()


def test_exact_search_handles_ties_and_edge_cases_across_shards(spark):
    grid = np.random.default_rng(1).integers(-2, 3, (120, 3)) / 3
    valid_vectors = {
        **dict(enumerate(grid.tolist())),
        -1: [],
        200: [1.0],
        201: [2.0**21, 1.0, 0, 5.0],
    }
    rows = [
        *valid_vectors.items(),
        (0, valid_vectors[0]),
        (200, [0.5]),
        (905, [1e300]),
        *INVALID_ROWS,
    ]
    quantized = {
        vec_id: [math.floor(1024 * x) for x in vector]
        for vec_id, vector in valid_vectors.items()
    }
    vectors_df = create_vectors_df(spark, rows)

    result_df = exact_top_k(
        vectors_df, vectors_df, k=7, scale=1024, shard_rows=13, leaf_rows=2
    )

    assert bag(result_df) == bag(brute_force_top_k(quantized, quantized, 7))


def test_scores_beyond_double_precision_are_exact(spark):
    large_value = float(2**30 + 1)
    vectors_df = create_vectors_df(
        spark,
        [(1, [large_value, 1.0]), (2, [large_value, 1.0]), (3, [large_value, 2.0])],
    )

    result_df = exact_top_k(vectors_df, vectors_df.where("vec_id = 1"), k=1, scale=1)

    assert collect_tuples(result_df) == [(1, 1, 3, (2**30 + 1) ** 2 + 2)]


def test_approximate_search_ranks_all_candidates_when_fewer_than_k(spark):
    valid_vectors = {
        1: [1.0, 0.5],
        2: [1.0, 0.5],
        3: [1.0, 0.5],
        4: [-1.0, -0.5],
        5: [4.0],
    }
    vectors_df = create_vectors_df(
        spark,
        [*valid_vectors.items(), (1, valid_vectors[1]), (6, [0.0]), *INVALID_ROWS],
    )

    result_df = approximate_top_k(vectors_df, vectors_df, shard_rows=2)

    assert bag(result_df) == bag(brute_force_top_k(valid_vectors, valid_vectors, 20))


@pytest.mark.parametrize("top_k", [exact_top_k, approximate_top_k])
def test_empty_items_or_queries_return_no_rows(spark, top_k):
    empty_df = create_vectors_df(spark, [])
    single_row_df = create_vectors_df(spark, [(1, [1.0])])

    assert (
        collect_tuples(top_k(empty_df, single_row_df))
        == collect_tuples(top_k(single_row_df, empty_df))
        == []
    )


def test_exact_job_matches_reference_sql(spark, sample_dir):
    actual = jobs.exact_neighbours(spark, sample_dir).toArrow()
    expected = run_duckdb_query(sample_dir, LARGEST_INNER_PRODUCTS_SQL)

    assert bag(actual) == bag(expected)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types


def test_approximate_job_has_high_recall_and_exact_scores(spark, sample_dir):
    vectors = dict(read_stored_rows(sample_dir, "embeddings", "vec_id", "embedding"))
    embeddings_df = jobs.read(spark, sample_dir, "embeddings")
    exact_df = exact_top_k(embeddings_df, embeddings_df.where("vec_id % 20 = 0"), k=20)

    approximate_df = jobs.approximate_neighbours(spark, sample_dir)

    assert measure_recall(approximate_df, exact_df) >= 0.95
    assert measure_recall(exact_df.where("rank <= 5"), exact_df) == 0.25
    assert approximate_df.count() == exact_df.count()
    for query_id, _, vec_id, score in collect_tuples(approximate_df):
        assert score == pytest.approx(
            np.dot(vectors[query_id], vectors[vec_id]), abs=1e-14
        )
