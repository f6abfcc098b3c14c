"""Tests for set overlaps and sketches."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from tests.support import bag, create_df, collect_tuples
from vaultloom.operators import overlap
from vaultloom.operators.overlap import find_overlapping_sets, find_similar_sets
from vaultloom.operators.sketches import BloomFilter, frequent_keys

_rng = random.Random(5)
# Member n appears in each set with probability 3 / (n + 3), so the first few are in most sets.
SETS = {
    set_id: {n for n in range(30) if _rng.random() < 3 / (n + 3)}
    for set_id in range(-5, 40)
}
OVERLAPS = [
    (a, b, len(SETS[a] & SETS[b]), len(SETS[a]), len(SETS[b]))
    for a, b in combinations(SETS, 2)
]


def create_memberships_df(spark):
    memberships = [
        (set_id, member) for set_id, members in SETS.items() for member in members
    ]
    return create_df(spark, "club bigint, person bigint", memberships)


@pytest.mark.parametrize("least_shared, busy", [(1, 4), (4, 4), (5, 12)])
def test_overlaps_are_exact_for_any_hot_member_threshold(spark, least_shared, busy):
    expected = [pair for pair in OVERLAPS if pair[2] >= least_shared]

    assert bag(
        find_overlapping_sets(create_memberships_df(spark), least_shared, busy)
    ) == bag(expected)


@pytest.mark.parametrize("busy", [2, 12])
def test_similar_sets_are_exact_for_any_hot_member_threshold(spark, busy):
    scored_pairs = [
        (*pair, pair[2] / (pair[3] + pair[4] - pair[2])) for pair in OVERLAPS
    ]
    expected = [pair for pair in scored_pairs if pair[5] >= 0.5 and min(pair[3:5]) >= 6]

    assert expected
    assert bag(find_similar_sets(create_memberships_df(spark), 0.5, 6, busy)) == bag(
        expected
    )


def test_member_of_every_set_does_not_cause_pair_explosion(spark):
    memberships_df = spark.range(200_000).selectExpr(
        "id", "explode(array(-1L, id DIV 2)) AS member"
    )

    assert find_overlapping_sets(memberships_df, 2).count() == 100_000


def test_sets_sharing_only_universal_members_are_not_candidate_pairs(
    spark, monkeypatch
):
    members_expr = (
        "explode(array(-1L, -2L, -3L, 2 * id, 2 * greatest(id, 1) + 1)) AS member"
    )
    pair_counts = []
    original_count_pairs = overlap._count_pairs

    def count_pairs_spy(*args):
        pair_counts.append(original_count_pairs(*args).count())
        return original_count_pairs(*args)

    monkeypatch.setattr(overlap, "_count_pairs", count_pairs_spy)
    similar_df = find_similar_sets(
        spark.range(2000).selectExpr("id", members_expr), 0.5, 5
    )

    assert (collect_tuples(similar_df, ["set_a", "set_b", "shared"]), pair_counts) == (
        [(0, 1, 4)],
        [1],
    )


def test_frequent_keys_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(0, 100_000, numPartitions=3).selectExpr(
        "CASE WHEN id % 10 = 0 THEN -1 WHEN id % 100 = 1 THEN -2 WHEN id % 2 = 1 THEN id END AS key"
    )
    estimates = dict(
        collect_tuples(frequent_keys(df, ["key"], 0.01), ["key_value", "row_estimate"])
    )

    assert estimates == pytest.approx({-1: 10_000, -2: 1_000}, abs=250)


def test_stored_bloom_filter_is_compact_with_few_false_positives(spark, namespace):
    known_df = spark.range(20_000).selectExpr("id AS a", "id + 1 AS b")
    swapped_df = known_df.selectExpr("b AS a", "a AS b")
    BloomFilter.open(namespace, "known", ["a", "b"]).rebuild(known_df)

    bloom_filter = BloomFilter.open(namespace, "known", ["a", "b"])
    confusion_matrix = bag(
        bloom_filter.screen(known_df.union(swapped_df), "maybe").selectExpr(
            "a < b", "maybe"
        )
    )

    assert confusion_matrix[True, True] == 20_000
    assert confusion_matrix[False, True] < 100
    assert (
        bloom_filter.table.read().selectExpr("sum(length(bits))").first()[0]
        < 2.1 * 20_000
    )
