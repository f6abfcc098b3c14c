"""Exact set overlap and similarity joins that avoid pair explosion on hot members.

A naive self-join on member generates n^2 pairs for a member of n sets. Prefix filtering (Chaudhuri,
Ganti and Kaushik, 2006) avoids that cost. Given an overlap threshold t, a set's t - 1 most frequent
members (its suffix) can be excluded from candidate generation: if two sets share t members, the
least frequent of those is in neither suffix. Suffix members are only looked up for candidate pairs
that could still reach t. Nothing is capped or sampled.

For a similarity threshold, a set needs more overlap with a larger set than with a smaller one
(Xiao, Wang, Lin and Yu, 2008), so its suffix is longer when it is the smaller set of a pair.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from vaultloom.operators.skew import skew_join
from vaultloom.operators.tasks import repartition_if_needed, estimate_task_count
from vaultloom.operators.timeline import Timeline, row_number
from vaultloom.sources.scratch import Materialized, self_cleaning

# A member of more sets than this is hot. This also limits the number of sets per join key,
# since hot members in the prefix are joined in tiles of this size.
HOT_MEMBER_DEGREE = 64

# The overlap of two large sets is counted in chunks of at most about this many members.
_MEMBERS_PER_PIECE = 20_000


@dataclass(frozen=True)
class _OverlapThreshold:
    """SQL expressions for the minimum required overlap.

    `of_pair` is the threshold for a pair with `size_a` >= `size_b`. `as_larger` and `as_smaller`
    are lower bounds for a set of a given `size` when it is the larger or smaller set of a pair.
    """

    of_pair: str
    as_larger: str
    as_smaller: str


def find_overlapping_sets(
    memberships: DataFrame, min_overlap: int, busy: int = HOT_MEMBER_DEGREE
) -> DataFrame:
    """Find pairs of sets that share at least `min_overlap` members.

    `memberships` must have two columns, set and member, and distinct non-null rows. The result has
    columns set_a, set_b, shared, size_a and size_b, with set_a < set_b.
    """
    return _compute_overlaps(
        memberships, min_overlap, _OverlapThreshold(*[f"{min_overlap}L"] * 3), busy
    )


def find_similar_sets(
    memberships: DataFrame,
    min_jaccard: float,
    least_size: int = 1,
    busy: int = HOT_MEMBER_DEGREE,
) -> DataFrame:
    """Like `find_overlapping_sets`, but find pairs with `jaccard` similarity >= `min_jaccard`."""
    jaccard_literal = f"{min_jaccard}BD"

    def build_threshold_expr(total_size: str) -> str:
        return f"bigint(ceil({jaccard_literal} * ({total_size}) / (1 + {jaccard_literal})))"

    threshold = _OverlapThreshold(
        build_threshold_expr("size_a + size_b"),
        f"bigint(ceil({jaccard_literal} * size))",
        build_threshold_expr("2 * size"),
    )
    pairs = _compute_overlaps(memberships, least_size, threshold, busy)
    return pairs.selectExpr("*", "shared / (size_a + size_b - shared) AS jaccard")


@self_cleaning
def _compute_overlaps(
    memberships: DataFrame, least_size: int, need: _OverlapThreshold, busy: int
) -> DataFrame:
    """Return pairs that meet the threshold. `set_a` is the larger set until the final select."""
    with Materialized(memberships.toDF("set", "member")) as materialized_input:
        edges = materialized_input.rows
        sizes = (
            edges.groupBy("set")
            .agg(expr("count(*) AS size"))
            .where(f"size >= {least_size}")
        )
        degrees = (
            edges.groupBy("member").agg(expr("count(*) AS degree")).where("degree > 1")
        )
        edges_with_size = skew_join(edges, sizes, ["set"], "inner")
        materialized_edges = Materialized(
            skew_join(edges_with_size, degrees, ["member"], "inner", probe=edges),
            pairs_per_tie=f"avg(least(degree, {busy})) / 2",
        )
        edges = materialized_edges.rows

    ranked = Timeline.of(
        edges.where(f"degree > {busy}"), ["set"], ["-degree", "member"]
    )
    hot_edges = Materialized(ranked.scan(place=row_number()).rows).rows
    hot_counts = hot_edges.groupBy("set").agg(expr("count(*) AS busy_members"))
    cold_edges = edges.where(f"degree <= {busy}").selectExpr(
        "*", "size AS place", "1 AS tiles_a", "1 AS tiles_b"
    )
    tiled_edges = skew_join(
        cold_edges.unionByName(_add_tiles(hot_edges, need, busy)),
        hot_counts,
        ["set"],
        probe=edges,
    )

    # Any shared member not counted here is in the suffix that starts at the lower frequency.
    candidates = _count_pairs(
        tiled_edges,
        need,
        estimate_task_count(edges, materialized_edges["pairs_per_tie"] or 1),
    )
    candidates = Materialized(candidates.where("shared + reserve >= needed")).rows
    suffix_overlap = _count_suffix_overlap(
        candidates.where("reserve > 0"), hot_edges, need
    )
    return (
        candidates.join(suffix_overlap, ["set_a", "set_b"], "left")
        .withColumn("shared", expr("shared + coalesce(extra, 0)"))
        .where("shared >= needed")
        .selectExpr(
            "least(set_a, set_b) AS set_a",
            "greatest(set_a, set_b) AS set_b",
            "shared",
            "IF(set_a < set_b, size_a, size_b) AS size_a",
            "IF(set_a < set_b, size_b, size_a) AS size_b",
        )
    )


def _add_tiles(
    hot_edges: DataFrame, need: _OverlapThreshold, tile_size: int
) -> DataFrame:
    """Add the number of tiles each hot member requires on each side of the self-join."""
    tile_counts = hot_edges.groupBy("member").agg(
        expr(
            f"int(ceil(count_if(place >= {need.as_larger}) / {tile_size})) AS tiles_a"
        ),
        expr(
            f"int(ceil(count_if(place >= {need.as_smaller}) / {tile_size})) AS tiles_b"
        ),
    )
    return skew_join(hot_edges, tile_counts.where("tiles_b > 0"), ["member"], "inner")


def _count_pairs(ties: DataFrame, need: _OverlapThreshold, tasks: int) -> DataFrame:
    """Count the prefix members shared by each pair of sets, using a tiled self-join.

    Pairs counted in a single chunk are pruned if they cannot reach the threshold.
    """
    join_keys = ["member", "tile_a", "tile_b"]

    def build_join_side(side: str, other_side: str, min_overlap: str) -> DataFrame:
        prefix_edges = ties.where(f"place >= {min_overlap}").selectExpr(
            "member",
            f"set AS set_{side}",
            f"size AS size_{side}",
            f"least(coalesce(busy_members, 0), {min_overlap} - 1) AS reserve_{side}",
            f"int(pmod(xxhash64(set), tiles_{side})) AS tile_{side}",
            f"explode(sequence(0, tiles_{other_side} - 1)) AS tile_{other_side}",
        )
        return repartition_if_needed(prefix_edges, join_keys, tasks)

    pair_columns = ["set_a", "set_b", "size_a", "size_b", "reserve"]
    prefix_matches = (
        build_join_side("a", "b", need.as_larger)
        .join(build_join_side("b", "a", need.as_smaller), join_keys)
        .where("size_a > size_b OR (size_a = size_b AND set_a < set_b)")
        .where(f"size_b >= {need.of_pair}")
        .selectExpr("*", "greatest(reserve_a, reserve_b) AS reserve")
        .selectExpr(
            *pair_columns,
            f"pmod(hash(member), ceil(size_b / {_MEMBERS_PER_PIECE})) AS piece",
        )
    )
    return (
        repartition_if_needed(prefix_matches, ["set_a", "set_b", "piece"], tasks)
        .groupBy(*pair_columns, "piece")
        .count()
        .where(f"size_b > {_MEMBERS_PER_PIECE} OR count + reserve >= {need.of_pair}")
        .groupBy(*pair_columns)
        .agg(expr("sum(count) AS shared"), expr(f"{need.of_pair} AS needed"))
    )


def _count_suffix_overlap(
    pairs: DataFrame, hot_edges: DataFrame, need: _OverlapThreshold
) -> DataFrame:
    """For each pair, count the shared members that are in either set's suffix."""
    both_directions_expr = "stack(2, set_a, set_b, set_b, set_a) AS (set, other)"
    directed_pairs = pairs.selectExpr("set_a", "set_b", both_directions_expr)
    suffix_edges = hot_edges.where(f"place < {need.as_smaller}")
    suffix_candidates = skew_join(directed_pairs, suffix_edges, ["set"], "inner")
    suffix_candidates = suffix_candidates.where(
        f"set = set_b OR place < {need.as_larger}"
    )
    other_members = hot_edges.selectExpr("set AS other", "member")
    suffix_matches = skew_join(
        suffix_candidates, other_members, ["other", "member"], "semi"
    )
    return suffix_matches.groupBy("set_a", "set_b").agg(
        expr("count(DISTINCT member) AS extra")
    )
