"""Validate jobs with no SQL equivalent against brute force, error bounds or held-out accuracy."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from tests.support import bag, collect_tuples

MEMBERSHIPS_SQL = (
    "SELECT DISTINCT user_id, group_id FROM group_log WHERE user_id IS NOT NULL"
)
INVITATIONS_SQL = """SELECT DISTINCT user_id, user_id_from FROM group_log
                 WHERE event = 'add' AND user_id <> user_id_from"""
FIRST_VISITS_SQL = """
    SELECT group_id, user_id, joined_at,
           (SELECT min(datetime) FROM group_log l
            WHERE event = 'leave' AND datetime >= joined_at
              AND l.group_id = j.group_id AND l.user_id = j.user_id) AS left_at
    FROM (SELECT group_id, user_id, min(datetime) AS joined_at FROM group_log
          WHERE event = 'add' AND user_id IS NOT NULL AND datetime IS NOT NULL GROUP BY ALL) j"""


def parametrize_job(name: str):
    return pytest.mark.parametrize("job", [name])


@parametrize_job("approx_vault_sizing")
def test_size_estimates_are_within_five_percent(runs, job):
    exact_counts = dict(
        runs.sql(
            f"""SELECT 'users', count(DISTINCT user_id) FROM group_log
                UNION SELECT 'groups', count(DISTINCT group_id) FROM group_log
                      WHERE event = 'create'
                UNION SELECT 'pairs', count(*) FROM ({MEMBERSHIPS_SQL})
                UNION SELECT 'events', count(user_id) FROM (SELECT DISTINCT * FROM group_log)"""
        )
    )
    assert dict(collect_tuples(runs.result(job))) == pytest.approx(
        exact_counts, rel=0.05, abs=2
    )


@parametrize_job("approx_user_reach_rollup")
def test_reach_estimates_are_within_tolerance_for_all_grouping_sets(runs, job):
    rollup_rows = runs.sql(
        """SELECT ['group_quarter', 'group', 'quarter'][grouping(group_id, q) + 1], group_id, q,
                  count(DISTINCT user_id)
           FROM (SELECT *, date_trunc('quarter', datetime)::DATE AS q FROM group_log)
           WHERE user_id IS NOT NULL AND q IS NOT NULL
           GROUP BY GROUPING SETS ((group_id, q), group_id, q)"""
    )
    exact_counts = {row[:3]: row[3] for row in rollup_rows}
    estimates = collect_tuples(runs.result(job))

    assert len(estimates) == len(exact_counts)
    assert {row[:3]: row[3] for row in estimates} == pytest.approx(
        exact_counts, rel=0.05, abs=2
    )


@parametrize_job("approx_time_to_leave")
def test_quantiles_are_within_rank_error_bound(runs, job):
    durations = defaultdict(list)
    for _, _, joined_at, left_at in runs.sql(
        f"FROM ({FIRST_VISITS_SQL}) WHERE left_at IS NOT NULL"
    ):
        duration = left_at - joined_at
        durations[joined_at.date().replace(day=1)].append(
            duration.days * 86_400 + duration.seconds
        )
    result = collect_tuples(runs.result(job))

    assert {row[:2] for row in result} == {
        (month, len(samples)) for month, samples in durations.items()
    }
    for month, count, *estimates in result:
        sorted_durations = sorted(durations[month])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(1, math.floor((quantile - 0.005) * count))
            assert (
                estimate
                in sorted_durations[
                    min_rank - 1 : math.ceil((quantile + 0.005) * count)
                ]
            )


@parametrize_job("approx_hot_keys")
def test_hot_keys_include_all_frequent_keys_and_exclude_rare_keys(runs, job):
    ((total_rows,),) = runs.sql("SELECT count(*) FROM group_log")
    exact_counts = Counter(
        runs.sql(
            "UNPIVOT (SELECT group_id, user_id, user_id_from FROM group_log) ON COLUMNS(*)"
        )
    )
    estimates = {row[:2]: row[2] for row in collect_tuples(runs.result(job))}

    assert estimates.keys() >= {
        key for key, count in exact_counts.items() if count >= 0.001 * total_rows
    }
    for key, estimate in estimates.items():
        assert exact_counts[key] >= 0.00075 * total_rows
        assert 0 <= exact_counts[key] - estimate <= 0.00025 * total_rows


@parametrize_job("approx_known_link_filter")
def test_link_filter_has_no_false_negatives_and_few_false_positives(runs, job):
    known_pairs = set(runs.sql(MEMBERSHIPS_SQL))
    incoming_pairs = runs.sql("""SELECT DISTINCT user_id, group_id FROM group_log_feed
           WHERE user_id IS NOT NULL AND group_id IS NOT NULL""")
    result = collect_tuples(runs.result(job), ["user_id", "group_id", "maybe_known"])
    unknown_pair_flags = [row[2] for row in result if row[:2] not in known_pairs]

    assert bag(row[:2] for row in result) == bag(incoming_pairs)
    assert all(row[2] for row in result if row[:2] in known_pairs)
    assert sum(unknown_pair_flags) <= 0.02 * len(unknown_pair_flags) + 5


@parametrize_job("vault_consistent_sample")
def test_sampled_users_keep_all_their_rows(runs, job):
    all_users = runs.sql("""SELECT hk_user_id,
                  (SELECT count(*) FROM wh_l_user_group_activity WHERE hk_user_id = u.hk_user_id),
                  (SELECT count(*) FROM wh_s_auth_history WHERE hk_l_user_group_activity IN (
                       SELECT hk_l_user_group_activity FROM wh_l_user_group_activity
                       WHERE hk_user_id = u.hk_user_id))
           FROM (SELECT DISTINCT hk_user_id FROM wh_h_users) u""")
    sampled_users = bag(runs.result(job))

    assert sampled_users <= bag(all_users)
    assert abs(sampled_users.total() - 0.1 * len(all_users)) <= 1.5 * math.sqrt(
        len(all_users)
    )


@parametrize_job("membership_components")
def test_components_match_breadth_first_search(runs, job):
    neighbours = defaultdict(set)
    for user, group in runs.sql(MEMBERSHIPS_SQL):
        neighbours["user", user].add(("group", group))
        neighbours["group", group].add(("user", user))
    expected, unvisited = [], set(neighbours)
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = set().union(*(neighbours[node] for node in frontier)) - component
        unvisited -= component
        users = [node_id for node_type, node_id in component if node_type == "user"]
        summary = min(users), len(users), len(component) - len(users)
        expected += [(user, *summary) for user in users]

    assert bag(runs.result(job)) == bag(expected)


@parametrize_job("membership_core")
def test_core_matches_brute_force_pruning(runs, job):
    edges, previous_edges = runs.sql(MEMBERSHIPS_SQL), None
    while edges != previous_edges:
        user_degrees, group_degrees = Counter(user for user, _ in edges), Counter(
            group for _, group in edges
        )
        edges, previous_edges = [
            (u, g) for u, g in edges if user_degrees[u] >= 4 and group_degrees[g] >= 10
        ], edges

    expected = [("user", *node) for node in user_degrees.items()]
    expected += [("group", *node) for node in group_degrees.items()]
    assert bag(runs.result(job)) == bag(expected)


@parametrize_job("inviter_pagerank")
def test_pagerank_matches_power_iteration(runs, job):
    edges = runs.sql(INVITATIONS_SQL)
    out_degrees = Counter(source for source, _ in edges)
    nodes = {node for edge in edges for node in edge}
    scores = {node: 1 / len(nodes) for node in nodes}
    for _ in range(20):
        dangling_mass = sum(
            score for node, score in scores.items() if not out_degrees[node]
        )
        next_scores = {
            node: (0.15 + 0.85 * dangling_mass) / len(nodes) for node in nodes
        }
        for source, target in edges:
            next_scores[target] += 0.85 * scores[source] / out_degrees[source]
        scores = next_scores

    assert dict(collect_tuples(runs.result(job))) == pytest.approx(scores, rel=1e-9)


@parametrize_job("user_communities")
def test_communities_partition_the_graph_with_high_modularity(runs, job):
    edges = {frozenset(edge) for edge in runs.sql(INVITATIONS_SQL)}
    degrees = Counter(node for edge in edges for node in edge)
    result_df = runs.result(job)
    labels = dict(collect_tuples(result_df, ["user_id", "community_id"]))
    sizes = Counter(labels.values())

    assert bag(result_df) == bag(
        (n, labels[n], sizes[labels[n]], degrees[n]) for n in degrees
    )
    assert all(
        labels[community_id] == community_id <= user
        for user, community_id in labels.items()
    )
    if len(edges) >= 5_000:
        internal_edge_count = sum(labels[a] == labels[b] for a, b in edges)
        volumes = Counter(labels[node] for edge in edges for node in edge)
        expected_fraction = sum(
            (volume / (2 * len(edges))) ** 2 for volume in volumes.values()
        )
        assert internal_edge_count / len(edges) - expected_fraction >= 0.25
