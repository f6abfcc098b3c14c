"""Reports with one row per group, or per group and period."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from vaultloom.functions.literals import interval_literal
from vaultloom.network.invitations import non_self_invitations
from vaultloom.network.membership import (
    MEMBERSHIP_KEY,
    group_user_pairs,
    first_adds,
    registrations,
    transitions,
)
from vaultloom.operators.frames import union_all
from vaultloom.operators.overlap import find_overlapping_sets, find_similar_sets
from vaultloom.operators.tasks import repartition_skew_aware, estimate_task_count
from vaultloom.operators.timeline import Timeline, running_sum


def conversion(log: DataFrame, dialogs: DataFrame) -> DataFrame:
    """Count added users and those who posted per created group, with the conversion rate."""
    added = log.where("event = 'add'").selectExpr(*MEMBERSHIP_KEY, "true AS added")
    senders = dialogs.selectExpr("group_id", "sender_id", "false")
    counts = (
        added.union(senders)
        .where("group_id IS NOT NULL AND user_id IS NOT NULL")
        .groupBy(*MEMBERSHIP_KEY)
        .agg(expr("any(added) AS was_added"), expr("any(NOT added) AS wrote"))
        .where("was_added")
        .groupBy("group_id")
        .agg(expr("count(*) AS added"), expr("count_if(wrote) AS writing"))
    )
    groups = registrations(log).join(counts, "group_id", "left")
    return groups.selectExpr(
        "group_id",
        "registration_dt",
        "coalesce(added, 0) AS added_users",
        "coalesce(writing, 0) AS writing_users",
        "writing / added AS conversion",
    )


def daily_members(log: DataFrame) -> DataFrame:
    """Count memberships started, memberships ended and end-of-day members per group and day."""
    changes = transitions(log).rows.selectExpr(
        "group_id", "to_date(datetime) AS event_date", "is_leave"
    )
    partitioned_dfs = repartition_skew_aware(
        changes, ["group_id"], estimate_task_count(log), probe=log
    )
    return union_all(map(_aggregate_daily_members, partitioned_dfs))


def _aggregate_daily_members(moves: DataFrame) -> DataFrame:
    """Compute daily counts and their running sum, reusing the input's partitioning by group."""
    daily_counts = moves.groupBy("group_id", "event_date").agg(
        expr("count_if(NOT is_leave) AS joins"), expr("count_if(is_leave) AS leaves")
    )
    # Each window partition has at most one row per calendar day, regardless of group size.
    window = "PARTITION BY group_id ORDER BY event_date"
    return daily_counts.selectExpr(
        "*", f"sum(joins - leaves) OVER ({window}) AS members"
    )


def activity_rollup(log: DataFrame) -> DataFrame:
    """Count distinct events and users by group and month, with subtotals and a grand total.

    All four grains are pre-aggregated per user, so the user count needs no COUNT(DISTINCT).
    """
    partitioned_dfs = repartition_skew_aware(
        log, ["user_id"], estimate_task_count(log, 2)
    )
    per_user = union_all(map(_rollup_per_user, partitioned_dfs))
    return (
        per_user.groupBy("level", "group_id", "month_start")
        .agg(
            expr("sum(events) AS event_count"),
            expr("sum(adds) AS add_count"),
            expr("sum(leaves) AS leave_count"),
            expr("count(user_id) AS user_count"),
        )
        .selectExpr(
            "array('group_month', 'group', 'month', 'total')[level] AS grain",
            "* EXCEPT (level)",
        )
    )


def _rollup_per_user(log: DataFrame) -> DataFrame:
    """Aggregate each user's event counts at all four grains.

    Unlike grouping sets, explode preserves the partitioning by user, which avoids a shuffle.
    """
    events = log.distinct().selectExpr(
        *MEMBERSHIP_KEY, "event", "trunc(to_date(datetime), 'month') AS month_start"
    )
    return (
        events.selectExpr("*", "explode(array(0, 1, 2, 3)) AS level")
        .groupBy(
            "user_id",
            "level",
            expr("IF(level IN (0, 1), group_id, NULL) AS group_id"),
            expr("IF(level IN (0, 2), month_start, NULL) AS month_start"),
        )
        .agg(
            expr("count(*) AS events"),
            expr("count_if(event = 'add') AS adds"),
            expr("count_if(event = 'leave') AS leaves"),
        )
    )


def top_inviters(log: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each group's `top_n` inviters by distinct invitees, with their share of its total."""
    invites = non_self_invitations(log).drop("datetime").distinct()
    # Spark applies the rank limit within each task before shuffling by group.
    rank_sql = (
        "row_number() OVER (PARTITION BY group_id ORDER BY invitees DESC, inviter_id)"
    )
    top_ranked = (
        invites.groupBy("group_id", "inviter_id")
        .agg(expr("count(*) AS invitees"))
        .selectExpr("*", f"{rank_sql} AS place")
        .where(f"place <= {top_n}")
    )
    totals = invites.groupBy("group_id").agg(
        expr("count(DISTINCT invitee_id) AS all_invitees")
    )
    return top_ranked.join(totals, "group_id").selectExpr(
        "group_id",
        "place",
        "inviter_id",
        "invitees",
        "invitees / all_invitees AS share",
    )


def join_bursts(
    log: DataFrame, window: timedelta = timedelta(minutes=10), min_joins: int = 10
) -> DataFrame:
    """Return each group's peak sliding window, if it has at least `min_joins` first-time joins.

    A join at time t falls in every window that starts in (t - window, t]. A running sum over these
    interval endpoints gives the count for every window without a self-join.
    """
    endpoints = first_adds(log).selectExpr(
        "group_id",
        f"stack(2, joined_at - {interval_literal(window)}, 1, joined_at, -1) AS (moment, change)",
    )
    deltas = endpoints.groupBy("group_id", "moment").agg(
        expr("sum(change) AS net"), expr("count_if(change < 0) AS entries")
    )
    window_counts = (
        Timeline.of(deltas, ["group_id"], ["moment"], probe=log)
        .scan(level=running_sum("net"))
        .where("entries > 0")
        .rows.selectExpr("group_id", "moment", "entries", "level - net AS joins")
    )
    return (
        window_counts.groupBy("group_id")
        .agg(
            expr("min(struct(-joins, moment)).moment AS burst_start"),
            expr("max(joins) AS peak_joins"),
            expr("sum(entries) AS total_joins"),
        )
        .where(f"peak_joins >= {min_joins}")
    )


def audience_overlap(log: DataFrame, min_shared: int = 10) -> DataFrame:
    """Find group pairs sharing at least `min_shared` users, with sizes and Jaccard similarity."""
    return find_overlapping_sets(group_user_pairs(log), min_shared).selectExpr(
        "set_a AS group_a",
        "set_b AS group_b",
        "shared AS shared_users",
        "size_a AS users_a",
        "size_b AS users_b",
        "shared / (size_a + size_b - shared) AS jaccard",
    )


def similar_audiences(
    log: DataFrame, min_similarity: float = 0.5, min_users: int = 5
) -> DataFrame:
    """Find group pairs with near-duplicate user sets, as candidates for a same-as link."""
    pairs = find_similar_sets(group_user_pairs(log), min_similarity, min_users)
    return pairs.selectExpr(
        "set_a AS group_a", "set_b AS group_b", "jaccard AS similarity"
    )
