"""Derive group membership periods from join and leave events, and detect invalid sequences.

Events for each (group, user) pair are ordered by time, with joins before leaves on ties. A join
starts a membership period unless one is already open, and a leave ends the open period, if any.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from vaultloom.network.schema import ACTIVITY_VAULT, GROUPS
from vaultloom.operators.frames import union_all
from vaultloom.operators.skew import skew_join
from vaultloom.operators.tasks import repartition_skew_aware, estimate_task_count
from vaultloom.operators.timeline import Timeline, lead, lag, running_sum
from vaultloom.vault.entities import build_hub_rows

MEMBERSHIP_KEY = ["group_id", "user_id"]
IS_JOIN = "event IN ('create', 'add')"
IS_LEAVE = "event = 'leave'"
IS_MEMBER = "coalesce(last_joined_at > last_left_at, last_joined_at IS NOT NULL)"


def dated_events(group_log: DataFrame) -> DataFrame:
    """Return events with a non-null user ID and timestamp."""
    return group_log.where("user_id IS NOT NULL AND datetime IS NOT NULL")


def membership_events(group_log: DataFrame) -> DataFrame:
    """Return join and leave events with a non-null user ID and timestamp."""
    return dated_events(group_log).where("event IN ('create', 'add', 'leave')")


def group_user_pairs(group_log: DataFrame) -> DataFrame:
    """Return the distinct (group, user) pairs that appear in any event."""
    pairs = group_log.where("user_id IS NOT NULL").select(*MEMBERSHIP_KEY)
    return union_all(
        part.distinct()
        for part in repartition_skew_aware(
            pairs, MEMBERSHIP_KEY, estimate_task_count(group_log, 0.5)
        )
    )


def registrations(group_log: DataFrame) -> DataFrame:
    """Return each created group with its earliest 'create' timestamp as `registration_dt`."""
    return build_hub_rows(ACTIVITY_VAULT, GROUPS, group_log).drop(GROUPS.key)


def first_adds(group_log: DataFrame) -> DataFrame:
    """Return the earliest 'add' timestamp per (group, user) pair as `joined_at`."""
    add_events = dated_events(group_log).where("event = 'add'")
    return add_events.groupBy(*MEMBERSHIP_KEY).agg(expr("min(datetime) AS joined_at"))


def first_membership_periods(group_log: DataFrame) -> DataFrame:
    """Return `joined_at`, `invited` and the next `left_at` for each pair's earliest 'add'."""
    events = dated_events(group_log).where("event IN ('add', 'leave')")
    flagged_events = events.selectExpr(
        *MEMBERSHIP_KEY,
        "datetime",
        f"{IS_LEAVE} AS is_leave",
        "event = 'add' AND user_id_from IS NOT NULL AS is_invitation",
    )
    return (
        Timeline.of(
            flagged_events, MEMBERSHIP_KEY, ["datetime", "is_leave"], distinct=True
        )
        .scan(adds=running_sum("int(NOT is_leave)"))
        .where("adds > 0")
        .per_key(
            expr("min(datetime) AS joined_at"),
            expr("min(datetime) <=> min(IF(is_invitation, datetime, NULL)) AS invited"),
            expr("min(IF(is_leave, datetime, NULL)) AS left_at"),
        )
    )


def last_join_and_leave(group_log: DataFrame) -> DataFrame:
    """Return `last_joined_at` and `last_left_at` per pair, the columns `IS_MEMBER` requires."""
    return (
        membership_events(group_log)
        .groupBy(*MEMBERSHIP_KEY)
        .agg(
            expr(f"max(IF({IS_JOIN}, datetime, NULL)) AS last_joined_at"),
            expr(f"max(IF({IS_LEAVE}, datetime, NULL)) AS last_left_at"),
        )
    )


def transitions(group_log: DataFrame) -> Timeline:
    """Return the alternating events that start and end membership periods, flagged by `is_leave`.

    If a pair has several joins at the same time, the one with the lowest inviter ID is kept.
    """
    events = membership_events(group_log).selectExpr(
        *MEMBERSHIP_KEY, "datetime", f"{IS_LEAVE} AS is_leave", "user_id_from"
    )
    order_by = ["datetime", "is_leave", "user_id_from IS NULL", "user_id_from"]
    return (
        Timeline.of(events, MEMBERSHIP_KEY, order_by, distinct=True)
        .scan(was_out=lag("is_leave"))
        .where("is_leave <> coalesce(was_out, true)")
    )


def membership_periods(group_log: DataFrame) -> DataFrame:
    """Return one row per membership period. `left_at` is null for open periods."""
    numbered = transitions(group_log).scan(
        stay_no=running_sum("int(NOT is_leave)"), left_at=lead("datetime")
    )
    return numbered.where("NOT is_leave").rows.selectExpr(
        *MEMBERSHIP_KEY,
        "int(stay_no) AS stay_no",
        "datetime AS joined_at",
        "left_at",
        "user_id_from AS invited_by",
    )


def find_sequence_violations(group_log: DataFrame) -> DataFrame:
    """Find events before group registration, leaves without a join, and consecutive joins."""
    events = membership_events(group_log).select(*MEMBERSHIP_KEY, "event", "datetime")
    order_by = [
        "datetime",
        "CASE event WHEN 'create' THEN 1 WHEN 'add' THEN 2 ELSE 3 END",
    ]
    ordered = Timeline.of(events, MEMBERSHIP_KEY, order_by, distinct=True).scan(
        was_in=lag(IS_JOIN)
    )
    problem_expr = f"""CASE WHEN datetime < registration_dt THEN 'before_registration'
                       WHEN {IS_LEAVE} AND was_in IS NOT TRUE THEN 'leave_without_join'
                       WHEN {IS_JOIN} AND was_in THEN 'repeated_join' END AS problem"""
    return (
        skew_join(ordered.rows, registrations(group_log), ["group_id"], probe=events)
        .selectExpr(*events.columns, problem_expr)
        .where("problem IS NOT NULL")
    )
