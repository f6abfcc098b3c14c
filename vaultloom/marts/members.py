"""Membership reports: current members, membership duration and messages from non-members."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, product

from vaultloom.functions.literals import time_literal
from vaultloom.network.membership import (
    IS_JOIN,
    IS_MEMBER,
    MEMBERSHIP_KEY,
    last_join_and_leave,
    membership_events,
    membership_periods,
)
from vaultloom.network.profiles import current_groups, current_users
from vaultloom.operators.frames import union_all
from vaultloom.operators.skew import skew_join
from vaultloom.operators.timeline import Timeline, bool_or, last_non_null

_JOIN, _LEAVE, _MESSAGE = range(3)


def roster(
    log: DataFrame, user_versions: DataFrame, group_versions: DataFrame
) -> DataFrame:
    """Return current members with the latest user and group attributes, excluding deleted users."""
    members = last_join_and_leave(log).where(IS_MEMBER)
    users = current_users(user_versions.drop("age"))
    users = users.select("user_id", "chat_name", "country", "is_deleted")
    groups = current_groups(group_versions).select("group_id", "group_name", "admin_id")
    non_deleted = skew_join(members, users, ["user_id"], probe=log).where(
        "is_deleted IS NOT TRUE"
    )
    return skew_join(non_deleted, groups, ["group_id"], probe=log).selectExpr(
        *MEMBERSHIP_KEY,
        "last_joined_at",
        "chat_name",
        "country",
        "group_name",
        "admin_id <=> user_id AS is_admin",
    )


def messages_outside_membership(log: DataFrame, dialogs: DataFrame) -> DataFrame:
    """Return group messages sent outside the sender's membership periods, with the reason.

    Joins, leaves and messages are merged into one timeline per group-user pair, with timestamp
    ties broken in that order. The timeline is then filtered to leaves that end a membership period
    and messages outside any period.
    """
    events = membership_events(log).selectExpr(
        *MEMBERSHIP_KEY, "datetime AS time", f"IF({IS_JOIN}, {_JOIN}, {_LEAVE}) AS kind"
    )
    messages = dialogs.selectExpr(
        "group_id",
        "sender_id AS user_id",
        "sent_at AS time",
        f"{_MESSAGE} AS kind",
        "message_id",
    )
    timeline = (
        Timeline.of(
            union_all([events, messages.dropna()]),
            MEMBERSHIP_KEY,
            ["time", "kind"],
            distinct=True,
        )
        .scan(
            last_move=last_non_null(f"nullif(kind, {_MESSAGE})"),
            joined=bool_or(f"kind = {_JOIN}"),
        )
        .where(f"kind = IF(last_move = {_JOIN}, {_LEAVE}, {_MESSAGE})")
        .scan(last_left_at=last_non_null(f"IF(kind = {_LEAVE}, time, NULL)"))
        .where(f"kind = {_MESSAGE}")
    )
    return timeline.rows.selectExpr(
        "message_id",
        "group_id",
        "user_id AS sender_id",
        "time AS sent_at",
        """CASE WHEN last_left_at IS NOT NULL THEN 'after_leave'
                WHEN joined THEN 'before_join' ELSE 'never_member' END AS reason""",
        "last_left_at",
    )


def survival(log: DataFrame, observed_until: datetime) -> DataFrame:
    """Compute Kaplan-Meier curves for invited and uninvited memberships, in whole days.

    Memberships still open at `observed_until` are right-censored at that time.
    """
    cutoff = time_literal(observed_until)
    durations = (
        membership_periods(log.where(f"datetime < {cutoff}"))
        .groupBy(
            expr("invited_by IS NOT NULL AS invited"),
            expr(
                f"extract(DAY FROM coalesce(left_at, {cutoff}) - joined_at) AS stay_days"
            ),
        )
        .agg(expr("count(*) AS stays"), expr("count(left_at) AS leaves"))
    )
    # In both windows, each partition has only one row per duration in days.
    window = Window.partitionBy("invited")
    at_risk = F.sum("stays").over(window.orderBy(desc("stay_days")))
    survival_prob = product(expr("1 - leaves / at_risk")).over(
        window.orderBy("stay_days")
    )
    return (
        durations.select("invited", "stay_days", at_risk.alias("at_risk"), "leaves")
        .where("leaves > 0")
        .withColumn("survival", survival_prob)
    )
