"""Invitations modeled as a three-way link, a user graph and per-group invitation chains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from vaultloom.graph.forest import roots_and_depths
from vaultloom.network.membership import IS_JOIN, MEMBERSHIP_KEY, dated_events
from vaultloom.network.schema import COMPACT_VAULT, INVITATIONS
from vaultloom.operators.skew import flag_matches, skew_join
from vaultloom.sources.scratch import Materialized
from vaultloom.vault.entities import with_hash_keys


def invitations(log: DataFrame) -> DataFrame:
    """Return 'add' events with both user ids as (group_id, inviter_id, invitee_id, datetime)."""
    invites = log.where(
        "event = 'add' AND user_id IS NOT NULL AND user_id_from IS NOT NULL"
    )
    return invites.selectExpr(
        "group_id", "user_id_from AS inviter_id", "user_id AS invitee_id", "datetime"
    )


def non_self_invitations(log: DataFrame) -> DataFrame:
    """Return `invitations`, excluding self-invitations."""
    return invitations(log).where("inviter_id <> invitee_id")


def invitation_link(log: DataFrame) -> DataFrame:
    """Build one hash-keyed row per (group, inviter, invitee), flagging inviters in the user hub."""
    invites = invitations(log)
    first_invites = invites.groupBy(*INVITATIONS.source_columns).agg(
        expr("min(datetime) AS first_invited_at")
    )
    users = log.selectExpr("user_id AS inviter_id")
    flagged = flag_matches(
        first_invites, users, ["inviter_id"], "inviter_in_hub", probe=invites
    )
    keyed = with_hash_keys(COMPACT_VAULT, INVITATIONS, flagged)
    return keyed.select(INVITATIONS.key, *first_invites.columns, "inviter_in_hub")


def invitation_chains(log: DataFrame) -> DataFrame:
    """Return each member's parent, root and depth in their group's invitation forest.

    A member's parent is the inviter on their first join (ties go to the smallest id), provided
    that the inviter joined the group strictly earlier. This prevents cycles.
    """
    join_events = dated_events(log).where(IS_JOIN)
    first_join_sql = "min(struct(datetime, user_id_from IS NULL, user_id_from))"
    first_joins = join_events.groupBy(*MEMBERSHIP_KEY).agg(
        expr(f"{first_join_sql}.datetime AS entered_at"),
        # Uninvited members use their own id as the join key to avoid null-key skew.
        # A self-match is never strictly earlier, so it yields no parent.
        expr(f"coalesce({first_join_sql}.user_id_from, user_id) AS inviter_id"),
    )
    members = Materialized(first_joins).rows
    inviters = members.selectExpr(
        "group_id", "user_id AS inviter_id", "entered_at AS inviter_at"
    )
    parents = skew_join(members, inviters, ["group_id", "inviter_id"]).selectExpr(
        "group_id",
        "user_id AS node",
        "IF(inviter_at < entered_at, inviter_id, NULL) AS parent",
    )
    return roots_and_depths(parents, ["group_id"]).selectExpr(
        "group_id", "node AS user_id", "parent AS parent_id", "root AS root_id", "depth"
    )
