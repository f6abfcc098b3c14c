"""Data mart jobs for reporting on groups, users and memberships."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from vaultloom.marts import groups, members, users
from vaultloom.marts.star import Dimension, Star
from vaultloom.network.inputs import read_inherited_vault, read
from vaultloom.network.profiles import group_history, user_history
from vaultloom.network.readers import EVENT_COLUMNS
from vaultloom.network.schema import HISTORY
from vaultloom.plans.common import create_workspace


def mart_group_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each created group's conversion rate: the share of added users who posted in it."""
    return groups.conversion(
        read(spark, data_dir, "group_log"), read(spark, data_dir, "dialogs")
    )


def mart_member_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each group's current members with the latest user and group attributes."""
    group_log = read(spark, data_dir, "group_log")
    roster = members.roster(
        group_log,
        read(spark, data_dir, "user_profiles"),
        read(spark, data_dir, "group_profiles"),
    )
    return create_workspace("marts", group_log).store("member_roster", roster).read()


def mart_group_daily_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily joins, leaves and the running member count for each group."""
    return groups.daily_members(read(spark, data_dir, "group_log"))


def mart_activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and users by group and month, with subtotals and a grand total."""
    return groups.activity_rollup(read(spark, data_dir, "group_log"))


def mart_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, weekly and monthly active users across group events and messages."""
    return users.active_users(
        read(spark, data_dir, "group_log"), read(spark, data_dir, "dialogs")
    )


def mart_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the retention rate by month for each monthly cohort of new users."""
    return users.cohort_retention(read(spark, data_dir, "group_log"))


def mart_top_inviters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group's top three inviters by number of invitees."""
    return groups.top_inviters(read(spark, data_dir, "group_log"))


def mart_joins_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly group joins by the user's country as of the join time."""
    group_log = read(spark, data_dir, "group_log")
    return users.joins_by_country(group_log, read(spark, data_dir, "user_profiles"))


def mart_messages_outside_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find group messages whose sender was not a member when the message was sent."""
    group_log = read(spark, data_dir, "group_log")
    return members.messages_outside_membership(
        group_log, read(spark, data_dir, "dialogs")
    )


def mart_group_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact audience overlap for each pair of groups sharing at least ten users."""
    return groups.audience_overlap(read(spark, data_dir, "group_log"))


def mart_membership_survival(
    spark: SparkSession, data_dir: str, observed_until: datetime = datetime(2024, 6, 1)
) -> DataFrame:
    """Compute survival curves for invited and uninvited memberships.

    Ongoing memberships are included as right-censored observations, which a simple average of
    completed membership durations would omit.
    """
    return members.survival(read(spark, data_dir, "group_log"), observed_until)


def mart_join_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts in which ten or more users joined a group within ten minutes."""
    return groups.join_bursts(read(spark, data_dir, "group_log"))


def mart_event_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the vault as a star schema and return events with their point-in-time attributes."""
    vault = read_inherited_vault(spark, data_dir)
    events = vault.facts(HISTORY).select(*EVENT_COLUMNS)
    dimensions = [
        Dimension(
            "user", "user_id", user_history(read(spark, data_dir, "user_profiles"))
        ),
        Dimension(
            "group", "group_id", group_history(read(spark, data_dir, "group_profiles"))
        ),
    ]
    namespace = create_workspace("marts", vault[HISTORY])
    star = Star.publish(namespace, "events", events, "event_dt", dimensions)
    return star.flattened(["country", "age", "admin_id", "is_private"])
