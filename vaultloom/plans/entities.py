"""Jobs that build individual hubs, links and satellites from source data."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from vaultloom.functions.keys import portable_key, portable_key_as_bigint
from vaultloom.network import invitations, membership, profiles
from vaultloom.network.inputs import read_inherited_vault, read
from vaultloom.network.schema import ACTIVITY, COMPACT_VAULT, GROUPS, HISTORY, USERS
from vaultloom.plans.common import DEFAULT_LOAD_STAMP, create_workspace
from vaultloom.vault import entities, hubs, lookups
from vaultloom.vault.hubs import KeySource
from vaultloom.vault.model import LoadStamp
from vaultloom.vault.point_in_time import Pointer, build_pit_table

QUARTER_STARTS = tuple(datetime(2023 + q // 4, 1 + 3 * (q % 4), 1) for q in range(7))


def hub_users(
    spark: SparkSession, data_dir: str, run: LoadStamp = DEFAULT_LOAD_STAMP
) -> DataFrame:
    """Build the user hub, with one row per distinct `user_id` in the log."""
    return run.apply(
        entities.build_hub_rows(
            COMPACT_VAULT, USERS, read(spark, data_dir, "group_log")
        )
    )


def hub_groups(
    spark: SparkSession, data_dir: str, run: LoadStamp = DEFAULT_LOAD_STAMP
) -> DataFrame:
    """Build the group hub, using each group's earliest create event as its registration time.

    The event must match 'create' exactly, including case and whitespace.
    """
    return run.apply(
        entities.build_hub_rows(
            COMPACT_VAULT, GROUPS, read(spark, data_dir, "group_log")
        )
    )


def hub_groups_all_registrations(
    spark: SparkSession, data_dir: str, run: LoadStamp = DEFAULT_LOAD_STAMP
) -> DataFrame:
    """Return one hub row per group and distinct creation time, with the group's registration count.

    Loading these rows would violate the hub's primary key if a group has multiple registrations.
    """
    group_log = read(spark, data_dir, "group_log")
    return run.apply(hubs.build_hub_registrations(COMPACT_VAULT, GROUPS, group_log))


def hub_users_multi_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user hub from all sources, including inviters, recipients and admins."""
    sources_by_priority = [
        ("users", "user_profiles", ["user_id"], "exported_at"),
        ("group_log", "group_log", ["user_id", "user_id_from"], "datetime"),
        ("dialogs", "dialogs", ["sender_id", "recipient_id"], "sent_at"),
        ("groups", "group_profiles", ["admin_id"], "exported_at"),
    ]
    sources = [
        KeySource(name, read(spark, data_dir, dataset), key_columns, time_column)
        for name, dataset, key_columns, time_column in sources_by_priority
    ]
    return hubs.build_hub_from_sources(COMPACT_VAULT, USERS, sources)


def link_user_group(
    spark: SparkSession, data_dir: str, run: LoadStamp = DEFAULT_LOAD_STAMP
) -> DataFrame:
    """Build the activity link, with one row per user and created group that share an event.

    Leave events also produce link rows, so the link does not represent current membership.
    """
    group_log = read(spark, data_dir, "group_log")
    return run.apply(
        entities.build_link_rows(
            COMPACT_VAULT, ACTIVITY, _resolve_hub_keys(group_log, group_log)
        )
    )


def link_invitations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the (group, inviter, invitee) link, flagging inviters missing from the user hub."""
    return invitations.invitation_link(read(spark, data_dir, "group_log"))


def sat_auth_history(
    spark: SparkSession, data_dir: str, run: LoadStamp = DEFAULT_LOAD_STAMP
) -> DataFrame:
    """Build the satellite of deduplicated user events in created groups, keyed by link hash key."""
    group_log = read(spark, data_dir, "group_log")
    events = entities.build_satellite_rows(
        COMPACT_VAULT, HISTORY, _resolve_hub_keys(group_log.distinct(), group_log)
    )
    return run.apply(
        events.select(HISTORY.key, *membership.MEMBERSHIP_KEY, *HISTORY.payload)
    )


def sat_user_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write SCD Type 2 user profile history, with one row and validity range per change."""
    versions = read(spark, data_dir, "user_profiles")
    history = profiles.user_history(versions)
    return create_workspace("vault", versions).store("s_user_profile", history).read()


def sat_group_admin_effectivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effective periods of each admin-group pair and whether it appears in the log."""
    versions = read(spark, data_dir, "group_profiles")
    return profiles.admin_terms(versions, read(spark, data_dir, "group_log"))


def sat_membership_effectivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the membership periods of each user-group pair."""
    return membership.membership_periods(read(spark, data_dir, "group_log"))


def pit_user_quarterly(
    spark: SparkSession, data_dir: str, snapshots: Sequence[datetime] = QUARTER_STARTS
) -> DataFrame:
    """Write a point-in-time table of each user's profile version and latest event per snapshot.

    As-of reports can join on these pointers instead of scanning the history tables.
    """
    group_log = read(spark, data_dir, "group_log")
    versions = read(spark, data_dir, "user_profiles")
    pointers = {
        "profile_line_id": Pointer(versions, "exported_at", "line_id"),
        "last_event_dt": Pointer(group_log, "datetime", "datetime"),
    }
    pit_rows = build_pit_table(group_log.select("user_id"), snapshots, pointers)
    return create_workspace("vault", group_log).store("pit_users", pit_rows).read()


def vault_unresolved_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine distinct events missing a user or a created group, with a reason and row count."""
    group_log = read(spark, data_dir, "group_log")
    resolved = _resolve_hub_keys(
        entities.deduplicate_with_counts(COMPACT_VAULT, group_log), group_log
    )
    unresolved = entities.get_unresolved_rows(COMPACT_VAULT, resolved)
    return (
        create_workspace("vault", group_log)
        .store("group_log_unresolved", unresolved)
        .read()
    )


def join_hub_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add user and group hash keys from the inherited hubs to each log row (null if unmatched)."""
    group_log = read(spark, data_dir, "group_log")
    return lookups.with_hub_keys(
        group_log, read_inherited_vault(spark, data_dir), ACTIVITY
    )


def join_link_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up inherited hub and link keys for the log's user-group pairs (null if unmatched)."""
    group_log = read(spark, data_dir, "group_log")
    keys = lookups.lookup_link_keys(
        group_log, read_inherited_vault(spark, data_dir), ACTIVITY
    )
    return keys.select(*membership.MEMBERSHIP_KEY, *ACTIVITY.role_keys, ACTIVITY.key)


def hash_keys_portable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MD5 keys, reproducible in other systems, for the log's users, groups and pairs."""
    return (
        read(spark, data_dir, "group_log")
        .select("user_id", "group_id")
        .distinct()
        .withColumns(
            {"hk_user": portable_key("user_id"), "hk_group": portable_key("group_id")}
        )
        .withColumn("hk_link", portable_key("hk_user", "hk_group"))
        .withColumn("hk_link_bigint", portable_key_as_bigint("hk_link"))
    )


def _resolve_hub_keys(rows: DataFrame, group_log: DataFrame) -> DataFrame:
    return entities.resolve_hub_references(
        COMPACT_VAULT,
        rows,
        entities.build_source_hubs(COMPACT_VAULT, group_log),
        group_log,
    )
