"""Queries that expose the network's vault tables as users, groups and messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from vaultloom.network.membership import MEMBERSHIP_KEY
from vaultloom.network.schema import (
    ACTIVITY,
    GROUPS,
    HISTORY,
    MESSAGE_GROUPS,
    MESSAGE_SENDERS,
    MESSAGE_TEXTS,
    MESSAGES,
    USERS,
)
from vaultloom.operators.frames import union_with_label, union_all
from vaultloom.operators.segments import split_by_segments
from vaultloom.operators.skew import HotKeys, skew_join
from vaultloom.operators.timeline import Timeline, nulls_last, lag, row_number
from vaultloom.sources.scratch import materialize_if_large
from vaultloom.sources.tables import Table
from vaultloom.vault.contents import VaultContents
from vaultloom.vault.entities import with_hash_keys
from vaultloom.vault.model import LOAD_COLUMNS
from vaultloom.vault.store import Vault

EVENT_COLUMNS = [*MEMBERSHIP_KEY, *HISTORY.payload]


def union_vault_tables(vault: VaultContents) -> DataFrame:
    """Union the four vault tables into one schema, replacing hash keys with business keys.

    A group's registration time is returned as `event_dt`.
    """
    links = materialize_if_large(vault.decode(ACTIVITY))
    pairs = (
        links.select(ACTIVITY.key, *MEMBERSHIP_KEY, "known_since")
        if vault.sound
        else None
    )
    tables = {
        USERS.table: vault[USERS],
        GROUPS.table: vault[GROUPS].withColumnRenamed("registration_dt", "event_dt"),
        ACTIVITY.table: links,
        HISTORY.table: vault.decode(HISTORY, pairs),
    }
    return union_with_label("table_name", tables).select(
        "table_name", *EVENT_COLUMNS, *LOAD_COLUMNS
    )


def events_with_registration(vault: VaultContents) -> DataFrame:
    """Return stored events joined with their group's registration time."""
    groups = vault[GROUPS].select(GROUPS.key, "group_id", "registration_dt")
    users = vault[USERS].select(USERS.key, "user_id")
    links = vault[ACTIVITY].select(ACTIVITY.key, *ACTIVITY.role_keys)
    pairs = skew_join(
        skew_join(links, users, [USERS.key], "inner"),
        groups,
        [GROUPS.key],
        "inner",
        links,
    )
    return skew_join(vault[HISTORY], pairs, [HISTORY.key], "inner").select(
        *EVENT_COLUMNS, "registration_dt"
    )


def events_by_status(vault: Vault) -> DataFrame:
    """Return all ingested events with a `status` of 'loaded' or their quarantine reason."""
    loaded = (
        vault.contents()
        .decode(HISTORY)
        .selectExpr(*EVENT_COLUMNS, "'loaded' AS status")
    )
    quarantined = vault.quarantine.read().withColumnRenamed("datetime", "event_dt")
    return loaded.union(quarantined.select(*EVENT_COLUMNS, "reason"))


def history_row_counts(vault: VaultContents) -> DataFrame:
    """Return the (group, user) pair and satellite row count for each link row."""
    row_counts = (
        vault[HISTORY].groupBy(HISTORY.key).agg(expr("count(*) AS history_rows"))
    )
    pairs = vault.decode(ACTIVITY).join(row_counts, HISTORY.key, "left")
    return pairs.selectExpr(
        *MEMBERSHIP_KEY, "coalesce(history_rows, 0) AS history_rows"
    )


def event_history(vault: VaultContents) -> DataFrame:
    """Return distinct events per (group, user) with a sequence number and the previous event."""
    events = materialize_if_large(vault.decode(HISTORY).select(*EVENT_COLUMNS))
    order_by = nulls_last("event_dt", "event", "user_id_from")
    numbered = Timeline.of(events, MEMBERSHIP_KEY, order_by, distinct=True).scan(
        seq=row_number(), previous_event=lag("event"), previous_event_dt=lag("event_dt")
    )
    return numbered.rows.selectExpr(
        *MEMBERSHIP_KEY,
        "int(seq) AS seq",
        *HISTORY.payload,
        "previous_event",
        "previous_event_dt",
    )


def message_summary(vault: Vault) -> DataFrame:
    """Return link and satellite row counts per message, flagging those with quarantined rows."""
    contents, key = vault.contents(), MESSAGES.key
    quarantined = vault.quarantine.read().select("message_id").dropna()
    labeled_rows = union_with_label(
        "part",
        {
            "hub": contents[MESSAGES].select(key, "message_id"),
            "sender": contents[MESSAGE_SENDERS].select(key),
            "group": contents[MESSAGE_GROUPS].select(key),
            "text": contents[MESSAGE_TEXTS].select(key),
            "held": with_hash_keys(vault.model, MESSAGES, quarantined).select(key),
        },
    )
    summary = labeled_rows.groupBy(key).agg(
        expr("max(message_id) AS message_id"),
        expr("count_if(part = 'sender') AS sender_links"),
        expr("count_if(part = 'group') AS group_links"),
        expr("count_if(part = 'text') AS satellite_rows"),
        expr("any(part = 'held') AS unresolved"),
    )
    return summary.drop(key)


def groups_per_user(users: Table, links: Table) -> DataFrame:
    """Return the linked group count and first link load time for each distinct user hub row.

    Both tables are segmented by the user key, so only skewed segments are shuffled.
    """
    results = []
    for is_skewed, (hub_df, link_df) in enumerate(split_by_segments(users, links)):
        hub_df = hub_df.select(USERS.key, "user_id")
        link_stats = link_df.groupBy(USERS.key).agg(
            expr(f"count(DISTINCT {GROUPS.key}) AS group_count"),
            expr("min(load_dt) AS first_linked_dt"),
        )
        hot_keys = (
            HotKeys.of(hub_df, [USERS.key]) if is_skewed else HotKeys((USERS.key,))
        )
        results.append(hot_keys.join(hub_df.distinct(), link_stats))
    return union_all(results).fillna({"group_count": 0})
