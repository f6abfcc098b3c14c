"""Table load jobs: full refresh, incremental load, failure recovery and upsert."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from vaultloom.concurrency import run_concurrently
from vaultloom.network import readers
from vaultloom.network.feed import LOAD_INTERVAL, batch_numbers
from vaultloom.network.inputs import read_inherited_vault, read
from vaultloom.network.membership import registrations
from vaultloom.network.profiles import UserDirectory
from vaultloom.network.schema import (
    ACTIVITY,
    ACTIVITY_VAULT,
    GROUP_LOG,
    GROUPS,
    HISTORY,
    MESSAGE_VAULT,
)
from vaultloom.operators.frames import union_with_label
from vaultloom.operators.slices import split_by_range
from vaultloom.plans.common import DEFAULT_LOAD_STAMP, create_workspace
from vaultloom.vault import hubs
from vaultloom.vault.audit import verify_integrity
from vaultloom.vault.batches import BatchLoader
from vaultloom.vault.entities import build_hub_rows
from vaultloom.vault.model import Entity, Hub, LoadStamp, VaultModel
from vaultloom.vault.store import Vault

log = logging.getLogger(__name__)

_FEED_TAG = "feed:"


class _SimulatedLoadFailure(Exception):
    """Raised to deliberately interrupt a load and exercise recovery."""


def vault_full_refresh(
    spark: SparkSession, data_dir: str, run: LoadStamp = DEFAULT_LOAD_STAMP
) -> DataFrame:
    """Rebuild the hubs, link and satellite from the log and return all rows with business keys.

    Events missing a user or a created group are quarantined, whereas a warehouse with `NOT NULL`
    key constraints would fail the load.
    """
    events = read(spark, data_dir, "group_log")
    vault = Vault(create_workspace("vault", events), ACTIVITY_VAULT)
    vault.refresh(events, run)
    return readers.union_vault_tables(vault.contents())


def vault_incremental_load(
    spark: SparkSession, data_dir: str, run: LoadStamp = DEFAULT_LOAD_STAMP
) -> DataFrame:
    """Load feed batches into a vault built from the log and return the rows each batch inserted.

    The last batch is replayed to simulate at-least-once delivery; the replay must insert no rows.
    """
    feed = read(spark, data_dir, "group_log_feed")
    loader = _loader_after_refresh(spark, data_dir, run)
    batches = batch_numbers(feed)
    for load_index, batch_no in enumerate([*batches, *batches[-1:]], start=1):
        load_stamp = LoadStamp(
            run.load_dt + load_index * LOAD_INTERVAL, f"{_FEED_TAG}{batch_no}"
        )
        loader.load(
            GROUP_LOG.validate(feed.where(f"batch_no = {batch_no}")),
            batch_no,
            load_stamp,
        )
    contents = loader.vault.contents()
    feed_filter = f"load_src LIKE '{_FEED_TAG}%'"
    affected = contents.around(
        HISTORY, contents[HISTORY].where(feed_filter), also=feed_filter
    )
    inserted = readers.union_vault_tables(affected).where(feed_filter)
    batch_no_expr = f"int(substr(load_src, {len(_FEED_TAG) + 1})) AS batch_no"
    return inserted.selectExpr("table_name", *readers.EVENT_COLUMNS, batch_no_expr)


def vault_restart_after_stop(
    spark: SparkSession, data_dir: str, run: LoadStamp = DEFAULT_LOAD_STAMP
) -> DataFrame:
    """Fail a feed load between the link and satellite writes, retry it, and verify vault integrity.

    Returns the history row count for each user-group pair in the link.
    """

    def fail_after_link(written_entity: Entity) -> None:
        if written_entity is ACTIVITY:
            raise _SimulatedLoadFailure

    feed = GROUP_LOG.validate(read(spark, data_dir, "group_log_feed"))
    load_stamp = LoadStamp(run.load_dt + LOAD_INTERVAL, run.load_src)
    initial_loader = _loader_after_refresh(spark, data_dir, run)
    try:
        initial_loader.load(feed, 1, load_stamp, fail_after_link)
    except _SimulatedLoadFailure:
        log.warning("the load stopped before its satellite and is run again")

    retry_loader = BatchLoader(Vault(initial_loader.vault.namespace, ACTIVITY_VAULT))
    retry_loader.load(feed, 1, load_stamp)
    contents = retry_loader.vault.contents()
    verify_integrity(contents)
    return readers.history_row_counts(contents)


def dialogs_vault_load(
    spark: SparkSession, data_dir: str, run: LoadStamp = DEFAULT_LOAD_STAMP
) -> DataFrame:
    """Load messages into a vault that shares the log's hubs and return row counts per message.

    Each message gets a hub row, links to its known senders and groups, and one satellite row per
    distinct text. It is `unresolved` if any of its rows references a missing sender or group.
    """
    events = read(spark, data_dir, "group_log")
    dialogs = read(spark, data_dir, "dialogs")
    namespace = create_workspace("vault", dialogs)
    Vault(namespace, VaultModel(GROUP_LOG, ACTIVITY_VAULT.hubs)).extend_hubs(
        events, run
    )
    message_vault = Vault(namespace, MESSAGE_VAULT)
    message_vault.extend(dialogs, run)
    return readers.message_summary(message_vault)


def hub_append_new_keys(
    spark: SparkSession, data_dir: str, run: LoadStamp = DEFAULT_LOAD_STAMP
) -> DataFrame:
    """Append the log's new users and groups to copies of the inherited hubs and return those rows."""
    events = read(spark, data_dir, "group_log")
    inherited = read_inherited_vault(spark, data_dir)
    namespace = create_workspace("vault", events)

    def append_new_keys(hub: Hub) -> DataFrame:
        table = namespace.store(hub.table, inherited[hub])
        hubs.append_missing_ids(
            table, hub, run.apply(build_hub_rows(ACTIVITY_VAULT, hub, events))
        )
        # Existing rows may share this run's load stamp but never a new key, so exclude them by key.
        existing_keys = inherited[hub].where(run.condition).select(hub.key).distinct()
        appended = (
            table.read().where(run.condition).join(existing_keys, hub.key, "anti")
        )
        return appended.withColumnsRenamed(
            {hub.business_key: "business_id", hub.key: "hash_key"}
        )

    appended_by_hub = run_concurrently(spark, ACTIVITY_VAULT.hubs, append_new_keys)
    return union_with_label(
        "table_name", {hub.table: df for hub, df in appended_by_hub.items()}
    ).select(
        "table_name",
        "business_id",
        "hash_key",
        "registration_dt",
        "load_dt",
        "load_src",
    )


def hub_groups_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed's create events into the log's group hub and return the action per group.

    An insert-only load keeps the first registration time it receives. The upsert updates that time
    when an earlier create event arrives late, so the result matches a full refresh.
    """
    events = read(spark, data_dir, "group_log")
    feed = read(spark, data_dir, "group_log_feed")
    initial_rows = build_hub_rows(ACTIVITY_VAULT, GROUPS, events).selectExpr(
        "*", "int(NULL) AS last_batch_no"
    )
    namespace = create_workspace("vault", events)
    table = hubs.create_upsert_hub(
        namespace, GROUPS, initial_rows.schema.toDDL(), "registration_dt"
    )
    table.add(initial_rows)
    batches = batch_numbers(feed)
    for batch_no in [*batches, *batches[-1:]]:
        created_groups = build_hub_rows(
            ACTIVITY_VAULT, GROUPS, feed.where(f"batch_no = {batch_no}")
        )
        table.add(created_groups.selectExpr("*", f"{batch_no} AS last_batch_no"))

    original_groups = registrations(events).selectExpr(
        "group_id", "true AS is_original"
    )
    action_expr = """CASE WHEN is_original IS NULL THEN 'inserted'
                     WHEN last_batch_no IS NULL THEN 'unchanged' ELSE 'updated' END AS action"""
    merged = table.read().join(original_groups, "group_id", "left")
    return merged.selectExpr(
        "group_id", "registration_dt", action_expr, "last_batch_no"
    )


def user_profile_upsert(
    spark: SparkSession, data_dir: str, loads: int = 3
) -> DataFrame:
    """Upsert user profile exports in batches, in arrival order, and return the current profiles.

    The latest export takes precedence. A late-arriving older export neither overwrites it nor
    restores a deleted user.
    """
    versions = read(spark, data_dir, "user_profiles")
    directory = UserDirectory(
        create_workspace("directory", versions), versions.schema.toDDL()
    )
    for batch in split_by_range(versions, "line_id", loads):
        directory.merge(batch)
    return directory.read()


def _loader_after_refresh(
    spark: SparkSession, data_dir: str, run: LoadStamp
) -> BatchLoader:
    events = read(spark, data_dir, "group_log")
    vault = Vault(create_workspace("vault", events), ACTIVITY_VAULT)
    vault.refresh(events, run)
    return BatchLoader(vault)
