"""Streaming jobs that replay the tables in a data directory as successive deliveries.

Each stream is stopped after every delivery and restarted from its checkpoint for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vaultloom.concurrency import side_by_side
from vaultloom.network.inputs import read
from vaultloom.network.readers import events_by_status
from vaultloom.network.schema import ACTIVITY_VAULT, GROUP_LOG_OBJECT
from vaultloom.operators.slices import split_unordered, split_by_range
from vaultloom.plans.common import (
    DEFAULT_LOAD_STAMP,
    create_object_store,
    create_workspace,
)
from vaultloom.sources.object_store import list_deliveries, fetch_objects, stream_object
from vaultloom.sources.scratch import new_folder
from vaultloom.streaming.cleansing import FeedDeduplicator, FeedValidator
from vaultloom.streaming.groups import GroupDirectory, MemberCounts
from vaultloom.streaming.joins import NewcomerMessages
from vaultloom.streaming.runner import (
    LandingZone,
    await_all,
    replay,
    create_available_now_config,
)
from vaultloom.streaming.sessions import Sessionizer
from vaultloom.streaming.vault import VaultFeed
from vaultloom.streaming.windows import WindowCounts
from vaultloom.vault.model import LoadStamp
from vaultloom.vault.store import Vault

DELIVERIES = 3


def stream_vault_load(
    spark: SparkSession, data_dir: str, run: LoadStamp = DEFAULT_LOAD_STAMP
) -> DataFrame:
    """Incrementally load each log delivery into a vault and return every event with its status.

    An event is either 'loaded' or quarantined as 'null_key' or 'missing_hub'. The latter applies
    until the event's group is created.
    """
    lines_df = read(spark, data_dir, "landing_lines")
    store_uri = create_object_store(lines_df)
    landing_dir = new_folder(spark, "landing")
    vault = Vault(create_workspace("vault", lines_df), ACTIVITY_VAULT)
    feed = VaultFeed(vault, lambda: run)
    stream_config = create_available_now_config(spark)
    for delivery in list_deliveries(spark, store_uri, GROUP_LOG_OBJECT):
        fetch_objects(spark, store_uri, [GROUP_LOG_OBJECT], landing_dir, delivery)
        await_all(
            feed.start(
                stream_object(spark, landing_dir, GROUP_LOG_OBJECT), stream_config
            )
        )
    return events_by_status(vault)


def stream_validate_feed(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Route feed rows to staging or rejects, and count both per landing hour."""
    feed_df = read(spark, data_dir, "group_log_feed")
    validator = FeedValidator(create_workspace("staging", feed_df))
    replay(split_unordered(feed_df, deliveries), validator.start)
    return validator.hourly_quality()


def stream_dedupe_events(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Deduplicate events that arrive up to a week late, keeping the first arrival.

    Rows whose event time is null, over a week before arrival or after arrival go to a side table.
    """
    feed_df = read(spark, data_dir, "group_log_feed")
    deduplicator = FeedDeduplicator(create_workspace("staging", feed_df))
    replay(split_by_range(feed_df, "landed_at", deliveries), deduplicator.start)
    return deduplicator.events.read()


def stream_window_counts(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Count events by type over one-hour windows that slide every 15 minutes.

    Events that arrive more than a day late, or have an event time after arrival, are excluded.
    """
    feed_df = read(spark, data_dir, "group_log_feed")
    window_counts = WindowCounts(create_workspace("marts", feed_df))
    replay(split_by_range(feed_df, "landed_at", deliveries), window_counts.start)
    return window_counts.counts.read()


def stream_user_sessions(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Sessionize each user's events with a 30-minute inactivity gap.

    An event may arrive up to a day late and still extend a session or merge two sessions.
    """
    feed_df = read(spark, data_dir, "group_log_feed")
    sessionizer = Sessionizer(create_workspace("marts", feed_df))
    replay(split_by_range(feed_df, "landed_at", deliveries), sessionizer.start)
    return sessionizer.read()


def stream_group_member_counts(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Maintain each group's member count from out-of-order join and leave events."""
    log_df = read(spark, data_dir, "group_log")
    member_counts = MemberCounts(create_workspace("marts", log_df))
    replay(split_unordered(log_df, deliveries), member_counts.start)
    return member_counts.read()


def stream_group_profile_upsert(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Upsert the latest profile for each group from exports that arrive out of order."""
    profiles_df = read(spark, data_dir, "group_profiles")
    directory = GroupDirectory(create_workspace("directory", profiles_df))
    replay(split_unordered(profiles_df, deliveries), directory.start)
    return directory.read()


def stream_messages_after_join(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Return messages sent within an hour of joining a group, regardless of arrival order."""
    log_df = read(spark, data_dir, "group_log")
    dialogs_df = read(spark, data_dir, "dialogs")
    event_zone = LandingZone(spark, log_df.schema)
    message_zone = LandingZone(spark, dialogs_df.schema)
    stream_join = NewcomerMessages(create_workspace("marts", log_df))
    stream_config = create_available_now_config(spark)
    for event_batch, message_batch in zip(
        split_unordered(log_df, deliveries), split_unordered(dialogs_df, deliveries)
    ):
        with side_by_side(spark) as submit:
            submit(event_zone.deliver, event_batch)
            submit(message_zone.deliver, message_batch)
        await_all(
            stream_join.start(event_zone.stream(), message_zone.stream(), stream_config)
        )
    return stream_join.matches.read()
