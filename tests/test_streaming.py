"""Tests for streaming jobs that fail after writing a micro-batch but before checkpointing it."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests import golden
from tests.support import bag, list_data_files, create_df
from vaultloom.network.inputs import SCHEMAS
from vaultloom.network.schema import ACTIVITY_VAULT
from vaultloom.sources.object_store import fetch_objects, stream_object
from vaultloom.sources.tables import Namespace
from vaultloom.streaming.cleansing import FeedDeduplicator
from vaultloom.streaming.groups import GroupDirectory, MemberCounts
from vaultloom.streaming.joins import NewcomerMessages
from vaultloom.streaming.runner import (
    LandingZone,
    StreamConfig,
    await_all,
    create_available_now_config,
)
from vaultloom.streaming.sessions import Sessionizer
from vaultloom.streaming.vault import VaultFeed
from vaultloom.streaming.windows import WindowCounts
from vaultloom.vault.store import Vault

FEED_SCHEMA = SCHEMAS["group_log_feed"]
MINUTES_PER_DAY = 24 * 60


def timestamp_at(minutes: int) -> datetime:
    return datetime(2024, 3, 10, 1) + timedelta(minutes=minutes)


def make_feed_row(
    group_id: int, user_id: int, event_minute: int, arrival_minute: int
) -> tuple:
    return (
        group_id,
        user_id,
        None,
        "add",
        timestamp_at(event_minute),
        timestamp_at(arrival_minute),
        1,
    )


def run_with_crash_and_restart(
    spark, job, schema: str, deliveries: Sequence[list[tuple]]
) -> None:
    """Run a job on each delivery, forcing a crash and restart just after the second is written."""
    landing_zone = LandingZone(spark, schema)
    config = create_available_now_config(spark)
    original_absorb = job.absorb

    def write_then_fail(batch_df, batch_id):
        original_absorb(batch_df, batch_id)
        job.absorb = original_absorb
        raise InterruptedError("stopped by the test")

    for index, rows in enumerate(deliveries):
        landing_zone.deliver(create_df(spark, schema, rows))
        if index == 1:
            job.absorb = write_then_fail
            with pytest.raises(StreamingQueryException, match="stopped by the test"):
                await_all(job.start(landing_zone.stream(), config))
        await_all(job.start(landing_zone.stream(), config))


def test_vault_feed_writes_events_and_rejects_exactly_once(spark, namespace):
    vault = Vault(namespace, ACTIVITY_VAULT)
    feed = VaultFeed(vault)
    texts = [golden.LOG_CSV, golden.LATE_LOG_CSV + "\n"]
    deliveries = [
        [(line, n) for line in text.splitlines()] for n, text in enumerate(texts)
    ]

    run_with_crash_and_restart(spark, feed, "line string, delivery int", deliveries)

    assert vault.row_counts() == golden.LATE_VAULT_COUNTS
    assert bag(feed.loader.rejects.read(), ["delivery"]) == {(0,): 6, (1,): 1}


def test_running_stream_ingests_new_deliveries(spark, namespace, tmp_path):
    vault = Vault(namespace, ACTIVITY_VAULT)
    landing = str(tmp_path / "landing")
    feed = VaultFeed(vault)
    lines_df = stream_object(spark, landing, "group_log.csv", max_bytes=100)
    (query,) = feed.start(
        lines_df, StreamConfig(str(tmp_path / "progress"), timedelta(seconds=1))
    )

    try:
        for delivery, text in enumerate([golden.LOG_CSV, golden.LATE_LOG_CSV], start=1):
            store = golden.deliver(tmp_path / "store", delivery, text)
            fetch_objects(spark, store, ["group_log.csv"], landing, delivery)
            query.processAllAvailable()
    finally:
        query.stop()

    assert vault.row_counts() == golden.LATE_VAULT_COUNTS
    assert bag(feed.loader.rejects.read(), ["delivery"]) == {(1,): 6}


def test_deduplicator_keeps_first_arrival_and_quarantines_late_and_future_events(
    spark, namespace
):
    deduplicator = FeedDeduplicator(namespace)
    on_time_rows = [
        make_feed_row(1, 1, 0, 15),
        make_feed_row(1, 2, 0, 7 * MINUTES_PER_DAY),
    ]
    out_of_range_rows = [
        make_feed_row(1, 3, -1, 7 * MINUTES_PER_DAY),
        make_feed_row(1, 4, 8 * MINUTES_PER_DAY, 7 * MINUTES_PER_DAY),
    ]
    deliveries = [
        on_time_rows[:1],
        [
            make_feed_row(1, 1, 0, 7 * MINUTES_PER_DAY),
            on_time_rows[1],
            *out_of_range_rows,
        ],
    ]

    run_with_crash_and_restart(spark, deduplicator, FEED_SCHEMA, deliveries)

    assert bag(deduplicator.events.read()) == bag(row[:6] for row in on_time_rows)
    assert bag(deduplicator.untimely.read()) == bag(out_of_range_rows)


def test_future_timestamp_does_not_close_windows_early(spark, namespace):
    window_counts = WindowCounts(namespace)
    deliveries = [
        [make_feed_row(1, 1, 60, 75), make_feed_row(1, 2, 900 * MINUTES_PER_DAY, 75)],
        [make_feed_row(1, 3, 74, MINUTES_PER_DAY)],
    ]

    run_with_crash_and_restart(spark, window_counts, FEED_SCHEMA, deliveries)

    assert bag(window_counts.counts.read()) == bag(
        (timestamp_at(start), "add", 2) for start in (15, 30, 45, 60)
    )


def test_late_event_merges_two_sessions(spark, namespace):
    sessionizer = Sessionizer(namespace)
    deliveries = [
        [
            make_feed_row(1, 1, 0, 100),
            make_feed_row(2, 1, 60, 100),
            make_feed_row(1, 1, 91, 100),
        ],
        [
            make_feed_row(2, 1, 30, MINUTES_PER_DAY),
            make_feed_row(1, 2, 3 * MINUTES_PER_DAY, 3 * MINUTES_PER_DAY),
        ],
        [make_feed_row(1, 2, 3 * MINUTES_PER_DAY, 4 * MINUTES_PER_DAY)],
    ]

    run_with_crash_and_restart(spark, sessionizer, FEED_SCHEMA, deliveries)

    assert bag(sessionizer.read()) == bag(
        [
            (1, timestamp_at(0), timestamp_at(60), 3, 2),
            (1, timestamp_at(91), timestamp_at(91), 1, 1),
            (
                2,
                timestamp_at(3 * MINUTES_PER_DAY),
                timestamp_at(3 * MINUTES_PER_DAY),
                2,
                1,
            ),
        ]
    )


def test_out_of_order_event_does_not_overwrite_newer_state(spark, namespace):
    member_counts = MemberCounts(namespace)
    deliveries = [
        [
            (1, 1, None, "leave", timestamp_at(5)),
            (1, 2, None, "add", timestamp_at(5)),
            (1, 3, None, "add", timestamp_at(5)),
        ],
        [
            (1, 1, None, "add", timestamp_at(5)),
            (1, 2, None, "leave", timestamp_at(4)),
            (1, 3, None, "leave", timestamp_at(6)),
        ],
    ]

    run_with_crash_and_restart(spark, member_counts, SCHEMAS["group_log"], deliveries)

    assert bag(member_counts.read()) == bag([(1, 1, 2, timestamp_at(6))])


def test_stale_version_is_counted_once_and_does_not_overwrite_latest(spark, namespace):
    directory = GroupDirectory(namespace)
    deliveries = [
        [(1, 7, timestamp_at(9), 3, None, True)],
        [(2, 7, timestamp_at(0), 4, "old", False)],
    ]

    run_with_crash_and_restart(spark, directory, SCHEMAS["group_profiles"], deliveries)

    assert bag(directory.read()) == bag([(7, timestamp_at(9), 3, None, True, 2)])


def test_message_matches_late_join_event_despite_clock_skew(spark, namespace):
    newcomers = NewcomerMessages(namespace)
    config = create_available_now_config(spark)
    log_zone = LandingZone(spark, SCHEMAS["group_log"])
    dialogs_zone = LandingZone(spark, SCHEMAS["dialogs"])
    all_messages = [
        (n, timestamp_at(minutes), 1, None, 1, "")
        for n, minutes in enumerate([60, 61, 900 * MINUTES_PER_DAY])
    ]

    for join_minute, messages in [
        (950 * MINUTES_PER_DAY, all_messages),
        (0, all_messages[:1]),
    ]:
        log_zone.deliver(
            create_df(
                spark,
                SCHEMAS["group_log"],
                [(1, 1, None, "add", timestamp_at(join_minute))],
            )
        )
        dialogs_zone.deliver(create_df(spark, SCHEMAS["dialogs"], messages))
        await_all(newcomers.start(log_zone.stream(), dialogs_zone.stream(), config))

    assert bag(newcomers.matches.read()) == bag(
        [(1, 1, timestamp_at(0), 0, timestamp_at(60))]
    )


def test_micro_batch_prunes_date_partitions_outside_join_window(spark, namespace):
    newcomers = NewcomerMessages(namespace)
    schema = "group_id bigint, user_id bigint, message_id bigint, at timestamp_ntz"
    before_midnight = timestamp_at(MINUTES_PER_DAY - 70)
    after_midnight = timestamp_at(MINUTES_PER_DAY - 10)
    newcomers.absorb(
        create_df(
            spark,
            schema,
            [(1, 1, None, before_midnight), (1, 1, 5, timestamp_at(-MINUTES_PER_DAY))],
        ),
        0,
    )
    for file in list_data_files(newcomers.seen):
        if "2024-03-09" in str(file):
            file.write_bytes(b"made unreadable for the test")

    for batch_id in (1, 1, 2):
        newcomers.absorb(
            create_df(spark, schema, [(1, 1, 6, after_midnight)]), batch_id
        )

    assert bag(newcomers.matches.read()) == bag(
        [(1, 1, before_midnight, 6, after_midnight)]
    )


def test_membership_events_are_compacted_to_one_row_per_pair(any_session):
    member_counts = MemberCounts(Namespace.fresh(any_session, "test", segments=3))
    for batch_id, (event, minute) in enumerate([("add", 5), ("leave", 6)]):
        events_df = create_df(
            any_session,
            SCHEMAS["group_log"],
            [(1, 1, None, event, timestamp_at(minute))],
        )
        member_counts.absorb(events_df, batch_id)

    assert bag(
        member_counts.moves.table.read(), ["last_joined_at", "last_left_at"]
    ) == {(timestamp_at(5), timestamp_at(6)): 1}
    assert bag(member_counts.read()) == bag([(1, 0, 1, timestamp_at(6))])


def test_new_checkpoint_is_rejected_instead_of_treated_as_replay(spark, namespace):
    directory = GroupDirectory(namespace)
    landing_zone = LandingZone(spark, SCHEMAS["group_profiles"])
    landing_zone.deliver(
        create_df(
            spark, SCHEMAS["group_profiles"], [(1, 7, timestamp_at(0), 3, None, True)]
        )
    )
    await_all(
        directory.start(landing_zone.stream(), create_available_now_config(spark))
    )

    with pytest.raises(StreamingQueryException, match="is numbered by the stream"):
        await_all(
            directory.start(landing_zone.stream(), create_available_now_config(spark))
        )


def test_refetch_does_not_duplicate_rejects(spark, namespace, tmp_path):
    feed = VaultFeed(Vault(namespace, ACTIVITY_VAULT))
    config = create_available_now_config(spark)
    bom_line = "\ufeff" + golden.LATE_LOG_CSV.strip()
    store = golden.deliver(tmp_path / "store", 1, bom_line)
    landing = str(tmp_path / "landed here")

    for _ in range(2):
        fetch_objects(spark, store, ["group_log.csv"], landing)
        await_all(feed.start(stream_object(spark, landing, "group_log.csv"), config))

    assert bag(feed.loader.rejects.read(), ["rejected_data"]) == bag([(bom_line,)])
