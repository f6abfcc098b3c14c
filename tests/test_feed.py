"""Tests for incremental data: late-arriving events, table slices and successive snapshots."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime

from tests import golden
from tests.support import bag, list_data_files, create_df, collect_tuples
from vaultloom.network.feed import merge_late_events
from vaultloom.network.inputs import read
from vaultloom.network.schema import ACTIVITY_VAULT, GROUP_LOG, USERS
from vaultloom.operators.slices import split_unordered, split_by_range
from vaultloom.sources.layouts import ByDay, Layout
from vaultloom.vault.tracking import detect_status_changes


def test_late_event_merge_is_append_only_and_idempotent(spark, namespace):
    existing_df = create_df(spark, GROUP_LOG.schema, golden.LOADED_ROWS)
    table = namespace.store("events", existing_df, Layout(ByDay("datetime")))
    old_files = set(list_data_files(table))
    null_group_row = (None, 1, None, "add", datetime(2024, 1, 1))
    incoming_rows = [
        *golden.LOADED_ROWS,
        null_group_row,
        golden.LATE_CREATE_ROW,
        golden.LATE_CREATE_ROW,
    ]
    feed_df = create_df(spark, GROUP_LOG.schema, incoming_rows)

    first_run = collect_tuples(
        merge_late_events(table, feed_df).where("rows_added > 0")
    )
    second_run = collect_tuples(
        merge_late_events(table, feed_df).where("rows_added > 0")
    )

    assert (first_run, second_run) == ([(date(2024, 2, 28), 0, 1, 1)], [])
    assert old_files < set(list_data_files(table))
    assert len(list_data_files(table)) == len(old_files) + 1


def test_slices_contain_each_row_once_and_range_slices_keep_ties_together(
    spark, awkward_dir
):
    feed_df = read(spark, awkward_dir, "group_log_feed")
    range_slices = split_by_range(feed_df, "landed_at", 3)
    unordered_slices = split_unordered(feed_df, 3)

    for slices in (range_slices, unordered_slices):
        assert sum(map(bag, slices), Counter()) == bag(feed_df)
    early, middle, late = (collect_tuples(df, ["landed_at"]) for df in range_slices)
    assert max(early) < min(middle) <= max(middle) < min(late)


def test_detects_new_deleted_and_reappearing_keys(spark):
    snapshot_rows = [(7, 1), (7, 1), (7, 2), (7, 9), (8, 9), (None, 5)]
    source_df = create_df(spark, "user_id bigint, delivery int", snapshot_rows)

    changes_df = detect_status_changes(
        ACTIVITY_VAULT, USERS, source_df, source_df.select("delivery")
    )

    assert bag(changes_df.drop(USERS.key)) == bag(
        [(7, 1, "appeared"), (7, 5, "vanished"), (7, 9, "appeared"), (8, 9, "appeared")]
    )
