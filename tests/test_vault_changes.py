"""Tests for vault sync, archival, rollback and export, including interrupted and repeated runs."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

import pytest

from tests import golden
from tests.support import (
    bag,
    list_data_files,
    create_df,
    stopping_in_a_swap,
    collect_tuples,
)
from vaultloom.network.schema import ACTIVITY_VAULT, GROUP_LOG, HISTORY, USERS
from vaultloom.sources.delimited import accepted, rejected
from vaultloom.vault.audit import verify_integrity
from vaultloom.vault.export import export_source
from vaultloom.vault.model import LoadStamp
from vaultloom.vault.removal import archive_history, roll_back
from vaultloom.vault.store import Vault
from vaultloom.vault.sync import SnapshotSync

NEXT_LOAD_STAMP = LoadStamp(datetime(2024, 7, 2))


@pytest.fixture
def vault(spark, namespace) -> Vault:
    vault = Vault(namespace, ACTIVITY_VAULT)
    vault.refresh(
        create_df(spark, GROUP_LOG.schema, golden.STAGED_ROWS), golden.LOAD_STAMP
    )
    return vault


def list_vault_files(vault: Vault) -> list:
    return [list_data_files(vault.table(entity)) for entity in vault.model.entities]


def test_interrupted_sync_completes_on_retry_and_unchanged_rows_keep_load_dt(
    spark, vault
):
    retained_lines = [
        line for line in golden.LOG_CSV.splitlines() if "3000000000" not in line
    ]
    snapshot_df = create_df(
        spark, "line string", zip([*retained_lines, golden.LATE_LOG_CSV.strip()])
    )
    sync = SnapshotSync(vault)

    with stopping_in_a_swap():
        sync.apply(snapshot_df, 2, NEXT_LOAD_STAMP)
    sync.apply(snapshot_df, 2, NEXT_LOAD_STAMP)
    files_after_sync = list_vault_files(vault)
    sync.apply(snapshot_df, 2, NEXT_LOAD_STAMP)

    assert list_vault_files(vault) == files_after_sync
    assert list(vault.row_counts().values()) == [3, 3, 5, 8]
    assert bag(vault.table(USERS).read(), ["load_dt"]) == {
        (golden.LOAD_STAMP.load_dt,): 3
    }
    assert bag(sync.changes.read(), ["change", "user_id"]) == {
        ("delete", 3_000_000_000): 3,
        ("insert", 4): 3,
        ("insert", None): 1,
    }
    assert (sync.rejects.read().count(), vault.quarantine.read().count()) == (6, 1)
    with pytest.raises(ValueError, match="older than 2"):
        sync.apply(snapshot_df, 1)


def test_interrupted_or_repeated_archival_neither_loses_nor_duplicates_rows(vault):
    history_table = vault.table(HISTORY)
    cutoff = datetime(2024, 2, 1)
    rows_before = bag(history_table.read())
    unaffected_files = {
        file for file in list_data_files(history_table) if "2024-01-01" not in str(file)
    }

    with stopping_in_a_swap():
        archive_history(history_table, HISTORY, cutoff)
    for _ in range(2):
        archive = archive_history(history_table, HISTORY, cutoff)

    assert collect_tuples(archive.read(), ["event", "archive_cutoff"]) == [
        ("add", cutoff)
    ]
    assert (
        bag(history_table.read()) + bag(archive.read(), history_table.columns)
        == rows_before
    )
    assert unaffected_files < set(list_data_files(history_table))


def test_rollback_retains_rows_referenced_by_later_load_and_is_idempotent(spark, vault):
    vault.extend(
        create_df(spark, GROUP_LOG.schema, [(10, 2, None, "add", None)]),
        NEXT_LOAD_STAMP,
    )
    tables = {entity: vault.table(entity) for entity in vault.model.entities}

    def roll_back_and_count_actions() -> Counter:
        reports = roll_back(
            vault.model,
            tables,
            "s3",
            golden.LOAD_STAMP.load_dt,
            NEXT_LOAD_STAMP.load_dt,
        )
        return sum((bag(report, ["action"]) for report in reports.values()), Counter())

    first_counts = roll_back_and_count_actions()
    files_after_rollback = list_vault_files(vault)
    second_counts = roll_back_and_count_actions()

    assert (first_counts, second_counts) == (
        {("removed",): 13, ("retained",): 3},
        {("retained",): 3},
    )
    assert list_vault_files(vault) == files_after_rollback
    assert vault.namespace.existing("s_auth_history_rolled_back").read().count() == 7
    verify_integrity(vault.contents())


def test_export_overwrites_previous_output_and_round_trips_events(vault):
    for _ in range(2):
        exported_df = export_source(vault.contents(), HISTORY, vault.namespace)

    assert bag(GROUP_LOG.parse(exported_df), GROUP_LOG.columns) == bag(
        golden.LOADED_ROWS
    )


def test_unserializable_rows_are_rejected_with_reason(spark):
    dst_gap_timestamp = datetime(2024, 3, 10, 2, 30, 0, 500_000)
    rows = [
        (-1, None, 3, event, dst_gap_timestamp)
        for event in [" a ", "", "a,b", "a\r", "x" * 51]
    ]
    events_df = create_df(spark, GROUP_LOG.schema, rows)
    far_future_df = spark.sql("SELECT 1L, 2L, 3L, 'add', TIMESTAMP_NTZ '+10000-01-01'")

    formatted_df = GROUP_LOG.format(events_df.union(far_future_df))

    assert collect_tuples(accepted(formatted_df), ["line"]) == [
        ("-1,,3, a ,2024-03-10 02:30:00.500000",)
    ]
    assert bag(rejected(formatted_df), ["rejected_reason"]) == {
        ("unspellable",): 2,
        ("separator",): 2,
        ("too_long",): 1,
    }
