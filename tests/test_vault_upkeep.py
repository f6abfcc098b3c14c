"""Tests for vault table contents after repair, rekeying, erasure, sampling and corrections."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

import pytest

from tests import golden
from tests.support import bag, list_data_files, create_df, collect_tuples
from vaultloom.functions.keys import PORTABLE
from vaultloom.network.inputs import SCHEMAS, read_inherited_vault
from vaultloom.network.profiles import UserDirectory
from vaultloom.network.readers import EVENT_COLUMNS
from vaultloom.network.schema import ACTIVITY, COMPACT_VAULT, GROUP_LOG, HISTORY, USERS
from vaultloom.sources.tables import Namespace
from vaultloom.vault import audit
from vaultloom.vault.contents import VaultContents
from vaultloom.vault.entities import build_hub_rows
from vaultloom.vault.erasure import erase
from vaultloom.vault.hubs import append_missing_ids
from vaultloom.vault.model import flat_layout
from vaultloom.vault.rekey import rekey
from vaultloom.vault.repair import repair
from vaultloom.vault.sampling import sample
from vaultloom.vault.store import Vault


@pytest.fixture
def damaged(spark, awkward_dir) -> VaultContents:
    return read_inherited_vault(spark, awkward_dir)


def read_table(namespace: Namespace, table_name: str):
    return namespace.spark.table(f"{namespace.name}.{table_name}")


def test_integrity_check_reports_violated_constraints(damaged):
    with pytest.raises(audit.IntegrityError) as exc_info:
        audit.verify_integrity(damaged)

    assert all(
        name in str(exc_info.value)
        for name in ("pk_h_users", "fk_l_user_group_activity")
    )


def test_repair_keeps_earliest_loaded_row_and_records_removed_rows(damaged, namespace):
    target = Vault(namespace, COMPACT_VAULT, flat_layout)

    repair(damaged, target)

    for entity in COMPACT_VAULT.entities:
        removal_records = collect_tuples(
            read_table(namespace, f"{entity.table}_removed")
        )
        removed_rows = [
            tuple(row) for *row, _, copies in removal_records for _ in range(copies)
        ]
        assert bag(target.contents()[entity]) + bag(removed_rows) == bag(
            damaged[entity]
        )

    def get_sort_key(row: tuple) -> list:
        _, user_id, load_dt, load_src = row
        return [(value is None, value) for value in (load_dt, user_id, load_src)]

    valid_rows = [row for row in collect_tuples(damaged[USERS]) if row[1] is not None]
    earliest_by_key = {
        row[0]: row for row in sorted(valid_rows, key=get_sort_key, reverse=True)
    }
    assert bag(target.contents()[USERS]) == bag(earliest_by_key.values())


def test_rekeyed_vault_passes_integrity_check_and_preserves_events(damaged, namespace):
    target = Vault(namespace, replace(COMPACT_VAULT, keys=PORTABLE), flat_layout)

    mapped_keys = set(collect_tuples(rekey(damaged, target)[ACTIVITY], ["old_key"]))

    audit.verify_integrity(target.contents())
    assert bag(target.contents().facts(HISTORY), EVENT_COLUMNS) == bag(
        damaged.facts(HISTORY), EVENT_COLUMNS
    )
    assert bag(read_table(namespace, "s_auth_history_unmapped")) == bag(
        row for row in collect_tuples(damaged[HISTORY]) if row[:1] not in mapped_keys
    )


def test_erase_removes_ids_and_is_idempotent(spark, damaged, namespace):
    ids_df = create_df(spark, "user_id bigint", [(1,), (5,)])
    reference_columns = {HISTORY: "user_id_from"}

    first_report = erase(damaged, USERS, ids_df, reference_columns, namespace)
    result_dfs = {
        entity: read_table(namespace, entity.table)
        for entity in (USERS, ACTIVITY, HISTORY)
    }
    second_report = erase(
        replace(damaged, frames=result_dfs),
        USERS,
        ids_df,
        reference_columns,
        Namespace.fresh(spark, "test"),
    )

    assert result_dfs[USERS].where("user_id IN (1, 5)").isEmpty()
    assert result_dfs[HISTORY].where("user_id_from IN (1, 5)").isEmpty()
    assert all(removed for _, removed, _, _ in collect_tuples(first_report))
    assert bag(second_report) == bag(
        (name, 0, 0, remaining)
        for name, _, _, remaining in collect_tuples(first_report)
    )


def test_samples_are_nested_subsets_without_new_orphans(spark, damaged):
    small_sample, large_sample = (
        sample(damaged, USERS, fraction, Namespace.fresh(spark, "test"))
        for fraction in (0.3, 0.7)
    )

    for entity in (USERS, ACTIVITY, HISTORY):
        assert (
            bag([])
            < bag(small_sample[entity])
            < bag(large_sample[entity])
            < bag(damaged[entity])
        )
    orphan_columns = ["constraint_name", "missing_key"]
    assert bag(audit.orphans(large_sample), orphan_columns) <= bag(
        audit.orphans(damaged), orphan_columns
    )


def test_new_id_with_key_collision_gets_new_key_and_is_appended_once(spark, namespace):
    log_df = create_df(spark, GROUP_LOG.schema, golden.LOADED_ROWS)
    candidates_df = golden.LOAD_STAMP.apply(
        build_hub_rows(COMPACT_VAULT, USERS, log_df)
    )
    # Force a collision by storing user 2 under the key that user 1 would get.
    table = namespace.store(
        "h_users", candidates_df.where("user_id = 1").replace(1, 2, "user_id")
    )
    files_before = list_data_files(table)

    for _ in range(2):
        append_missing_ids(table, USERS, candidates_df)

    assert bag(table.read(), ["user_id"]) == bag([(1,), (2,), (3_000_000_000,)])
    assert len(bag(table.read(), [USERS.key])) == 3
    assert set(files_before) < set(list_data_files(table))


def test_only_newer_version_restores_deleted_user(spark, namespace):
    january, february, march = (datetime(2024, month, 1) for month in (1, 2, 3))
    # The profiles are synthetic test data.
    deletions = [
        (user_id, user_id, february, "ann", "Peru", 30, True) for user_id in (1, 2)
    ]
    updates = [
        (3, 1, january, "ann", "Peru", 30, False),
        (4, 2, march, "bob", None, 31, None),
        (5, None, march, "cy", None, 32, None),
    ]
    directory = UserDirectory(namespace, SCHEMAS["user_profiles"])

    for batch in (deletions, updates, updates):
        directory.merge(create_df(spark, SCHEMAS["user_profiles"], batch))

    assert collect_tuples(directory.read()) == [(2, march, "bob", None, 31)]
    assert collect_tuples(directory.quarantine.read()) == updates[2:]
