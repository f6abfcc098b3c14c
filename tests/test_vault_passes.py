"""Tests for how many times vault loads scan their data. All events are synthetic."""

from __future__ import annotations

from ast import literal_eval
from datetime import datetime

import pytest

from tests import golden
from tests.support import bag, create_df, get_query_plan
from vaultloom.network import readers
from vaultloom.network.schema import (
    ACTIVITY,
    ACTIVITY_VAULT,
    GROUP_LOG,
    GROUPS,
    HISTORY,
    USERS,
)
from vaultloom.operators.merge import changed_rows
from vaultloom.operators.skew import HotKeys
from vaultloom.sources.scratch import Materialized
from vaultloom.sources.tables import Namespace
from vaultloom.vault.audit import IntegrityError, verify_integrity
from vaultloom.vault.contents import VaultContents
from vaultloom.vault.model import LoadStamp
from vaultloom.vault.store import SourceCounts, Vault
from vaultloom.vault.sync import SnapshotSync

NEXT_LOAD_STAMP = LoadStamp(datetime(2024, 7, 2), "next")

# Duplicates and nulls: a new event for an existing link, a null creator, and a group never created.
EDGE_CASE_ROWS = 2 * [
    (10, 2, None, None, None),
    (40, None, None, "create", None),
    (40, 5, None, "", None),
    (50, 5, None, None, None),
]


@pytest.fixture
def vault(at_scale) -> Vault:
    vault = Vault(Namespace.fresh(at_scale, "test", segments=3), ACTIVITY_VAULT)
    vault.refresh(
        create_df(at_scale, GROUP_LOG.schema, golden.STAGED_ROWS), golden.LOAD_STAMP
    )
    return vault


@pytest.fixture
def written_plans(vault, monkeypatch) -> list[tuple[str, dict]]:
    """Capture the plan and metrics of each result materialized after the vault's initial load."""
    plans, original_init = [], Materialized.__init__

    def spy_init(self, df, *args, **metrics):
        plans.append((get_query_plan(df), metrics))
        original_init(self, df, *args, **metrics)

    monkeypatch.setattr(Materialized, "__init__", spy_init)
    return plans


def test_small_incremental_load_skips_per_table_copy_and_hot_key_detection(
    at_scale, vault, written_plans, monkeypatch
):
    checked_keys, detect_hot_keys = [], HotKeys.of

    def spy_detect_hot_keys(df, keys):
        checked_keys.extend(keys)
        return detect_hot_keys(df, keys)

    monkeypatch.setattr(HotKeys, "of", spy_detect_hot_keys)

    inserted_counts = vault.extend(
        create_df(at_scale, GROUP_LOG.schema, EDGE_CASE_ROWS), NEXT_LOAD_STAMP
    )

    assert list(inserted_counts.values()) == [1, 1, 1, 2]
    size_metric_plans = [plan for plan, metrics in written_plans if "size" in metrics]
    assert len(size_metric_plans) == 4 and all(
        "Join" in plan for plan in size_metric_plans
    )
    assert checked_keys == ["group_id"]


@pytest.mark.parametrize(
    "batch, links", [(EDGE_CASE_ROWS, 2), ([], 0)], ids=["odd", "empty"]
)
def test_load_is_read_back_using_only_affected_link_rows(at_scale, vault, batch, links):
    vault.extend(create_df(at_scale, GROUP_LOG.schema, batch), NEXT_LOAD_STAMP)
    contents = vault.contents()
    load_filter = NEXT_LOAD_STAMP.condition

    subset = contents.around(
        HISTORY, contents[HISTORY].where(load_filter), also=load_filter
    )

    assert subset[ACTIVITY].count() == links
    expected_df = readers.union_vault_tables(contents).where(load_filter)
    assert bag(readers.union_vault_tables(subset).where(load_filter)) == bag(
        expected_df
    )


def test_link_rows_can_be_selected_without_satellite_rows(vault):
    contents = vault.contents()

    subset = contents.around(
        HISTORY, contents[HISTORY].limit(0), also=golden.LOAD_STAMP.condition
    )

    assert bag(subset[ACTIVITY]) == bag(contents[ACTIVITY])


def test_refresh_scans_source_once_for_groups_and_once_for_rows(
    at_scale, vault, written_plans
):
    early_events = [
        (60, 1, None, event, datetime(2024, 1, day))
        for day, event in [(1, "add"), (2, None)]
    ]
    create_events = [(60, 1, None, "create", ts) for ts in (None, datetime(2024, 1, 3))]
    rows = [
        *EDGE_CASE_ROWS,
        *early_events,
        *create_events,
        (None, 1, None, "create", None),
    ]
    source_table = vault.namespace.store(
        "arrived", create_df(at_scale, GROUP_LOG.schema, rows)
    )

    report = vault.refresh(source_table.read(), NEXT_LOAD_STAMP)

    assert report.census == SourceCounts(
        input_rows=13, null_key_rows=3, missing_hub_rows=4
    )
    assert bag(vault.table(GROUPS).read(), ["group_id", "registration_dt"]) == bag(
        [(40, None), (60, datetime(2024, 1, 3))]
    )
    scan_marker = f") Scan parquet spark_catalog.{source_table.qualified_name}"
    assert sum(plan.count(scan_marker) for plan, _ in written_plans) == 2


def test_integrity_check_scans_link_once_for_primary_key_and_once_for_foreign_keys(
    vault, monkeypatch
):
    contents = vault.contents()
    plans = []
    original_collect = type(contents[ACTIVITY]).collect

    def spy_collect(df):
        plans.append(get_query_plan(df))
        return original_collect(df)

    monkeypatch.setattr(type(contents[ACTIVITY]), "collect", spy_collect)
    verify_integrity(contents)

    scan_marker = f") Scan parquet spark_catalog.{vault.table(ACTIVITY).qualified_name}"
    assert "".join(plans).count(scan_marker) == 2


def test_integrity_check_does_not_match_keys_across_hubs(spark):
    history_schema = f"{HISTORY.key} bigint, user_id_from bigint, event string, event_dt timestamp_ntz"
    tables = {
        USERS: create_df(spark, f"{USERS.key} bigint", zip([1, 2, None, None])),
        GROUPS: create_df(spark, f"{GROUPS.key} bigint", zip([1, 3])),
        ACTIVITY: create_df(
            spark,
            f"{ACTIVITY.key} bigint, {USERS.key} bigint, {GROUPS.key} bigint",
            [(7, 1, 1), (7, 3, 2), (8, 3, 4), (9, None, None)],
        ),
        HISTORY: create_df(
            spark, history_schema, [(key, None, None, None) for key in (7, 7, 1, None)]
        ),
    }

    with pytest.raises(IntegrityError) as exc_info:
        verify_integrity(VaultContents(ACTIVITY_VAULT, tables))

    assert literal_eval(str(exc_info.value).partition(": ")[2]) == {
        "pk_h_users": 1,
        "fk_h_users": 1,
        "fk_h_groups": 2,
        "pk_l_user_group_activity": 1,
        "fk_l_user_group_activity": 1,
        "pk_s_auth_history": 1,
    }


def test_batch_is_not_shuffled_by_group_when_ids_are_small_only_on_disk(
    spark, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "48k")
    create_events = [(group_id, 1, None, "create", None) for group_id in range(5_000)]
    hot_key_events = [(0, user_id, None, "add", None) for user_id in range(20_000)]
    batch_df = Materialized(
        create_df(session, GROUP_LOG.schema, create_events + hot_key_events)
    ).rows
    vault = Vault(Namespace.fresh(session, "test", segments=2), ACTIVITY_VAULT)
    plans, original_init = [], Materialized.__init__

    def spy_init(self, df, *args, **metrics):
        if "released" in metrics:
            df.collect()
            plans.append(get_query_plan(df))
        original_init(self, df, *args, **metrics)

    monkeypatch.setattr(Materialized, "__init__", spy_init)
    assert vault.extend(batch_df)[HISTORY.table] == 25_000

    assert "BroadcastHashJoin" in plans[0] and "SortMergeJoin" not in plans[0]


def test_sync_scans_each_side_of_diff_once(at_scale, vault, written_plans):
    retained_lines = [
        line for line in golden.LOG_CSV.splitlines() if "leave" not in line
    ]
    snapshot_df = create_df(
        at_scale, "line string", zip([*retained_lines, "10,2,,,", "10,2,,,", "", None])
    )
    sync = SnapshotSync(vault)

    sync.apply(snapshot_df, 2, NEXT_LOAD_STAMP)

    assert bag(
        sync.changes.read(), ["table_name", "change", "user_id", "event"]
    ) == bag(
        [(HISTORY.table, "delete", 2, "leave"), (HISTORY.table, "insert", 2, None)]
    )
    assert bag(vault.table(HISTORY).read(), ["load_src"]) == {("s3",): 6, ("next",): 1}
    diff_plans = [plan for plan, metrics in written_plans if "deletes" in metrics]
    assert [plan.count(") Scan parquet") for plan in diff_plans] == [2, 2, 2, 2]


def test_changed_rows_is_null_safe_and_preserves_duplicates(any_session):
    common_rows = 2 * [(None, "x", 0), (0, "", 0)]
    source_df = create_df(
        any_session, "id int, text string, own int", common_rows + 2 * [(None, None, 1)]
    )
    target_df = create_df(
        any_session, "id int, text string, day int", common_rows + 2 * [(0, None, 2)]
    )
    keys = ["id", "text"]

    assert bag(changed_rows(source_df, target_df, keys)) == {
        ("insert", None, None, 1, None): 2,
        ("delete", 0, None, None, 2): 2,
    }
    assert bag(changed_rows(source_df.limit(0), target_df, keys), ["change"]) == {
        ("delete",): 6
    }
    assert bag(changed_rows(source_df, target_df.limit(0), keys), ["change"]) == {
        ("insert",): 6
    }
