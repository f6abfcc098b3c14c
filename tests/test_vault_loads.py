"""Tests for full refreshes and incremental loads of a stored vault."""

from __future__ import annotations

import re
from dataclasses import replace
from datetime import date, datetime, timezone

import pytest
from pyspark.sql.functions import col

from tests import golden
from tests.support import (
    bag,
    list_data_files,
    create_df,
    get_query_plan,
    find_scans_shuffled_before_join,
    stopping_in_a_swap,
    collect_tuples,
)
from vaultloom.functions.keys import COMPACT, PORTABLE, WIDE
from vaultloom.network import readers
from vaultloom.network.schema import (
    ACTIVITY,
    ACTIVITY_VAULT,
    DIALOGS,
    GROUP_LOG,
    GROUPS,
    HISTORY,
    MESSAGE_VAULT,
    USERS,
)
from vaultloom.sources.delimited import Field
from vaultloom.sources.scratch import Materialized
from vaultloom.sources.tables import Namespace, Table
from vaultloom.vault.audit import verify_integrity
from vaultloom.vault.batches import BatchLoader
from vaultloom.vault.model import LoadStamp
from vaultloom.vault.store import (
    SourceCounts,
    KeyCollisionError,
    UnresolvedRowsError,
    Vault,
)

GOLDEN_STATE = bag(
    [
        *((*event, "loaded") for event in golden.LOADED_ROWS),
        (*golden.MISSING_HUB_ROW, "missing_hub"),
        (*golden.NULL_KEY_ROW, "null_key"),
    ]
)
LATE_STATE = bag(
    [
        *(
            (*event, "loaded")
            for event in [
                *golden.LOADED_ROWS,
                golden.MISSING_HUB_ROW,
                golden.LATE_CREATE_ROW,
            ]
        ),
        (*golden.NULL_KEY_ROW, "null_key"),
    ]
)


@pytest.fixture
def vault(namespace) -> Vault:
    return Vault(namespace, ACTIVITY_VAULT)


@pytest.fixture
def log(spark):
    return create_df(spark, GROUP_LOG.schema, golden.STAGED_ROWS)


@pytest.fixture
def late_create(spark):
    return create_df(spark, GROUP_LOG.schema, [golden.LATE_CREATE_ROW])


def list_vault_files(vault: Vault) -> list:
    tables = [*map(vault.table, vault.model.entities), vault.quarantine]
    return [list_data_files(table) for table in tables]


@pytest.mark.parametrize(
    "keys", [WIDE, COMPACT, PORTABLE], ids=["wide", "compact", "portable"]
)
def test_refresh_matches_golden_tables(namespace, log, keys):
    vault = Vault(namespace, replace(ACTIVITY_VAULT, keys=keys))

    report = vault.refresh(log, golden.LOAD_STAMP)

    contents = vault.contents()
    assert (report.census, report.row_counts) == (
        SourceCounts(10, 1, 1),
        golden.VAULT_COUNTS,
    )
    assert bag(contents[USERS], ["user_id"]) == bag(
        [(1,), (2,), (4,), (3_000_000_000,)]
    )
    assert bag(contents[GROUPS], ["group_id", "registration_dt"]) == bag(
        [(10, datetime(2024, 1, 1, 10)), (20, datetime(2024, 2, 1, 9))]
    )
    assert bag(readers.events_by_status(vault)) == GOLDEN_STATE
    assert vault.table(ACTIVITY).partitions() == {("day", "2024-07-01")}
    assert vault.table(HISTORY).partitions() == {
        ("month", "2024-01-01"),
        ("month", "2024-02-01"),
        (None, None),
    }


def test_refresh_overwrites_previous_load_and_uses_single_load_dt(
    vault, log, late_create
):
    vault.refresh(log, golden.LOAD_STAMP)
    started_at = LoadStamp().load_dt

    report = vault.refresh(late_create)

    ((load_dt,),) = set(
        collect_tuples(readers.union_vault_tables(vault.contents()), ["load_dt"])
    )
    assert started_at <= load_dt <= LoadStamp().load_dt
    assert set(report.row_counts.values()) == {1}
    assert vault.quarantine.read().count() == 0


def test_rejected_or_unreadable_source_leaves_files_unchanged(spark, vault, log):
    vault.refresh(
        create_df(spark, GROUP_LOG.schema, golden.LOADED_ROWS),
        golden.LOAD_STAMP,
        strict=True,
    )
    files_before = list_vault_files(vault)

    with pytest.raises(UnresolvedRowsError) as exc_info:
        vault.refresh(log, strict=True)
    with pytest.raises(Exception, match="unreadable"):
        vault.refresh(log.where("raise_error('unreadable') IS NULL"))

    assert exc_info.value.census == SourceCounts(
        input_rows=10, null_key_rows=1, missing_hub_rows=1
    )
    assert list_vault_files(vault) == files_before


def test_late_create_releases_quarantined_events_and_replay_is_idempotent(
    vault, log, late_create
):
    assert vault.extend(log, LoadStamp(datetime(2024, 3, 5))) == golden.VAULT_COUNTS
    assert not any(vault.extend(log, LoadStamp(datetime(2027, 1, 1))).values())
    assert vault.row_counts() == golden.VAULT_COUNTS
    assert bag(vault.quarantine.read(), ["copies"]) == bag([(1,), (1,)])

    vault.extend(late_create, golden.LOAD_STAMP)
    vault.maintain(date(2026, 1, 1))

    assert vault.row_counts() == golden.LATE_VAULT_COUNTS
    assert bag(readers.events_by_status(vault)) == LATE_STATE
    assert vault.table(HISTORY).partitions() == {("year", "2024-01-01"), (None, None)}


def test_load_interrupted_after_any_table_completes_on_retry(vault, log, late_create):
    vault.refresh(log, golden.LOAD_STAMP)

    for last_entity in (GROUPS, ACTIVITY, HISTORY):

        def fail_after_write(written_entity, last_entity=last_entity):
            if written_entity is last_entity:
                raise InterruptedError

        with pytest.raises(InterruptedError):
            vault.extend(late_create, golden.LOAD_STAMP, fail_after_write)
    vault.extend(late_create, golden.LOAD_STAMP)

    verify_integrity(vault.contents())
    assert bag(readers.events_by_status(vault)) == LATE_STATE


def test_load_completes_interrupted_maintenance_first(
    vault, log, late_create, monkeypatch
):
    vault.refresh(log, golden.LOAD_STAMP)

    def fail(table, partitions):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "drop_partitions", fail)
        vault.maintain(date(2026, 1, 1))
    vault.extend(late_create, LoadStamp(datetime(2026, 1, 1)))
    vault.maintain(date(2026, 1, 1))

    assert vault.row_counts() == golden.LATE_VAULT_COUNTS


@pytest.mark.parametrize(
    "entity, key_type, segment_by, sort_by",
    [
        (USERS, "bigint", "hk_user_id", "load_dt"),
        (GROUPS, "bigint", "hk_group_id", "load_dt"),
        (ACTIVITY, "binary", "hk_user_id", "load_dt"),
        (HISTORY, "binary", "hk_l_user_group_activity", "event_dt"),
    ],
)
def test_catalog_records_table_layout(
    spark, vault, entity, key_type, segment_by, sort_by
):
    describe_df = spark.sql(f"DESCRIBE EXTENDED {vault.table(entity).qualified_name}")
    table_metadata = dict(collect_tuples(describe_df, ["col_name", "data_type"]))

    assert table_metadata[entity.key] == key_type
    assert table_metadata["Bucket Columns"] == f"[`{segment_by}`]"
    assert table_metadata["Sort Columns"] == f"[`{sort_by}`]"


def test_incremental_load_does_not_shuffle_stored_tables(at_scale, monkeypatch):
    vault = Vault(Namespace.fresh(at_scale, "test", segments=3), ACTIVITY_VAULT)
    vault.refresh(
        create_df(at_scale, GROUP_LOG.schema, golden.STAGED_ROWS), golden.LOAD_STAMP
    )
    shuffled_scans = []
    original_init = Materialized.__init__

    def spy_init(self, df, *args, **metrics):
        shuffled_scans.extend(find_scans_shuffled_before_join(df))
        original_init(self, df, *args, **metrics)

    with monkeypatch.context() as patch:
        patch.setattr(Materialized, "__init__", spy_init)
        batch_df = create_df(
            at_scale, GROUP_LOG.schema, [*golden.STAGED_ROWS, golden.LATE_CREATE_ROW]
        )
        vault.extend(batch_df, golden.LOAD_STAMP)

    assert shuffled_scans
    assert not [
        name
        for name in golden.VAULT_COUNTS
        for scan in shuffled_scans
        if f"/{name}" in scan
    ]
    assert bag(readers.events_by_status(vault)) == LATE_STATE


def test_incremental_load_avoids_sort_merge_join_on_link_and_satellite(
    at_scale, monkeypatch
):
    vault = Vault(Namespace.fresh(at_scale, "test", segments=3), ACTIVITY_VAULT)
    vault.refresh(
        create_df(at_scale, GROUP_LOG.schema, golden.STAGED_ROWS), golden.LOAD_STAMP
    )
    plans, original_init = [], Materialized.__init__

    def spy_init(self, df, *args, **metrics):
        plans.append(get_query_plan(df))
        original_init(self, df, *args, **metrics)

    monkeypatch.setattr(Materialized, "__init__", spy_init)
    vault.extend(
        create_df(at_scale, GROUP_LOG.schema, golden.STAGED_ROWS), golden.LOAD_STAMP
    )

    for table_name in (ACTIVITY.table, HISTORY.table):
        table_plans = "".join(plan for plan in plans if f".{table_name}" in plan)
        assert "ShuffledHashJoin" in table_plans and "SortMergeJoin" not in table_plans


def test_source_is_not_shuffled_when_hub_exceeds_broadcast_threshold(
    spark, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "8k")
    create_events = [(group_id, 1, None, "create", None) for group_id in range(20_000)]
    events_df = create_df(
        session, GROUP_LOG.schema, [*create_events, (-1, 1, None, "add", None)]
    )
    source_df = Materialized(events_df).rows
    vault = Vault(Namespace.fresh(session, "test", segments=2), ACTIVITY_VAULT)
    plans, original_init = [], Materialized.__init__

    def spy_init(self, df, *args, **metrics):
        plans.append(get_query_plan(df))
        original_init(self, df, *args, **metrics)

    monkeypatch.setattr(Materialized, "__init__", spy_init)
    with vault.resolve_whole(source_df) as resolved:
        assert SourceCounts(**resolved.metrics) == SourceCounts(20_001, 0, 1)

    assert "BroadcastHashJoin" in plans[-1] and "SortMergeJoin" not in plans[-1]


def test_quarantine_rewrites_only_partitions_with_released_rows(spark, vault, log):
    vault.refresh(log, golden.LOAD_STAMP)
    files_before = set(list_data_files(vault.quarantine))
    next_stamp = LoadStamp(datetime(2024, 7, 2))

    vault.extend(
        create_df(spark, GROUP_LOG.schema, [(40, 1, None, "add", None)]), next_stamp
    )
    assert files_before < set(list_data_files(vault.quarantine))

    vault.extend(
        create_df(spark, GROUP_LOG.schema, [(40, 1, None, "create", None)]), next_stamp
    )
    assert files_before == set(list_data_files(vault.quarantine))


def test_interrupted_quarantine_release_preserves_unresolved_rows(
    spark, vault, log, late_create
):
    unresolved_row = (40, 1, None, "add", None)
    vault.refresh(
        log.union(create_df(spark, GROUP_LOG.schema, [unresolved_row])),
        golden.LOAD_STAMP,
    )

    with stopping_in_a_swap():
        vault.extend(late_create, golden.LOAD_STAMP)
    vault.extend(late_create, golden.LOAD_STAMP)

    assert bag(readers.events_by_status(vault)) == LATE_STATE + bag(
        [(*unresolved_row, "missing_hub")]
    )


def test_extend_and_refresh_reject_compact_link_key_collisions(
    spark, namespace, log, late_create
):
    colliding_keys = replace(
        COMPACT, derive=lambda user_col, group_col: col(user_col), for_integers=COMPACT
    )
    vault = Vault(namespace, replace(ACTIVITY_VAULT, keys=colliding_keys))
    vault.extend(late_create)

    with pytest.raises(KeyCollisionError):
        vault.extend(
            create_df(spark, GROUP_LOG.schema, [(31, 4, None, "create", None)])
        )
    with pytest.raises(KeyCollisionError):
        vault.refresh(log)
    assert (
        vault.table(ACTIVITY).read().count() == vault.table(HISTORY).read().count() == 1
    )


def test_replayed_batch_does_not_duplicate_rejects(spark, vault):
    invalid_rows = [(None, 1, None, "add", None), (1, 1, None, "x" * 51, None)]
    batch_df = GROUP_LOG.validate(
        create_df(spark, GROUP_LOG.schema, [*invalid_rows, golden.LATE_CREATE_ROW])
    )
    loader = BatchLoader(vault)

    for _ in range(2):
        loader.load(batch_df, 7, golden.LOAD_STAMP)

    assert bag(loader.rejects.read()) == bag(
        [(*invalid_rows[0], "not_null", 7), (*invalid_rows[1], "too_long", 7)]
    )
    assert set(vault.row_counts().values()) == {1}


def test_messages_load_into_each_link_once_its_hub_keys_exist(
    spark, vault, log, late_create
):
    # The messages are synthetic test data.
    dialogs_df = create_df(
        spark,
        DIALOGS.schema,
        [
            (1, None, 1, 2, None, "hi"),
            (2, None, 4, None, 30, "hi"),
            (None, None, 1, 2, None, ""),
        ],
    )
    vault.extend_hubs(log, golden.LOAD_STAMP)
    message_vault = Vault(vault.namespace, MESSAGE_VAULT)

    message_vault.extend(dialogs_df, golden.LOAD_STAMP)
    assert bag(readers.message_summary(message_vault)) == bag(
        [(1, 1, 0, 1, False), (2, 1, 0, 1, True)]
    )

    vault.extend_hubs(late_create, golden.LOAD_STAMP)
    message_vault.extend(dialogs_df, golden.LOAD_STAMP)
    assert bag(readers.message_summary(message_vault)) == bag(
        [(1, 1, 0, 1, False), (2, 1, 1, 1, False)]
    )
    assert collect_tuples(
        message_vault.quarantine.read(), ["message_id", "reason"]
    ) == [(None, "null_key")]


def test_warns_when_link_needs_wider_keys(namespace, log, caplog):
    Vault(namespace, replace(ACTIVITY_VAULT, keys=replace(COMPACT, bits=8))).refresh(
        log
    )

    assert "l_user_group_activity needs wider keys" in caplog.text


@pytest.mark.parametrize(
    "stamp",
    [{"load_src": "x" * 21}, {"load_dt": datetime(2024, 1, 1, tzinfo=timezone.utc)}],
)
def test_load_stamp_rejects_values_incompatible_with_its_columns(stamp):
    with pytest.raises(ValueError):
        LoadStamp(**stamp)


@pytest.mark.parametrize(
    "fields, complaint",
    [
        (GROUP_LOG.fields[:-1], "datetime"),
        ((*GROUP_LOG.fields, Field("copies", "int")), "copies"),
    ],
)
def test_model_rejects_incompatible_source_schema(fields, complaint):
    with pytest.raises(ValueError, match=complaint):
        replace(ACTIVITY_VAULT, source=replace(GROUP_LOG, fields=fields))
