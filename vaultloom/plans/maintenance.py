"""Maintenance jobs that query, repair, rekey and remove data from the inherited vault."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from vaultloom.concurrency import run_concurrently
from vaultloom.functions.keys import PORTABLE
from vaultloom.network.inputs import read_inherited_vault, read
from vaultloom.network.profiles import deleted_users
from vaultloom.network.readers import event_history
from vaultloom.network.schema import ACTIVITY, HISTORY, USERS
from vaultloom.operators.frames import union_with_label, union_all
from vaultloom.plans.common import DEFAULT_LOAD_STAMP, create_workspace
from vaultloom.sources.tables import Namespace, Table
from vaultloom.vault.erasure import erase
from vaultloom.vault.export import export_source
from vaultloom.vault.model import Entity, flat_layout, standard_layout
from vaultloom.vault.rekey import count_migrated_history, rekey
from vaultloom.vault.removal import archive_history, roll_back
from vaultloom.vault.repair import repair
from vaultloom.vault.sampling import count_rows_per_hub_key, sample
from vaultloom.vault.store import Vault


def vault_event_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordered events for each user-group pair, each with its previous event."""
    return event_history(read_inherited_vault(spark, data_dir))


def vault_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy that satisfies key constraints and count dropped and retained rows per table."""
    source_vault = read_inherited_vault(spark, data_dir)
    target_vault = Vault(
        create_workspace("repaired", source_vault[HISTORY]),
        source_vault.model,
        flat_layout,
    )
    return repair(source_vault, target_vault)


def vault_rekey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the vault with portable hash keys and return the old-to-new link key mapping.

    The original hash function is unavailable, so compatible keys cannot be generated for new rows.
    """
    source_vault = read_inherited_vault(spark, data_dir)
    model = replace(source_vault.model, keys=PORTABLE)
    key_maps = rekey(
        source_vault,
        Vault(create_workspace("rekeyed", source_vault[HISTORY]), model, flat_layout),
    )
    return count_migrated_history(source_vault, HISTORY, key_maps[ACTIVITY]).selectExpr(
        "old_key AS old_link_key",
        "user_id",
        "group_id",
        "new_key AS new_link_key",
        "history_rows",
    )


def vault_erase_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy without deleted users, null out their inviter references, and count changes."""
    vault = read_inherited_vault(spark, data_dir)
    users_to_erase = deleted_users(read(spark, data_dir, "user_profiles"))
    target = create_workspace("erased", vault[HISTORY])
    return erase(vault, USERS, users_to_erase, {HISTORY: "user_id_from"}, target)


def vault_consistent_sample(
    spark: SparkSession, data_dir: str, fraction: float = 0.1
) -> DataFrame:
    """Write a sample of users with all their links and history, and return row counts per user.

    Unlike per-table sampling, this creates no orphan rows, so it can seed a test environment.
    """
    vault = read_inherited_vault(spark, data_dir)
    sampled_vault = sample(
        vault, USERS, fraction, create_workspace("sample", vault[HISTORY])
    )
    return count_rows_per_hub_key(sampled_vault, USERS, HISTORY)


def sat_archive_history(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[datetime] = (datetime(2023, 7, 1), datetime(2024, 1, 1)),
) -> DataFrame:
    """Archive superseded history at each cutoff in order and return all live and archived rows.

    Each link's state as of the cutoff stays in the live table. Archived rows have `archive_cutoff`.
    """
    history = read(spark, data_dir, "wh_s_auth_history")
    live_table = _store_copy(
        create_workspace("vault", history), HISTORY.table, HISTORY, history
    )
    archives = [archive_history(live_table, HISTORY, cutoff) for cutoff in cutoffs]
    return union_all([live_table.read(), archives[-1].read().drop("run")])


def vault_rollback_load(
    spark: SparkSession,
    data_dir: str,
    source: str = "s3",
    start: datetime = datetime(2024, 3, 1),
    end: datetime = datetime(2024, 4, 1),
) -> DataFrame:
    """Copy the vault, roll back a source's loads in a time range, and return the outcome per key.

    Hub and link rows still referenced by the remaining history are retained.
    """
    vault = read_inherited_vault(spark, data_dir)
    namespace = create_workspace("vault", vault[HISTORY])

    def copy_table(entity: Entity) -> Table:
        return _store_copy(namespace, vault.name(entity), entity, vault[entity])

    tables = run_concurrently(spark, vault.model.entities, copy_table)
    return union_with_label(
        "table_name", roll_back(vault.model, tables, source, start, end)
    )


def vault_export_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the vault's events as text files that another warehouse can stage without rejects."""
    vault = read_inherited_vault(spark, data_dir)
    return export_source(vault, HISTORY, create_workspace("export", vault[HISTORY]))


def _store_copy(
    namespace: Namespace, table_name: str, entity: Entity, rows: DataFrame
) -> Table:
    layout = replace(
        standard_layout(entity, DEFAULT_LOAD_STAMP.load_dt.date()), segment_by=None
    )
    return namespace.store(table_name, rows, layout)
