"""Migrate a vault from keys that cannot be recomputed to keys derived from its business keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from vaultloom.concurrency import run_concurrently, side_by_side
from vaultloom.operators.skew import flag_matches, skew_join
from vaultloom.operators.timeline import nulls_last
from vaultloom.vault.contents import VaultContents
from vaultloom.vault.entities import with_hash_keys
from vaultloom.vault.model import Entity, Hub, Link, Satellite
from vaultloom.vault.store import Vault

KeyMaps = dict[Hub | Link, DataFrame]


def rekey(old: VaultContents, target: Vault) -> KeyMaps:
    """Write a vault to `target` using the target's key scheme and return the stored key maps.

    `<table>_key_map` maps each hub or link `old_key` to its business keys and `new_key`.
    Merged rows keep the load time and record source of the earliest loaded row. Rows that do not
    resolve to a business key are written unchanged to `<table>_unmapped`.
    """
    model, spark = old.model, target.namespace.spark
    hubs_and_links = [*model.hubs, *model.links]
    maps = run_concurrently(
        spark, hubs_and_links, lambda entity: _store_key_map(old, entity, target)
    )
    with side_by_side(spark) as submit:
        for entity in model.entities:
            submit(_store_rekeyed, old, entity, maps, target)
            submit(_store_unmapped, old, entity, maps, target)
    return maps


def count_migrated_history(
    old: VaultContents, satellite: Satellite, key_map: DataFrame
) -> DataFrame:
    """Add `history_rows`, the number of distinct satellite rows per old key, to a key map."""
    history_counts = (
        old[satellite]
        .select(*satellite.identity)
        .distinct()
        .groupBy(expr(f"{satellite.key} AS old_key"))
        .agg(expr("count(*) AS history_rows"))
    )
    return skew_join(key_map, history_counts, ["old_key"]).fillna({"history_rows": 0})


def _store_key_map(old: VaultContents, entity: Hub | Link, target: Vault) -> DataFrame:
    ids = old.ids(entity).selectExpr(f"{entity.key} AS old_key", *entity.source_columns)
    keyed_df = with_hash_keys(target.model, entity, ids)
    key_map = keyed_df.selectExpr(*ids.columns, f"{entity.key} AS new_key")
    return target.namespace.store(f"{entity.table}_key_map", key_map).read()


def _store_rekeyed(
    old: VaultContents, entity: Entity, maps: KeyMaps, target: Vault
) -> None:
    if isinstance(entity, Satellite):
        new_keys = maps[entity.parent].selectExpr(f"old_key AS {entity.key}", "new_key")
        df = skew_join(old[entity], new_keys, [entity.key], "inner")
        df = df.drop(entity.key).withColumnRenamed("new_key", entity.key)
    elif isinstance(entity, Link):
        ids = old.decode(entity).drop(entity.key, *entity.role_keys)
        df = with_hash_keys(target.model, entity, ids)
    else:
        ids = old[entity].where(f"{entity.business_key} IS NOT NULL").drop(entity.key)
        df = with_hash_keys(target.model, entity, ids)

    table = target.table(entity)
    non_key_columns = [
        column for column in table.columns if column not in entity.identity
    ]
    order_by = nulls_last(
        "load_dt", *(column for column in non_key_columns if column != "load_dt")
    )
    earliest_row = expr(
        f"min_by(struct({', '.join(non_key_columns)}), struct({', '.join(order_by)})) AS _first"
    )
    table.replace(
        df.groupBy(*entity.identity)
        .agg(earliest_row)
        .select(*entity.identity, "_first.*")
    )


def _store_unmapped(
    old: VaultContents, entity: Entity, maps: KeyMaps, target: Vault
) -> None:
    df = stored_df = old[entity]
    mapped_checks = (
        [f"{entity.business_key} IS NOT NULL"] if isinstance(entity, Hub) else []
    )
    for foreign_key in entity.foreign_keys:
        mapped_keys = maps[foreign_key.parent].selectExpr(
            f"old_key AS {foreign_key.column}"
        )
        mapped_checks.append(f"_has_{foreign_key.column}")
        df = flag_matches(
            df, mapped_keys, [foreign_key.column], mapped_checks[-1], probe=stored_df
        )
    unmapped_df = df.where(f"NOT ({' AND '.join(mapped_checks)})").select(
        *stored_df.columns
    )
    target.namespace.store(f"{entity.table}_unmapped", unmapped_df)
