"""Erase business keys from a vault, cascading the delete to all dependent rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from vaultloom.operators.frames import union_with_label, union_all
from vaultloom.operators.skew import flag_matches, skew_join
from vaultloom.sources.scratch import Materialized
from vaultloom.sources.tables import Namespace
from vaultloom.vault.audit import IntegrityError
from vaultloom.vault.contents import VaultContents
from vaultloom.vault.model import Entity, Hub, Link, Satellite


def erase(
    vault: VaultContents,
    hub: Hub,
    ids: DataFrame,
    payload_references: Mapping[Satellite, str],
    target: Namespace,
) -> DataFrame:
    """Copy a hub and its dependents to `target` without the business keys in `ids`, and verify.

    Every hash key that the hub maps to one of `ids` is deleted, with its links and satellites.
    `payload_references` names payload columns that hold the hub's business keys: erased values are
    set to null in the remaining rows. Returns removed, blanked and remaining row counts per table.
    """
    ids = _materialize_distinct_values(ids, hub.business_key)
    keys = _materialize_distinct_values(
        skew_join(vault[hub], ids, [hub.business_key], "semi"), hub.key
    )
    retained = _cascade_delete(vault, hub, keys)
    blanked = {}
    for satellite, column in payload_references.items():
        df = retained.get(satellite, vault[satellite])
        df = flag_matches(
            df, ids.toDF(column), [column], "_erased", probe=vault[satellite]
        )
        blanked[satellite] = df.where("_erased")
        retained[satellite] = df.withColumn(
            column, expr(f"IF(_erased, NULL, {column})")
        )

    target_vault = vault.copy_to(target, retained)
    _verify_absent(ids, target_vault, {hub: hub.business_key, **payload_references})
    reports = {
        vault.name(entity): _build_erasure_report(
            vault[entity], target_vault[entity], blanked.get(entity)
        )
        for entity in retained
    }
    return union_with_label("table_name", reports)


def _cascade_delete(
    vault: VaultContents, hub: Hub, keys: DataFrame
) -> dict[Entity, DataFrame]:
    """Return the rows remaining in a hub and its dependent tables after deleting `keys`."""
    retained = {hub: skew_join(vault[hub], keys, [hub.key], "anti")}
    deleted_keys = {hub: keys}
    for entity in (*vault.model.links, *vault.model.satellites):
        stored_df, deleted_dfs = vault[entity], []
        for foreign_key in entity.foreign_keys:
            if foreign_key.parent in deleted_keys:
                join_keys = [foreign_key.column]
                parent_keys = deleted_keys[foreign_key.parent].toDF(*join_keys)
                deleted_dfs.append(skew_join(stored_df, parent_keys, join_keys, "semi"))
                retained[entity] = skew_join(
                    retained.get(entity, stored_df),
                    parent_keys,
                    join_keys,
                    "anti",
                    probe=stored_df,
                )
        if deleted_dfs and isinstance(entity, Link):
            deleted_keys[entity] = _materialize_distinct_values(
                union_all(deleted_dfs), entity.key
            )
    return retained


def _materialize_distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Materialize a column's distinct values so that Spark has an accurate size estimate."""
    return Materialized(df.select(column).distinct()).rows


def _verify_absent(
    ids: DataFrame, vault: VaultContents, columns: Mapping[Entity, str]
) -> None:
    stored_ids = union_all(
        vault[entity].selectExpr(f"{column} AS id")
        for entity, column in columns.items()
    )
    remaining_count = stored_ids.distinct().join(ids.toDF("id"), "id", "semi").count()
    if remaining_count:
        raise IntegrityError(f"{remaining_count} erased ids are still stored")


def _build_erasure_report(
    before_df: DataFrame, after_df: DataFrame, blanked_df: DataFrame | None
) -> DataFrame:
    parts = {"before": before_df.select(), "after": after_df.select()}
    if blanked_df is not None:
        parts["blanked"] = blanked_df.select()
    return union_with_label("part", parts).selectExpr(
        "count_if(part = 'before') - count_if(part = 'after') AS removed_rows",
        "count_if(part = 'blanked') AS blanked_rows",
        "count_if(part = 'after') AS rows_after",
    )
