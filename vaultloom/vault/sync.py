"""Synchronize a vault with full source snapshots by applying only the differences."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from vaultloom.concurrency import run_concurrently, side_by_side
from vaultloom.operators.frames import union_with_label, union_all
from vaultloom.operators.merge import changed_rows, build_delete_replacement
from vaultloom.operators.swaps import Replacement, swap_partitions
from vaultloom.sources.delimited import REJECT_REASON_COLUMN, accepted, rejected
from vaultloom.sources.layouts import ByColumns, Layout
from vaultloom.sources.scratch import Materialized, scratch_scope
from vaultloom.vault import entities
from vaultloom.vault.contents import VaultContents
from vaultloom.vault.model import LOAD_COLUMNS, Entity, Hub, LoadStamp
from vaultloom.vault.store import Vault


class SnapshotSync:
    """Applies numbered snapshots in ascending order and records their changes in a change log.

    Unlike a full refresh, this preserves the load time of unchanged rows and rewrites only
    partitions with deletes. The `changes` table has one row per 'insert' or 'delete', with business
    keys in place of hash keys.
    """

    def __init__(self, vault: Vault):
        self.vault = vault
        model = vault.model
        source_types = {field.name: field.type for field in model.source.fields}
        column_types = {
            name: source_types[name]
            for link in model.links
            for name in link.source_columns
        }
        for entity in (*model.hubs, *model.satellites):
            excluded = {entity.key, *LOAD_COLUMNS}
            column_types |= {
                name: dtype
                for name, dtype in model.column_types(entity).items()
                if name not in excluded
            }
        value_schema = ", ".join(
            f"{name} {dtype}" for name, dtype in column_types.items()
        )
        self.changes = vault.namespace.table(
            f"{model.source.name}_changes",
            f"table_name string, {value_schema}, change string, delivery int",
            Layout(ByColumns("delivery")),
        )
        self.rejects = vault.namespace.table(
            f"{model.source.name}_snapshot_rej",
            f"rejected_data string, {REJECT_REASON_COLUMN} string, delivery int",
            Layout(ByColumns("delivery")),
        )

    def apply(
        self, lines_df: DataFrame, delivery: int, stamp: LoadStamp | None = None
    ) -> None:
        """Idempotently update the vault to match a full refresh from the valid `line` values.

        Changes are logged before they are applied. Rerunning an interrupted sync applies the
        remaining differences without modifying the change log.
        """
        vault, stamp, spark = self.vault, stamp or LoadStamp(), self.changes.spark
        recorded_deliveries = {int(number) for (number,) in self.changes.partitions()}
        if delivery < max(recorded_deliveries, default=delivery):
            raise ValueError(
                f"delivery {delivery} is older than {max(recorded_deliveries)}, which is applied"
            )
        vault.recover()
        tables = {
            entity: vault.table(entity, stamp.load_dt.date())
            for entity in vault.model.entities
        }

        def compute_diff(entity: Entity) -> Materialized:
            desired_df = entities.build_entity_rows(
                vault.model, entity, resolved_df, candidates
            )
            return self._differences(entity, desired_df, stored_dfs[entity])

        def apply_inserts(entity: Entity) -> None:
            if diffs[entity]["inserts"]:
                inserts_df = (
                    diffs[entity].rows.where("change = 'insert'").drop(*LOAD_COLUMNS)
                )
                tables[entity].append(stamp.apply(inserts_df))

        def prepare_deletes(entity: Entity) -> Replacement:
            deletes_df = diffs[entity].rows.where("change = 'delete'")
            return build_delete_replacement(
                tables[entity], deletes_df, self._compared(entity)
            )

        with scratch_scope(), side_by_side(spark) as submit:
            rejected_data_expr = (
                f"IF({REJECT_REASON_COLUMN} IS NULL, NULL, line) AS rejected_data"
            )
            parsed_df = vault.model.source.parse(lines_df.select("line"))
            parsed_df = Materialized(
                parsed_df.selectExpr("* EXCEPT (line)", rejected_data_expr)
            ).rows
            submit(
                self.rejects.rewrite,
                rejected(parsed_df).withColumn("delivery", lit(delivery)),
            )
            candidates = vault.hub_candidates(accepted(parsed_df))
            resolved_df = vault.resolve_whole(accepted(parsed_df), candidates).rows
            submit(vault.replace_quarantine, resolved_df, stamp)
            stored_dfs = run_concurrently(
                spark, tables, lambda entity: tables[entity].snapshot().drop("load_src")
            )
            diffs = run_concurrently(spark, tables, compute_diff)
            if delivery not in recorded_deliveries:
                self._record(diffs, stored_dfs, delivery)
            entities_with_deletes = [
                entity for entity in tables if diffs[entity]["deletes"]
            ]
            swap_partitions(
                *run_concurrently(
                    spark, entities_with_deletes, prepare_deletes
                ).values()
            )
            for layer in vault.model.layers:
                run_concurrently(spark, layer, apply_inserts)

    def _compared(self, entity: Entity) -> list[str]:
        return [
            name
            for name in self.vault.table(entity).columns
            if name not in LOAD_COLUMNS
        ]

    def _differences(
        self, entity: Entity, desired_df: DataFrame, stored_df: DataFrame
    ) -> Materialized:
        return Materialized(
            changed_rows(desired_df, stored_df, self._compared(entity)),
            inserts="count_if(change = 'insert')",
            deletes="count_if(change = 'delete')",
        )

    def _record(
        self,
        diffs: Mapping[Entity, Materialized],
        stored_dfs: Mapping[Entity, DataFrame],
        delivery: int,
    ) -> None:
        """Write the change log, decoding deleted rows via their parents, which are still stored."""

        def with_business_keys(entity: Entity, diff_df: DataFrame) -> DataFrame:
            if isinstance(entity, Hub):
                return diff_df
            deletes_df = diff_df.where("change = 'delete'").select(
                "change", *stored_dfs[entity].columns
            )
            contents = VaultContents(
                self.vault.model, {**stored_dfs, entity: deletes_df}, sound=True
            )
            return union_all(
                [diff_df.where("change = 'insert'"), contents.decode(entity)]
            )

        changes_by_table = {
            entity.table: with_business_keys(entity, diff.rows)
            for entity, diff in diffs.items()
        }
        changes_df = union_with_label("table_name", changes_by_table).selectExpr(
            "*", f"{delivery} AS delivery"
        )
        self.changes.rewrite(changes_df)
