"""Vault storage with two load modes: full refresh and insert-only incremental load.

Both first materialize the deduplicated source rows, validated against the hubs, in the shared
scratch directory. Every table is either derived from that snapshot or is a hub used to validate it.
This keeps the tables consistent, and an unreadable or rejected source leaves them unchanged.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, broadcast, explode, expr, lit

from vaultloom.concurrency import run_concurrently, side_by_side
from vaultloom.operators.constraints import count_rows
from vaultloom.operators.frames import union_all
from vaultloom.operators.merge import append_new, build_delete_replacement
from vaultloom.operators.partitions import compact, merge_aged_partitions
from vaultloom.operators.segments import (
    split_by_segments,
    find_stored_matches,
    find_new_rows,
)
from vaultloom.operators.swaps import finish_swap, swap_partitions
from vaultloom.sources.layouts import ByColumns, Layout
from vaultloom.sources.scratch import (
    Materialized,
    materialize_if_large,
    materialize_and_clean_up,
    scratch_scope,
)
from vaultloom.sources.sizes import fits_broadcast, is_small
from vaultloom.sources.tables import Namespace, Table
from vaultloom.vault import entities
from vaultloom.vault.contents import VaultContents
from vaultloom.vault.entities import MISSING_HUB, NULL_KEY, Candidates
from vaultloom.vault.model import (
    Entity,
    Hub,
    Link,
    LoadStamp,
    Satellite,
    VaultModel,
    standard_layout,
)

log = logging.getLogger(__name__)

# Matches quarantined rows that are no longer missing a hub row.
_RELEASED_CONDITION = (
    f"held_since IS NOT NULL AND reason IS DISTINCT FROM '{MISSING_HUB}'"
)

# Hash keys shorter than this are checked for collisions during loads.
_SAFE_KEY_BITS = 128
_TOLERATED_COLLISION_RISK = 0.001


@dataclass(frozen=True)
class SourceCounts:
    """Counts of input rows and of rows with unresolved hub references, including duplicates."""

    input_rows: int
    null_key_rows: int
    missing_hub_rows: int


@dataclass(frozen=True)
class RefreshReport:
    """Source row counts and resulting per-table row counts for a full refresh."""

    census: SourceCounts
    row_counts: dict[str, int]


class UnresolvedRowsError(ValueError):
    """Raised when a strict refresh finds unresolved hub references. No table is modified."""

    def __init__(self, source_counts: SourceCounts):
        super().__init__(
            f"of {source_counts.input_rows} rows, {source_counts.null_key_rows} have a null key"
            f" and {source_counts.missing_hub_rows} name an id that no hub holds"
        )
        self.census = source_counts


class KeyCollisionError(ValueError):
    """Raised when two link rows collide on a short hash key, which would merge their history."""


class Vault:
    """A model's tables and source quarantine table in a namespace, created if they do not exist."""

    def __init__(
        self,
        namespace: Namespace,
        model: VaultModel,
        layout: Callable[[Entity, date], Layout] = standard_layout,
    ):
        self.namespace = namespace
        self.model = model
        self._spark = namespace.spark
        self._layout = layout
        self._tables = {entity: self._open(entity) for entity in model.entities}
        self.quarantine = namespace.table(
            f"{model.source.name}_unresolved",
            f"{model.source.schema}, copies bigint, reason string, held_since date",
            Layout(ByColumns("reason", "held_since")),
        )

    def table(self, entity: Entity, as_of: date | None = None) -> Table:
        """Return an entity's table, set to write with the partition layout in effect on `as_of`."""
        return replace(
            self._tables[entity], layout=self._layout(entity, as_of or date.today())
        )

    def contents(self) -> VaultContents:
        """Return the stored tables for reading, validation and copying."""
        splits = dict(
            zip(self._tables, zip(*split_by_segments(*self._tables.values())))
        )
        frames = {
            **self._foreign_hubs(),
            **{entity: union_all(splits[entity]) for entity in splits},
        }
        for link in self.model.links:
            first_role = link.roles[0]
            if (
                first_role.hub not in splits
                or self._tables[link].layout.segment_by != first_role.key
            ):
                del splits[link]
        return VaultContents(self.model, frames, sound=True, pieces=splits)

    def row_counts(self) -> dict[str, int]:
        """Log and return per-table row counts, warning if a link's collision risk is too high."""
        counts = count_rows(
            {table.name: table.scan() for table in self._tables.values()}
        )
        for link in self.model.links:
            risk = self.model.keys.collision_risk(counts[link.table])
            if risk > _TOLERATED_COLLISION_RISK:
                log.warning(
                    "%s needs wider keys: they collide with chance %.3f",
                    link.table,
                    risk,
                )
        return counts

    def refresh(
        self, source_df: DataFrame, stamp: LoadStamp | None = None, strict: bool = False
    ) -> RefreshReport:
        """Run a full refresh, overwriting hubs, then links, then satellites.

        Rows with unresolved hub references overwrite the quarantine or, if `strict`, raise
        `UnresolvedRowsError`. To recover from an interrupted refresh, rerun it.
        """
        stamp = stamp or LoadStamp()
        self.recover()
        with scratch_scope():
            candidates = self.hub_candidates(source_df)
            resolved = self.resolve_whole(source_df, candidates)
            source_counts = SourceCounts(**resolved.metrics)
            if strict and (
                source_counts.null_key_rows or source_counts.missing_hub_rows
            ):
                raise UnresolvedRowsError(source_counts)
            for link in self.model.links:
                self._refuse_collisions(
                    link, entities.build_link_rows(self.model, link, resolved.rows)
                )
            with side_by_side(self._spark) as submit:
                submit(self.replace_quarantine, resolved.rows, stamp)
                self._replace_all(resolved.rows, candidates, stamp)
        return RefreshReport(source_counts, self.row_counts())

    def extend(
        self,
        source_df: DataFrame,
        stamp: LoadStamp | None = None,
        on_written: Callable[[Entity], None] | None = None,
    ) -> dict[str, int]:
        """Insert new rows from `source_df` and quarantined rows whose hub rows have since arrived.

        The load is idempotent and can be rerun after stopping at any table: inserts are
        deduplicated against each table's existing keys, and rows leave quarantine only after they
        are written to the satellites. `on_written` is called as each table completes. Returns the
        number of rows inserted per table.

        The batch is aligned with the stored segments, so they are never shuffled. The quarantine
        is appended to, and only its date partitions containing released rows are rewritten.
        """
        stamp = stamp or LoadStamp()
        columns = self.model.source.columns
        self.recover()
        with scratch_scope():
            resolved = self._resolve_increment(source_df)
            with side_by_side(self._spark) as submit:
                if resolved["unresolved"]:
                    unresolved_df = self._unresolved(resolved.rows, stamp)
                    submit(
                        append_new, self.quarantine, unresolved_df, [*columns, "reason"]
                    )
                insert_counts = self._insert_new(
                    self.model.entities, resolved.rows, stamp, on_written
                )
            if resolved["released"]:
                released_df = resolved.rows.where(_RELEASED_CONDITION).withColumn(
                    "reason", lit(MISSING_HUB)
                )
                swap_partitions(
                    build_delete_replacement(self.quarantine, released_df, columns)
                )
        return insert_counts

    def extend_hubs(
        self, source_df: DataFrame, stamp: LoadStamp | None = None
    ) -> dict[str, int]:
        """Insert only new hub rows from `source_df`, so another model's links can reference them."""
        self.recover()
        with scratch_scope():
            return self._insert_new(self.model.hubs, source_df, stamp or LoadStamp())

    def maintain(self, as_of: date) -> None:
        """Merge older partitions into monthly and yearly partitions, and compact small files."""
        self.recover()
        run_concurrently(
            self._spark,
            self._tables.values(),
            lambda table: compact(merge_aged_partitions(table, as_of)),
        )
        compact(self.quarantine)

    def recover(self) -> None:
        """Complete any interrupted partition swap. Called at the start of every load."""
        finish_swap(*self._tables.values(), self.quarantine)

    def hub_candidates(self, source_df: DataFrame) -> Candidates:
        """Materialize candidates for each hub that a large source loads and is validated against.

        A single pass per hub yields both the business keys it is missing and the rows to load.
        """
        if is_small(source_df):
            return {}
        model = self.model
        roles = entities.get_lookup_roles(self.model)
        lookup_hubs = {
            role.hub for role in roles if role.column == role.hub.business_key
        }
        return {
            hub: Materialized(entities.hub_candidates(model, hub, source_df)).rows
            for hub in lookup_hubs.intersection(model.hubs)
        }

    def resolve_whole(
        self, source_df: DataFrame, candidates: Candidates | None = None
    ) -> Materialized:
        """Materialize a full source with hub references resolved and `SourceCounts` as metrics."""
        model = self.model
        deduplicated_df = entities.deduplicate_with_counts(self.model, source_df)
        hubs = {
            **self._foreign_hubs(),
            **entities.build_source_hubs(model, source_df, candidates),
        }
        return materialize_and_clean_up(
            lambda: entities.resolve_hub_references(
                model, deduplicated_df, hubs, source_df, candidates
            ),
            input_rows="coalesce(sum(copies), 0)",
            null_key_rows=f"coalesce(sum(IF(reason = '{NULL_KEY}', copies, 0)), 0)",
            missing_hub_rows=f"coalesce(sum(IF(reason = '{MISSING_HUB}', copies, 0)), 0)",
        )

    def replace_quarantine(self, resolved_df: DataFrame, stamp: LoadStamp) -> None:
        """Overwrite the quarantine table with the unresolved rows of a full source."""
        self.quarantine.replace(self._unresolved(resolved_df, stamp))

    def _open(self, entity: Entity) -> Table:
        column_types = self.model.column_types(entity)
        schema = ", ".join(
            f"{column} {dtype}" for column, dtype in column_types.items()
        )
        return self.namespace.table(
            entity.table, schema, self._layout(entity, date.today())
        )

    def _foreign_hubs(self) -> dict[Hub, DataFrame]:
        """Return the stored hubs referenced by this model's links but loaded by another model."""
        referenced_hubs = {role.hub for link in self.model.links for role in link.roles}
        foreign_hubs = referenced_hubs - set(self.model.hubs)
        return {
            hub: self.namespace.existing(hub.table).snapshot() for hub in foreign_hubs
        }

    def _resolve_increment(self, source_df: DataFrame) -> Materialized:
        """Resolve and materialize a batch, plus any quarantined rows that now match a hub row."""
        model = self.model
        partitions = [
            partition
            for partition in self.quarantine.partitions()
            if partition[0] == MISSING_HUB
        ]
        quarantined_df = self.quarantine.snapshot(partitions).drop("reason")
        pending_df = union_all([source_df.select(model.source.columns), quarantined_df])
        hubs = {role.hub for role in entities.get_lookup_roles(model)}
        known_ids = {hub: self._known_ids(hub, source_df, pending_df) for hub in hubs}
        resolved_df = entities.resolve_hub_references(model, pending_df, known_ids)
        # Avoid double-counting a row that is redelivered while in quarantine.
        copies_expr = expr("greatest(count_if(copies IS NULL), max(copies)) AS copies")
        return Materialized(
            resolved_df.where(
                f"held_since IS NULL OR {entities.any_hub_found_sql(model)}"
            )
            .groupBy(resolved_df.drop("copies", "held_since").columns)
            .agg(copies_expr, expr("max(held_since) AS held_since")),
            unresolved="count(reason)",
            released=f"count_if({_RELEASED_CONDITION})",
        )

    def _known_ids(
        self, hub: Hub, source_df: DataFrame, pending_df: DataFrame
    ) -> DataFrame:
        """Return business keys that the hub will contain once `source_df` is loaded.

        The result includes at least those referenced by `pending_df`. Materializing it lets Spark
        plan joins using its actual size rather than the size of its source.
        """
        layout = self._layout(hub, date.today())
        table = self._tables.get(hub) or replace(
            self.namespace.existing(hub.table), layout=layout
        )
        stored_df = table.snapshot()
        if not is_small(stored_df):
            roles = [
                role
                for role in entities.get_lookup_roles(self.model)
                if role.hub is hub
            ]
            id_expr = explode(array(*(role.column for role in roles))).alias(
                hub.business_key
            )
            lookup_keys_df = entities.with_hash_keys(
                self.model, hub, pending_df.select(id_expr).dropna().distinct()
            )
            stored_df = find_stored_matches(
                table, lookup_keys_df, hub.natural_key, deferred=True
            )
        incoming_dfs = (
            [entities.filter_hub_source(hub, source_df)]
            if hub in self.model.hubs
            else []
        )
        ids_df = union_all(
            df.select(hub.business_key) for df in [stored_df, *incoming_dfs]
        )
        known_ids_df = materialize_if_large(ids_df)
        # Small lookups are not salted, so force a broadcast to stop Spark choosing a shuffle join.
        return broadcast(known_ids_df) if fits_broadcast(known_ids_df) else known_ids_df

    def _unresolved(self, resolved_df: DataFrame, stamp: LoadStamp) -> DataFrame:
        held_since_expr = f"DATE '{stamp.load_dt.date()}' AS held_since"
        return entities.get_unresolved_rows(self.model, resolved_df).selectExpr(
            "*", held_since_expr
        )

    def _refuse_collisions(self, link: Link, df: DataFrame) -> None:
        """Raise if short hash keys collide. The check requires a shuffle of all the link's keys."""
        if self.model.keys.bits < _SAFE_KEY_BITS:
            if (
                collision_count := df.groupBy(link.key)
                .count()
                .where("count > 1")
                .count()
            ):
                raise KeyCollisionError(
                    f"{collision_count} keys of {link.table} collide; rekey the vault"
                )

    def _replace_all(
        self, resolved_df: DataFrame, candidates: Candidates, stamp: LoadStamp
    ) -> None:
        def replace_table(entity: Entity) -> None:
            entity_df = stamp.apply(
                entities.build_entity_rows(self.model, entity, resolved_df, candidates)
            )
            self.table(entity, stamp.load_dt.date()).replace(entity_df)

        for layer in self.model.layers:
            run_concurrently(self._spark, layer, replace_table)

    def _insert_new(
        self,
        target_entities: Sequence[Entity],
        resolved_df: DataFrame,
        stamp: LoadStamp,
        on_written: Callable[[Entity], None] | None = None,
    ) -> dict[str, int]:
        """Find new rows for all target entities concurrently, then append them, parents first."""

        def append_new_rows(entity: Entity) -> None:
            with futures[entity].result() as new_rows:
                if new_rows["size"]:
                    self.table(entity, stamp.load_dt.date()).append(
                        stamp.apply(new_rows.rows)
                    )
            log.info("%s gained %d rows", entity.table, new_rows["size"])
            if on_written:
                on_written(entity)

        with side_by_side(self._spark) as submit:
            futures = {
                entity: submit(self._unseen_rows, entity, resolved_df)
                for entity in target_entities
            }
            for layer in self.model.layers:
                run_concurrently(
                    self._spark,
                    [entity for entity in layer if entity in target_entities],
                    append_new_rows,
                )
        return {
            entity.table: futures[entity].result()["size"] for entity in target_entities
        }

    def _unseen_rows(self, entity: Entity, resolved_df: DataFrame) -> Materialized:
        entity_df = entities.build_entity_rows(self.model, entity, resolved_df)
        table = self._tables[entity]
        # Only satellites allow partition pruning: a row's own timestamp determines which partition
        # could hold a duplicate, whereas a hub or link key may have been loaded at any time.
        can_prune = isinstance(entity, Satellite) and table.layout.partitioning.columns
        partitions = table.partitions_for(entity_df) if can_prune else None
        new_df = find_new_rows(
            table, entity_df, entity.natural_key, partitions, deferred=True
        )
        new_rows = Materialized(new_df, size="count(*)")
        if isinstance(entity, Link) and new_rows["size"]:
            self._refuse_collisions(
                entity, union_all([table.snapshot(), new_rows.rows])
            )
        return new_rows
