"""DataFrame access to vault tables, with lookups from hash keys to business keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from vaultloom.concurrency import run_concurrently
from vaultloom.operators.constraints import find_orphan_keys
from vaultloom.operators.frames import union_all
from vaultloom.operators.skew import skew_join
from vaultloom.sources.scratch import materialize_if_large
from vaultloom.sources.tables import Namespace
from vaultloom.vault.model import Entity, Hub, Link, Role, Satellite, VaultModel

# Sentinel load time for rows with a null `load_dt`.
_MAX_TIMESTAMP_SQL = "TIMESTAMP_NTZ '9999-12-31 23:59:59.999999'"
_LOAD_DT_OR_MAX_SQL = f"coalesce(load_dt, {_MAX_TIMESTAMP_SQL})"


@dataclass(frozen=True)
class VaultContents:
    """The DataFrames for a model's tables.

    `sound` assumes unique keys, which this library's loads guarantee, and skips deduplication on
    read. Leave it off if uniqueness was never enforced. `prefix` is prepended to the model's table
    names. `pieces` holds the tables as split by `split_by_segments`, provided that each link is
    co-located with its first hub.
    """

    model: VaultModel
    frames: Mapping[Entity, DataFrame]
    sound: bool = False
    prefix: str = ""
    pieces: Mapping[Entity, Sequence[DataFrame]] = field(default_factory=dict)

    def __getitem__(self, entity: Entity) -> DataFrame:
        return self.frames[entity]

    def name(self, entity: Entity) -> str:
        return self.prefix + entity.table

    def by_name(self) -> dict[str, DataFrame]:
        return {self.name(entity): self[entity] for entity in self.model.entities}

    def copy_to(
        self, target: Namespace, subsets: Mapping[Entity, DataFrame]
    ) -> VaultContents:
        """Write the given table subsets to `target` and return the written contents."""

        def write_subset(entity: Entity) -> DataFrame:
            return target.store(
                entity.table, subsets[entity].select(self[entity].columns)
            ).read()

        return VaultContents(
            self.model,
            run_concurrently(target.spark, subsets, write_subset),
            self.sound,
        )

    def around(
        self, satellite: Satellite, subset_df: DataFrame, also: str = "false"
    ) -> VaultContents:
        """Return a vault with the satellite limited to `subset_df`, to decode a few rows cheaply.

        A parent link is pruned to the rows matching the SQL predicate `also`, plus any other keys
        in `subset_df`, which are found in one scan. Pruned link rows are never joined to a hub.
        """
        link = satellite.parent
        frames = {**self.frames, satellite: subset_df}
        if isinstance(link, Link):
            filtered_df = self[link].where(also)
            missing_keys = (
                find_orphan_keys(subset_df, link.key, filtered_df, link.key)
                .select("missing_key")
                .toDF(link.key)
            )
            referenced_df = self[link].join(
                materialize_if_large(missing_keys), link.key, "semi"
            )
            frames[link] = materialize_if_large(union_all([filtered_df, referenced_df]))
        return replace(self, frames=frames, pieces={})

    def ids(self, entity: Hub | Link) -> DataFrame:
        """Return the distinct mappings from hash key to business keys.

        `known_since` is the earliest load time at which all rows behind a mapping were present.
        Orphans and null business keys are excluded.
        """
        if isinstance(entity, Hub):
            return self._hub_ids(entity, self[entity])
        return self._once(self.decode(entity), [entity.key, *entity.source_columns])

    def decode(
        self, entity: Link | Satellite, parent_ids: DataFrame | None = None
    ) -> DataFrame:
        """Join stored rows to their business keys and `known_since`, returning one row per match.

        For a satellite, pass `parent_ids` to reuse an existing `ids` result for its parent.
        """
        stored_df = self[entity]
        if isinstance(entity, Satellite):
            parent_df = self.ids(entity.parent) if parent_ids is None else parent_ids
            return _join_parent_ids(
                _with_known_since(stored_df), parent_df, entity.key, stored_df
            )
        if entity in self.pieces:
            first_role, *remaining_roles = entity.roles
            segment_pairs = zip(self.pieces[entity], self.pieces[first_role.hub])
            df = union_all(
                _join_parent_ids(
                    _with_known_since(link_df),
                    self._role_ids(first_role, hub_df),
                    first_role.key,
                    link_df if i else None,
                )
                for i, (link_df, hub_df) in enumerate(segment_pairs)
            )
        else:
            df = _with_known_since(stored_df)
            remaining_roles = entity.roles
        for role in remaining_roles:
            df = _join_parent_ids(
                df, self._role_ids(role, self[role.hub]), role.key, stored_df
            )
        return df

    def facts(self, satellite: Satellite) -> DataFrame:
        """Return a satellite's distinct business keys and payloads, with `known_since`."""
        columns = [*satellite.parent.source_columns, *satellite.payload]
        return self._once(self.decode(satellite), columns)

    def _hub_ids(self, hub: Hub, hub_df: DataFrame) -> DataFrame:
        non_null_df = hub_df.where(f"{hub.business_key} IS NOT NULL")
        return self._once(_with_known_since(non_null_df), [hub.key, hub.business_key])

    def _role_ids(self, role: Role, hub_df: DataFrame) -> DataFrame:
        return self._hub_ids(role.hub, hub_df).toDF(
            role.key, role.column, "known_since"
        )

    def _once(self, df: DataFrame, columns: list[str]) -> DataFrame:
        if self.sound:
            return df.select(*columns, "known_since")
        return df.groupBy(*columns).agg(expr("min(known_since) AS known_since"))


def _with_known_since(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", f"{_LOAD_DT_OR_MAX_SQL} AS known_since")


def _join_parent_ids(
    df: DataFrame, parent_df: DataFrame, key: str, probe: DataFrame | None
) -> DataFrame:
    """Add parent business keys. Detect skew from `probe`, or use a plain join if it is None."""
    parent_df = parent_df.withColumnRenamed("known_since", "_parent_since")
    if probe is None:
        df = df.join(parent_df, key)
    else:
        df = skew_join(df, parent_df, [key], "inner", probe)
    known_since = expr("greatest(known_since, _parent_since)")
    return df.withColumn("known_since", known_since).drop("_parent_since")
