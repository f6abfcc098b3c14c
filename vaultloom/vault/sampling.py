"""Sample a vault by hub key, retaining all rows for each sampled key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from vaultloom.operators.frames import union_all
from vaultloom.operators.skew import skew_join
from vaultloom.sources.tables import Namespace
from vaultloom.vault.contents import VaultContents
from vaultloom.vault.model import Hub, Link, Satellite

_HASH_BUCKETS = 1 << 32


def sample(
    vault: VaultContents, hub: Hub, fraction: float, target: Namespace, seed: int = 0
) -> VaultContents:
    """Write a fraction of a hub's keys to `target` with all their links, history and other parents.

    Sampling is hash-based and deterministic, so a larger fraction yields a superset of a smaller
    one. Each link is sampled on its first role in that hub. Referential integrity is preserved.
    """
    model = vault.model

    def build_predicate(key: str) -> str:
        return f"pmod(xxhash64('sample', {seed}, {key}), {_HASH_BUCKETS}) < {int(fraction * _HASH_BUCKETS)}"

    def sample_link(link: Link) -> DataFrame:
        key = next((role.key for role in link.roles if role.hub is hub), None)
        if key is None:
            return vault[link].where("false")
        return skew_join(
            vault[link].where(build_predicate(key)),
            sampled_keys_df.toDF(key),
            [key],
            "semi",
        )

    sampled_keys_df = (
        vault[hub].where(build_predicate(hub.key)).select(hub.key).distinct()
    )
    sampled_links = vault.copy_to(
        target, {link: sample_link(link) for link in model.links}
    )

    key_dfs = _get_referenced_keys(vault, sampled_links)
    key_dfs[hub].append(sampled_keys_df)
    hubs_and_satellites = {}
    for entity in (*model.hubs, *model.satellites):
        required_keys_df = union_all(
            key_dfs[entity.parent if isinstance(entity, Satellite) else entity]
        )
        hubs_and_satellites[entity] = skew_join(
            vault[entity], required_keys_df.distinct(), [entity.key], "semi"
        )
    frames = {
        **sampled_links.frames,
        **vault.copy_to(target, hubs_and_satellites).frames,
    }
    return VaultContents(model, frames, vault.sound)


def count_rows_per_hub_key(
    vault: VaultContents, hub: Hub, satellite: Satellite
) -> DataFrame:
    """Count the rows in a satellite and in its parent link for each hub key."""
    link = satellite.parent
    role = next(role for role in link.roles if role.hub is hub)
    satellite_counts_df = (
        vault[satellite].groupBy(link.key).agg(expr("count(*) AS satellite_rows"))
    )
    link_counts_df = (
        vault[link].groupBy(expr(f"{role.key} AS {hub.key}"), link.key).count()
    )
    totals_df = (
        skew_join(link_counts_df, satellite_counts_df, [link.key], probe=vault[link])
        .groupBy(hub.key)
        .agg(
            expr("sum(count) AS link_rows"),
            expr("sum(satellite_rows) AS satellite_rows"),
        )
    )
    hub_keys_df = vault[hub].select(hub.key).distinct()
    return hub_keys_df.join(totals_df, hub.key, "left").fillna(
        0, ["link_rows", "satellite_rows"]
    )


def _get_referenced_keys(
    vault: VaultContents, sampled_links: VaultContents
) -> dict[Hub | Link, list[DataFrame]]:
    """Map each hub and link to DataFrames of its keys that appear in the sampled links."""
    key_dfs = {
        hub: [vault[hub].select(hub.key).where("false")] for hub in vault.model.hubs
    }
    for link in vault.model.links:
        key_dfs[link] = [sampled_links[link].select(link.key)]
        for role in link.roles:
            key_dfs[role.hub].append(
                sampled_links[link].selectExpr(f"{role.key} AS {role.hub.key}")
            )
    return key_dfs
