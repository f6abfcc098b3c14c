"""Look up stored hash keys by business key, for vaults whose hash keys cannot be recomputed."""

from __future__ import annotations

from pyspark.sql import DataFrame

from vaultloom.operators.skew import fan_out_skew_join
from vaultloom.vault.contents import VaultContents
from vaultloom.vault.model import Link


def with_hub_keys(
    df: DataFrame, vault: VaultContents, link: Link, probe: DataFrame | None = None
) -> DataFrame:
    """Add the hub key for each link role, or null if the business key is null or unmatched.

    Keeps all input rows and ignores duplicate hub rows. A row with several hash keys fans out.
    """
    resolved_df = df
    probe = df if probe is None else probe
    for role in link.roles:
        hub_keys = vault.ids(role.hub).selectExpr(
            f"{role.hub.business_key} AS {role.column}", f"{role.hub.key} AS {role.key}"
        )
        resolved_df = fan_out_skew_join(resolved_df, hub_keys, [role.column], probe)
    return resolved_df.select(*df.columns, *link.role_keys)


def lookup_link_keys(df: DataFrame, vault: VaultContents, link: Link) -> DataFrame:
    """Return distinct business key combinations with their hub and link keys, null if unmatched."""
    ids = df.select(*link.source_columns)
    keyed_df = with_hub_keys(ids.distinct(), vault, link, probe=ids)
    stored_df = vault[link].select(*link.role_keys, link.key).distinct()
    has_null_key = " OR ".join(f"{key} IS NULL" for key in link.role_keys)

    def salt_null_keys(input_df: DataFrame) -> DataFrame:
        """Salt rows with a null hub key, which never match but would skew the shuffle."""
        return input_df.selectExpr("*", f"IF({has_null_key}, hash(*), 0) AS _salt")

    resolved_df = salt_null_keys(keyed_df).join(
        salt_null_keys(stored_df), [*link.role_keys, "_salt"], "left"
    )
    return resolved_df.select(*keyed_df.columns, link.key)
