"""Derive hub, link, satellite and quarantine rows from source rows, without writing to the vault."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from vaultloom.operators.constraints import find_orphan_keys
from vaultloom.operators.skew import flag_matches
from vaultloom.sources.scratch import Materialized
from vaultloom.sources.sizes import is_small
from vaultloom.vault.model import Entity, Hub, Link, Role, Satellite, VaultModel

NULL_KEY = "null_key"
MISSING_HUB = "missing_hub"

# Precomputed `hub_candidates` for some hubs, reused to avoid rescanning the source.
Candidates = Mapping[Hub, DataFrame]

_UNREGISTERED = "_unregistered"


def filter_hub_source(hub: Hub, source_df: DataFrame) -> DataFrame:
    """Return the source rows that have a non-null business key and meet the hub's condition."""
    return source_df.where(_all_roles_found_sql(hub))


def build_hub_rows(model: VaultModel, hub: Hub, source_df: DataFrame) -> DataFrame:
    """Build one hub row, with its hash key, per qualifying business key in `source_df`."""
    eligible_df = filter_hub_source(hub, source_df)
    if hub.earliest:
        min_exprs = [
            expr(f"min({source_column}) AS {column}")
            for column, source_column in hub.earliest.items()
        ]
        df = eligible_df.groupBy(hub.business_key).agg(*min_exprs)
    else:
        df = eligible_df.select(hub.business_key).distinct()
    return with_hash_keys(model, hub, df)


def hub_candidates(model: VaultModel, hub: Hub, source_df: DataFrame) -> DataFrame:
    """Return `build_hub_rows` output plus a flagged row for each key with no qualifying row."""
    eligible_sql = _all_roles_found_sql(hub)
    min_inputs = {
        column: f"IF({eligible_sql}, {source_column}, NULL)"
        for column, source_column in hub.earliest.items()
    }
    min_inputs[_UNREGISTERED] = f"({eligible_sql}) IS NOT TRUE"
    return build_hub_rows(
        model, replace(hub, condition=None, earliest=min_inputs), source_df
    )


def deduplicate_with_counts(model: VaultModel, source_df: DataFrame) -> DataFrame:
    """Deduplicate source rows, recording each row's occurrence count in `copies`."""
    return source_df.groupBy(*model.source.columns).agg(expr("count(*) AS copies"))


def resolve_hub_references(
    model: VaultModel,
    df: DataFrame,
    hubs: Mapping[Hub, DataFrame],
    probe: DataFrame | None = None,
    candidates: Candidates | None = None,
) -> DataFrame:
    """Validate source rows against the hubs, producing the input for the row builders below.

    Adds `reason`: null if a row can be loaded into all its target tables, 'missing_hub' if a link
    lacks only a hub row, and 'null_key' otherwise. Only hubs that may be missing a key are joined.
    `probe` has the same business keys as `df`: pass the raw rows when `df` is costly to compute.
    """
    roles = {role.key: role for link in model.links for role in link.roles}.values()
    for role in roles:
        if model.needs_lookup(role):
            hub_ids = hubs[role.hub].selectExpr(
                f"{role.hub.business_key} AS {role.column}"
            )
            use_candidates = candidates and role.column == role.hub.business_key
            source_ids = candidates.get(role.hub, probe) if use_candidates else probe
            df = _with_found_flag(df, hub_ids, role, probe, source_ids)
        else:
            df = df.selectExpr(
                "*", f"{role.column} IS NOT NULL AS {_found_column_name(role)}"
            )

    missing_hub_checks = [
        f"({_all_not_null_sql(link)} AND NOT ({_all_roles_found_sql(link)}))"
        for link in model.links
    ]
    required_columns = [hub.business_key for hub in model.hubs if not hub.condition]
    required_columns += [role.column for role in roles if not role.optional]
    null_key_checks = [
        f"{column} IS NULL" for column in dict.fromkeys(required_columns)
    ]
    return df.selectExpr(
        "*",
        f"""CASE WHEN {" OR ".join(missing_hub_checks) or "false"} THEN '{MISSING_HUB}'
                 WHEN {" OR ".join(null_key_checks) or "false"} THEN '{NULL_KEY}' END AS reason""",
    )


def build_source_hubs(
    model: VaultModel, source_df: DataFrame, candidates: Candidates | None = None
) -> dict[Hub, DataFrame]:
    """Build the rows of every hub from `source_df` alone."""
    return {
        hub: build_entity_rows(model, hub, source_df, candidates) for hub in model.hubs
    }


def build_link_rows(model: VaultModel, link: Link, resolved_df: DataFrame) -> DataFrame:
    """Build one row per fully resolved key combination, with its link, hub and business keys."""
    combinations = (
        resolved_df.where(_all_roles_found_sql(link))
        .select(*link.source_columns)
        .distinct()
    )
    return with_hash_keys(model, link, combinations)


def build_satellite_rows(
    model: VaultModel, satellite: Satellite, resolved_df: DataFrame
) -> DataFrame:
    """Build distinct payloads with parent hash and business keys. Input must be deduplicated."""
    parent = satellite.parent
    payload = [
        f"{source_column} AS {column}"
        for column, source_column in satellite.payload.items()
    ]
    df = resolved_df.where(_all_roles_found_sql(parent)).selectExpr(
        *parent.source_columns, *payload
    )
    if {*parent.source_columns, *satellite.payload.values()} != set(
        model.source.columns
    ):
        df = df.distinct()
    return with_hash_keys(model, parent, df).select(parent.key, *df.columns)


def build_entity_rows(
    model: VaultModel,
    entity: Entity,
    resolved_df: DataFrame,
    candidates: Candidates | None = None,
) -> DataFrame:
    """Build the rows of a hub, link or satellite from resolved, deduplicated source rows."""
    if candidates and entity in candidates:
        return candidates[entity].where(f"NOT {_UNREGISTERED}").drop(_UNREGISTERED)
    if isinstance(entity, Hub):
        return build_hub_rows(model, entity, resolved_df)
    if isinstance(entity, Link):
        return build_link_rows(model, entity, resolved_df)
    return build_satellite_rows(model, entity, resolved_df)


def get_unresolved_rows(model: VaultModel, resolved_df: DataFrame) -> DataFrame:
    """Return the rows to quarantine from resolved `deduplicate_with_counts` output."""
    return resolved_df.where("reason IS NOT NULL").select(
        *model.source.columns, "reason", "copies"
    )


def with_hash_keys(model: VaultModel, entity: Hub | Link, df: DataFrame) -> DataFrame:
    """Prepend hash keys derived from the business keys. A link key is the hash of its hub keys."""
    types = dict(df.dtypes)

    def derive_hub_key(column: str, alias: str) -> Column:
        return model.keys.for_ids(types[column]).derive(column).alias(alias)

    if isinstance(entity, Hub):
        return df.select(derive_hub_key(entity.business_key, entity.key), "*")
    df = df.select(
        *(derive_hub_key(role.column, role.key) for role in entity.roles), "*"
    )
    return df.select(model.keys.derive(*entity.role_keys).alias(entity.key), "*")


def get_lookup_roles(model: VaultModel) -> list[Role]:
    """Return the roles whose business keys may be missing from their hub."""
    return [
        role for link in model.links for role in link.roles if model.needs_lookup(role)
    ]


def any_hub_found_sql(model: VaultModel) -> str:
    """Return a SQL predicate matching resolved rows with at least one successful hub lookup."""
    return " OR ".join(map(_found_column_name, get_lookup_roles(model))) or "false"


def _with_found_flag(
    df: DataFrame,
    hub_ids: DataFrame,
    role: Role,
    probe: DataFrame | None,
    source_ids: DataFrame | None,
) -> DataFrame:
    """Flag whether a role's business key is in `hub_ids`. `source_ids` has every key in `probe`.

    A large source is joined to the keys missing from the hub. These are usually few enough to
    broadcast, which avoids shuffling the whole source.
    """
    join_keys = [role.column]
    found_column = _found_column_name(role)
    if probe is None or is_small(probe):
        return flag_matches(df, hub_ids, join_keys, found_column, probe)
    missing_ids = (
        find_orphan_keys(source_ids, role.column, hub_ids, role.column)
        .select("missing_key")
        .toDF(*join_keys)
    )
    flagged_df = flag_matches(
        df, Materialized(missing_ids).rows, join_keys, found_column, probe
    )
    return flagged_df.withColumn(
        found_column, expr(f"{role.column} IS NOT NULL AND NOT {found_column}")
    )


def _found_column_name(role: Role) -> str:
    return f"_found_{role.key}"


def _all_not_null_sql(entity: Hub | Link) -> str:
    return " AND ".join(f"{column} IS NOT NULL" for column in entity.source_columns)


def _all_roles_found_sql(entity: Hub | Link) -> str:
    if isinstance(entity, Hub):
        return f"{_all_not_null_sql(entity)} AND ({entity.condition or 'true'})"
    return " AND ".join(map(_found_column_name, entity.roles))
