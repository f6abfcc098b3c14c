"""Vault audit reports: key integrity, load history and reconciliation against staging."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from vaultloom.functions.literals import time_literal
from vaultloom.operators import constraints
from vaultloom.operators.frames import union_with_label, union_all
from vaultloom.vault.contents import VaultContents
from vaultloom.vault.model import Entity, Satellite


class IntegrityError(RuntimeError):
    """Raised when a vault violates the integrity guarantees of the job that wrote it."""


def repeated_keys(vault: VaultContents) -> DataFrame:
    """Find duplicate hub and link keys."""
    entities = [*vault.model.hubs, *vault.model.links]
    reports = {
        vault.name(entity): constraints.find_duplicate_keys(vault[entity], entity.key)
        for entity in entities
    }
    return union_with_label(
        "table_name", dict(zip(reports, _align_key_types(reports.values())))
    )


def orphans(vault: VaultContents) -> DataFrame:
    """Find link and satellite foreign keys that have no parent row, by constraint."""
    foreign_keys = [
        (child, fk) for child in vault.model.entities for fk in child.foreign_keys
    ]
    reports = _align_key_types(
        constraints.find_orphan_keys(
            vault[child], fk.column, vault[fk.parent], fk.parent.key
        )
        for child, fk in foreign_keys
    )
    return union_all(
        report.select(lit(f"fk_{fk.parent.table}").alias("constraint_name"), "*")
        for (_, fk), report in zip(foreign_keys, reports)
    )


def _align_key_types(reports: Iterable[DataFrame]) -> list[DataFrame]:
    """Convert each report's first column, the hash key, to hex if the key types differ."""
    reports = list(reports)
    if len({report.dtypes[0][1] for report in reports}) < 2:
        return reports
    return [
        report.withColumn(report.columns[0], F.hex(report[0])) for report in reports
    ]


def key_collisions(vault: VaultContents) -> DataFrame:
    """Find hash keys that map to multiple business keys, and vice versa."""
    reports = {
        vault.name(hub): constraints.find_key_collisions(
            vault[hub], hub.key, hub.business_key
        )
        for hub in vault.model.hubs
    }
    return union_with_label("table_name", reports)


def verify_integrity(vault: VaultContents) -> None:
    """Raise `IntegrityError` if any primary key is duplicated or any foreign key is orphaned."""
    hubs_by_key_type = defaultdict(list)
    for hub in vault.model.hubs:
        hubs_by_key_type[vault[hub].schema[hub.key].dataType].append(hub)
    non_hub_groups = [
        [entity] for entity in (*vault.model.links, *vault.model.satellites)
    ]
    violations_df = union_all(
        _find_constraint_violations(vault, group)
        for group in [*hubs_by_key_type.values(), *non_hub_groups]
    )
    external_fk_dfs = [
        constraints.find_orphan_keys(
            vault[child], fk.column, vault[fk.parent], fk.parent.key
        ).selectExpr(f"'fk_{fk.parent.table}' AS constraint_name")
        for child in vault.model.entities
        for fk in child.foreign_keys
        if fk.parent not in vault.model.entities
    ]
    violation_counts = dict(
        union_all([violations_df, *external_fk_dfs])
        .groupBy("constraint_name")
        .count()
        .collect()
    )
    if violation_counts:
        raise IntegrityError(f"keys at fault, by constraint: {violation_counts}")


def _find_constraint_violations(
    vault: VaultContents, entities: Sequence[Entity]
) -> DataFrame:
    """Return a `constraint_name` row for each duplicate key in, or orphan reference to, `entities`.

    The entities must share a key type. A single shuffle checks their primary keys and all foreign
    keys that reference them, so each link is scanned once for all its hubs.
    """
    key_columns = entities[0].identity
    key_dfs = [
        vault[entity].select(lit(tag), *entity.identity)
        for tag, entity in enumerate(entities)
    ]
    checks = [
        f"IF(_rows_{tag} > 1, 'pk_{entity.table}', NULL)"
        for tag, entity in enumerate(entities)
    ]
    for child in vault.model.entities:
        stack_args = []
        for fk in child.foreign_keys:
            if fk.parent in entities:
                tag, parent_tag = len(checks), entities.index(fk.parent)
                stack_args.append(f"{tag}, {fk.column}")
                is_orphan = f"_rows_{parent_tag} = 0 AND _rows_{tag} > 0"
                checks.append(f"IF({is_orphan}, 'fk_{fk.parent.table}', NULL)")
        if stack_args:
            stack_expr = f"stack({len(stack_args)}, {', '.join(stack_args)})"
            key_dfs.append(vault[child].selectExpr(stack_expr).dropna())
    counts_df = (
        union_all(df.toDF("_side", *key_columns) for df in key_dfs)
        .groupBy(*key_columns)
        .agg(
            *(
                expr(f"count_if(_side = {tag}) AS _rows_{tag}")
                for tag in range(len(checks))
            )
        )
    )
    violations_expr = f"explode(array({', '.join(checks)})) AS constraint_name"
    return (
        counts_df.where(f"coalesce({', '.join(checks)}) IS NOT NULL")
        .selectExpr(violations_expr)
        .dropna()
    )


def summarize_load_history(vault: VaultContents) -> DataFrame:
    """Return row counts, running totals and preceding idle days by table, source and load date."""
    daily_counts = {
        name: df.groupBy("load_src", expr("to_date(load_dt) AS load_date")).agg(
            expr("count(*) AS row_count")
        )
        for name, df in vault.by_name().items()
    }
    # Window partitions stay small: at most one row per calendar day.
    window_spec = "PARTITION BY table_name, load_src ORDER BY load_date NULLS LAST"
    return union_with_label("table_name", daily_counts).selectExpr(
        "*",
        f"sum(row_count) OVER ({window_spec}) AS running_rows",
        f"datediff(load_date, lag(load_date) OVER ({window_spec})) - 1 AS idle_days",
    )


def reconcile(
    vault: VaultContents, satellite: Satellite, staged_df: DataFrame, per: str
) -> DataFrame:
    """Count distinct staged, stored, missing and extra events, grouped by the ID column `per`.

    A single aggregation over the union replaces two deduplications and an outer join.
    """
    id_columns = satellite.parent.source_columns
    payload_exprs = [
        f"{source} AS {column}" for column, source in satellite.payload.items()
    ]
    source_df = staged_df.dropna(subset=id_columns).selectExpr(
        *id_columns, *payload_exprs, "true AS is_staged"
    )
    target_df = vault.decode(satellite).selectExpr(
        *id_columns, *satellite.payload, "false AS is_staged"
    )
    return (
        source_df.union(target_df)
        .groupBy(*id_columns, *satellite.payload)
        .agg(expr("any(is_staged) AS staged"), expr("any(NOT is_staged) AS stored"))
        .groupBy(per)
        .agg(
            expr("count_if(staged) AS staged_events"),
            expr("count_if(stored) AS stored_events"),
            expr("count_if(NOT stored) AS missing_in_vault"),
            expr("count_if(NOT staged) AS extra_in_vault"),
        )
    )


def count_events_as_of(
    vault: VaultContents, satellite: Satellite, cutoff: datetime, per: str
) -> DataFrame:
    """Count all events, those known as of `cutoff` and backdated ones, by the ID column `per`."""
    cutoff_literal = time_literal(cutoff)
    known_at_cutoff = f"known_since <= {cutoff_literal}"
    return (
        vault.facts(satellite)
        .groupBy(per)
        .agg(
            expr("count(*) AS events_now"),
            expr(f"count_if({known_at_cutoff}) AS events_then"),
            expr(
                f"count_if(NOT {known_at_cutoff} AND {satellite.time} <= {cutoff_literal}) AS backdated_events"
            ),
        )
    )
