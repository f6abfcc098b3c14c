"""Repair a vault whose key constraints were never enforced by writing a valid copy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from vaultloom.concurrency import run_concurrently, side_by_side
from vaultloom.operators.frames import union_with_label, union_all
from vaultloom.operators.skew import flag_matches
from vaultloom.operators.timeline import Timeline, nulls_last, row_number
from vaultloom.sources.scratch import Materialized
from vaultloom.vault.audit import verify_integrity
from vaultloom.vault.contents import VaultContents
from vaultloom.vault.model import Entity, Hub
from vaultloom.vault.store import Vault


def repair(source: VaultContents, target: Vault) -> DataFrame:
    """Copy a vault to `target` without key violations, verify it, and return per-table row counts.

    Parent tables are repaired first, so removals cascade to child rows. Deduplication keeps the
    earliest loaded row for each key. Removed rows are written to `<table>_removed` with their
    number of `copies` and a `reason`: 'null_id', 'orphan' or 'duplicate'.
    """
    spark, reports = target.namespace.spark, {}
    for layer in source.model.layers:
        reports |= run_concurrently(
            spark, layer, lambda entity: _repair_table(entity, source[entity], target)
        )
    verify_integrity(target.contents())
    return union_with_label(
        "table_name", {source.name(entity): df for entity, df in reports.items()}
    )


def _repair_table(entity: Entity, df: DataFrame, target: Vault) -> DataFrame:
    columns = df.columns
    tiebreak_columns = [
        column for column in columns if column not in (*entity.identity, "load_dt")
    ]
    ranked = Timeline.of(
        _flag_invalid_rows(entity, df, target),
        entity.identity,
        ["fault IS NOT NULL", *nulls_last("load_dt", *tiebreak_columns)],
        probe=df,
    ).scan(place=row_number())
    keep_expr = "fault IS NULL AND place = 1 AS kept"
    flagged_df = ranked.rows.selectExpr(*columns, "copies", "fault", keep_expr)

    table = target.table(entity)
    with Materialized(flagged_df) as flagged:
        removed_df = flagged.rows.selectExpr(
            *columns,
            "coalesce(fault, 'duplicate') AS reason",
            "copies - int(kept) AS copies",
        ).where("copies > 0")
        with side_by_side(table.spark) as submit:
            submit(table.replace, flagged.rows.where("kept"))
            quarantine = target.namespace.store(f"{entity.table}_removed", removed_df)
    outcomes_df = union_all(
        [
            df.selectExpr("'input' AS reason", "1L AS copies"),
            quarantine.read().select("reason", "copies"),
            table.scan().selectExpr("'kept' AS reason", "1L AS copies"),
        ]
    )
    return outcomes_df.selectExpr(
        "count_if(reason = 'input') AS rows_before",
        "coalesce(sum(copies) FILTER (WHERE reason IN ('null_id', 'orphan')), 0) AS invalid_rows",
        "coalesce(sum(copies) FILTER (WHERE reason = 'duplicate'), 0) AS duplicate_rows",
        "count_if(reason = 'kept') AS rows_after",
    )


def _flag_invalid_rows(entity: Entity, df: DataFrame, target: Vault) -> DataFrame:
    """Return distinct rows with their count in `copies` and any validation failure in `fault`."""
    distinct_df = df.groupBy(*df.columns).agg(expr("count(*) AS copies"))
    if isinstance(entity, Hub):
        fault_expr = f"IF({entity.business_key} IS NULL, 'null_id', NULL) AS fault"
        return distinct_df.selectExpr("*", fault_expr)
    flag_columns = []
    for fk in entity.foreign_keys:
        parent_keys_df = (
            target.table(fk.parent).scan().selectExpr(f"{fk.parent.key} AS {fk.column}")
        )
        flag_columns.append(f"_has_{fk.column}")
        distinct_df = flag_matches(
            distinct_df, parent_keys_df, [fk.column], flag_columns[-1], probe=df
        )
    return distinct_df.selectExpr(
        "*", f"IF({' AND '.join(flag_columns)}, NULL, 'orphan') AS fault"
    )
