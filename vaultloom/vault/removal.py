"""Move superseded history and faulty loads from a vault into archive tables.

A single partition swap updates both tables, so an interrupted or repeated run never loses or
duplicates rows. Partitions with no rows to remove are not rewritten.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from vaultloom.concurrency import run_concurrently
from vaultloom.functions.literals import text_literal, time_literal
from vaultloom.operators.frames import union_with_label, union_all
from vaultloom.operators.merge import build_delete_replacement
from vaultloom.operators.skew import skew_join
from vaultloom.operators.swaps import Replacement, finish_swap, swap_partitions
from vaultloom.sources.layouts import ByColumns, Layout
from vaultloom.sources.scratch import Materialized, scratch_scope
from vaultloom.sources.tables import Table
from vaultloom.vault.model import Entity, Satellite, VaultModel


def archive_history(live_table: Table, satellite: Satellite, cutoff: datetime) -> Table:
    """Archive rows that were superseded before `cutoff` by a later row with the same key.

    Each key's state as of the cutoff is retained, along with later rows and null-timestamp rows.
    `live_table` must be partitioned by date. Returns the archive, which adds `archive_cutoff`.
    """
    archive = _get_archive_table(live_table, "archive", "archive_cutoff timestamp_ntz")
    time_column = satellite.time
    cutoff_sql = time_literal(cutoff)
    history_df = live_table.snapshot().where(
        f"part_date < {cutoff_sql} AND {time_column} < {cutoff_sql}"
    )
    latest_df = history_df.groupBy(satellite.key).agg(
        F.max(time_column).alias("_latest")
    )
    superseded_df = skew_join(history_df, latest_df, [satellite.key], "inner").where(
        f"{time_column} < _latest"
    )
    _move_rows(
        superseded_df.selectExpr("*", f"{cutoff_sql} AS archive_cutoff"),
        live_table,
        archive,
    )
    return archive


def roll_back(
    model: VaultModel,
    tables: Mapping[Entity, Table],
    source: str,
    start: datetime,
    end: datetime,
) -> dict[str, DataFrame]:
    """Roll back the rows loaded by `source` in [`start`, `end`), children before parents.

    To avoid orphans, faulty hub or link rows are retained if they are the only rows for a key that
    a child still references. The rest are moved to `<table>_rolled_back`. Returns a report per
    table with `faulty_rows`, the `action` taken and `rows_after` for each affected key.
    """
    in_load_window = (
        f"load_dt >= {time_literal(start)} AND load_dt < {time_literal(end)}"
    )
    faulty_sql = f"(load_src = {text_literal(source)} AND {in_load_window}) IS TRUE"

    def roll_back_entity(entity: Entity) -> DataFrame:
        table, key = tables[entity], entity.key
        archive = _get_archive_table(table, "rolled_back")
        stored_df = table.snapshot()
        references = [
            tables[child].snapshot().select(col(foreign_key.column).alias(key))
            for child in model.entities
            for foreign_key in child.foreign_keys
            if foreign_key.parent is entity
        ]
        to_remove_df = stored_df.where(faulty_sql)
        if references:
            faulty_only_keys = (
                stored_df.groupBy(key)
                .agg(expr(f"every({faulty_sql}) AS doomed"))
                .where("doomed")
            )
            retained_keys = faulty_only_keys.join(
                union_all(references).distinct(), key, "semi"
            ).select(key)
            to_remove_df = skew_join(to_remove_df, retained_keys, [key], "anti")
        return _build_rollback_report(
            _move_rows(to_remove_df, table, archive), table.snapshot(), key, faulty_sql
        )

    spark, reports = tables[model.entities[0]].spark, {}
    for layer in reversed(model.layers):
        reports |= run_concurrently(spark, layer, roll_back_entity)
    return {tables[entity].name: report_df for entity, report_df in reports.items()}


def _get_archive_table(table: Table, suffix: str, *extra_columns: str) -> Table:
    """Return the archive for `table`, with one partition per run that moved rows."""
    schema = ", ".join([table.read().schema.toDDL(), *extra_columns, "run string"])
    archive = table.namespace.table(
        f"{table.name}_{suffix}", schema, Layout(ByColumns("run"))
    )
    finish_swap(table, archive)
    return archive


def _move_rows(df: DataFrame, table: Table, archive: Table) -> DataFrame:
    """Move rows to `archive` and return them as archived. `df` must include all duplicates."""
    run_id = uuid.uuid4().hex
    with scratch_scope():
        materialized = Materialized(df, size="count(*)")
        if materialized["size"]:
            archive_replacement = Replacement(
                archive, materialized.rows.withColumn("run", lit(run_id))
            )
            swap_partitions(
                build_delete_replacement(table, materialized.rows, table.columns),
                archive_replacement,
            )
    return archive.snapshot([(run_id,)])


def _build_rollback_report(
    removed_df: DataFrame, remaining_df: DataFrame, key: str, faulty_sql: str
) -> DataFrame:
    return (
        union_with_label("place", {"removed": removed_df, "stored": remaining_df})
        .groupBy(col(key).alias("hash_key"))
        .agg(
            expr(f"count_if({faulty_sql}) AS faulty_rows"),
            expr("IF(any(place = 'removed'), 'removed', 'retained') AS action"),
            expr("count_if(place = 'stored') AS rows_after"),
        )
        .where("faulty_rows > 0")
    )
