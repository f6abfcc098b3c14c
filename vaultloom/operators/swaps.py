"""Crash-safe partition replacement that never loses or duplicates rows.

Spark overwrites a partition by deleting it and renaming its replacement, and cannot update two
tables atomically. New rows are therefore written to staging tables first, and a manifest records
that staging is complete. The swap can then be retried from the staging tables until it succeeds.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from vaultloom.concurrency import run_concurrently
from vaultloom.sources.files import read_json, write_json_atomic
from vaultloom.sources.tables import Partition, Table

_STAGING_SUFFIX = "_swapping"
_MANIFEST = "_saved.json"


@dataclass(frozen=True, eq=False)
class Replacement:
    """A partition overwrite for one table.

    `rows` must include the partition columns. It replaces every partition it has rows for, plus
    any listed in `partitions`.
    """

    table: Table
    rows: DataFrame
    partitions: Collection[Partition] = ()


def swap_partitions(*replacements: Replacement) -> None:
    """Apply all replacements, or none if interrupted before the first overwrite starts.

    The new rows may be read from the target tables, but only after calling `finish_swap` on them.
    """
    if not replacements:
        return
    tables = [replacement.table for replacement in replacements]

    def stage_replacement(replacement: Replacement) -> dict:
        table = replacement.table
        staging = _staging_table(replacement.table)
        staging.append(replacement.rows)
        row_counts = table.rows_by_partition(staging.read())
        return {
            "rows": sum(row_counts.values()),
            "emptied": [*{*replacement.partitions} - row_counts.keys()],
        }

    staged = run_concurrently(tables[0].spark, replacements, stage_replacement)
    manifest = {replacement.table.name: entry for replacement, entry in staged.items()}
    write_json_atomic(tables[0].spark, _manifest_path(tables[0]), manifest)
    _apply_swap(tables, manifest)
    for table in tables:
        _staging_table(table).drop()


def finish_swap(*tables: Table) -> None:
    """Recover any interrupted swap of these tables. Must be called before every write."""
    staged_tables = [
        table for table in tables if table.namespace.has(table.name + _STAGING_SUFFIX)
    ]
    row_counts = {
        table.name: _staging_table(table).read().count() for table in staged_tables
    }
    for table in staged_tables:
        manifest = read_json(table.spark, _manifest_path(table))
        # Missing staged rows mean the swap stopped before any overwrite or after all of them.
        if manifest and all(
            row_counts.get(name) == entry["rows"] for name, entry in manifest.items()
        ):
            _apply_swap(
                [target for target in staged_tables if target.name in manifest],
                manifest,
            )
    for table in staged_tables:
        _staging_table(table).drop()


def _apply_swap(tables: Sequence[Table], manifest: Mapping[str, dict]) -> None:
    def overwrite_partitions(table: Table) -> None:
        emptied_partitions = [
            tuple(partition) for partition in manifest[table.name]["emptied"]
        ]
        table.rewrite(_staging_table(table).read(), emptied_partitions, placed=True)

    run_concurrently(tables[0].spark, tables, overwrite_partitions)


def _staging_table(table: Table) -> Table:
    return table.namespace.table(table.name + _STAGING_SUFFIX, table.scan().schema)


def _manifest_path(table: Table) -> str:
    return f"{table.location}{_STAGING_SUFFIX}/{_MANIFEST}"
