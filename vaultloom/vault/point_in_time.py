"""Point-in-time (PIT) tables: pointers to the rows in effect for each hub key and snapshot."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from vaultloom.functions.literals import time_literal
from vaultloom.operators.frames import union_all


@dataclass(frozen=True)
class Pointer:
    """Selects `value` from a key's latest row by `time`, breaking ties by the greatest value."""

    rows: DataFrame
    time: str
    value: str


def build_pit_table(
    keys: DataFrame, snapshots: Sequence[datetime], pointers: Mapping[str, Pointer]
) -> DataFrame:
    """Build one row per snapshot and non-null key. `keys` must have exactly one column.

    Each source row is aggregated into the first snapshot at or after its timestamp, and the results
    are forward-filled. The window therefore has one row per snapshot, even for hot keys.
    """
    (key,) = keys.columns
    snapshot_literals = [time_literal(snapshot) for snapshot in sorted(snapshots)]
    spine_df = (
        keys.dropna()
        .distinct()
        .selectExpr(
            key,
            f"explode(array({', '.join(snapshot_literals)})) AS snapshot_dt",
            "true AS _wanted",
        )
    )
    change_dfs = []
    for name, pointer in pointers.items():
        time_column = pointer.time
        snapshot_cases = " ".join(
            f"WHEN {time_column} <= {snapshot} THEN {snapshot}"
            for snapshot in snapshot_literals
        )
        latest_value = (
            f"max(named_struct('time', {time_column}, 'value', {pointer.value})).value"
        )
        change_dfs.append(
            pointer.rows.where(
                f"{key} IS NOT NULL AND {time_column} <= {snapshot_literals[-1]}"
            )
            .groupBy(key, expr(f"CASE {snapshot_cases} END AS snapshot_dt"))
            .agg(
                expr(
                    f"{f'max({time_column})' if pointer.value == time_column else latest_value} AS {name}"
                )
            )
        )
    window_spec = f"PARTITION BY {key} ORDER BY snapshot_dt"
    forward_fill_exprs = [
        f"last({name}, true) OVER ({window_spec}) AS {name}" for name in pointers
    ]
    filled_df = union_all([spine_df, *change_dfs]).selectExpr(
        key, "snapshot_dt", "_wanted", *forward_fill_exprs
    )
    return filled_df.where("_wanted").drop("_wanted")
