"""Status-tracking satellites that record when business keys are added to or removed from a source.

A full refresh drops keys that are no longer in the source file, so their history is tracked here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from vaultloom.operators.skew import skew_join
from vaultloom.sources.scratch import Materialized
from vaultloom.vault.entities import filter_hub_source, with_hash_keys
from vaultloom.vault.model import Hub, VaultModel


def detect_status_changes(
    model: VaultModel, hub: Hub, source_df: DataFrame, snapshots_df: DataFrame
) -> DataFrame:
    """Return one row per key and snapshot in which the key 'appeared' or 'vanished'.

    `snapshots_df` has a single column that orders the source's full snapshots, including those with
    no keys. `source_df` must also contain that column. Each occurrence of a key emits +1 for its
    snapshot and -1 for the next, so the two cancel out while the key remains present.
    """
    (snapshot_column,) = snapshots_df.columns
    # This unpartitioned window processes only one row per snapshot.
    next_snapshot_expr = (
        f"lead({snapshot_column}) OVER (ORDER BY {snapshot_column}) AS _next"
    )
    next_snapshots_df = Materialized(
        snapshots_df.distinct().selectExpr(snapshot_column, next_snapshot_expr)
    ).rows
    occurrences_df = filter_hub_source(hub, source_df).select(
        hub.business_key, snapshot_column
    )
    changes_df = (
        skew_join(occurrences_df, next_snapshots_df, [snapshot_column], "inner")
        .selectExpr(
            hub.business_key,
            f"stack(2, {snapshot_column}, 1, _next, -1) AS ({snapshot_column}, _sign)",
        )
        .where(f"{snapshot_column} IS NOT NULL")
        .groupBy(hub.business_key, snapshot_column)
        .agg(expr("min(_sign) + max(_sign) AS _change"))
        .where("_change <> 0")
        .selectExpr(
            hub.business_key,
            snapshot_column,
            "IF(_change > 0, 'appeared', 'vanished') AS status",
        )
    )
    return with_hash_keys(model, hub, changes_df)
