"""Specialized hub loads: legacy hubs, multi-source hubs and upserts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from vaultloom.functions.keys import compact_key
from vaultloom.functions.literals import text_literal
from vaultloom.operators.deltas import DeltaTable
from vaultloom.operators.frames import union_all
from vaultloom.operators.skew import skew_join
from vaultloom.operators.versions import latest_per_key
from vaultloom.sources.scratch import Materialized
from vaultloom.sources.tables import Namespace, Table
from vaultloom.vault.entities import filter_hub_source, with_hash_keys
from vaultloom.vault.model import Hub, VaultModel


@dataclass(frozen=True)
class KeySource:
    """A source table with a hub's business keys in `columns` and a timestamp column `time`."""

    name: str
    rows: DataFrame
    columns: Sequence[str]
    time: str


def build_hub_registrations(
    model: VaultModel, hub: Hub, source_df: DataFrame
) -> DataFrame:
    """Build a hub row for every distinct registration, not only the earliest.

    `registrations` is the row count per key. A count above 1 would violate the hub's primary key.
    """
    key = hub.business_key
    attributes = [
        f"{source_column} AS {column}" for column, source_column in hub.earliest.items()
    ]
    eligible_df = filter_hub_source(hub, source_df)
    distinct_df = eligible_df.selectExpr(key, *attributes).distinct()
    counts_df = distinct_df.groupBy(key).agg(expr("count(*) AS registrations"))
    return with_hash_keys(
        model, hub, skew_join(distinct_df, counts_df, [key], "inner", probe=eligible_df)
    )


def build_hub_from_sources(
    model: VaultModel, hub: Hub, sources: Sequence[KeySource]
) -> DataFrame:
    """Build a row per business key with its first listed source, source count and earliest time."""
    key = hub.business_key
    occurrences_df = union_all(
        source.rows.selectExpr(
            f"explode(array({', '.join(source.columns)})) AS {key}",
            f"{source.time} AS seen_at",
            f"{priority} AS priority",
        )
        for priority, source in enumerate(sources)
    )
    source_names = ", ".join(text_literal(source.name) for source in sources)
    hub_df = (
        occurrences_df.where(f"{key} IS NOT NULL")
        .groupBy(key)
        .agg(
            expr(f"array({source_names})[min(priority)] AS load_src"),
            expr("bit_count(bit_or(shiftleft(1L, priority))) AS source_count"),
            expr("min(seen_at) AS first_seen"),
        )
    )
    return with_hash_keys(model, hub, hub_df)


def append_missing_ids(table: Table, hub: Hub, candidates: DataFrame) -> None:
    """Append rows with new business keys to a legacy hub, leaving existing rows unchanged.

    Its 64-bit keys came from a different hash function, so rows are matched on business key and a
    new hash key may collide with an existing one. Colliding keys are rehashed until unused.
    """
    hash_key, business_key = hub.key, hub.business_key
    for attempt in count():
        stored_df = table.scan()
        existing_keys = (
            stored_df.select(hash_key).distinct().selectExpr("*", "true AS _taken")
        )
        new_df = candidates.join(
            stored_df.select(business_key).distinct(), business_key, "anti"
        )
        for _ in range(attempt):
            new_df = new_df.withColumn(hash_key, compact_key(hash_key))
        with Materialized(
            new_df.join(existing_keys, hash_key, "left"), blocked="count(_taken)"
        ) as collision_check:
            table.append(collision_check.rows.where("_taken IS NULL"))
            if not collision_check["blocked"]:
                return


def create_upsert_hub(
    namespace: Namespace, hub: Hub, schema: str, time_column: str
) -> DeltaTable:
    """Create a hub that upserts on business key, keeping the row with the earliest `time_column`.

    Null timestamps sort last. Ties keep the existing row, so replays are idempotent.
    """
    order_by = [f"TIMESTAMP_NTZ '1970-01-01' - {time_column}", "-version"]
    return DeltaTable(
        namespace,
        hub.table,
        schema,
        lambda df: latest_per_key(df, [hub.business_key], order_by),
    )
