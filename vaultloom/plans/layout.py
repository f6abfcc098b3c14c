"""Storage layout jobs: partitioning, age tiering, bucketing and reads that benefit from them."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from vaultloom.concurrency import run_concurrently
from vaultloom.network.feed import batch_numbers, merge_late_events
from vaultloom.network.inputs import read_inherited_vault, read
from vaultloom.network.readers import groups_per_user
from vaultloom.network.schema import ACTIVITY, GROUP_LOG, HISTORY, USERS
from vaultloom.operators.frames import union_with_label, union_all
from vaultloom.operators.partitions import (
    TimeRange,
    compact,
    fragmentation_report,
    read_ranges,
    merge_aged_partitions,
)
from vaultloom.plans.common import create_workspace
from vaultloom.sources.delimited import accepted, rejected
from vaultloom.sources.layouts import ByAge, ByDay, Layout
from vaultloom.sources.scratch import Materialized
from vaultloom.vault.model import Entity, standard_layout

FIRST_STORED_ON = date(2024, 6, 1)
REGROUPED_ON = date(2024, 7, 1)
REPORTING_RANGES = (
    (datetime(2022, 12, 20), datetime(2023, 1, 10)),
    (datetime(2024, 4, 20), datetime(2024, 5, 10, 12)),
)


def sat_date_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the inherited satellite in time-sorted daily partitions and return partition stats."""
    history = read(spark, data_dir, "wh_s_auth_history")
    layout = Layout(ByDay("event_dt"), sort_by="event_dt")
    partitioned = (
        create_workspace("vault", history).store(HISTORY.table, history, layout).scan()
    )
    return partitioned.groupBy("part_date").agg(
        expr("count(*) AS row_count"),
        expr("min(event_dt) AS first_event_dt"),
        expr("max(event_dt) AS last_event_dt"),
    )


def vault_tiered_partitions(
    spark: SparkSession,
    data_dir: str,
    stored_on: date = FIRST_STORED_ON,
    regrouped_on: date = REGROUPED_ON,
    month_age: int = 3,
    year_age: int = 2,
) -> DataFrame:
    """Write the inherited vault in age tiers, merge aged partitions, and return partition stats."""
    inherited = read_inherited_vault(spark, data_dir)
    namespace = create_workspace("vault", inherited[HISTORY])

    def write_and_merge_partitions(entity: Entity) -> DataFrame:
        time_column = standard_layout(entity, stored_on).sort_by
        layout = Layout(
            ByAge(time_column, stored_on, month_age, year_age), sort_by=time_column
        )
        table = merge_aged_partitions(
            namespace.store(entity.table, inherited[entity], layout), regrouped_on
        )
        return table.scan().selectExpr(
            "part_date", "tier", f"to_date({time_column}) AS day"
        )

    rows_by_entity = run_concurrently(
        spark, inherited.model.entities, write_and_merge_partitions
    )
    return (
        union_with_label(
            "table_name",
            {inherited.name(entity): df for entity, df in rows_by_entity.items()},
        )
        .groupBy("table_name", "part_date", "tier")
        .agg(expr("count(*) AS row_count"), expr("count(DISTINCT day) AS day_count"))
    )


def vault_segmented_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket the user hub and link by user key, and count groups per user with a co-located join."""
    inherited = read_inherited_vault(spark, data_dir)
    namespace = create_workspace("vault", inherited[ACTIVITY])
    layout = Layout(segment_by=USERS.key, sort_by="load_dt")
    tables = run_concurrently(
        spark,
        [USERS, ACTIVITY],
        lambda entity: namespace.store(entity.table, inherited[entity], layout),
    )
    return groups_per_user(tables[USERS], tables[ACTIVITY])


def sat_time_range_read(
    spark: SparkSession,
    data_dir: str,
    ranges: Sequence[TimeRange] = REPORTING_RANGES,
    as_of: date = REGROUPED_ON,
) -> DataFrame:
    """Write the inherited satellite in age tiers and read time ranges using partition pruning."""
    history = read(spark, data_dir, "wh_s_auth_history")
    layout = Layout(ByAge("event_dt", as_of), sort_by="event_dt")
    table = create_workspace("vault", history).store(HISTORY.table, history, layout)
    return read_ranges(table, ranges).select(*HISTORY.identity, "part_date")


def log_late_partition_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into the date-partitioned log and return daily row counts before and after.

    Late-arriving events go to their event date's partition, redelivered events are deduplicated,
    and partitions with no new rows are not rewritten.
    """
    events = read(spark, data_dir, "group_log")
    layout = Layout(ByDay("datetime"))
    table = create_workspace("events", events).store(
        "group_log", events.distinct(), layout
    )
    return merge_late_events(table, read(spark, data_dir, "group_log_feed"))


def log_compact_partitions(
    spark: SparkSession, data_dir: str, as_of: date = REGROUPED_ON, least_loads: int = 4
) -> DataFrame:
    """Append each feed batch to the age-tiered log, then compact the fragmented partitions.

    Invalid feed rows go to a reject table. Returns each partition's row count and the number of
    loads its files came from before and after compaction.
    """
    events = read(spark, data_dir, "group_log")
    feed = read(spark, data_dir, "group_log_feed")
    layout = Layout(ByAge("datetime", as_of), sort_by="datetime")
    table = create_workspace("events", events).store("group_log", events, layout)
    validated = GROUP_LOG.validate(feed)
    table.namespace.store("group_log_rej", rejected(validated))
    for batch_no in batch_numbers(feed):
        table.append(accepted(validated.where(f"batch_no = {batch_no}")))

    stats_before = Materialized(
        fragmentation_report(table).withColumnRenamed("loads", "loads_before")
    ).rows
    compact(table, least_loads)
    rows = table.scan().selectExpr("tier", "part_date", "true AS is_row")
    return (
        union_all([rows, stats_before, fragmentation_report(table)])
        .groupBy("tier", "part_date")
        .agg(
            expr("count(is_row) AS row_count"),
            expr("max(loads_before) AS loads_before"),
            expr("max(loads) AS loads_after"),
        )
    )
