"""Lateness reporting and incremental merges for the feed of late-arriving events."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from vaultloom.functions.literals import interval_literal
from vaultloom.network.schema import GROUP_LOG
from vaultloom.operators.frames import union_all
from vaultloom.operators.merge import prefilter_by_keys, new_rows
from vaultloom.sources.delimited import accepted
from vaultloom.sources.scratch import Materialized
from vaultloom.sources.tables import Table

LOAD_INTERVAL = timedelta(minutes=15)


def batch_numbers(feed: DataFrame) -> list[int]:
    """Return the feed's distinct batch numbers in ascending order, one per load."""
    return sorted(
        batch_no for (batch_no,) in feed.select("batch_no").distinct().collect()
    )


def is_on_time(allowed_delay: timedelta) -> Column:
    """Check that an event's arrival delay is between zero and `allowed_delay`; false if null."""
    in_range = expr("landed_at - datetime").between(
        lit(timedelta(0)), lit(allowed_delay)
    )
    return coalesce(in_range, lit(False))


def lateness_report(
    feed: DataFrame, log: DataFrame, interval: timedelta = LOAD_INTERVAL
) -> DataFrame:
    """Count each batch's rows by lateness relative to `interval`, plus previously seen rows.

    The delay metrics need only one scan. For `known_rows`, rows are grouped by event and batch
    before ranking, so each event's window partition has at most one row per batch.
    """
    event_cols = GROUP_LOG.columns
    delay = "landed_at - datetime"
    zero = "INTERVAL '0' SECOND"
    limit = interval_literal(interval)
    delay_stats = feed.groupBy("batch_no").agg(
        expr("count(*) AS row_count"),
        expr("count_if(datetime IS NULL) AS undated_rows"),
        expr(f"count_if({delay} < {zero}) AS early_rows"),
        expr(f"count_if({delay} >= {zero} AND {delay} <= {limit}) AS on_time_rows"),
        expr(f"count_if({delay} > {limit}) AS late_rows"),
        expr(
            f"bigint(floor(CAST(max({delay}) AS DECIMAL(20, 6)))) AS max_delay_seconds"
        ),
    )
    # Log rows get a null batch number, so they sort before every feed batch.
    logged_events = prefilter_by_keys(log, feed, event_cols).select(*event_cols)
    occurrences = union_all([feed.select(*event_cols, "batch_no"), logged_events])
    rank_sql = (
        f"row_number() OVER (PARTITION BY {', '.join(event_cols)} ORDER BY batch_no)"
    )
    duplicate_counts = (
        occurrences.groupBy(*event_cols, "batch_no")
        .count()
        .selectExpr("batch_no", f"IF({rank_sql} > 1, count, 0) AS repeats")
        .groupBy("batch_no")
        .agg(expr("sum(repeats) AS known_rows"))
    )
    return delay_stats.join(duplicate_counts, "batch_no")


def merge_late_events(table: Table, feed: DataFrame) -> DataFrame:
    """Append valid, new events to a date-partitioned table and return row counts per partition.

    Deduplication reads only the partitions for dates in the feed. The write is append-only, so
    existing files are not modified.
    """
    event_cols = GROUP_LOG.columns
    valid_events = accepted(GROUP_LOG.validate(feed)).select(*event_cols)
    existing_events = table.snapshot(table.partitions_for(valid_events))
    new_events = Materialized(
        new_rows(valid_events.distinct(), existing_events, event_cols)
    ).rows
    table.append(new_events)

    added_rows = table.layout.partitioning.assign(new_events)
    stored_rows = table.scan().selectExpr("part_date", "true AS is_stored")
    return (
        stored_rows.union(added_rows.selectExpr("part_date", "false"))
        .groupBy("part_date")
        .agg(
            expr("count_if(is_stored) - count_if(NOT is_stored) AS rows_before"),
            expr("count_if(NOT is_stored) AS rows_added"),
            expr("count_if(is_stored) AS rows_after"),
        )
    )
