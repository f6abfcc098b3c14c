"""Partitioned table utilities: partition pruning, age-based merging and small-file compaction."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, expr, lit, regexp_extract

from vaultloom.functions.literals import time_literal
from vaultloom.functions.times import calendar_tier, tier_end, tier_start
from vaultloom.operators.swaps import Replacement, finish_swap, swap_partitions
from vaultloom.sources.tables import Partition, Table

log = logging.getLogger(__name__)

TimeRange = tuple[datetime, datetime]

_TIERS = ("day", "month", "year")

# Captures the UUID shared by the names of all files from one write.
_WRITE_ID_PATTERN = r"/part-[0-9]+-([0-9a-f-]{36})[^/]*$"


def with_as_of_date(table: Table, as_of: date) -> Table:
    """Return a copy of an age-tiered `Table` that partitions new rows relative to `as_of`."""
    partitioning = replace(table.layout.partitioning, as_of=as_of)
    return replace(table, layout=replace(table.layout, partitioning=partitioning))


def read_ranges(table: Table, ranges: Sequence[TimeRange]) -> DataFrame:
    """Read rows in any of the half-open ranges from an age-tiered table, with partition pruning.

    Filtering only on the time column prunes nothing, and filtering only on `part_date` would miss
    rows in monthly or yearly partitions that start before the range.
    """
    time_column = table.layout.partitioning.time
    partition_end = tier_end("part_date", "tier")
    partition_filters = [lit(False)]
    row_filters = [lit(False)]
    for bounds in ranges:
        start, end = map(time_literal, bounds)
        partition_filters.append(
            expr(f"part_date < {end}") & (partition_end > expr(start))
        )
        row_filters.append(expr(f"{time_column} >= {start} AND {time_column} < {end}"))
    return (
        table.scan()
        .where(reduce(or_, partition_filters))
        .where(reduce(or_, row_filters))
    )


def merge_aged_partitions(table: Table, as_of: date) -> Table:
    """Merge partitions that have aged out of their tier by `as_of` into monthly or yearly ones.

    Other partitions are not read or written. An interrupted run is completed by the next run.
    """
    finish_swap(table)
    table = with_as_of_date(table, as_of)
    merge_plan = _plan_partition_merges(table)
    if merge_plan:
        df = table.layout.partitioning.assign(
            table.snapshot({*merge_plan, *merge_plan.values()})
        )
        swap_partitions(Replacement(table, df, merge_plan))
    log.info("folded %d aged partitions of %s", len(merge_plan), table.name)
    return table


def fragmentation_report(table: Table) -> DataFrame:
    """Return the number of `files` in each partition and the number of `loads` that wrote them."""
    by_partition = table.files().groupBy(table.layout.partitioning.columns)
    return by_partition.agg(
        count("*").alias("files"),
        count_distinct(regexp_extract("path", _WRITE_ID_PATTERN, 1)).alias("loads"),
    )


def compact(table: Table, least_loads: int = 4) -> list[Partition]:
    """Compact and return the partitions with files from at least `least_loads` loads.

    Every append adds a file per partition and segment, so frequent loads slow down all reads. An
    interrupted run is completed by the next run.
    """
    finish_swap(table)
    partition_columns = [
        col(column).cast("string") for column in table.layout.partitioning.columns
    ]
    fragmented = (
        fragmentation_report(table)
        .where(f"loads >= {least_loads}")
        .select(*partition_columns)
    )
    partitions = [tuple(partition) for partition in fragmented.collect()]
    if partitions:
        swap_partitions(Replacement(table, table.snapshot(partitions)))
    log.info("merged the files of %d partitions of %s", len(partitions), table.name)
    return partitions


def _plan_partition_merges(table: Table) -> dict[Partition, Partition]:
    """Map each aged partition to its coarser target, using the catalog's partition list."""
    dated_partitions = [
        partition for partition in table.partitions() if partition[0] is not None
    ]
    if not dated_partitions:
        return {}
    partitioning = table.layout.partitioning
    values_sql = ", ".join(
        f"('{tier}', DATE '{day}')" for tier, day in dated_partitions
    )
    targets = (
        table.spark.sql(f"SELECT * FROM VALUES {values_sql} AS partitions(tier, day)")
        .withColumn(
            "new_tier",
            calendar_tier(
                "day", partitioning.as_of, partitioning.month_age, partitioning.year_age
            ),
        )
        .withColumn("new_day", tier_start("day", "new_tier"))
        .selectExpr("tier", "string(day)", "new_tier", "string(new_day)")
    )
    return {
        (tier, day): (new_tier, new_day)
        for tier, day, new_tier, new_day in targets.collect()
        if _TIERS.index(new_tier) > _TIERS.index(tier)
    }
