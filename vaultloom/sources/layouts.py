"""Physical table layouts: partitioning, bucketing (segments) and sort order within files."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, to_date

from vaultloom.functions.times import calendar_tier, tier_start
from vaultloom.sources.sizes import estimate_input_bytes, is_small

# Each bucket has a file in every partition, so keep buckets large and cap their number.
_MIN_SEGMENT_BYTES = 8 << 20
_MAX_SEGMENT_BYTES = 4 << 30
_MAX_SEGMENTS = 8192

_MAX_SMALL_WRITE_TASKS = 64


class Partitioning:
    """Defines a table's partition columns and derives those not present in the input.

    `derived` maps derived columns to their types. The base class represents an unpartitioned table.
    """

    derived: ClassVar[dict[str, str]] = {}

    @property
    def columns(self) -> list[str]:
        return list(self.derived)

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the derived partition columns."""
        return df

    def reach(self, df: DataFrame) -> DataFrame:
        """Return the partitions that could contain existing copies of the rows in `df`."""
        return self.assign(df).select(*self.columns).distinct()


class ByColumns(Partitioning):
    """Partitions by existing low-cardinality columns."""

    def __init__(self, *columns: str):
        self._columns = columns

    @property
    def columns(self) -> list[str]:
        return list(self._columns)


@dataclass(frozen=True)
class ByDay(Partitioning):
    """Partitions by the calendar day of a timestamp column, with a separate partition for nulls."""

    time: str
    derived = {"part_date": "date"}

    def assign(self, df: DataFrame) -> DataFrame:
        return df.withColumn("part_date", to_date(self.time))


@dataclass(frozen=True)
class ByAge(Partitioning):
    """Partitions recent data by day, older by month and the oldest by year, relative to `as_of`.

    The tier is also a partition column, since January 1 can represent a day, a month or a year.
    """

    time: str
    as_of: date
    month_age: int = 3
    year_age: int = 2
    derived = {"tier": "string", "part_date": "date"}

    def assign(self, df: DataFrame) -> DataFrame:
        date_expr = f"to_date({self.time})"
        tier = calendar_tier(date_expr, self.as_of, self.month_age, self.year_age)
        return df.withColumn("tier", tier).withColumn(
            "part_date", tier_start(date_expr, "tier")
        )

    def reach(self, df: DataFrame) -> DataFrame:
        days_df = df.selectExpr(f"to_date({self.time}) AS day").distinct()
        tiers_expr = "explode_outer(IF(day IS NULL, NULL, array('day', 'month', 'year'))) AS tier"
        return days_df.selectExpr("day", tiers_expr).select(
            "tier", tier_start("day", "tier").alias("part_date")
        )


@dataclass(frozen=True)
class Layout:
    """A table's partitioning, bucketing column (`segment_by`), sort column and file format."""

    partitioning: Partitioning = Partitioning()
    segment_by: str | None = None
    sort_by: str | None = None
    file_format: str = "parquet"

    def segment(self, num_buckets: int) -> Column:
        """Return the bucket ID that Spark's writer assigns to a row."""
        return expr(f"pmod(hash({self.segment_by}), {num_buckets})")

    def clauses(self, num_buckets: int) -> str:
        """Render the layout as CREATE TABLE clauses."""
        clauses = [f"USING {self.file_format}"]
        if self.partitioning.columns:
            clauses.append(f"PARTITIONED BY ({', '.join(self.partitioning.columns)})")
        if self.segment_by:
            sort_clause = f"SORTED BY ({self.sort_by})" if self.sort_by else ""
            clauses.append(
                f"CLUSTERED BY ({self.segment_by}) {sort_clause} INTO {num_buckets} BUCKETS"
            )
        return " ".join(clauses)

    def arrange(self, df: DataFrame, num_buckets: int) -> DataFrame:
        """Repartition and sort `df` for writing. It must already have its partition columns."""
        partition_cols = self.partitioning.columns
        if self.segment_by:
            # The writer sorts buckets itself.
            bucketed_df = df.withColumn("_segment", self.segment(num_buckets))
            return _repartition_for_write(
                bucketed_df, [*partition_cols, "_segment"]
            ).drop("_segment")
        if self.partitioning.derived:
            df = _repartition_for_write(df, partition_cols)
        return (
            df.sortWithinPartitions(*partition_cols, self.sort_by)
            if self.sort_by
            else df
        )


def _repartition_for_write(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Repartition by `columns` so that rows with the same values are written by few tasks.

    A rebalance lets Spark split a skewed day or bucket across several tasks. It would also
    coalesce a small write into a single task, so small inputs are repartitioned across the cores.
    """
    if is_small(df):
        num_cores = df.sparkSession.sparkContext.defaultParallelism
        return df.repartition(min(num_cores, _MAX_SMALL_WRITE_TASKS), *columns)
    return df.hint("rebalance", *columns)


def estimate_segment_count(
    spark: SparkSession, source_df: DataFrame | None = None
) -> int:
    """Estimate a new database's bucket count: one per core, adjusted for the source data size."""
    num_buckets = spark.sparkContext.defaultParallelism
    if source_df is not None and (size := estimate_input_bytes(source_df)) is not None:
        num_buckets = max(
            min(num_buckets, size / _MIN_SEGMENT_BYTES), size / _MAX_SEGMENT_BYTES
        )
    return min(_MAX_SEGMENTS, math.ceil(max(2, num_buckets)))
