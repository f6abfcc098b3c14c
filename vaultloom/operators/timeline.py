"""Skew-aware window functions that do not require all of a key's rows to fit in one task.

Rows with a hot key are range-partitioned into consecutive blocks. The window runs within each
block, and one summary row per block passes state to the others. All other keys use a plain window.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, spark_partition_id

from vaultloom.operators.frames import union_all
from vaultloom.operators.skew import HotKeys
from vaultloom.operators.tasks import (
    repartition_if_needed,
    repartition_skew_aware,
    estimate_task_count,
)
from vaultloom.session import shuffle_partitions
from vaultloom.sources.scratch import Materialized

_BLOCK = "_block"
_RUNNING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_FULL_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


@dataclass(frozen=True)
class WindowFunction:
    """A window function over the SQL expression `value`, defined by four SQL templates.

    `within` evaluates it inside a block, `summary` aggregates a block, `carry` combines the other
    blocks' summaries, and `merge` computes the final result from `within` and `carry`.
    """

    value: str
    within: str
    summary: str
    carry: str
    merge: str

    def result(self, window: str, carry: str) -> str:
        """Build the function's SQL over `window`, merging in `carry` from the other blocks."""
        within = self.within.format(value=self.value, window=window)
        return self.merge.format(within=within, carry=carry)


def lag(expr: str) -> WindowFunction:
    """Return the value from the key's previous row, or null on its first row."""
    return _offset_function(expr, "lag", "max_by")


def lead(expr: str) -> WindowFunction:
    """Return the value from the key's next row, or null on its last row."""
    return _offset_function(expr, "lead", "min_by")


def _offset_function(expr: str, offset_func: str, boundary_agg: str) -> WindowFunction:
    # Wrap the value in a struct to distinguish a null value from a missing adjacent row.
    return WindowFunction(
        f"named_struct('value', {expr})",
        within=offset_func + "({value}) OVER ({window})",
        summary=boundary_agg + "({value}, {position})",
        carry=offset_func + "({summary}) OVER ({window})",
        merge="coalesce({within}, {carry}).value",
    )


def earliest(expr: str) -> WindowFunction:
    """Return the value from the key's first row."""
    return WindowFunction(
        f"named_struct('value', {expr})",
        within="first({value}) OVER ({window} " + _RUNNING_FRAME + ")",
        summary="min_by({value}, {position})",
        carry="first({summary}) OVER ({window} " + _RUNNING_FRAME + ")",
        merge="coalesce({carry}, {within}).value",
    )


def running_sum(expr: str) -> WindowFunction:
    """Return the cumulative sum of a non-null expression per key, including the current row."""
    return WindowFunction(
        expr,
        within="sum({value}) OVER ({window} " + _RUNNING_FRAME + ")",
        summary="sum({value})",
        carry="sum({summary}) OVER ({window} " + _PRECEDING_FRAME + ")",
        merge="{within} + coalesce({carry}, 0)",
    )


def row_number() -> WindowFunction:
    """Return the 1-based row number within each key."""
    return running_sum("1")


def last_non_null(expr: str) -> WindowFunction:
    """Return the last non-null value from the key's preceding rows."""
    return WindowFunction(
        expr,
        within="last({value}, true) OVER ({window} " + _PRECEDING_FRAME + ")",
        summary="max_by({value}, {position}) FILTER (WHERE {value} IS NOT NULL)",
        carry="last({summary}, true) OVER ({window} " + _PRECEDING_FRAME + ")",
        merge="coalesce({within}, {carry})",
    )


def bool_or(condition: str) -> WindowFunction:
    """Return whether a non-null condition is true for any row of the key, including later rows."""
    return WindowFunction(
        condition,
        within="max({value}) OVER ({window} " + _FULL_FRAME + ")",
        summary="max({value})",
        carry="max({summary}) OVER ({window} " + _FULL_FRAME + ")",
        merge="coalesce({carry}, {within})",
    )


def nulls_last(*columns: str) -> list[str]:
    """Return sort expressions that order `columns` ascending with nulls last."""
    return [expr for column in columns for expr in (f"{column} IS NULL", column)]


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by `keys` and sorted by the SQL expressions `order`, ascending, nulls first.

    For regular keys, chained `scan` and `where` calls share one shuffle. The task count scales
    with the input size, both for that shuffle and for the hot key blocks.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    _ordinary: DataFrame
    _blocks: DataFrame | None
    _tasks: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        distinct: bool = False,
        probe: DataFrame | None = None,
    ) -> Timeline:
        """Build a timeline from `df`, dropping exact duplicates if `distinct` is set.

        Hot keys are detected in `probe`; pass the raw input there if `df` is expensive to compute.
        """
        num_tasks = estimate_task_count(df)
        hot_keys = HotKeys.of(df if probe is None else probe, keys, num_tasks)
        blocks = None
        if hot_keys:
            df, hot_df = hot_keys.split(df)
            if distinct:
                parts = repartition_skew_aware(hot_df, hot_df.columns, num_tasks)
                hot_df = union_all(part.distinct() for part in parts)
            # Range partitions are balanced, so a large input needs only one block per task.
            is_large = num_tasks > shuffle_partitions(df.sparkSession)
            num_blocks = (
                num_tasks if is_large else max(num_tasks, sum(hot_keys.pieces.values()))
            )
            blocks = _assign_blocks(hot_df, [*keys, *order_by], num_blocks)
        df = repartition_if_needed(
            df.repartition(*keys) if distinct else df, keys, num_tasks
        )
        return cls(
            tuple(keys),
            tuple(order_by),
            df.distinct() if distinct else df,
            blocks,
            num_tasks,
        )

    @property
    def rows(self) -> DataFrame:
        if self._blocks is None:
            return self._ordinary
        return self._ordinary.unionByName(self._blocks.drop(_BLOCK))

    def where(self, condition: str) -> Timeline:
        """Filter the rows that subsequent `scan` calls operate on."""
        blocks = None if self._blocks is None else self._blocks.where(condition)
        return replace(self, _ordinary=self._ordinary.where(condition), _blocks=blocks)

    def scan(self, **functions: WindowFunction) -> Timeline:
        """Add one column per window function, named after its keyword argument."""
        window = self._window(self.keys)
        columns = [
            f"{func.result(window, 'NULL')} AS {name}"
            for name, func in functions.items()
        ]
        blocks = None if self._blocks is None else self._scan_blocks(functions)
        return replace(
            self, _ordinary=self._ordinary.selectExpr("*", *columns), _blocks=blocks
        )

    def per_key(self, *aggregates: Column) -> DataFrame:
        """Aggregate by key. Unlike grouping `rows`, this never reshuffles the regular keys."""
        parts = (
            [self._ordinary] if self._blocks is None else [self._ordinary, self._blocks]
        )
        return union_all(part.groupBy(*self.keys).agg(*aggregates) for part in parts)

    def _window(self, partition_by: Sequence[str]) -> str:
        return (
            f"PARTITION BY {', '.join(partition_by)} ORDER BY {', '.join(self.order)}"
        )

    def _scan_blocks(self, functions: Mapping[str, WindowFunction]) -> DataFrame:
        # Range boundaries are sampled. Materialize so summaries and windows see the same blocks.
        blocks = Materialized(self._blocks).rows
        block_keys = [*self.keys, _BLOCK]
        columns = [
            f"{func.result(self._window(block_keys), f'_carry_{name}')} AS {name}"
            for name, func in functions.items()
        ]
        # Safe to broadcast: there is about one block per task, and the task count is capped.
        carry_df = broadcast(self._carries(blocks, functions))
        join_condition = F.expr(
            " AND ".join(f"{column} <=> _of_{column}" for column in block_keys)
        )
        partitioned_df = repartition_if_needed(blocks, block_keys, self._tasks)
        return partitioned_df.join(carry_df, join_condition).selectExpr(
            *blocks.columns, *columns
        )

    def _carries(
        self, blocks: DataFrame, functions: Mapping[str, WindowFunction]
    ) -> DataFrame:
        """Return one row per key and block with each function's state from the other blocks."""
        sort_key = f"struct({', '.join(self.order)})"
        window = f"PARTITION BY {', '.join(self.keys)} ORDER BY {_BLOCK}"
        summary_exprs = [
            F.expr(
                func.summary.format(value=func.value, position=sort_key)
                + f" AS _sum_{name}"
            )
            for name, func in functions.items()
        ]
        carry_exprs = [
            func.carry.format(summary=f"_sum_{name}", window=window)
            + f" AS _carry_{name}"
            for name, func in functions.items()
        ]
        block_keys = [*self.keys, _BLOCK]
        key_aliases = [f"{column} AS _of_{column}" for column in block_keys]
        return (
            blocks.groupBy(*block_keys)
            .agg(*summary_exprs)
            .selectExpr(*key_aliases, *carry_exprs)
        )


def _assign_blocks(
    df: DataFrame, order_by: Sequence[str], num_blocks: int
) -> DataFrame:
    """Range-partition `df` and add a block ID. Tied rows may end up in different blocks."""
    return (
        df.withColumn("_tiebreak", F.hash("*", spark_partition_id()))
        .repartitionByRange(num_blocks, *map(F.expr, order_by), "_tiebreak")
        .select(*df.columns, spark_partition_id().alias(_BLOCK))
    )
