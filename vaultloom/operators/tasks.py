"""Scale a stage's task count to its input size.

By default, Spark runs one task per core until each task reads a full file split or shuffle
partition, both measured in compressed bytes. Narrow rows take twenty times as much space in a hash
table or sort, so stages that hash or sort set their own task count.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from vaultloom.operators.skew import HotKeys
from vaultloom.session import shuffle_partitions
from vaultloom.sources.sizes import estimate_input_bytes

# Target input size per task for these stages, in compressed bytes on disk.
TASK_BYTES_CONF = "spark.vaultloom.taskBytes"
_DEFAULT_TASK_BYTES = 4 << 20

# Above this many tasks, shuffle blocks become too small, so the task size grows instead.
_MAX_TASKS = 20_000


def default_task_count(spark: SparkSession) -> int:
    """Return the number of tasks Spark uses for a large shuffle by default."""
    return min(spark.sparkContext.defaultParallelism, shuffle_partitions(spark))


def estimate_task_count(df: DataFrame, growth_factor: float = 1) -> int:
    """Estimate the task count for `growth_factor` times the input size of `df`, or 0 if unknown."""
    bytes_per_task = int(
        df.sparkSession.conf.get(TASK_BYTES_CONF, str(_DEFAULT_TASK_BYTES))
    )
    return min(
        _MAX_TASKS,
        math.ceil(growth_factor * (estimate_input_bytes(df) or 0) / bytes_per_task),
    )


def repartition_if_needed(
    df: DataFrame, keys: Sequence[str], num_tasks: int | None = None
) -> DataFrame:
    """Repartition `df` by `keys` if it needs more tasks than Spark would use by default.

    A subsequent aggregation, window or join on these keys then needs no additional shuffle.
    """
    num_tasks = estimate_task_count(df) if num_tasks is None else num_tasks
    return (
        df.repartition(num_tasks, *keys)
        if num_tasks > default_task_count(df.sparkSession)
        else df
    )


def repartition_skew_aware(
    df: DataFrame, keys: Sequence[str], num_tasks: int, probe: DataFrame | None = None
) -> list[DataFrame]:
    """Split `df` into parts with disjoint keys, each to be aggregated by `keys` or a superset.

    Regular keys go through `repartition_if_needed`. Rows with hot keys, detected in `probe`, are
    repartitioned by all columns or left as they are, so that many tasks partially aggregate them
    before the final merge.
    """
    if num_tasks <= default_task_count(df.sparkSession):
        return [df]
    if not (hot_keys := HotKeys.of(df if probe is None else probe, keys)):
        return [repartition_if_needed(df, keys, num_tasks)]
    regular_df, hot_df = hot_keys.split(df)
    if len(df.columns) > len(keys):
        hot_df = repartition_if_needed(hot_df, df.columns, num_tasks)
    return [repartition_if_needed(regular_df, keys, num_tasks), hot_df]
