"""DataFrame size estimates based on Spark plan statistics. No row data is read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Spark reports Long.MaxValue when the size of a source is unknown.
_UNKNOWN_SIZE = 2**63 - 1


def estimate_input_bytes(df: DataFrame) -> int | None:
    """Return the estimated total size of a DataFrame's input sources, or None if unknown."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    total_bytes = sum(
        _estimate_plan_bytes(sources.apply(i)) for i in range(sources.size())
    )
    return total_bytes if total_bytes < _UNKNOWN_SIZE else None


def is_small(df: DataFrame) -> bool:
    """Return whether a DataFrame, or its total input, is small enough to ignore data skew."""
    threshold = _broadcast_threshold(df)
    if _estimate_plan_bytes(df._jdf.queryExecution().analyzed()) <= threshold:
        return True
    input_bytes = estimate_input_bytes(df)
    return input_bytes is not None and input_bytes <= threshold


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark would automatically broadcast this DataFrame in a join."""
    return _estimate_plan_bytes(
        df._jdf.queryExecution().optimizedPlan()
    ) <= _broadcast_threshold(df)


def max_partition_bytes(spark: SparkSession) -> int:
    """Return the configured maximum number of bytes per file scan partition."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def _estimate_plan_bytes(plan) -> int:
    return int(plan.stats().sizeInBytes())


def _broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
