"""Data quality checks for constraints that Parquet tables don't enforce.

Each check aggregates before it shuffles or joins, so hot keys add no extra cost.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, lit

from vaultloom.operators.frames import union_with_label, union_all
from vaultloom.operators.skew import skew_join
from vaultloom.operators.tasks import repartition_skew_aware, estimate_task_count

log = logging.getLogger(__name__)


def count_rows(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Count the rows of several tables in one query, and log each count."""
    count_dfs = {
        name: df.selectExpr("count(*) AS row_count") for name, df in tables.items()
    }
    row_counts = dict(union_with_label("table_name", count_dfs).collect())
    for name in tables:
        log.info("%s holds %d rows", name, row_counts[name])
    return {name: row_counts[name] for name in tables}


def not_null(
    df: DataFrame, columns: Sequence[str], per: Sequence[str] = ()
) -> DataFrame:
    """Return the total and null row counts for each column, grouped by `per`."""
    null_counts = [
        expr(f"count_if({column} IS NULL) AS _{column}") for column in columns
    ]
    stack_args = ", ".join(f"'{column}', _{column}" for column in columns)
    return (
        df.groupBy(*per)
        .agg(expr("count(*) AS checked_rows"), *null_counts)
        .selectExpr(
            "*", f"stack({len(columns)}, {stack_args}) AS (column_name, null_rows)"
        )
        .selectExpr(
            *per, "column_name", "checked_rows", "null_rows", "null_rows = 0 AS passed"
        )
    )


def count_length_violations(df: DataFrame, max_lengths: Mapping[str, int]) -> DataFrame:
    """Count values over each column's length limit and report the longest, in code points."""
    report_exprs = [
        f"""struct('{column}' AS column_name, {max_length} AS max_allowed,
                   count_if(length({column}) > {max_length}) AS violations,
                   max(length({column})) AS longest)"""
        for column, max_length in max_lengths.items()
    ]
    return df.selectExpr(f"inline(array({', '.join(report_exprs)}))")


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Find duplicate keys. `distinct_rows` is 1 for exact duplicates and higher for conflicts."""
    return (
        df.groupBy(*df.columns)
        .agg(expr("count(*) AS _copies"))
        .groupBy(expr(f"{key} AS hash_key"))
        .agg(expr("sum(_copies) AS row_count"), expr("count(*) AS distinct_rows"))
        .where("row_count > 1")
    )


def find_orphan_keys(
    child: DataFrame, key: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """Find non-null foreign keys missing from the parent, with the row count for each."""
    child_keys = child.selectExpr(f"{key} AS missing_key", "false AS is_held")
    parent_keys = parent.selectExpr(parent_key, "true")
    return (
        child_keys.union(parent_keys)
        .where("missing_key IS NOT NULL")
        .groupBy("missing_key")
        .agg(expr("count(*) AS orphan_rows"), expr("any(is_held) AS has_parent"))
        .where("NOT has_parent")
        .drop("has_parent")
    )


def find_key_collisions(hub: DataFrame, key: str, business_key: str) -> DataFrame:
    """Find (hash key, business key) pairs that are not one-to-one."""
    hub_keys = hub.selectExpr(
        f"{key} AS hash_key", f"{business_key} AS business_id"
    ).dropna()
    pairs = report = hub_keys.distinct()
    for column, count_column in (
        ("hash_key", "ids_on_key"),
        ("business_id", "keys_on_id"),
    ):
        collisions = (
            pairs.groupBy(column)
            .agg(expr(f"count(*) AS {count_column}"))
            .where(f"{count_column} > 1")
        )
        report = skew_join(report, collisions, [column], probe=hub_keys)
    return report.where("ids_on_key > 1 OR keys_on_id > 1").selectExpr(
        "hash_key",
        "business_id",
        "coalesce(ids_on_key, 1) AS ids_on_key",
        "coalesce(keys_on_id, 1) AS keys_on_id",
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return the null count, exact distinct count and skew statistics for every column."""
    columns = df.columns
    # Unpivot to one row per value. Each value stays in its own column to preserve its type,
    # and the other columns are null.
    stack_args = ", ".join(
        ", ".join(
            [f"{index}", *(other if other == column else "NULL" for other in columns)]
        )
        for index, column in enumerate(columns)
    )
    unpivoted = df.selectExpr(
        f"stack({len(columns)}, {stack_args}) AS (_place, {', '.join(columns)})"
    )
    parts = repartition_skew_aware(
        unpivoted, unpivoted.columns, estimate_task_count(df)
    )
    frequencies = union_all(
        part.groupBy(*unpivoted.columns).agg(expr("count(*) AS _rows"))
        for part in parts
    ).select(
        lit(columns)[col("_place")].alias("column_name"),
        expr(" AND ".join(f"{column} IS NULL" for column in columns)).alias("is_null"),
        expr("_rows AS frequency"),
    )
    zero_counts = df.sparkSession.range(1).select(
        explode(lit(columns)), lit(True), lit(0)
    )
    return (
        frequencies.union(zero_counts)
        .groupBy("column_name")
        .agg(
            expr("sum(frequency) AS row_count"),
            expr("sum(IF(is_null, frequency, 0)) AS null_count"),
            expr("count_if(NOT is_null) AS distinct_count"),
            expr("count_if(NOT is_null AND frequency = 1) AS single_count"),
            expr("max(IF(is_null, 0, frequency)) AS top_count"),
        )
    )
